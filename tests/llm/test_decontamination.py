import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, generate_sentence, generate_words
from tests.support import get_data_dir, create_df, collect_sorted_tuples
from tests.support import settings as spark_settings
from tillstream.llm import queries
from tillstream.llm.alignment import compute_local_alignment_scores
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from tillstream.llm.tables import BENCHMARK_SCHEMA, read_benchmark, read_documents
from tillstream.llm.word_hashes import WordHasher


def reference_alignment(left: list, right: list) -> int:
    best_score, prev_row = 0, [0] * (len(right) + 1)
    for left_word in left:
        row = [0]
        for j, right_word in enumerate(right):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if left_word == right_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.integers(1, 4), max_size=25)] * 2), max_size=8))
def test_alignment_matches_reference_smith_waterman(pairs):
    left_seqs, right_seqs = (
        [np.array(pair[side], np.int64) for pair in pairs] for side in (0, 1)
    )
    assert compute_local_alignment_scores(left_seqs, right_seqs, cells=60).tolist() == [
        reference_alignment(*pair) for pair in pairs
    ]


def test_word_hashes_ignore_case_punctuation_and_position():
    hashes, offsets = WordHasher()(["Été, ab—ba!", "", "x été AB  ba", "語語ab"])
    assert (
        offsets.tolist() == [0, 3, 3, 7, 10]
        and hashes[:3].tolist() == hashes[4:7].tolist()
    )
    assert hashes[7] == hashes[8] and hashes[9] == hashes[1] != hashes[2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    hit_indices = probe_bloom_filter(
        broadcast_bloom_filter(
            create_df(spark, "hash bigint", zip(hashes[:2000].tolist())), 2000
        ).value,
        hashes,
    )
    assert hit_indices[:2000].tolist() == list(range(2000)) and len(hit_indices) < 2020


def test_exact_and_edited_copies_get_full_alignment_score(spark):
    items = [generate_words(40, seed) for seed in range(100, 106)]
    copies = [
        items[0],
        [word.upper() + "," for word in items[1]],
        ["other" if i % 5 == 4 else word for i, word in enumerate(items[2])],
        [*items[3][:10], *items[3][14:30], "so", "to", "say", *items[3][30:]],
        items[4][10:28],
        items[5][10:16],
    ]
    texts = [
        f"{generate_sentence(300 * i, i)} {' '.join(copy)}\n{generate_sentence(100, 50 + i)}"
        for i, copy in enumerate(copies)
    ]
    clean_texts = [
        None,
        "",
        *[generate_sentence(500, seed) for seed in range(200, 240)],
    ]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches = find_contamination(
        create_documents_df(spark, texts + clean_texts), benchmark
    )
    scores = [
        reference_alignment(item, reference_tokenize(text))
        for item, text in zip(items[:5], texts)
    ]
    assert collect_sorted_tuples(matches) == [
        (i, i, score, score / 80) for i, score in enumerate(scores)
    ]


def test_handles_many_duplicates_stop_words_and_shared_boilerplate(spark):
    boilerplate = "which of these answers is right"
    items = [(i, f"{boilerplate} {generate_sentence(20, i)}") for i in range(40)]
    items += [
        (40, "to the of a and in the to of and"),
        (41, "to the"),
        (42, None),
        (43, ""),
    ]
    items += [(None, items[0][1]), items[0]]
    texts = [
        f"{generate_sentence(100_000, 77)} {items[40][1]}",
        f"{boilerplate} {generate_sentence(50, 78)}",
        *[items[0][1]] * 300,
    ]
    matches = collect_sorted_tuples(
        find_contamination(
            create_documents_df(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items)
        ),
        "doc_id",
        "item_id",
    )
    assert matches == [
        (0, 40),
        *[(doc_id, item_id) for doc_id in range(2, 302) for item_id in (None, 0)],
    ]


@pytest.mark.parametrize("sharing, broadcast_bytes", [(21, 10_000_000), (100, -1)])
def test_shared_passage_matches_every_item_containing_it(
    spark, sharing, broadcast_bytes
):
    # Build a synthetic reading passage, its questions and an edited copy of the passage.
    passage = generate_words(100, 1)
    items = [[*passage, *generate_words(10, 100 + i)] for i in range(sharing)]
    edited_passage = [
        "other" if i % 10 == 9 else word for i, word in enumerate(passage)
    ]
    contaminated_texts = [
        f"{generate_sentence(20, 2)} {' '.join(copy)}"
        for copy in (passage, edited_passage)
    ]
    docs = create_documents_df(
        spark,
        [
            *contaminated_texts,
            *[generate_sentence(500, seed) for seed in range(300, 320)],
        ],
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        matches = collect_sorted_tuples(
            find_contamination(docs, benchmark), "doc_id", "item_id", "score"
        )
        clean_ids = collect_sorted_tuples(drop_contaminated(docs, benchmark), "doc_id")
    assert matches == [
        (doc_id, item_id, reference_alignment(item, reference_tokenize(text)))
        for doc_id, text in enumerate(contaminated_texts)
        for item_id, item in enumerate(items)
    ]
    assert clean_ids == [(doc_id,) for doc_id in range(2, 22)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark):
    item_text = generate_sentence(30, 1)
    clean_text = generate_sentence(30, 2)
    rows = [
        (1, item_text, "x"),
        (1, clean_text, "x"),
        (1, clean_text, "x"),
        (None, item_text, "y"),
        (None, None, "y"),
    ]
    docs = create_df(spark, "doc_id bigint, text string, document string", rows)
    assert collect_sorted_tuples(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item_text)]))
    ) == [rows[4], rows[1], rows[2]]
    assert drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(rows)


def test_sample_data_matches_brute_force_search(spark):
    data_dir = get_data_dir("sf0.01")
    docs, items = (
        [
            (key, f" {' '.join(reference_tokenize(text))} ")
            for key, text, *_ in collect_sorted_tuples(read_table(spark, data_dir))
        ]
        for read_table in (read_documents, read_benchmark)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and collect_sorted_tuples(
            queries.leaked_benchmark_items(spark, data_dir), "doc_id", "item_id"
        )
        == expected
    )
