import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_sentence
from tests.support import get_data_dir, create_df, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.configurations import solve_configuration_lp
from tillstream.llm.packing import assemble_sequences, pack_pieces
from tillstream.llm.packing_plan import plan_runs
from tillstream.llm.pieces import tokenize_and_split
from tillstream.llm.tables import BYTE_TOKENIZER, read_documents, get_tokenizer_path

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_round_trip_through_splitting_and_packing(spark, file):
    rng = random.Random(0)
    alphabet = [
        *"ab z  \n\t\r'1.é€語😀\x00\x1c\x85\xa0 ́",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [None, "", generate_sentence(400), " a" * 63, " a" * 64, " a" * 127]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    packed = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, texts), get_tokenizer_path(file), capacity=64
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    token_ids_by_doc = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(token_ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    assert list(token_ids_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_long_whitespace_run_is_fully_tokenized(spark):
    pieces = tokenize_and_split(
        create_documents_df(spark, [" " * 1_100_000 + "a"]),
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    assert (
        sum(length for (length,) in collect_sorted_tuples(pieces, "length"))
        == 1_100_001
    )


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9) | st.integers(1, 9)),
    st.integers(1, 20),
)
def test_plan_matches_length_histogram(histogram, num_groups):
    planned_counts = Counter()
    for run in plan_runs(histogram, 60, num_groups):
        assert (
            run.sequences > 0
            and 0
            <= run.free
            == 60 - sum(length * count for length, count in run.contents)
            < 60
        )
        for length, count in run.contents:
            planned_counts[length] += run.sequences * count
    assert planned_counts == histogram


def test_configuration_lp_beats_best_fit_decreasing_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}

    def count_sequences(small_share):
        return sum(
            run.sequences
            for run in plan_runs(histogram, 100, groups=5, small_share=small_share)
        )

    assert count_sequences(1) == 1100
    assert count_sequences(0.2) == 900


def test_plan_reuses_slack_from_rounding_up():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1.1, 20_000).astype(int) % 2048 + 1
    )
    runs = plan_runs(Counter(lengths.tolist()), 2048, groups=64)
    assert sum(run.sequences for run in runs) <= 1.001 * lengths.sum() / 2048


def test_configuration_lp_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    configurations, bin_counts = solve_configuration_lp(
        sizes, demand, 100, tolerance=1e-6
    )
    assert bin_counts @ configurations == pytest.approx(
        demand
    ) and bin_counts.sum() == pytest.approx(452.25)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = create_df(
        spark,
        LENGTHS_SCHEMA,
        [(i, 0, 30 if i % 3 else 1 + i % 100) for i in range(6000)],
    )
    columns = ("sequence_id", "offset", "length", "doc_id")
    packed = collect_sorted_tuples(pack_pieces(pieces, capacity=100), *columns)
    best_fit_baseline = plan_runs(Counter(row[2] for row in packed), 100, small_share=1)
    assert assert_contiguous_packing([row[:3] for row in packed], 100) <= 1.005 * sum(
        run.sequences for run in best_fit_baseline
    )
    assert (
        collect_sorted_tuples(
            pack_pieces(pieces.repartition(5), capacity=100), *columns
        )
        == packed
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(
            create_df(spark, LENGTHS_SCHEMA, [(1, 0, length), (2, 0, 5)]), capacity=100
        )


def test_sample_data_packs_with_minimal_padding(spark):
    rows = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    num_sequences = assert_contiguous_packing(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert num_sequences <= 1.005 * sum(row.length for row in rows) / 2048
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    texts = dict(
        collect_sorted_tuples(
            read_documents(spark, get_data_dir("sf0.01")), "doc_id", "text"
        )
    )
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )
