import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_sentence,
    generate_words,
)
from tests.support import get_data_dir, create_df, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.bit_planes import find_close_pairs
from tillstream.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tillstream.llm.tables import read_documents


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_close_pairs(fingerprints, radius: int):
    fingerprints = np.array(fingerprints, np.uint64)
    return zip(
        *np.nonzero(
            np.tril(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, -1
            )
        )
    )


def generate_clustered_fingerprints(
    count: int, num_clusters: int, max_bit_flips: int
) -> list[int]:
    rng = random.Random(count)
    centres = rng.choices([rng.getrandbits(64) for _ in range(num_clusters)], k=count)
    return list(
        {
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
            )
            for centre in centres
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_plane_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = np.array(
        generate_clustered_fingerprints(3000, 30, 6) * 2, np.uint64
    )[:4000]
    boundaries = np.array([0, 1, 2, 65, 128, 130, 700])
    bucket_starts = boundaries[
        np.searchsorted(boundaries, np.arange(len(fingerprints)), side="right") - 1
    ]
    actual = [
        pair
        for later, earlier in find_close_pairs(fingerprints, bucket_starts, radius)
        for pair in zip(later, earlier)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in brute_force_close_pairs(fingerprints, radius)
        if bucket_starts[i] == bucket_starts[j]
    ]


@pytest.mark.parametrize("bucket_rows", [16_384, 150])
def test_splitting_skewed_buckets_preserves_connected_components(spark, bucket_rows):
    # A third of the fingerprints share their top 36 bits, so their bucket must be split twice.
    fingerprints = [
        *generate_clustered_fingerprints(1000, 40, 4),
        *{
            value | (2**36 - 1) << 28
            for value in generate_clustered_fingerprints(600, 40, 8)
        },
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = link_fingerprints(
        create_df(spark, "fingerprint bigint", zip(signed_fingerprints)),
        bucket_rows=bucket_rows,
    )
    index = {value: i for i, value in enumerate(signed_fingerprints)}
    actual = reference_connected_components(
        len(fingerprints),
        [(index[src], index[dst]) for src, dst in collect_sorted_tuples(edges_df)],
    )
    assert actual == reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 3)
    )


def test_edge_case_texts_and_edit_chains_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one  two",
        "ONE\x0btwo",
        "É a b",
        "é a b",
        "a\xa0b c",
        generate_sentence(40_000),
    ]
    edited_words = generate_words(600)
    for step in range(60):
        edited_words[step * 10] = "changed"
        texts.append(" ".join(edited_words))
    fingerprints = [reference_simhash(text) for text in texts]
    groups = collect_by_doc_id(near_duplicate_groups(create_documents_df(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in groups] == fingerprints
    assert [row["component_id"] for row in groups] == reference_connected_components(
        len(texts), brute_force_close_pairs(fingerprints, 3)
    )


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a = generate_sentence(200, 1)
    b = generate_sentence(200, 2)
    c = generate_sentence(200, 3)
    rows = [
        (None, a, "x"),
        (7, a, "y"),
        (7, a, "x"),
        (9, a.upper(), "x"),
        (7, b, "x"),
        (None, c, "x"),
        (None, c, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id bigint, text string, row string", rows)
    )
    assert (
        set(collect_sorted_tuples(deduplicated_df))
        == {(7, a, "x"), (7, b, "x"), (None, c, "x")}
        and deduplicated_df.count() == 3
    )


def test_sample_documents_match_brute_force(spark):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            read_documents(spark, get_data_dir("sf0.001")), "doc_id", "text"
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        len(doc_ids), brute_force_close_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root])
        for doc_id, value, root in zip(doc_ids, fingerprints, roots)
    ]
    assert (
        collect_sorted_tuples(queries.near_duplicates(spark, get_data_dir("sf0.001")))
        == expected
    )
