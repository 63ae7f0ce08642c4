"""Tests for per-user top-k inner product search, including a brute-force comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_arrow_table, create_df, collect_sorted_tuples
from tillstream.operators import inner_products


@pytest.mark.parametrize(
    ("user_count", "item_count", "block_rows"),
    [(600, 9000, 5000), (7, 6, 2), (3, 0, 2)],
)
def test_top_k_items_matches_brute_force(spark, user_count, item_count, block_rows):
    rng = np.random.default_rng(0)
    # Integer factors give exact products, many ties and some zero vectors.
    user_factors = rng.integers(-2, 3, (user_count, 3))
    item_factors = rng.integers(0, 4, (item_count, 3)) * rng.integers(
        1, 5, (item_count, 1)
    )
    excluded_mask = rng.random((user_count, item_count)) < 0.01
    excluded_mask[0], excluded_mask[1, 2:] = True, True
    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        ranked_items = np.argsort(-scores, kind="stable")
        expected += [
            (user, rank, item, scores[item])
            for rank, item in enumerate(
                ranked_items[~excluded_mask[user, ranked_items]][:5], 1
            )
        ]

    factor_dfs = [
        create_df(spark, "id int, features array<float>", enumerate(factors.tolist()))
        for factors in (user_factors, item_factors)
    ]
    excluded_df = create_df(
        spark, "user long, item long", np.argwhere(excluded_mask).tolist()
    )
    actual_df = inner_products.top_k_items(*factor_dfs, excluded_df, 5, block_rows)
    assert collect_sorted_tuples(actual_df, "user", "rank", "item", "score") == expected


def test_low_norm_items_are_pruned_before_scoring(monkeypatch):
    score_counts = []
    original_admit = inner_products._admit

    def admit_spy(scores, *args):
        score_counts.append(scores.size)
        original_admit(scores, *args)

    monkeypatch.setattr(inner_products, "_admit", admit_spy)
    item_rows = [
        {"user": None, "item": item, "features": [item, 1.0]} for item in range(50_000)
    ]
    tile = pa.Table.from_pylist(
        [{"user": 0, "item": None, "features": [1.0, 0.0]}, *item_rows]
    )
    assert inner_products._top_k_in_tile(tile, 2)["item"].to_pylist() == [
        49_999,
        49_998,
    ]
    assert sum(score_counts) < 5_000


@pytest.mark.parametrize("item_count", [17, 197, 2051])
def test_rounding_error_does_not_affect_tie_breaking_for_identical_factors(
    spark, item_count
):
    item_vector, *user_vectors = np.random.default_rng(1).normal(size=(84, 64)).tolist()
    user_rows = [(user, None, vector) for user, vector in enumerate(user_vectors)]
    item_rows = [(None, item, item_vector) for item in range(item_count)]
    tile = create_arrow_table(
        "user int, item int, features array<float>", user_rows + item_rows
    )
    assert inner_products._top_k_in_tile(tile, 3)["item"].to_pylist() == [
        0,
        1,
        2,
    ] * len(user_rows)
