"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.support import (
    timestamp_at,
    create_df,
    sort_rows,
    settings,
    collect_sorted_tuples,
)
from tillstream.operators import bloom, graph, ordered
from tillstream.operators.asof import join_as_of
from tillstream.operators.frequent import find_most_frequent
from tillstream.operators.intervals import explode_batches
from tillstream.operators.lookup import join_skewed
from tillstream.operators.ordered import MIN_BUCKET_ROWS_CONF, OrderedRows
from tillstream.operators.pairs import frequent_pairs
from tillstream.operators.spacing import throttle_per_key
from tillstream.plans.lineage import Iterations


@hypothesis_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "a", None]), st.none() | st.integers(-9, 9)
        ),
        min_size=40,
    )
)
def test_running_aggregates_over_split_keys_match_sequential_scan(spark, pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    value = col("value")
    with settings(spark, {MIN_BUCKET_ROWS_CONF: 3}):
        by_key = OrderedRows.of(
            create_df(spark, "key string, position int, value int", rows),
            ["key"],
            ["position"],
        )
    result = by_key.with_columns(
        count=ordered.running_count(),
        sum_before=ordered.running_sum(value, include_current=False),
        max_before=ordered.running_max(value, include_current=False),
        least=ordered.running_min(value),
        last=ordered.nearest_non_null(value),
        upcoming=ordered.nearest_non_null(value, backward=True),
        previous=ordered.previous_row("value"),
        following=ordered.next_row("value"),
    )

    def drop_nulls(values):
        return [value for value in values if value is not None]

    def compute_expected_row(key, position, current):
        before = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position < position
        ]
        after = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position > position
        ]
        preceding = drop_nulls(before)
        prefix = drop_nulls([*before, current])
        suffix = drop_nulls([current, *after])
        neighbours = [
            {"value": frame[index]} if frame else None
            for frame, index in ((before, -1), (after, 0))
        ]
        nearest = [
            frame[index] if frame else None
            for frame, index in ((prefix, -1), (suffix, 0))
        ]
        extremes = max(preceding, default=None), min(prefix, default=None)
        return (
            key,
            position,
            current,
            len(before) + 1,
            sum(preceding),
            *extremes,
            *nearest,
            *neighbours,
        )

    assert by_key.is_split
    assert collect_sorted_tuples(result.rows) == sort_rows(
        compute_expected_row(*row) for row in rows
    )


def test_hot_key_numbering_is_spread_across_tasks_after_repartition_by_key(spark):
    key = when(col("id") % 10 == 0, col("id")).otherwise(-1)
    df = spark.range(200_000).withColumn("key", key).repartition("key")
    with settings(
        spark,
        {
            MIN_BUCKET_ROWS_CONF: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered_df = (
            OrderedRows.of(df, ["key"], ["id"])
            .with_columns(number=ordered.running_count())
            .rows
        )
        partition_stats = collect_sorted_tuples(
            numbered_df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("number"))
        )
    assert max(max_number for _, _, max_number in partition_stats) == 180_000
    assert max(count for _, count, _ in partition_stats) < 50_000


def test_hot_key_can_be_split_into_thousands_of_buckets(spark):
    df = spark.range(200_000).withColumn("key", lit("hot"))
    with settings(
        spark,
        {
            MIN_BUCKET_ROWS_CONF: 1,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 2_000,
        },
    ):
        by_key = OrderedRows.of(df, ["key"], ["id"])
    numbered = by_key.with_columns(number=ordered.running_count()).with_columns(
        before=ordered.previous_row("number")
    )
    assert numbered.rows.where(col("before.number") == col("id")).count() == 199_999


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    key = when(col("id") % 10 == 0, col("id")).otherwise(-1)
    df = spark.range(200_000, numPartitions=16).withColumn("key", key)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
        partition_stats = collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).agg(
                F.count("*"), F.max(col("id") + col("count"))
            )
        )
    assert sum(count for _, count, _ in partition_stats) == 200_000
    assert max(count for _, count, _ in partition_stats) < 50_000


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_match(spark, forward):
    rng = random.Random(1)
    schema = "key string, time int, tie int"
    left_rows, right_rows = (
        [
            (rng.choice(["hot"] * 4 + ["a", None]), rng.randrange(40), n)
            for n in range(80)
        ]
        for _ in range(2)
    )
    input_dfs = create_df(spark, schema, left_rows), create_df(
        spark, schema, right_rows
    )
    with settings(spark, {MIN_BUCKET_ROWS_CONF: 4}):
        joined_df = join_as_of(*input_dfs, "key", "time", "tie", forward=forward)

    def find_nearest(key, time):
        key_matches = [
            (right_time, tie)
            for right_key, right_time, tie in right_rows
            if key is not None and right_key == key
        ]
        candidates = [
            (right_time, tie)
            for right_time, tie in key_matches
            if (right_time >= time if forward else right_time <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    assert collect_sorted_tuples(joined_df, "tie", "match.tie") == [
        (tie, find_nearest(key, time)) for key, time, tie in left_rows
    ]


def test_throttle_matches_sequential_scan_over_many_intervals(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, n]), n, timestamp_at(rng.randrange(600)))
        for n in range(900)
    ]
    next_allowed_ts, expected = {}, []
    for key, seq, arrival in sorted(rows, key=lambda row: (row[2], row[1])):
        if arrival >= next_allowed_ts.get(key, arrival):
            next_allowed_ts[key] = arrival + timedelta(seconds=10)
            expected.append((key, seq, arrival))
    with_duplicates_df = create_df(
        spark, "id int, seq bigint, arrival_ts timestamp", rows + rows[:9]
    )
    with Iterations() as iterations:
        assert collect_sorted_tuples(
            throttle_per_key(with_duplicates_df, "id", 10, iterations)
        ) == sorted(expected)


@pytest.mark.parametrize(
    ("arrivals", "kept"),
    [
        pytest.param([], [], id="no rows"),
        pytest.param(
            [(None, 0), (None, 5), (None, 50), (1, 5), (1, 50)],
            [0, 3, 4],
            id="null keys",
        ),
        pytest.param(
            [(1, 0), (1, None), (1, None), (1, 50), (2, None)], [1, 4], id="null times"
        ),
        pytest.param(
            [(1, 0), (1, 0), (1, 10), (1, 10), (2, 10)], [0, 2, 4], id="equal times"
        ),
    ],
)
def test_throttle_handles_edge_cases_with_duplicate_rows(spark, arrivals, kept):
    rows = [
        (key, seq, None if second is None else timestamp_at(second), None)
        for seq, (key, second) in enumerate(arrivals)
    ]
    duplicated_df = create_df(
        spark, "id int, seq bigint, arrival_ts timestamp, text string", rows * 2
    )
    with Iterations() as iterations:
        assert collect_sorted_tuples(
            throttle_per_key(duplicated_df, "id", 10, iterations)
        ) == [rows[seq] for seq in kept]


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(3).sample([f"n{number}" for number in range(400)], 400)
    chain, star = nodes[:300], nodes[300:]
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        ("alone", "alone"),
        ("alone", None),
    ]
    expected = [
        (node, min(component)) for component in (chain, star) for node in component
    ]
    assert collect_sorted_tuples(
        graph.connected_components(
            create_df(spark, "src string, dst string", edges * 2)
        )
    ) == sorted(expected)


def test_nearest_sources_match_bfs_from_each_source(spark):
    rng = random.Random(4)
    edges, sources = [(rng.randrange(60), rng.randrange(70)) for _ in range(130)], [
        3,
        5,
        8,
    ]
    edges += itertools.pairwise([3, *range(100, 400), 100])
    distances_by_node = defaultdict(list)
    for source in sources:
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            for node in frontier:
                distances_by_node[node].append((hops, source))
            visited |= frontier
            frontier, hops = {
                dst for src, dst in edges if src in frontier
            } - visited, hops + 1
    result_df = graph.find_nearest_sources(
        create_df(spark, "src int, dst int", edges),
        create_df(spark, "node int", zip(sources)),
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, *min(distances)) for node, distances in distances_by_node.items()
    )


def test_three_cycles_are_found_once_in_each_direction(spark):
    rng = random.Random(5)
    skewed_nodes = [0] * 12 + list(range(12))
    edges = {
        (rng.randrange(2), rng.choice(skewed_nodes), rng.choice(skewed_nodes))
        for _ in range(400)
    }
    expected = [
        (day, [a, b, c])
        for day, (a, b, c) in itertools.product(
            range(2), itertools.permutations(range(12), 3)
        )
        if a < min(b, c) and {(day, a, b), (day, b, c), (day, c, a)} <= edges
    ]
    cycles_df = graph.find_three_cycles(
        create_df(spark, "day int, src int, dst int", edges), within="day"
    )
    assert expected and collect_sorted_tuples(cycles_df, "day", "legs.src") == expected


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_pagerank_matches_closed_form_solution(spark, broadcast_limit):
    # Node 2 is a dangling node, 3 and 4 form a rank sink, 5 has only a self-loop, and 6 is isolated.
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (1, 1, 2),
        (1, 3, 1),
        (3, 4, 1),
        (4, 3, 1),
        (5, 5, 9),
    ]
    transition_matrix = np.zeros((7, 7))
    for src, dst, weight in edges:
        transition_matrix[dst, src] = weight / sum(
            edge_weight for edge_src, _, edge_weight in edges if edge_src == src
        )
    exact_scores = np.linalg.solve(np.eye(7) - 0.6 * transition_matrix, np.ones(7))
    nodes_df = spark.range(7).toDF("node")
    edges_df = create_df(spark, "src long, dst long, weight int", edges)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        scores_df = graph.pagerank(nodes_df, edges_df, damping=0.6)
    assert [score for _, score in collect_sorted_tuples(scores_df)] == pytest.approx(
        exact_scores / exact_scores.sum(), rel=2e-7
    )


def test_pagerank_is_exact_when_hub_edges_are_salted(spark, monkeypatch):
    monkeypatch.setattr(graph, "_MOVES_PER_SALT", 4)
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [
        (leaf, 0, 1) for leaf in range(1, 20)
    ]
    transition_matrix = np.zeros((30, 30))
    transition_matrix[:, 0], transition_matrix[0, 1:20] = (
        np.arange(30) / sum(range(30)),
        1,
    )
    exact_scores = np.linalg.solve(np.eye(30) - 0.2 * transition_matrix, np.ones(30))
    nodes_df = spark.range(30).toDF("node")
    edges_df = create_df(spark, "src long, dst long, weight int", edges)
    scores_df = graph.pagerank(nodes_df, edges_df, damping=0.2)
    assert [score for _, score in collect_sorted_tuples(scores_df)] == pytest.approx(
        exact_scores / exact_scores.sum(), rel=2e-7
    )


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs_are_exact_when_large_baskets_are_handled_separately(
    spark, min_count
):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [30, 28, 20, 12, 12, 9] + [1, 2, 3, 4] * 8
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items_df = create_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )
    assert (
        collect_sorted_tuples(frequent_pairs(basket_items_df, min_count, block_items=4))
        == expected
    )


def test_most_frequent_is_exact_despite_bucket_collisions(spark):
    values = [str(number) for number in range(3000)] + ["2999", "17", "17"]
    df = create_df(
        spark,
        "kind int, value string",
        [(0, value) for value in values] + [(1, "only")],
    )
    expected = [(0, "0", 1, 3), (0, "17", 3, 1), (0, "2999", 2, 2), (1, "only", 1, 1)]
    assert (
        collect_sorted_tuples(find_most_frequent(df, "kind", "value", k=3, buckets=256))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-40_000, 40_000)
    probed_df = bloom.probe_filter(
        keys_df, "id", bloom.build_filter(keys_df.where("id % 2 = 0"), "id"), "found"
    )
    hit_counts = dict(
        collect_sorted_tuples(
            probed_df.groupBy(col("id") % 2 == 0).agg(count_if("found"))
        )
    )
    assert hit_counts[True] == 40_000 and hit_counts[False] < 200


def test_explode_batches_has_no_gaps_or_overlaps_between_chunks(spark):
    intervals_df = create_df(
        spark,
        "first timestamp, last timestamp",
        [
            (timestamp_at(0), timestamp_at(50_000)),
            (timestamp_at(10), timestamp_at(8)),
            (timestamp_at(0), None),
        ],
    )
    batches_df = explode_batches(intervals_df, col("first"), col("last"), 2, "batch_ts")
    assert collect_sorted_tuples(batches_df, "batch_ts") == [
        (timestamp_at(second),) for second in range(0, 50_001, 2)
    ]
