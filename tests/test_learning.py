"""Tests for the ML jobs, covering model quality on held-out data and data leakage."""

import itertools
import shutil
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    timestamp_at,
    get_data_dir,
    create_df,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tillstream import schemas
from tillstream.jobs.learning import classifiers, queries, recommendations
from tillstream.jobs.learning.logistic import LogisticModel, with_scores
from tillstream.sources.files import Location
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import MICRO_BATCH_BYTES_CONF, Replay

CUTOFF = f"'{queries.TRAINING_CUTOFF}'"
ML_QUERIES = [
    queries.bot_user_classifier,
    queries.fraud_user_classifier,
    queries.cart_conversion_model,
    queries.item_recommendations,
    queries.item_demand_forecast,
    queries.user_segments,
    queries.online_payment_risk_stream,
]


@pytest.fixture(scope="module")
def supplied():
    return get_data_dir("sf0.1")


def compute_roc_auc(predictions: pd.DataFrame, score_col: str) -> float:
    positives = predictions.label.sum()
    negatives = (~predictions.label).sum()
    return (
        (
            predictions[score_col].rank()[predictions.label].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )


def copy_with_table_overrides(data_dir, target_dir, **sql_by_table):
    """Copy a data directory, replacing each named table with the result of its SQL query."""
    shutil.copytree(data_dir, target_dir)
    for name, statement in sql_by_table.items():
        pq.write_table(run_sql(data_dir, statement), target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.mark.parametrize(
    ("query", "label", "table"),
    [
        (queries.bot_user_classifier, "is_bot", "page_views"),
        (queries.fraud_user_classifier, "is_fraud", "payments"),
    ],
)
def test_classifiers_meet_auc_threshold_on_held_out_users(
    spark, supplied, query, label, table
):
    scores = query(spark, supplied).toArrow()
    counts_sql = f"SELECT user_id, count(DISTINCT seq) FROM {table} WHERE user_id IS NOT NULL GROUP BY user_id"
    assert collect_sorted_tuples(scores.select([0, 1])) == collect_sorted_tuples(
        run_sql(supplied, counts_sql)
    )
    ground_truth = run_sql(
        supplied,
        f"SELECT user_id, {label} AS label FROM user_labels WHERE held_out AND label IS NOT NULL",
    )
    assert (
        compute_roc_auc(
            scores.to_pandas().merge(ground_truth.to_pandas()), scores.column_names[2]
        )
        > 0.9
    )


def test_saved_model_reproduces_scores_and_ignores_held_out_labels(
    spark, tmp_path, output
):
    data_dir = write_edge_case_tables(tmp_path / "odd", seed=5)
    views_df = read_table(spark, data_dir, "page_views")
    labels_df = read_table(spark, data_dir, "user_labels")
    scores = dict(
        collect_sorted_tuples(
            classifiers.score_bots(views_df, labels_df, output), "user_id", "bot_score"
        )
    )
    classifiers.score_bots(
        views_df,
        labels_df.selectExpr("user_id", "is_bot != held_out AS is_bot", "held_out"),
        output,
    )
    rescored_df = with_scores(
        classifiers.build_browsing_features(views_df), output, "bot_score"
    )
    assert len(set(scores.values())) > 1
    assert dict(
        collect_sorted_tuples(rescored_df, "user_id", "bot_score")
    ) == pytest.approx(scores)


def test_single_class_training_gives_constant_scores(spark):
    train_df = create_df(
        spark, "label boolean, size double", [(True, 1.0), (True, 2.0)]
    )
    assert (
        collect_sorted_tuples(
            train_df.select(LogisticModel.fit(train_df, ["size"]).probability())
        )
        == [(pytest.approx(0.75),)] * 2
    )


def test_cart_conversion_model_meets_auc_threshold_after_cutoff(spark, supplied):
    ground_truth_sql = f"""SELECT *, EXISTS (FROM item_transactions sale WHERE sale.user_id = cases.user_id AND amount > 0
            AND arrival_ts BETWEEN first_add AND first_add + INTERVAL 1 HOUR) AS label
        FROM (SELECT user_id, arrival_ts::DATE AS arrival_day, min(arrival_ts) AS first_add FROM cart_events
            WHERE kind = 'add' AND user_id IS NOT NULL AND arrival_ts >= {CUTOFF} GROUP BY ALL) cases"""
    scores = queries.cart_conversion_model(spark, supplied).toArrow()
    ground_truth = run_sql(supplied, ground_truth_sql)
    assert collect_sorted_tuples(scores.select([0, 1, 2])) == collect_sorted_tuples(
        ground_truth.select([0, 1, 2])
    )
    assert (
        compute_roc_auc(scores.to_pandas().merge(ground_truth.to_pandas()), "buy_score")
        > 0.72
    )


def test_cart_conversion_scores_do_not_leak_future_data(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path / "odd", seed=1)
    cutoff = timestamp_at(6 * 86_400).date()
    scores = collect_sorted_tuples(
        queries.cart_conversion_model(spark, data_dir, cutoff),
        "first_add_ts",
        "user_id",
        "buy_score",
    )
    as_of_ts = scores[len(scores) // 2][0]
    overrides = {
        name: f"FROM {name} WHERE arrival_ts <= '{as_of_ts}'"
        for name in ("cart_events", "item_transactions")
    }
    as_of_scores_df = queries.cart_conversion_model(
        spark,
        copy_with_table_overrides(data_dir, tmp_path / "known", **overrides),
        cutoff,
    )
    expected = [score for first_add_ts, _, score in scores if first_add_ts <= as_of_ts]
    assert len(set(expected)) > 1
    assert [
        row[2]
        for row in collect_sorted_tuples(
            as_of_scores_df, "first_add_ts", "user_id", "buy_score"
        )
    ] == pytest.approx(expected)


def test_recommendations_beat_popularity_baseline(spark, supplied):
    purchases_sql = f"""SELECT DISTINCT arrival_ts < {CUTOFF}, user_id, item_id FROM item_transactions
        WHERE amount > 0 AND user_id IS NOT NULL AND item_id IS NOT NULL"""
    buyers_by_item = defaultdict(set)
    held_out_pairs = set()
    for is_training, user, item in collect_sorted_tuples(
        run_sql(supplied, purchases_sql)
    ):
        if is_training:
            buyers_by_item[item].add(user)
        else:
            held_out_pairs.add((user, item))
    users = set().union(*buyers_by_item.values())
    popular_items = sorted(
        buyers_by_item, key=lambda item: (-len(buyers_by_item[item]), item)
    )
    baseline_pairs = set()
    for user in users:
        baseline_pairs.update(
            itertools.islice(
                (
                    (user, item)
                    for item in popular_items
                    if user not in buyers_by_item[item]
                ),
                10,
            )
        )

    recommended_rows = collect_sorted_tuples(
        queries.item_recommendations(spark, supplied)
    )
    recommended_pairs = {
        (user, item)
        for user, _, item, _ in recommended_rows
        if item in buyers_by_item and user not in buyers_by_item[item]
    }
    assert [row[:2] for row in recommended_rows] == list(
        itertools.product(sorted(users), range(1, 11))
    )
    assert len(recommended_pairs) == len(recommended_rows)
    assert all(
        a[3] >= b[3] for a, b in itertools.pairwise(recommended_rows) if a[0] == b[0]
    )
    assert len(recommended_pairs & held_out_pairs) > 1.6 * len(
        baseline_pairs & held_out_pairs
    )


def test_recommends_remaining_items_when_user_bought_most_of_catalog(spark):
    purchases = [("all", str(item)) for item in range(30)] + [
        ("other", "x"),
        ("other", "y"),
    ]
    sales = [
        (seq, timestamp_at(seq), *pair, Decimal(1))
        for seq, pair in enumerate(purchases)
    ]
    recommended_df = recommendations.recommend_items(
        create_df(spark, schemas.ITEM_TRANSACTIONS, sales)
    )
    recommended_pairs = collect_sorted_tuples(recommended_df, "user_id", "item_id")
    assert (
        recommended_pairs[:2] == [("all", "x"), ("all", "y")]
        and len(recommended_pairs) == 12
    )


def test_users_with_skewed_purchase_counts_are_ranked_in_one_pass_without_cross_join(
    spark, monkeypatch, capsys
):
    original_materialize = recommendations.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(recommendations, "materialize", explain_and_materialize)
    purchases = [
        (str(count), str(item)) for count in (1, 20, 70) for item in range(count)
    ]
    sales = [
        (seq, timestamp_at(seq), *pair, Decimal(1))
        for seq, pair in enumerate(purchases)
    ]
    assert (
        recommendations.recommend_items(
            create_df(spark, schemas.ITEM_TRANSACTIONS, sales)
        ).count()
        == 20
    )
    plan = capsys.readouterr().out
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and plan.count("InArrow") == 1
    )


def test_forecast_beats_naive_last_day_baseline(spark, supplied):
    baseline_sql = f"""SELECT item_id, DATE {CUTOFF} + ahead AS forecast_day,
            count(*) FILTER (arrival_ts::DATE = DATE {CUTOFF} + ahead),
            count(*) FILTER (arrival_ts::DATE = DATE {CUTOFF} - 1)
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS ahead FROM item_transactions WHERE amount > 0 AND item_id IS NOT NULL)
        GROUP BY ALL HAVING min(arrival_ts) < {CUTOFF}"""
    forecasts = collect_sorted_tuples(
        queries.item_demand_forecast(spark, supplied),
        "item_id",
        "forecast_day",
        "actual",
        "forecast",
    )
    baseline = collect_sorted_tuples(run_sql(supplied, baseline_sql))
    assert [row[:3] for row in forecasts] == [row[:3] for row in baseline]
    assert sum(abs(row[2] - row[3]) for row in forecasts) < 0.75 * sum(
        abs(row[2] - row[3]) for row in baseline
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_user_segments_converge_with_low_within_cluster_variance(spark, scale):
    rows = np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(
                queries.user_segments(spark, get_data_dir(scale))
            )
        ]
    )
    features = np.log1p(rows[:, :4])
    assignments = rows[:, 4]
    assert set(assignments) == set(range(6))
    centroids = np.array(
        [features[assignments == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    nearest_cluster_ids = (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == assignments).mean() > 0.98
    assert ((features - centroids[assignments]) ** 2).sum() < 0.33 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_online_risk_model_meets_auc_threshold_using_only_blocklist_labels(
    spark, supplied
):
    scores = queries.online_payment_risk_stream(spark, supplied).toArrow().to_pandas()
    assert sorted(scores.seq) == [
        seq
        for (seq,) in collect_sorted_tuples(
            run_sql(supplied, "SELECT seq FROM payments")
        )
    ]
    training_days = (scores.learned_until - scores.learned_until.min()).dt.days
    assert (
        scores.risk_score.between(0, 1).all()
        and scores[training_days == 0].risk_score.nunique() == 1
    )
    ground_truth = run_sql(
        supplied,
        "SELECT user_id, is_fraud AS label FROM user_labels WHERE is_fraud IS NOT NULL",
    )
    assert (
        compute_roc_auc(
            scores[training_days >= 7].merge(ground_truth.to_pandas()), "risk_score"
        )
        > 0.8
    )


def test_risk_scores_are_unaffected_by_micro_batch_size_and_write_failure(
    spark, tmp_path, monkeypatch
):
    payments = [
        (
            n,
            timestamp_at(7000 * n),
            "abcde"[n * n % 5] if n % 9 else None,
            "z",
            Decimal(n % 7),
        )
        for n in range(45)
    ]
    data_dir = write_tables(
        tmp_path,
        payments=payments,
        blocked_users=[("a", None), ("e", timestamp_at(100_000))],
    )
    expected = collect_sorted_tuples(
        queries.online_payment_risk_stream(spark, data_dir), "seq", "risk_score"
    )
    original_move_to = Location.move_to
    original_play = Replay.play
    failed_paths = []

    def fail_model_commit_once(staged, target):
        if "/model/0000000003" in target.path and not failed_paths:
            failed_paths.append(target.path)
            raise OSError("the disk was full for a moment")
        original_move_to(staged, target)

    def play_and_resume(replay, start):
        with pytest.raises(StreamingQueryException, match="disk was full"):
            original_play(replay, start)
        original_play(replay, start)

    monkeypatch.setattr(Location, "move_to", fail_model_commit_once)
    monkeypatch.setattr(Replay, "play", play_and_resume)
    with settings(spark, {MICRO_BATCH_BYTES_CONF: 700}):
        actual = collect_sorted_tuples(
            queries.online_payment_risk_stream(spark, data_dir), "seq", "risk_score"
        )
    assert len({score for _, score in expected}) > 20
    assert actual == [(seq, pytest.approx(score, rel=1e-9)) for seq, score in expected]


@pytest.mark.parametrize("query", ML_QUERIES, ids=lambda query: query.__name__)
def test_handles_empty_and_single_row_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path / "empty")).isEmpty()
    single_row_dir = write_tables(
        tmp_path / "single",
        page_views=[(0, timestamp_at(0), None, "a", None, None)],
        payments=[(0, timestamp_at(0), "a", "a", Decimal(-1))],
        item_transactions=[(0, timestamp_at(0), "a", "x", Decimal(1))],
        cart_events=[(0, timestamp_at(11 * 86_400), "a", "add")],
    )
    assert None not in itertools.chain(
        *collect_sorted_tuples(query(spark, single_row_dir))
    )
