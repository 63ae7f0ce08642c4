"""Tests that approximate and iterative algorithms match exact results within their error bounds."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, when, xxhash64

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    timestamp_at,
    get_data_dir,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tillstream.jobs.pageviews import audits, ledger
from tillstream.jobs.pageviews import queries as pageviews
from tillstream.jobs.pageviews import sql as pageviews_sql
from tillstream.jobs.sales import heavy_items
from tillstream.jobs.sales import queries as sales
from tillstream.jobs.users import queries as users
from tillstream.streaming.replay import Replay


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "supplied":
        return get_data_dir("sf0.1")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_tables(tmp_dir, seed=4)
        if request.param == "odd"
        else write_tables(tmp_dir)
    )


def test_approx_url_visitors_within_tolerance(spark, data_dir):
    exact_sql = """SELECT arrival_ts::DATE, url, count(*), count(DISTINCT user_id) FROM page_views
        WHERE user_id IS NOT NULL AND NOT contains(url, 'bot') GROUP BY ALL"""
    estimates = collect_sorted_tuples(pageviews.approx_url_visitors(spark, data_dir))
    for actual, expected in zip(
        estimates, collect_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.02, abs=1
        )


def test_approx_rolling_active_users_within_tolerance(spark, data_dir):
    activity_sql = " UNION ".join(
        f"SELECT user_id, arrival_ts::DATE AS d FROM {name}"
        for name in users.ACTIVITY_TABLES
    )
    exact_sql = f"""WITH active AS (FROM ({activity_sql}) WHERE user_id IS NOT NULL)
        SELECT d, count(*), (SELECT count(DISTINCT user_id) FROM active week WHERE today.d - week.d BETWEEN 0 AND 6)
        FROM active today GROUP BY d"""
    estimates = collect_sorted_tuples(
        users.approx_rolling_active_users(spark, data_dir)
    )
    for actual, expected in zip(
        estimates, collect_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[0] == expected[0] and actual[1:] == pytest.approx(
            expected[1:], rel=0.02
        )


def test_delay_quantiles_within_rank_error(spark, data_dir):
    exact_sql = """SELECT date_trunc('hour', arrival_ts), list_sort(list(epoch_us(arrival_ts) - epoch_us(event_time)))
        FROM page_views WHERE event_time IS NOT NULL GROUP BY ALL"""
    estimates = collect_sorted_tuples(
        pageviews.approx_arrival_delay_quantiles(spark, data_dir)
    )
    for actual, (hour, delays) in zip(
        estimates, collect_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == (hour, len(delays), delays[-1])
        for value, quantile in zip(
            actual[3:], audits.DELAY_QUANTILES.values(), strict=True
        ):
            min_rank = math.floor((quantile - 0.002) * len(delays))
            max_rank = math.ceil((quantile + 0.002) * len(delays))
            assert value in delays[max(min_rank, 1) - 1 : max_rank]


def test_delay_quantiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    views_df = spark.range(10**6).select(
        timestamp_micros(lit(0)).alias("arrival_ts"),
        timestamp_micros(-col("id")).alias("event_time"),
    )
    [actual] = collect_sorted_tuples(
        audits.arrival_delay_quantiles(views_df), *audits.DELAY_QUANTILES
    )
    assert actual == pytest.approx((500_000, 950_000, 990_000), abs=2_000)


def test_seen_id_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_sql = f"""SELECT page_view_id, count(*) FILTER (arrival_ts >= '{pageviews.SUMMARY_CUTOFF}') AS tested,
        count(*) > tested FROM page_views WHERE page_view_id IS NOT NULL GROUP BY page_view_id HAVING tested > 0"""
    estimates = collect_sorted_tuples(pageviews.approx_seen_id_filter(spark, data_dir))
    pairs = list(
        zip(estimates, collect_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True)
    )
    assert all(
        actual[:2] == expected[:2] and actual[2] >= expected[2]
        for actual, expected in pairs
    )
    false_positive_flags = [actual[2] for actual, expected in pairs if not expected[2]]
    assert sum(false_positive_flags) <= 0.005 * len(false_positive_flags) + 2


def test_saved_filter_uses_under_three_bytes_per_id(spark, output):
    views_df = spark.range(10**6).select(
        xxhash64(col("id") % 500_000).alias("page_view_id")
    )
    ledger.summarize_seen_ids(views_df, output)
    assert sum(file.stat().st_size for file in Path(output).rglob("*")) < 3 * 500_000


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_sql = """SELECT arrival_ts::DATE AS d, item_id, count(*), (sum(count(*)) OVER (PARTITION BY d))::BIGINT
        FROM item_transactions WHERE item_id IS NOT NULL GROUP BY d, item_id"""
    exact_counts = {
        row[:2]: row[2:] for row in collect_sorted_tuples(run_sql(data_dir, exact_sql))
    }
    estimates = collect_sorted_tuples(sales.approx_heavy_items_stream(spark, data_dir))
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= {row[:2] for row in estimates}
    for day, item, estimate, day_total in estimates:
        count, total = exact_counts[day, item]
        assert (
            day_total == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.0025 * total
        )


def test_heavy_hitters_with_high_cardinality_input_across_restarts(spark, output):
    bucket = col("id") % 1000
    item_id_col = (
        when(bucket < 10, "heavy")
        .when(bucket < 14, "light")
        .otherwise(col("id").cast("string"))
    )
    sales_df = spark.range(100_000).select(
        "id", lit(timestamp_at(0)).alias("arrival_ts"), item_id_col.alias("item_id")
    )
    replay = Replay(spark, output).prepare("sales", sales_df, col("id") % 3)
    replay.play(
        lambda run: heavy_items.start_heavy_items(
            spark, replay.source("sales"), replay.output, run
        )
    )
    [(_, item_id, estimate, total)] = collect_sorted_tuples(
        heavy_items.read_heavy_items(spark, replay.output)
    )
    assert (item_id, total) == ("heavy", 100_000) and estimate == pytest.approx(
        1_000, abs=250
    )


def test_page_importance_matches_pagerank_power_iteration(spark, data_dir):
    scores = dict(collect_sorted_tuples(pageviews.page_importance(spark, data_dir)))
    assert list(scores) == [
        row[0]
        for row in collect_sorted_tuples(run_sql(data_dir, pageviews_sql.URL_COUNTERS))
    ]
    if not scores:
        return
    url_to_index = {url: index for index, url in enumerate(scores)}
    transitions = run_sql(data_dir, pageviews_sql.PAGE_TRANSITIONS).to_pydict()
    sources, targets = (
        [url_to_index[url] for url in transitions[column]]
        for column in ("from_url", "to_url")
    )
    pagerank = np.full(len(scores), 1 / len(scores))
    for _ in range(200):
        pagerank = np.bincount(
            targets, 0.85 * pagerank[sources] * transitions["probability"], len(scores)
        )
        pagerank += (1 - pagerank.sum()) / len(scores)
    np.testing.assert_allclose(list(scores.values()), pagerank, rtol=5e-7)
