"""Tests for physical plan properties that affect performance on large inputs."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import (
    timestamp_at,
    get_data_dir,
    deliver,
    create_df,
    messages,
    settings,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.pageviews import cleaning
from tillstream.jobs.pageviews import queries as pageviews
from tillstream.jobs.pageviews.cleaning_stream import (
    read_cleaned_views,
    start_page_view_cleaning,
)
from tillstream.jobs.pageviews.ledger import merge_url_counters
from tillstream.jobs.payments import queries as payments
from tillstream.jobs.payments.screening import drop_blocked
from tillstream.jobs.sales import queries as sales
from tillstream.jobs.sales.addresses import join_within_batches
from tillstream.jobs.sessions import queries as sessions
from tillstream.jobs.topics import queries as topics
from tillstream.operators.graph import pagerank
from tillstream.operators.ordered import MIN_BUCKET_ROWS_CONF
from tillstream.operators.pairs import frequent_pairs
from tillstream.operators.spacing import throttle_per_key
from tillstream.plans import lineage
from tillstream.sources.stored import AppendTable, KeyedTable
from tillstream.sources.tables import read_table, stream_files
from tillstream.streaming.run import await_termination
from tillstream.streaming.sinks import Quarantine


def get_final_plan(df):
    """Execute a query and return its final adaptive query execution (AQE) plan as a string."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan().toString()


def get_shuffle_schemas(plan):
    """Return the schemas of all shuffle exchanges in a physical plan as a single string."""
    child_schemas = "".join(
        get_shuffle_schemas(plan.children().apply(index))
        for index in range(plan.children().size())
    )
    return child_schemas + (
        plan.schema().catalogString() if plan.nodeName() == "Exchange" else ""
    )


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        query(spark, get_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        pageviews.strict_order_cleaning,
        pageviews.page_visits,
        pageviews.purchase_attribution,
        pageviews.high_rate_visitors,
        pageviews.trending_urls,
        payments.payment_running_balance,
        payments.payment_round_trips,
        sales.items_bought_together,
        sessions.open_session_snapshots,
        topics.offset_ranges,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, plan_of, query):
    with settings(spark, {MIN_BUCKET_ROWS_CONF: 8}):
        plan = plan_of(query)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (pageviews.page_visits, "page_views"),
        (sessions.session_common_endings, "user_events"),
    ],
)
def test_splitting_hot_keys_adds_no_input_scans(spark, query, table):
    split_conf = {
        MIN_BUCKET_ROWS_CONF: 4,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 64,
    }
    with settings(spark, split_conf | {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(query(spark, get_data_dir("sf0.001")))
    assert "_is_hot" in plan and plan.count(f"{table}.parquet") == 1


def test_skewed_sales_join_is_spread_across_tasks_without_exploding_addresses(spark):
    def create_skewed_df(count, is_hot):
        user = when(is_hot, "hot").otherwise(col("id").cast("string")).alias("user_id")
        columns = [
            col("id").alias("seq"),
            lit(timestamp_at(0)).alias("arrival_ts"),
            user,
        ]
        return spark.range(count, numPartitions=16).select(*columns)

    addresses_df = create_skewed_df(1000, col("id") == 0).withColumn(
        "street", lit("Elm Street")
    )
    sales_df = create_skewed_df(200_000, col("id") >= 1000).withColumn("amount", lit(1))
    size_limits = {
        "advisoryPartitionSizeInBytes": "16k",
        "skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    aqe_conf = {
        f"spark.sql.adaptive.{name}": size for name, size in size_limits.items()
    }
    with settings(spark, aqe_conf | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_within_batches(addresses_df, sales_df)
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.max("txn_seq")
        )
        rows_per_partition = [
            count for _, count, _ in collect_sorted_tuples(partition_stats_df)
        ]
        assert "Generate" not in get_final_plan(joined_df)
    assert sum(rows_per_partition) == 199_999 and max(rows_per_partition) < 30_000


def test_candidate_pairs_are_never_materialized(spark, tmp_path, monkeypatch):
    work_dirs = (f"{tmp_path}/{index}" for index in itertools.count())
    monkeypatch.setattr(lineage, "work_folder", lambda *_: next(work_dirs))
    basket_items_df = spark.range(4 * 200).selectExpr(
        "id % 4 AS basket", "id DIV 4 AS item"
    )
    assert frequent_pairs(basket_items_df, min_count=3).count() == 200 * 199 // 2
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 4 * 200
    )


def test_throttle_materializes_only_repeated_key_timestamps_and_shuffles_full_rows_once(
    spark, tmp_path, monkeypatch
):
    work_dirs = (f"{tmp_path}/{index}" for index in itertools.count())
    monkeypatch.setattr(lineage, "work_folder", lambda *_: next(work_dirs))
    views_df = create_df(
        spark,
        schemas.PAGE_VIEWS,
        [
            (n, timestamp_at(n), n % 997, "ann", "/", timestamp_at(0))
            for n in range(1000)
        ],
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), lineage.Iterations() as iterations:
        throttled_df = throttle_per_key(views_df, "page_view_id", 10, iterations)
        assert throttled_df.count() == 1000
        assert (
            get_shuffle_schemas(
                throttled_df._jdf.queryExecution().executedPlan().executedPlan()
            ).count("url:")
            == 1
        )
        file_metadata = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert sum(metadata.num_rows for metadata in file_metadata) < 30 and not any(
        "url" in metadata.schema.names for metadata in file_metadata
    )


def test_pagerank_iterations_never_shuffle_edges(spark, monkeypatch):
    shuffled_columns = []
    original_save = lineage.Iterations.save

    def record_shuffled_columns(plan):
        if "Exchange" in plan.nodeName():
            shuffled_columns.extend(plan.schema().fieldNames())
        for index in range(plan.children().size()):
            record_shuffled_columns(plan.children().apply(index))

    def spy_save(iterations, df, **metrics):
        if "mass_before" in df.columns:
            record_shuffled_columns(
                df._jdf.queryExecution().executedPlan().executedPlan()
            )
        return original_save(iterations, df, **metrics)

    monkeypatch.setattr(lineage.Iterations, "save", spy_save)
    edges_df = spark.range(200).selectExpr(
        "id % 20 AS src", "id DIV 20 AS dst", "1 AS weight"
    )
    cached_rdds_before = set(spark._jsc.getPersistentRDDs())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pagerank(spark.range(20).toDF("node"), edges_df)
    assert "mass" in shuffled_columns and "share" not in shuffled_columns
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdds_before


def test_processed_ids_are_read_once_for_all_increments(spark, output, monkeypatch):
    labels, original_read = [], AppendTable.read

    def spy_read(table, label=None):
        labels.append(label)
        return original_read(table, label)

    monkeypatch.setattr(AppendTable, "read", spy_read)
    views = [
        (day, timestamp_at(day * 86_400), day, "user", "/home", timestamp_at(0))
        for day in range(3)
    ]
    counters_df = merge_url_counters(
        create_df(spark, schemas.PAGE_VIEWS, views), output
    )
    assert (
        collect_sorted_tuples(counters_df, "url", "view_count") == [("/home", 3)]
        and labels.count(None) == 1
    )


def test_each_message_is_parsed_once(plan_of):
    assert plan_of(topics.json_decode).count("from_json(ArrayType") == 1


def test_warm_start_on_dirty_data_prunes_history_columns_and_computes_urls_once(
    spark, source, output, drain, monkeypatch
):
    shuffled_columns = []
    lookup_calls = []
    original_first_views = cleaning.first_views
    original_lookup = KeyedTable.lookup

    def spy_first_views(views_df):
        shuffled_columns.extend(views_df.columns)
        return original_first_views(views_df)

    def spy_lookup(counters_table, keys_df, before):
        lookup_calls.append((keys_df.is_cached, collect_sorted_tuples(keys_df, "url")))
        return original_lookup(counters_table, keys_df, before)

    monkeypatch.setattr(cleaning, "first_views", spy_first_views)
    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    # The views and malformed messages are synthetic test data.
    history_rows = [
        (1, "ann", "/"),
        (1, "ann", "/copy"),
        (2, "ann", "/bot"),
        (3, None, "/"),
        (None, "ann", "/"),
    ]
    history_df = create_df(
        spark,
        schemas.PAGE_VIEWS,
        [
            (seq, timestamp_at(0), *view, timestamp_at(0))
            for seq, view in enumerate(history_rows)
        ]
        * 2,
    )
    view = {"userId": "ann", "url": "/", "eventTime": timestamp_at(0).isoformat()}
    invalid_payloads = [None, "", "{", view, view | {"pageViewId": 4, "url": None}]
    topic_messages = messages(
        "page_views",
        invalid_payloads
        + [view | {"pageViewId": view_id} for view_id in (1, 2, 3, 3, 4)],
    )
    source_dir = deliver(source, schemas.TOPIC_MESSAGES, topic_messages)
    await_termination(
        start_page_view_cleaning(spark, source_dir, output, drain, history=history_df)
    )
    assert collect_sorted_tuples(
        read_cleaned_views(spark, output), "page_view_id", "views_counter"
    ) == [(3, 2), (4, 3)]
    assert collect_sorted_tuples(
        Quarantine(spark, output).table.read(), "msg_offset"
    ) == list(zip(range(len(invalid_payloads))))
    assert "url" in shuffled_columns and "event_time" not in shuffled_columns
    assert lookup_calls == [(True, [("/",)])]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(payments.payment_amount_outliers)
    assert "GreaterThan(amount,0.0000)" in plan and "to_user_id" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(pageviews.top_urls_per_hour)


def test_lookup_table_is_broadcast_only_within_threshold(
    spark, plan_of, source, capsys
):
    assert "BroadcastHashJoin" in plan_of(payments.sender_blacklist)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10}):
        assert "Broadcast" not in plan_of(payments.sender_blacklist)
        stream_df = stream_files(
            spark, deliver(source, schemas.PAYMENTS, []), schemas.PAYMENTS
        )
        drop_blocked(
            stream_df, read_table(spark, get_data_dir("sf0.001"), "blocked_users")
        ).explain()
        assert "_salt" in capsys.readouterr().out
