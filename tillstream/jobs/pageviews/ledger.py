"""Persistent state for processed page views: exact ids with per-URL counters, or a Bloom filter of the ids."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstream.functions.time import utc_midnight
from tillstream.jobs.pageviews.cleaning import (
    drop_bots,
    first_views,
    get_complete_views,
)
from tillstream.operators import bloom
from tillstream.operators.increments import plan_daily_increments
from tillstream.plans.lineage import Iterations
from tillstream.sources.stored import AppendTable, KeyedTable, SnapshotTable

_PROCESSED_SCHEMA = "page_view_id bigint, url string, arrival_ts timestamp"
_COUNTERS_SCHEMA = (
    "url string, view_count bigint, first_arrival timestamp, last_arrival timestamp"
)


def merge_url_counters(
    views: DataFrame,
    output: str,
    days_per_increment: int = 1,
    complete_before: date | None = None,
) -> DataFrame:
    """Merge unprocessed days into the ``processed_ids`` and ``url_counters`` tables, and return the latter.

    Each increment first appends the first view of every new id to ``processed_ids``. The counters are then updated
    from that table alone, so a rerun recovers from a failure between the two writes. The processed ids are scanned
    once, regardless of the number of increments.

    Days on or after ``complete_before`` are deferred, and late rows for an already merged day are rejected.
    """
    spark = views.sparkSession
    processed = AppendTable(spark, f"{output}/processed_ids", _PROCESSED_SCHEMA)
    counters = KeyedTable(spark, f"{output}/url_counters", _COUNTERS_SCHEMA, ["url"])
    _update_url_counters(processed, counters)
    last_label = max(processed.labels(), default=None)
    increments = plan_daily_increments(
        views, f"{output}/days", last_label, days_per_increment, complete_before
    )
    if last_label is not None:
        views = views.where(
            col("arrival_ts")
            >= utc_midnight(date.fromisoformat(last_label) + timedelta(days=1))
        )
    new_views = first_views(get_complete_views(views)).join(
        processed.read(), "page_view_id", "left_anti"
    )
    with Iterations() as iterations:
        # Sort by arrival time so that each increment reads only the data pages in its time range.
        new_views = iterations.keep(
            new_views.select(*processed.schema.names).sortWithinPartitions("arrival_ts")
        )
        for label, is_in_increment in increments.items():
            processed.append(new_views.where(is_in_increment), label)
            _update_url_counters(processed, counters)
    return counters.read()


def _update_url_counters(processed: AppendTable, counters: KeyedTable) -> None:
    last_counted_label = counters.last_label() or ""
    for label in [label for label in processed.labels() if label > last_counted_label]:
        deltas = drop_bots(processed.read(label)).select(
            "url",
            lit(1).alias("view_count"),
            col("arrival_ts").alias("first_arrival"),
            col("arrival_ts").alias("last_arrival"),
        )
        totals = (
            deltas.unionByName(counters.lookup(deltas))
            .groupBy("url")
            .agg(
                F.sum("view_count").alias("view_count"),
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
            )
        )
        counters.upsert(totals, label)


def summarize_seen_ids(views: DataFrame, summary: str) -> None:
    """Store the view ids as a Bloom filter of under three bytes per id, overwriting any existing filter."""
    blocks = bloom.build_filter(
        views.where(col("page_view_id").isNotNull()), "page_view_id"
    )
    SnapshotTable(views.sparkSession, summary, bloom.SCHEMA).replace(blocks)


def check_seen_ids(views: DataFrame, summary: str) -> DataFrame:
    """Check view ids against a stored Bloom filter. ``maybe_seen`` has rare false positives and no false negatives."""
    table = SnapshotTable(views.sparkSession, summary, bloom.SCHEMA)
    if table.last_label() is None:
        raise FileNotFoundError(f"there is no summary of seen ids in {summary}")
    ids = (
        views.where(col("page_view_id").isNotNull())
        .groupBy("page_view_id")
        .agg(count("*").alias("deliveries"))
    )
    return bloom.probe_filter(ids, "page_view_id", table.read(), "maybe_seen")
