"""Batch transformations that clean and count raw page views.

Views are ordered by batch, then by event time, and deduplicated by keeping the first view of each id. Bots are
filtered after deduplication, so a bot view suppresses later views with the same id. The remaining views get a
running count per URL.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_millis

from tillstream import schemas
from tillstream.functions.time import arrival_day
from tillstream.operators.intervals import with_batch_ts
from tillstream.operators.ordered import (
    OrderedRows,
    running_count,
    running_max,
    running_sum,
)
from tillstream.operators.ranking import first_per_key
from tillstream.sources.stored import SnapshotTable
from tillstream.streaming.run import BATCH_SECONDS

BOT_URL_MARKER = "bot"
VIEW_FIELDS = ("page_view_id", "user_id", "url", "event_time")
CLEANING_ORDER = ("batch_ts", "event_ms", "arrival_ts", "seq")

_BACKFILL_SCHEMA = "page_view_id bigint, user_id string, url string, event_time timestamp, arrival_day date, views_counter bigint"


def is_bot() -> Column:
    """Check whether the URL contains the bot marker. Case-sensitive: '/bottle' matches but '/BOT' doesn't."""
    return col("url").contains(BOT_URL_MARKER)


def is_complete() -> Column:
    """Check whether all ``VIEW_FIELDS`` are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in VIEW_FIELDS])


def drop_bots(views: DataFrame) -> DataFrame:
    """Drop views whose URL is null or contains the bot marker. Also supports streaming DataFrames."""
    return views.where(~is_bot())


def with_cleaning_order(
    views: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Add the ``CLEANING_ORDER`` sort columns, preserving ``batch_ts`` if it already exists."""
    batched = (
        views if "batch_ts" in views.columns else with_batch_ts(views, batch_seconds)
    )
    return batched.withColumn("event_ms", unix_millis("event_time"))


def get_complete_views(
    views: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Drop incomplete views and add the ``CLEANING_ORDER`` sort columns."""
    return with_cleaning_order(views.where(is_complete()), batch_seconds)


def first_views(views: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the first view in ``CLEANING_ORDER`` even if later duplicates differ."""
    return first_per_key(views, ["page_view_id"], CLEANING_ORDER)


def clean_views(views: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Drop incomplete, duplicate and bot views. The result is the input to all traffic reports."""
    return drop_bots(first_views(get_complete_views(views, batch_seconds)))


def with_views_counter(
    views: DataFrame, counters: DataFrame | None = None, guide: DataFrame | None = None
) -> DataFrame:
    """Add ``views_counter``, the running view count per URL in ``CLEANING_ORDER``.

    Counts resume from ``counters`` (``url``, ``views_counter``) if provided. For ``guide``, see ``OrderedRows.of``.
    """
    increments = views.withColumn("views_counter", lit(1).cast("bigint"))
    if counters is not None:
        # Union to avoid a skewed join. A stored counter has a null arrival time, so it sorts before its URL's views.
        increments = increments.unionByName(counters, allowMissingColumns=True)
    by_url = OrderedRows.of(increments, ["url"], CLEANING_ORDER, guide)
    numbered = by_url.with_columns(views_counter=running_sum(col("views_counter"))).rows
    return numbered.where(col("arrival_ts").isNotNull())


def drop_out_of_order(
    views: DataFrame,
    order_by: Sequence[str] = schemas.ARRIVAL_ORDER,
    last_kept: DataFrame | None = None,
) -> DataFrame:
    """Keep views whose event time is strictly later than that of all the user's preceding views in ``order_by``.

    ``last_kept`` (``user_id``, ``event_time``) seeds each user's high-water mark from previously processed views.
    """
    valid_views = views.dropna(subset=["user_id", "event_time"])
    candidates = valid_views.distinct()
    if last_kept is not None:
        candidates = candidates.unionByName(last_kept, allowMissingColumns=True)
    by_user = OrderedRows.of(candidates, ["user_id"], order_by, guide=valid_views)
    with_latest = by_user.with_columns(
        latest=running_max(col("event_time"), include_current=False)
    ).rows
    is_in_order = col("latest").isNull() | (col("event_time") > col("latest"))
    return with_latest.where(is_in_order & col("arrival_ts").isNotNull()).select(
        *views.columns
    )


def sort_by_event_time(
    views: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Sort each batch by ``CLEANING_ORDER`` and add the row number within the batch as ``sort_position``.

    Views with a null event time are dropped, and duplicate rows with the same ``seq`` count once.
    """
    valid_views = with_cleaning_order(
        views.where(col("event_time").isNotNull()), batch_seconds
    )
    by_batch = OrderedRows.of(
        valid_views.distinct(), ["batch_ts"], CLEANING_ORDER[1:], guide=valid_views
    )
    numbered = by_batch.with_columns(sort_position=running_count()).rows
    return numbered.drop("event_ms").orderBy("batch_ts", "sort_position")


def clean_and_count(
    views: DataFrame, batch_seconds: int = BATCH_SECONDS, strict_order: bool = False
) -> DataFrame:
    """Clean views and add ``views_counter``, matching the output of the streaming job.

    With ``strict_order``, each user's out-of-order views are dropped before deduplication, so they don't suppress
    later views with the same id.
    """
    complete_views = get_complete_views(views, batch_seconds)
    candidates = (
        drop_out_of_order(complete_views, CLEANING_ORDER)
        if strict_order
        else complete_views
    )
    return with_views_counter(drop_bots(first_views(candidates)), guide=complete_views)


def backfill_page_views(
    views: DataFrame, output: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Recompute clean, counted views from stored history, overwriting any previous backfill.

    Writes two snapshot tables: ``views``, partitioned by arrival day, and ``quarantine`` for incomplete rows.
    Returns the stored views.
    """
    spark = views.sparkSession
    SnapshotTable(spark, f"{output}/quarantine", schemas.PAGE_VIEWS).replace(
        views.where(~is_complete())
    )
    table = SnapshotTable(
        spark, f"{output}/views", _BACKFILL_SCHEMA, partition_by=["arrival_day"]
    )
    table.replace(
        clean_and_count(views, batch_seconds)
        .select("*", arrival_day())
        .hint("rebalance", "arrival_day")
    )
    return table.read()
