"""Traffic reports over raw page views: top and trending URLs, visitor activity, and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    hll_sketch_estimate,
    inline,
    lit,
    min_by,
    struct,
)

from tillstream.functions.sketches import hll_sketch
from tillstream.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    arrival_day,
    interval_start,
    plus_seconds,
)
from tillstream.jobs.pageviews.cleaning import clean_views, drop_bots
from tillstream.operators.ordered import OrderedRows, running_sum
from tillstream.operators.ranking import top_k_per_group
from tillstream.plans.lineage import materialize


def top_urls_per_hour(views: DataFrame, top: int = 10) -> DataFrame:
    """Return the top URLs by cleaned view count for each event-time hour, with distinct visitor counts."""
    counts = (
        clean_views(views)
        .groupBy(interval_start("event_time", HOUR).alias("hour_start"), "url")
        .agg(
            count("*").alias("view_count"),
            count_distinct("user_id").alias("visitor_count"),
        )
    )
    ranked = top_k_per_group(
        counts, ["hour_start"], [desc("view_count"), "url"], top, "url_rank"
    )
    return ranked.select("hour_start", "url_rank", "url", "view_count", "visitor_count")


def trending_urls(
    views: DataFrame, min_views: int = 5, min_factor: int = 3
) -> DataFrame:
    """Return URLs whose hourly cleaned view count is at least ``min_factor`` times the count 24 hours earlier.

    The first 24 hours have no baseline and are excluded.
    """
    hour = interval_start("arrival_ts", HOUR).alias("hour_start")
    counts = materialize(
        clean_views(views).groupBy(hour, "url").agg(count("*").alias("view_count"))
    )
    first_comparable_hour = counts.agg(plus_seconds(F.min("hour_start"), DAY)).scalar()
    previous_day_counts = counts.select(
        plus_seconds("hour_start", DAY).alias("hour_start"),
        "url",
        col("view_count").alias("previous_count"),
    )
    return (
        counts.where(
            (col("view_count") >= min_views)
            & (col("hour_start") >= first_comparable_hour)
        )
        .join(previous_day_counts, ["hour_start", "url"], "left")
        .fillna({"previous_count": 0})
        .where(col("view_count") >= min_factor * col("previous_count"))
        .withColumn("growth", (col("view_count") + 1) / (col("previous_count") + 1))
    )


def high_rate_visitors(
    views: DataFrame, min_views: int = 20, within_seconds: int = MINUTE
) -> DataFrame:
    """Find likely bots missed by the URL filter: users with at least ``min_views`` cleaned views in a sliding window.

    Each view contributes +1 at its event time and -1 ``within_seconds`` later. The sliding count is the running sum
    of these deltas, which avoids pairwise comparison of a crawler's views.
    """
    increment = struct(col("event_time"), lit(1).alias("step"))
    decrement = struct(
        plus_seconds("event_time", within_seconds).alias("event_time"),
        lit(-1).alias("step"),
    )

    def to_deltas(df: DataFrame) -> DataFrame:
        return df.select("user_id", "page_view_id", inline(array(increment, decrement)))

    # Decrements sort first on ties, so the sum after the last increment includes all tied views and no expired ones.
    order_by = ["event_time", "step", "page_view_id"]
    by_user = OrderedRows.of(
        to_deltas(clean_views(views)), ["user_id"], order_by, guide=to_deltas(views)
    )
    rates = by_user.with_columns(rate=running_sum(col("step"))).rows.where(
        col("step") > 0
    )
    peaks = rates.groupBy("user_id").agg(
        F.max("rate").alias("peak_views"),
        min_by("event_time", struct(-col("rate"), "event_time")).alias("peak_time"),
        count("*").alias("view_count"),
    )
    return peaks.where(col("peak_views") >= min_views)


def visitor_retention(views: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of visitors first seen on the same day."""
    active_days = (
        _filter_visitor_views(views).select("user_id", arrival_day()).distinct()
    )
    # In both windows, each partition holds at most one row per calendar day.
    cohorts = active_days.withColumn(
        "cohort_day", F.min("arrival_day").over(Window.partitionBy("user_id"))
    )
    return (
        cohorts.groupBy(
            "cohort_day", datediff("arrival_day", "cohort_day").alias("days_later")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def estimate_url_visitors(views: DataFrame) -> DataFrame:
    """Estimate daily distinct visitors per URL, using HyperLogLog sketches to avoid shuffling user IDs."""
    return (
        _filter_visitor_views(views)
        .groupBy(arrival_day(), "url")
        .agg(
            count("*").alias("delivery_count"),
            hll_sketch_estimate(hll_sketch("user_id")).alias("visitor_estimate"),
        )
    )


def _filter_visitor_views(views: DataFrame) -> DataFrame:
    """Drop bot views and null user IDs. Duplicates are kept because they don't affect distinct user counts."""
    return drop_bots(views).where(col("user_id").isNotNull())
