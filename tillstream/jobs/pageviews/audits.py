"""Data quality audits of raw page views: rows dropped by cleaning, duplicates, and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tillstream.functions.text import url_host
from tillstream.functions.time import HOUR, arrival_day, interval_start, micros_between
from tillstream.jobs.pageviews.cleaning import (
    BOT_URL_MARKER,
    CLEANING_ORDER,
    first_views,
    is_bot,
    is_complete,
    get_complete_views,
)
from tillstream.operators.ordered import OrderedRows, running_max
from tillstream.schemas import ARRIVAL_ORDER

DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# At this size, a KLL sketch has a rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def reconcile_deliveries(views: DataFrame) -> DataFrame:
    """Break down each arrival hour's rows into invalid, duplicate, bot and kept counts.

    The duplicate count is the hour's valid rows minus its first occurrences, which avoids ranking duplicates.
    """
    hour = interval_start("arrival_ts", HOUR).alias("hour_start")
    deduplicated = first_views(
        get_complete_views(views).select(
            "page_view_id", *CLEANING_ORDER, is_bot().alias("is_bot")
        )
    )
    outcomes = views.select(hour, is_complete().alias("is_valid")).unionByName(
        deduplicated.select(hour, "is_bot"), allowMissingColumns=True
    )
    return outcomes.groupBy("hour_start").agg(
        count("is_valid").alias("received_count"),
        count_if(~col("is_valid")).alias("invalid_count"),
        (count_if("is_valid") - count("is_bot")).alias("duplicate_count"),
        count_if("is_bot").alias("bot_count"),
        count_if(~col("is_bot")).alias("kept_count"),
    )


def repeated_ids(views: DataFrame) -> DataFrame:
    """Report duplicate ids with their delivery count, arrival time range and number of distinct variants."""
    variants = (
        views.where(col("page_view_id").isNotNull())
        .groupBy("page_view_id", "user_id", "url", "event_time")
        .agg(
            count("*").alias("rows"),
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
        )
    )
    id_stats = variants.groupBy("page_view_id").agg(
        F.sum("rows").alias("deliveries"),
        count("*").alias("variants"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
        coalesce(bool_or(is_bot()) & bool_or(~is_bot()), lit(False)).alias(
            "bot_conflict"
        ),
    )
    return id_stats.where(col("deliveries") > 1)


def disorder_per_user(views: DataFrame) -> DataFrame:
    """Count each user's in-order, tied and out-of-order views, and report the maximum lateness.

    A strict order check would keep only the in-order views.
    """
    valid_views = views.select("user_id", "event_time", *ARRIVAL_ORDER).dropna(
        subset=["user_id", "event_time"]
    )
    by_user = OrderedRows.of(
        valid_views.distinct(), ["user_id"], ARRIVAL_ORDER, guide=valid_views
    )
    with_latest = by_user.with_columns(
        latest=running_max(col("event_time"), include_current=False)
    ).rows
    lateness_us = micros_between("event_time", "latest")
    return with_latest.groupBy("user_id").agg(
        count("*").alias("view_count"),
        count_if(lateness_us.isNull() | (lateness_us < 0)).alias("in_order_count"),
        count_if(lateness_us == 0).alias("tied_count"),
        count_if(lateness_us > 0).alias("behind_count"),
        greatest(F.max(lateness_us), lit(0)).alias("max_behind_us"),
    )


def bot_share_by_host(views: DataFrame) -> DataFrame:
    """Compute the bot share per day and host, and count the extra rows a case-insensitive filter would drop."""
    return (
        views.where(col("url").isNotNull())
        .groupBy(arrival_day(), url_host(col("url")).alias("host"))
        .agg(
            count("*").alias("view_count"),
            count_if(is_bot()).alias("bot_count"),
            count_if(~is_bot() & col("url").rlike(f"(?i){BOT_URL_MARKER}")).alias(
                "other_case_count"
            ),
        )
        .withColumn("bot_share", col("bot_count") / col("view_count"))
    )


def arrival_delay_quantiles(views: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay between event time and arrival, per arrival hour.

    The KLL sketch stores delays as 64-bit integers, so every estimate is an observed value.
    """
    delay_us = micros_between("event_time", "arrival_ts")
    hourly_stats = (
        views.where(col("event_time").isNotNull())
        .groupBy(interval_start("arrival_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("delivery_count"),
            F.max(delay_us).alias("max_delay_us"),
            kll_sketch_agg_bigint(delay_us, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(quantile))
        for name, quantile in DELAY_QUANTILES.items()
    }
    return hourly_stats.withColumns(quantiles).drop("sketch")
