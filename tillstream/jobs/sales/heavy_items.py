"""Track daily heavy hitters (the most frequently sold items) with memory use independent of catalog size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import arrival_day
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.run import StreamRun

_HEAVY_ITEMS_SCHEMA = "arrival_day date, day_total bigint, items array<struct<item: string, count: bigint>>"

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the total, here below min_share / 10.
_COUNTERS_PER_HEAVY_ITEM = 40
_REPORTED_FRACTION_OF_SHARE = 0.75


def start_heavy_items(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    min_share: float = 0.01,
) -> StreamingQuery:
    """Track items with at least ``min_share`` of a day's sales. Items below half that share are never reported.

    The state is one sketch per day, whose size depends only on ``min_share``. Each task builds partial sketches,
    and only those are shuffled.
    """
    min_reported_share = _REPORTED_FRACTION_OF_SHARE * min_share
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_ITEM / min_share)
    daily_heavy_items = (
        run.read_records(spark, source, schemas.ITEM_TRANSACTIONS)
        .where(col("item_id").isNotNull())
        .groupBy(arrival_day())
        .agg(
            count("*").alias("day_total"),
            call_function(
                "approx_top_k", col("item_id"), lit(top_k), lit(num_counters)
            ).alias("items"),
        )
        .withColumn(
            "items",
            F.filter(
                "items",
                lambda item: item["count"] >= min_reported_share * col("day_total"),
            ),
        )
    )
    return run.deliver(
        daily_heavy_items,
        _heavy_items_table(spark, output).upsert,
        output_mode="update",
    )


def read_heavy_items(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per day and heavy hitter, as of the job's latest batch."""
    daily_heavy_items = _heavy_items_table(spark, output).read()
    return daily_heavy_items.select(
        "arrival_day", inline("items").alias("item_id", "count_estimate"), "day_total"
    )


def _heavy_items_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/heavy_items", _HEAVY_ITEMS_SCHEMA, ["arrival_day"]
    )
