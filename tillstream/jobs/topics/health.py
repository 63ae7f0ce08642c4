"""Health checks for broker topics: offset gaps, partition skew, rate anomalies and idle partitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.time import MINUTE, interval_start, plus_seconds
from tillstream.jobs.topics.monitor import MONITOR_SECONDS
from tillstream.operators.intervals import with_batch_ts, explode_batches
from tillstream.operators.ordered import OrderedRows, previous_row
from tillstream.plans.lineage import materialize
from tillstream.sources.stored import KeyedTable, SnapshotTable
from tillstream.sources.topics import ALL_TOPICS, PARTITION_KEYS, Topics
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import MicroBatch, StreamRun

_LAST_ARRIVAL_SCHEMA = "topic string, partition_id bigint, arrival_ts timestamp"
_IDLE_PERIODS_SCHEMA = (
    "topic string, partition_id bigint, silent_from timestamp, resumed_at timestamp"
)


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the arrival times before and after each gap."""
    offsets = messages.select(*PARTITION_KEYS, "msg_offset", "arrival_ts")
    ordered = OrderedRows.of(offsets, PARTITION_KEYS, ["msg_offset"])
    gap_from = col("previous.msg_offset") + 1
    return (
        ordered.with_columns(previous=previous_row("msg_offset", "arrival_ts"))
        .rows.where(col("msg_offset") > gap_from)
        .select(
            *PARTITION_KEYS,
            gap_from.alias("gap_from"),
            col("msg_offset").alias("gap_until"),
            (col("msg_offset") - gap_from).alias("missing_count"),
            col("previous.arrival_ts").alias("before_ts"),
            col("arrival_ts").alias("after_ts"),
        )
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Return the message count, bytes, share of topic traffic and most frequent key per partition and minute."""
    per_key = messages.groupBy(
        *PARTITION_KEYS,
        interval_start("arrival_ts", MINUTE).alias("minute_start"),
        "msg_key",
    ).agg(
        F.count("*").alias("messages"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("bytes"),
    )
    has_key = col("msg_key").isNotNull()
    load = per_key.groupBy(*PARTITION_KEYS, "minute_start").agg(
        F.sum("messages").alias("msg_count"),
        F.sum("bytes").alias("value_bytes"),
        min_by("msg_key", when(has_key, struct(-col("messages"), "msg_key"))).alias(
            "top_key"
        ),
        F.max(when(has_key, col("messages")).otherwise(0)).alias("top_key_count"),
    )
    topic_share = col("msg_count") / F.sum("msg_count").over(
        Window.partitionBy("topic", "minute_start")
    )
    return load.select(
        *load.columns[:-2], topic_share.alias("topic_share"), "top_key", "top_key_count"
    )


def count_messages_per_batch(
    messages: DataFrame, batch_seconds: int = MONITOR_SECONDS
) -> DataFrame:
    """Count messages per topic and batch, zero-filling empty batches between each topic's first and last."""
    batch_counts = (
        with_batch_ts(messages, batch_seconds)
        .groupBy("topic", col("batch_ts").alias("busy_ts"))
        .count()
    )
    # The window runs over one row per batch, regardless of message volume.
    span_end = plus_seconds(
        lead("busy_ts").over(Window.partitionBy("topic").orderBy("busy_ts")),
        -batch_seconds,
    )
    spans = batch_counts.withColumn("idle_until", coalesce(span_end, "busy_ts"))
    count = when(col("batch_ts") == col("busy_ts"), col("count")).otherwise(0)
    all_batches = explode_batches(
        spans, col("busy_ts"), col("idle_until"), batch_seconds, "batch_ts"
    )
    return all_batches.select("topic", "batch_ts", count.alias("msg_count"))


def rate_anomalies(
    messages: DataFrame,
    batch_seconds: int = MONITOR_SECONDS,
    baseline_batches: int = 30,
    factor: int = 3,
) -> DataFrame:
    """Return batches whose message count is more than ``factor`` times above or below the trailing mean.

    Each non-empty batch contributes to the baselines of the next ``baseline_batches`` batches. An empty batch with
    a zero baseline is not an anomaly, so long idle periods are never fully exploded into rows.
    """
    batch_counts = materialize(
        with_batch_ts(messages, batch_seconds).groupBy("topic", "batch_ts").count()
    )
    baseline_seconds = baseline_batches * batch_seconds
    evaluation_bounds = batch_counts.groupBy("topic").agg(
        plus_seconds(F.min("batch_ts"), baseline_seconds).alias("first"),
        F.max("batch_ts").alias("last"),
    )
    source_ts = col("busy_ts")
    source_counts = batch_counts.withColumnRenamed("batch_ts", "busy_ts")
    counts = (
        explode_batches(
            source_counts,
            source_ts,
            plus_seconds(source_ts, baseline_seconds),
            batch_seconds,
            "batch_ts",
        )
        .groupBy("topic", "batch_ts")
        .agg(
            F.sum(when(col("batch_ts") == source_ts, col("count")).otherwise(0)).alias(
                "msg_count"
            ),
            F.sum(when(col("batch_ts") > source_ts, col("count")).otherwise(0)).alias(
                "messages_before"
            ),
        )
        .join(evaluation_bounds, "topic")
        .where(col("batch_ts").between(col("first"), col("last")))
    )
    # Compare scaled integers to avoid floating-point error at the threshold.
    scaled_count = col("msg_count") * baseline_batches
    baseline_sum = col("messages_before")
    direction = when(scaled_count > factor * baseline_sum, "spike").when(
        factor * scaled_count < baseline_sum, "drop"
    )
    return counts.where(direction.isNotNull()).select(
        "topic",
        "batch_ts",
        "msg_count",
        (baseline_sum / baseline_batches).alias("baseline"),
        direction.alias("direction"),
    )


def find_idle_periods(
    messages: DataFrame, min_idle_seconds: int, now: Column
) -> DataFrame:
    """Return idle periods of at least ``min_idle_seconds`` per partition, with null ``resumed_at`` if open at ``now``."""
    # A qualifying gap cannot fit inside one interval, so only each interval's first and last arrivals are needed.
    intervals = messages.groupBy(
        *PARTITION_KEYS, interval_start("arrival_ts", min_idle_seconds)
    ).agg(
        F.min("arrival_ts").alias("first_ts"), F.max("arrival_ts").alias("silent_from")
    )
    resumed_at = lead("first_ts").over(
        Window.partitionBy(*PARTITION_KEYS).orderBy("first_ts")
    )
    gaps = intervals.select(
        *PARTITION_KEYS, "silent_from", resumed_at.alias("resumed_at")
    )
    return gaps.where(
        coalesce("resumed_at", now) >= plus_seconds("silent_from", min_idle_seconds)
    )


def idle_periods_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of idle-partition alerts written by ``start_silence_alerts``."""
    return KeyedTable(
        spark,
        f"{output}/silences",
        _IDLE_PERIODS_SCHEMA,
        [*PARTITION_KEYS, "silent_from"],
    )


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topics: Topics = ALL_TOPICS,
    silence_seconds: int = MINUTE,
    batch_seconds: int = MONITOR_SECONDS,
) -> StreamingQuery:
    """Open an alert when a partition has been idle for ``silence_seconds``, and close it when messages resume.

    Time advances with arrivals across all partitions. Live runs also use the wall clock to detect a total outage.
    """
    alerts = idle_periods_table(spark, output)
    batch_buffer = BatchBuffer(run, batch_seconds)
    last_arrivals = SnapshotTable(
        spark, run.state_path("last_heard"), _LAST_ARRIVAL_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        released, _, clock, _ = batch_buffer.release(batch, batch.rows)
        arrivals = released.drop("batch_ts").unionByName(
            last_arrivals.read(before=batch.label)
        )
        batch.write_meanwhile(
            alerts.upsert, find_idle_periods(arrivals, silence_seconds, clock)
        )
        last_arrivals.replace(
            arrivals.groupBy(*PARTITION_KEYS).agg(
                F.max("arrival_ts").alias("arrival_ts")
            ),
            batch.label,
        )

    messages = run.read_topics(spark, source, topics).select(
        *PARTITION_KEYS, "arrival_ts"
    )
    return batch_buffer.start(messages, process_batch, timed=True)
