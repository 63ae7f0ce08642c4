"""Simple consumers that track the offset ranges they read: a live tail, and one that resumes from stored offsets."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.topics.monitor import MONITOR_SECONDS, log_rows
from tillstream.runtime import work_folder
from tillstream.sources.stored import AppendTable, KeyedTable
from tillstream.sources.topics import (
    ALL_TOPICS,
    OFFSETS_SCHEMA,
    PARTITION_KEYS,
    Topics,
    is_kafka,
)
from tillstream.streaming.replay import create_catch_up_run
from tillstream.streaming.run import (
    MicroBatch,
    Sink,
    StartPosition,
    StreamRun,
    await_termination,
)

_OFFSET_RANGES_SCHEMA = "topic string, partition_id bigint, from_offset bigint, until_offset bigint, msg_count bigint"


def compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's start offset (inclusive), end offset (exclusive) and message count."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("msg_count"),
    )


def tail_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the tail's table of offset ranges per micro-batch, with the wall-clock time of each report."""
    return AppendTable(
        spark,
        f"{output}/tail",
        f"micro_batch bigint, reported_at timestamp, {_OFFSET_RANGES_SCHEMA}",
    )


def start_topic_tail(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topics: Topics = ALL_TOPICS,
    batch_seconds: int = MONITOR_SECONDS,
    attach_at: datetime | None = None,
) -> StreamingQuery:
    """Subscribe to topics at their latest offsets, and report the ranges read on each processing-time trigger.

    With ``attach_at``, start from the latest offsets as of that time. A trigger with no messages writes one row
    with a count of 0 and a null partition. Unlike the monitor, the tail never waits for a batch to be complete, so
    its batch boundaries depend on when it runs.
    """
    table = tail_table(spark, output)

    def report_offsets(batch: MicroBatch) -> None:
        ranges = compute_offset_ranges(batch.rows)
        if batch.newest is None and not batch.is_last:
            ranges = ranges.unionByName(
                batch.rows.agg(count("*").alias("msg_count")), allowMissingColumns=True
            )
        metadata_cols = {
            "micro_batch": lit(batch.number),
            "reported_at": current_timestamp(),
        }
        table.append(ranges.withColumns(metadata_cols), batch.label)
        log_rows("tail", table.read(batch.label), *PARTITION_KEYS)

    if attach_at is None:
        messages = replace(run, start_at=StartPosition.LATEST).read_topics(
            spark, source, topics
        )
    else:
        start_millis = round(1000 * attach_at.timestamp())
        seek_options = {
            "startingTimestamp": str(start_millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        options = {**run.source_options, **(seek_options if is_kafka(source) else {})}
        messages = replace(
            run, start_at=StartPosition.EARLIEST, source_options=options
        ).read_topics(spark, source, topics)
        messages = messages.where(col("arrival_ts") >= attach_at)
    message_offsets = messages.select(*PARTITION_KEYS, "msg_offset", "arrival_ts")
    return run.start(
        message_offsets, report_offsets, batch_seconds, when_idle=lambda: True
    )


def offsets_table(spark: SparkSession, offsets: str) -> KeyedTable:
    """Return the table that stores the next offset to read for each partition."""
    return KeyedTable(spark, offsets, OFFSETS_SCHEMA, PARTITION_KEYS)


def consume_from_offsets(
    spark: SparkSession,
    source: str,
    offsets: str,
    *,
    topics: Topics = ALL_TOPICS,
    stop: DataFrame | None = None,
    sink: Sink | None = None,
    partitions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Resume topics from the ``offsets`` table, commit the new offsets to it, and return the consumed ranges.

    That table is the only state shared between runs. Partitions missing from it are read from the earliest offset.
    ``stop`` has the same schema and sets exclusive end offsets. Offsets are committed only after all messages are
    written to ``sink``, so a run after a failure rereads the same messages. Kafka sources can seek to the offsets
    only if ``partitions`` gives each topic's partition count.
    """
    offset_store = offsets_table(spark, offsets)
    work_dir = work_folder(spark, "consumer")
    run = create_catch_up_run(spark, f"{work_dir}/checkpoint")
    ranges = AppendTable(spark, f"{work_dir}/ranges", _OFFSET_RANGES_SCHEMA)
    messages = replace(run, partitions=partitions or {}).read_topics(
        spark, source, topics, start=offset_store.read()
    )
    if stop is not None:
        # Safe to broadcast: there is one row per topic partition, regardless of message volume.
        bounded = messages.join(broadcast(stop), PARTITION_KEYS)
        messages = bounded.where(col("msg_offset") < col("next_offset")).drop(
            "next_offset"
        )

    def process_batch(batch: MicroBatch) -> None:
        if sink is not None:
            sink(batch.rows, batch.label)
        ranges.append(compute_offset_ranges(batch.rows), batch.label)

    await_termination(
        run.start(
            messages if sink else messages.select(*PARTITION_KEYS, "msg_offset"),
            process_batch,
        )
    )
    consumed_ranges = (
        ranges.read()
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
            F.sum("msg_count").alias("msg_count"),
        )
    )
    for last_label in ranges.labels()[-1:]:
        offset_store.upsert(
            consumed_ranges.withColumnRenamed("until_offset", "next_offset"), last_label
        )
    return consumed_ranges
