"""Per-batch monitoring of raw topics: message counts, offset ranges, previews and custom SQL."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import interval_start, plus_seconds
from tillstream.operators.intervals import explode_batches
from tillstream.operators.ranking import top_k_per_group
from tillstream.sources.messages import SENSOR_TOPIC
from tillstream.sources.stored import AppendTable, SnapshotTable
from tillstream.sources.topics import PARTITION_KEYS, Topics
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.per_batch import (
    BATCH_VIEW,
    SELECT_ALL,
    sql_transform,
    start_per_batch,
)
from tillstream.streaming.run import MicroBatch, Sink, StreamRun
from tillstream.streaming.sinks import PREVIEW_ROWS

log = logging.getLogger(__name__)

MONITOR_SECONDS = 10

ACTIVITY_PER_KEY = f"""
SELECT batch_ts, msg_key, count(*) AS msg_count, sum(coalesce(octet_length(msg_value), 0)) AS value_bytes,
    max_by(msg_value, struct(arrival_ts, partition_id, msg_offset)) AS last_msg_value
FROM {BATCH_VIEW} GROUP BY batch_ts, msg_key
"""

_POSITIONS_SCHEMA = (
    "topic string, partition_id bigint, batch_ts timestamp, until_offset bigint"
)
_REPORTS_SCHEMA = (
    "topic string, batch_ts timestamp, partition_id bigint, from_offset bigint, until_offset bigint, "
    "partition_count bigint, batch_count bigint"
)


def build_batch_reports(
    messages: DataFrame, batch_seconds: int, positions: DataFrame | None = None
) -> DataFrame:
    """Return the offset range and message count per partition and batch. ``messages`` must have a ``batch_ts``.

    Each partition is reported from its first batch to its topic's last, including idle batches, with contiguous
    offset ranges. To continue an earlier report, pass each partition's last ``batch_ts`` and ``until_offset`` as
    ``positions``.
    """
    batch_stats = messages.groupBy(*PARTITION_KEYS, "batch_ts").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("least_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )
    if positions is not None:
        batch_stats = batch_stats.unionByName(positions, allowMissingColumns=True)
    # From here on there is one row per partition and batch, regardless of message volume.
    batch_window = Window.partitionBy(*PARTITION_KEYS).orderBy("batch_ts")
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = batch_stats.join(
        batch_stats.groupBy("topic").agg(F.max("batch_ts").alias("topic_last")), "topic"
    ).select(
        *PARTITION_KEYS,
        "messages",
        col("batch_ts").alias("busy_ts"),
        coalesce(F.max("until_offset").over(preceding_window), "least_offset").alias(
            "from_offset"
        ),
        F.max("until_offset").over(batch_window).alias("until_offset"),
        coalesce(
            plus_seconds(lead("batch_ts").over(batch_window), -batch_seconds),
            "topic_last",
        ).alias("idle_until"),
    )
    is_idle = col("batch_ts") > col("busy_ts")
    return (
        explode_batches(
            ranges, col("busy_ts"), col("idle_until"), batch_seconds, "batch_ts"
        )
        .where(is_idle | col("messages").isNotNull())
        .select(
            "topic",
            "batch_ts",
            "partition_id",
            when(is_idle, col("until_offset"))
            .otherwise(col("from_offset"))
            .alias("from_offset"),
            "until_offset",
            when(is_idle, 0).otherwise(col("messages")).alias("partition_count"),
        )
        .withColumn(
            "batch_count",
            F.sum("partition_count").over(Window.partitionBy("topic", "batch_ts")),
        )
    )


def build_batch_previews(
    messages: DataFrame, max_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``max_rows`` messages per topic and ``batch_ts`` in arrival order, numbered as ``preview_no``."""
    arrival_order = ["arrival_ts", "partition_id", "msg_offset"]
    return top_k_per_group(
        messages, ["topic", "batch_ts"], arrival_order, max_rows, "preview_no"
    )


def reports_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table where the monitor stores the output of ``build_batch_reports``."""
    return AppendTable(spark, f"{output}/reports", _REPORTS_SCHEMA)


def previews_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table where the monitor stores the output of ``build_batch_previews``."""
    return AppendTable(
        spark,
        f"{output}/previews",
        f"batch_ts timestamp, preview_no int, {schemas.TOPIC_MESSAGES}",
    )


def start_topic_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topics: Topics = SENSOR_TOPIC,
    batch_seconds: int = MONITOR_SECONDS,
) -> StreamingQuery:
    """Report the message count, per-partition offset ranges and first rows of each batch of raw topics.

    Reports and previews are stored and logged at INFO level. Previews are read from the SQL view ``stream``.
    A live monitor keeps reporting empty batches while no messages arrive. An explicitly named topic that has never
    received a message is reported with a null partition.
    """
    start_ts = interval_start(
        timestamp_seconds(lit(run.started_at(spark))), batch_seconds
    )
    reports = reports_table(spark, output)
    previews = previews_table(spark, output)
    positions = SnapshotTable(spark, run.state_path("positions"), _POSITIONS_SCHEMA)
    batch_buffer = BatchBuffer(run, batch_seconds)
    select_all = sql_transform()

    def write_previews(df: DataFrame, label: str) -> None:
        previews.append(df, label)
        log_rows("preview", previews.read(label), "batch_ts", "topic", "preview_no")

    def process_batch(batch: MicroBatch) -> None:
        messages, since, clock, _ = batch_buffer.release(batch, batch.rows)
        batch.write_meanwhile(
            write_previews, build_batch_previews(select_all(messages))
        )
        previous_positions = positions.read(before=batch.label)
        new_reports = build_batch_reports(messages, batch_seconds, previous_positions)
        if batch.wall_time is not None:
            all_positions = _with_missing_topics(
                _update_positions(previous_positions, new_reports),
                topics,
                plus_seconds(since, -batch_seconds),
            )
            new_reports = new_reports.union(
                _build_idle_reports(all_positions, start_ts, clock, batch_seconds)
            )
        reports.append(new_reports, batch.label)
        stored_reports = reports.read(batch.label)
        log_rows("report", stored_reports, "batch_ts", *PARTITION_KEYS)
        positions.replace(
            _update_positions(previous_positions, stored_reports), batch.label
        )

    return batch_buffer.start(
        run.read_topics(spark, source, topics), process_batch, timed=True
    )


def start_batch_sql(
    spark: SparkSession,
    source: str,
    sink: Sink,
    run: StreamRun,
    *,
    statement: str = SELECT_ALL,
    topics: Topics = SENSOR_TOPIC,
    batch_seconds: int = MONITOR_SECONDS,
) -> StreamingQuery:
    """Run a SQL statement on complete batches of raw topics, exposed as the view ``stream`` with ``batch_ts``."""
    return start_per_batch(
        run.read_topics(spark, source, topics),
        sql_transform(statement),
        sink,
        run,
        batch_seconds,
    )


def log_rows(title: str, df: DataFrame, *order_by: str) -> None:
    """Log a small per-batch report as JSON lines. Rows are only fetched if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for (line,) in (
            df.orderBy(*order_by).select(to_json(struct("*"))).toLocalIterator()
        ):
            log.info("%s %s", title, line)


def _update_positions(positions: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge ``reports`` into ``positions``, keeping each partition's latest ``batch_ts`` and ``until_offset``."""
    max_exprs = [F.max(name).alias(name) for name in ("batch_ts", "until_offset")]
    return (
        positions.union(reports.select(*positions.columns))
        .dropna()
        .groupBy(*PARTITION_KEYS)
        .agg(*max_exprs)
    )


def _with_missing_topics(
    positions: DataFrame, topics: Topics, last_batch_ts: Column
) -> DataFrame:
    """Add a placeholder row with a null partition for each named topic missing from ``positions``."""
    topic_names = lit(topics.split(",") if isinstance(topics, str) else []).cast(
        "array<string>"
    )
    named_topics = positions.sparkSession.range(1, numPartitions=1).select(
        explode(topic_names).alias("topic")
    )
    missing_topics = named_topics.join(positions, "topic", "left_anti").withColumn(
        "batch_ts", last_batch_ts
    )
    return positions.unionByName(missing_topics, allowMissingColumns=True)


def _build_idle_reports(
    positions: DataFrame, start_ts: Column, clock: Column, batch_seconds: int
) -> DataFrame:
    """Build an empty report for each complete batch after a partition's position, no earlier than ``start_ts``."""
    first_ts = greatest(plus_seconds("batch_ts", batch_seconds), start_ts)
    last_ts = plus_seconds(clock, -batch_seconds)
    idle_batches = explode_batches(
        positions, first_ts, last_ts, batch_seconds, "batch_ts"
    )
    return idle_batches.select(
        "topic",
        "batch_ts",
        "partition_id",
        "until_offset",
        "until_offset",
        lit(0),
        lit(0),
    )
