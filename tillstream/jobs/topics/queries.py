"""Queries that run the topic jobs and their individual steps on the captured log in an input directory."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_seconds

from tillstream.functions.time import MINUTE
from tillstream.jobs.topics import consumers, fleet, health, landing, monitor, sensors
from tillstream.operators.intervals import with_batch_ts
from tillstream.plans.lineage import materialize
from tillstream.runtime import work_folder
from tillstream.sources.messages import SENSOR_TOPIC
from tillstream.sources.tables import read_table, table_path
from tillstream.sources.topics import get_next_offsets
from tillstream.streaming.replay import Replay, replay_topics, stream_in_place
from tillstream.streaming.sinks import parquet_sink, read_parquet_sink

ATTACH_TIME = datetime(2025, 3, 17, tzinfo=UTC)
HANDOVER_TIME = datetime(2025, 3, 17, 0, 30, tzinfo=UTC)

_MESSAGES_TABLE = "topic_messages"


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _MESSAGES_TABLE)


def _read_batched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_batch_ts(_read_messages(spark, data_dir), monitor.MONITOR_SECONDS)


def _read_message_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log without message keys and values, to avoid copying them for jobs that don't use them."""
    return _read_messages(spark, data_dir).drop("msg_key", "msg_value")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid messages of all JSON topics into typed rows in batch mode."""
    return landing.decode_typed_messages(_read_messages(spark, data_dir))


def topic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the landing job and read back its typed tables."""
    return landing.read_landing_tables(
        spark,
        stream_in_place(spark, data_dir, _MESSAGES_TABLE, landing.start_topic_landing),
    )


def rejected_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log's invalid messages and read them back with their rejection reasons."""
    return landing.quarantine_messages(
        _read_messages(spark, data_dir), work_folder(spark, "quarantine")
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in each topic."""
    return landing.field_census(_read_messages(spark, data_dir))


def sensor_reading_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor topics through the split job and return the published readings with their source topic."""
    output = stream_in_place(
        spark, data_dir, _MESSAGES_TABLE, sensors.start_sensor_split
    )
    return (
        sensors.reading_outbox(spark, output)
        .records()
        .withColumnRenamed("source_topic", "topic")
    )


def speeding_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topics through the speeding job and return its alerts, keyed by the triggering reading."""
    replay = replay_topics(spark, data_dir, re.compile(sensors.RAW_SENSOR_TOPICS))
    replay.play(
        lambda run: fleet.start_speeding_alerts(
            spark, replay.source(_MESSAGES_TABLE), replay.output, run
        )
    )
    return (
        fleet.speeding_outbox(spark, replay.output)
        .records()
        .withColumnRenamed("source_topic", "topic")
    )


def fleet_mileage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's distance and last position per 15-minute interval."""
    return fleet.fleet_mileage(_read_messages(spark, data_dir))


def topic_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gateway's sensor topic through the monitor and read back its reports."""
    replay = replay_topics(spark, data_dir, SENSOR_TOPIC)
    replay.play(
        lambda run: monitor.start_topic_monitor(
            spark, replay.source(_MESSAGES_TABLE), replay.output, run
        )
    )
    return monitor.reports_table(spark, replay.output).read().drop("topic")


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's reports for all topics in batch mode."""
    return monitor.build_batch_reports(
        _read_batched_messages(spark, data_dir), monitor.MONITOR_SECONDS
    )


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic and ten-second batch, including empty batches."""
    return health.count_messages_per_batch(_read_messages(spark, data_dir))


def preview_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's previews for all topics in batch mode."""
    return monitor.build_batch_previews(_read_batched_messages(spark, data_dir))


def per_batch_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gateway's sensor topic through a SQL statement that aggregates each batch by message key."""
    replay = replay_topics(spark, data_dir, SENSOR_TOPIC)
    source = replay.source(_MESSAGES_TABLE)
    sink = parquet_sink(replay.output)
    replay.play(
        lambda run: monitor.start_batch_sql(
            spark, source, sink, run, statement=monitor.ACTIVITY_PER_KEY
        )
    )
    return read_parquet_sink(spark, replay.output)


def live_topic_tail(
    spark: SparkSession,
    data_dir: str,
    attach_at: datetime = ATTACH_TIME,
    tick_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Replay the log tick by tick to a tail consumer that attaches at ``attach_at``, and read back its reports."""
    tick = floor(unix_seconds("arrival_ts") / tick_seconds)
    replay = Replay.temporary(spark).prepare(
        _MESSAGES_TABLE, _read_message_metadata(spark, data_dir), tick
    )
    source = replay.source(_MESSAGES_TABLE)
    replay.play(
        lambda run: consumers.start_topic_tail(
            spark, source, replay.output, run, attach_at=attach_at
        )
    )
    return consumers.tail_table(spark, replay.output).read().drop("reported_at")


def topic_resume_from_offsets(
    spark: SparkSession, data_dir: str, handover: datetime = HANDOVER_TIME
) -> DataFrame:
    """Consume the log in two runs: the first stops at the offsets reached by ``handover``, and the second resumes."""
    source = table_path(data_dir, _MESSAGES_TABLE)
    offsets_path = work_folder(spark, "offsets")
    stop_offsets = materialize(
        get_next_offsets(
            _read_messages(spark, data_dir).where(col("arrival_ts") < handover)
        )
    )
    first_run = consumers.consume_from_offsets(
        spark, source, offsets_path, stop=stop_offsets
    )
    second_run = consumers.consume_from_offsets(spark, source, offsets_path)
    return first_run.select(lit(1).alias("run_no"), "*").union(
        second_run.select(lit(2), "*")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log."""
    return health.offset_gaps(_read_messages(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's load per minute."""
    return health.partition_load(_read_messages(spark, data_dir))


def topic_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches in which a topic's traffic spiked or dropped relative to the previous five minutes."""
    return health.rate_anomalies(_read_messages(spark, data_dir))


def topic_silence_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the idle-partition alert job and read back its alerts."""
    replay = Replay.temporary(spark).prepare_in_arrival_order(
        {_MESSAGES_TABLE: _read_message_metadata(spark, data_dir)}
    )
    replay.play(
        lambda run: health.start_silence_alerts(
            spark, replay.source(_MESSAGES_TABLE), replay.output, run
        )
    )
    return health.idle_periods_table(spark, replay.output).read()
