"""Decode truck sensor feeds from text lines and route each kind of reading to its own topic.

A line is ``<epoch ms>,<truck>,speed,<number>`` or ``<epoch ms>,<truck>,position,<latitude>,<longitude>``.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.messages import encode
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, StreamRun
from tillstream.streaming.sinks import Outbox, Quarantine

RAW_SENSOR_TOPICS = ".*-raw-sensors"

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_LINE_PATTERN = rf"\A[0-9]{{1,13}},[^,]+,(?:speed,{_NUMBER_PATTERN}|position,{_NUMBER_PATTERN},{_NUMBER_PATTERN})\z"
_MEASURES = {"speed": ("speed",), "position": ("latitude", "longitude")}
_READING_SCHEMA = (
    "source_topic string, partition_id bigint, msg_offset bigint, reading_time timestamp, truck_id string, "
    "kind string, speed double, latitude double, longitude double"
)


def decode_readings(messages: DataFrame) -> DataFrame:
    """Parse each line into columns and add a rejection ``reason``: 'empty', 'bad_value', or null if valid."""
    text = col("msg_value")
    fields = when(text.rlike(_LINE_PATTERN), split(text, ","))
    measures = {
        name: when(fields[2] == kind, fields[3 + index].cast("double"))
        for kind, names in _MEASURES.items()
        for index, name in enumerate(names)
    }
    return messages.withColumns(
        {
            "reason": when(text.isNull() | (text == ""), "empty").when(
                fields.isNull(), "bad_value"
            ),
            "reading_time": timestamp_millis(fields[0].cast("bigint")),
            "truck_id": fields[1],
            "kind": fields[2],
            **measures,
        }
    )


def reading_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox that the sensor job publishes readings to."""
    return Outbox(spark, output, _READING_SCHEMA, brokers)


def start_sensor_split(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topic_pattern: str = RAW_SENSOR_TOPICS,
    speed_topic: str = "truck_speeds",
    position_topic: str = "truck_positions",
    batch_seconds: int = BATCH_SECONDS,
    brokers: str | None = None,
) -> StreamingQuery:
    """Decode the raw sensor topics, and publish speeds and positions to their own topics as JSON keyed by truck."""
    quarantine = Quarantine(spark, output)
    outbox = reading_outbox(spark, output, brokers)

    def process_batch(batch: MicroBatch) -> None:
        readings = quarantine.sift(batch).withColumnRenamed("topic", "source_topic")
        speeds = _encode_readings(readings, "speed", speed_topic)
        positions = _encode_readings(readings, "position", position_topic)
        outbox.publish(speeds.unionByName(positions), batch.label)

    return run.start(
        decode_readings(run.read_topics(spark, source, re.compile(topic_pattern))),
        process_batch,
        batch_seconds,
    )


def _encode_readings(readings: DataFrame, kind: str, topic: str) -> DataFrame:
    fields = {
        "truckId": "truck_id",
        "readingTime": "reading_time",
        **{name: name for name in _MEASURES[kind]},
    }
    return encode(readings.where(col("kind") == kind), topic, "truck_id", fields)
