"""Streams of raw topic messages, read from Kafka or from a directory of captured messages.

A source is either ``kafka://host:port[,host:port...]`` or a path to Parquet files with the
``schemas.TOPIC_MESSAGES`` schema. Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillstream import schemas
from tillstream.runtime import configure
from tillstream.sources.tables import stream_files

KAFKA_SCHEME = "kafka://"
PARTITION_KEYS = ["topic", "partition_id"]
OFFSETS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"
ALL_TOPICS = re.compile(".*")

# Kafka's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2

# One or more comma-separated topic names, or a regex that must match the full topic name.
Topics = str | re.Pattern


def is_kafka(source: str) -> bool:
    """Return whether the source is a Kafka URI rather than a file path."""
    return source.startswith(KAFKA_SCHEME)


def in_topics(topics: Topics) -> Column:
    """Return a predicate matching messages from the given topics."""
    if isinstance(topics, re.Pattern):
        return col("topic").rlike(rf"(?s)\A(?:{topics.pattern})\z")
    return col("topic").isin(topics.split(","))


def stream_topics(
    spark: SparkSession,
    source: str,
    topics: Topics,
    start_offsets: DataFrame | None = None,
    options: Mapping[str, str] | None = None,
    partition_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream the topics' messages with string keys and values, from the earliest offsets or ``start_offsets``.

    Partitions without a start offset are read in full. See ``build_kafka_options`` for ``partition_counts``.
    """
    if is_kafka(source):
        reader_options = {
            **build_kafka_options(source, topics, start_offsets, partition_counts),
            **(options or {}),
        }
        messages = from_kafka_records(
            configure(spark).readStream.format("kafka").options(**reader_options).load()
        )
    else:
        messages = stream_files(spark, source, schemas.TOPIC_MESSAGES, options).where(
            in_topics(topics)
        )
    if start_offsets is None:
        return messages
    is_unconsumed = col("next_offset").isNull() | (
        col("msg_offset") >= col("next_offset")
    )
    # Safe to broadcast: one row per Kafka partition, regardless of message volume.
    return (
        messages.join(broadcast(start_offsets), PARTITION_KEYS, "left")
        .where(is_unconsumed)
        .select(*messages.columns)
    )


def build_kafka_options(
    source: str,
    topics: Topics,
    start_offsets: DataFrame | None = None,
    partition_counts: Mapping[str, int] | None = None,
) -> dict[str, str]:
    """Build options for Spark's Kafka reader, which requires start offsets for either all partitions or none.

    ``partition_counts`` maps each topic to its number of partitions. If given, partitions missing from
    ``start_offsets`` begin at their earliest offset. Otherwise all partitions do, and messages before
    ``start_offsets`` are read and then discarded.
    """
    offsets = {
        topic: dict.fromkeys(map(str, range(count)), _EARLIEST_OFFSET)
        for topic, count in (partition_counts or {}).items()
    }
    # Safe to collect: one row per Kafka partition, regardless of message volume.
    for row in (
        start_offsets.where(in_topics(topics)).collect()
        if offsets and start_offsets is not None
        else []
    ):
        offsets.setdefault(row.topic, {})[str(row.partition_id)] = row.next_offset
    subscription = (
        {"subscribePattern": topics.pattern}
        if isinstance(topics, re.Pattern)
        else {"subscribe": topics}
    )
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "startingOffsets": (
            json.dumps(offsets, sort_keys=True) if offsets else "earliest"
        ),
        **subscription,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka reader to the ``schemas.TOPIC_MESSAGES`` schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrival_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def send_to_kafka(messages: DataFrame, brokers: str) -> None:
    """Send each row's ``msg_key`` and ``msg_value`` to its ``topic``. Raise if any send fails."""
    records = messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )
    records.write.format("kafka").option(
        "kafka.bootstrap.servers", brokers.removeprefix(KAFKA_SCHEME)
    ).save()


def get_next_offsets(messages: DataFrame) -> DataFrame:
    """Return the next offset to consume (max offset + 1) for each topic partition."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )
