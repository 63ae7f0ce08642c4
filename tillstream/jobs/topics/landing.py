"""Decode raw JSON messages into typed landing tables and quarantine invalid messages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    map_keys,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import json
from tillstream.functions.time import arrival_day
from tillstream.plans.lineage import materialize
from tillstream.plans.sizing import ensure_parallelism
from tillstream.sources.messages import (
    RECORD_SCHEMAS,
    REJECTS_SCHEMA,
    decode,
    record_to_ddl,
    get_rejected_messages,
    get_valid_records,
)
from tillstream.sources.stored import AppendTable, SnapshotTable
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, StreamRun
from tillstream.streaming.sinks import Quarantine

_MESSAGE_METADATA_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, arrival_ts timestamp"
)
_ALL_COLUMNS = (
    "topic partition_id msg_offset arrival_ts "
    "page_view_id user_id url event_time to_user_id item_id amount kind id data is_last"
).split()


class InvalidMessagesError(ValueError):
    """Raised when strict validation finds invalid messages."""


def landing_tables(spark: SparkSession, output: str) -> dict[str, AppendTable]:
    """Return each topic's landing table, named after the topic and partitioned by arrival day."""
    return {
        topic: AppendTable(
            spark,
            f"{output}/{topic}",
            f"{_MESSAGE_METADATA_SCHEMA}, {record_to_ddl(schema)}, arrival_day date",
            ["arrival_day"],
        )
        for topic, schema in RECORD_SCHEMAS.items()
    }


def read_landing_tables(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of all landing tables, filling missing columns with nulls."""
    tables = [table.read() for table in landing_tables(spark, output).values()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    ).select(*_ALL_COLUMNS)


def decode_typed_messages(messages: DataFrame) -> DataFrame:
    """Decode a captured log in batch mode and return the rows that the landing job would write."""
    return get_valid_records(
        decode(ensure_parallelism(messages), RECORD_SCHEMAS)
    ).select(*_ALL_COLUMNS)


def start_topic_landing(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Decode all JSON topics in one stream, and append each topic's records to its own table."""
    tables = landing_tables(spark, output)
    quarantine = Quarantine(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        records = quarantine.sift(batch).select("*", arrival_day())
        for topic, table in tables.items():
            batch.write_meanwhile(table.append, records.where(col("topic") == topic))

    return run.start(
        decode(
            run.read_topics(spark, source, ",".join(RECORD_SCHEMAS)), RECORD_SCHEMAS
        ),
        process_batch,
        batch_seconds,
    )


def quarantine_messages(
    messages: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Validate a captured log, write its invalid messages to the ``quarantine`` snapshot table, and return them.

    With ``strict``, any invalid message raises ``InvalidMessagesError`` after the table has been written.
    """
    table = SnapshotTable(messages.sparkSession, f"{output}/quarantine", REJECTS_SCHEMA)
    table.replace(
        get_rejected_messages(decode(ensure_parallelism(messages), RECORD_SCHEMAS))
    )
    invalid = table.read()
    if strict and (count := invalid.count()):
        raise InvalidMessagesError(f"{count} invalid messages; see {table.folder.path}")
    return invalid


def field_census(messages: DataFrame) -> DataFrame:
    """Profile each topic's top-level JSON fields: their types and the share of objects that contain them."""
    objects = json.with_json_object(
        ensure_parallelism(messages), "entries", col("msg_value")
    ).where(col("entries").isNotNull())
    # Append a null field name as a sentinel, so the same pass also counts each topic's objects.
    field_names = array_append(
        array_distinct(map_keys("entries")), lit(None).cast("string")
    )
    counts = materialize(
        objects.withColumn("field_name", explode(field_names))
        .groupBy(
            "topic",
            "field_name",
            json.json_type(col("entries")[col("field_name")]).alias("json_type"),
        )
        .agg(
            F.count("*").alias("msg_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    totals = counts.where(col("field_name").isNull()).select(
        "topic", col("msg_count").alias("object_count")
    )
    share = (col("msg_count") / col("object_count")).alias("share")
    fields = counts.where(col("field_name").isNotNull()).join(totals, "topic")
    return fields.select(
        "topic",
        "field_name",
        "json_type",
        "msg_count",
        share,
        "first_seen",
        "last_seen",
    )
