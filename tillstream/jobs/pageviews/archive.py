"""Page-view storage: Avro schemas, archive compaction, and republishing to the page-view topic."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    get,
    split,
    timestamp_seconds,
    unix_seconds,
)

from tillstream.functions.time import utc_day
from tillstream.jobs.pageviews.cleaning import VIEW_FIELDS, is_complete
from tillstream.operators.ranking import first_per_key
from tillstream.sources.avro import read_avro
from tillstream.sources.files import Location
from tillstream.sources.messages import PAGE_VIEW, PAGE_VIEW_TOPIC, encode
from tillstream.sources.stored import SnapshotTable
from tillstream.streaming.sinks import Outbox

VIEW_AVRO_SCHEMA = {
    "type": "record",
    "name": "PageView",
    "namespace": "tillstream",
    "fields": [
        {"name": "page_view_id", "type": "long"},
        {"name": "user_id", "type": "string"},
        {"name": "url", "type": "string"},
        {"name": "event_timestamp", "type": "double"},
    ],
}
COUNTED_VIEW_AVRO_SCHEMA = {
    **VIEW_AVRO_SCHEMA,
    "fields": [*VIEW_AVRO_SCHEMA["fields"], {"name": "views_counter", "type": "long"}],
}

_ARCHIVE_SCHEMA = "page_view_id bigint, user_id string, url string, event_timestamp double, run_epoch bigint, event_day date"


def event_timestamp() -> Column:
    """Convert the event time to its Avro representation: floored epoch seconds, cast to double."""
    return unix_seconds("event_time").cast("double").alias("event_timestamp")


def as_avro_records(counted_views: DataFrame) -> DataFrame:
    """Project counted views onto the fields of ``COUNTED_VIEW_AVRO_SCHEMA``."""
    return counted_views.select(
        "page_view_id", "user_id", "url", event_timestamp(), "views_counter"
    )


def compact_runs(spark: SparkSession, runs: str, archive: str) -> DataFrame:
    """Compact per-run Avro folders into one deduplicated archive, partitioned by event day.

    Each folder under ``runs`` is named after its run's start time in epoch seconds. For duplicate ids, the earliest
    run's record is kept. The run folders are not modified. The archive is a snapshot table that each compaction
    overwrites. Returns the archived rows.
    """
    runs_folder = Location(spark, runs)
    run_name = get(split(col("_metadata.file_path"), "/+"), runs_folder.depth)
    records = read_avro(spark, [runs], VIEW_AVRO_SCHEMA).withColumn(
        "run_epoch", run_name.try_cast("bigint")
    )
    run_records = records.where(col("run_epoch").isNotNull())
    deduplicated = first_per_key(
        run_records,
        ["page_view_id"],
        ["run_epoch", "event_timestamp", "user_id", "url"],
    )
    with_event_day = deduplicated.withColumn(
        "event_day", utc_day(timestamp_seconds(floor("event_timestamp")))
    )
    table = SnapshotTable(spark, archive, _ARCHIVE_SCHEMA, partition_by=["event_day"])
    # Rebalance so that small partitions get a single file and large ones are split into evenly sized files.
    table.replace(with_event_day.hint("rebalance", "event_day"))
    return table.read()


def republish_page_views(
    views: DataFrame,
    output: str,
    topic: str = PAGE_VIEW_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Republish stored views as JSON keyed by user, so that a consumer can reprocess history.

    Incomplete and duplicate rows are dropped first. Returns the messages published by this call.
    """
    deliveries = views.where(is_complete()).select("seq", *VIEW_FIELDS).distinct()
    outbox = Outbox(views.sparkSession, output, "seq bigint", brokers)
    label = f"republish-{uuid.uuid4().hex}"
    outbox.publish(
        encode(
            deliveries,
            topic,
            "user_id",
            {field.name: field.column for field in PAGE_VIEW},
        ),
        label,
    )
    return outbox.sent.read(label)
