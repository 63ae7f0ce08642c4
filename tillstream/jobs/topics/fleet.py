"""Fleet analytics over truck sensor feeds: speeding alerts and mileage per truck."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    least,
    lit,
    max_by,
    radians,
    sin,
    sqrt,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.time import MINUTE, interval_start
from tillstream.jobs.topics.sensors import RAW_SENSOR_TOPICS, decode_readings
from tillstream.operators.ordered import (
    OrderedRows,
    nearest_non_null,
    previous_row,
    running_max,
    running_sum,
)
from tillstream.operators.ranking import first_per_key, last_per_key
from tillstream.sources.messages import encode
from tillstream.sources.stored import KeyedTable
from tillstream.sources.topics import in_topics
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, Sink, StreamRun
from tillstream.streaming.sinks import Outbox, Quarantine

EARTH_RADIUS_KM = 6371

_STREAM_ORDER = ("arrival_ts", "topic", "partition_id", "msg_offset")
_TRUCK_STATE_SCHEMA = "truck_id string, streak bigint, peak_speed double, position struct<latitude: double, longitude: double>"
_ALERT_SCHEMA = (
    "source_topic string, partition_id bigint, msg_offset bigint, truck_id string, reading_time timestamp, "
    "peak_speed double, latitude double, longitude double"
)
_ALERT_FIELDS = {
    "truckId": "truck_id",
    "readingTime": "reading_time",
    "peakSpeed": "peak_speed",
    "latitude": "latitude",
    "longitude": "longitude",
}


def speeding_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox that speeding alerts are published to."""
    return Outbox(spark, output, _ALERT_SCHEMA, brokers)


def start_speeding_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topic_pattern: str = RAW_SENSOR_TOPICS,
    speed_limit: float = 80,
    readings: int = 3,
    batch_seconds: int = BATCH_SECONDS,
    output_topic: str = "alerts-speeding-drivers",
    brokers: str | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Publish one alert, keyed by truck, when a truck exceeds the limit in ``readings`` consecutive speed readings.

    The alert identifies the reading that triggered it, with the streak's peak speed so far and the last known
    position. Position readings and time gaps don't reset a streak. If ``sink`` is given, it replaces the outbox.
    """
    truck_state = KeyedTable(
        spark, run.state_path("trucks"), _TRUCK_STATE_SCHEMA, ["truck_id"]
    )
    quarantine = Quarantine(spark, output)
    publish = sink or speeding_outbox(spark, output, brokers).publish
    batch_buffer = BatchBuffer(run, batch_seconds, keep_late=True)

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch_buffer.release(batch, quarantine.sift(batch)).rows
        enriched = batch.cache(
            _with_streaks(
                incoming, truck_state.lookup(incoming, before=batch.label), speed_limit
            )
        )
        batch.write_meanwhile(
            truck_state.upsert, last_per_key(enriched, ["truck_id"], _STREAM_ORDER)
        )
        alert_readings = enriched.where(
            (col("kind") == "speed") & (col("streak") == readings)
        )
        source_cols = [col("topic").alias("source_topic"), "partition_id", "msg_offset"]
        alerts = alert_readings.select(
            *source_cols, "truck_id", "reading_time", "peak_speed", "position.*"
        )
        publish(encode(alerts, output_topic, "truck_id", _ALERT_FIELDS), batch.label)

    return batch_buffer.start(
        decode_readings(run.read_topics(spark, source, re.compile(topic_pattern))),
        process_batch,
    )


def fleet_mileage(messages: DataFrame, period_seconds: int = 15 * MINUTE) -> DataFrame:
    """Return each truck's distance driven and last position per event-time period.

    Out-of-range coordinates are dropped, then positions are deduplicated by truck and reading time, keeping the
    first to arrive. Each position adds its great-circle distance from the previous one, regardless of the time gap.
    """
    readings = decode_readings(messages.where(in_topics(re.compile(RAW_SENSOR_TOPICS))))
    positions = readings.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    positions = positions.select(
        "truck_id", "reading_time", *_STREAM_ORDER, "latitude", "longitude"
    )
    deduplicated = first_per_key(positions, ["truck_id", "reading_time"], _STREAM_ORDER)
    by_truck = OrderedRows.of(
        deduplicated, ["truck_id"], ["reading_time"], guide=positions
    )
    segments = by_truck.with_columns(
        previous=previous_row("latitude", "longitude")
    ).rows
    distance = coalesce(
        _haversine_km(col("previous"), struct("latitude", "longitude")), lit(0.0)
    )
    return segments.groupBy(
        "truck_id", interval_start("reading_time", period_seconds).alias("period_start")
    ).agg(
        count("*").alias("position_count"),
        F.sum(distance).alias("distance_km"),
        max_by("latitude", "reading_time").alias("last_latitude"),
        max_by("longitude", "reading_time").alias("last_longitude"),
    )


def _with_streaks(
    readings: DataFrame, truck_state: DataFrame, speed_limit: float
) -> DataFrame:
    """Add the truck's speeding ``streak``, that streak's ``peak_speed`` and last known ``position`` to each reading."""
    state_cols = {
        "streak": (col("kind") == "speed").cast("bigint"),
        "peak_speed": col("speed"),
        "position": when(col("kind") == "position", struct("latitude", "longitude")),
    }
    # A truck's state row has a null arrival time, so it sorts first and seeds the running sum with its streak length.
    combined = readings.withColumns(state_cols).unionByName(
        truck_state, allowMissingColumns=True
    )
    enriched = (
        OrderedRows.of(combined, ["truck_id"], _STREAM_ORDER, guide=readings)
        .with_columns(
            number=running_sum(col("streak")),
            position=nearest_non_null(col("position")),
        )
        .with_columns(
            last_lawful=running_max(
                when(col("speed") <= speed_limit, col("number")).otherwise(0)
            )
        )
        .with_columns(peak=running_max(struct("last_lawful", "peak_speed")))
    )
    return enriched.rows.withColumns(
        {
            "streak": col("number") - col("last_lawful"),
            "peak_speed": col("peak.peak_speed"),
        }
    )


def _haversine_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance in km using the haversine formula, which stays accurate at short distances."""

    def haversine(field: str) -> Column:
        return sin(radians(end[field] - start[field]) / 2) ** 2

    longitude_term = (
        cos(radians(start["latitude"]))
        * cos(radians(end["latitude"]))
        * haversine("longitude")
    )
    half_chord = least(
        sqrt(haversine("latitude") + longitude_term), when(start.isNotNull(), 1.0)
    )
    return 2 * EARTH_RADIUS_KM * asin(half_chord)
