"""Abandoned cart detection: emit one notification per add event for users with no removes in the same batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.time import DAY, plus_seconds
from tillstream.jobs.sales.reports import filter_purchases
from tillstream.operators.asof import join_as_of
from tillstream.operators.intervals import with_batch_ts
from tillstream.operators.lookup import join_skewed
from tillstream.schemas import ARRIVAL_ORDER
from tillstream.sources.messages import (
    CART_EVENT,
    CART_KINDS,
    CART_TOPIC,
    OUTPUT_TOPIC,
    decode,
    encode,
)
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, Sink, StreamRun
from tillstream.streaming.sinks import Outbox, Quarantine

_NOTIFICATION_SCHEMA = (
    "partition_id bigint, msg_offset bigint, batch_ts timestamp, id string"
)


def is_cart_change() -> Column:
    """Match events with a user ID and a kind of exactly add or remove. No others trigger or cancel notifications."""
    return col("user_id").isNotNull() & col("kind").isin(*CART_KINDS)


def is_add() -> Column:
    """Match add-to-cart events."""
    return col("kind") == "add"


def build_notifications(events: DataFrame) -> DataFrame:
    """Return add events whose user has no remove with the same ``batch_ts``, renaming ``user_id`` to ``id``.

    Anti-joins against the distinct (user, batch) pairs that have a remove, to avoid collecting events per group.
    """
    changes = events.where(is_cart_change())
    remove_keys = changes.where(~is_add()).select("user_id", "batch_ts").distinct()
    adds = join_skewed(
        changes.where(is_add()), remove_keys, remove_keys.columns, "left_anti"
    )
    return adds.withColumnRenamed("user_id", "id")


def notification_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox for abandoned-cart notifications."""
    return Outbox(spark, output, _NOTIFICATION_SCHEMA, brokers)


def start_abandoned_carts(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topic: str = CART_TOPIC,
    batch_seconds: int = BATCH_SECONDS,
    output_topic: str = OUTPUT_TOPIC,
    brokers: str | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Publish a notification, keyed by user, for each add event whose user has no removes in the same batch.

    If ``sink`` is provided, notifications are written to it instead of the outbox.
    """
    quarantine = Quarantine(spark, output)
    publish = sink or notification_outbox(spark, output, brokers).publish
    batch_buffer = BatchBuffer(run, batch_seconds)

    def process_batch(batch: MicroBatch) -> None:
        events = batch_buffer.release(batch, quarantine.sift(batch)).rows
        publish(
            encode(build_notifications(events), output_topic, "id", {"id": "id"}),
            batch.label,
        )

    return batch_buffer.start(
        decode(run.read_topics(spark, source, topic), {topic: CART_EVENT}),
        process_batch,
    )


def notification_outcomes(
    events: DataFrame,
    sales: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    within_seconds: int = DAY,
) -> DataFrame:
    """Recompute historical notifications and join each to the user's next purchase in ``within_seconds``, if any."""
    notifications = build_notifications(with_batch_ts(events, batch_seconds)).select(
        *ARRIVAL_ORDER, "batch_ts", "id"
    )
    purchases = filter_purchases(sales).select(
        col("user_id").alias("id"), *ARRIVAL_ORDER
    )
    next_purchase_ts = col("match.arrival_ts")
    purchase_ts = when(
        next_purchase_ts <= plus_seconds("arrival_ts", within_seconds), next_purchase_ts
    )
    return join_as_of(
        notifications, purchases, "id", "arrival_ts", "seq", forward=True
    ).select(
        "seq",
        "batch_ts",
        "id",
        purchase_ts.isNotNull().alias("bought"),
        purchase_ts.alias("purchase_ts"),
    )
