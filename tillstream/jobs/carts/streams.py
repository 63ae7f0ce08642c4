"""Stateful streaming jobs that track carts across batches: inactivity reminders and cart sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import MINUTE, plus_seconds
from tillstream.jobs.carts.abandoned import is_add, is_cart_change
from tillstream.operators.ordered import OrderedRows, next_row, running_min, running_sum
from tillstream.schemas import ARRIVAL_ORDER
from tillstream.sources.messages import encode
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, StreamRun
from tillstream.streaming.sinks import Outbox

_ACTIVITY_SCHEMA = "seq bigint, arrival_ts timestamp, user_id string, is_sale boolean, due_ts timestamp"
_CART_SIZES_SCHEMA = "user_id string, cart_size bigint, peak_size bigint, ignored_removes bigint, last_event_ts timestamp"


def reminder_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox for cart reminders."""
    return Outbox(
        spark, output, "seq bigint, user_id string, due_ts timestamp", brokers
    )


def start_cart_reminders(
    spark: SparkSession,
    cart_source: str,
    sale_source: str,
    output: str,
    run: StreamRun,
    *,
    timeout_seconds: int = 30 * MINUTE,
    batch_seconds: int = BATCH_SECONDS,
    output_topic: str = "cart_reminders",
    brokers: str | None = None,
) -> StreamingQuery:
    """Publish a reminder when a user has no cart activity or purchase for ``timeout_seconds`` after an add.

    A state table stores each user's latest activity, and a trigger only accesses users who are active or due.
    Time advances with every row of either stream and, in live runs, with the wall clock, so a timeout can fire
    without another event from that user.
    """
    state_table = KeyedTable(
        spark, run.state_path("latest_activity"), _ACTIVITY_SCHEMA, ["user_id"]
    )
    batch_buffer = BatchBuffer(run, batch_seconds)
    outbox = reminder_outbox(spark, output, brokers)

    def process_batch(batch: MicroBatch) -> None:
        released = batch_buffer.release(batch, batch.rows)
        due_ts = col("due_ts")
        is_due = (due_ts >= released.since) & (due_ts < released.clock)
        new_events = released.rows.where(col("user_id").isNotNull()).drop("batch_ts")
        user_ids = new_events.select("user_id").union(
            state_table.keys_where(is_due, before=batch.label)
        )
        all_events = new_events.unionByName(
            state_table.lookup(user_ids, before=batch.label)
        )
        # On equal timestamps, a sale sorts after an add.
        by_user = OrderedRows.of(
            all_events, ["user_id"], ["arrival_ts", "is_sale", "seq"], guide=new_events
        )
        activity = batch.cache(
            by_user.with_columns(following=next_row("arrival_ts")).rows
        )
        is_latest = col("following").isNull()
        reminders = activity.where(
            is_due & (is_latest | (col("following.arrival_ts") > due_ts))
        )
        fields = {"userId": "user_id", "dueAt": "due_ts"}
        batch.write_meanwhile(
            outbox.publish, encode(reminders, output_topic, "user_id", fields)
        )
        state_table.upsert(
            activity.where(is_latest), batch.label, keep=due_ts >= released.clock
        )

    # Null out user_id on irrelevant rows instead of dropping them, because they still advance stream time.
    changes = run.read_records(spark, cart_source, schemas.CART_EVENTS).select(
        *ARRIVAL_ORDER,
        when(is_cart_change(), col("user_id")).alias("user_id"),
        lit(False).alias("is_sale"),
        when(is_add(), plus_seconds("arrival_ts", timeout_seconds)).alias("due_ts"),
    )
    sales = run.read_records(spark, sale_source, schemas.ITEM_TRANSACTIONS).select(
        *ARRIVAL_ORDER,
        when(col("amount") > 0, col("user_id")).alias("user_id"),
        lit(True).alias("is_sale"),
    )
    return batch_buffer.start(
        changes.unionByName(sales, allowMissingColumns=True), process_batch, timed=True
    )


def cart_sizes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that stores the number of items in each user's cart."""
    return KeyedTable(spark, f"{output}/cart_sizes", _CART_SIZES_SCHEMA, ["user_id"])


def start_cart_sizes(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Incrementally update the ``cart_sizes`` table. Removes from an empty cart are counted but otherwise ignored."""
    sizes_table = cart_sizes_table(spark, output)
    batch_buffer = BatchBuffer(run, batch_seconds, keep_late=True)

    def process_batch(batch: MicroBatch) -> None:
        changes = batch_buffer.release(batch, batch.rows).rows
        sizes_table.upsert(
            _apply_cart_changes(
                sizes_table.lookup(changes, before=batch.label), changes
            ),
            batch.label,
        )

    return batch_buffer.start(
        run.read_records(spark, source, schemas.CART_EVENTS).where(is_cart_change()),
        process_batch,
    )


def _apply_cart_changes(carts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply add and remove events to the stored carts and return the updated state.

    Clamping the count at zero needs no sequential fold: the number of ignored removes is the furthest the unclamped
    running sum has dropped below zero, and the cart size is that sum plus the ignored removes.
    """
    # Stored carts have a null arrival_ts, so they sort first for each user.
    deltas = changes.select(
        "user_id", *ARRIVAL_ORDER, when(is_add(), 1).otherwise(-1).alias("step")
    ).unionByName(
        carts.withColumnRenamed("cart_size", "step"), allowMissingColumns=True
    )
    running_totals = (
        OrderedRows.of(deltas, ["user_id"], ARRIVAL_ORDER, guide=changes)
        .with_columns(level=running_sum(col("step")))
        .with_columns(deficit=running_min(least("level", lit(0))))
    )
    return running_totals.rows.groupBy("user_id").agg(
        (F.sum("step") - F.min("deficit")).alias("cart_size"),
        greatest(F.max(col("level") - col("deficit")), F.max("peak_size")).alias(
            "peak_size"
        ),
        (coalesce(F.max("ignored_removes"), lit(0)) - F.min("deficit")).alias(
            "ignored_removes"
        ),
        F.max(coalesce("arrival_ts", "last_event_ts")).alias("last_event_ts"),
    )
