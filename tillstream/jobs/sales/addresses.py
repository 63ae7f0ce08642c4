"""Join delivery addresses to sales and maintain their SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators.asof import join_as_of
from tillstream.operators.increments import plan_daily_increments
from tillstream.operators.intervals import with_batch_ts
from tillstream.operators.ordered import (
    OrderedRows,
    next_row,
    previous_row,
    running_sum,
)
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.per_batch import start_per_batch
from tillstream.streaming.run import Sink, StreamRun

JOIN_BATCH_SECONDS = 1

_HISTORY_SCHEMA = "user_id string, version_no bigint, street string, valid_from timestamp, valid_to timestamp, is_current boolean"


def join_within_batches(
    addresses: DataFrame, sales: DataFrame, batch_seconds: int = JOIN_BATCH_SECONDS
) -> DataFrame:
    """Join address updates to sales on user and batch interval.

    Including the batch in the join key distributes a hot user's rows across tasks. Adaptive query execution handles
    skew within a single batch by splitting it across as many tasks as needed.
    """
    batched_updates = with_batch_ts(addresses, batch_seconds).selectExpr(
        "batch_ts", "user_id", "seq AS address_seq", "street"
    )
    batched_sales = with_batch_ts(sales, batch_seconds).selectExpr(
        "batch_ts", "user_id", "seq AS txn_seq", "amount"
    )
    joined = batched_updates.join(batched_sales, ["batch_ts", "user_id"])
    return joined.select(
        "address_seq", "txn_seq", "batch_ts", "user_id", "street", "amount"
    )


def start_address_join(
    spark: SparkSession,
    address_source: str,
    sale_source: str,
    sink: Sink,
    run: StreamRun,
    *,
    batch_seconds: int = JOIN_BATCH_SECONDS,
) -> StreamingQuery:
    """Join a stream of address updates with a stream of sales by user, within each batch."""

    def join_batch(batch_df: DataFrame) -> DataFrame:
        return join_within_batches(
            batch_df.where("NOT is_sale"), batch_df.where("is_sale"), batch_seconds
        )

    addresses = run.read_records(
        spark, address_source, schemas.ADDRESS_UPDATES
    ).withColumn("is_sale", lit(False))
    sales = run.read_records(spark, sale_source, schemas.ITEM_TRANSACTIONS).withColumn(
        "is_sale", lit(True)
    )
    return start_per_batch(
        addresses.unionByName(sales, allowMissingColumns=True),
        join_batch,
        sink,
        run,
        batch_seconds,
    )


def addresses_at_sale(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join each sale to the buyer's latest address as of the sale time, with no lookback limit."""
    return join_as_of(
        sales.drop("item_id"), addresses, "user_id", "arrival_ts", "seq"
    ).select(
        "seq",
        "user_id",
        "amount",
        col("match.seq").alias("address_seq"),
        col("match.arrival_ts").alias("address_ts"),
        "match.street",
    )


def merge_address_history(
    addresses: DataFrame,
    output: str,
    days_per_increment: int = 1,
    complete_before: date | None = None,
) -> DataFrame:
    """Merge unprocessed days into the SCD Type 2 table ``address_history`` and return it.

    Each street change opens a new version and closes the previous one. Each increment is one atomic upsert. Days on
    or after ``complete_before`` are deferred, and late-arriving rows for an already merged day are rejected.
    """
    history = KeyedTable(
        addresses.sparkSession,
        f"{output}/address_history",
        _HISTORY_SCHEMA,
        ["user_id", "version_no"],
    )
    valid_updates = addresses.where(col("user_id").isNotNull())
    increments = plan_daily_increments(
        valid_updates,
        f"{output}/days",
        history.last_label(),
        days_per_increment,
        complete_before,
    )
    for label, is_in_increment in increments.items():
        updates = valid_updates.where(is_in_increment)
        history.upsert(
            _build_scd2_changes(history.lookup(updates).where("is_current"), updates),
            label,
        )
    return history.read()


def _build_scd2_changes(current_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: current versions, closed if superseded, and new versions from the updates."""
    # The current version sorts first and seeds the running sum with its version number; each change adds one.
    seed_rows = current_versions.select(
        "user_id",
        "street",
        col("valid_from").alias("arrival_ts"),
        col("version_no").alias("step"),
    )
    combined = updates.withColumn("step", lit(1)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    versions = (
        OrderedRows.of(combined, ["user_id"], schemas.ARRIVAL_ORDER, guide=updates)
        .with_columns(previous=previous_row("street"))
        .where(
            col("previous").isNull() | ~col("street").eqNullSafe(col("previous.street"))
        )
        .with_columns(
            version_no=running_sum(col("step")), following=next_row("arrival_ts")
        )
    )
    return versions.rows.select(
        "user_id",
        "version_no",
        "street",
        col("arrival_ts").alias("valid_from"),
        col("following.arrival_ts").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )
