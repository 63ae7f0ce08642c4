"""Top sellers: items that reach a sales count or revenue threshold within a sliding window of arrival time."""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.money import split_amount, format_total
from tillstream.jobs.sales.catalog import with_item_details_as_of, with_item_details
from tillstream.operators.intervals import sliding_window_sums
from tillstream.operators.ordered import OrderedRows, running_count
from tillstream.plans.barriers import with_columns_no_pushdown
from tillstream.schemas import MONEY_TOTAL_TYPE
from tillstream.sources.messages import OUTPUT_TOPIC, SALE, SALE_TOPIC, decode, encode
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import MicroBatch, Sink, StreamRun
from tillstream.streaming.sinks import Outbox, Quarantine, parquet_sink

log = logging.getLogger(__name__)

# An item is a top seller if it reaches either threshold in a window with this duration and slide interval.
MIN_COUNT = 3
MIN_AMOUNT = Decimal(100)
WINDOW_SECONDS = 5
SLIDE_SECONDS = 1

# The buyer field is unused here, so a malformed value doesn't invalidate the sale.
_REQUIRED_SALE_FIELDS = [field for field in SALE if field.required]
_TOP_SELLER_SCHEMA = (
    "window_start timestamp, window_end timestamp, id string, txn_count bigint, total_amount decimal(38,18), "
    "description string, discount decimal(5,2)"
)
_TOP_SELLER_FIELDS = {"id": "id", "description": "description", "discount": "discount"}


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null item and amount, including duplicates, zero amounts and refunds."""
    return sales.where(col("item_id").isNotNull() & col("amount").isNotNull())


def aggregate_item_totals(sales: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute ``txn_count`` and the exact ``total_amount``, grouped by item and any additional ``group_cols``."""
    agg_exprs = [
        count("*").alias("txn_count"),
        F.sum(col("amount").cast(_max_precision_amount_type(sales))).alias(
            "total_amount"
        ),
    ]
    return filter_valid_sales(sales).groupBy(*group_cols, "item_id").agg(*agg_exprs)


def aggregate_window_totals(
    sales: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Compute each item's totals for every sliding window in which it was sold.

    Extreme amounts neither fail the job nor corrupt a sum. If the sum overflows ``total_amount``, that column is
    null and ``oversized_total`` holds the sum as a string.
    """
    amount_parts = split_amount(col("amount"))
    sums = sliding_window_sums(
        filter_valid_sales(sales),
        ["item_id"],
        window_seconds,
        slide_seconds,
        txn_count=lit(1),
        **amount_parts,
    )
    totals = with_columns_no_pushdown(
        sums, {"text": format_total(*map(col, amount_parts))}
    )
    decimal_total = col("text").try_cast(_max_precision_amount_type(sales))
    total_cols = {
        "total_amount": decimal_total,
        "oversized_total": when(decimal_total.isNull(), col("text")),
    }
    return totals.withColumns(total_cols).drop("text", *amount_parts)


def is_top_seller(
    min_count: int = MIN_COUNT, min_amount: Decimal = MIN_AMOUNT
) -> Column:
    """Return a predicate that is true when an item's window totals meet either threshold."""
    meets_min_amount = coalesce(
        col("total_amount") >= min_amount, ~col("oversized_total").startswith("-")
    )
    return (col("txn_count") >= min_count) | meets_min_amount


def top_seller_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox that the top-seller job publishes to."""
    return Outbox(spark, output, _TOP_SELLER_SCHEMA, brokers)


def start_top_sellers(
    spark: SparkSession,
    source: str,
    catalog: str | DataFrame,
    output: str,
    run: StreamRun,
    *,
    topic: str = SALE_TOPIC,
    typed: bool = False,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    min_count: int = MIN_COUNT,
    min_amount: Decimal = MIN_AMOUNT,
    output_topic: str = OUTPUT_TOPIC,
    brokers: str | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Publish each top seller from the sales topic with its catalog details, once per qualifying window.

    If ``typed`` is set, the source contains ``item_transactions`` rows instead of messages. If ``catalog`` is a path,
    it is reloaded on each publish; see ``with_item_details_as_of``. If ``sink`` is given, it replaces the outbox.
    Top sellers whose total overflows are also written to the ``oversized_totals`` table.
    """
    quarantine = Quarantine(spark, output)
    output_sink = sink or top_seller_outbox(spark, output, brokers).publish
    window_buffer = BatchBuffer(run, slide_seconds, window_seconds=window_seconds)

    def report_oversized_totals(oversized_totals: DataFrame, label: str) -> None:
        if not oversized_totals.isEmpty():
            log.warning(
                "batch %s has totals too large for their column; see %s/oversized_totals",
                label,
                output,
            )
            parquet_sink(f"{output}/oversized_totals")(oversized_totals, label)

    def publish_batch(batch: MicroBatch) -> None:
        released = window_buffer.release(
            batch, batch.rows if typed else quarantine.sift(batch)
        )
        totals = released.closed_windows(
            aggregate_window_totals(released.rows, window_seconds, slide_seconds)
        )
        top_sellers = batch.cache(totals.where(is_top_seller(min_count, min_amount)))
        is_path = isinstance(catalog, str)
        enriched = (
            with_item_details_as_of(top_sellers, catalog, "window_end")
            if is_path
            else with_item_details(top_sellers, catalog)
        )
        messages = encode(
            enriched.withColumnRenamed("item_id", "id"),
            output_topic,
            "id",
            _TOP_SELLER_FIELDS,
        )
        output_sink(messages, batch.label)
        report_oversized_totals(
            top_sellers.where(col("oversized_total").isNotNull()), batch.label
        )

    if typed:
        return window_buffer.start(
            run.read_records(spark, source, schemas.ITEM_TRANSACTIONS), publish_batch
        )
    return window_buffer.start(
        decode(run.read_topics(spark, source, topic), {topic: _REQUIRED_SALE_FIELDS}),
        publish_batch,
    )


def top_seller_spells(
    sales: DataFrame,
    catalog: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    min_count: int = MIN_COUNT,
    min_amount: Decimal = MIN_AMOUNT,
) -> DataFrame:
    """Find top sellers in historical sales and merge each item's consecutive windows into streaks."""
    windows = aggregate_window_totals(sales, window_seconds, slide_seconds).where(
        is_top_seller(min_count, min_amount)
    )
    partition_guide = sales.withColumnRenamed("arrival_ts", "window_start")
    numbered_windows = (
        OrderedRows.of(windows, ["item_id"], ["window_start"], partition_guide)
        .with_columns(number=running_count())
        .rows
    )
    # Gaps and islands: start - slide * row number is constant across consecutive windows, so it identifies the streak.
    streak_id = unix_seconds("window_start") - slide_seconds * col("number")
    streaks = numbered_windows.groupBy("item_id", streak_id.alias("spell")).agg(
        F.min("window_start").alias("spell_start"),
        F.max("window_end").alias("spell_end"),
        count("*").alias("window_count"),
        F.max("txn_count").alias("peak_count"),
        F.max("total_amount").cast(MONEY_TOTAL_TYPE).alias("peak_amount"),
    )
    return with_item_details(streaks.drop("spell"), catalog)


def _max_precision_amount_type(sales: DataFrame) -> str:
    return f"decimal(38,{sales.schema['amount'].dataType.scale})"
