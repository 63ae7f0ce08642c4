"""Suspicious payment detection: velocity alerts, duplicate payments, and amount outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import MICROS_PER_SECOND, MINUTE, micros_between
from tillstream.jobs.payments.screening import (
    PARTY_COLUMNS,
    filter_accepted_payments,
    is_positive,
)
from tillstream.operators.intervals import sliding_window_sums
from tillstream.operators.ordered import OrderedRows, previous_row, running_sum
from tillstream.schemas import ARRIVAL_ORDER, MONEY_TOTAL_TYPE
from tillstream.sources.messages import encode
from tillstream.streaming.per_batch import start_per_window
from tillstream.streaming.run import Sink, StreamRun
from tillstream.streaming.sinks import Outbox

_ALERT_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_id string, "
    f"payment_count bigint, total_amount {MONEY_TOTAL_TYPE}, recipient_count bigint"
)
_ALERT_FIELDS = {
    "userId": "user_id",
    "windowStart": "window_start",
    "windowEnd": "window_end",
    "paymentCount": "payment_count",
    "totalAmount": "total_amount",
    "recipientCount": "recipient_count",
}


def velocity_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox for velocity alerts."""
    return Outbox(spark, output, _ALERT_SCHEMA, brokers)


def start_velocity_alerts(
    spark: SparkSession,
    source: str,
    blocked_users: DataFrame,
    output: str,
    run: StreamRun,
    *,
    window_seconds: int = MINUTE,
    slide_seconds: int = 10,
    min_count: int = 5,
    min_amount: int = 1000,
    output_topic: str = "payment_velocity_alerts",
    brokers: str | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Publish an alert for each sliding window where a sender's accepted payments reach a count or amount threshold."""

    def build_alerts(payments: DataFrame) -> DataFrame:
        accepted = filter_accepted_payments(payments, blocked_users).where(
            col("user_id").isNotNull()
        )
        sum_exprs = {"payments": lit(1), "amount": col("amount")}
        per_recipient = sliding_window_sums(
            accepted, PARTY_COLUMNS, window_seconds, slide_seconds, **sum_exprs
        )
        totals = per_recipient.groupBy("window_start", "window_end", "user_id").agg(
            F.sum("payments").alias("payment_count"),
            F.sum("amount").alias("total_amount"),
            F.count("to_user_id").alias("recipient_count"),
        )
        alerts = totals.where(
            (col("payment_count") >= min_count) | (col("total_amount") >= min_amount)
        )
        return encode(alerts, output_topic, "user_id", _ALERT_FIELDS)

    stream = run.read_records(spark, source, schemas.PAYMENTS)
    publish = velocity_outbox(spark, output, brokers).publish
    return start_per_window(
        stream, build_alerts, sink or publish, run, window_seconds, slide_seconds
    )


def repeated_payments(payments: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Find likely double charges: payments that repeat a sender, recipient and amount within ``within_seconds``."""
    valid = payments.where(is_positive()).dropna(subset=list(PARTY_COLUMNS))
    by_parties_and_amount = OrderedRows.of(
        valid, [*PARTY_COLUMNS, "amount"], ARRIVAL_ORDER
    )
    gap_us = micros_between("previous.arrival_ts", "arrival_ts")
    return (
        by_parties_and_amount.with_columns(previous=previous_row(*ARRIVAL_ORDER))
        .rows.where(gap_us <= within_seconds * MICROS_PER_SECOND)
        .select(
            "seq",
            col("previous.seq").alias("previous_seq"),
            *PARTY_COLUMNS,
            "amount",
            gap_us.alias("gap_us"),
        )
    )


def amount_outliers(
    payments: DataFrame, min_history: int = 5, factor: int = 5
) -> DataFrame:
    """Return payments above ``factor`` times the mean of the sender's prior payments, compared without rounding."""
    valid = payments.where(is_positive() & col("user_id").isNotNull()).select(
        *ARRIVAL_ORDER, "user_id", "amount"
    )
    with_history = OrderedRows.of(valid, ["user_id"], ARRIVAL_ORDER).with_columns(
        prior_count=running_sum(lit(1), include_current=False),
        prior_sum=running_sum(col("amount"), include_current=False),
    )
    count = col("prior_count")
    total = col("prior_sum")
    return with_history.rows.where(
        (count >= min_history) & (col("amount") * count > factor * total)
    ).select(
        "seq",
        "user_id",
        "amount",
        "prior_count",
        (total.cast("double") / count).alias("prior_mean"),
    )
