"""User accounts: batch statements and streaming balance updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.jobs.payments.screening import filter_accepted_payments
from tillstream.operators.ordered import OrderedRows, running_sum
from tillstream.schemas import ARRIVAL_ORDER, MONEY_TOTAL_TYPE
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.run import StreamRun

_BALANCES_SCHEMA = (
    f"user_id string, sent_count bigint, sent_amount {MONEY_TOTAL_TYPE}, "
    f"received_count bigint, received_amount {MONEY_TOTAL_TYPE}, balance {MONEY_TOTAL_TYPE}"
)


def build_account_entries(payments: DataFrame) -> DataFrame:
    """Split batch or streaming payments into sender debits and recipient credits, dropping entries with a null user."""
    debit = struct(
        lit(False).alias("is_credit"), col("user_id"), (-col("amount")).alias("delta")
    )
    credit = struct(
        lit(True).alias("is_credit"),
        col("to_user_id").alias("user_id"),
        col("amount").alias("delta"),
    )
    return payments.select(*ARRIVAL_ORDER, inline(array(debit, credit))).where(
        col("user_id").isNotNull()
    )


def account_statements(payments: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Return the account entries for accepted payments, with each user's exact running balance."""
    entries = build_account_entries(filter_accepted_payments(payments, blocked_users))
    by_user = OrderedRows.of(
        entries,
        ["user_id"],
        [*ARRIVAL_ORDER, "is_credit"],
        guide=build_account_entries(payments),
    )
    return by_user.with_columns(balance=running_sum(col("delta"))).rows.select(
        "seq",
        when(col("is_credit"), "credit").otherwise("debit").alias("side"),
        "user_id",
        "arrival_ts",
        "delta",
        col("balance").cast(MONEY_TOTAL_TYPE),
    )


def balances_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of per-user balances and sent and received totals."""
    return KeyedTable(spark, f"{output}/balances", _BALANCES_SCHEMA, ["user_id"])


def start_payment_balances(
    spark: SparkSession,
    source: str,
    blocked_users: DataFrame,
    output: str,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain the ``balances`` table from a payment stream, upserting only the users changed by each batch."""
    entries = build_account_entries(
        filter_accepted_payments(
            run.read_records(spark, source, schemas.PAYMENTS), blocked_users
        )
    )
    is_credit = col("is_credit")
    delta = col("delta")
    totals = entries.groupBy("user_id").agg(
        count_if(~is_credit).alias("sent_count"),
        F.sum(when(is_credit, 0).otherwise(-delta)).alias("sent_amount"),
        count_if(is_credit).alias("received_count"),
        F.sum(when(is_credit, delta).otherwise(0)).alias("received_amount"),
        F.sum(delta).alias("balance"),
    )
    return run.deliver(
        totals, balances_table(spark, output).upsert, output_mode="update"
    )
