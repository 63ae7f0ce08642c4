"""Payment screening: a payment is accepted if its amount is positive and neither party is blocked.

User IDs are matched exactly, and a null party is never treated as blocked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.lookup import join_lookup
from tillstream.sources.messages import (
    OUTPUT_TOPIC,
    PAYMENT,
    PAYMENT_TOPIC,
    decode,
    encode,
)
from tillstream.sources.stored import SnapshotTable
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, Sink, StreamRun
from tillstream.streaming.sinks import Outbox, Quarantine

# Users who are blocked regardless of the contents of the blocked_users table.
ALWAYS_BLOCKED = ("666", "123", "234")

PARTY_COLUMNS = ("user_id", "to_user_id")
ACCEPTED = "accepted"

_VALIDATED_SCHEMA = "partition_id bigint, msg_offset bigint, id string, to_user_id string, amount decimal(38,18)"
_VALIDATED_FIELDS = {"id": "id", "to": "to_user_id", "amount": "amount"}


def is_positive() -> Column:
    """Return a predicate that checks whether the amount is strictly positive."""
    return col("amount") > 0


def build_blocklist(blocked_users: DataFrame) -> DataFrame:
    """Return one row per blocked ``user_id``. ``blocked_from`` is the first listing time, or null if always blocked."""
    always_blocked = blocked_users.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(ALWAYS_BLOCKED))).alias("user_id")
    )
    entries = blocked_users.where(col("user_id").isNotNull()).unionByName(
        always_blocked, allowMissingColumns=True
    )
    all_have_listed_at = count("listed_at") == count("*")
    return entries.groupBy("user_id").agg(
        when(all_have_listed_at, F.min("listed_at")).alias("blocked_from")
    )


def drop_blocked(
    df: DataFrame, blocked_users: DataFrame, party_cols: Sequence[str] = PARTY_COLUMNS
) -> DataFrame:
    """Drop rows with a blocked user in any of ``party_cols`` from a batch or streaming DataFrame."""
    blocklist = build_blocklist(blocked_users)
    filtered = df
    for party_col in party_cols:
        filtered = join_lookup(
            filtered,
            blocklist.select(col("user_id").alias(party_col)),
            party_col,
            "left_anti",
        )
    return filtered.select(*df.columns)


def flag_blocked(
    df: DataFrame, blocked_users: DataFrame, party_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the user in ``party_col`` is blocked."""
    blocklist = build_blocklist(blocked_users).select(
        col("user_id").alias(party_col), lit(True).alias(flag_col)
    )
    return join_lookup(df, blocklist, party_col).select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def filter_accepted_payments(
    payments: DataFrame, blocked_users: DataFrame
) -> DataFrame:
    """Filter a batch or streaming DataFrame to the payments that pass all checks."""
    return drop_blocked(payments.where(is_positive()), blocked_users)


def build_validated_payments(
    payments: DataFrame, blocked_users: DataFrame
) -> DataFrame:
    """Return accepted payments with the sender column renamed to ``id`` for publishing."""
    return filter_accepted_payments(payments, blocked_users).withColumnRenamed(
        "user_id", "id"
    )


def validation_outbox(
    spark: SparkSession, output: str, brokers: str | None = None
) -> Outbox:
    """Return the outbox for validated payments."""
    return Outbox(spark, output, _VALIDATED_SCHEMA, brokers)


def start_payment_validation(
    spark: SparkSession,
    source: str,
    blocked_users: DataFrame,
    output: str,
    run: StreamRun,
    *,
    topic: str = PAYMENT_TOPIC,
    batch_seconds: int = BATCH_SECONDS,
    output_topic: str = OUTPUT_TOPIC,
    brokers: str | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Screen the payment topic and publish accepted payments as JSON keyed by sender, to ``sink`` or the outbox."""
    quarantine = Quarantine(spark, output)
    publish = sink or validation_outbox(spark, output, brokers).publish

    def validate_batch(batch: MicroBatch) -> None:
        validated = build_validated_payments(quarantine.sift(batch), blocked_users)
        publish(encode(validated, output_topic, "id", _VALIDATED_FIELDS), batch.label)

    return run.start(
        decode(run.read_topics(spark, source, topic), {topic: PAYMENT}),
        validate_batch,
        batch_seconds,
    )


def screen_payments(payments: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Return every payment with blocklist flags and a ``verdict``: the first failed check, or 'accepted'."""
    flagged = flag_blocked(
        payments.select("seq", *PARTY_COLUMNS, "amount"),
        blocked_users,
        "user_id",
        "sender_blocked",
    )
    flagged = flag_blocked(flagged, blocked_users, "to_user_id", "recipient_blocked")
    verdict = (
        when(col("sender_blocked"), "blocked_sender")
        .when(col("recipient_blocked"), "blocked_recipient")
        .when(col("amount").isNull(), "missing_amount")
        .when(~is_positive(), "not_positive")
        .otherwise(ACCEPTED)
    )
    return flagged.withColumn("verdict", verdict)


def audit_payments(
    payments: DataFrame, blocked_users: DataFrame, output: str
) -> DataFrame:
    """Screen stored payments, overwrite the ``accepted`` and ``refused`` snapshot tables, and return their union."""
    screened = screen_payments(payments, blocked_users)
    accepted_table = SnapshotTable(
        payments.sparkSession, f"{output}/accepted", screened.schema
    )
    refused_table = SnapshotTable(
        payments.sparkSession, f"{output}/refused", screened.schema
    )
    accepted_table.replace(screened.where(col("verdict") == ACCEPTED))
    refused_table.replace(screened.where(col("verdict") != ACCEPTED))
    return accepted_table.read().unionByName(refused_table.read())


def payments_blocked_later(payments: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Return payments that passed screening as of their arrival time but involve a user who was blocked later."""
    blocklist = build_blocklist(blocked_users)
    df = payments.where(is_positive())
    for party_col, role in zip(PARTY_COLUMNS, ("sender", "recipient")):
        party_blocklist = blocklist.select(
            col("user_id").alias(party_col), struct("blocked_from").alias(role)
        )
        allowed_at_arrival = col(role).isNull() | (
            col(f"{role}.blocked_from") > col("arrival_ts")
        )
        df = join_lookup(df, party_blocklist, party_col).where(allowed_at_arrival)
    listed_party = (
        when(col("recipient").isNull(), "sender")
        .when(col("sender").isNull(), "recipient")
        .otherwise("both")
    )
    blocked_from = least("sender.blocked_from", "recipient.blocked_from")
    return df.where(blocked_from.isNotNull()).select(
        "seq",
        *PARTY_COLUMNS,
        "amount",
        listed_party.alias("listed_party"),
        blocked_from.alias("blocked_from"),
    )
