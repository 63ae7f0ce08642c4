"""Streaming payment risk scoring, with online learning from new blocklist entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import DAY, MINUTE, interval_start, plus_seconds
from tillstream.jobs.learning.logistic import LogisticModel, model_table
from tillstream.operators.ordered import OrderedRows, running_max, running_sum
from tillstream.sources.stored import AppendTable, KeyedTable
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, StreamRun

_INITIAL_RISK = 0.05
_RUNNING_TOTAL_COLUMNS = ("payments", "log_amounts", "whole_amounts", "quick_payments")
_FEATURES = ("log_payments", "mean_log_amount", "whole_amount_share", "quick_share")
_SENDER_STATE_SCHEMA = (
    "user_id string, is_listed boolean, last_ts timestamp, period timestamp, "
    + ", ".join(f"{name} double" for name in _RUNNING_TOTAL_COLUMNS)
)


def risk_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the scored payments table. ``risk_score`` comes from a model trained on data before ``learned_until``."""
    return AppendTable(
        spark,
        f"{output}/scored",
        f"{schemas.PAYMENTS}, risk_score double, learned_until timestamp",
    )


def start_payment_risk(
    spark: SparkSession,
    payment_source: str,
    listing_source: str,
    output: str,
    run: StreamRun,
    *,
    learn_seconds: int = DAY,
    forgetting: float = 0.001,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Score each payment by how closely its sender's history, up to that payment, resembles that of blocklisted users.

    After each ``learn_seconds`` period of arrival time, the model is updated on the senders who paid or were
    blocklisted in that period, and then scores the next one. Scores are therefore independent of trigger boundaries
    and restarts. A blocklist entry without a timestamp takes effect when it is read.
    """
    model_store = model_table(spark, f"{output}/model")
    scored_table = risk_table(spark, output)
    state_table = KeyedTable(
        spark, run.state_path("senders"), _SENDER_STATE_SCHEMA, ["user_id"]
    )
    model_store.create(LogisticModel.constant(_FEATURES, _INITIAL_RISK).as_rows(spark))
    batch_buffer = BatchBuffer(run, batch_seconds, keep_late=True)

    def process_batch(batch: MicroBatch) -> None:
        has_timestamp = col("arrival_ts").isNotNull()
        released, since, clock, _ = batch_buffer.release(
            batch, batch.rows.where(has_timestamp)
        )
        events = released.drop("batch_ts").union(batch.rows.where(~has_timestamp))
        # The periods open before and after this micro-batch. Late rows are assigned to the first.
        first_period = interval_start(since, learn_seconds)
        open_period = interval_start(clock, learn_seconds)
        event_period = greatest(
            interval_start("arrival_ts", learn_seconds), first_period
        )
        events = events.withColumn("period", when(has_timestamp, event_period))
        pending_keys = state_table.keys_where(
            (col("period") == first_period) & (first_period < open_period),
            before=batch.label,
        )
        sender_state = state_table.lookup(
            events.select("user_id").union(pending_keys), before=batch.label
        )
        running_totals = batch.cache(_with_running_totals(events, sender_state))
        batch.write_meanwhile(
            state_table.upsert, _get_latest_sender_state(running_totals, "user_id")
        )

        closed_totals = running_totals.where(
            (col("period") >= first_period)
            & (col("period") < open_period)
            & (col("payments") > 0)
        )
        examples = batch.cache(
            _with_features(_get_latest_sender_state(closed_totals, "user_id", "period"))
        )
        model = LogisticModel.load(model_store, before=batch.label)
        score = model.probability()
        period = unix_seconds("period")
        for (period_start,) in sorted(examples.select(period).distinct().collect()):
            labelled = examples.where(period == period_start).withColumn(
                "label", col("is_listed").isNotNull()
            )
            model = model.updated(labelled, forgetting)
            score = when(period > period_start, model.probability()).otherwise(score)
        payments = _with_features(running_totals.where(col("seq").isNotNull()))
        scored_table.append(
            payments.withColumns({"risk_score": score, "learned_until": col("period")}),
            batch.label,
        )
        model_store.replace(model.as_rows(spark), batch.label)

    payments = run.read_records(spark, payment_source, schemas.PAYMENTS)
    blocklist = run.read_records(spark, listing_source, schemas.BLOCKED_USERS).select(
        "user_id", col("listed_at").alias("arrival_ts"), lit(True).alias("is_listed")
    )
    return batch_buffer.start(
        payments.unionByName(blocklist, allowMissingColumns=True), process_batch
    )


def _get_latest_sender_state(running_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest state per group for non-null senders. Totals never decrease, so the maximum is the latest."""
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("is_listed", "last_ts", "period", *_RUNNING_TOTAL_COLUMNS)
        if name not in group_cols
    ]
    return (
        running_totals.where(col("user_id").isNotNull())
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def _with_running_totals(events: DataFrame, sender_state: DataFrame) -> DataFrame:
    """Union payments and blocklist entries with the stored sender state and add per-user running totals.

    Payments with a null ``user_id`` are treated as having no history.
    """
    amount = greatest("amount", lit(0))
    event_cols = {
        "last_ts": when(col("seq").isNotNull(), col("arrival_ts")),
        "payments": col("seq").isNotNull().cast("double"),
        "log_amounts": log1p(amount),
        "whole_amounts": ((amount > 0) & (amount % 1 == 0)).cast("double"),
        "anonymous_seq": when(col("user_id").isNull(), col("seq")),
    }
    deltas = events.withColumns(event_cols).unionByName(
        sender_state, allowMissingColumns=True
    )
    is_quick = col("arrival_ts") < plus_seconds("paid_before", MINUTE)
    increments: dict[str, Column] = {name: col(name) for name in _RUNNING_TOTAL_COLUMNS}
    increments["quick_payments"] = coalesce("quick_payments", is_quick.cast("double"))
    return (
        OrderedRows.of(
            deltas,
            ["user_id", "anonymous_seq"],
            schemas.ARRIVAL_ORDER,
            guide=events.withColumns(event_cols),
        )
        .with_columns(
            paid_before=running_max(col("last_ts"), include_current=False),
            is_listed=running_max(col("is_listed")),
        )
        .with_columns(
            **{name: running_sum(value) for name, value in increments.items()}
        )
        .rows
    )


def _with_features(running_totals: DataFrame) -> DataFrame:
    payment_count = col("payments")
    feature_exprs = [
        log(payment_count),
        *[col(name) / payment_count for name in _RUNNING_TOTAL_COLUMNS[1:]],
    ]
    return running_totals.withColumns(dict(zip(_FEATURES, feature_exprs, strict=True)))
