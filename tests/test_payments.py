"""Tests for the payment business rules using handcrafted rows."""

import json
from decimal import Decimal

from tests.support import (
    timestamp_at,
    deliver,
    create_df,
    messages,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.payments import accounts, alerts, screening
from tillstream.sources.stored import read_snapshot
from tillstream.streaming.run import await_termination
from tillstream.streaming.sinks import Quarantine


def create_payments_df(spark, *rows):
    timestamped_rows = [
        (seq, timestamp_at(seq), sender, recipient, amount and Decimal(amount))
        for seq, (sender, recipient, amount) in enumerate(rows)
    ]
    return create_df(spark, schemas.PAYMENTS, timestamped_rows)


def create_blocked_users_df(spark, *rows):
    return create_df(spark, schemas.BLOCKED_USERS, rows)


def test_only_positive_payments_between_unblocked_parties_are_published(
    spark, source, output, run
):
    payments = [
        ("1", "2", 12.5),
        ("1", "666", 5),
        ("123", "1", 5),
        ("1", "9", 5),
        ("1", "2", -5),
        ("1", "2", 0),
    ]
    payments += [(None, " 9", 0.001), ("1", "2", "n/a")]
    payloads = [dict(zip(("userId", "to", "amount"), payment)) for payment in payments]
    deliver(source, schemas.TOPIC_MESSAGES, messages("payment", payloads))
    blocked_users_df = create_blocked_users_df(
        spark, ("9", timestamp_at(99)), ("9", None), (None, None)
    )
    await_termination(
        screening.start_payment_validation(
            spark, str(source), blocked_users_df, output, run
        )
    )
    published = collect_sorted_tuples(
        screening.validation_outbox(spark, output).sent.read(),
        "topic",
        "msg_key",
        "msg_value",
    )
    assert [(topic, key, json.loads(value)) for topic, key, value in published] == [
        ("output_topic_name", None, {"id": None, "to": " 9", "amount": 0.001}),
        ("output_topic_name", "1", {"id": "1", "to": "2", "amount": 12.5}),
    ]
    assert collect_sorted_tuples(
        Quarantine(spark, output).table.read(), "msg_offset", "reason"
    ) == [(7, "bad_value")]


def test_audit_writes_accepted_and_rejected_payments_separately(spark, output):
    rejected = [
        ("666", "234", None),
        ("1", "234", "0"),
        ("1", "2", None),
        ("1", "2", "0"),
    ]
    screening.audit_payments(
        create_payments_df(spark, *rejected, (None, None, "1")),
        create_blocked_users_df(spark),
        output,
    )
    verdicts = ["blocked_sender", "blocked_recipient", "missing_amount", "not_positive"]
    assert collect_sorted_tuples(
        read_snapshot(spark, f"{output}/refused"), "seq", "verdict"
    ) == list(enumerate(verdicts))
    assert collect_sorted_tuples(
        read_snapshot(spark, f"{output}/accepted"), "seq", "verdict"
    ) == [(4, "accepted")]


def test_blocklist_effective_time_is_inclusive(spark):
    payments_df = create_payments_df(
        spark, ("a", "a", "1"), ("x", "a", "1"), ("a", "x", "1"), ("undated", "x", "1")
    )
    blocked_users_df = create_blocked_users_df(
        spark,
        ("a", timestamp_at(2)),
        ("a", timestamp_at(9)),
        ("undated", timestamp_at(9)),
        ("undated", None),
    )
    blocked_later_df = screening.payments_blocked_later(payments_df, blocked_users_df)
    assert collect_sorted_tuples(
        blocked_later_df, "seq", "listed_party", "blocked_from"
    ) == [(0, "both", timestamp_at(2)), (1, "recipient", timestamp_at(2))]


def test_self_payment_is_debited_before_it_is_credited(spark):
    statements_df = accounts.account_statements(
        create_payments_df(spark, ("a", "a", "0.0001"), ("a", None, "2")),
        create_blocked_users_df(spark),
    )
    balances = [(0, "credit", 0), (0, "debit", Decimal("-0.0001")), (1, "debit", -2)]
    assert collect_sorted_tuples(statements_df, "seq", "side", "balance") == balances


def test_outlier_is_strictly_above_five_times_the_mean(spark):
    history = [("a", "x", "1")] * 5 + [("b", "x", "1")] * 5 + [("c", "x", "1")] * 4
    payments_df = create_payments_df(
        spark, *history, ("a", "x", "5"), ("b", "x", "5.0001"), ("c", "x", "99")
    )
    assert collect_sorted_tuples(
        alerts.amount_outliers(payments_df), "user_id", "prior_count", "prior_mean"
    ) == [("b", 5, 1.0)]
