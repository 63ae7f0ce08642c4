"""Tests for the cart jobs using small handwritten datasets."""

from decimal import Decimal

import pytest

from tests.support import (
    timestamp_at,
    deliver,
    create_df,
    messages,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.carts import abandoned, streams
from tillstream.operators.intervals import with_batch_ts
from tillstream.streaming.run import await_termination


def make_cart_event_rows(events):
    return [
        (seq, timestamp_at(second), user, kind)
        for seq, (second, user, kind) in enumerate(events)
    ]


@pytest.mark.parametrize(
    ("events", "notified"),
    [
        pytest.param([(0, "a", "add")], "a", id="an add"),
        pytest.param([(0, "a", "add"), (1, "a", "remove")], "", id="then a remove"),
        pytest.param(
            [(0, "a", "remove"), (1, "a", "add"), (1, "b", "add")],
            "b",
            id="users apart",
        ),
        pytest.param(
            [(0, "a", "add"), (1, "a", "add"), (2, "a", "remove")],
            "aa",
            id="remove in the next batch",
        ),
        pytest.param(
            [(0, "a", "ADD"), (0, "b", "add"), (0, "b", "Remove"), (0, None, "add")],
            "b",
            id="other kinds",
        ),
    ],
)
def test_build_notifications(spark, events, notified):
    batched_df = with_batch_ts(
        create_df(spark, schemas.CART_EVENTS, make_cart_event_rows(events)), 2
    )
    assert collect_sorted_tuples(
        abandoned.build_notifications(batched_df), "id"
    ) == list(zip(notified))


def test_remove_after_restart_cancels_notification_in_same_batch(
    spark, source, output, run, drain
):
    events = [("a", "add"), ("b", "add"), ("a", "remove")]
    message_rows = messages(
        "cart_event",
        [{"userId": user, "kind": kind} for user, kind in events],
        seconds_apart=0.5,
    )
    for rows, run_config in [(message_rows[:2], run), (message_rows[2:], drain)]:
        await_termination(
            abandoned.start_abandoned_carts(
                spark, deliver(source, schemas.TOPIC_MESSAGES, rows), output, run_config
            )
        )
    published_df = abandoned.notification_outbox(spark, output).sent.read()
    assert collect_sorted_tuples(published_df, "topic", "msg_key", "msg_value") == [
        ("output_topic_name", "b", '{"id":"b"}')
    ]


def test_inactive_user_is_reminded_when_any_event_advances_time(
    spark, source, output, run
):
    add_events = [
        (0, "silent", "add"),
        (0, "buyer", "add"),
        (0, "busy", "add"),
        (1800, "busy", "add"),
    ]
    carts_source = deliver(
        source / "carts", schemas.CART_EVENTS, make_cart_event_rows(add_events)
    )
    reminders_per_run = []
    for sale in [
        (0, timestamp_at(1800), "buyer", "a", Decimal(1)),
        (1, timestamp_at(1810), None, None, None),
    ]:
        sales_source = deliver(source / "sales", schemas.ITEM_TRANSACTIONS, [sale])
        await_termination(
            streams.start_cart_reminders(spark, carts_source, sales_source, output, run)
        )
        reminders_per_run.append(
            collect_sorted_tuples(
                streams.reminder_outbox(spark, output).sent.read(), "msg_key", "due_ts"
            )
        )
    assert reminders_per_run == [[], [("silent", timestamp_at(1800))]]


def test_remove_from_empty_cart_is_ignored(spark, source, output, run, drain):
    kinds = ["remove", "add", "add", "remove", "remove", "remove", "add"]
    events = make_cart_event_rows(
        [(2 * second, "a", kind) for second, kind in enumerate(kinds)]
    )
    for rows, run_config in [(events[:5], run), (events[5:], drain)]:
        await_termination(
            streams.start_cart_sizes(
                spark, deliver(source, schemas.CART_EVENTS, rows), output, run_config
            )
        )
    assert collect_sorted_tuples(streams.cart_sizes_table(spark, output).read()) == [
        ("a", 1, 2, 2, timestamp_at(12))
    ]
