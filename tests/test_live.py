"""Tests that live jobs advance on wall-clock time while their source is idle."""

import time
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import (
    START,
    timestamp_at,
    deliver,
    create_df,
    make_message,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.carts.abandoned import start_abandoned_carts
from tillstream.jobs.pageviews import streams as view_streams
from tillstream.jobs.sales.catalog import publish_edition
from tillstream.jobs.sales.top_sellers import start_top_sellers
from tillstream.jobs.text.words import start_word_count
from tillstream.jobs.topics import consumers, health, monitor
from tillstream.streaming.run import Mode


@pytest.fixture
def live(run):
    return replace(run, mode=Mode.LIVE)


def seconds_since_start() -> float:
    return (datetime.now(UTC) - START).total_seconds()


@contextmanager
def running(query):
    """Yield a function that polls until a condition holds while the query runs. Stop the query on exit."""

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert not query.awaitTermination(0.5) and time.monotonic() < deadline

    try:
        yield wait_until
    finally:
        query.stop()


def make_collecting_sink(received: list, *columns: str):
    return lambda batch_df, label: received.extend(
        collect_sorted_tuples(batch_df, *columns)
    )


def test_single_add_triggers_notification_without_further_input(
    spark, source, output, live
):
    topic_source = deliver(
        source,
        schemas.TOPIC_MESSAGES,
        [make_message("c", 0, seconds_since_start(), {"userId": "a", "kind": "add"})],
    )
    received = []
    with running(
        start_abandoned_carts(
            spark,
            topic_source,
            output,
            live,
            topic="c",
            sink=make_collecting_sink(received, "id"),
        )
    ) as wait_until:
        wait_until(lambda: received)
    assert received == [("a",)]


def test_topic_monitor_reports_empty_batches_without_gaps(spark, source, output, live):
    topic_source = deliver(
        source, schemas.TOPIC_MESSAGES, [make_message("a", 7, 0, "")]
    )
    reports = monitor.reports_table(spark, output)
    with running(
        monitor.start_topic_monitor(
            spark, topic_source, output, live, topics="a,b", batch_seconds=1
        )
    ) as wait_until:
        wait_until(lambda: len(reports.labels()) >= 3)
    first_batch, *empty_batches = collect_sorted_tuples(
        reports.read().dropna(),
        "batch_ts",
        "from_offset",
        "until_offset",
        "batch_count",
    )
    assert first_batch == (timestamp_at(0), 7, 8, 1) and {
        row[1:] for row in empty_batches
    } == {(8, 8, 0)}
    assert [
        (row[0] - empty_batches[0][0]).total_seconds() for row in empty_batches
    ] == list(range(len(empty_batches)))
    empty_topic_rows = collect_sorted_tuples(
        reports.read().where("topic = 'b'"), "batch_ts", "partition_id", "batch_count"
    )
    assert empty_topic_rows == [(row[0], None, 0) for row in empty_batches]


def test_topic_tail_reports_empty_micro_batches(spark, source, output, live):
    topic_source = deliver(
        source, schemas.TOPIC_MESSAGES, [make_message("a", 7, 0, "")]
    )
    table = consumers.tail_table(spark, output)
    with running(
        consumers.start_topic_tail(spark, topic_source, output, live, batch_seconds=1)
    ) as wait_until:
        wait_until(lambda: len(table.labels()) >= 2)
    assert collect_sorted_tuples(table.read(), "micro_batch", "topic", "msg_count")[
        :2
    ] == [(0, None, 0), (1, None, 0)]


def test_idle_alert_fires_while_all_topics_are_idle(spark, source, output, live):
    last_message_second = seconds_since_start()
    topic_source = deliver(
        source, schemas.TOPIC_MESSAGES, [make_message("a", 0, last_message_second, "")]
    )
    alerts = health.idle_periods_table(spark, output)
    with running(
        health.start_silence_alerts(
            spark, topic_source, output, live, silence_seconds=3, batch_seconds=1
        )
    ) as wait_until:
        wait_until(
            lambda: collect_sorted_tuples(alerts.read())
            == [("a", 0, timestamp_at(last_message_second), None)]
        )


def test_event_time_window_closes_without_further_input(spark, source, output, live):
    views_source = deliver(
        source, schemas.PAGE_VIEWS, [(0, timestamp_at(0), 1, "a", "/", timestamp_at(0))]
    )
    with running(
        view_streams.start_event_time_url_counts(spark, views_source, output, live)
    ) as wait_until:
        wait_until(
            lambda: collect_sorted_tuples(
                view_streams.url_counts_table(spark, output).read()
            )
            == [(timestamp_at(0), "/", 1)]
        )


def test_backlog_is_processed_before_advancing_to_wall_clock_time(spark, source, live):
    for second in range(3):
        deliver(source, schemas.TEXT_LINES, [(second, timestamp_at(second), "a")])
        time.sleep(0.01)
    rate_limited_run = replace(live, source_options={"maxFilesPerTrigger": "1"})
    received = []
    with running(
        start_word_count(
            spark,
            str(source),
            make_collecting_sink(received, "batch_ts"),
            rate_limited_run,
        )
    ) as wait_until:
        wait_until(lambda: received == [(timestamp_at(second),) for second in range(3)])


def test_top_sellers_picks_up_catalog_updates_while_running(
    spark, source, output, live
):
    def write_sales(second):
        return deliver(
            source,
            schemas.ITEM_TRANSACTIONS,
            [(0, timestamp_at(second), "u", item, Decimal(100)) for item in "abc"],
        )

    def publish_catalog(second, *items):
        publish_edition(
            create_df(spark, schemas.ITEM_CATALOG, items),
            f"{output}/catalog",
            int(timestamp_at(second).timestamp()),
        )

    publish_catalog(0, ("a", "old", None), ("b", "removed", None))
    received = []
    options = {
        "typed": True,
        "window_seconds": 1,
        "sink": make_collecting_sink(received, "id", "description"),
    }
    with running(
        start_top_sellers(
            spark, write_sales(0), f"{output}/catalog", output, live, **options
        )
    ) as wait_until:
        wait_until(lambda: received)
        publish_catalog(
            seconds_since_start(), ("a", "changed", None), ("c", "new", None)
        )
        write_sales(seconds_since_start() + 2)
        wait_until(lambda: len(received) == 6)
    default_description = "some_description"
    assert [description for _, description in received] == [
        "old",
        "removed",
        default_description,
        "changed",
        default_description,
        "new",
    ]
