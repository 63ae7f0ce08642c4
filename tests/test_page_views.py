"""Tests for the page-view business rules using handcrafted rows."""

import json
import os
import time
from dataclasses import replace
from datetime import datetime

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    timestamp_at,
    deliver,
    create_df,
    make_message,
    run_sql,
    settings,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.pageviews import cleaning, journeys, ledger, queries, sql, streams
from tillstream.jobs.pageviews.cleaning_stream import (
    read_cleaned_views,
    start_page_view_cleaning,
)
from tillstream.sources.stored import KeyedTable, read_snapshot
from tillstream.streaming.run import Mode, StreamRun, await_termination
from tillstream.streaming.sinks import Quarantine


def view(view_id, url="/", happened=0, arrived=0, user="ann"):
    return timestamp_at(arrived), view_id, user, url, timestamp_at(happened)


def add_sequence_numbers(views):
    return [(seq, *row) for seq, row in enumerate(views)]


def table(spark, *views):
    return create_df(spark, schemas.PAGE_VIEWS, add_sequence_numbers(views))


def make_view_message(offset, view_id, url="/", happened=0, arrived=0):
    value = {
        "pageViewId": view_id,
        "userId": "ann",
        "url": url,
        "eventTime": timestamp_at(happened).isoformat(),
    }
    return make_message("page_views", offset, arrived, value)


@pytest.mark.parametrize(
    ("views", "counted"),
    [
        pytest.param([view(1), view(2, "www.bot.example")], [(1, 1)], id="bot"),
        pytest.param(
            [view(1, "/robots.txt"), view(2, "/bottle"), view(3, "/BOT")],
            [(3, 1)],
            id="plain substring",
        ),
        pytest.param([view(1), view(1), view(2, "/bot")], [(1, 1)], id="duplicate"),
        pytest.param([view(1, "/bot"), view(1)], [], id="a bot uses up its id"),
        pytest.param(
            [view(1), view(2), view(3, "/other")],
            [(1, 1), (2, 2), (3, 1)],
            id="counter per url",
        ),
        pytest.param(
            [view(1, happened=5), view(2, arrived=1.999)],
            [(1, 2), (2, 1)],
            id="event time within a batch",
        ),
        pytest.param(
            [view(1, happened=5), view(2, arrived=2)],
            [(1, 1), (2, 2)],
            id="batch before event time",
        ),
        pytest.param(
            [view(1, happened=0.0009), view(2)],
            [(1, 1), (2, 2)],
            id="microseconds do not sort",
        ),
        pytest.param(
            [view(1, user=None), view(1, "/later")],
            [(1, 1)],
            id="an incomplete view affects nothing",
        ),
    ],
)
def test_cleaning(spark, views, counted):
    assert (
        collect_sorted_tuples(
            cleaning.clean_and_count(table(spark, *views)),
            "page_view_id",
            "views_counter",
        )
        == counted
    )


def test_drop_out_of_order_compares_with_latest_accepted_view(spark):
    views_df = table(
        spark,
        *[
            view(view_id, happened=second)
            for view_id, second in enumerate([5, 1, 3, 5, 6])
        ],
    )
    assert collect_sorted_tuples(
        cleaning.drop_out_of_order(views_df), "page_view_id"
    ) == [(0,), (4,)]


def test_out_of_order_view_does_not_mark_its_id_as_seen(spark):
    views_df = table(
        spark,
        view(1, "/bot", 5),
        view(2, "/behind", 4, arrived=2),
        view(2, "/again", 6, arrived=4),
    )
    assert collect_sorted_tuples(
        cleaning.clean_and_count(views_df, strict_order=True), "url"
    ) == [("/again",)]


def test_sink_receives_each_batch_sorted_by_event_time(spark, source, drain):
    views = [
        view(2, happened=1),
        view(1),
        view(4, happened=-1, arrived=2),
        view(3, happened=-2, arrived=3),
    ]
    received = []
    source_dir = deliver(source, schemas.PAGE_VIEWS, add_sequence_numbers(views))
    await_termination(
        streams.start_event_time_sort(
            spark,
            source_dir,
            lambda batch_df, label: received.extend(batch_df.collect()),
            drain,
        )
    )
    assert [(row.page_view_id, row.sort_position) for row in received] == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_cleaning_job_persists_state_and_writes_separate_directories_per_run(
    spark, source, output, run, drain
):
    batches = [
        (
            [
                make_view_message(0, 1),
                make_view_message(1, 2, "/lost", 9, arrived=2),
                make_message("page_views", 2, 2, "{"),
            ],
            run,
        ),
        (
            [
                make_view_message(3, 2, "/", 8, arrived=3),
                make_view_message(4, 1, "/copy", arrived=3),
            ],
            run,
        ),
        ([make_view_message(5, 3, arrived=9)], drain),
    ]
    start_time = int(time.time())
    for rows, stream_run in batches:
        await_termination(
            start_page_view_cleaning(
                spark, deliver(source, schemas.TOPIC_MESSAGES, rows), output, stream_run
            )
        )
    expected = [(1, "/", 1), (2, "/", 2), (3, "/", 3)]
    assert (
        collect_sorted_tuples(
            read_cleaned_views(spark, output), "page_view_id", "url", "views_counter"
        )
        == expected
    )
    assert collect_sorted_tuples(Quarantine(spark, output).table.read()) == [
        ("page_views", 0, 2, timestamp_at(2), "not_object", "{")
    ]
    [run_dir] = os.listdir(f"{output}/views")
    assert start_time <= int(run_dir) <= time.time()
    with pytest.raises(ValueError, match="history"):
        start_page_view_cleaning(
            spark, str(source), output, drain, history=table(spark)
        )

    second_run = replace(drain, checkpoint=f"{run.checkpoint}-second")
    await_termination(start_page_view_cleaning(spark, str(source), output, second_run))
    assert read_cleaned_views(spark, output).count() == 6


def test_backfill_rerun_overwrites_views_and_quarantine(spark, output):
    cleaning.backfill_page_views(table(spark, view(1), view(2, None)), output)
    views_df = cleaning.backfill_page_views(
        table(spark, view(3), view(4, arrived=86_400), view(None)), output
    )
    assert collect_sorted_tuples(views_df, "page_view_id") == [(3,), (4,)]
    assert {file.split("/")[-2] for file in views_df.inputFiles()} == {
        "arrival_day=2025-03-03",
        "arrival_day=2025-03-04",
    }
    assert collect_sorted_tuples(read_snapshot(spark, f"{output}/quarantine")) == [
        (2, *view(None))
    ]


def test_backfill_writes_one_file_per_small_daily_partition(spark, output):
    views_df = table(
        spark,
        *[
            view(view_id, f"/{view_id}", arrived=view_id % 2 * 86_400)
            for view_id in range(100)
        ],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert len(cleaning.backfill_page_views(views_df, output).inputFiles()) == 2


def test_dedup_state_expires_exactly_ten_minutes_after_view_is_accepted(
    spark, source, output, run, drain
):
    views = add_sequence_numbers(
        [view(1, arrived=second) for second in (0, 300, 599.999, 600, 1199, 1200)]
    )
    for rows, stream_run in [(views[:2], run), (views[2:], drain)]:
        await_termination(
            streams.start_expiring_dedup(
                spark, deliver(source, schemas.PAGE_VIEWS, rows), output, stream_run
            )
        )
    assert collect_sorted_tuples(
        streams.filtered_views_table(spark, output).read(), "arrival_ts"
    ) == [(timestamp_at(0),), (timestamp_at(600),), (timestamp_at(1200),)]


def test_dedup_only_looks_up_views_within_state_ttl(
    spark, source, output, run, drain, monkeypatch
):
    lookup_calls = []
    original_lookup = KeyedTable.lookup

    def spy_lookup(state_table, keys_df, before):
        lookup_calls.append(collect_sorted_tuples(keys_df, "page_view_id"))
        return original_lookup(state_table, keys_df, before)

    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    arrivals = [
        (1, 1.999999),
        (2, 1.999999),
        (3, 2),
        (None, 3),
        (1, 601.999998),
        (1, 602),
        (2, 602),
    ]
    views = add_sequence_numbers(
        [view(view_id, None, arrived=second, user=None) for view_id, second in arrivals]
    )
    for rows, stream_run in [(views[:3], run), (views[3:] * 2, drain)]:
        await_termination(
            streams.start_expiring_dedup(
                spark, deliver(source, schemas.PAGE_VIEWS, rows), output, stream_run
            )
        )
    assert (
        collect_sorted_tuples(streams.filtered_views_table(spark, output).read())
        == views[:3] + views[5:]
    )
    assert lookup_calls == [[], [(1,), (1,), (3,)]]


def test_clock_skewed_view_is_quarantined_without_closing_other_windows(
    spark, source, output, run, drain
):
    views = add_sequence_numbers(
        [
            view(1),
            view(2, happened=10**8),
            *[view(3, arrived=600)] * 2,
            view(4, arrived=601),
        ]
    )
    for rows, stream_run in [(views[:2], run), (views[2:], drain)]:
        await_termination(
            streams.start_event_time_url_counts(
                spark, deliver(source, schemas.PAGE_VIEWS, rows), output, stream_run
            )
        )
    assert collect_sorted_tuples(streams.url_counts_table(spark, output).read()) == [
        (timestamp_at(0), "/", 2)
    ]
    assert collect_sorted_tuples(
        streams.off_time_views_table(spark, output).read(), "page_view_id", "timing"
    ) == [(2, "early"), (4, "late")]


def test_delayed_and_pre_epoch_views_are_counted_or_quarantined(
    spark, source, output, run
):
    pre_epoch_offset = -2 * 10**9
    seconds = [
        pre_epoch_offset,
        pre_epoch_offset + 10_000,
        pre_epoch_offset + 1,
        pre_epoch_offset + 10_001,
    ]
    for row in add_sequence_numbers(
        [
            view(view_id, happened=second, arrived=second)
            for view_id, second in enumerate(seconds)
        ]
    ):
        deliver(source, schemas.PAGE_VIEWS, [row])
        stream_run = replace(run, mode=Mode.DRAIN) if row[0] == 3 else run
        await_termination(
            streams.start_event_time_url_counts(spark, str(source), output, stream_run)
        )
    assert [
        count
        for *_, count in collect_sorted_tuples(
            streams.url_counts_table(spark, output).read()
        )
    ] == [1, 2]
    assert collect_sorted_tuples(
        streams.off_time_views_table(spark, output).read(), "page_view_id", "timing"
    ) == [(2, "delayed")]


def test_event_time_counts_cache_only_output_rows(
    spark, source, output, run, drain, monkeypatch
):
    cached_row_counts = []
    original_start = StreamRun.start

    def spy_start(stream_run, stream, handle, **options):
        def count_and_handle(batch):
            cached_row_counts.append(batch.rows.count())
            handle(batch)

        return original_start(stream_run, stream, count_and_handle, **options)

    monkeypatch.setattr(StreamRun, "start", spy_start)
    skipped = [
        view(None),
        view(4, None),
        view(5, user=None),
        view(6, "/bot", arrived=601),
    ]
    views = add_sequence_numbers(
        [view(1, arrived=601), view(2), view(2), view(3, ""), *skipped]
    )
    for rows, stream_run in [(views * 2, run), ([], drain)]:
        await_termination(
            streams.start_event_time_url_counts(
                spark, deliver(source, schemas.PAGE_VIEWS, rows), output, stream_run
            )
        )
    counts_table = streams.url_counts_table(spark, output)
    off_time_table = streams.off_time_views_table(spark, output)
    assert collect_sorted_tuples(counts_table.read()) == [
        (timestamp_at(0), "", 1),
        (timestamp_at(0), "/", 1),
    ]
    assert collect_sorted_tuples(off_time_table.read()) == [(*views[0], "late")] * 2
    # Expect both copies of the late view, two distinct views, and no empty writes.
    assert (
        sum(cached_row_counts) == 4
        and len(counts_table.labels()) == len(off_time_table.labels()) == 1
    )


def test_counter_merge_recovers_from_partial_write_with_different_increment_size(
    spark, output, monkeypatch
):
    views = [
        view(1, "/bot"),
        view(2),
        view(1, arrived=86_400),
        view(3, arrived=86_400),
        view(4, arrived=200_000),
    ]

    def fail_upsert(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        ledger.merge_url_counters(table(spark, *views), output, days_per_increment=2)
    for _ in range(2):
        assert collect_sorted_tuples(
            ledger.merge_url_counters(table(spark, *views), output)
        ) == [("/", 3, timestamp_at(0), timestamp_at(200_000))]


def test_counter_merge_skips_incomplete_day_and_rejects_changes_to_merged_day(
    spark, output
):
    views = [view(view_id, arrived=view_id) for view_id in range(10)]
    assert ledger.merge_url_counters(
        table(spark, *views[:4]), output, complete_before=timestamp_at(0).date()
    ).isEmpty()
    assert collect_sorted_tuples(
        ledger.merge_url_counters(table(spark, *views[:9]), output), "view_count"
    ) == [(9,)]
    with pytest.raises(ValueError, match="merged with other rows"):
        ledger.merge_url_counters(table(spark, *views), output)


def test_gap_of_exactly_thirty_minutes_does_not_start_new_visit(spark):
    views_df = table(
        spark, view(1, "/in"), view(2, "/out", 1800), view(3, "/next", 3600.000001)
    )
    visits = collect_sorted_tuples(
        journeys.page_visits(views_df), "visit_no", "entry_url", "exit_url"
    )
    assert visits == [(1, "/in", "/out"), (2, "/next", "/next")]


def test_republished_messages_match_stored_views(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=3)
    stored = collect_sorted_tuples(
        run_sql(
            data_dir,
            f"SELECT DISTINCT * EXCLUDE (arrival_ts) FROM {sql.COMPLETE_VIEWS}",
        )
    )
    published = collect_sorted_tuples(queries.page_view_republish(spark, data_dir))
    assert [(seq, *fields) for seq, _, _, _, *fields in published] == stored
    for _, topic, key, value, view_id, user, url, event_time in published:
        fields = json.loads(value)
        assert (
            fields["eventTime"].endswith("Z")
            and datetime.fromisoformat(fields.pop("eventTime")) == event_time
        )
        assert (topic, key, fields) == (
            "page_views",
            user,
            {"pageViewId": view_id, "userId": user, "url": url},
        )
