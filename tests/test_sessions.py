"""Tests for sessionization rules, using handcrafted events."""

from itertools import batched, groupby

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    timestamp_at,
    deliver,
    create_df,
    messages,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.sessions import history, streams
from tillstream.sources.stored import read_snapshot
from tillstream.streaming.run import await_termination


def group_elements_by_session(elements_df):
    rows = collect_sorted_tuples(
        elements_df, "id", "session_no", "closed", "element_no", "data"
    )
    return {
        session_key: [row[-1] for row in group]
        for session_key, group in groupby(rows, lambda row: row[:3])
    }


def test_sessions_start_from_stored_event_and_idle_sessions_stay_readable(
    spark, source, output, run, drain
):
    store_df = create_df(
        spark,
        schemas.USER_EVENT_STORE,
        [(1, "kept", None), (2, "flagged", True), (4, "old", False)],
    )
    events = [
        (4, "a", False),
        (4, "b", None),
        (1, "a", False),
        (2, "a", False),
        (3, "a", False),
        (3, "b", True),
    ]
    events += [
        (1, "b", True),
        (1, "c", False),
        (2, "b", False),
        (3, "c", False),
        (3, "d", True),
        (5, "a", False),
    ]
    payloads = [dict(zip(("id", "data", "isLast"), event)) for event in events]
    topic_messages = messages("user_event", payloads, seconds_apart=2)
    tables = streams.SessionTables(spark, output)

    await_termination(
        streams.start_user_sessions(
            spark,
            deliver(source, schemas.TOPIC_MESSAGES, topic_messages[:6]),
            store_df,
            output,
            run,
        )
    )
    idle_sessions = {(4, 1, False): ["b", "a", "old"]}
    assert group_elements_by_session(tables.open_sessions()) == {
        (1, 1, False): ["a", "kept"],
        (3, 1, False): ["a"],
        **idle_sessions,
    }

    await_termination(
        streams.start_user_sessions(
            spark,
            deliver(source, schemas.TOPIC_MESSAGES, topic_messages[6:]),
            store_df,
            output,
            drain,
        )
    )
    assert group_elements_by_session(tables.all_sessions()) == {
        (1, 1, True): ["b", "a", "kept"],
        (1, 2, False): ["c", "kept"],
        (2, 1, True): ["a", "flagged"],
        (2, 2, True): ["b", "flagged"],
        (3, 1, True): ["b", "a"],
        (3, 2, True): ["d", "c"],
        (5, 1, False): ["a"],
        **idle_sessions,
    }
    assert collect_sorted_tuples(tables.store.read()) == [
        (1, "kept", False),
        (2, "flagged", True),
        (3, "c", False),
        (4, "old", False),
    ]


def test_listing_open_sessions_skips_old_event_files(
    spark, source, output, run, monkeypatch
):
    monkeypatch.setattr(streams, "SET_ASIDE_EVERY", 2)
    events = [
        (1, "a", False),
        (2, "a", False),
        (2, "b", True),
        (3, "a", False),
        (1, "b", False),
    ]
    events += [
        (3, "b", True),
        (2, "c", False),
        (1, "c", False),
        (4, "a", True),
        (5, "held back", False),
    ]
    topic_messages = messages(
        "user_event",
        [dict(zip(("id", "data", "isLast"), event)) for event in events],
        seconds_apart=2,
    )
    store_df = create_df(spark, schemas.USER_EVENT_STORE, [(1, "kept", False)])
    for chunk in batched(topic_messages, 2):
        await_termination(
            streams.start_user_sessions(
                spark,
                deliver(source, schemas.TOPIC_MESSAGES, chunk),
                store_df,
                output,
                run,
            )
        )

    open_sessions_df = streams.SessionTables(spark, output).open_sessions()
    assert group_elements_by_session(open_sessions_df) == {
        (1, 1, False): ["c", "b", "a", "kept"],
        (2, 2, False): ["c"],
    }
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in open_sessions_df.inputFiles()
                if "/events/" in path
            }
        )
        == 1
    )


def test_backfill_nests_events_newest_first(spark, output):
    events = [
        (seq, timestamp_at(0), 1, data, data == "b")
        for seq, data in enumerate("abcdefg")
    ]
    store_df = create_df(spark, schemas.USER_EVENT_STORE, [(1, "kept", False)])
    history.backfill_sessions(
        create_df(
            spark, schemas.USER_EVENTS, [(0, timestamp_at(0), 9, "replaced", True)]
        ),
        store_df,
        output,
    )
    summary_df = history.backfill_sessions(
        create_df(spark, schemas.USER_EVENTS, events), store_df, output
    )
    assert collect_sorted_tuples(summary_df.drop("start_ts", "end_ts")) == [
        (1, 1, True, 2, "a", "b", True, "kept"),
        (1, 2, False, 5, "c", "g", True, "kept"),
    ]
    records = collect_sorted_tuples(
        read_snapshot(spark, f"{output}/sessions"), "session_no", "events.data"
    )
    assert records == [(1, ["b", "a", "kept"]), (2, ["g", "f", "e", "d", "c", "kept"])]


def test_backfill_writes_long_session_as_one_record_and_rejects_oversized_records(
    spark, output
):
    events_df = create_df(
        spark,
        schemas.USER_EVENTS,
        [(seq, timestamp_at(0), 1, str(seq), seq == 20_000) for seq in range(20_001)],
    )
    store_df = create_df(spark, schemas.USER_EVENT_STORE, [])
    history.backfill_sessions(events_df, store_df, output)
    with pytest.raises(PySparkException, match="session 1 of id 1 is too large"):
        history.backfill_sessions(
            events_df, store_df, output, max_record_bytes=1_000_000
        )
    records = collect_sorted_tuples(
        read_snapshot(spark, f"{output}/sessions"), "closed", "events.data"
    )
    assert records == [(True, [str(seq) for seq in reversed(range(20_001))])]


def test_idle_session_times_out_and_next_event_increments_session_number(
    spark, source, output, run, drain
):
    events = [
        (second, timestamp_at(second), key, "x", None)
        for second, key in [(0, 1), (1800, 1), (3610, 2), (3620, 1)]
    ]
    tables = streams.TimedSessionTables(spark, output)
    columns = ("id", "session_no", "event_count", "outcome")
    await_termination(
        streams.start_session_timeouts(
            spark, deliver(source, schemas.USER_EVENTS, events[:3]), output, run
        )
    )
    assert (
        collect_sorted_tuples(tables.ended.read(), *columns) == [(1, 1, 2, "timeout")]
        and tables.open_sessions().isEmpty()
    )
    await_termination(
        streams.start_session_timeouts(
            spark, deliver(source, schemas.USER_EVENTS, events[3:]), output, drain
        )
    )
    assert collect_sorted_tuples(tables.open_sessions(), *columns) == [
        (1, 2, 1, "open"),
        (2, 1, 1, "open"),
    ]
