"""Tests for stream runs, batch completeness, sinks and replays."""

import os
import time
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.support import timestamp_at, deliver, create_df, collect_sorted_tuples
from tillstream import schemas
from tillstream.jobs.text.words import (
    start_windowed_word_count,
    start_word_count,
    window_word_counts,
)
from tillstream.sources.messages import encode
from tillstream.streaming import sinks
from tillstream.streaming.per_batch import sql_transform, start_per_batch
from tillstream.streaming.replay import Replay
from tillstream.streaming.run import Mode, await_termination


def make_line_rows(*seconds):
    return [(int(1000 * second), timestamp_at(second), "a") for second in seconds]


def test_batches_are_complete_across_micro_batches_and_late_rows_are_saved(
    spark, source, run, drain
):
    received = []
    count_per_batch = sql_transform(
        "SELECT batch_ts, count(*) FROM stream GROUP BY batch_ts"
    )
    for seconds, stream_run in [
        ((0, 1.999, 2), run),
        ((3,), run),
        ((0.5, 4), run),
        ((), drain),
    ]:
        stream = stream_run.read_records(
            spark,
            deliver(source, schemas.TEXT_LINES, make_line_rows(*seconds)),
            schemas.TEXT_LINES,
        )
        await_termination(
            start_per_batch(
                stream,
                count_per_batch,
                lambda df, label: received.append(collect_sorted_tuples(df)),
                stream_run,
            )
        )
    assert received == [
        [(timestamp_at(0), 2)],
        [],
        [(timestamp_at(2), 2)],
        [(timestamp_at(4), 1)],
    ]
    assert collect_sorted_tuples(
        sinks.read_parquet_sink(spark, run.late_rows), "arrival_ts", "batch_ts"
    ) == [(timestamp_at(0.5), timestamp_at(0))]


@pytest.mark.parametrize(("window", "slide"), [(6, 4), (3, 3)])
def test_sliding_and_tumbling_windows_are_emitted_once_even_before_epoch(
    spark, source, output, run, drain, window, slide
):
    epoch_offset = -timestamp_at(0).timestamp()
    options = {"window_seconds": window, "slide_seconds": slide}
    for seconds, stream_run in [
        (range(-9, -2), run),
        (range(-2, 3), run),
        (range(3, 9), drain),
    ]:
        source_path = deliver(
            source,
            schemas.TEXT_LINES,
            make_line_rows(*[epoch_offset + second for second in seconds]),
        )
        await_termination(
            start_windowed_word_count(
                spark, source_path, sinks.parquet_sink(output), stream_run, **options
            )
        )
    expected_df = window_word_counts(spark.read.parquet(source_path), **options)
    assert collect_sorted_tuples(
        sinks.read_parquet_sink(spark, output)
    ) == collect_sorted_tuples(expected_df)


def test_drain_respects_rate_limit_closes_all_batches_and_prevents_restart(
    spark, source, output, run, drain
):
    for second in range(3):
        deliver(source, schemas.TEXT_LINES, make_line_rows(second))
        time.sleep(0.01)
    rate_limited_run = replace(drain, source_options={"maxFilesPerTrigger": "1"})
    await_termination(
        start_word_count(
            spark, str(source), sinks.parquet_sink(output), rate_limited_run
        )
    )
    assert collect_sorted_tuples(sinks.read_parquet_sink(spark, output)) == [
        (timestamp_at(second), "a", 1) for second in range(3)
    ]
    assert len(os.listdir(output)) == 4
    with pytest.raises(ValueError, match="drained"):
        start_word_count(spark, str(source), sinks.console_sink, run)


def test_late_rows_are_logged_and_saved(spark, source, run, caplog):
    for seconds in [(0, 100), (1,)]:
        deliver(source, schemas.TEXT_LINES, make_line_rows(*seconds))
        await_termination(
            start_word_count(spark, str(source), lambda df, label: None, run)
        )
    assert "rows missed their batch" in caplog.text
    assert collect_sorted_tuples(
        sinks.read_parquet_sink(spark, run.late_rows), "arrival_ts", "line"
    ) == [(timestamp_at(1), "a")]


def test_live_job_stops_on_request_and_leaves_session_usable(
    spark, source, run, capsys
):
    deliver(
        source,
        schemas.TEXT_LINES,
        [(0, timestamp_at(0), "hello"), (1, timestamp_at(5), "later")],
    )
    query = start_word_count(
        spark,
        str(source),
        sinks.console_sink,
        replace(run, mode=Mode.LIVE, wall_clock=False),
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    stdout = capsys.readouterr().out
    assert "hello" in stdout and "later" not in stdout
    assert spark.range(2).count() == 2


def test_two_runs_can_append_to_one_output(spark, source, output, run):
    deliver(source, schemas.TEXT_LINES, make_line_rows(0))
    for stream_run in (run, replace(run, checkpoint=f"{run.checkpoint}-second")):
        await_termination(
            stream_run.deliver(
                stream_run.read_records(spark, str(source), schemas.TEXT_LINES),
                sinks.parquet_sink(output),
            )
        )
    assert sinks.read_parquet_sink(spark, output).count() == 2


def test_failed_publish_is_reported_and_retries_are_idempotent(
    spark, output, monkeypatch, caplog
):
    attempts = []

    def fail_first_send(messages_df, brokers):
        attempts.append(
            (
                brokers,
                collect_sorted_tuples(messages_df, "topic", "msg_key", "msg_value"),
            )
        )
        if len(attempts) == 1:
            raise ConnectionError("no broker answered")

    monkeypatch.setattr(sinks, "send_to_kafka", fail_first_send)
    outbox = sinks.Outbox(spark, output, "id string", brokers="one:9092")
    messages_df = encode(
        create_df(spark, "id string", [("1",)]), "out", "id", {"id": "id"}
    )
    expected_message = ("out", "1", '{"id":"1"}')
    with pytest.raises(sinks.PublishError):
        outbox.publish(messages_df, "a")
    assert "no broker answered" in caplog.text
    assert (
        collect_sorted_tuples(outbox.failed.read())
        == [(*expected_message, "no broker answered")]
        and collect_sorted_tuples(outbox.records()) == []
    )
    outbox.publish(messages_df, "a")
    outbox.publish(messages_df, "a")
    assert attempts == [("one:9092", [expected_message])] * 2 and collect_sorted_tuples(
        outbox.records()
    ) == [("1",)]


def test_temporary_replay_emits_equal_sized_batches_in_order_and_cleans_up(spark):
    lines_df = create_df(
        spark, schemas.TEXT_LINES, make_line_rows(10**6, 4, 3, 2, 1, 0)
    )
    received = []
    replay = Replay.temporary(spark).prepare_in_arrival_order(
        {"lines": lines_df}, least_datasets=3
    )
    source_path = replay.source("lines")

    def start_query(run):
        stream = run.read_records(spark, source_path, schemas.TEXT_LINES)
        return run.deliver(
            stream, lambda df, label: received.append(collect_sorted_tuples(df))
        )

    replay.play(start_query)
    assert received == [
        make_line_rows(0, 1),
        make_line_rows(2, 3),
        make_line_rows(4, 10**6),
    ]
    assert not os.path.exists(source_path)


def test_replay_emits_one_micro_batch_per_dataset_across_restarts(spark, output):
    received = []

    def start_query(run):
        stream = run.read_records(
            spark, Replay(spark, output).source("numbers"), "id bigint"
        )
        return run.deliver(
            stream,
            lambda df, label: received.append(
                [number for (number,) in collect_sorted_tuples(df)]
            ),
        )

    Replay(spark, output).prepare(
        "numbers", spark.range(12).repartition(5), 9 + col("id") % 4
    )
    Replay(spark, output).play(start_query, stop_after=1)
    assert received == [[0, 4, 8]]
    Replay(spark, output).play(start_query)
    Replay(spark, output).play(start_query)
    assert received == [[0, 4, 8], [1, 5, 9], [2, 6, 10], [3, 7, 11]]


def test_replay_with_two_sources_restarts_query_only_to_drain(spark, output):
    replay = Replay(spark, output)
    received = []
    start_modes = []

    def start_query(run):
        start_modes.append(run.mode)
        stream_a, stream_b = (
            run.read_records(spark, replay.source(name), "id bigint") for name in "ab"
        )
        return run.deliver(
            stream_a.union(stream_b),
            lambda df, label: received.append(collect_sorted_tuples(df)),
        )

    replay.prepare("a", spark.range(5), col("id")).prepare(
        "b", spark.range(5), col("id")
    ).play(start_query)
    assert received == [[(number,)] * 2 for number in range(5)] and start_modes == [
        Mode.LIVE,
        Mode.DRAIN,
    ]
