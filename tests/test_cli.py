"""Tests for the command-line interface."""

import os
import signal
import threading
import time

import pytest

from tests.support import timestamp_at, deliver, make_message, collect_sorted_tuples
from tillstream import schemas
from tillstream.cli import JOBS, build_parser, run_command
from tillstream.jobs.text.words import word_totals_table


def run_cli(spark, command_line):
    run_command(spark, build_parser().parse_args(command_line.split()))


@pytest.mark.parametrize("command", JOBS)
def test_missing_required_args_exits_with_usage(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command])
    assert (
        exc_info.value.code == 2
        and f"usage: tillstream {command}" in capsys.readouterr().err
    )


def test_streaming_job_accepts_source_topic_output_checkpoint_and_interval(
    spark, source, output, tmp_path
):
    events = [(0, "a", "add"), (0, "b", "add"), (9, "a", "remove")]
    message_rows = [
        make_message("carts", offset, second, {"userId": user, "kind": kind})
        for offset, (second, user, kind) in enumerate(events)
    ]
    deliver(source, schemas.TOPIC_MESSAGES, message_rows)
    io_args = f"--source {source} --topic carts --output {output} --checkpoint {tmp_path}/checkpoint"
    run_cli(spark, f"notify-abandoned-carts {io_args} --batch-seconds 10 --mode drain")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/messages"), "msg_key"
    ) == [("b",)]


def test_drain_processes_out_of_order_files_in_time_order_across_micro_batches(
    spark, source, output, tmp_path
):
    for second in (300, 0, 200, 100):
        deliver(
            source,
            schemas.TEXT_LINES,
            [
                (second, timestamp_at(second), "a"),
                (second + 1, timestamp_at(300 - second), "a"),
            ],
        )
    base_command = (
        f"count-words --source {source} --sink {output} --checkpoint {tmp_path}/c"
    )
    for _ in range(2):
        run_cli(
            spark, f"{base_command} --source-option maxFilesPerTrigger 1 --mode drain"
        )
    with pytest.raises(ValueError, match="new checkpoint"):
        run_cli(spark, f"{base_command} --mode catch-up")
    counts_df = spark.read.parquet(output)
    assert collect_sorted_tuples(counts_df, "batch_ts", "word_count") == [
        (timestamp_at(second), 2) for second in (0, 100, 200, 300)
    ]
    assert counts_df.select("batch").distinct().count() > 1


def test_console_sink_prints_to_stdout(spark, source, tmp_path, capsys):
    deliver(source, schemas.TOPIC_MESSAGES, [make_message("a", 0, 0, "shown")])
    run_cli(
        spark,
        f"run-batch-sql --source {source} --topics a --sink console --checkpoint {tmp_path}/c --mode drain",
    )
    assert "shown" in capsys.readouterr().out


def test_live_job_shuts_down_gracefully_on_sigterm(spark, source, output, tmp_path):
    def terminate_after_first_batch():
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "c/query/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    deliver(source, schemas.TEXT_LINES, [(0, timestamp_at(0), "a")])
    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    run_cli(
        spark,
        f"track-word-totals --source {source} --output {output} --checkpoint {tmp_path}/c",
    )
    assert spark.streams.active == [] and collect_sorted_tuples(
        word_totals_table(spark, output).read(), "word"
    ) == [("a",)]


def test_report_reads_input_tables_and_writes_result(spark, source, output):
    deliver(
        source,
        schemas.PAGE_VIEWS,
        [
            (seq, timestamp_at(0), seq, "a", url, timestamp_at(0))
            for seq, url in enumerate(["/x", "/y", "/y"])
        ],
    )
    run_cli(spark, f"top-urls --views {source} --top 1 --result {output}")
    assert collect_sorted_tuples(spark.read.parquet(output), "url", "view_count") == [
        ("/y", 2)
    ]
