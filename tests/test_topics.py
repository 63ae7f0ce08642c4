"""Tests for topic monitoring and consumers, using handcrafted messages."""

import json
import logging
from dataclasses import replace

from tests.support import (
    timestamp_at,
    deliver,
    create_df,
    make_message,
    messages,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.topics import consumers, health, landing, monitor, sensors
from tillstream.sources.topics import OFFSETS_SCHEMA
from tillstream.streaming.run import StartPosition, await_termination
from tillstream.streaming.sinks import Quarantine


def send_messages(source, *rows):
    return deliver(source, schemas.TOPIC_MESSAGES, rows)


def test_monitor_starts_at_latest_offsets_and_reports_idle_batches(
    spark, source, output, run, drain, caplog
):
    burst = [make_message("a", offset, 10, "new") for offset in range(5, 30)]
    deliveries = [
        ([make_message("a", 0, 0, "old")], run),
        ([*burst, make_message("a", 40, 30, None)], run),
        ([], drain),
    ]
    with caplog.at_level(logging.INFO, "tillstream"):
        for rows, stream_run in deliveries:
            run_from_latest = replace(stream_run, start_at=StartPosition.LATEST)
            await_termination(
                monitor.start_topic_monitor(
                    spark,
                    send_messages(source, *rows),
                    output,
                    run_from_latest,
                    topics="a,b",
                )
            )
    reports_df = (
        monitor.reports_table(spark, output)
        .read()
        .drop("topic", "partition_id", "partition_count")
    )
    assert collect_sorted_tuples(reports_df) == [
        (timestamp_at(10), 5, 30, 25),
        (timestamp_at(20), 30, 30, 0),
        (timestamp_at(30), 30, 41, 1),
    ]
    log_prefixes = [text.split()[0] for text in caplog.messages]
    assert (log_prefixes.count("report"), log_prefixes.count("preview")) == (3, 21)


def test_tail_reports_only_messages_arriving_after_first_start(
    spark, source, output, run
):
    for rows in [
        [make_message("a", 7, 0, "")],
        [make_message("a", 9, 1, ""), make_message("a", 11, 1, "")],
        [make_message("b", 0, 0, "")],
    ]:
        await_termination(
            consumers.start_topic_tail(spark, send_messages(source, *rows), output, run)
        )
    reports_df = consumers.tail_table(spark, output).read().drop("reported_at")
    assert collect_sorted_tuples(reports_df) == [
        (1, "a", 0, 9, 12, 2),
        (2, "b", 0, 0, 1, 1),
    ]


def test_resuming_from_stored_offsets_reads_each_message_once(spark, source, output):
    source_path = send_messages(
        source,
        *[make_message("a", offset, 0, "") for offset in (3, 5, 8)],
        make_message("b", 1, 0, ""),
    )
    received = []

    def collect_offsets(df, label):
        received[-1].extend(collect_sorted_tuples(df, "topic", "msg_offset"))

    for end_offsets in (create_df(spark, OFFSETS_SCHEMA, [("a", 0, 6)]), None, None):
        received.append([])
        consumers.consume_from_offsets(
            spark, source_path, output, stop=end_offsets, sink=collect_offsets
        )
    assert received == [[("a", 3), ("a", 5)], [("a", 8), ("b", 1)], []]
    assert collect_sorted_tuples(consumers.offsets_table(spark, output).read()) == [
        ("a", 0, 9),
        ("b", 0, 2),
    ]


def test_idle_alert_opens_during_inactivity_and_closes_on_next_message(
    spark, source, output, run, drain
):
    alerts = []
    initial_messages = [
        make_message("a", 0, 0, ""),
        make_message("b", 0, 10.001, ""),
        make_message("b", 1, 70, ""),
    ]
    for rows, stream_run in [
        (initial_messages, run),
        ([make_message("a", 1, 80, "")], drain),
    ]:
        await_termination(
            health.start_silence_alerts(
                spark, send_messages(source, *rows), output, stream_run
            )
        )
        alerts.append(
            collect_sorted_tuples(health.idle_periods_table(spark, output).read())
        )
    assert alerts == [
        [("a", 0, timestamp_at(0), None)],
        [("a", 0, timestamp_at(0), timestamp_at(80))],
    ]


def test_rate_anomalies_use_exclusive_threshold_and_handle_decades_long_gaps(spark):
    def detect_anomalies(last_count, last_second):
        seconds = [*range(0, 300, 10), *[last_second] * last_count]
        messages_df = create_df(
            spark,
            schemas.TOPIC_MESSAGES,
            [
                make_message("a", offset, second, "")
                for offset, second in enumerate(seconds)
            ],
        )
        return collect_sorted_tuples(
            health.rate_anomalies(messages_df), "batch_ts", "direction"
        )

    assert detect_anomalies(3, 300) == []
    assert detect_anomalies(4, 300) == [(timestamp_at(300), "spike")]
    assert detect_anomalies(1, 10**9) == [
        *[(timestamp_at(second), "drop") for second in range(300, 600, 10)],
        (timestamp_at(10**9), "spike"),
    ]


def test_sensor_readings_are_routed_to_topics_by_type(spark, source, output, run):
    lines = ["1500,t1,speed,-3.5", "0,t2,position,1,2", "0,t1,speed,1e3"]
    source_path = send_messages(
        source, *messages("yard-raw-sensors", lines), make_message("a", 0, 0, "")
    )
    await_termination(sensors.start_sensor_split(spark, source_path, output, run))
    published = collect_sorted_tuples(
        sensors.reading_outbox(spark, output).sent.read(),
        "topic",
        "msg_key",
        "msg_value",
    )
    expected_position = {
        "truckId": "t2",
        "readingTime": "1970-01-01T00:00:00.000000Z",
        "latitude": 1,
        "longitude": 2,
    }
    expected_speed = {
        "truckId": "t1",
        "readingTime": "1970-01-01T00:00:01.500000Z",
        "speed": -3.5,
    }
    decoded = [(topic, key, json.loads(value)) for topic, key, value in published]
    assert decoded == [
        ("truck_positions", "t2", expected_position),
        ("truck_speeds", "t1", expected_speed),
    ]
    assert collect_sorted_tuples(
        Quarantine(spark, output).table.read(), "msg_value"
    ) == [("0,t1,speed,1e3",)]


def test_landed_tables_are_typed_and_partitioned_by_day(spark, source, output, run):
    source_path = send_messages(
        source,
        *messages(
            "user_event", [{"id": 1}, {"id": 2, "isLast": True}], seconds_apart=86_400
        ),
    )
    await_termination(landing.start_topic_landing(spark, source_path, output, run))
    landed_df = spark.read.parquet(f"{output}/user_event")
    assert collect_sorted_tuples(landed_df, "id", "is_last", "arrival_day") == [
        (1, False, timestamp_at(0).date()),
        (2, True, timestamp_at(86_400).date()),
    ]
    assert (
        all("arrival_day=" in file for file in landed_df.inputFiles())
        and "url" not in landed_df.columns
    )
