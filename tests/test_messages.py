"""Tests for JSON message decoding and encoding. The malformed messages are synthetic."""

import json
import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import timestamp_at, create_df, messages, collect_sorted_tuples
from tillstream import schemas
from tillstream.functions.time import parse_zoned_time
from tillstream.jobs.topics.landing import (
    InvalidMessagesError,
    field_census,
    quarantine_messages,
)
from tillstream.sources import topics
from tillstream.sources.messages import RECORD_SCHEMAS, decode, encode


def create_messages_df(spark, topic, values):
    return create_df(spark, schemas.TOPIC_MESSAGES, messages(topic, values))


def decode_column(spark, topic, values, column):
    return [
        value
        for _, value in collect_sorted_tuples(
            decode(create_messages_df(spark, topic, values), RECORD_SCHEMAS),
            "msg_offset",
            column,
        )
    ]


def test_decode_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        " ": "not_object",
        "null": "not_object",
        '[{"id": 1}]': "not_object",
        '{"id": 1': "not_object",
        '{"id": 1,}': "not_object",
        "{'id': 1}": "not_object",
        '{"id": NaN}': "not_object",
        '{"id": 1} x': "not_object",
        '{"id": 1}]': "not_object",
        '{"id": 1}{"id": 2}': "not_object",
        '{"id": 1},{"_seal": 0}]': "not_object",
        "{}": "missing_field",
        '{"ID": 1}': "missing_field",
        '{"id": null, "isLast": "maybe"}': "missing_field",
        '{"client": {"id": 1}}': "missing_field",
        '{"id": 1.5}': "bad_value",
        '{"id": 9223372036854775808}': "bad_value",
        '{"id": 1, "data": {"a": 1}}': "bad_value",
        '{"id": 1, "isLast": 1}': "bad_value",
        '\n{ "\\u0069d": -9223372036854775808, "x": [{"a": 1, "a": 2}], "_seal": 1 } ': None,
    }
    assert (
        dict(
            zip(
                expected_reasons,
                decode_column(spark, "user_event", expected_reasons, "reason"),
            )
        )
        == expected_reasons
    )


def test_decode_preserves_decimal_precision(spark):
    amounts = [
        "20",
        "1.5E+2",
        "1e-18",
        "-0.001",
        "1.234567890123456789E+2",
        "99999999999999999999.999999999999999999",
    ]
    values = [
        f'{{"amount": {amount}}}'
        for amount in [*amounts, "1e20", "1e400", '"5"', "true"]
    ]
    assert decode_column(spark, "payment", values, "amount") == [
        *map(Decimal, amounts),
        None,
        None,
        None,
        None,
    ]


def test_parses_zoned_timestamps_to_utc(spark):
    midnight = datetime(2025, 3, 17, tzinfo=UTC)
    expected_timestamps = {
        "2025-03-17T00:00:00Z": midnight,
        "2025-03-17T05:30+05:30": midnight,
        "2025-03-16T19:00:00.000001-05:00[America/Lima]": midnight.replace(
            microsecond=1
        ),
        "2025-03-17T00:00:00.123456789Z[UTC]": midnight.replace(microsecond=123_456),
        "2025-03-17T00:00:00": None,
        "2025-03-17 00:00:00Z": None,
        "2025-03-17T00:00:00Z\n": None,
        "2025-02-30T00:00:00Z": None,
        "2025-03-17T25:00:00Z": None,
        "2025-03-17T00:00:00+99:00": None,
        "now": None,
    }
    input_df = create_df(spark, "text string", zip(expected_timestamps))
    assert (
        dict(
            collect_sorted_tuples(
                input_df.select("text", parse_zoned_time(col("text")))
            )
        )
        == expected_timestamps
    )


def test_encode_preserves_nulls_and_writes_utc_timestamps(spark):
    input_df = create_df(
        spark,
        "user string, note string, time timestamp",
        [('é "1"', None, timestamp_at(0.000001))],
    )
    encoded_df = encode(
        input_df, "out", "user", {"userId": "user", "note": "note", "at": "time"}
    )
    [(topic, key, value)] = collect_sorted_tuples(
        encoded_df, "topic", "msg_key", "msg_value"
    )
    assert (topic, key) == ("out", 'é "1"')
    assert json.loads(value) == {
        "userId": 'é "1"',
        "note": None,
        "at": "2025-03-03T00:00:00.000001Z",
    }


def test_strict_validation_fails_only_on_invalid_messages(spark, output):
    assert quarantine_messages(
        create_messages_df(spark, "payment", ['{"amount": 1}']), output, strict=True
    ).isEmpty()
    with pytest.raises(InvalidMessagesError, match="1 invalid"):
        quarantine_messages(
            create_messages_df(spark, "payment", ['{"amount": 1}', "{"]),
            output,
            strict=True,
        )


def test_field_profile_deduplicates_keys_and_counts_empty_objects(spark):
    messages_df = create_messages_df(
        spark,
        "any",
        [
            '{"a": 1, "\\u0061": 2e400, "": null}',
            '{"a": {"b": 1, "b": 2}}',
            "{}",
            "{}",
            "[]",
        ],
    )
    field_profile = collect_sorted_tuples(
        field_census(messages_df), "field_name", "json_type", "msg_count", "share"
    )
    assert field_profile == [
        ("", "null", 1, 0.25),
        ("a", "number", 1, 0.25),
        ("a", "object", 1, 0.25),
    ]


def test_kafka_options_include_brokers_topics_and_stored_offsets(spark):
    offsets_df = create_df(
        spark, topics.OFFSETS_SCHEMA, [("a", 0, 7), ("a", 1, 9), ("other", 0, 1)]
    )
    assert topics.build_kafka_options(
        "kafka://one:9092,two:9092", "a,b", offsets_df, {"a": 3, "b": 1}
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": '{"a": {"0": 7, "1": 9, "2": -2}, "b": {"0": -2}}',
    }
    assert (
        topics.build_kafka_options("kafka://one:9092", "a,b", offsets_df)[
            "startingOffsets"
        ]
        == "earliest"
    )
    pattern_options = topics.build_kafka_options(
        "kafka://one:9092", re.compile(".*-raw")
    )
    assert (
        pattern_options["subscribePattern"],
        pattern_options["startingOffsets"],
    ) == (".*-raw", "earliest")


def test_converts_kafka_records_to_text_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = topics.from_kafka_records(
        create_df(spark, schema, [(None, "é".encode(), "a", 1, 2, timestamp_at(3))])
    )
    assert messages_df.schema == create_df(spark, schemas.TOPIC_MESSAGES, []).schema
    assert collect_sorted_tuples(messages_df) == [
        ("a", 1, 2, timestamp_at(3), None, "é")
    ]
