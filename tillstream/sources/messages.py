"""JSON record schemas for the shop's topics, with decoding to typed columns and encoding back to JSON."""

from collections.abc import Mapping, Sequence
from enum import Enum, auto
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from tillstream.functions import json
from tillstream.functions.time import parse_zoned_time
from tillstream.plans.barriers import with_columns_no_pushdown

CART_KINDS = ("add", "remove")
REJECTS_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, arrival_ts timestamp, reason string, msg_value string"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class FieldType(Enum):
    """The expected type of a JSON field."""

    STRING = auto()
    INTEGER = auto()
    AMOUNT = auto()
    INSTANT = auto()
    FLAG = auto()
    CART_KIND = auto()


_COLUMN_TYPES = {
    FieldType.STRING: "string",
    FieldType.INTEGER: "bigint",
    FieldType.AMOUNT: json.AMOUNT,
    FieldType.INSTANT: "timestamp",
    FieldType.FLAG: "boolean",
    FieldType.CART_KIND: "string",
}


class Field(NamedTuple):
    """A field's JSON name, output column and expected type."""

    name: str
    column: str
    kind: FieldType
    required: bool = False


RecordSchema = Sequence[Field]

PAGE_VIEW = (
    Field("pageViewId", "page_view_id", FieldType.INTEGER, required=True),
    Field("userId", "user_id", FieldType.STRING, required=True),
    Field("url", "url", FieldType.STRING, required=True),
    Field("eventTime", "event_time", FieldType.INSTANT, required=True),
)
PAYMENT = (
    Field("userId", "user_id", FieldType.STRING),
    Field("to", "to_user_id", FieldType.STRING),
    Field("amount", "amount", FieldType.AMOUNT, required=True),
)
SALE = (
    Field("userId", "user_id", FieldType.STRING),
    Field("itemId", "item_id", FieldType.STRING, required=True),
    Field("amount", "amount", FieldType.AMOUNT, required=True),
)
CART_EVENT = (
    Field("userId", "user_id", FieldType.STRING, required=True),
    Field("kind", "kind", FieldType.CART_KIND, required=True),
)
USER_EVENT = (
    Field("id", "id", FieldType.INTEGER, required=True),
    Field("data", "data", FieldType.STRING),
    Field("isLast", "is_last", FieldType.FLAG),
)

# Default topic names and their record schemas.
PAGE_VIEW_TOPIC = "page_views"
PAYMENT_TOPIC = "payment"
SALE_TOPIC = "transactions"
CART_TOPIC = "cart_event"
USER_EVENT_TOPIC = "user_event"
SENSOR_TOPIC = "gateway-europe-raw-sensors"
OUTPUT_TOPIC = "output_topic_name"
RECORD_SCHEMAS = {
    PAGE_VIEW_TOPIC: PAGE_VIEW,
    PAYMENT_TOPIC: PAYMENT,
    SALE_TOPIC: SALE,
    CART_TOPIC: CART_EVENT,
    USER_EVENT_TOPIC: USER_EVENT,
}


def record_to_ddl(record_schema: RecordSchema) -> str:
    """Return the record's column names and types as a DDL schema fragment."""
    return ", ".join(
        f"{field.column} {_COLUMN_TYPES[field.kind]}" for field in record_schema
    )


def with_parsed_fields(
    messages: DataFrame, topic_schemas: Mapping[str, RecordSchema]
) -> DataFrame:
    """Parse the given topics' messages, batch or streaming, adding a column per field and a rejection ``reason``.

    A field's column is null if the topic's schema lacks that field. ``reason`` is null for valid messages, otherwise
    the first match among 'empty', 'not_object', 'missing_field' and 'bad_value'. Unknown fields are ignored,
    types are not coerced, and a missing flag defaults to false.
    """
    raw_json = col("msg_value")
    fields = {
        field.name: field for schema in topic_schemas.values() for field in schema
    }
    parsed_columns = {}
    for name, field in fields.items():
        topics = [
            topic
            for topic, schema in topic_schemas.items()
            if any(other.name == name for other in schema)
        ]
        value = _parse_field(field, raw_json)
        parsed_columns[field.column] = (
            value
            if len(topics) == len(topic_schemas)
            else when(col("topic").isin(topics), value)
        )
    field_error = coalesce(
        *[
            when(col("topic") == topic, _rejection_reason(schema))
            for topic, schema in topic_schemas.items()
        ]
    )
    reason = (
        when(raw_json.isNull() | (raw_json == ""), "empty")
        .when(col("_json").isNull(), "not_object")
        .otherwise(field_error)
    )
    parsed_df = json.with_json_object(
        messages.where(col("topic").isin(*topic_schemas)), "_json", raw_json, fields
    )
    return (
        with_columns_no_pushdown(parsed_df, parsed_columns)
        .withColumn("reason", reason)
        .drop("_json")
    )


def decode(messages: DataFrame, topic_schemas: Mapping[str, RecordSchema]) -> DataFrame:
    """Parse messages with ``with_parsed_fields`` and prepare them for downstream jobs.

    Only invalid messages keep their raw payload. ``seq`` breaks ties in arrival order, as it does in stored history.
    """
    derived_columns = {
        "msg_value": when(~is_valid(), col("msg_value")),
        "seq": struct("partition_id", "msg_offset"),
    }
    return (
        with_parsed_fields(messages, topic_schemas)
        .withColumns(derived_columns)
        .drop("msg_key")
    )


def is_valid() -> Column:
    """Return a predicate matching decoded messages that passed validation."""
    return col("reason").isNull()


def get_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded_df.where(is_valid()).drop("reason", "msg_value")


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return invalid messages with their topic, partition, offset, arrival time, rejection reason and raw payload."""
    return decoded_df.where(~is_valid()).select(
        "topic", "partition_id", "msg_offset", "arrival_ts", "reason", "msg_value"
    )


def encode(
    df: DataFrame,
    topic: Column | str,
    key_column: str,
    field_mapping: Mapping[str, str],
) -> DataFrame:
    """Add ``topic``, ``msg_key`` and a JSON ``msg_value``. ``field_mapping`` maps JSON field names to columns."""
    payload = struct(
        *[col(column).alias(name) for name, column in field_mapping.items()]
    )
    return df.withColumns(
        {
            "topic": lit(topic),
            "msg_key": col(key_column).cast("string"),
            "msg_value": to_json(payload, _WRITE_OPTIONS),
        }
    )


def _parse_field(field: Field, raw_json: Column) -> Column:
    """Return the field's typed value, or null if it can't be parsed."""
    value = col("_json")[field.name]
    match field.kind:
        case FieldType.STRING:
            return json.as_string(value)
        case FieldType.INTEGER:
            return json.as_integer(value)
        case FieldType.AMOUNT:
            return json.as_amount(value, raw_json, field.name)
        case FieldType.INSTANT:
            return parse_zoned_time(json.as_string(value))
        case FieldType.FLAG:
            return when(json.is_present(value), json.as_boolean(value)).otherwise(False)
        case FieldType.CART_KIND:
            return when(json.as_string(value).isin(*CART_KINDS), json.as_string(value))


def _rejection_reason(record_schema: RecordSchema) -> Column:
    is_present = {
        field: json.is_present(col("_json")[field.name]) for field in record_schema
    }
    has_missing_field = reduce(
        or_,
        [~is_present[field] for field in record_schema if field.required],
        lit(False),
    )
    has_bad_value = reduce(
        or_, [is_present[field] & col(field.column).isNull() for field in record_schema]
    )
    return when(has_missing_field, "missing_field").when(has_bad_value, "bad_value")
