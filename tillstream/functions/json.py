"""Strict JSON parsing: the entire input must be a well-formed object, and values are not coerced between types.

Fields are parsed as variants to distinguish missing fields, JSON nulls and type mismatches.
Each ``as_*`` function returns null unless the value has the matching JSON type.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from tillstream.plans.barriers import with_columns_no_pushdown

AMOUNT = "decimal(38,18)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_text: Column,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Parse ``json_text`` into ``output_col``, which is null unless the text is exactly one JSON object.

    The column is a struct of the given top-level ``fields``, or a map of all fields if ``fields`` is None.
    """
    schema = "map<string, variant>"
    if fields is not None:
        schema = (
            "struct<"
            + ", ".join(f"`{field}` variant" for field in (*fields, _SENTINEL_FIELD))
            + ">"
        )
    # from_json ignores trailing content after the first value. To detect it, wrap the text in an array and append
    # a sentinel containing the text's hash. The sentinel is the second element only if there is no trailing content.
    text_hash = xxhash64(json_text)
    wrapped_json = concat(
        lit("["),
        json_text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        text_hash.cast("string"),
        lit("}]"),
    )
    parsed_df = with_columns_no_pushdown(
        df,
        {output_col: from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)},
    )
    return with_columns_no_pushdown(
        parsed_df,
        {
            output_col: when(
                get(output_col, 1)[_SENTINEL_FIELD].try_cast("bigint") == text_hash,
                get(output_col, 0),
            )
        },
    )


def json_type(value: Column) -> Column:
    """Return the value's JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    spark_to_json_type = create_map(
        *[lit(name) for pair in type_names.items() for name in pair]
    )
    spark_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    return coalesce(try_element_at(spark_to_json_type, spark_type), lit("number"))


def is_present(value: Column) -> Column:
    """Return whether a field is present and not null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(value: Column) -> Column:
    """Extract a JSON string, with escape sequences decoded."""
    return _as_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits."""
    return _as_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _as_type(value, "BOOLEAN")


def as_amount(value: Column, json_text: Column, field_name: str) -> Column:
    """Extract a JSON number that fits ``AMOUNT``, without floating-point precision loss.

    Variants store numbers in scientific notation as doubles, so those rare values are reparsed from ``json_text``.
    """
    reparsed_amount = from_json(
        json_text, f"`{field_name}` {AMOUNT}", _STRICT_JSON_OPTIONS
    )[field_name]
    return when(schema_of_variant(value) == "DOUBLE", reparsed_amount).when(
        json_type(value) == "number", value.try_cast(AMOUNT)
    )


def _as_type(value: Column, spark_type: str) -> Column:
    return when(schema_of_variant(value) == spark_type, value.try_cast(spark_type))
