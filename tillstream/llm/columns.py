"""Column expression helpers for row-wise operators that need no shuffle or temporary columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row even with downstream filters, because Spark can't push them through a generator.
    """
    field_names = df.select(inline(F.array(struct))).columns
    temp_col = "_" * (1 + max(map(len, df.columns)))
    passthrough_cols = [named(name) for name in df.drop(*field_names).columns]
    return df.withColumn(temp_col, struct).select(
        *passthrough_cols, inline(F.array(temp_col))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine(earlier, later)``.

    Doubling the stride on each pass takes O(n log n) steps. Appending to a growing array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(array) - 0.5)).cast("int"))
        return when(size(array) > 1, aggregate(exponents, array, scan_step)).otherwise(
            array
        )

    return let(values, scan)


def total(values: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)
