"""Optimizer barriers that block harmful plan rewrites."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter down by inlining the expressions of the columns it references, which duplicates expensive
    work such as parsing. It can't do so through a generator, so this uses one that emits exactly one row per input row.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    exploded = df.withColumn("_values", values).withColumn(
        "_values", explode(array("_values"))
    )
    return exploded.select(
        *[name for name in df.columns if name not in columns], "_values.*"
    )
