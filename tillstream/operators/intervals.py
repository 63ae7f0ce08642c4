"""Fixed-interval batches, sliding windows and contiguous batch ranges over arrival time."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillstream.functions.time import interval_start, plus_seconds

_STEPS_PER_CHUNK = 10_000


def with_batch_ts(df: DataFrame, batch_seconds: int) -> DataFrame:
    """Add ``batch_ts``, the start of the epoch-aligned interval in which the row arrived."""
    return df.withColumn("batch_ts", interval_start("arrival_ts", batch_seconds))


def sliding_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    slide_seconds: int,
    **values: Column,
) -> DataFrame:
    """Sum ``values`` by ``window_start``, ``window_end`` and keys over epoch-aligned sliding windows of ``arrival_ts``.

    Rows are pre-aggregated into non-overlapping panes, so only the pane sums are replicated across windows.
    """
    pane_seconds = math.gcd(window_seconds, slide_seconds)
    panes = df.groupBy(
        interval_start("arrival_ts", pane_seconds).alias("window_start"), *keys
    )
    sums = panes.agg(*[F.sum(value).alias(name) for name, value in values.items()])
    if not window_seconds == slide_seconds == pane_seconds:
        window = F.window(
            "window_start", f"{window_seconds} seconds", f"{slide_seconds} seconds"
        )
        windows = sums.withColumn("window", window).groupBy(
            col("window.start").alias("window_start"), *keys
        )
        sums = windows.agg(*[F.sum(name).alias(name) for name in values])
    return sums.select(
        "window_start",
        plus_seconds("window_start", window_seconds).alias("window_end"),
        *keys,
        *values,
    )


def explode_batches(
    df: DataFrame,
    first_ts: Column,
    last_ts: Column,
    batch_seconds: int,
    output_col: str,
) -> DataFrame:
    """Explode each row into one row per batch from ``first_ts`` to ``last_ts``, with its start in ``output_col``.

    The range is exploded in chunks to avoid building one large array, even for years of short batches.
    """
    first_second = unix_seconds(first_ts)
    last_second = unix_seconds(last_ts)
    chunk_seconds = _STEPS_PER_CHUNK * batch_seconds
    chunk_starts = when(
        first_second <= last_second,
        sequence(first_second, last_second, lit(chunk_seconds)),
    )
    chunk_end = least(col("_chunk") + (chunk_seconds - batch_seconds), last_second)
    return (
        df.withColumn("_chunk", explode(chunk_starts))
        .withColumn(
            "_second", explode(sequence("_chunk", chunk_end, lit(batch_seconds)))
        )
        .withColumn(output_col, timestamp_seconds("_second"))
        .drop("_chunk", "_second")
    )
