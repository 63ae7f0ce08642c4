"""Word counts over lines of text. Words are space-delimited tokens; see ``space_tokens``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.text import space_tokens
from tillstream.operators.intervals import sliding_window_sums
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.per_batch import start_per_batch, start_per_window
from tillstream.streaming.run import Sink, StreamRun

WORD_BATCH_SECONDS = 1

_WORD_TOTALS_SCHEMA = (
    "word string, word_count bigint, first_seen timestamp, last_seen timestamp"
)


def split_words(lines: DataFrame) -> DataFrame:
    """Explode a table or stream of lines into one row per word, with its zero-based ``position`` in the line."""
    return lines.select(
        "*", posexplode(space_tokens(col("line"))).alias("position", "word")
    ).drop("line")


def window_word_counts(
    lines: DataFrame,
    window_seconds: int = WORD_BATCH_SECONDS,
    slide_seconds: int = WORD_BATCH_SECONDS,
) -> DataFrame:
    """Count the occurrences of each word per arrival-time window."""
    return sliding_window_sums(
        split_words(lines), ["word"], window_seconds, slide_seconds, word_count=lit(1)
    )


def batch_word_counts(
    lines: DataFrame, batch_seconds: int = WORD_BATCH_SECONDS
) -> DataFrame:
    """Count the occurrences of each word per batch interval."""
    counts = window_word_counts(lines, batch_seconds, batch_seconds)
    return counts.select(col("window_start").alias("batch_ts"), "word", "word_count")


def start_word_count(
    spark: SparkSession,
    source: str,
    sink: Sink,
    run: StreamRun,
    *,
    batch_seconds: int = WORD_BATCH_SECONDS,
) -> StreamingQuery:
    """Count words per batch in a stream of lines, and emit the counts once the batch is complete."""
    count_words = partial(batch_word_counts, batch_seconds=batch_seconds)
    return start_per_batch(
        _lines(spark, source, run), count_words, sink, run, batch_seconds
    )


def start_windowed_word_count(
    spark: SparkSession,
    source: str,
    sink: Sink,
    run: StreamRun,
    *,
    window_seconds: int = WORD_BATCH_SECONDS,
    slide_seconds: int = WORD_BATCH_SECONDS,
) -> StreamingQuery:
    """Count words per sliding window in a stream of lines, and emit each window once it is complete."""
    count_words = partial(
        window_word_counts, window_seconds=window_seconds, slide_seconds=slide_seconds
    )
    return start_per_window(
        _lines(spark, source, run),
        count_words,
        sink,
        run,
        window_seconds,
        slide_seconds,
    )


def word_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of running totals per word, with first-seen and last-seen timestamps."""
    return KeyedTable(spark, f"{output}/word_totals", _WORD_TOTALS_SCHEMA, ["word"])


def start_word_totals(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the ``word_totals`` table from a stream of lines, upserting only the words present in each batch."""
    totals = (
        split_words(_lines(spark, source, run))
        .groupBy("word")
        .agg(
            count("*").alias("word_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    return run.deliver(
        totals, word_totals_table(spark, output).upsert, WORD_BATCH_SECONDS, "update"
    )


def _lines(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    return run.read_records(spark, source, schemas.TEXT_LINES).select(
        "arrival_ts", "line"
    )
