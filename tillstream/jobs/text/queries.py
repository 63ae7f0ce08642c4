"""Entry points that run the text jobs and their individual steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.text import phrases, words
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import replay_tables, stream_in_place
from tillstream.streaming.sinks import parquet_sink, read_parquet_sink

_WINDOW_SECONDS = 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored lines into one row per word."""
    return words.split_words(_lines(spark, data_dir)).drop("arrival_ts")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per second as a batch query."""
    return words.batch_word_counts(_lines(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored lines through the job that counts words per second."""
    replay = replay_tables(spark, data_dir, "text_lines")
    source = replay.source("text_lines")
    sink = parquet_sink(replay.output)
    replay.play(lambda run: words.start_word_count(spark, source, sink, run))
    return read_parquet_sink(spark, replay.output)


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in five-second windows that slide every second, as a batch query."""
    return words.window_word_counts(_lines(spark, data_dir), _WINDOW_SECONDS)


def windowed_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored lines through the job that counts words in five-second windows that slide every second."""
    replay = replay_tables(spark, data_dir, "text_lines")
    source = replay.source("text_lines")
    sink = parquet_sink(replay.output)
    replay.play(
        lambda run: words.start_windowed_word_count(
            spark, source, sink, run, window_seconds=_WINDOW_SECONDS
        )
    )
    return read_parquet_sink(spark, replay.output)


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored lines into the table of running totals per word."""
    output = stream_in_place(spark, data_dir, "text_lines", words.start_word_totals)
    return words.word_totals_table(spark, output).read()


def top_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bigrams and top 100 trigrams by frequency across all documents."""
    return phrases.get_top_phrases(read_table(spark, data_dir, "documents"))
