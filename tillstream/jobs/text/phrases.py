"""The most frequent phrases (n-grams) in a large text corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, lit, sequence, size, split

from tillstream.functions.text import tokenize_lowercase
from tillstream.operators.frequent import find_most_frequent
from tillstream.plans.barriers import with_columns_no_pushdown
from tillstream.plans.sizing import ensure_parallelism

PHRASE_LENGTHS = (2, 3)


def get_top_phrases(
    documents: DataFrame, top: int = 100, lengths: Sequence[int] = PHRASE_LENGTHS
) -> DataFrame:
    """Return the most frequent phrases of each length in the ``text`` column.

    A phrase is an n-gram of consecutive words from one line, lowercased and joined by single spaces.
    """
    lines = ensure_parallelism(documents.select("text")).select(
        explode(split("text", r"[\r\n]+")).alias("line")
    )
    words = with_columns_no_pushdown(lines, {"words": tokenize_lowercase(col("line"))})
    length = col("phrase_length")
    phrases = (
        words.withColumn("phrase_length", explode(lit(list(lengths))))
        .where(size("words") >= length)
        .withColumn("start", explode(sequence(lit(1), size("words") - length + 1)))
        .select(
            "phrase_length",
            array_join(F.slice("words", col("start"), length), " ").alias("phrase"),
        )
    )
    return find_most_frequent(phrases, "phrase_length", "phrase", top).select(
        "phrase_length",
        col("rank").alias("phrase_rank"),
        "phrase",
        col("count").alias("occurrences"),
    )


def top_phrases_of_files(
    spark: SparkSession, paths: list[str], top: int = 100
) -> DataFrame:
    """Return the most frequent bigrams and trigrams in the given text files or directories."""
    if not paths:
        raise ValueError(
            "usage: top_phrases_of_files(spark, [PATH, ...]) needs at least one path"
        )
    return get_top_phrases(spark.read.text(list(paths)).toDF("text"), top)
