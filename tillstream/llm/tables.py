"""Readers for the corpus tables in a data directory, and paths to the tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.sizing import estimate_size_bytes
from tillstream.runtime import configure
from tillstream.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# The typical size of a Parquet row group, which can't be split across tasks, and the minimum input worth a task.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents."""
    return (
        configure(spark)
        .read.schema(DOCUMENTS_SCHEMA)
        .parquet(table_path(data_dir, "documents"))
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return (
        configure(spark)
        .read.schema(PAGES_SCHEMA)
        .parquet(table_path(data_dir, "pages"))
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that training documents must not contain."""
    return (
        configure(spark)
        .read.schema(BENCHMARK_SCHEMA)
        .parquet(table_path(data_dir, "benchmark"))
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a table for expensive per-row work, but only if it has so few files that most cores would be idle."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        2 * size_bytes < num_tasks * _ROW_GROUP_BYTES
        and 2 * len(df.inputFiles()) < num_tasks
    )
    return df.repartition(num_tasks) if needs_repartition else df
