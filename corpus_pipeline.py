"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns and
recompute ``n_chars`` if they modify the text. Every stage returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillstream.llm.credentials import redact_secrets
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.packing import assemble_sequences, pack_pieces
from tillstream.llm.pieces import tokenize_and_split
from tillstream.llm.quality import clean_documents
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.tables import (
    BYTE_TOKENIZER,
    repartition_if_needed,
    read_benchmark,
    read_documents,
    get_tokenizer_path,
)
from tillstream.plans.lineage import Iterations, removing_intermediates
from tillstream.runtime import session_builder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return _refresh_char_counts(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Duplicate rows form a group, as do empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that contain an exact or edited copy of a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. All rows are kept; null and credential-free texts are unchanged."""
    return _refresh_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 2048-token sequence."""
    pieces = tokenize_and_split(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, storing intermediates as Parquet in the shared work directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = repartition_if_needed(read_documents(spark, sf_dir))
    with Iterations() as intermediates:
        for _, stage in cleaning_stages:
            docs = intermediates.keep(stage(spark, docs, sf_dir))
        # Packing materializes its pieces, so its result stays valid after the intermediate tables are deleted.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Write a data folder's documents as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    with session_builder(
        "corpus pipeline"
    ).getOrCreate() as spark, removing_intermediates():
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
