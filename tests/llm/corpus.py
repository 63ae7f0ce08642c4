"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df
from tillstream.llm.tables import DOCUMENTS_SCHEMA

_SYLLABLES = "ba ko ri mel tan su vo lin da pe qui nor est ha zu fi gal om".split()
_COMMON_WORDS = "the of and to a in".split()


def generate_words(count: int, seed: int = 0) -> list[str]:
    """Generate synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_sentence(count: int, seed: int = 0) -> str:
    """Generate a sentence of ``count`` words."""
    return " ".join(generate_words(count, seed)).capitalize() + "."


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)],
    )


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> list:
    """Collect rows as dicts, or the values of a single column, sorted by ``doc_id``."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    return [row[column] for row in rows] if column else rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
