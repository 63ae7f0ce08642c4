"""As-of join: match each row to the nearest row in time from another table, without a per-key cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillstream.operators.ordered import OrderedRows, nearest_non_null


def join_as_of(
    df: DataFrame,
    facts: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    *,
    forward: bool = False,
    facts_guide: DataFrame | None = None,
) -> DataFrame:
    """Add ``match``: a struct with the key's latest fact at or before the row's time, or null if there is none.

    Both sides must have ``key_col``, ``time_col`` and ``tiebreak_col``. Among facts with the same time, the one with
    the largest ``tiebreak_col`` is chosen. With ``forward``, the match is the earliest fact at or after the row's
    time, and ties go to the smallest ``tiebreak_col``. Null keys never match. ``facts_guide`` is a cheaper proxy for
    ``facts`` when they are expensive to compute; see ``OrderedRows.of``.
    """
    has_key = col(key_col).isNotNull()
    # At equal times, facts must be scanned before the left-side rows.
    fact_side = lit(1 if forward else -1).alias("_side")
    left = df.withColumn("_side", lit(0))
    right = facts.where(has_key).select(
        key_col,
        time_col,
        tiebreak_col,
        fact_side,
        struct(*facts.drop(key_col).columns).alias("_fact"),
    )
    order_cols = [time_col, "_side", tiebreak_col]
    guide = None
    if facts_guide is not None:
        guide = left.select(key_col, *order_cols).unionByName(
            facts_guide.where(has_key).select(
                key_col, time_col, tiebreak_col, fact_side
            )
        )
    merged = OrderedRows.of(
        left.unionByName(right, allowMissingColumns=True), [key_col], order_cols, guide
    )
    matched = merged.with_columns(
        match=nearest_non_null(col("_fact"), backward=forward)
    ).rows
    return matched.where(col("_side") == 0).select(*df.columns, "match")
