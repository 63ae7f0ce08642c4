"""Joins between a potentially skewed DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from tillstream.plans.barriers import with_columns_no_pushdown
from tillstream.plans.sizing import can_broadcast
from tillstream.runtime import configure

SALT = "_salt"
_LOOKUP_SALT_BUCKETS = 32


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a static lookup table on ``key``. ``how`` is 'left' or 'left_anti'.

    A lookup table within Spark's broadcast threshold is broadcast. Larger ones use a shuffle join, where adaptive query
    execution (AQE) handles skew in batch queries. Stateful streams lack AQE, so their keys are salted by ``arrival_ts``.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    if not df.isStreaming:
        return join_skewed(df, lookup_df, [key], how)
    salted_df = with_salt(df, "arrival_ts", _LOOKUP_SALT_BUCKETS)
    replicated_df = explode_salts(lookup_df, _LOOKUP_SALT_BUCKETS)
    return salted_df.join(replicated_df, [key, SALT], how).drop(SALT)


def join_skewed(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key result, such as an aggregate, in a way that lets AQE split skewed partitions.

    AQE optimizes a skewed join only if both sides come directly from a shuffle. A result that is already partitioned
    by the join keys would not be shuffled again, so its partitioning is hidden from the planner.
    """
    configure(df.sparkSession)
    return df.join(
        with_columns_no_pushdown(per_key_df, {key: col(key) for key in keys}),
        list(keys),
        how,
    )


def with_salt(df: DataFrame, hash_col: str, num_salts: int) -> DataFrame:
    """Add the extra join key ``SALT``, which distributes each key's rows by the hash of ``hash_col``."""
    return df.withColumn(SALT, pmod(F.hash(hash_col), lit(num_salts)))


def explode_salts(df: DataFrame, num_salts: int) -> DataFrame:
    """Replicate the lookup side of a salted join once per ``SALT`` value."""
    return df.withColumn(SALT, explode(sequence(lit(0), lit(num_salts - 1))))
