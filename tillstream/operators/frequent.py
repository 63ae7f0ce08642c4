"""Find the exact top-k most frequent values without shuffling the long tail of rare values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, pmod

from tillstream.operators.ranking import top_k_per_group
from tillstream.plans.lineage import materialize

BUCKETS = 2**16
_INITIAL_BUCKETS_PER_RANK = 10


def find_most_frequent(
    df: DataFrame, group_col: str, value_col: str, k: int, buckets: int = BUCKETS
) -> DataFrame:
    """Return the ``k`` most frequent values per group with their ``count`` and ``rank``, breaking ties by value.

    Intended for a small number of groups. The first pass counts rows per hash bucket, so each task shuffles a bounded
    number of rows. A bucket's count is an upper bound on the frequency of its values (Park, Chen and Yu, "An
    Effective Hash-Based Algorithm for Mining Association Rules", 1995). The second pass counts the values in the
    largest buckets. If other buckets could still hold a value as frequent as the current k-th, a third pass counts
    all of those, so the result is exact on any data.
    """
    bucket_keys = [group_col, "_bucket"]
    bucketed = df.withColumn("_bucket", pmod(F.hash(value_col), lit(buckets)))
    upper_bounds = materialize(
        bucketed.groupBy(*bucket_keys).agg(count("*").alias("bound"))
    )

    def find_top_k(selected_buckets: DataFrame) -> DataFrame:
        # The broadcast has at most ``buckets`` small rows per group.
        counts = (
            bucketed.join(
                broadcast(selected_buckets.select(*bucket_keys)),
                bucket_keys,
                "left_semi",
            )
            .groupBy(group_col, value_col)
            .count()
        )
        return top_k_per_group(
            counts, [group_col], [desc("count"), value_col], k, "rank"
        )

    largest_buckets = top_k_per_group(
        upper_bounds,
        [group_col],
        [desc("bound"), "_bucket"],
        _INITIAL_BUCKETS_PER_RANK * k,
        "rank",
    )
    initial_top_k = materialize(find_top_k(largest_buckets))
    thresholds = initial_top_k.where(col("rank") == k).select(group_col, "count")
    candidate_buckets = upper_bounds.join(
        largest_buckets, bucket_keys, "left_anti"
    ).join(thresholds, group_col, "left")
    candidate_buckets = candidate_buckets.where(
        col("bound") >= coalesce("count", lit(0))
    )
    if candidate_buckets.isEmpty():
        return initial_top_k
    return top_k_per_group(
        initial_top_k.unionByName(find_top_k(candidate_buckets)),
        [group_col],
        [desc("count"), value_col],
        k,
        "rank",
    )
