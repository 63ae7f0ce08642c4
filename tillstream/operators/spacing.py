"""Per-key throttling that enforces a minimum interval between retained rows."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    equal_null,
    every,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillstream.functions.time import plus_seconds
from tillstream.operators.asof import join_as_of
from tillstream.operators.ranking import first_per_key
from tillstream.plans.lineage import Iterations


def throttle_per_key(
    df: DataFrame, key: str, seconds: int, iterations: Iterations
) -> DataFrame:
    """Keep each key's first row in arrival order, then every row at least ``seconds`` after the last retained one.

    Rows to drop are identified from keys and arrival times alone, so full rows are shuffled once and never
    materialized. Rows within ``seconds`` of a key's first row are dropped directly. After that, each decision depends
    on the previous one. To avoid traversing this chain in a single task, every row points to the row that would be
    retained next, and pointer jumping resolves a chain of n rows in log2(n) joins. Only the first row with a null key
    is retained. The result reads from ``df`` and from data materialized by ``iterations``.
    """
    observation = Observation()
    metrics = [
        count_if("is_candidate").alias("candidates"),
        count_if(isnull(key)).alias("null_keys"),
    ]
    dropped_times = undecided_times = iterations.keep(
        _find_undecided_times(df, key, seconds).observe(observation, *metrics)
    )
    if observation.get["candidates"]:
        dropped_times = undecided_times.join(
            _follow_chains(undecided_times, key, seconds, iterations),
            [key, "arrival_ts"],
            "left_anti",
        )

    dropped_times = dropped_times.select(
        col(key).alias("_key"), col("arrival_ts").alias("_at")
    )
    # Use null-safe equality only if needed: only a plain equi-join can reuse the preceding aggregation's shuffle.
    keys_match = (
        equal_null(key, "_key")
        if observation.get["null_keys"]
        else col(key) == col("_key")
    )
    deduplicated = first_per_key(df, [key, "arrival_ts"], ["seq"])
    return deduplicated.join(
        dropped_times, keys_match & (col("arrival_ts") == col("_at")), "left_anti"
    )


def _find_undecided_times(df: DataFrame, key: str, seconds: int) -> DataFrame:
    """Return each key's distinct arrival times that are dropped unless they are reachable along its chain.

    These are all times but the first, with ``is_candidate`` marking those at least ``seconds`` later. If a key has
    candidates, its first time is also included, as ``is_start``. A null time sorts first and never starts a chain.
    """
    first_ts = when(every(isnotnull("arrival_ts")), F.min("arrival_ts"))
    time_ranges = df.groupBy(col(key).alias("_key")).agg(
        first_ts.alias("first_ts"), F.max("arrival_ts").alias("last_ts")
    )
    repeated_keys = time_ranges.where(~equal_null("first_ts", "last_ts"))
    cooldown_end = when(isnotnull(key), plus_seconds("first_ts", seconds))
    is_start = equal_null("arrival_ts", "first_ts")
    is_candidate = col("arrival_ts") >= cooldown_end
    return (
        df.select(key, "arrival_ts")
        .join(repeated_keys, equal_null(key, "_key"))
        .where(~is_start | (col("last_ts") >= cooldown_end))
        .select(
            key,
            "arrival_ts",
            is_start.alias("is_start"),
            is_candidate.alias("is_candidate"),
        )
        .distinct()
    )


def _follow_chains(
    undecided_times: DataFrame, key: str, seconds: int, iterations: Iterations
) -> DataFrame:
    """Return the key and arrival time of each start node and of every candidate reachable from it."""
    # Arrival times are unique per key, so the seq tie-breaker can be a constant.
    nodes = undecided_times.where("is_start OR is_candidate").select(
        key, "arrival_ts", lit(0).alias("seq"), col("is_start").alias("kept")
    )
    candidates = nodes.where("NOT kept").drop("kept")
    cooldown_ends = nodes.withColumns(
        {"at": col("arrival_ts"), "arrival_ts": plus_seconds("arrival_ts", seconds)}
    )
    pointers = join_as_of(
        cooldown_ends, candidates, key, "arrival_ts", "seq", forward=True
    ).select(key, "at", "kept", col("match.arrival_ts").alias("next"))
    while True:
        pointers, metrics = iterations.save(
            pointers, unfinished=count_if(col("kept") & col("next").isNotNull())
        )
        if not metrics["unfinished"]:
            return pointers.where("kept").select(key, col("at").alias("arrival_ts"))
        pointers = _pointer_jumping_step(pointers, key)


def _pointer_jumping_step(pointers: DataFrame, key: str) -> DataFrame:
    """Mark successors of kept nodes as kept, prune other nodes with no predecessor, and double the jump distance."""
    successors = pointers.groupBy(key, col("next").alias("at")).agg(
        bool_or("kept").alias("reached")
    )
    is_kept = col("kept") | col("reached")
    second_hops = pointers.select(
        key, col("at").alias("next"), col("next").alias("after_next")
    )
    return (
        pointers.join(successors, [key, "at"], "left")
        .where(col("kept") | col("reached").isNotNull())
        .join(second_hops, [key, "next"], "left")
        .select(key, "at", is_kept.alias("kept"), col("after_next").alias("next"))
    )
