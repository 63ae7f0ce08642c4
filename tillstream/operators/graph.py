"""Iterative graph algorithms over edge tables with the columns ``src`` and ``dst``.

Every step is a join and a partial aggregation, so adjacency lists are never collected and hubs are ordinary
skewed keys. Each loop runs until convergence and checkpoints its state to the shared working directory.
"""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.lookup import join_skewed
from tillstream.operators.ranking import first_per_key
from tillstream.plans.lineage import Iterations, materialize

_WALK_STEPS_PER_CHECKPOINT = 4
_MOVES_PER_SALT = 20_000
_MAX_TRANSITIONS_PER_PARTITION = 2_000_000
_ITERATIONS_BEFORE_SHORTCUTS = 8
# Without a cap, edge lengths would double indefinitely around a cycle with no incoming edges.
_MAX_SHORTCUT_HOPS = 2**24


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the smallest node connected to it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which collapse even a long chain in a logarithmic number of iterations.
    """
    iterations = Iterations()
    links = edges.where(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    checksum_aggs = {"links": count("*"), "hash": bit_xor(xxhash64("high", "low"))}
    links, previous_checksum = iterations.save(links.distinct(), **checksum_aggs)
    while True:
        links, checksum = iterations.save(
            _small_star(_large_star(links)), **checksum_aggs
        )
        if checksum == previous_checksum:
            return links.select(
                col("high").alias("node"), col("low").alias("component")
            ).union(links.select("low", "low").distinct())
        previous_checksum = checksum


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_skewed(links, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_skewed(links, min_neighbours, ["high"])
        .select(relinked_node, "least")
        .toDF("high", "low")
        .distinct()
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each ``node`` reachable from ``sources`` using a multi-source breadth-first search.

    ``hops`` is the shortest path length, and ``source`` is the smallest source at that distance. Each iteration
    expands the frontier of just-improved nodes by one edge. A search that hasn't converged after the first few
    iterations is following long chains, so each later iteration also halves those chains.
    """
    state_iterations = Iterations()
    edge_iterations = Iterations()
    edges = state_iterations.keep(
        edges.select("src", "dst").distinct().withColumn("length", lit(1))
    )
    initial_cols = [
        lit(0).alias("hops"),
        col("node").alias("source"),
        lit(True).alias("improved"),
    ]
    visited = sources.select("node", *initial_cols).distinct()
    for iteration in itertools.count():
        visited, metrics = state_iterations.save(visited, improved=count_if("improved"))
        if not metrics["improved"]:
            break
        if iteration >= _ITERATIONS_BEFORE_SHORTCUTS:
            edges, _ = edge_iterations.save(
                _shortcut_chains(edges, visited), edges=count("*")
            )
        hops = (col("hops") + col("length")).alias("hops")
        frontier_edges = edges.join(
            visited.where("improved"), col("src") == col("node")
        )
        candidate_paths = frontier_edges.select(
            col("dst").alias("node"), hops, "source", "improved"
        )
        known_paths = visited.withColumn("improved", lit(False))
        visited = first_per_key(
            candidate_paths.unionByName(known_paths),
            ["node"],
            ["hops", "source", "improved"],
        )
    return visited.drop("improved")


def _shortcut_chains(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Bypass each unvisited node of in-degree 1 by moving its outgoing edges to its predecessor (pointer jumping)."""
    chain_nodes = (
        edges.groupBy(col("dst").alias("node"))
        .agg(
            count("*").alias("ways"),
            F.min("src").alias("before"),
            F.min("length").alias("extra"),
        )
        .where((col("ways") == 1) & (col("extra") < _MAX_SHORTCUT_HOPS))
        .join(visited, "node", "left_anti")
    )
    can_shortcut = col("before").isNotNull() & (col("length") < _MAX_SHORTCUT_HOPS)
    return join_skewed(
        edges, chain_nodes.withColumnRenamed("node", "src"), ["src"], "left"
    ).select(
        when(can_shortcut, col("before")).otherwise(col("src")).alias("src"),
        "dst",
        (col("length") + when(can_shortcut, col("extra")).otherwise(0)).alias("length"),
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-8
) -> DataFrame:
    """Compute each ``node``'s PageRank (stationary probability) as ``score``. Edges must have a ``weight``.

    With probability ``damping`` the random walk follows an edge, chosen by weight. Otherwise, and always at dangling
    nodes, it teleports to a random node. Iteration stops once no score's relative change exceeds ``tolerance``.
    """
    iterations = Iterations()
    # Shuffle numeric IDs instead of names. The IDs must be materialized to stay stable across iterations.
    node_ids = iterations.keep(
        nodes.select(
            col("node").alias("name"), monotonically_increasing_id().alias("node")
        )
    )
    transitions = iterations.keep(_build_transitions(node_ids, edges, damping))
    self_loops = transitions.where(col("jumping").isNotNull())
    initial_state = self_loops.select(
        col("src").alias("node"), lit(1.0).alias("mass"), "jumping", "salts"
    )

    # Teleport mass is distributed uniformly. Using a slightly stale value only rescales the converged result.
    mass_aggs = {"jump": avg(col("mass") * col("jumping")), "total": F.sum("mass")}
    state, metrics = iterations.save(initial_state, **mass_aggs, change=F.max("mass"))
    with _cache_by_source(transitions) as (cached_transitions, partitions):
        while (metrics["change"] or 0) > tolerance:
            for _ in range(_WALK_STEPS_PER_CHECKPOINT):
                state = _pagerank_step(
                    state, cached_transitions, metrics["jump"], partitions
                )
            max_change = F.max(F.abs(col("mass_before") / col("mass") - 1))
            state, metrics = iterations.save(state, **mass_aggs, change=max_change)
    score = (col("mass") / lit(metrics["total"])).alias("score")
    return state.join(node_ids, "node").select(col("name").alias("node"), score)


def _build_transitions(
    node_ids: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the edges with the ``share`` of their source's mass they carry, plus a zero-weight self-loop per node.

    A hub's outgoing edges are split by ``salt``. The self-loops keep every node in each step's aggregation without
    a second join. Only they have ``jumping``, the node's teleport probability, and ``salts``, its number of salt
    values.
    """
    out_weights = edges.groupBy(col("src").alias("name")).agg(
        F.sum("weight").alias("leaving"),
        ceil(count("*") / _MOVES_PER_SALT).cast("int").alias("salts"),
    )
    sources = node_ids.join(out_weights, "name", "left")
    transition_prob = damping * col("weight") / col("leaving")
    salt = pmod(F.hash("to"), "salts")
    transitions = (
        join_skewed(edges, sources.toDF("src", "from", "leaving", "salts"), ["src"])
        .join(node_ids.toDF("dst", "to"), "dst")
        .select("from", "to", transition_prob, salt, lit(None), lit(None))
    )
    teleport_prob = when(col("leaving").isNull(), 1.0).otherwise(1 - damping)
    self_loops = sources.select(
        "node", "node", lit(0.0), lit(0), teleport_prob, coalesce("salts", lit(1))
    )
    return transitions.union(self_loops).toDF(
        "src", "dst", "share", "salt", "jumping", "salts"
    )


@contextmanager
def _cache_by_source(moves: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache the materialized transitions, partitioned by ``src`` and ``salt`` so that no step reshuffles them.

    Yields the cached DataFrame and its partition count.
    """
    num_transitions = moves.count()
    num_cores = moves.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions, because Spark would reshuffle a single partition for the join.
    partitions = max(
        2,
        min(num_cores, num_transitions // _MOVES_PER_SALT),
        1 + num_transitions // _MAX_TRANSITIONS_PER_PARTITION,
    )
    cached_transitions = moves.repartition(partitions, "src", "salt").persist()
    try:
        # The planner only sees a cache's partitioning once the cache is materialized.
        cached_transitions.count()
        yield cached_transitions, partitions
    finally:
        cached_transitions.unpersist()


def _pagerank_step(
    state: DataFrame, moves: DataFrame, jump: float, partitions: int
) -> DataFrame:
    salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    salted_masses = state.select(col("node").alias("src"), salt, "mass").repartition(
        partitions, "src", "salt"
    )
    contributions = moves.join(salted_masses.hint("shuffle_hash"), ["src", "salt"])
    return contributions.groupBy(col("dst").alias("node")).agg(
        (F.sum(col("mass") * col("share")) + jump).alias("mass"),
        F.max(when(col("jumping").isNotNull(), col("mass"))).alias("mass_before"),
        F.max("jumping").alias("jumping"),
        F.max("salts").alias("salts"),
    )


def find_three_cycles(edges: DataFrame, within: str) -> DataFrame:
    """Return each directed 3-cycle once, as the array ``legs`` of its edges, starting at its smallest node.

    Edges must be distinct and only connect within the same value of the ``within`` column. Each cycle is searched
    only from its lowest-degree node (Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer",
    2011). This avoids enumerating a hub's neighbour pairs: with m edges, no node has more than sqrt(2m) to combine.
    """
    links = edges.where(col("src") != col("dst"))
    degrees = (
        links.select(within, explode(array("src", "dst")).alias("node"))
        .groupBy(within, "node")
        .count()
    )
    ranked = links.select(
        within,
        "src",
        "dst",
        struct("src", *links.drop(within, "src").columns).alias("leg"),
    )
    for endpoint in ("src", "dst"):
        ranks = degrees.select(
            within,
            col("node").alias(endpoint),
            struct("count", "node").alias(f"{endpoint}_rank"),
        )
        ranked = join_skewed(ranked, ranks, [within, endpoint])
    ranked = materialize(
        ranked.select(within, "leg", (col("src_rank") < col("dst_rank")).alias("rises"))
    )

    def alias_edges(
        df: DataFrame, src_alias: str, dst_alias: str, edge_alias: str
    ) -> DataFrame:
        endpoints = [col("leg.src").alias(src_alias), col("leg.dst").alias(dst_alias)]
        return df.select(within, *endpoints, col("leg").alias(edge_alias))

    cycles = (
        alias_edges(ranked.where("rises"), "pivot", "second", "out")
        .join(
            alias_edges(ranked.where("NOT rises"), "third", "pivot", "back"),
            [within, "pivot"],
        )
        .join(
            alias_edges(ranked, "second", "third", "across"),
            [within, "second", "third"],
        )
    )
    rotations = [
        array("out", "across", "back"),
        array("across", "back", "out"),
        array("back", "out", "across"),
    ]
    return cycles.select(within, least(*rotations).alias("legs"))
