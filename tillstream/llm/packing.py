"""Pack document pieces into as few training sequences as possible without splitting them further."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.columns import named
from tillstream.llm.packing_plan import Run, plan_runs
from tillstream.plans.lineage import materialize
from tillstream.plans.sizing import get_shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    groups: int = 384,
    small_share: float = 1 / 4,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based and contiguous.

    Requires ``doc_id``, ``piece`` and ``length``, as produced by ``tokenize_and_split``; other columns are passed
    through. A single global plan is built from the length histogram, which has at most ``capacity`` entries
    (see ``plan_runs`` for ``groups`` and ``small_share``). The k-th piece of each length is assigned to the plan's
    k-th slot for that length, so the result is deterministic.

    Duplicate rows each get their own slot, and empty input yields no sequences. Raises ``ValueError`` if a length
    is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = _build_slot_table(
        pieces.sparkSession, plan_runs(histogram, capacity, groups, small_share)
    )

    slot_index = col("rank") - col("first_rank")
    return (
        _rank_within_lengths(pieces)
        .join(broadcast(slots), "length")
        .where((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (col("first_sequence") + expr("(rank - first_rank) div copies")).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_index % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    metadata_cols = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, *metadata_cols)
    )


def _rank_within_lengths(pieces: DataFrame) -> DataFrame:
    """Return each piece as a ``row`` struct with its zero-based ``rank`` among pieces of the same ``length``.

    Full-length pieces and duplicates skew ``length``, so ranks are computed per shard and offset by the cumulative
    size of the preceding shards.
    """
    shard = pmod(
        xxhash64("doc_id", "piece"),
        lit(4 * get_shuffle_partitions(pieces.sparkSession)),
    )
    sharded = pieces.select(
        "length", shard.alias("shard"), struct(*map(named, pieces.columns)).alias("row")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    ranked = sharded.withColumn("within", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    return ranked.select(
        "length", "row", (col("before") + col("within") - 1).alias("rank")
    )


def _build_slot_table(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Build a lookup table from length and rank range to sequence and offset, with ``copies`` pieces per sequence."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += run.sequences * copies
            slots.append(
                (length, first_rank, next_rank[length], first_sequence, offset, copies)
            )
            offset += length * copies
        first_sequence += run.sequences
    columns = {
        name: pa.array([slot[i] for slot in slots], pa.int64())
        for i, name in enumerate(_SLOT_COLUMNS)
    }
    return spark.createDataFrame(pa.table(columns))
