"""Near-duplicate detection with SimHash: documents are linked if their fingerprints are within a small Hamming distance.

The search is exact. When fingerprints are split into more blocks than the maximum distance, two close fingerprints
have some identical blocks, so they share a bucket (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
``bit_planes`` compares the fingerprints within a bucket. Exact duplicates share a fingerprint, which is searched once.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tillstream.llm.bit_planes import unpack_bits, find_component_roots
from tillstream.llm.columns import named, named_struct, text_or_empty
from tillstream.llm.hash_filter import might_contain
from tillstream.operators.graph import connected_components
from tillstream.operators.lookup import join_skewed
from tillstream.plans.lineage import Iterations, materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the XXH64 of more
    than half the shingles, including duplicates. A text with fewer than ``shingle_words`` words forms one shingle.
    Null text or text with no words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key_parts: int = 2,
    bucket_rows: int = 16_384,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum ``doc_id``).

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``key_parts`` and ``bucket_rows`` tune
    the search without affecting the result; see ``link_fingerprints``.

    Null and empty texts have fingerprint 0 and are linked like any other. Every input row produces one output row,
    including duplicates. ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns
    are ignored.
    """
    groups = _with_representatives(docs, shingle_words, radius, key_parts, bucket_rows)
    return groups.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key_parts: int = 2,
    bucket_rows: int = 16_384,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of ``near_duplicate_groups``, with all its columns.

    Ties between equal or null ``doc_id`` values are broken by row contents, so exactly one row per group is kept.

    Two bounded-size hash filters resolve most rows without a shuffle: one holds the rows to drop, and the other the
    rows to keep that also match the first. Only texts that match both are shuffled for an exact join.
    """
    groups = _with_representatives(docs, shingle_words, radius, key_parts, bucket_rows)
    # Adding the keys as plain columns lets the window and the join share one shuffle of the texts.
    keys = {
        "id_hash": xxhash64("identity.doc_id"),
        "text_hash": col("identity.text_hash"),
    }
    is_representative = bool_or(col("identity") == col("leader"))
    is_repeated = count("*") > 1
    key_flags = materialize(
        groups.withColumns(keys)
        .groupBy(*keys)
        .agg(is_representative.alias("leads"), is_repeated.alias("repeated"))
    )
    is_drop_candidate = might_contain(
        key_flags.where("repeated OR NOT leads").select(*keys)
    )
    representatives = key_flags.where(col("leads") & is_drop_candidate).select(*keys)

    tiebreaker = to_json(struct(isnull("text"), *map(named, docs.drop("text").columns)))
    keyed_docs = docs.select(
        _identity().alias("identity"),
        tiebreaker.alias("rest"),
        struct("*").alias("row"),
    ).withColumns(keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("rest"))
    deduplicated = (
        keyed_docs.where(is_drop_candidate & might_contain(representatives))
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return (
        keyed_docs.where(~is_drop_candidate)
        .select("row.*")
        .union(
            deduplicated.join(representatives, list(keys), "left_semi").select("row.*")
        )
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    key_parts: int = 2,
    bucket_rows: int = 16_384,
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting all distinct ``fingerprint`` values within Hamming distance ``radius``.

    Fingerprints are split into ``radius + key_parts`` blocks, and each combination of ``key_parts`` blocks is the key
    of one table. The defaults give 10 tables with 25-bit keys, which suits about 10**10 fingerprints. Buckets with
    more than ``bucket_rows`` rows are recursively split in the same way on the bits not yet in their key. Each split
    replicates the bucket's rows ``radius + 1`` times, so a small ``bucket_rows`` is expensive; the default needs at
    most four splits. A bucket emits at most one edge per member rather than all pairs.
    """
    if not (
        radius >= 0
        and key_parts >= 1
        and radius + key_parts <= 64
        and bucket_rows >= 2**radius
    ):
        raise ValueError(
            "radius + key_parts must be between 1 and 64, and bucket_rows at least 2**radius"
        )
    entries, masks, finalized = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    iterations = Iterations()
    while masks:
        num_key_parts = 1 if finalized else key_parts
        refined_masks = create_map(
            *[
                lit(item)
                for mask in masks
                for item in (mask, _refine_masks(mask, radius, num_key_parts))
            ]
        )
        entries = entries.select(
            "fingerprint",
            explode(refined_masks[col("mask")].cast("array<long>")).alias("mask"),
        )
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        oversized_buckets = iterations.keep(
            entries.groupBy("mask", "key").count().where(col("count") > bucket_rows)
        )
        masks = [
            row.mask
            for row in oversized_buckets.select(
                explode(collect_set("mask")).alias("mask")
            ).collect()
        ]
        finalized.append(
            entries.join(oversized_buckets, ["mask", "key"], "left_anti")
            if masks
            else entries
        )
        if masks:
            entries = iterations.keep(
                entries.join(oversized_buckets, ["mask", "key"], "left_semi")
            )

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_starts in _iter_complete_buckets(batches):
            roots = values[
                find_component_roots(values.view(np.uint64), bucket_starts, radius)
            ]
            yield pa.record_batch(
                [values[roots != values], roots[roots != values]], names=["src", "dst"]
            )

    buckets = (
        reduce(DataFrame.unionByName, finalized)
        .select("mask", "key", "fingerprint")
        .repartition("mask", "key")
    )
    return buckets.sortWithinPartitions(*buckets.columns).mapInArrow(
        emit_edges, "src bigint, dst bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _identity() -> Column:
    """Build a struct that identifies a document and sorts by ``doc_id``, nulls last."""
    return named_struct(
        unnamed=isnull("doc_id"),
        doc_id=col("doc_id"),
        text_hash=xxhash64(text_or_empty()),
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int, key_parts: int, bucket_rows: int
) -> DataFrame:
    """Return each document's ``identity``, ``fingerprint`` and ``leader`` (the minimum identity in its group)."""
    doc_fingerprints = materialize(
        docs.select(
            _identity().alias("identity"),
            compute_fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, radius, key_parts, bucket_rows)
    )
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    representatives = (
        members.where("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    members = join_skewed(members, representatives, ["component"], "left")
    representative_lookup = members.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return join_skewed(doc_fingerprints, representative_lookup, ["fingerprint"])


def _refine_masks(mask: int, radius: int, num_key_parts: int) -> list[int]:
    """Return signed masks that extend ``mask``. Close fingerprints that match on ``mask`` match on at least one."""
    unmasked_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    block_masks = [
        int(block.sum())
        for block in np.array_split(
            np.array(unmasked_bits, np.int64), radius + num_key_parts
        )
    ]
    return [
        mask | sum(key_blocks)
        for key_blocks in combinations(block_masks, num_key_parts)
    ]


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted (mask, key, fingerprint) rows as (fingerprints, bucket start offsets), never splitting a bucket."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        is_bucket_start = np.r_[True, (buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)]
        bucket_starts = np.maximum.accumulate(
            np.where(is_bucket_start, np.arange(len(is_bucket_start)), 0)
        )
        if last_start := bucket_starts[-1]:
            yield buffer[2, :last_start].copy(), bucket_starts[:last_start]
        buffer = buffer[:, last_start:]
    if buffer.size:
        yield buffer[2].copy(), np.zeros(buffer.shape[1], np.int64)
