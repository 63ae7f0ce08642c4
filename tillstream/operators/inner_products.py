"""Each user's best items by the inner product of their factors, found exactly.

Users and items are dealt into blocks, and a block of users meets a block of items in one task. So a task's memory
doesn't grow with the number of either, and only its winners leave it.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence

from tillstream.operators.ranking import top_k_per_group

# Tasks carry the code that they run, so executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Products of this shape stay in the processor's cache.
_USER_CHUNK_SIZE = 256
_ITEM_CHUNK_SIZE = 2048
# As many as MLlib's own ranking keeps on 256-bit processors, so that scores round alike.
_NUM_PARTIAL_SUMS = 8


def top_k_items(
    users: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    block_rows: int = 200_000,
) -> DataFrame:
    """For each ``user``, the ``k`` rows of ``item``, ``score`` and ``rank`` that score highest, ties by least item.

    ``users`` and ``items`` have distinct, non-negative integers as ``id`` and float arrays as ``features``. They are
    read twice. The pairs of ``user`` and ``item`` in ``excluded`` are never returned. Only pairs that can't win are
    skipped, so at worst the arithmetic is that of all pairs.
    """
    user_count = users.count()
    cores = users.sparkSession.sparkContext.defaultParallelism
    item_blocks = 1 + items.count() // block_rows
    user_blocks = max(
        1 + user_count // block_rows,
        min(math.ceil(cores / item_blocks), user_count // _USER_CHUNK_SIZE),
    )

    def block(column: str, blocks: int) -> Column:
        # A number's hash depends on its type.
        return pmod(F.hash(col(column).cast("int")), lit(blocks))

    def every_block(blocks: int) -> Column:
        return explode(sequence(lit(0), lit(blocks - 1)))

    def placed(rows: DataFrame, user_block: Column, item_block: Column) -> DataFrame:
        both = rows.withColumns({"user_block": user_block, "item_block": item_block})
        return both.select(
            *rows.columns,
            (col("user_block") * item_blocks + col("item_block")).alias("tile"),
        )

    own_users = block("user", user_blocks)
    own_items = block("item", item_blocks)
    users = placed(
        users.select(col("id").alias("user"), "features"),
        own_users,
        every_block(item_blocks),
    )
    items = placed(
        items.select(col("id").alias("item"), "features"),
        every_block(user_blocks),
        own_items,
    )
    winners = (
        users.unionByName(items, allowMissingColumns=True)
        .unionByName(
            placed(excluded.select("user", "item"), own_users, own_items),
            allowMissingColumns=True,
        )
        .repartitionById(user_blocks * item_blocks, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _top_k_in_tile(tile, max(k, 1)),
            "user int, item int, score float",
        )
    )
    return top_k_per_group(winners, ["user"], [desc("score"), "item"], k, "rank")


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Search a tile's items from the longest vector down, for each user until no shorter one can win."""
    users, user_factors = _extract_factors(tile, "user")
    items, item_factors = _extract_factors(tile, "item")
    excluded = tile.select(["user", "item"]).drop_null()
    excluded_users, excluded_items = (column.to_numpy() for column in excluded.columns)
    user_lengths = _l2_norms(user_factors)
    item_lengths = _l2_norms(item_factors)
    rounding = 2 * user_factors.shape[1] * float(np.finfo(np.float32).eps)
    top_scores = np.full((len(users), k), -np.inf, np.float32)
    top_items = np.full((len(users), k), -1, np.int32)
    for chunk in _split_into_chunks(
        np.argsort(-item_lengths, kind="stable"), _ITEM_CHUNK_SIZE
    ):
        chunk = np.sort(chunk)
        ids = items[chunk]
        factors = np.ascontiguousarray(item_factors[chunk].T)
        # A product is at most that of the two lengths, but for its rounding.
        reach = user_lengths * item_lengths[chunk].max()
        margins = reach * rounding
        searching = np.flatnonzero(reach + margins >= top_scores[:, -1])
        applies = np.isin(excluded_items, ids)
        applies[applies] = np.isin(excluded_users[applies], users[searching])
        barred_rows = users.searchsorted(excluded_users[applies])
        barred_columns = ids.searchsorted(excluded_items[applies])
        for rows in _split_into_chunks(searching, _USER_CHUNK_SIZE):
            scores = user_factors[rows] @ factors
            here = (barred_rows >= rows[0]) & (barred_rows <= rows[-1])
            scores[rows.searchsorted(barred_rows[here]), barred_columns[here]] = -np.inf
            hopeful = scores.max(axis=1) + margins[rows] >= top_scores[rows, -1]
            rows, scores = rows[hopeful], scores[hopeful]
            close = _select_candidates(scores, top_scores[rows, -1], margins[rows], k)
            scores[close] = _compute_dot_products(
                user_factors, rows[close[0]], item_factors, chunk[close[1]]
            )
            _admit(scores, rows, ids, top_scores, top_items)
    found = top_items >= 0
    return pa.table(
        {
            "user": users.repeat(found.sum(axis=1)),
            "item": top_items[found],
            "score": top_scores[found],
        }
    )


def _select_candidates(
    scores: np.ndarray, to_beat: np.ndarray, margins: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """The rows and columns of the finite scores that may enter a top list, however they were rounded."""
    if np.isinf(to_beat).any() and scores.shape[1] > k:
        to_beat = np.maximum(to_beat, np.partition(scores, -k, axis=1)[:, -k])
    floors = np.maximum(to_beat - margins, np.finfo(np.float32).min).astype(np.float32)
    return np.unravel_index(np.flatnonzero(scores >= floors[:, None]), scores.shape)


def _admit(
    scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    top_scores: np.ndarray,
    top_items: np.ndarray,
) -> None:
    """Let each row's best remaining score replace the last of its top list, for as long as it is better."""
    while len(rows):
        best = np.arange(len(rows)), scores.argmax(axis=1)
        score = scores[best]
        item = ids[best[1]]
        last = top_scores[rows, -1]
        better = (score > last) | ((score == last) & (item < top_items[rows, -1]))
        scores[best] = -np.inf
        rows, scores = rows[better], scores[better]
        top_scores[rows, -1], top_items[rows, -1] = score[better], item[better]
        ordered = rows[:, None], np.lexsort((top_items[rows], -top_scores[rows]))
        top_scores[rows], top_items[rows] = top_scores[ordered], top_items[ordered]


def _compute_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The products of pairs of rows, summed in a fixed order. How a matrix product rounds depends on its shape."""
    sums = np.zeros((len(left_rows), _NUM_PARTIAL_SUMS), np.float32)
    for start in range(0, left.shape[1], _NUM_PARTIAL_SUMS):
        part = slice(start, start + _NUM_PARTIAL_SUMS)
        terms = np.multiply(
            left[left_rows, part], right[right_rows, part], dtype=np.float64
        )
        sums[:, : terms.shape[1]] += terms
    return sum(sums.T)


def _extract_factors(tile: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
    """One side's ids in ascending order, and their factors as the rows of a matrix."""
    rows = tile.select([side, "features"]).drop_null().sort_by(side)
    values = rows["features"].combine_chunks().flatten().to_numpy()
    return rows[side].to_numpy().astype(np.int32), values.reshape(
        len(rows), -1 if len(rows) else 0
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
