"""A size-bounded Bloom filter that lets tasks skip hashes with no match in a join."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# At most 2**21 words of 64 bits, which is 16 MB.
_MAX_INDEX_BITS = 21
# Above this many hashes, even the largest filter gives false positives for most non-members.
_MOST_HASHES_TO_SCREEN = 2**26


def might_contain(keys_df: DataFrame) -> Column:
    """Build a predicate on the columns of ``keys_df`` that is true for all its rows, with few false positives.

    Rows that fail it don't need to be shuffled for a join with ``keys_df``. If there are too many keys to filter
    effectively, the predicate is always true. Note that ``keys_df`` is read twice.
    """
    count = keys_df.count()
    key_hash = xxhash64(*keys_df.columns)
    if not 0 < count <= _MOST_HASHES_TO_SCREEN:
        return lit(count > 0)
    bloom_filter = broadcast_bloom_filter(keys_df.select(key_hash), count)

    @arrow_udf("boolean")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(bloom_filter.value, hashes.to_numpy())] = True
        return pa.array(mask)

    return passes_filter(key_hash)


def broadcast_bloom_filter(hashes: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter from a column of about ``count`` 64-bit hashes.

    There are no false negatives. Beyond a few million hashes the false positive rate rises, which only costs time.
    """
    index_bits = min(max(count, 1).bit_length() + 2, _MAX_INDEX_BITS)
    index = shiftrightunsigned("hash", 64 - index_bits).alias("index")
    bits = expr(
        "shiftleft(1L, int(hash >> 8 & 63)) | shiftleft(1L, int(hash >> 16 & 63))"
    )
    bits = bits.bitwiseOR(
        expr(
            "shiftleft(1L, int(hash >> 24 & 63)) | shiftleft(1L, int(hash >> 32 & 63))"
        )
    )
    blocks = (
        hashes.toDF("hash").groupBy(index).agg(bit_or(bits).alias("bits")).toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[blocks["index"].to_numpy()] = blocks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter stored in ``words``."""
    blocks = words.take(hashes.view(np.uint64) >> (65 - len(words).bit_length()))
    indices = np.flatnonzero(blocks >> (hashes >> 8 & 63) & 1)
    for shift in (16, 24, 32):
        indices = indices[blocks[indices] >> (hashes[indices] >> shift & 63) & 1 != 0]
    return indices
