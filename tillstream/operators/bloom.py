"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a split-block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): each key sets
eight bits in one 256-bit block. The filter is built by aggregating by block and probed by joining on the block.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Two bytes per key, which gives a false positive rate of about 0.13%.
_KEYS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")

SCHEMA = "block_count bigint, block bigint, " + ", ".join(
    f"{word} bigint" for word in _WORDS
)


def build_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter of the values in ``key_col``, sized by their approximate distinct count."""
    distinct_count = df.agg(approx_count_distinct(key_col, rsd=0.03)).first()[0]
    block_count = max(1, math.ceil(distinct_count / _KEYS_PER_BLOCK))
    blocks = df.groupBy(_block_index(key_col, block_count).alias("block")).agg(
        *[
            bit_or(_bit_mask(key_col, index)).alias(word)
            for index, word in enumerate(_WORDS)
        ]
    )
    return blocks.select(lit(block_count).cast("bigint").alias("block_count"), "*")


def probe_filter(
    df: DataFrame, key_col: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean column ``output_col``: true for every key in the filter, with rare false positives."""
    first_block = blocks.select("block_count").first()
    block_count = first_block.block_count if first_block else 1
    masks = {word: _bit_mask(key_col, index) for index, word in enumerate(_WORDS)}
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) == mask for word, mask in masks.items()]
    )
    probed = df.join(blocks, _block_index(key_col, block_count) == col("block"), "left")
    return probed.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _block_index(key_col: str, block_count: int) -> Column:
    return pmod(xxhash64(key_col), lit(block_count))


def _bit_mask(key_col: str, word_index: int) -> Column:
    """Return the key's mask for one 64-bit word of its block, with one bit set in each half."""
    key_hash = xxhash64(key_col, lit(word_index))
    low_bit = key_hash.bitwiseAND(31)
    high_bit = shiftrightunsigned(key_hash, 59) + 32
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, low_bit.cast("int")).bitwiseOR(
        call_function("shiftleft", one, high_bit.cast("int"))
    )
