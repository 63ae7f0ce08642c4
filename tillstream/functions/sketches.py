"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2**16 registers: at most 64 KB and a standard error of 0.4%. Small sets use far less space and are nearly exact.
_REGISTER_BITS = 16


def hll_sketch(column: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch, for ``hll_sketch_estimate`` and ``hll_union_agg``."""
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)
