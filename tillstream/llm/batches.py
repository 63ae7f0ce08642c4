"""Split Arrow batches by text size to limit per-task memory usage."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges covering all texts. Each holds at most ``slice_bytes``, excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1).tolist(),
            len(texts),
        ]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones by the byte size of ``column``, preserving row order."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch[column]):
            yield batch.slice(start, end - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
