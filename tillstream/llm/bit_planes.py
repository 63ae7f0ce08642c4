"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, 64 at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillstream.llm.batches import concat_ranges

_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_BLOCKS_PER_BATCH = 2**15
_PLANES_BETWEEN_CHECKS = 8
# Adjacent bits are often constant within a bucket, so spread each group of planes across the whole fingerprint.
_PLANE_ORDER = [bit * 25 % 64 for bit in range(64)]


def find_component_roots(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Edges link fingerprints in the same bucket within Hamming distance ``radius``. Fingerprints must be grouped by
    bucket, with ``bucket_starts`` giving each one's bucket offset. Matches are merged incrementally, so the pairs
    of a dense bucket are never all in memory.
    """
    roots = np.arange(len(fingerprints))
    for src, dst in find_close_pairs(fingerprints, bucket_starts, radius):
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def find_close_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (later, earlier) indices of same-bucket pairs within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(bucket_starts < np.arange(len(fingerprints)))
    first_blocks = bucket_starts[queries] // _LANES
    block_counts = (queries - 1) // _LANES - first_blocks + 1
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)) + 1
    )
    for start, end in pairwise([0, *split_points, len(queries)]):
        query = np.repeat(queries[start:end], block_counts[start:end])
        block = concat_ranges(first_blocks[start:end], block_counts[start:end])
        candidate_lanes = _mask_lanes_below(
            query - block * _LANES
        ) & ~_mask_lanes_below(bucket_starts[query] - block * _LANES)
        match_indices, lanes = _match_within_radius(
            fingerprints[query], planes, block, candidate_lanes, radius
        )
        row, lane = np.nonzero(unpack_bits(lanes))
        yield query[match_indices[row]], block[match_indices[row]] * _LANES + lane


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: ``planes[b, k]`` holds bit b of the 64 fingerprints in block k, one per lane."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _mask_lanes_below(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= _LANES,
        _ALL_LANES_MASK,
        ~(_ALL_LANES_MASK << np.clip(counts, 0, _LANES - 1).astype(np.uint64)),
    )


def _match_within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's ``active_lanes`` and return the indices and lane masks of the matches.

    Each lane's distance is a binary counter with one bit in each word of ``counter_bits``. The counter is biased to
    overflow exactly when the distance exceeds the radius. A comparison is pruned once all its lanes have overflowed.
    """
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES_MASK if bias >> i & 1 else 0, np.uint64)
        for i in range(width)
    ]
    active_indices = np.arange(len(queries))
    for offset in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ ((queries >> bit & 1) * _ALL_LANES_MASK)
            for bit in _PLANE_ORDER[offset : offset + 2]
        )
        # A carry-save adder adds two planes to the lowest counter bit and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry, counter_bits[0] = (diff_a & diff_b) | (
            partial_sum & counter_bits[0]
        ), partial_sum ^ counter_bits[0]
        for i in range(1, width):
            carry, counter_bits[i] = counter_bits[i] & carry, counter_bits[i] ^ carry
        active_lanes = active_lanes & ~carry
        if (offset + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(active_lanes)
            queries, blocks, active_lanes, active_indices = (
                queries[keep],
                blocks[keep],
                active_lanes[keep],
                active_indices[keep],
            )
            counter_bits = [counter_bit[keep] for counter_bit in counter_bits]
    return active_indices, active_lanes
