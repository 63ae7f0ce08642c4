"""Local alignment of word sequences (Smith and Waterman, "Identification of Common Molecular Subsequences", 1981)."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def compute_local_alignment_scores(
    queries: list[np.ndarray], targets: list[np.ndarray], cells: int = 2**16
) -> np.ndarray:
    """Return the best local alignment score for each query and target pair.

    Pairs of similar length are batched so that each dynamic programming row has about ``cells`` entries in total.
    Only one row of each score matrix is kept, so memory is linear in the sequence length.
    """
    scores = np.zeros(len(queries), np.int32)
    pending = sorted(range(len(queries)), key=lambda i: len(targets[i]))
    while pending:
        batch_size = max(1, cells // max(1, len(targets[pending[-1]])))
        batch, pending = pending[-batch_size:], pending[:-batch_size]
        scores[batch] = _align_batch(
            _pad_sequences([queries[i] for i in batch], 0),
            _pad_sequences([targets[i] for i in batch], -1),
        )
    return scores


def _pad_sequences(sequences: list[np.ndarray], pad_value: int) -> np.ndarray:
    padded = np.full((len(sequences), max(map(len, sequences))), pad_value, np.int64)
    for row, sequence in zip(padded, sequences, strict=True):
        row[: len(sequence)] = sequence
    return padded


def _align_batch(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    row = np.zeros((len(targets), targets.shape[1] + 1), np.int32)
    best_scores = row.copy()
    gap_penalties = GAP * np.arange(row.shape[1], dtype=np.int32)
    for words in queries.T:
        diagonal = row[:, :-1] + np.where(
            targets == words[:, None], np.int32(MATCH), np.int32(MISMATCH)
        )
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a single cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=1)
