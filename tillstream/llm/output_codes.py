"""Multiclass classification of sparse vectors with error-correcting output codes (ECOC).

Each class has a codeword, and one binary classifier predicts each bit (Dietterich and Bakiri, "Solving Multiclass
Learning Problems via Error-Correcting Output Codes", 1995). Decoding is loss-weighted (Escalera et al., "On the
Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# The (indices, values) of a vector's nonzero entries.
SparseFeatures = tuple[np.ndarray, np.ndarray]

_MAX_EXHAUSTIVE_CODE_CLASSES = 6
_SHARPNESS_GRID = (0.5, 1, 1.5, 2, 3, 4, 6, 8, 12)


@dataclass(frozen=True)
class OutputCodeModel:
    """Fitted ECOC model. ``codewords`` and ``reliability`` have shape (classes, bits); ``weights`` is (features, bits)."""

    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    sharpness: float

    def margins(self, vectors: Sequence[SparseFeatures]) -> np.ndarray:
        """Return each binary classifier's signed margin for each vector."""
        return _compute_margins(self.weights, vectors)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return class probabilities, which decrease with each codeword's reliability-weighted exponential loss."""
        positive_weights = self.reliability * (self.codewords > 0)
        negative_weights = self.reliability * (self.codewords < 0)
        losses = (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )
        odds = (losses.min(axis=1, keepdims=True) / losses) ** self.sharpness
        return odds / odds.sum(axis=1, keepdims=True)


def fit_output_codes(
    vectors: Sequence[SparseFeatures],
    classes: np.ndarray,
    validating: np.ndarray,
    features: int,
) -> OutputCodeModel:
    """Fit a model on zero-based labels, holding out the ``validating`` examples to tune reliability and sharpness."""
    codewords = make_codewords(classes.max() + 1)
    train_indices = np.flatnonzero(~validating)
    val_indices = np.flatnonzero(validating)
    weights = _fit_linear_svms(
        [vectors[i] for i in train_indices], codewords[classes[train_indices]], features
    )

    margins = _compute_margins(weights, [vectors[i] for i in val_indices])
    val_labels = classes[val_indices]
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, val_labels, margins * codewords[val_labels] > 0)
    model = OutputCodeModel(
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        sharpness=4,
    )

    def log_likelihood(candidate: OutputCodeModel) -> float:
        return np.log(
            candidate.decode(margins)[np.arange(len(val_labels)), val_labels] + 1e-12
        ).sum()

    return max(
        [
            model,
            *[replace(model, sharpness=sharpness) for sharpness in _SHARPNESS_GRID],
        ],
        key=log_likelihood,
    )


def make_codewords(classes: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for few classes, otherwise the best-separated of several random codes."""
    if classes <= _MAX_EXHAUSTIVE_CODE_CLASSES:
        splits = np.arange(1, max(2, 2 ** (classes - 1)))
        return (splits >> np.arange(classes)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    shape = (classes, math.ceil(10 * math.log2(classes)))
    codes = (rng.choice([-1.0, 1.0], shape) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(classes, 1)].max()
    )


def _compute_margins(
    weights: np.ndarray, vectors: Sequence[SparseFeatures]
) -> np.ndarray:
    rows = [values @ weights.take(indices, axis=0) for indices, values in vectors]
    return np.array(rows, np.float64).reshape(-1, weights.shape[1])


def _fit_linear_svms(
    vectors: Sequence[SparseFeatures],
    labels: np.ndarray,
    features: int,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Train one linear SVM per column of ``labels``, updating all of them together until convergence.

    Follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008), with squared hinge
    loss and C = 1.
    """
    weights = np.zeros((features, labels.shape[1]), np.float32)
    duals = np.zeros(labels.shape)
    rng = np.random.default_rng(0)
    total_change = math.inf
    while total_change > tolerance * duals.sum():
        total_change = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            gradient = (
                labels[i] * (values @ weights.take(indices, axis=0)) - 1 + duals[i] / 2
            )
            step = np.maximum(-duals[i], -gradient / (values @ values + 0.5))
            if step.any():
                duals[i] += step
                weights[indices] += np.outer(values, step * labels[i])
                total_change += np.abs(step).sum()
    return weights
