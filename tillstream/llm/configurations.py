"""Solver for the bin packing configuration LP with a small number of distinct item sizes.

Uses column generation (Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem", 1961).
Runtime depends on the number of distinct sizes and the bin capacity, not on the number of items.
"""

import numpy as np

_EPSILON = 1e-9
_CANDIDATES_PER_ROUND = 64


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 2e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations, as rows of item counts per size, and the fractional bin count for each.

    The solution packs exactly ``demand`` items of each of the distinct ``sizes``. Its total bin count is
    guaranteed to be within the relative ``tolerance`` of the optimum.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands so that the simplex method doesn't stall on degenerate pivots.
    normalized_demand = (
        demand / demand.sum() * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    bin_counts = basis_inv @ normalized_demand
    lower_bound = normalized_demand @ sizes / capacity
    while bin_counts.sum() > lower_bound * (1 + tolerance):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / (candidates @ dual_prices).max()
        )
        while (gains := candidates @ dual_prices - 1).max() > _EPSILON:
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            ratios = np.where(
                direction > 1e-7, bin_counts / np.maximum(direction, 1e-7), np.inf
            )
            leaving = ratios.argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            basis_inv[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )
            dual_prices -= gains.max() * pivot_row
    return basis, bin_counts * demand.sum()


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the configuration with the highest total dual price, plus the best ones forced to include other sizes."""
    best_value = np.zeros(2 * capacity + 1)
    last_item = np.full(capacity + 1, -1)
    best_value[capacity + 1 :] = -np.inf
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        # A size that doesn't fit gives a negative index, which wraps around to the -inf padding at the end.
        candidate_values = best_value[capacities[:, None] - sizes] + dual_prices
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    selected = np.argsort(-(dual_prices + best_value[capacity - sizes]), kind="stable")[
        :_CANDIDATES_PER_ROUND
    ]
    configurations = np.zeros((len(selected), len(sizes)))
    capacities = np.full(len(selected), capacity)
    while (active := np.flatnonzero(selected >= 0)).size:
        configurations[active, selected[active]] += 1
        capacities[active] -= sizes[selected[active]]
        selected = last_item[capacities]
    return configurations
