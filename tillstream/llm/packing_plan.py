"""Build a bin packing plan from a length histogram using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + epsilon in Linear Time" (1981).
Sequences with the same piece lengths are planned together as one run. Each distinct length splits at most two
runs, so the plan size is bounded by the capacity regardless of the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tillstream.llm.configurations import solve_configuration_lp


class Run(NamedTuple):
    """A group of sequences with the same (length, copies) ``contents`` and ``free`` unused tokens each."""

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, num_sequences: int, length: int, copies: int) -> "Run":
        """Return a run of ``num_sequences`` of these sequences, each extended by ``copies`` pieces of ``length``."""
        return Run(
            self.free - length * copies,
            num_sequences,
            (*self.contents, (length, copies)),
        )


def plan_runs(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 384,
    small_share: float = 1 / 4,
) -> list[Run]:
    """Return runs that pack exactly the pieces in ``histogram``, a mapping of length to piece count.

    1. Sort the pieces longer than ``small_share`` of the capacity into ``groups`` equal-count groups, and round
       each length up to its group's maximum.
    2. Solve the configuration LP for this reduced set of sizes and round the solution down.
    3. Fill the rounded slots with actual pieces. Each slot gets the longest remaining piece that fits, so any
       slack from rounding up carries over to the next slot.
    4. Pack the small pieces, and the few large ones left over from rounding down, using best-fit decreasing.

    LP solve time grows steeply with the number of large pieces that fit in a sequence: a ``small_share`` of 1/4
    takes seconds, while 1/8 takes at least ten times as long.
    """
    remaining, runs = +Counter(histogram), []
    if large_lengths := sorted(
        length for length in remaining if length > small_share * capacity
    ):
        for slot_sizes, num_sequences in _build_rounded_plan(
            _round_up_lengths(large_lengths, remaining, groups), capacity
        ):
            subruns = [Run(capacity, num_sequences)]
            for next_slot in range(1, len(slot_sizes) + 1):
                subruns = [
                    filled
                    for run in subruns
                    for filled in _substitute_large_pieces(
                        run, sum(slot_sizes[next_slot:]), large_lengths, remaining
                    )
                ]
            runs += [run for run in subruns if run.contents]
    runs.sort()
    for length in sorted(remaining, reverse=True):
        _place_best_fit(runs, length, remaining[length], capacity)
    return runs


def _round_up_lengths(
    lengths: list[int], counts: Mapping[int, int], groups: int
) -> Counter:
    """Return the piece count for each rounded size, merging groups that round to the same size."""
    pieces_per_group = -(-sum(counts[length] for length in lengths) // groups)
    demand = Counter()
    rounded_size = 0
    group_remaining = 0
    for length in reversed(lengths):
        count = counts[length]
        while count:
            if not group_remaining:
                rounded_size = length
                group_remaining = pieces_per_group
            num_assigned = min(count, group_remaining)
            demand[rounded_size] += num_assigned
            count = count - num_assigned
            group_remaining = group_remaining - num_assigned
    return demand


def _build_rounded_plan(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return each LP configuration's slot sizes and floored sequence count, largest sizes first."""
    sizes = np.array(list(demand))
    configurations, sequence_counts = solve_configuration_lp(
        sizes, np.array(list(demand.values())), capacity
    )
    plan = [
        (np.repeat(sizes, row).tolist(), int(n))
        for row, n in zip(configurations, sequence_counts, strict=True)
    ]
    return sorted([(slot_sizes, n) for slot_sizes, n in plan if n], reverse=True)


def _substitute_large_pieces(
    run: Run, reserved: int, large_lengths: list[int], remaining: Counter
) -> Iterator[Run]:
    """Extend each sequence in ``run`` with the longest remaining piece that leaves ``reserved`` tokens free.

    ``large_lengths`` must be sorted. Using a piece longer than the slot's rounded size frees a larger slot
    elsewhere, so no piece loses its slot.
    """
    num_unfilled = run.sequences
    while num_unfilled and (
        num_candidates := bisect_right(large_lengths, run.free - reserved)
    ):
        length = large_lengths[num_candidates - 1]
        num_assigned = min(remaining[length], num_unfilled)
        remaining[length] -= num_assigned
        num_unfilled -= num_assigned
        if not remaining[length]:
            del large_lengths[num_candidates - 1]
        yield run.adding(num_assigned, length, 1)
    if num_unfilled:
        yield run._replace(sequences=num_unfilled)


def _place_best_fit(runs: list[Run], length: int, count: int, capacity: int) -> None:
    """Place ``count`` pieces in bulk, equivalent to sequential best fit, keeping ``runs`` sorted by free capacity."""
    while count:
        best_fit_index = bisect_left(runs, (length,))
        run = (
            runs.pop(best_fit_index)
            if best_fit_index < len(runs)
            else Run(capacity, -(-count // (capacity // length)))
        )
        # A sequence remains the best fit after receiving a piece, so add as many pieces as it can hold.
        copies = min(run.free // length, count)
        num_filled = min(run.sequences, count // copies)
        insort(runs, run.adding(num_filled, length, copies))
        if num_filled < run.sequences:
            insort(runs, run._replace(sequences=run.sequences - num_filled))
        count -= num_filled * copies
