"""Plan a bin packing from a histogram of piece lengths, using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in
linear time" (1981). It only uses counts, so its running time and plan size depend on the
capacity rather than on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-6
_MAX_PIVOTS_PER_SIZE = 50


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences, given as ordered ``(length, repeats)`` pairs."""

    pieces: tuple[tuple[int, int], ...]
    free: int
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        return Pattern(
            (*self.pieces, (length, repeats)), self.free - length * repeats, count
        )


class Slot(NamedTuple):
    """An assignment of the pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive sequences
    from ``first_sequence``, with ``repeats`` pieces per sequence starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def plan_packing(
    counts: dict[int, int], capacity: int, groups: int, small_share: float
) -> list[Pattern]:
    """Return patterns that hold exactly ``counts[length]`` pieces of each length."""
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_share * capacity < length < capacity
    }
    other_counts = {
        length: count for length, count in counts.items() if length not in large_counts
    }
    patterns, unassigned = _substitute_actual_lengths(
        solve_configuration_lp(round_up_lengths(large_counts, groups), capacity),
        large_counts,
        capacity,
    )
    return _best_fit(patterns, other_counts | unassigned, capacity)


def assign_slots(patterns: list[Pattern]) -> Iterator[Slot]:
    """Assign each pattern a range of piece ranks for each of its lengths."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.pieces:
            yield Slot(
                length,
                next_rank[length],
                next_rank[length] + repeats * pattern.count,
                repeats,
                sequence_id,
                offset,
            )
            next_rank[length] += repeats * pattern.count
            offset += length * repeats
        sequence_id += pattern.count


def round_up_lengths(counts: dict[int, int], groups: int) -> dict[int, int]:
    """Split the pieces, longest first, into equal-sized groups and round lengths up to each group's maximum."""
    lengths = sorted(counts, reverse=True)
    cumulative_counts = np.cumsum([counts[length] for length in lengths])
    total = sum(counts.values())
    group_size = max(1, -(-total // groups))
    rounded_counts: Counter[int] = Counter()
    for start in range(0, total, group_size):
        rounded_counts[
            lengths[np.searchsorted(cumulative_counts, start, "right")]
        ] += min(group_size, total - start)
    return dict(rounded_counts)


def solve_configuration_lp(
    demand: dict[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP for a few sizes, returning each configuration and its usage count, rounded down.

    Uses the simplex method with column generation; a knapsack subproblem finds each entering configuration.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    usage = demand_counts / (capacity // sizes)
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        configuration = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ configuration <= 1 + _TOLERANCE:
            break
        # Update the inverse instead of recomputing it: multithreaded linear algebra is very slow when the cores are busy.
        direction = (inverse * configuration).sum(axis=1)
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[np.argmin(usage[eligible] / direction[eligible])]
        pivot_row = inverse[leaving] / direction[leaving]
        step_size = usage[leaving] / direction[leaving]
        inverse, usage = inverse - direction[:, None] * pivot_row, np.maximum(
            usage - direction * step_size, 0
        )
        basis[:, leaving], inverse[leaving], usage[leaving] = (
            configuration,
            pivot_row,
            step_size,
        )
    usage = np.floor(usage + _TOLERANCE).astype(np.int64).tolist()
    configurations = (
        sorted(np.repeat(sizes, column).tolist(), reverse=True) for column in basis.T
    )
    return sorted(
        (
            (configuration, count)
            for configuration, count in zip(configurations, usage)
            if count > 0
        ),
        reverse=True,
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count of each size that maximises total price within the capacity (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configuration = np.zeros(len(sizes), np.int64)
    while last_item[capacity] >= 0:
        configuration[last_item[capacity]] += 1
        capacity -= sizes[last_item[capacity]]
    return configuration


def _substitute_actual_lengths(
    configurations: list[tuple[list[int], int]], counts: dict[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Replace rounded sizes with actual pieces, returning the patterns and the counts of unassigned pieces.

    Each position takes the longest piece that fits its size plus any space left by earlier positions,
    so rounding wastes very little capacity.
    """
    remaining = dict(counts)
    lengths = sorted(counts)
    patterns = []
    for sizes, count in configurations:
        while count:
            selected: Counter[int] = Counter()
            free_space = capacity - sum(sizes)
            for size in (*sizes, 0):
                free_space += size
                candidates = (
                    lengths[i]
                    for i in reversed(range(bisect_right(lengths, free_space)))
                )
                if length := next(
                    (
                        length
                        for length in candidates
                        if remaining[length] > selected[length]
                    ),
                    0,
                ):
                    selected[length] += 1
                    free_space -= length
            if not selected:
                break
            num_sequences = min(
                count,
                *(remaining[length] // repeats for length, repeats in selected.items()),
            )
            patterns.append(Pattern(tuple(selected.items()), free_space, num_sequences))
            count -= num_sequences
            for length, repeats in selected.items():
                remaining[length] -= repeats * num_sequences
                if not remaining[length]:
                    del remaining[length], lengths[bisect_left(lengths, length)]
    return patterns, remaining


def _best_fit(
    patterns: list[Pattern], counts: dict[int, int], capacity: int
) -> list[Pattern]:
    """Apply best-fit decreasing: add each piece, longest first, to the fullest sequence that can hold it."""
    by_free_space = attrgetter("free")
    empty_pattern = Pattern((), capacity, sum(counts.values()))
    patterns = sorted([*patterns, empty_pattern], key=by_free_space)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            pattern = patterns.pop(bisect_left(patterns, length, key=by_free_space))
            repeats = min(pattern.free // length, count)
            num_sequences = min(pattern.count, count // repeats)
            count -= repeats * num_sequences
            insort(
                patterns,
                pattern.extended(length, repeats, num_sequences),
                key=by_free_space,
            )
            if num_sequences < pattern.count:
                insort(
                    patterns,
                    pattern._replace(count=pattern.count - num_sequences),
                    key=by_free_space,
                )
    return [pattern for pattern in patterns if pattern.pieces]
