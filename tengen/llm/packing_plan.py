"""Bin packing on a length histogram, using the linear grouping of Fernandez de la Vega and Lueker (1981).

Sequences containing the same piece lengths are planned together as one layout. Planning cost and plan size are
therefore bounded by the sequence capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is provably within this relative gap of the optimal fractional packing.
_OPTIMALITY_GAP = 1e-4
# Iteration limit per distinct size. Stopping early is safe because every iteration leaves a feasible packing.
_STEPS_PER_SIZE = 20


class Layout(NamedTuple):
    """``n_sequences`` sequences with identical ``(length, copies)`` contents and ``free`` unused tokens each."""

    free: int
    n_sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def extended(self, n_sequences: int, length: int, copies: int) -> "Layout":
        """Return a layout for ``n_sequences`` of these sequences, with ``copies`` pieces of ``length`` added to each."""
        return Layout(
            self.free - length * copies, n_sequences, (*self.contents, (length, copies))
        )


def linear_groups(counts: Mapping[int, int], n_groups: int) -> dict[int, Counter[int]]:
    """Split the sorted pieces into equal-count groups and map each group's maximum length to its length counts."""
    group_size = -(-sum(counts.values()) // n_groups)
    groups: dict[int, Counter[int]] = defaultdict(Counter)
    rounded_length = free_slots = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                rounded_length, free_slots = length, group_size
            n_assigned = min(remaining, free_slots)
            groups[rounded_length][length] += n_assigned
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return dict(groups)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count per size that maximises total price (unbounded knapsack). ``sizes`` must be ascending."""
    non_dominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:-1])) + 1e-12
    )
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, size in zip(
        non_dominated.tolist(), sizes[non_dominated].tolist(), strict=True
    ):
        for start in range(size, capacity + 1, size):
            stop = min(start + size, capacity + 1)
            candidate_value = best_value[start - size : stop - size] + prices[item]
            last_item[start:stop][candidate_value > best_value[start:stop]] = item
            np.maximum(
                best_value[start:stop], candidate_value, out=best_value[start:stop]
            )
    copies = np.zeros(len(sizes), np.int64)
    while (item := last_item[capacity]) >= 0:
        copies[item] += 1
        capacity -= sizes[item]
    return copies


def optimal_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Solve the bin-packing LP relaxation for ``demand``, returning ``(sizes in a sequence, fractional count)`` pairs.

    Uses the simplex method with the column generation of Gilmore and Gomory (1961).
    """
    sizes = np.array(sorted(demand), np.int64)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ np.array([demand[size] for size in sizes], float)
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            solution, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis[leaving], basis_inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return [
        (np.repeat(sizes, copies).tolist(), float(count))
        for copies, count in zip(basis, solution, strict=True)
    ]


def _fill_from_group(layouts: list[Layout], group: Counter[int]) -> Iterator[Layout]:
    """Move one piece from ``group`` into each sequence until the group is empty. Mutates ``group``."""
    for layout in layouts:
        remaining = layout.n_sequences
        while remaining and group:
            length = next(iter(group))
            n_assigned = min(remaining, group[length])
            yield layout.extended(n_assigned, length, 1)
            remaining -= n_assigned
            group[length] -= n_assigned
            if not group[length]:
                del group[length]
        if remaining:
            yield layout._replace(n_sequences=remaining)


def best_fit(
    layouts: list[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack by best-fit decreasing: put each piece, longest first, in the fullest sequence it fits, or in a new one."""
    by_free_space = attrgetter("free")
    layouts = sorted(layouts)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(layouts, length, key=by_free_space)
            target = (
                layouts.pop(best_index)
                if best_index < len(layouts)
                else Layout(capacity, remaining)
            )
            # After receiving a piece, a sequence remains the best fit until no more pieces of this length fit.
            copies = min(target.free // length, remaining)
            n_filled = min(target.n_sequences, remaining // copies)
            insort(
                layouts, target.extended(n_filled, length, copies), key=by_free_space
            )
            if target.contents and n_filled < target.n_sequences:
                insort(
                    layouts,
                    target._replace(n_sequences=target.n_sequences - n_filled),
                    key=by_free_space,
                )
            remaining -= n_filled * copies
    return layouts


def plan_layouts(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Layout]:
    """Plan layouts that hold exactly the pieces in ``counts``. Pieces over ``small_share * capacity`` count as large.

    Large pieces left over after rounding down the configuration counts are packed by best fit with the small ones.
    """
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_share * capacity < length < capacity
    }
    groups = linear_groups(large_counts, n_groups)
    layouts = []
    for sizes, fractional_count in optimal_configurations(
        {size: group.total() for size, group in groups.items()}, capacity
    ):
        filled_layouts = [Layout(capacity, int(fractional_count + 1e-6))]
        for size in reversed(sizes):
            filled_layouts = list(_fill_from_group(filled_layouts, groups[size]))
        layouts += [layout for layout in filled_layouts if layout.contents]
    remaining_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    for unassigned_counts in groups.values():
        remaining_counts.update(unassigned_counts)
    return best_fit(layouts, remaining_counts, capacity)
