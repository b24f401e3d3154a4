"""Build a bin-packing plan from a length histogram using linear grouping.

Follows Fernandez de la Vega and Lueker (Combinatorica 1981). Large lengths are split into groups
of equal cardinality and rounded up to the group maximum. A linear program over these few sizes
determines how often to use each sequence configuration. The rounded sizes are then replaced with
actual lengths, and best fit packs the small lengths and any left over from rounding counts down.

Sequences with the same layout are stored as a count rather than listed individually. Plan size and
planning time therefore depend only on the capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Layout = tuple[int, ...]

SIZE_GROUPS = 256
SMALL_LENGTH_RATIO = 1 / 4

_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 20


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    size_groups: int = SIZE_GROUPS,
    small_share: float = SMALL_LENGTH_RATIO,
) -> Counter[Layout]:
    """Return the number of sequences per layout needed to pack every piece in ``histogram``.

    Lengths above ``small_share * capacity`` count as large. Lengths that fill a whole sequence
    bypass the linear program.
    """
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_share * capacity < size < capacity
    }
    groups = build_linear_groups(large_counts, size_groups)
    sizes = np.array([max(group) for group in groups], np.int64)
    demands = np.array([group.total() for group in groups], np.float64)

    layouts, remaining = Counter(), Counter(histogram)
    for configuration, n_sequences in _solve_cutting_stock(sizes, demands, capacity):
        slot_groups = [
            groups[i] for i in np.repeat(np.arange(len(groups)), configuration)
        ]
        for layout, count in _assign_actual_lengths(slot_groups, n_sequences):
            layouts[layout] += count
            for length in layout:
                remaining[length] -= count
    return pack_best_fit(layouts, +remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], size_groups: int
) -> list[Counter[int]]:
    """Split lengths into equal-count groups, longest first, merging those with the same maximum."""
    total = sum(histogram.values())
    cardinality = -(-total // size_groups)
    groups = defaultdict(Counter)
    n_assigned = 0
    group_max = 0
    for length in sorted(histogram, reverse=True):
        fill_count = min(histogram[length], -n_assigned % cardinality)
        if fill_count:
            groups[group_max][length] = fill_count
        if histogram[length] > fill_count:
            group_max = length
            groups[group_max][length] = histogram[length] - fill_count
        n_assigned += histogram[length]
    return list(groups.values())


def pack_best_fit(
    layouts: Mapping[Layout, int], histogram: Mapping[int, int], capacity: int
) -> Counter[Layout]:
    """Add lengths to ``layouts`` using best-fit decreasing, opening new sequences as needed."""
    by_free_space = defaultdict(Counter)
    for layout, count in layouts.items():
        by_free_space[capacity - sum(layout)][layout] += count
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (free for free in range(length, capacity) if by_free_space.get(free)),
                capacity,
            )
            layout, count = (
                by_free_space[free_space].popitem()
                if free_space < capacity
                else ((), remaining)
            )
            # The sequence remains the best fit while another piece of this length still fits.
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            by_free_space[free_space - copies * length][
                layout + (length,) * copies
            ] += n_filled
            if layout and count > n_filled:
                by_free_space[free_space][layout] = count - n_filled
            remaining -= n_filled * copies
    return Counter(
        {
            layout: n
            for layout_counts in by_free_space.values()
            for layout, n in layout_counts.items()
        }
    )


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the cutting-stock LP and return (copies of each size, sequence count) pairs.

    Uses the Gilmore-Gomory simplex method with column generation. Every iteration is feasible, and
    it stops once provably within ``_OPTIMALITY_GAP`` of the optimum. Counts are rounded down.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands cause degenerate pivots, so perturb them slightly to prevent cycling.
    solution = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        nonzero = np.flatnonzero(entering)
        direction = basis_inverse[:, nonzero] @ entering[nonzero]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step_size = solution[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution -= direction * step_size
        basis_inverse[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            step_size,
            entering,
        )
    return zip(basis, np.floor(solution + 1e-2).astype(np.int64).tolist())


def _solve_unbounded_knapsack(
    sizes: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the number of copies of each size that maximizes total value within ``capacity``.

    Capacities that differ by less than the smallest size are independent, so they are batched.
    """
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_added = np.zeros(capacity + 1, np.int64)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        candidates = best_values[capacities[:, None] - sizes] + values
        last_added[capacities], best_values[capacities] = candidates.argmax(
            axis=1
        ), candidates.max(axis=1, initial=0)
    copies = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_values[free_space] > 0:
        copies[last_added[free_space]] += 1
        free_space -= sizes[last_added[free_space]]
    return copies


def _assign_actual_lengths(
    slot_groups: list[Counter[int]], n_sequences: int
) -> Iterator[tuple[Layout, int]]:
    """Fill ``n_sequences`` sequences, giving each slot its group's longest remaining length."""
    while n_sequences > 0 and any(slot_groups):
        selected = []
        for group in filter(None, slot_groups):
            length = max(group)
            group -= Counter([length])
            selected.append((group, length))
        usage_counts = Counter((id(group), length) for group, length in selected)
        n_repeats = min(
            n_sequences - 1,
            *(group[size] // usage_counts[id(group), size] for group, size in selected),
        )
        for group, length in selected:
            group -= Counter({length: n_repeats})
        yield tuple(length for _, length in selected), 1 + n_repeats
        n_sequences -= 1 + n_repeats
