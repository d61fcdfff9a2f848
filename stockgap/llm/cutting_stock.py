"""Sequence packing from a length histogram using column generation (Gilmore and Gomory, 1961).

Runtime depends only on the sequence length, not on the number of items. Histograms and patterns
are both arrays whose entry ``n`` is the number of items of length ``n``.
"""

import numpy as np

Plan = list[tuple[np.ndarray, int]]

_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 12


def plan_patterns(
    histogram: np.ndarray, gap: float = 0.001, max_pricings: int = 100
) -> Plan:
    """Return patterns and integer repeat counts that pack every item in the histogram exactly once.

    Sequence capacity is ``len(histogram) - 1`` tokens. The LP relaxation is solved to a relative
    optimality gap of ``gap``, or for at most ``max_pricings`` pricing rounds. The counts are then
    rounded, and the few remaining items are packed with first-fit decreasing.
    """
    patterns, counts = solve_relaxation(histogram, gap, max_pricings)
    remaining = histogram.astype(np.int64)
    plan = []
    for column in np.argsort(-counts, kind="stable"):
        _add_pattern_to_plan(plan, remaining, patterns[column], round(counts[column]))
    while remaining.any():
        _add_pattern_to_plan(
            plan, remaining, _first_fit(remaining), int(remaining.max())
        )
    return plan


def solve_relaxation(
    histogram: np.ndarray, gap: float, max_pricings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning patterns and their fractional counts.

    The objective is to minimize the sum of the counts. Each length has a dual price, and a pattern
    whose value exceeds 1 at those prices improves the solution. The highest pattern value gives a
    lower bound on the optimum (Farley, 1990).
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    patterns, counts = _initial_basis(histogram)
    # Avoid np.linalg.inv: its threads can deadlock in a process that has forked to start the JVM.
    basis_inverse = np.eye(len(lengths))
    for row, pattern in enumerate(patterns):
        _update_basis_inverse(
            basis_inverse, _pivot_direction(basis_inverse, pattern[lengths]), row
        )
    lower_bound = histogram[lengths] @ lengths / capacity
    duals = np.zeros(capacity + 1)
    for _ in range(max_pricings):
        if counts.sum() <= (1 + gap + _EPSILON) * np.ceil(lower_bound - 1e-6):
            break
        duals[lengths] = basis_inverse.sum(axis=0)
        candidates = _best_patterns(np.maximum(duals, 0), lengths)
        candidate_idx, length_idx = np.nonzero(candidates)
        item_counts = candidates[candidate_idx, length_idx]
        best_value = np.bincount(
            candidate_idx, item_counts * np.maximum(duals[length_idx], 0)
        ).max()
        lower_bound = max(lower_bound, counts.sum() / best_value)
        for _ in range(_PIVOTS_PER_PRICING):
            gains = np.bincount(candidate_idx, item_counts * duals[length_idx]) - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            leaving = _pivot(basis_inverse, counts, candidates[entering, lengths])
            patterns[leaving] = candidates[entering]
            duals[lengths] -= gains[entering] * basis_inverse[leaving]
    return patterns, counts


def _initial_basis(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis of first-fit patterns and their fractional counts.

    Each pattern is repeated until one of its lengths is exhausted and is stored in that length's
    row. No later pattern contains that length, so the basis is triangular.
    """
    remaining = histogram.astype(float)
    item_limits = np.where(histogram > 0, len(histogram), 0)
    patterns = np.zeros((np.count_nonzero(histogram), len(histogram)), np.int64)
    counts = np.zeros(len(patterns))
    while item_limits.any():
        pattern = _first_fit(item_limits)
        lengths = np.flatnonzero(pattern)
        ratios = remaining[lengths] / pattern[lengths]
        exhausted_length = lengths[ratios.argmin()]
        row = np.count_nonzero(histogram[:exhausted_length])
        patterns[row], counts[row] = pattern, max(ratios.min(), 0)
        remaining -= counts[row] * pattern
        item_limits[exhausted_length] = 0
    return patterns, counts


def _best_patterns(duals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern containing each length by solving one unbounded knapsack."""
    capacity = len(duals) - 1
    best_value = np.zeros(capacity + 1)
    best_length = np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        candidate_values = duals[1 : size + 1] + best_value[size - 1 :: -1]
        best_length[size] = candidate_values.argmax() + 1
        best_value[size] = candidate_values[best_length[size] - 1]
    rows = np.arange(len(lengths))
    patterns = np.zeros((len(lengths), capacity + 1), np.int64)
    patterns[rows, lengths] = 1
    free_space = capacity - lengths
    while free_space.any():
        # A length with a zero dual price represents padding.
        patterns[rows, best_length[free_space]] += duals[best_length[free_space]] > 0
        free_space = free_space - best_length[free_space]
    return patterns


def _pivot(basis_inverse: np.ndarray, counts: np.ndarray, column: np.ndarray) -> int:
    """Pivot a column into the basis in place and return the row index of the leaving variable."""
    direction = _pivot_direction(basis_inverse, column)
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[(counts[eligible_rows] / direction[eligible_rows]).argmin()]
    step = counts[leaving] / direction[leaving]
    np.maximum(counts - step * direction, 0, out=counts)
    counts[leaving] = step
    _update_basis_inverse(basis_inverse, direction, leaving)
    return leaving


def _pivot_direction(basis_inverse: np.ndarray, column: np.ndarray) -> np.ndarray:
    nonzero = np.flatnonzero(column)
    return (basis_inverse[:, nonzero] * column[nonzero]).sum(axis=1)


def _update_basis_inverse(
    basis_inverse: np.ndarray, direction: np.ndarray, leaving: int
) -> None:
    pivot_row = basis_inverse[leaving] / direction[leaving]
    nonzero = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
    basis_inverse[leaving] = pivot_row


def _first_fit(available: np.ndarray) -> np.ndarray:
    """Pack one sequence from the available items using first-fit decreasing."""
    pattern = np.zeros(len(available), np.int64)
    free_space = max_length = len(available) - 1
    while (
        feasible_lengths := np.flatnonzero(available[: min(free_space, max_length) + 1])
    ).size:
        length = feasible_lengths[-1]
        pattern[length] = min(free_space // length, available[length])
        free_space = free_space - pattern[length] * length
        max_length = length - 1
    return pattern


def _add_pattern_to_plan(
    plan: Plan, remaining: np.ndarray, pattern: np.ndarray, max_count: int
) -> None:
    """Add a pattern up to ``max_count`` times, as ``remaining`` allows, and deduct its items."""
    lengths = np.flatnonzero(pattern)
    count = min(max_count, int((remaining[lengths] // pattern[lengths]).min()))
    if count:
        plan.append((pattern, count))
        remaining -= count * pattern
