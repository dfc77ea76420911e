"""Column-generation solver for the cutting-stock problem. Problem size depends on bin capacity, not on item count.

A demand vector stores the number of items of size ``s`` at index ``s - 1``. A pattern uses the same layout to count
the items in one bin. The length of both vectors equals the bin capacity.
"""

import numpy as np

# The LP relaxation stops once it is within this relative gap of its lower bound, or within half a bin.
OPTIMALITY_GAP = 1e-4

_TOLERANCE = 1e-7
_MAX_PIVOTS_PER_SIZE = 200


def solve_cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that satisfy ``demand`` exactly with a near-minimal number of bins.

    The solution of the LP relaxation is rounded down, and the residual demand is solved again. If every amount rounds
    down to zero, the patterns with the largest amounts are used once each.
    """
    remaining, plan = demand.astype(np.int64), []
    while remaining.any():
        patterns, amounts = solve_lp_relaxation(remaining)
        bin_counts = np.floor(amounts + 1e-6).astype(np.int64)
        if not bin_counts.any():
            bin_counts[
                np.argsort(-amounts, kind="stable")[: max(1, int(amounts.sum() / 2))]
            ] = 1
        for pattern, count in zip(patterns[bin_counts > 0], bin_counts[bin_counts > 0]):
            plan += _apply_pattern(pattern, int(count), remaining)
    return plan


def solve_lp_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional amounts that cover ``demand`` with the fewest bins, using revised simplex.

    Columns are generated on demand rather than enumerated. The dual prices assign a value to each size, and a knapsack
    subproblem finds the patterns whose value exceeds their cost of one bin. Zero-cost exchange columns allow a slot to
    hold the next smaller size, which keeps the prices monotonic in size and avoids most pivots.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    num_sizes = len(sizes)
    exchange_columns = np.eye(num_sizes, k=-1) - np.eye(num_sizes)
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    perturbed_demand = demand[sizes - 1] + 1e-5 * np.random.default_rng(0).random(
        num_sizes
    )
    basis = _build_initial_basis(sizes, perturbed_demand, capacity)
    costs = np.ones(num_sizes)
    basis_inverse = np.linalg.inv(basis.T)
    amounts = np.maximum(basis_inverse @ perturbed_demand, 0)

    column_pool = np.empty((0, num_sizes))
    min_gain = 0.0
    lower_bound = perturbed_demand @ sizes / capacity
    for _ in range(_MAX_PIVOTS_PER_SIZE * num_sizes):
        prices = costs @ basis_inverse
        exchange_gains = -np.diff(prices, prepend=0)
        pattern_gains = column_pool @ prices - 1
        if exchange_gains.max() > _TOLERANCE:
            entering_column = exchange_columns[exchange_gains.argmax()]
            cost = 0
        elif pattern_gains.max(initial=0) > min_gain:
            entering_column = column_pool[pattern_gains.argmax()]
            cost = 1
        else:
            column_pool = find_best_patterns(sizes, prices, capacity)
            num_bins = costs @ amounts
            best_value = (column_pool @ prices).max()
            min_gain = max(_TOLERANCE, (best_value - 1) / 4)
            lower_bound = max(lower_bound, num_bins / best_value)
            if num_bins - lower_bound <= max(0.5, OPTIMALITY_GAP * num_bins):
                break
            continue
        nonzero_indices = np.flatnonzero(entering_column)
        direction = basis_inverse[:, nonzero_indices] @ entering_column[nonzero_indices]
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(amounts[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = amounts[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        amounts = np.maximum(amounts - step * direction, 0)
        basis_inverse[leaving], amounts[leaving], basis[leaving], costs[leaving] = (
            pivot_row,
            step,
            entering_column,
            cost,
        )

    patterns = np.zeros((num_sizes, capacity), np.int64)
    patterns[:, sizes - 1] = basis
    return patterns[costs > 0], amounts[costs > 0]


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, via an unbounded knapsack. ``sizes`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    item_counts = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes[0], capacity - sizes[0] + 1):
        num_fitting = np.searchsorted(sizes, sub_capacity, "right")
        candidate_values = (
            prices[:num_fitting] + best_values[sub_capacity - sizes[:num_fitting]]
        )
        best_item = candidate_values.argmax()
        best_values[sub_capacity], item_counts[sub_capacity] = (
            candidate_values[best_item],
            item_counts[sub_capacity - sizes[best_item]],
        )
        item_counts[sub_capacity, best_item] += 1
    return item_counts[capacity - sizes] + np.eye(len(sizes))


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily build one pattern per size, packing the largest sizes first.

    Each pattern is used until the demand for one size is exhausted, so the patterns are linearly independent.
    """
    remaining = demand.copy()
    basis = np.zeros((len(sizes), len(sizes)))
    is_available = np.ones(len(sizes), bool)
    for column in basis:
        free_space = capacity
        while len(
            fitting_indices := np.flatnonzero(is_available & (sizes <= free_space))
        ):
            column[fitting_indices[-1]], free_space = divmod(
                free_space, sizes[fitting_indices[-1]]
            )
        used_indices = np.flatnonzero(column)
        exhausted_index = used_indices[
            np.argmin(remaining[used_indices] / column[used_indices])
        ]
        remaining -= column * remaining[exhausted_index] / column[exhausted_index]
        is_available[exhausted_index] = False
    return basis


def _apply_pattern(
    pattern: np.ndarray, num_bins: int, remaining: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Fill up to ``num_bins`` bins using ``pattern``, updating ``remaining`` in place. Each slot, and then any
    leftover space, is filled with the largest remaining item that fits."""
    plan = []
    slots = np.repeat(np.arange(len(pattern)), pattern)[::-1]
    while num_bins:
        filled_pattern = np.zeros_like(remaining)
        for slot in slots:
            filled_pattern[
                np.flatnonzero(remaining[: slot + 1] > filled_pattern[: slot + 1])[-1:]
            ] += 1
        free_space = len(pattern) - filled_pattern @ np.arange(1, len(pattern) + 1)
        while len(
            fitting_indices := np.flatnonzero(
                remaining[:free_space] > filled_pattern[:free_space]
            )
        ):
            filled_pattern[fitting_indices[-1]] += 1
            free_space -= fitting_indices[-1] + 1
        if not filled_pattern.any():
            break
        count = min(
            num_bins,
            int(
                (
                    remaining[filled_pattern > 0] // filled_pattern[filled_pattern > 0]
                ).min()
            ),
        )
        remaining -= count * filled_pattern
        num_bins -= count
        plan.append((filled_pattern, count))
    return plan
