"""Build a sequence packing plan from a histogram of piece lengths.

The cost depends on the sequence capacity, not on the number of pieces in the histogram.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np

# A Layout describes one sequence as (length, piece count) pairs. A Plan pairs each layout with
# the number of sequences that use it.
Layout = tuple[tuple[int, int], ...]
Plan = list[tuple[Layout, int]]

PATTERN_PIECES = 3
LENGTH_BINS = 256


def plan_sequences(
    histogram: np.ndarray,
    max_pattern_pieces: int = PATTERN_PIECES,
    bins: int = LENGTH_BINS,
) -> Plan:
    """Pack `histogram[n]` pieces of each length `n` into sequences of `len(histogram) - 1` tokens.

    Lengths are quantized to `bins` steps, and a pattern is any combination of at most
    `max_pattern_pieces` quantized lengths that fills a sequence. Non-negative least squares fits
    a repeat count for each pattern. The counts are rounded, the patterns are filled with actual
    lengths, and the remaining pieces are packed by best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    bins = min(bins, capacity)
    length_to_bin = np.rint(np.arange(capacity + 1) * bins / capacity).astype(int)
    patterns = list(length_patterns(bins, max_pattern_pieces, bins))
    pattern_matrix = np.stack(
        [np.bincount(pattern, minlength=bins + 1) for pattern in patterns], axis=1
    )
    # Short pieces are easy to pack afterwards, so weight each residual by its length.
    weights = np.arange(bins + 1) / bins
    bin_counts = np.bincount(length_to_bin, histogram, bins + 1)
    repeats = np.rint(
        non_negative_least_squares(
            pattern_matrix * weights[:, None], bin_counts * weights
        )
    )

    plan = []
    for pattern_id in np.flatnonzero(repeats):
        candidates = [
            np.flatnonzero(length_to_bin == bin_id)[::-1]
            for bin_id in patterns[pattern_id][:-1]
        ]
        plan += _fill_pattern(candidates, int(repeats[pattern_id]), remaining)
    return plan + _best_fit_decreasing(remaining)


def length_patterns(
    total: int, max_pieces: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of up to `max_pieces` lengths that sum to `total`.

    No length exceeds `max_length`.
    """
    if total == 0:
        yield ()
    elif max_pieces:
        for first in range(min(total, max_length), (total - 1) // max_pieces, -1):
            for rest in length_patterns(total - first, max_pieces - 1, first):
                yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize `|matrix @ x - target|` over `x >= 0` by the active-set method.

    `x` has at most as many positive entries as the matrix has rows, so rounding adds little error.
    """
    columns = np.ascontiguousarray(matrix.T)
    passive_set, values = np.empty(0, dtype=int), np.empty(0)
    tolerance = 1e-9 * np.abs(columns @ target).max(initial=1)
    for _ in range(10 * len(target)):
        neg_gradient = columns @ (target - values @ columns[passive_set])
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set, values = np.append(passive_set, neg_gradient.argmax()), np.append(
            values, 0
        )
        while True:
            submatrix = columns[passive_set]
            unconstrained = np.linalg.solve(
                submatrix @ submatrix.T + 1e-12 * np.eye(len(submatrix)),
                submatrix @ target,
            )
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained solution until the first value reaches zero.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = values[infeasible] / (
                values[infeasible] - unconstrained[infeasible]
            )
            values = np.maximum(values + step_sizes.min() * (unconstrained - values), 0)
            passive_set, values = (
                np.delete(arr, infeasible[step_sizes.argmin()])
                for arr in (passive_set, values)
            )
        values = unconstrained
    return np.bincount(passive_set, values, len(columns))


def _fill_pattern(
    candidates: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Plan:
    """Build up to `repeats` full sequences, subtracting their pieces from `remaining` in place.

    Each uses one length from each `candidates` array, plus a piece that fills any leftover space.
    """
    capacity, plan = len(remaining) - 1, []
    for prefix in product(
        *(lengths[remaining[lengths] > 0].tolist() for lengths in candidates)
    ):
        if (last_length := capacity - sum(prefix)) < 0:
            continue
        layout = tuple(
            Counter([*prefix, last_length] if last_length else prefix).items()
        )
        if count := min(
            repeats, *(int(remaining[length]) // copies for length, copies in layout)
        ):
            for length, copies in layout:
                remaining[length] -= count * copies
            plan.append((layout, count))
            repeats -= count
    return plan


def _best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack pieces longest first into the tightest fit, updating identical sequences as a group."""
    capacity = len(histogram) - 1
    by_free_space: list[Plan] = [[] for _ in range(capacity)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            layout, count = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            if layout and num_filled < count:
                by_free_space[free_space].append((layout, count - num_filled))
            by_free_space[free_space - copies * length].append(
                ((*layout, (length, copies)), num_filled)
            )
            remaining -= num_filled * copies
    return [entry for entries in by_free_space for entry in entries]
