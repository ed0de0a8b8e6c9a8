"""Plan sequence packing with non-negative least squares (Krell et al., 2021).

The plan depends only on the length histogram, so its cost does not grow with the corpus:

1. Round lengths up into at most `NUM_BINS` bins, and enumerate all combinations of up to
   `MAX_DEPTH` bins that fill a sequence.
2. Use least squares to find the repeat count of each combination that best fits the histogram.
3. Round the repeat counts, and pack the remaining pieces with best-fit decreasing.
"""

import math
from collections import Counter

import numpy as np

NUM_BINS = 256
MAX_DEPTH = 4

# Maps the piece lengths in a sequence to the number of sequences with that layout.
PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(histogram: dict[int, int], window: int) -> PackingPlan:
    """Build a packing plan that exactly covers a histogram of lengths from 1 to ``window``."""
    bin_width = math.ceil(window / NUM_BINS)
    num_bins = window // bin_width
    remaining, plan = Counter(histogram), Counter()
    # Lengths in each bin, in ascending order. Bin 0 represents an empty slot.
    bins = [[] for _ in range(num_bins + 2)]
    for length in sorted(remaining):
        bins[math.ceil(length / bin_width)].append(length)
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in bins[:-1]], float
    )

    combinations = _combinations(num_bins, MAX_DEPTH)
    for combination_idx, repeats in sorted(
        least_squares_repeats(combinations, demand).items()
    ):
        slots = [bins[bin_idx] for bin_idx in combinations[combination_idx] if bin_idx]
        _fill_slots(slots, round(repeats), remaining, plan)
    return _best_fit_decreasing(+remaining, plan, window)


def _combinations(total: int, depth: int) -> np.ndarray:
    """Enumerate all rows of ``depth`` non-increasing, non-negative integers that sum to ``total``."""
    rows = np.arange(total + 1)[:, None]
    for open_slots in range(depth - 1, 0, -1):
        remainder = total - rows.sum(axis=1, keepdims=True)
        values = np.arange(total + 1) if open_slots > 1 else remainder
        feasible = (values <= np.minimum(rows[:, -1:], remainder)) & (
            values * open_slots >= remainder
        )
        selected = np.broadcast_to(values, feasible.shape)[feasible]
        rows = np.column_stack([rows[np.nonzero(feasible)[0]], selected])
    return rows


def least_squares_repeats(
    combinations: np.ndarray, demand: np.ndarray
) -> dict[int, float]:
    """Return the positive repeat counts, by combination index, that best fit the per-bin demand.

    Uses the Lawson-Hanson active-set method. It selects at most one combination per bin, so
    rounding the repeat counts leaves few pieces unassigned.
    """
    slots = np.ascontiguousarray(combinations.T)
    selected, repeats = np.zeros(0, np.int64), np.zeros(0)
    usage = np.zeros((len(demand), 0))
    for _ in range(4 * len(demand)):
        gains = sum((demand - usage @ repeats)[slot] for slot in slots)
        best_idx = gains.argmax()
        if gains[best_idx] < max(0.25, 1e-9 * demand.max()):
            break
        bin_counts = np.bincount(combinations[best_idx], minlength=len(demand))
        bin_counts[0] = 0
        selected, repeats = np.append(selected, best_idx), np.append(repeats, 0)
        usage = np.column_stack([usage, bin_counts])
        while (
            (unconstrained := np.linalg.solve(usage.T @ usage, usage.T @ demand)) < 0
        ).any():
            # Step towards the unconstrained optimum until a repeat count reaches zero, then drop it.
            negative_idx = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - unconstrained[negative_idx]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != negative_idx[step_sizes.argmin()]
            selected, repeats, usage = (
                selected[keep_mask],
                repeats[keep_mask].clip(0),
                usage[:, keep_mask],
            )
        repeats = unconstrained
    return dict(zip(selected.tolist(), repeats.tolist(), strict=True))


def _fill_slots(
    slots: list[list[int]], repeats: int, remaining: Counter, plan: PackingPlan
) -> None:
    """Plan up to ``repeats`` sequences with one piece from each slot's bin, until a bin runs out."""
    while repeats:
        selected = Counter()
        for lengths in slots:
            length = next(
                (n for n in reversed(lengths) if remaining[n] > selected[n]), None
            )
            if length is None:
                return
            selected[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in selected.items()}
        )
        plan[tuple(selected.elements())] += num_sequences
        repeats -= num_sequences


def _best_fit_decreasing(
    remaining: Counter, plan: PackingPlan, window: int
) -> PackingPlan:
    """Add the remaining pieces, longest first, to the sequences where they fit most tightly."""
    by_capacity = [[] for _ in range(window + 1)]
    for lengths, count in plan.items():
        by_capacity[window - sum(lengths)].append((lengths, count))
    by_capacity[window].append(((), remaining.total()))
    for length, num_pieces in sorted(remaining.items(), reverse=True):
        while num_pieces:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if by_capacity[capacity]
            )
            lengths, count = by_capacity[capacity].pop()
            per_sequence = min(capacity // length, num_pieces)
            filled = min(count, num_pieces // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                (lengths + (length,) * per_sequence, filled)
            )
            if filled < count:
                by_capacity[capacity].append((lengths, count - filled))
            num_pieces -= per_sequence * filled
    packed = Counter()
    for lengths, count in (
        entry for entries in by_capacity[:window] for entry in entries
    ):
        packed[lengths] += count
    return packed
