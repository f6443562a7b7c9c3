"""Plan sequence packing from the histogram of piece lengths alone (based on Krell et al., 2021).

The cost is quadratic in the window size and independent of the corpus size.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

_SWEEPS = 25
_STEPS_PER_SWEEP = 40


class PackingPattern(NamedTuple):
    """A sequence layout with one piece per entry of ``lengths``, used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class PackingPlan(NamedTuple):
    """The part sizes for each length to split (``cuts``), the histogram after splitting, and its packing patterns."""

    cuts: dict[int, list[int]]
    histogram: np.ndarray
    patterns: list[PackingPattern]


def plan_packing(histogram: np.ndarray, max_padding: float) -> PackingPlan:
    """Build a plan whose padding fraction is at most ``max_padding``, excluding one sequence.

    Splitting is usually unnecessary. When it is needed, e.g. if most pieces are just over half a window, the lengths
    in underfilled sequences are split at half the window, then a quarter and so on, since such parts fill it exactly.
    """
    split_size = window = len(histogram) - 1
    min_fill = (1 - max_padding) * window
    n_tokens = int(histogram @ np.arange(window + 1))
    parts_by_length = {
        length: [length] for length in np.flatnonzero(histogram).tolist()
    }
    split_histogram, patterns = histogram, plan_patterns(histogram)
    while (
        split_size > 1
        and (sum(pattern.repeats for pattern in patterns) - 1) * min_fill > n_tokens
    ):
        split_size //= 2
        to_split = {
            length
            for lengths, _ in patterns
            if sum(lengths) < min_fill
            for length in lengths
            if length > split_size
        }
        if not to_split:
            continue
        split_histogram = np.zeros_like(histogram)
        for length, parts in parts_by_length.items():
            parts_by_length[length] = [
                size
                for part in parts
                for size in (
                    _split_length(part, split_size) if part in to_split else [part]
                )
            ]
            np.add.at(split_histogram, parts_by_length[length], histogram[length])
        patterns = plan_patterns(split_histogram)
    return PackingPlan(
        {length: parts for length, parts in parts_by_length.items() if len(parts) > 1},
        split_histogram,
        patterns,
    )


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that use exactly ``histogram[n]`` pieces of each length ``n``. The last index is the window."""
    remaining = histogram.copy()
    combinations = find_exact_combinations(histogram)
    repeats = np.rint(nonnegative_least_squares(combinations, histogram)).astype(
        np.int64
    )
    used_columns = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    patterns = [
        _consume_pieces(remaining, combinations[:, column].tolist(), repeats[column])
        for column in used_columns
    ]
    while remaining.any():
        patterns.append(
            _consume_pieces(remaining, _greedy_fill(remaining), remaining.max())
        )
    return [pattern for pattern in patterns if pattern.repeats]


def find_exact_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return one column per combination of up to three available lengths that fills the window; 0 means no piece."""
    window = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    available = np.flatnonzero(is_available)
    columns = [np.empty((3, 0), np.int64)]
    for longest in available[3 * available >= window]:
        capacity = window - longest
        middle = available[
            (2 * available >= capacity) & (available <= min(longest, capacity))
        ]
        middle = middle[is_available[capacity - middle]]
        columns.append(
            np.stack([np.full_like(middle, longest), middle, capacity - middle])
        )
    return np.concatenate(columns, axis=1)


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the repeat count of each combination so that the pieces used best approximate the histogram.

    Each sweep adds the highest-gain combination for every length to the active set, and solves on that set only.
    This keeps the solution sparse, which limits the rounding error.
    """
    repeats = np.zeros(combinations.shape[1])
    for _ in range(_SWEEPS):
        is_active = repeats > 0
        gains = _residual_histogram(
            combinations[:, is_active], repeats[is_active], histogram
        )[combinations].sum(axis=0)
        for lengths in combinations:
            max_gains = np.full(len(histogram), 1e-6)
            np.maximum.at(max_gains, lengths, gains)
            best_columns = np.flatnonzero(gains == max_gains[lengths])
            is_active[
                best_columns[np.unique(lengths[best_columns], return_index=True)[1]]
            ] = True
        repeats[is_active] = _projected_gradient_descent(
            np.ascontiguousarray(combinations[:, is_active]),
            repeats[is_active],
            histogram,
        )
    return repeats


def _projected_gradient_descent(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for combinations whose lengths are widely used."""
    usage_counts = np.bincount(combinations.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_sizes = 1 / usage_counts[combinations].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS_PER_SWEEP):
        gains = _residual_histogram(combinations, lookahead, histogram)[
            combinations
        ].sum(axis=0)
        repeats, previous = np.maximum(lookahead + step_sizes * gains, 0), repeats
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _residual_histogram(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        combinations.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _split_length(length: int, split_size: int) -> list[int]:
    return [min(split_size, length - start) for start in range(0, length, split_size)]


def _consume_pieces(
    remaining: np.ndarray, lengths: list[int], max_repeats: int
) -> PackingPattern:
    """Subtract the pieces of up to ``max_repeats`` sequences from ``remaining`` in place and return their pattern."""
    lengths = [length for length in lengths if length]
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in Counter(lengths).items()),
        )
    )
    np.subtract.at(remaining, lengths, repeats)
    return PackingPattern(tuple(lengths), repeats)


def _greedy_fill(histogram: np.ndarray) -> list[int]:
    """Fill one sequence by repeatedly taking the longest piece that fits, unless one or two complete it exactly."""
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    lengths = []
    while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
        exact_fits = candidates[
            (candidates == capacity)
            | (remaining[capacity - candidates] > (2 * candidates == capacity))
        ]
        length = int(exact_fits[-1] if lengths and len(exact_fits) else candidates[-1])
        lengths.append(length)
        remaining[length] -= 1
        capacity -= length
    return lengths
