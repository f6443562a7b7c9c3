"""Sort suffixes using merge sort with hash-based comparisons.

Two suffixes are ordered by their first differing byte. Polynomial prefix hashes test two ranges for equality in
constant time, so a binary search finds the longest common prefix (LCP) in logarithmic time. Each step is
vectorized over all pending comparisons. The result is verified against the raw bytes, so a hash collision
costs time but never affects correctness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    expand_list_indices,
    find_runs,
)

# Any large odd number works, since it is invertible modulo 2 ** 64.
HASH_BASE = 0xD1342543DE82EF95
_COMPARE_CHUNK_BYTES = 2**20

CommonPrefixFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """The polynomial hash, modulo 2 ** 64, of every prefix of ``data``."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self.data = data
        self._base = base
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def rolling(self, width: int) -> np.ndarray:
        """Return the position-independent rolling hash of every window of ``width`` bytes."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._powers[::-1][: len(hashes)]
        hashes *= np.uint64(pow(self._base, -len(self.data), 2**64))
        return hashes

    def extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of the suffixes at ``left`` and ``right``, capped at ``limit``."""
        sums = self._sums
        scale_left = self._powers[right]
        scale_right = self._powers[left]
        start_diff = sums[left] * scale_left - sums[right] * scale_right
        lcp = limit.copy()
        mismatched = np.flatnonzero(
            sums[left + limit] * scale_left - sums[right + limit] * scale_right
            != start_diff
        )
        left = left[mismatched]
        right = right[mismatched]
        limit = limit[mismatched]
        start_diff = start_diff[mismatched]
        scale_left = scale_left[mismatched]
        scale_right = scale_right[mismatched]
        match_length = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            trial_length = np.minimum(match_length + (1 << bit), limit)
            match_length += (
                sums[left + trial_length] * scale_left
                - sums[right + trial_length] * scale_right
                == start_diff
            ) * (1 << bit)
        lcp[mismatched] = match_length
        return lcp


def byte_extension(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the exact LCP length of the suffixes at ``left`` and ``right``, capped at ``limit``."""
    width = int(limit.max(initial=0)) + 1
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    lcp = np.empty_like(limit)
    chunk_size = _COMPARE_CHUNK_BYTES // width + 1
    for start in range(0, len(left), chunk_size):
        is_mismatch = (
            windows[left[start : start + chunk_size]]
            != windows[right[start : start + chunk_size]]
        )
        is_mismatch[:, -1] = True
        lcp[start : start + chunk_size] = is_mismatch.argmax(axis=1)
    return np.minimum(lcp, limit)


@dataclass(frozen=True)
class Suffixes:
    """Suffixes that begin at ``starts`` and are truncated to ``lengths`` bytes, stored contiguously by bucket."""

    hashes: PrefixHashes
    starts: np.ndarray
    lengths: np.ndarray
    buckets: np.ndarray

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's stably sorted suffix array and a mask of entries that differ from their predecessor."""
        exact_lcp_fn = partial(byte_extension, self.hashes.data)
        is_run_start = run_start_mask(self.buckets)
        non_first = np.flatnonzero(~is_run_start)
        for lcp_fn in (self.hashes.extension, exact_lcp_fn):
            order = self._mergesort(lcp_fn)
            comparisons = self._compare(
                exact_lcp_fn, order[non_first - 1], order[non_first]
            )
            if (comparisons <= 0).all():
                break
        is_run_start[non_first] = comparisons < 0
        return order, is_run_start

    def first_equal(self) -> np.ndarray:
        """Return, for each suffix, the index of the first identical suffix in its bucket."""
        order, is_run_start = self.sort()
        first_occurrence = np.empty_like(order)
        first_occurrence[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
        return first_occurrence

    def _compare(
        self, lcp_fn: CommonPrefixFn, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare suffixes by index: negative if ``left`` sorts before ``right``, zero if equal, otherwise positive."""
        left_start = self.starts[left]
        right_start = self.starts[right]
        left_length = self.lengths[left]
        right_length = self.lengths[right]
        limit = np.minimum(left_length, right_length)
        lcp = lcp_fn(left_start, right_start, limit)
        left_byte, right_byte = (
            self.hashes.data.take(start + lcp, mode="clip")
            for start in (left_start, right_start)
        )
        return np.where(
            lcp == limit,
            left_length - right_length,
            left_byte.astype(np.int16) - right_byte,
        )

    def _mergesort(self, lcp_fn: CommonPrefixFn) -> np.ndarray:
        order = np.arange(len(self.starts))
        bucket_starts, sizes = find_runs(self.buckets)
        width = 1
        while (unsorted := sizes > width).any():
            bucket_starts = bucket_starts[unsorted]
            sizes = sizes[unsorted]
            bucket_idx, pair_idx = expand_list_indices(
                (sizes + width - 1) // (2 * width)
            )
            middle = bucket_starts[bucket_idx] + (2 * pair_idx + 1) * width
            right_sizes = np.minimum(
                width, (bucket_starts + sizes)[bucket_idx] - middle
            )
            needs_merge = self._compare(lcp_fn, order[middle - 1], order[middle]) > 0
            self._merge(
                lcp_fn, order, middle[needs_merge], width, right_sizes[needs_merge]
            )
            width *= 2
        return order

    def _merge(
        self,
        lcp_fn: CommonPrefixFn,
        order: np.ndarray,
        middle: np.ndarray,
        width: int,
        right_sizes: np.ndarray,
    ) -> None:
        """Merge in place the sorted runs of ``width`` entries before each ``middle`` and ``right_sizes`` starting at it."""
        pair_idx, position = expand_list_indices(right_sizes)
        right_entries = order[middle[pair_idx] + position]
        left_start = middle[pair_idx] - width
        low = np.zeros_like(position)
        high = width - (position == 0)
        while len(pending := np.flatnonzero(low < high)):
            probe = (low[pending] + high[pending]) >> 1
            sorts_after = (
                self._compare(
                    lcp_fn, order[left_start[pending] + probe], right_entries[pending]
                )
                <= 0
            )
            low[pending[sorts_after]] = probe[sorts_after] + 1
            high[pending[~sorts_after]] = probe[~sorts_after]
        # The running maximum keeps the targets distinct even if hash collisions made comparisons inconsistent.
        targets = (
            np.maximum.accumulate(sizes_to_offsets(width + right_sizes)[pair_idx] + low)
            + position
        )
        pair_idx, position = expand_list_indices(width + right_sizes)
        slots = middle[pair_idx] - width + position
        order[np.delete(slots, targets)] = order[slots[position < width]]
        order[slots[targets]] = right_entries
