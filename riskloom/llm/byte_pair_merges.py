"""Vectorized BPE merging over a batch of words, using an inverted index of pair occurrences.

The words are concatenated into one doubly linked list of symbols. The index maps the rank of each mergeable pair to
all positions where it occurs. Pending ranks are applied in ascending order, each at all its positions at once, and
only the entries for newly formed pairs are updated. Entries invalidated by a merge are discarded lazily on read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from riskloom.llm.arrays import run_start_mask, count_true_per_list

_NO_SYMBOL = -1


class Merges:
    """A BPE merge table of (left id, right id, merged id) rows, ordered by rank."""

    def __init__(self, table: np.ndarray):
        self.lefts, self.rights, self.merged = (
            np.array(table, np.int64).reshape(-1, 3).T
        )
        ranks = np.arange(len(self.merged))
        rank_by_token = np.full(np.max(table, initial=0) + 1, _NO_SYMBOL)
        rank_by_token[self.merged] = ranks
        if (
            np.maximum(rank_by_token[self.lefts], rank_by_token[self.rights]) >= ranks
        ).any():
            raise ValueError(
                "every merge must come after those that make its two parts"
            )
        pair_keys = self.lefts << 32 | self.rights
        self._ranks = np.argsort(pair_keys, kind="stable")
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable id pairs, and the ranks of those pairs."""
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        return is_mergeable, self._ranks[indices[is_mergeable]]

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within the non-empty words delimited by ``offsets``.

        Returns the resulting token ids and the token count of each word.
        """
        index = _PairIndex(self, ids, offsets)
        for rank, positions in index.occurrences():
            index.merge(rank, positions)
        has_symbol = index.symbols[:-1] != _NO_SYMBOL
        return index.symbols[:-1][has_symbol], count_true_per_list(has_symbol, offsets)


class _PairIndex:
    """Linked list of symbols with an index of pair positions. Both ends of each word link to a trailing sentinel."""

    def __init__(self, merges: Merges, ids: np.ndarray, offsets: np.ndarray):
        self._merges, sentinel = merges, len(ids)
        self.symbols = np.append(ids, _NO_SYMBOL).astype(np.int32)
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after[offsets[1:] - 1] = self._after[sentinel] = self._before[
            offsets[:-1]
        ] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.arange(sentinel, dtype=np.int32))

    def occurrences(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the lowest pending rank and the positions where it applies, until no ranks remain."""
        while self._active:
            rank = heapq.heappop(self._active)
            left = self._merges.lefts[rank]
            right = self._merges.rights[rank]
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            positions = positions[
                (self.symbols[positions] == left)
                & (self.symbols[self._after[positions]] == right)
            ]
            if len(positions):
                yield rank, (
                    self._without_overlaps(np.unique(positions))
                    if left == right
                    else positions
                )

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge each symbol at ``positions`` with its successor, and index the new pairs on either side."""
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self._merges.merged[rank],
            _NO_SYMBOL,
        )
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._enter(
            np.concatenate([self._before[positions], positions], dtype=np.int32)
        )

    def _enter(self, positions: np.ndarray) -> None:
        is_mergeable, ranks = self._merges.find(
            self.symbols[positions], self.symbols[self._after[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None]), strict=True
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
