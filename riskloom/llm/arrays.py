"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position within that list, given the list sizes."""
    list_indices = owners(sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def count_true_per_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Vocabulary:
    """Maps 64-bit hashes to their index in sorted order. A prefilter speeds up lookups that mostly miss."""

    _SIEVE_SHIFT = 44

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._sieve = np.zeros(2 ** (64 - self._SIEVE_SHIFT), bool)
        self._sieve[self.hashes >> self._SIEVE_SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` that are in the vocabulary, and their vocabulary indices."""
        candidates = np.flatnonzero(
            self._sieve[(hashes >> self._SIEVE_SHIFT).view(np.int64)]
        )
        vocab_indices = np.searchsorted(self.hashes, hashes[candidates], "right") - 1
        is_match = self.hashes[vocab_indices] == hashes[candidates]
        return candidates[is_match], vocab_indices[is_match]
