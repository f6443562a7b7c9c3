"""Split texts into fragments whose suffixes can be sorted independently of the rest of the corpus.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the short substring with the
smallest hash, taking the leftmost on a tie (Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same
anchor at the same offset, so only suffixes that match on both need to be sorted together. Adjacent windows usually
share an anchor and are shuffled together as one *fragment*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import run_start_mask, expand_list_indices, find_runs
from riskloom.llm.frames import KEY_TYPE
from riskloom.llm.suffix_sort import PrefixHashes, Suffixes
from riskloom.llm.texts import TextBatch

# Bytes ``start`` to ``end`` of a document. ``lead`` is the anchor's offset in the fragment and ``bucket`` is its hash.
FRAGMENT_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint, bucket bigint, lead bigint, bytes binary"
SPAN_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint"

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class FragmentBatch:
    """The fragments of a text batch, with positions relative to the batch."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, min_length: int) -> FragmentBatch:
        """Assign every window in ``texts`` to exactly one fragment."""
        anchor_width = (min_length + 2) // 3
        hashes = PrefixHashes(texts.data).rolling(anchor_width)
        packed_hashes = hashes & ~_POSITION_MASK
        packed_hashes |= np.arange(len(hashes), dtype=np.uint64)
        anchors = (
            _sliding_minimum(packed_hashes, min_length - anchor_width + 1)
            & _POSITION_MASK
        ).view(np.int64)
        is_start = run_start_mask(anchors)
        is_start[texts.bounds[texts.bounds < len(anchors)]] = True
        starts = np.flatnonzero(is_start)
        text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
        ends = np.minimum(
            starts + np.diff(starts, append=len(anchors)) + min_length - 1,
            texts.bounds[text_idx + 1],
        )
        is_valid = ends - starts >= min_length
        anchors = anchors[starts[is_valid]]
        return cls(
            text_idx[is_valid],
            starts[is_valid],
            ends[is_valid],
            anchors,
            hashes[anchors].view(np.int64),
        )

    def fragments(
        self, texts: TextBatch, keys: pa.Array, selected: np.ndarray
    ) -> pa.RecordBatch:
        """Return the ``selected`` fragments as a record batch."""
        text_idx = self.owners[selected]
        starts = self.starts[selected]
        ends = self.ends[selected]
        return pa.record_batch(
            {
                "key": keys.take(text_idx),
                "start": starts - texts.bounds[text_idx],
                "end": ends - texts.bounds[text_idx],
                "bucket": self.buckets[selected],
                "lead": self.anchors[selected] - starts,
                "bytes": _slice_byte_ranges(texts.data, starts, ends - starts),
            }
        )


def deduplicate_windows(
    fragments: pa.RecordBatch, min_length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Sort the suffixes of ``fragments`` and separate duplicate windows from first occurrences.

    Returns the spans covered by duplicates, and fragments containing only first occurrences. Whole fragments are
    compared first: if two are identical, so are all of their corresponding windows.
    """
    doc_ids, tiebreakers = (field.to_numpy() for field in fragments["key"].flatten())
    buckets = fragments["bucket"].to_numpy()
    leads = fragments["lead"].to_numpy()
    sort_keys = (fragments["start"].to_numpy() + leads, tiebreakers, doc_ids, buckets)
    order = np.lexsort(sort_keys)
    fragments, leads, buckets = (
        fragments.take(order),
        leads[order],
        np.cumsum(run_start_mask(buckets[order])),
    )
    # Duplicate input rows refer to the same position, so they share a rank and neither counts as earlier.
    ranks = np.cumsum(run_start_mask(*(column[order] for column in sort_keys)))
    texts = TextBatch.of(fragments["bytes"])
    hashes = PrefixHashes(texts.data)
    lengths = np.diff(texts.bounds)

    first_idx = Suffixes(hashes, texts.bounds[:-1], lengths, buckets).first_equal()
    duplicates = fragments.filter(ranks[first_idx] != ranks)
    distinct_idx = np.flatnonzero(first_idx == np.arange(len(first_idx)))
    shares_bucket = np.bincount(buckets[distinct_idx])[buckets[distinct_idx]] > 1
    singletons = fragments.take(distinct_idx[~shares_bucket])
    candidates = distinct_idx[shares_bucket]

    candidate_idx, offsets = expand_list_indices(lengths[candidates] - min_length + 1)
    row_idx = candidates[candidate_idx]
    groups = buckets[row_idx] * min_length + leads[row_idx] - offsets
    order = np.argsort(groups, kind="stable")
    windows = Suffixes(
        hashes,
        (texts.bounds[row_idx] + offsets)[order],
        np.full(len(order), min_length),
        groups[order],
    )
    first_idx = np.empty_like(order)
    first_idx[order] = order[windows.first_equal()]
    repeated, first_seen = (
        _windows_to_fragments(
            fragments, texts, row_idx[mask], offsets[mask], min_length
        )
        for mask in (
            ranks[row_idx[first_idx]] != ranks[row_idx],
            first_idx == np.arange(len(first_idx)),
        )
    )
    return pa.concat_batches([duplicates, repeated]).select(
        ["key", "start", "end"]
    ), pa.concat_batches([singletons, first_seen])


def _windows_to_fragments(
    fragments: pa.RecordBatch,
    texts: TextBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
) -> pa.RecordBatch:
    """Merge runs of adjacent windows into fragments. Each window starts ``offsets`` bytes into fragment ``row_idx``."""
    run_starts, run_lengths = find_runs(row_idx, offsets - np.arange(len(offsets)))
    row_idx = row_idx[run_starts]
    offsets = offsets[run_starts]
    lengths = run_lengths + min_length - 1
    starts = fragments["start"].to_numpy()[row_idx] + offsets
    columns = [
        fragments["key"].take(row_idx),
        starts,
        starts + lengths,
        fragments["bucket"].take(row_idx),
        fragments["lead"].to_numpy()[row_idx] - offsets,
        _slice_byte_ranges(texts.data, texts.bounds[row_idx] + offsets, lengths),
    ]
    return pa.record_batch(columns, schema=fragments.schema)


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    ranges = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([buffer[start:end] for start, end in ranges], pa.binary())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
