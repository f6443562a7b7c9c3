"""Task-local operations on shingle sets: building sets, computing blocking keys and comparing the sets in a tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from riskloom.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    run_start_mask,
    count_true_per_list,
    expand_list_indices,
    mix_hash64,
    owners,
)
from riskloom.llm.texts import TextBatch, ngram_hashes

# The low bits of a blocking key hold its size band.
BAND_MASK = 63
# Minimum number of bitmap bits per shingle. The total bitmap length is a power of two.
_BITS_PER_SHINGLE = 4


def build_shingle_sets(texts: TextBatch, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    texts = texts.lowered()
    words = texts.words()
    hashes = ngram_hashes(texts.hashes(words.starts, words.ends), words.counts, width)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_ranges = zip(words.bounds[:-1].tolist(), counts.tolist(), strict=True)
    sorted_hashes = np.concatenate(
        [np.sort(hashes[start : start + count]) for start, count in text_ranges]
    )
    is_distinct = run_start_mask(sorted_hashes, owners(counts))
    return np.split(
        sorted_hashes[is_distinct],
        np.cumsum(count_true_per_list(is_distinct, sizes_to_offsets(counts)))[:-1],
    )


def compute_blocking_keys(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of all sets and the number of keys per set.

    Two sets with a Jaccard similarity of at least ``threshold`` always share a key.

    Band ``b`` covers sizes below ``2 ** b``. A set is assigned to every band that could contain a smaller match,
    and is partitioned into hash ranges in each. Similar sets differ in at most
    ``d = size * (1 - threshold) / threshold`` shingles, and hence in at most ``d`` ranges, so one of their
    ``d + 1`` largest ranges is identical (based on Deng et al., 2015). A key hashes all shingles in a range, so a
    common phrase is not enough for two sets to share it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    shingles = np.concatenate(sets)
    sizes = np.array([len(values) for values in sets])
    max_band = np.frexp(sizes)[1]
    min_band = np.frexp(-(-sizes * numerator // denominator))[1]
    set_idx, band_offset = expand_list_indices(
        np.where(sizes > 0, max_band - min_band + 1, 0)
    )
    band = min_band[set_idx] + band_offset
    n_keys = (
        np.minimum(sizes[set_idx], 2**band) * (denominator - numerator) // numerator + 1
    )
    # Use 25% more ranges than keys so that the sparsest ranges, which unrelated sets share, are never needed.
    n_ranges = (2**band * (denominator - numerator) // numerator + 1) * 5 // 4 + 1

    entry_idx, position = expand_list_indices(sizes[set_idx])
    values = shingles[sizes_to_offsets(sizes)[set_idx][entry_idx] + position]
    range_ids = sizes_to_offsets(n_ranges)[entry_idx] + (
        (values >> 34).view(np.int64) * n_ranges[entry_idx] >> 30
    )
    range_sizes = np.bincount(range_ids, minlength=n_ranges.sum())
    range_hashes = np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[
            sizes_to_offsets(range_sizes)
        ]
    )

    entry_idx, position = expand_list_indices(n_ranges)
    top_ranges = np.argsort((entry_idx << 32) - range_sizes, kind="stable")[
        position < n_keys[entry_idx]
    ]
    keys = mix_hash64(
        range_hashes[top_ranges] + position[top_ranges].view(np.uint64) * GOLDEN
    ).view(np.int64)
    return keys & ~BAND_MASK | band[entry_idx[top_ranges]], np.bincount(
        set_idx, n_keys, len(sets)
    ).astype(np.int64)


def compute_bitmap_signatures(sets: Sequence[np.ndarray]) -> list[bytes]:
    """Return a bitmap per set in which each shingle toggles one bit. XORing its halves gives a shorter signature."""
    sizes = np.array([len(values) for values in sets])
    n_bits = np.maximum(_BITS_PER_SHINGLE << np.frexp(sizes)[1].astype(np.int64), 64)
    bit_offsets = sizes_to_offsets(n_bits)
    set_idx = owners(sizes)
    bit_positions = bit_offsets[set_idx] + (
        np.concatenate(sets).view(np.int64) & n_bits[set_idx] - 1
    )
    packed = np.packbits(
        np.bincount(bit_positions, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    ).tobytes()
    return [packed[start:end] for start, end in pairwise((bit_offsets // 8).tolist())]


def find_candidate_links(
    sizes: np.ndarray,
    signatures: Sequence[bytes],
    group_labels: Sequence[np.ndarray],
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set with candidates, yield its index, the indices of later candidate sets and their required overlaps.

    Each bit in which two bitmaps differ implies a shingle that only one set has, which gives an upper bound on their
    overlap (Sandes, Teodoro and Melo, 2017). Only sets that differ in every array of ``group_labels`` are compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    n_words = min(map(len, signatures)) // 8
    bitmaps = np.array(
        [
            np.bitwise_xor.reduce(
                np.frombuffer(signature, np.uint64).reshape(-1, n_words)
            )
            for signature in signatures
        ]
    )
    for i in range(len(sizes) - 1):
        later = slice(i + 1, None)
        size_sums = sizes[later] + sizes[i]
        min_overlap = -(-size_sums * numerator // (numerator + denominator))
        is_candidate = np.minimum(sizes[later], sizes[i]) >= min_overlap
        for labels in group_labels:
            is_candidate &= labels[later] != labels[i]
        if len(candidates := np.flatnonzero(is_candidate)):
            hamming_distances = np.bitwise_count(
                bitmaps[later].take(candidates, axis=0) ^ bitmaps[i]
            ).sum(axis=1, dtype=np.int32)
            if len(
                candidates := candidates[
                    (size_sums[candidates] - hamming_distances) // 2
                    >= min_overlap[candidates]
                ]
            ):
                yield i, candidates + i + 1, min_overlap[candidates]


@dataclass(frozen=True)
class TileMember:
    """A shingle set in a tile. ``earlier_cells`` lists the set's other cells that precede the tile's cell."""

    shingles: np.ndarray
    block: int
    earlier_cells: frozenset[int]


def find_tile_links(
    members: Sequence[TileMember],
    across_blocks: bool,
    threshold: Fraction,
    cluster_ids: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each member with matches, yield its index and the indices of the later members that it matches.

    A pair must pass three increasingly expensive checks: a size filter, a bitmap filter and the exact intersection of
    the sorted shingles. Pairs that share an earlier cell are deferred to that cell. Pairs with equal ``cluster_ids``
    are skipped, and the caller may merge clusters in place between results.
    """
    sets = [member.shingles for member in members]
    sizes = np.array([len(values) for values in sets])
    blocks = np.array([member.block for member in members])
    group_labels = [
        labels
        for labels in (blocks if across_blocks else None, cluster_ids)
        if labels is not None
    ]
    for i, candidates, min_overlap in find_candidate_links(
        sizes, compute_bitmap_signatures(sets), group_labels, threshold
    ):
        shingles, earlier_cells = sets[i], members[i].earlier_cells
        should_compare = np.array(
            [
                earlier_cells.isdisjoint(members[j].earlier_cells)
                for j in candidates.tolist()
            ]
        )
        if len(candidates := candidates[should_compare]):
            candidate_shingles = np.concatenate([sets[j] for j in candidates.tolist()])
            is_shared = (
                shingles.take(
                    np.searchsorted(shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            if len(
                matches := candidates[
                    count_true_per_list(is_shared, sizes_to_offsets(sizes[candidates]))
                    >= min_overlap[should_compare]
                ]
            ):
                yield i, matches
