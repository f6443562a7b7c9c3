"""Tests that sequence packing preserves every document's tokens and keeps padding low."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.packing import assemble_sequences, pack_pieces
from riskloom.llm.packing_plan import (
    find_exact_combinations,
    nonnegative_least_squares,
    plan_packing,
    plan_patterns,
)
from riskloom.llm.queries import TOKENIZER_FILE, packed_pieces
from riskloom.llm.tokens import tokenize
from riskloom.sources.tables import create_small_df
from tests.llm.corpus import documents, random_text
from tests.rows import collect_dicts


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
@settings(max_examples=25, deadline=None, database=None)
def test_plan_uses_each_piece_once_without_overflow(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for lengths, repeats in plan_patterns(histogram):
        assert sum(lengths) <= len(counts)
        np.add.at(packed_counts, list(lengths), repeats)
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_reconstructs_perfectly_packable_histogram():
    all_combinations = find_exact_combinations(np.ones(65, np.int64))
    sampled = all_combinations[
        :, np.random.default_rng(1).integers(all_combinations.shape[1], size=5000)
    ]
    histogram = np.bincount(sampled[sampled > 0], minlength=65)
    combinations = find_exact_combinations(histogram)
    repeats = nonnegative_least_squares(combinations, histogram)
    assert repeats.min() >= 0
    assert np.bincount(combinations.ravel(), np.tile(repeats, 3))[1:] == pytest.approx(
        histogram[1:], abs=0.01
    )


@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
@settings(max_examples=60, deadline=None, database=None)
def test_small_plan_is_within_one_sequence_of_optimal(lengths):
    def count_min_bins(remaining, bin_loads):
        if not remaining:
            return len(bin_loads)
        candidates = [
            [*bin_loads[:i], load + remaining[0], *bin_loads[i + 1 :]]
            for i, load in enumerate([*bin_loads, 0])
        ]
        return min(
            count_min_bins(remaining[1:], candidate)
            for candidate in candidates
            if max(candidate) <= 12
        )

    n_sequences = sum(
        pattern.repeats for pattern in plan_patterns(np.bincount(lengths, minlength=13))
    )
    assert 0 <= n_sequences - count_min_bins(lengths, []) <= 1


def test_placement_of_tied_pieces_is_independent_of_input_order(spark):
    def collect_placements(rows):
        pieces_df = create_small_df(
            spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
        ).coalesce(1)
        return sorted(
            pack_pieces(pieces_df, window=2)
            .select("ids", "sequence_id", "offset")
            .collect()
        )

    tied_rows = [(1, 0, 1, bytes([token, 0, 0, 0])) for token in range(6)]
    assert collect_placements(tied_rows) == collect_placements(tied_rows[::-1])


def test_typical_lengths_need_little_padding():
    lengths = np.random.default_rng(2).lognormal(5, 0.8, 50_000).astype(int) % 512 + 1
    n_sequences = sum(
        pattern.repeats
        for pattern in plan_patterns(np.bincount(lengths, minlength=513))
    )
    assert lengths.sum() / (512 * n_sequences) > 0.995


@given(
    st.dictionaries(
        st.integers(1, 100), st.sampled_from([1, 3, 500, 10**9]), max_size=5
    ),
    st.integers(100, 128),
)
@settings(max_examples=25, deadline=None, database=None)
def test_arbitrary_lengths_pack_within_padding_limit(counts, window):
    histogram = np.zeros(window + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    splits, _, patterns = plan_packing(histogram, max_padding=0.01)
    n_tokens = sum(length * count for length, count in counts.items())
    assert all(sum(parts) == length for length, parts in splits.items())
    assert sum(sum(lengths) * repeats for lengths, repeats in patterns) == n_tokens
    assert (
        sum(pattern.repeats for pattern in patterns) - 1
    ) * window * 99 <= n_tokens * 100


def test_efficiently_packed_pieces_are_not_split():
    assert not plan_packing(
        np.bincount([40, 24] * 50 + [33], minlength=65), max_padding=0.01
    ).cuts


def test_documents_just_over_half_a_window_are_split_with_valid_checksums(
    spark, tokenizer_dir, tmp_path
):
    rng = random.Random(14)
    texts = [
        " ".join(rng.choices("abcdefg", k=rng.choice([1100, 1535, 3400])))
        for _ in range(60)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = collect_dicts(packed_pieces(spark, str(tmp_path)))

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for text in texts
    ]
    doc_offsets = [0] * len(texts)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == doc_offsets[piece["doc_id"]]
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["doc_id"]][piece["start"] : doc_offsets[piece["doc_id"]]]
        )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        doc_offsets == [len(token_ids) for token_ids in ids]
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(doc_offsets) >= 0.99 * 2048 * (len(sequence_lengths) - 1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_round_trip_to_token_ids(spark, tokenizer_dir, name):
    rng = random.Random(13)
    fragments = [
        "It",
        "'s",
        "we'll",
        "ÉTÉ",
        "é",
        "İ",
        "ΟΣ",
        "文字",
        "😀",
        "12",
        "<|endoftext|>",
        *".,.,   \n \0\x1c",
    ]
    texts = [random_text(rng, rng.randrange(60)) for _ in range(40)] + [
        None,
        "",
        " ",
        random_text(rng, 900),
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(150)]
    path = f"{tokenizer_dir}/{name}"
    packed_df = pack_pieces(
        tokenize(documents(spark, texts), path, end_id=1, window=64), window=64
    )

    restored = defaultdict(dict)
    sequences = collect_dicts(assemble_sequences(packed_df, window=64, pad_id=9))
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert (
                piece["offset"] == offset
                and piece["start"] not in restored[piece["doc_id"]]
            )
            restored[piece["doc_id"]][piece["start"]] = ids[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert offset <= 64 and ids[offset:] == [9] * (
            0 if offset.bit_count() == 1 else 64 - offset
        )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        doc_tokens = [
            token for _, ids in sorted(restored[doc_id].items()) for token in ids
        ]
        assert doc_tokens == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            spark.range(1).selectExpr("id as doc_id", "0L as start", "9L as length"),
            window=8,
        )
