"""Tests that substring deduplication matches brute force regardless of how suffixes are partitioned."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import repeats
from riskloom.llm.fragments import FragmentBatch, deduplicate_windows
from riskloom.llm.repeats import remove_repeated_substrings
from riskloom.llm.suffix_sort import HASH_BASE, PrefixHashes, Suffixes
from riskloom.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_near_duplicate,
    random_text,
)


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["sound hash", "hash under which anagrams collide"]
)
@given(st.text("ab\0", min_size=1, max_size=90), st.integers(1, 40), st.integers(1, 90))
@settings(max_examples=60, deadline=None, database=None)
def test_suffixes_are_sorted_stably_within_buckets(base, text, depth, bucket_size):
    data, starts = text.encode(), np.arange(len(text))
    hashes = PrefixHashes(np.frombuffer(data, np.uint8), base)
    order, is_new = Suffixes(
        hashes, starts, np.minimum(depth, len(data) - starts), starts // bucket_size
    ).sort()
    keys = [(start // bucket_size, data[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(starts.tolist(), key=keys.__getitem__)
    assert is_new.sum() == len(set(keys))


def test_prefix_hashes_find_longest_common_extensions():
    hashes = PrefixHashes(np.frombuffer(b"abracadabra abracadabrx", np.uint8))
    actual = hashes.extension(
        np.array([0, 0, 1, 0]), np.array([12, 7, 2, 12]), np.array([11, 16, 5, 6])
    )
    assert actual.tolist() == [10, 4, 0, 6]


@given(st.lists(st.text("aé", max_size=40), min_size=1, max_size=5), st.integers(1, 14))
@settings(max_examples=150, deadline=None, database=None)
def test_fragments_cover_all_duplicate_windows(texts, min_length):
    batch = TextBatch.of(texts)
    keys = pa.array([{"id": doc_id, "tie": 0} for doc_id in range(len(texts))])
    spans, _ = deduplicate_windows(
        FragmentBatch.of(batch, min_length).fragments(batch, keys, slice(None)),
        min_length,
    )
    actual = {
        (span["key"]["id"], pos)
        for span in spans.to_pylist()
        for pos in range(span["start"], span["end"])
    }
    expected = brute_force.remove_repeated_bytes(texts, min_length)
    assert actual == {
        (doc_id, pos)
        for doc_id, (runs, _) in enumerate(expected)
        for run in runs
        for pos in range(*run)
    }


@pytest.mark.parametrize(
    ("bucket_fragments", "lane_partitions"), [(4096, 1024), (2, 1024), (4096, 1)]
)
def test_corpus_deduplication_matches_brute_force(
    spark, small_batches, bucket_fragments, lane_partitions
):
    rng = random.Random(1)
    line = random_text(rng, 12)
    passage = random_text(rng, 60)
    texts = [
        f"{random_text(rng, 20)} {rng.choice([line, passage])} {random_text(rng, rng.randrange(30))}"
        for _ in range(40)
    ]
    texts += [
        texts[3],
        make_near_duplicate(rng, texts[5], 2),
        "a" * 300,
        "né " * 90,
        "x" * 100,
        "x" * 101,
        "x" * 99,
        "",
        None,
    ]
    texts += [passage[:70], passage[70:140]]
    actual = collect_sorted_by_id(
        remove_repeated_substrings(
            documents(spark, texts), 100, bucket_fragments, lane_partitions
        )
    )
    spans = [[(span["start"], span["end"]) for span in row["spans"]] for row in actual]
    assert list(
        zip(spans, [row["kept"] for row in actual], strict=True)
    ) == brute_force.remove_repeated_bytes(texts, 100)


def test_long_single_character_run_keeps_only_first_byte(spark):
    (row,) = collect_sorted_by_id(
        remove_repeated_substrings(documents(spark, ["a" * 100_000]))
    )
    assert (row["spans"], row["kept"]) == ([{"start": 1, "end": 100_000}], b"a")


def test_identical_rows_share_first_occurrence_and_null_ids_sort_last(spark):
    text = random_text(random.Random(2), 40)
    actual = collect_sorted_by_id(
        remove_repeated_substrings(documents(spark, [text] * 4, doc_id=[None, 5, 5, 7]))
    )
    assert [(row["doc_id"], row["kept"]) for row in actual] == [
        (5, text.encode())
    ] * 2 + [(7, b""), (None, b"")]


def test_group_size_is_bounded_for_skewed_anchors(spark, monkeypatch):
    max_group_sizes, original_meet = [], repeats._meet

    def record_max_group_size(occurrences_df, lane):
        group_counts_df = (
            occurrences_df.filter(F.col("turn") != repeats._SPOKEN_FOR)
            .groupBy("bucket", lane.alias("lane"))
            .count()
        )
        max_group_sizes.append(group_counts_df.agg(F.max("count")).first()[0])
        return original_meet(occurrences_df, lane)

    monkeypatch.setattr(repeats, "_meet", record_max_group_size)
    passage = random_text(random.Random(3), 40)
    docs_df = spark.range(16, numPartitions=16).select(
        F.col("id").alias("doc_id"), F.lit(passage).alias("text")
    )
    assert [
        row["kept"]
        for row in collect_sorted_by_id(
            remove_repeated_substrings(docs_df, lane_partitions=4)
        )
    ] == [passage.encode()] + [b""] * 15
    assert max_group_sizes[0] <= 8 and max_group_sizes[1] <= 4


def test_documents_with_null_ids_have_separate_anchor_lists(spark, monkeypatch):
    row_counts = []
    original_shared_anchors = repeats._shared_anchors

    def record_row_count(*args):
        row_counts.append((anchors_df := original_shared_anchors(*args)).count())
        return anchors_df

    monkeypatch.setattr(repeats, "_shared_anchors", record_row_count)
    passage = random_text(random.Random(4), 40)
    result_df = remove_repeated_substrings(
        documents(spark, [f"{passage}{i}" for i in range(6)], doc_id=[None] * 6)
    )
    assert sorted(len(row["kept"]) for row in result_df.collect()) == [1] * 5 + [
        len(passage.encode()) + 1
    ]
    assert row_counts == [6]
