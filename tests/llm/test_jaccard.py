"""Tests that the Jaccard similarity join has no false negatives or false positives."""

import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.components import connected_components
from riskloom.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from riskloom.llm.shingle_sets import TileMember, compute_blocking_keys, find_tile_links
from riskloom.llm.tiles import Tiling
from riskloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_near_duplicate,
    random_text,
)


@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["0.3", "0.8", "0.9", "1"]),
    st.integers(0, 2**32),
)
@settings(max_examples=300, deadline=None, database=None)
def test_sets_at_threshold_share_a_blocking_key_and_are_linked(
    overlap, left_fraction, threshold, seed
):
    threshold = Fraction(threshold)
    max_difference = int(overlap / threshold) - overlap
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + max_difference + 1, np.uint64
    )
    n_left_only = int(left_fraction * max_difference)
    left = np.sort(hashes[: n_left_only + overlap])
    right = np.sort(hashes[n_left_only:-1])
    below_threshold = np.sort(hashes[n_left_only:])
    keys, (n_left_keys, _) = compute_blocking_keys([left, right], threshold)
    assert set(keys[:n_left_keys]) & set(keys[n_left_keys:])
    for other, n_links in ((right, 1), (below_threshold, 0)):
        members = [TileMember(shingles, 0, frozenset()) for shingles in (left, other)]
        assert len(list(find_tile_links(members, False, threshold))) == n_links


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(3, "0.9", 4), (5, "0.8", 256)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, small_batches, width, threshold, block_size
):
    rng = random.Random(3)
    texts = [random_text(rng, size) for size in (6, 30, 64, 66, 130, 400)]
    texts += [
        make_near_duplicate(rng, rng.choice(texts), rng.randrange(4)) for _ in range(70)
    ]
    for _ in range(15):
        texts.append(
            make_near_duplicate(rng, texts[-1] if len(texts) > 76 else texts[4], 2)
        )
    texts += [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one",
        "ÉTÉ",
        "été",
        "two words",
        "Two\twords ",
        "two words two words",
    ]
    actual = collect_sorted_by_id(
        cluster_near_duplicates(
            documents(spark, texts),
            width,
            float(threshold),
            block_size,
            count_links=True,
        )
    )
    expected = brute_force.similarity_clusters(texts, width, threshold)
    assert [
        (row["n_shingles"], row["component_id"], row["n_links"]) for row in actual
    ] == expected


@pytest.fixture
def passes(monkeypatch) -> list[tuple[int, int]]:
    """Record, for each pass, the number of sets assigned to cells and the number of texts assigned to tiles."""
    counts, original_seats = [], Tiling.seats

    def seats_spy(tiling, entries_df):
        assignments_df = original_seats(tiling, entries_df)
        counts.append((entries_df.count(), assignments_df.count()))
        return assignments_df

    monkeypatch.setattr(Tiling, "seats", seats_spy)
    return counts


def test_later_passes_find_links_missed_by_initial_pass(spark, small_batches, passes):
    rng = random.Random(6)
    original = random_text(rng, 150)
    texts = [
        make_near_duplicate(rng, original, rng.choice([1, 3, 4])) for _ in range(120)
    ]
    texts += [
        make_near_duplicate(rng, rng.choice(texts), rng.randrange(3))
        for _ in range(120)
    ] + [None, ""]
    actual = collect_sorted_by_id(
        cluster_near_duplicates(
            documents(spark, texts), 3, 0.9, block_size=4, count_links=False
        )
    )
    expected = brute_force.similarity_clusters(texts, 3, "0.9")
    assert [(row["n_shingles"], row["component_id"]) for row in actual] == [
        row[:2] for row in expected
    ]
    assert len(passes) >= 2 and passes[-1][1] > 0


def test_clusters_many_near_duplicates_without_all_pairs_comparison(spark, passes):
    rng = random.Random(7)
    original = random_text(rng, 100)
    # Each near-duplicate links to the original, but few link to each other.
    texts = [*(make_near_duplicate(rng, original, 1) for _ in range(3000)), original]
    actual = collect_sorted_by_id(
        cluster_near_duplicates(
            documents(spark, texts), 3, 0.9, block_size=32, count_links=False
        )
    )
    assert [row["component_id"] for row in actual] == [0] * len(texts)
    assert sum(n_texts for _, n_texts in passes) < 4 * len(texts)


def test_scales_linearly_on_near_duplicates_without_their_original(spark, passes):
    rng, costs = random.Random(8), []
    original = random_text(rng, 200)
    texts = [make_near_duplicate(rng, original, 3) for _ in range(4000)]
    for size in (4000, 1000):
        passes.clear()
        actual = collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts[:size]), 5, 0.8)
        )
        costs.append(np.sum(passes, axis=0))
    assert (costs[0] < 5 * costs[1]).all() and (costs[0] < 4 * len(texts)).all()
    expected = brute_force.similarity_clusters(texts[:1000], 5, "0.8")
    assert [row["component_id"] for row in actual] == [root for _, root, _ in expected]


def test_tie_breaking_is_independent_of_row_order(spark):
    for sources in ("bac", "cab"):
        deduplicated_df = drop_near_duplicates(
            documents(spark, ["same words"] * 3, doc_id=[1] * 3, source=sources)
        )
        assert [row["source"] for row in collect_sorted_by_id(deduplicated_df)] == ["a"]


def test_clusters_match_brute_force_with_broadcast_disabled(spark, as_if_huge):
    rng = random.Random(9)
    original = random_text(rng, 100)
    texts = [
        make_near_duplicate(rng, original, rng.choice([1, 2, 4])) for _ in range(60)
    ]
    actual = collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), 5, 0.8, block_size=16)
    )
    assert [row["component_id"] for row in actual] == [
        row[1] for row in brute_force.similarity_clusters(texts, 5, "0.8")
    ]


def test_keeps_one_document_per_cluster(spark):
    rng = random.Random(4)
    first = random_text(rng, 200)
    second = random_text(rng, 200)
    texts = [
        first,
        first,
        make_near_duplicate(rng, first, 1),
        second,
        first,
        "",
        "",
        random_text(rng, 9),
    ]
    actual = collect_sorted_by_id(
        drop_near_duplicates(
            documents(spark, texts, doc_id=[1, 1, 2, 2, None, 3, 4, None])
        )
    )
    expected = [(1, first), (2, second), (3, ""), (4, ""), (None, texts[7])]
    assert [(row["doc_id"], row["text"]) for row in actual] == expected


def test_shuffled_path_graph_forms_one_component(spark):
    edges = [*pairwise(random.Random(5).sample(range(16), 16)), (70, 70), (None, 3)]
    roots = dict(
        connected_components(create_small_df(spark, edges, "a int, b int")).collect()
    )
    assert roots == dict.fromkeys(range(1, 16), 0)


def test_high_degree_node_is_salted(spark, as_if_huge):
    edges_df = spark.range(60).selectExpr("struct(id) as a", "struct(30L as id) as b")
    assert dict(
        connected_components(edges_df).select("node.id", "root.id").collect()
    ) == dict.fromkeys(range(1, 60), 0)
