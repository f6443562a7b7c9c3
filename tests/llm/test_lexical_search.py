"""Tests that block-pruned search matches exhaustive search while scoring far fewer documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import lexical_search
from riskloom.llm.lexical_search import rank_documents
from riskloom.llm.posting_blocks import Query, QueryGroup, TopKResults, ShardIndex
from riskloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import documents, random_text, with_conflicting_columns


def build_shard_index(impacts, *queries):
    group = QueryGroup(queries)
    return group, ShardIndex(
        group,
        np.arange(len(impacts)),
        impacts[:, group.vocabulary].astype(np.int32, order="C"),
    )


def assert_ranking_matches_brute_force(spark, docs, items, k):
    ids, texts = zip(*docs, strict=True)
    tables = documents(spark, texts, doc_id=ids), create_small_df(
        spark, items, "item_id bigint, text string"
    )
    conflicting_dfs = (
        with_conflicting_columns(df).withColumns({"terms": F.lit(1), "query": F.lit(2)})
        for df in tables
    )
    expected = [
        (item_id, rank, *row)
        for item_id, text in set(items)
        for rank, row in enumerate(brute_force.bm25_top_k(docs, text, k), start=1)
    ]
    assert sorted(
        map(tuple, rank_documents(*conflicting_dfs, k).collect()), key=repr
    ) == sorted(expected, key=repr)


@given(
    st.integers(1, 300),
    st.integers(1, 150),
    st.integers(1, 12),
    st.sampled_from([2, 1000]),
    st.integers(0, 2**32),
)
@settings(max_examples=60, deadline=None, database=None)
def test_block_pruning_preserves_top_k_including_ties(
    n_documents, n_terms, k, levels, seed
):
    rng = np.random.default_rng(seed)
    has_term = rng.random((n_documents, n_terms)) < np.linspace(0.01, 0.7, n_terms)
    impacts = rng.integers(1, levels, has_term.shape) * has_term
    weights = rng.integers(1, levels, n_terms)
    queries = [
        Query(terms, weights[terms])
        for terms in (np.flatnonzero(rng.random(n_terms) < p) for p in (0.1, 0.9))
    ]
    group, index = build_shard_index(impacts, *queries)
    for original_query, query in zip(queries, group.queries, strict=True):
        index.search(query, ranking := TopKResults(k))
        scores = impacts[:, original_query.terms] @ original_query.weights
        assert ranking.doc_ids.tolist() == [
            i for i in np.argsort(-scores, kind="stable")[:k] if scores[i]
        ]


def test_blocks_group_similar_documents_and_store_exact_max_impacts():
    rng = np.random.default_rng(1)
    topics = rng.integers(1, 4, 600)
    impacts = rng.integers(900, 1000, (600, 4)) * (np.arange(4) == topics[:, None])
    impacts[:, 0] = 100
    group, index = build_shard_index(
        impacts,
        Query(np.arange(4), np.ones(4, int)),
        Query(np.arange(2), np.ones(2, int)),
    )
    postings = index.lists[0]
    for block, summary in enumerate(postings.summaries):
        members = postings.documents[postings.blocks == block]
        assert (
            len(set(topics[members])) == 1
            and summary.tolist() == impacts[members].max(axis=0).tolist()
        )
    ranking = TopKResults(1)
    ranking.offer(np.array([-1]), np.array([500]))
    assert index.search(group.queries[1], ranking) == np.count_nonzero(topics == 1)


@pytest.mark.parametrize(
    "limits", [{}, {"BATCH_TERMS": 150, "GROUP_TERMS": 30, "SHARD_DOCUMENTS": 25}]
)
def test_rankings_are_independent_of_batching_and_sharding(
    spark, small_batches, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(lexical_search, name, limit)
    rng = random.Random(2)
    texts = [f"the {random_text(rng, rng.randint(1, 120))}" for _ in range(200)]
    items = [
        texts[0],
        "the",
        *(random_text(rng, rng.randint(1, 25)) for _ in range(12)),
    ]
    assert_ranking_matches_brute_force(
        spark, list(enumerate(texts + [texts[0]] * 100)), list(enumerate(items)), 7
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = random_text(random.Random(3), 150_000)
    docs = [
        (1, "Tie"),
        (1, "Tie"),
        (None, "tie"),
        (0, "TIE"),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, long_text),
        (6, "É_x9"),
    ]
    items = [
        (0, "tie, tie"),
        (0, "tie, tie"),
        (0, "É"),
        (1, None),
        (2, ""),
        (3, "absent"),
        (None, "x9"),
        (4, long_text),
    ]
    assert_ranking_matches_brute_force(spark, docs, items, 50)


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_input_returns_no_rows(spark, n_docs, n_items):
    items_df = create_small_df(
        spark, [(0, "word")] * n_items, "item_id bigint, text string"
    )
    result_df = rank_documents(documents(spark, ["word"] * n_docs), items_df)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()
