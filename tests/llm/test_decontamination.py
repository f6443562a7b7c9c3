"""Tests that containment search finds exactly the benchmark items contained in each document."""

import random

import pytest

from riskloom.llm import decontamination, frames
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_near_duplicate,
    random_text,
)


def make_benchmark_df(spark, items):
    return create_small_df(spark, enumerate(items), "item_id bigint, text string")


@pytest.mark.parametrize(("threshold", "is_huge"), [("0.8", False), ("0.5", True)])
def test_find_contamination_matches_brute_force(request, spark, threshold, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(6)
    items = [random_text(rng, size) for size in (5, 6, 9, 14, 20, 36, 37, 70, 300)]
    texts = [
        f"{random_text(rng, 50)} {make_near_duplicate(rng, rng.choice(items), rng.randrange(4))} end"
        for _ in range(80)
    ]
    texts += [
        f"{random_text(rng, 30_000)} {items[0]}",
        " ".join(items),
        items[4].upper().replace(" ", ",\n"),
        "",
        None,
    ]
    items += [items[3], "too short", "", None]
    matches = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), 5, float(threshold)
    ).collect()
    assert sorted(row[:4] for row in matches) == sorted(
        brute_force.contamination(texts, items, 5, threshold)
    )


def test_keeps_clean_documents_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = frames.materialize

    def materialize_spy(df, folder=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, folder)

    for module in (frames, decontamination):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    item = random_text(random.Random(7), 20)
    clean_text = random_text(random.Random(8), 20)
    docs_df = documents(
        spark, [item, item, clean_text, item, None], doc_id=[1, 1, 1, None, 2]
    )
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            drop_contaminated(docs_df, make_benchmark_df(spark, [item]))
        )
    ] == [clean_text, None]
    assert plans and not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "Pandas", "NestedLoop")
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, ["a b c d e f"]), make_benchmark_df(spark, [])
    ).isEmpty()


def test_finds_items_shorter_than_a_shingle_or_without_spaces(spark):
    items = [
        "zebra",
        "Red zebra",
        "a red zebra",
        "What is red, zebra?",
        "zebra red",
        "水的沸点是多少度？",
        "沸点",
    ]
    texts = [
        "I saw a red zebra.",
        "so what is red zebra",
        "zebra",
        "a red horse",
        "他问水的沸点是多少度呢",
        "red",
    ]
    matches = sorted(
        row[:4]
        for row in find_contamination(
            documents(spark, texts), make_benchmark_df(spark, items)
        ).collect()
    )
    assert matches == sorted(brute_force.contamination(texts, items, 5, "0.8"))
    assert [row[:2] for row in matches] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (1, 3),
        (2, 0),
        (4, 5),
        (4, 6),
    ]


def test_bundle_size_is_bounded_when_document_contains_entire_benchmark(
    spark, monkeypatch
):
    bundle_sizes = []
    original_bundles = decontamination._bundles

    def bundles_spy(items, candidates):
        bundles_df = original_bundles(items, candidates)
        bundle_sizes.extend(
            sum(len(item["shingles"]) for item in row["items"])
            for row in bundles_df.collect()
        )
        return bundles_df

    monkeypatch.setattr(decontamination, "BUNDLE_SHINGLES", 40)
    monkeypatch.setattr(decontamination, "_bundles", bundles_spy)
    rng = random.Random(9)
    items = [random_text(rng, 20) for _ in range(30)]
    texts = [" ".join(items), " ".join(items[::2]), random_text(rng, 50)]
    matches = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    ).collect()
    assert sorted(row[:4] for row in matches) == sorted(
        brute_force.contamination(texts, items, 5, "0.8")
    )
    assert len(matches) == 45 and max(bundle_sizes) <= 40 + 16
