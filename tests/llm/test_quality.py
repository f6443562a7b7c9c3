"""Tests for document quality metrics and host-level filtering."""

import random

import numpy as np
import pytest

from riskloom.llm.quality import drop_low_quality, fit_beta_prior, evaluate_quality
from riskloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_id, documents, random_text


def test_counts_match_brute_force(spark):
    rng = random.Random(9)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "😀",
        "#|",
        " ",
        "\0",
        "a very-long-word-indeed",
        *" " * 5,
        *"\n\n\t\r\v\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    texts += [
        None,
        "",
        "\n \n ",
        "x y z x y z",
        "x x x",
        "x x x x",
        random_text(rng, 49),
        random_text(rng, 50),
    ]
    expected = [brute_force.quality_counts(text) for text in texts]
    actual = collect_sorted_by_id(evaluate_quality(documents(spark, texts)))
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected


@pytest.mark.parametrize("is_huge", [False, True])
def test_drops_all_documents_from_low_quality_host_unless_sample_is_small(
    request, spark, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(10)
    hosts = {f"site{i}.example": (2, 18) for i in range(12)}
    hosts |= {
        "https://WWW.spam.example:80/a": (50, 4),
        "small.example": (2, 1),
        None: (30, 2),
    }
    rows = [
        (random_text(rng, 60) if i >= n_bad else "too short", host)
        for host, (n_bad, n_good) in hosts.items()
        for i in range(n_bad + n_good)
    ]
    docs_df = documents(
        spark, [text for text, _ in rows], source=[host for _, host in rows]
    )
    assert {
        row.host for row in evaluate_quality(docs_df).filter("host_rejected").collect()
    } == {"spam.example"}
    retained_counts = dict(
        drop_low_quality(docs_df).groupBy("source").count().collect()
    )
    assert retained_counts == {
        host: n_good for host, (_, n_good) in hosts.items() if "spam" not in str(host)
    }


def test_rejects_excess_symbols_and_repeated_lines_that_pass_base_rules(spark):
    text = random_text(random.Random(11), 80)
    texts = [
        text,
        text.replace(" ", " | "),
        "\n".join(f"{word}\nmore\nmore" for word in text.split()[:5]) + text,
    ]
    actual = collect_sorted_by_id(
        evaluate_quality(documents(spark, [*texts, *[text] * 3]))
    )
    assert [(row["base_failed"], row["kept"]) for row in actual[:3]] == [
        (False, True),
        (False, False),
        (False, False),
    ]


def test_recovers_beta_prior_from_hosts_of_mixed_sizes(spark):
    rng = np.random.default_rng(1)
    sizes = rng.choice([3, 10, 200], 4000)
    hosts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist(),
        strict=True,
    )
    assert fit_beta_prior(
        create_small_df(spark, hosts, "n bigint, failures bigint")
    ) == pytest.approx((2, 8), rel=0.2)
