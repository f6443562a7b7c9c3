"""Tests for language identification, including accuracy on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.errors import ModelError
from riskloom.llm.language import CharacterNgrams, fit_language_model, identify_language
from riskloom.llm.texts import TextBatch
from tests.llm.corpus import collect_sorted_by_id, documents, random_text

# Two of these synthetic languages share an alphabet, so only higher-order n-grams distinguish them.
LANGUAGES = {
    "one": "ka lo mi ne".split(),
    "two": "ak ol im en".split(),
    "three": "да не мы ту".split(),
}


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "a", "Héllo hello", "b"]
    ngrams = CharacterNgrams()
    rows, buckets = ngrams.buckets(TextBatch.of(texts))
    for i, text in enumerate(texts):
        text_buckets = buckets[:, rows == i]
        assert (text_buckets < 2**ngrams.bits).sum() == sum(
            max(len(text) + 2 - offset, 0) for offset in range(4)
        )
        assert np.array_equal(
            text_buckets, ngrams.buckets(TextBatch.of([text.upper()]))[1]
        )


def test_posteriors_match_naive_bayes_and_ties_break_alphabetically(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[i : i + size]
            for size in (1, 2)
            for i in range(len(text) + 3 - size)
        ]

    train_texts = {"b": "abba", "a": "abba", "c": "cab é"}
    test_texts = ["ab", "c", "bé"]
    model = fit_language_model(
        documents(spark, list(train_texts.values()), lang=list(train_texts)),
        CharacterNgrams(2, 18),
    )
    counts = [
        Counter(extract_ngrams(train_texts[lang])) for lang in sorted(train_texts)
    ]
    for text, actual in zip(
        test_texts, model.posteriors(TextBatch.of(test_texts)), strict=True
    ):
        likelihoods = [
            math.prod(
                (freqs[gram] + 0.1) / (freqs.total() + 0.1 * 2**18)
                for gram in extract_ngrams(text)
            )
            for freqs in counts
        ]
        assert actual == pytest.approx(
            np.divide(likelihoods, sum(likelihoods)), rel=1e-4
        )
    assert identify_language(documents(spark, ["abba"]), model).first().lang_pred == "a"


def test_classifies_held_out_texts_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(14)
    labels = rng.choices(list(LANGUAGES), [6, 2, 1], k=200)
    texts = [random_text(rng, 12, LANGUAGES[lang]) for lang in labels]
    model = fit_language_model(
        documents(spark, [*texts[:100], "unlabelled"], lang=[*labels[:100], None])
    )
    actual = collect_sorted_by_id(
        identify_language(documents(spark, [*texts[100:], None, "", "12 + 3 €"]), model)
    )
    assert [row["lang_pred"] for row in actual] == [*labels[100:], "und", "und", "und"]
    assert all(0.9 < row["score"] <= 1 for row in actual[:100]) and {
        row["score"] for row in actual[100:]
    } == {0}


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ModelError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, ["a", "b", "c"], lang=["x", "y", "z"]), max_languages=2
        )
