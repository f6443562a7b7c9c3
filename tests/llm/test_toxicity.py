"""Tests for toxicity classification on held-out texts. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from riskloom.llm.arrays import Vocabulary
from riskloom.llm.boosting import BoostedTrees, IsotonicCalibration
from riskloom.llm.texts import TextBatch
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.llm.toxicity_features import FEATURE_NAMES, Lexicon, build_feature_matrix
from riskloom.sources.tables import create_small_df
from tests.llm.corpus import collect_sorted_by_id, documents, random_text

EMPTY_LEXICON = Lexicon(Vocabulary(np.empty(0, np.uint64)), np.empty(0), np.empty(0))


def test_features_match_hand_computed_values():
    texts = ["I see you", "YOU 1d1ot, sooo stupid!", "", "idiot"]
    matrix = build_feature_matrix(TextBatch.of(texts), EMPTY_LEXICON)
    expected = {
        "insult_density": 2 / 4,
        "second_person_density": 1 / 4,
        "second_person_proximity": 2 / 4,
        "capital_rate": 3 / 23,
        "shouted_word_rate": 1 / 4,
        "exclamation_rate": 1 / 23,
        "punctuation_rate": 2 / 23,
        "obfuscated_word_rate": 1 / 4,
        "obfuscated_hit_rate": 1 / 4,
        "stretched_letter_rate": 1 / 23,
        "log_words": np.log(5),
    }
    assert dict(zip(FEATURE_NAMES, matrix[1], strict=True)) == pytest.approx(
        dict.fromkeys(FEATURE_NAMES, 0) | expected
    )
    assert np.array_equal(
        matrix,
        np.vstack(
            [
                build_feature_matrix(TextBatch.of([text]), EMPTY_LEXICON)
                for text in texts
            ]
        ),
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(3).normal(size=(4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)).astype(int)
    trees = BoostedTrees.fit(features[:3000], labels[:3000])
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_boosted_stumps_match_exhaustive_split_search():
    rng = np.random.default_rng(4)
    features = rng.integers(0, 5, (300, 3)).astype(float)
    labels = (features @ [1, -2, 0.5] + rng.normal(size=300) > 0).astype(int)
    trees = BoostedTrees.fit(features, labels, n_trees=6, depth=1)
    margins = np.full(300, trees.base)
    for _ in range(6):
        probs, candidates = 1 / (1 + np.exp(-margins)), []
        for is_left in (
            features[:, feature] <= threshold
            for feature in range(3)
            for threshold in range(4)
        ):
            sums = [
                ((labels - probs)[mask].sum(), (probs - probs**2)[mask].sum() + 1)
                for mask in (is_left, ~is_left)
            ]
            candidates.append(
                (
                    sum(residual**2 / hessian for residual, hessian in sums),
                    np.where(is_left, *np.divide(*zip(*sums))),
                )
            )
        margins += 0.25 * max(candidates, key=lambda stump: stump[0])[1]
    assert trees.margins(features) == pytest.approx(margins)


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = IsotonicCalibration.fit(
        np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert calibration(np.array([-9, 1, 2.5, 4, 9])).tolist() == [0, 0, 0.5, 1, 1]


def test_learns_unlisted_toxic_terms_from_bounded_sample(spark):
    rng = random.Random(15)
    labels = [int(rng.random() < 0.2) for _ in range(900)]
    texts = [
        " ".join(
            random_text(rng, 20)
            + is_toxic * f" {rng.choice(['moron', 'blarg' + random_text(rng, 1)])}"
            for _ in range(3)
        )
        for is_toxic in labels
    ]
    labels_df = create_small_df(
        spark,
        [*enumerate(labels[:600]), (None, 1), (601, None)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df, max_examples=400)
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, [*texts[600:], "", None]), model)
        )
    ]
    assert [int(score >= 0.7) for score in scores] == [*labels[600:], 0, 0]
