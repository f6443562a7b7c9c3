"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Abusive vocabulary varies between corpora, so a lexicon is also learned from the labels. To avoid target leakage,
each training text gets its features from an out-of-fold lexicon and its margin from out-of-fold trees. The trees
and the calibration are therefore fitted on inputs that resemble those of unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import GOLDEN, Vocabulary, run_start_mask, find_runs
from riskloom.llm.boosting import BoostedTrees, IsotonicCalibration
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.frames import materialize, sample_by_hash
from riskloom.llm.texts import TextBatch, to_utf8_bytes, map_texts, iter_text_chunks
from riskloom.llm.toxicity_features import (
    FEATURE_NAMES,
    TERM_TOXICITY_THRESHOLDS,
    Lexicon,
    NormalizedWords,
    build_feature_matrix,
)
from riskloom.sources.scratch import scope

_FOLDS = 5
# Minimum log-likelihood ratio, against the base rate of toxic texts, for a term to enter the lexicon.
_MIN_EVIDENCE = 6.0
_COUNT_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size depends on the training limits, not on the corpus size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration(
            self.trees.margins(build_feature_matrix(texts, self.lexicon))
        )


def fit_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> ToxicityModel | None:
    """Fit on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels_df``. Return None if there are none.

    At most ``max_examples`` labels are sampled by id hash, and the lexicon keeps every informative term in their
    texts. Null ids and labels are skipped. Identical texts are deduplicated, and are toxic if any of their labels is.
    """
    with scope(docs_df.sparkSession):
        examples_df = _sample_labelled_examples(docs_df, labels_df, max_examples)
        n_examples, n_toxic = examples_df.agg(F.count("*"), F.sum("toxic")).first()
        if not n_examples:
            return None
        *fold_lexicons, lexicon = _fit_lexicons(
            examples_df, (n_toxic + 0.5) / (n_examples + 1)
        )
        feature_table = (
            _extract_features(examples_df, fold_lexicons).toArrow().sort_by("digest")
        )
    features = np.column_stack(
        [feature_table[name].to_numpy() for name in FEATURE_NAMES]
    )
    labels = feature_table["toxic"].to_numpy()
    folds = feature_table["fold"].to_numpy()
    trees = BoostedTrees.fit(features, labels)
    margins = trees.margins(features)
    for held_out in (folds == fold for fold in range(_FOLDS)):
        if held_out.any() and not held_out.all():
            margins[held_out] = BoostedTrees.fit(
                features[~held_out], labels[~held_out]
            ).margins(features[held_out])
    return ToxicityModel(lexicon, trees, IsotonicCalibration.fit(margins, labels))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1]. Null or empty texts score 0, as do all without a model."""
    if model is None:
        return docs_df.select("doc_id", F.lit(0.0).alias("score"))
    broadcast_model = send_to_executors(docs_df.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(
            broadcast_model.value.scores(texts) * (np.diff(texts.bounds) > 0)
        ),
        "double",
    )
    return docs_df.select("doc_id", score.alias("score"))


def _sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels_df = (
        labels_df.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels_df = (
        sample_by_hash(valid_labels_df, id_hash, 2 * max_examples)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    return materialize(
        docs_df.select("doc_id", to_utf8_bytes().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        # Keep one text per id so that duplicate ids cannot push the sample above max_examples.
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("digest", F.xxhash64("text"))
        .withColumn("fold", F.pmod("digest", F.lit(_FOLDS)))
    )


def _fit_lexicons(examples_df: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples."""

    def build_term_stats(held_out_fold: int) -> Column:
        n_toxic, n_clean = (
            F.expr(f"sum(if(fold != {held_out_fold} and toxic = {label}, texts, 0))")
            for label in (1, 0)
        )
        toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
        evidence = n_toxic * F.log(toxic_rate / base_rate) + n_clean * F.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        is_informative = (
            toxic_rate >= max(TERM_TOXICITY_THRESHOLDS[-1], base_rate)
        ) & (evidence >= _MIN_EVIDENCE)
        return F.struct(
            toxic_rate.alias("share"),
            F.when(is_informative, evidence).otherwise(0.0).alias("evidence"),
        )

    term_stats = (
        examples_df.mapInArrow(
            _count_terms, "term bigint, fold bigint, toxic bigint, texts bigint"
        )
        .groupBy("term")
        .agg(F.array(*map(build_term_stats, range(_FOLDS + 1))).alias("versions"))
        .withColumn("evidence", F.array_max("versions.evidence"))
        .filter("evidence > 0")
        .toArrow()
    )
    hashes = term_stats["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    fields = term_stats["versions"].combine_chunks().flatten().flatten()
    toxic_rates, evidence = (
        field.to_numpy().reshape(-1, _FOLDS + 1)[order].T for field in fields
    )
    return [
        Lexicon(
            Vocabulary(hashes[order][fold_evidence > 0]),
            fold_rates[fold_evidence > 0],
            fold_evidence[fold_evidence > 0],
        )
        for fold_rates, fold_evidence in zip(toxic_rates, evidence, strict=True)
    ]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, as partial counts per chunk of examples."""
    for chunk, texts in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        groups = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        normalized = NormalizedWords(texts)
        hashes, word_idx = normalized.terms
        text_idx = normalized.words.owners[word_idx]
        term_text_keys = hashes + text_idx.view(np.uint64) * GOLDEN
        order = np.argsort(term_text_keys)
        unique_idx = order[run_start_mask(term_text_keys[order])]
        hashes = hashes[unique_idx].view(np.int64)
        groups = groups[text_idx[unique_idx]]
        for group in range(2 * _FOLDS):
            terms = np.sort(hashes[groups == group])
            run_starts, counts = find_runs(terms)
            fold, toxic = np.divmod(np.full(len(run_starts), group), 2)
            yield pa.record_batch(
                {
                    "term": terms[run_starts],
                    "fold": fold,
                    "toxic": toxic,
                    "texts": counts,
                }
            )


def _extract_features(
    examples_df: DataFrame, fold_lexicons: list[Lexicon]
) -> DataFrame:
    broadcast_lexicons = send_to_executors(examples_df.sparkSession, fold_lexicons)

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                for chunk, texts in iter_text_chunks(
                    [batch.filter(batch["fold"].to_numpy() == fold)]
                ):
                    features = dict(
                        zip(
                            FEATURE_NAMES,
                            build_feature_matrix(texts, lexicon).T,
                            strict=True,
                        )
                    )
                    yield pa.record_batch(
                        {name: chunk[name] for name in ("digest", "fold", "toxic")}
                        | features
                    )

    schema_fields = [
        "digest bigint",
        "fold bigint",
        "toxic int",
        *(f"{name} double" for name in FEATURE_NAMES),
    ]
    return examples_df.mapInArrow(featurize_partition, ", ".join(schema_fields))
