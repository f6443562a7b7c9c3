"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.llm.arrays import sizes_to_offsets, owners, find_runs, softmax
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.texts import (
    TextBatch,
    to_utf8_bytes,
    map_texts,
    iter_text_chunks,
    to_struct_array,
)

UNDETERMINED = "und"

_HAS_LETTER = r"text rlike r'\p{L}'"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sized so that the weights gathered for one chunk fit in the CPU cache.
_WEIGHTS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class CharacterNgrams:
    """Lowercased character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def buckets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's text index and, per n-gram length, the bucket of the n-gram starting there.

        N-grams that would cross the end of their text are assigned the padding bucket ``2 ** bits``.
        """
        padded_texts = [f" {text.lower()} " for text in texts.decoded()]
        code_points = np.frombuffer(
            "".join(padded_texts).replace("\n", " ").encode("utf-32-le"), np.uint32
        )
        lengths = np.array([len(text) for text in padded_texts])
        ends = sizes_to_offsets(lengths)[1:]
        hashes = np.zeros(len(code_points), np.uint32)
        buckets = np.empty((self.longest, len(code_points)), np.intp)
        for offset, bucket_ids in enumerate(buckets):
            hashes ^= hashes >> 15
            hashes += np.roll(code_points, -offset)
            hashes *= _HASH_MULTIPLIER
            bucket_ids[:] = hashes >> (32 - self.bits)
            for offset_from_end in range(1, offset + 1):
                bucket_ids[ends - np.minimum(offset_from_end, lengths)] = 2**self.bits
        return owners(lengths), buckets


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a bucket-by-language matrix of log probabilities (zero for the padding bucket)."""

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: TextBatch) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        text_indices, buckets = self.ngrams.buckets(texts)
        scores = np.tile(self.log_priors, (len(texts), 1))
        step = _WEIGHTS_PER_CHUNK // len(self.languages) + 1
        for start in range(0, len(text_indices), step):
            run_starts, _ = find_runs(text_indices[start : start + step])
            weights = sum(
                self.log_probabilities.take(ids, axis=0)
                for ids in buckets[:, start : start + step]
            )
            scores[text_indices[start + run_starts]] += np.add.reduceat(
                weights.astype(float), run_starts
            )
        return softmax(scores)


def fit_language_model(
    docs: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on rows with a letter in ``text`` and a non-null ``lang``. Duplicate rows are each counted.

    Each task pre-aggregates its counts, so the shuffle and the model hold at most ``max_languages`` values per
    bucket regardless of corpus size. More languages raise ``ModelError``. Empty input gives a model with no languages.
    """
    labelled = (
        docs.select(F.col("lang").cast("string"), "text")
        .filter("lang is not null")
        .filter(_HAS_LETTER)
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ModelError(f"the documents have more than {max_languages} languages")
    languages = list(doc_counts)
    n_buckets = 2**ngrams.bits
    totals = (
        labelled.select("lang", to_utf8_bytes().alias("text"))
        .mapInArrow(
            partial(_count_by_language, ngrams, languages), "cell bigint, count double"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), n_buckets), smoothing)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    log_probabilities = np.pad(np.log(likelihoods).T, [(0, 1), (0, 0)]).astype(
        np.float32, order="C"
    )
    return LanguageModel(
        ngrams, languages, np.log(priors / priors.sum()), log_probabilities
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language as ``lang_pred``, and its probability as ``score`` for each row.

    Ties are broken by language name, ascending. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if the model has no languages.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = send_to_executors(docs.sparkSession, model)

    def predict_language(texts: TextBatch) -> pa.Array:
        posteriors = broadcast_model.value.posteriors(texts)
        labels = pa.array(broadcast_model.value.languages).take(
            posteriors.argmax(axis=1)
        )
        return to_struct_array(lang=labels, score=posteriors.max(axis=1))

    prediction = map_texts(predict_language, "lang string, score double")
    return docs.select(
        "doc_id", F.expr(_HAS_LETTER).alias("has_letter"), prediction.alias("guess")
    ).select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("guess.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def _count_by_language(
    ngrams: CharacterNgrams, languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    language_ids = {language: index for index, language in enumerate(languages)}
    stride = 2**ngrams.bits + 1
    totals = np.zeros(len(languages) * stride, np.int64)
    for chunk, texts in iter_text_chunks(batches):
        text_indices, buckets = ngrams.buckets(texts)
        buckets += np.array(
            [stride * language_ids[lang] for lang in chunk["lang"].to_pylist()]
        )[text_indices]
        np.add.at(totals, buckets.ravel(), 1)
    totals = totals.reshape(-1, stride)[:, :-1].ravel()
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": totals[nonzero_indices].astype(float)}
    )
