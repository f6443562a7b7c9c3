"""Licence detection using a paragraph classifier whose predictions are verified by template matching.

Logistic regression over word unigrams and bigrams predicts a paragraph's licence family, or unknown. It is trained
on augmented notices, with negated notices and corpus paragraphs as examples of the unknown class, and calibrated on
notices held out from an initial fit. A prediction is accepted only if the paragraph also contains most of the
n-grams of one of that family's notices.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import Vocabulary, run_start_mask, owners
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.frames import sample_by_hash
from riskloom.llm.licence_notices import (
    DENIALS,
    SENTENCE_TEMPLATES,
    HARD_NEGATIVES,
    NOTICE_VARIANTS,
)
from riskloom.llm.sparse_logistic import SparseLogisticRegression, SparseBinaryMatrix
from riskloom.llm.texts import (
    TextBatch,
    to_utf8_bytes,
    to_list_array,
    map_texts,
    ngram_hashes,
    to_struct_array,
)

UNKNOWN = "unknown"

_FINDINGS_SCHEMA = "array<struct<family: string, probability: double, similarity: double, start: bigint, end: bigint>>"
# Approximate number of training examples per class, and minimum number of variants per notice.
_EXAMPLES_PER_CLASS, _MIN_VARIANTS = 160, 4
# Every Nth notice is held out of the initial fit, along with all its variants, for calibration.
_CALIBRATION_STRIDE = 4
# Lines longer than this are assumed not to be hard-wrapped.
_WRAP_BYTES = 132


@dataclass(frozen=True)
class NoticeTemplates:
    """A notice-by-n-gram matrix in which each notice's n-grams have equal weights that sum to 1."""

    ngrams: Vocabulary
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, notices: Mapping[str, Sequence[str]]) -> NoticeTemplates:
        """Build templates from ``notices``. Family labels start at 1, as 0 is the unknown class."""
        texts = [
            notice for family_notices in notices.values() for notice in family_notices
        ]
        ngrams = Vocabulary(
            _hash_ngrams(
                TextBatch.of([*texts, *SENTENCE_TEMPLATES, *DENIALS, *HARD_NEGATIVES])
            )[1]
        )
        features = _build_feature_matrix(TextBatch.of(texts), ngrams)
        weights = np.zeros((len(texts), len(ngrams.hashes)))
        weights[features.rows, features.columns] = (
            1 / np.bincount(features.rows)[features.rows]
        )
        return cls(
            ngrams,
            owners([len(family_notices) for family_notices in notices.values()]) + 1,
            weights,
        )

    def similarities(
        self, features: SparseBinaryMatrix, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each notice's n-grams contained in each paragraph selected by ``row_indices``."""
        is_selected = np.isin(features.rows, row_indices)
        rows = np.searchsorted(row_indices, features.rows[is_selected])
        return (
            SparseBinaryMatrix(len(row_indices), rows, features.columns[is_selected])
            .times(self.shares)
            .round(9)
        )


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier and its notice templates. Model size depends only on the notices."""

    families: list[str]
    templates: NoticeTemplates
    classifier: SparseLogisticRegression

    def findings(
        self, texts: TextBatch, min_probability: float, min_similarity: float
    ) -> pa.Array:
        """Return, for each text, the list of paragraphs that meet both thresholds."""
        offsets = _paragraph_offsets(texts)
        features = _build_feature_matrix(
            TextBatch(texts.data, offsets), self.templates.ngrams
        )
        probabilities = self.classifier.probabilities(features)
        candidates = np.flatnonzero(1 - probabilities[:, 0] >= min_probability)
        labels = probabilities[candidates, 1:].argmax(axis=1) + 1
        is_same_family = self.templates.classes == labels[:, None]
        similarity = (
            self.templates.similarities(features, candidates) * is_same_family
        ).max(axis=1)
        is_confirmed = similarity >= min_similarity
        candidates = candidates[is_confirmed]
        labels = labels[is_confirmed]

        starts, ends = offsets[candidates], offsets[candidates + 1]
        ends -= texts.data[ends - 1] == ord("\n")
        text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
        text_start, start, end = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (texts.bounds[text_indices], starts, ends)
        )
        matches = to_struct_array(
            family=pa.array(self.families).take(labels),
            probability=probabilities[candidates, labels],
            similarity=similarity[is_confirmed].astype(float),
            start=start - text_start,
            end=end - text_start,
        )
        return to_list_array(matches, np.bincount(text_indices, minlength=len(texts)))


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICE_VARIANTS,
    max_background: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train on variants of ``notices``, with up to ``max_background`` hash-sampled paragraphs of ``docs`` as negatives.

    Sampled paragraphs may be of any length and are labelled unknown. Those that resemble a notice are excluded.
    If there are no background paragraphs, the unknown class is learned from the built-in sentences only.
    """
    templates = NoticeTemplates.of(notices)
    rng = random.Random(seed)
    sample = _sample_paragraph_features(docs, max_background, templates.ngrams)
    similarities = templates.similarities(
        _stack_examples(sample), np.arange(len(sample))
    )
    background = [
        features
        for features, scores in zip(sample, similarities, strict=True)
        if scores.max() < 0.75
    ]

    texts, labels, phrase_ids = zip(
        *_generate_examples([HARD_NEGATIVES, *notices.values()], rng), strict=True
    )
    examples = [
        (
            np.union1d(features, rng.choice(background))
            if background and rng.random() < 0.3
            else features
        )
        for features in _extract_feature_indices(
            TextBatch.of(texts), templates.ngrams
        ).to_numpy(zero_copy_only=False)
    ]
    examples += [*background, np.empty(0, int)]
    labels = np.pad(labels, (0, len(background) + 1))
    is_held_out = (
        np.append(phrase_ids, np.arange(len(background) + 1)) % _CALIBRATION_STRIDE == 0
    )

    def get_split(mask: np.ndarray) -> tuple[SparseBinaryMatrix, np.ndarray]:
        return _stack_examples(list(compress(examples, mask))), labels[mask]

    shape = len(notices) + 1, len(templates.ngrams.hashes)
    calibration = SparseLogisticRegression.fit(
        *get_split(~is_held_out), *shape
    ).calibration(*get_split(is_held_out))
    classifier = SparseLogisticRegression.fit(
        _stack_examples(examples), labels, *shape
    ).calibrated(*calibration)
    return LicenceModel([UNKNOWN, *notices], templates, classifier)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Classify every paragraph and return one row per document.

    Each line ends a paragraph unless it looks hard-wrapped, meaning it is short and ends mid-sentence.
    ``findings`` lists the paragraphs that state a licence with at least ``min_probability`` and match a template.
    Each has a ``family``, its ``probability``, the ``similarity`` to that family's closest notice, and ``start`` and
    ``end`` offsets in code points. The top-level ``licence``, ``probability`` and ``similarity`` come from the most
    probable finding (the first on a tie). Documents without findings, including null or empty texts, are ``unknown``
    with null probability and similarity.
    """
    broadcast_model = send_to_executors(docs.sparkSession, model)
    findings = map_texts(
        lambda texts: broadcast_model.value.findings(
            texts, min_probability, min_similarity
        ),
        _FINDINGS_SCHEMA,
    )
    best_position = F.array_position(
        "findings.probability", F.array_max("findings.probability")
    ).cast("int")
    return (
        docs.select("doc_id", findings.alias("findings"))
        .withColumn("best", F.get("findings", best_position - 1))
        .withColumn("licence", F.coalesce("best.family", F.lit(UNKNOWN)))
        .select("doc_id", "licence", "best.probability", "best.similarity", "findings")
    )


def _paragraph_offsets(texts: TextBatch) -> np.ndarray:
    """Return the start byte offset of each paragraph, followed by the end offset of the batch."""
    line_offsets = np.union1d(texts.bounds, np.flatnonzero(texts.data == ord("\n")) + 1)
    starts = line_offsets[:-2]
    ends = line_offsets[1:-1]
    last_pos = ends - 2 - (texts.data[ends - 2] == ord("\r"))
    last_byte = texts.data.take(last_pos, mode="clip")
    next_byte = texts.data[ends]
    is_mid_sentence = (
        ((last_byte | 0x20) - ord("a") < 26)
        | (last_byte - ord("0") < 10)
        | np.isin(last_byte, list(b",-"))
    )
    is_wrapped = (
        is_mid_sentence
        & (last_pos >= starts)
        & (ends - starts <= _WRAP_BYTES)
        & ~np.isin(next_byte, list(b"\r\n"))
    )
    return np.union1d(texts.bounds, ends[~is_wrapped])


def _sample_paragraph_features(
    docs: DataFrame, sample_size: int, ngrams: Vocabulary
) -> list[np.ndarray]:
    """Sample up to ``sample_size`` paragraphs and return their features.

    Features are extracted on the executors, so long paragraphs are never collected to the driver.
    """

    def featurize(texts: TextBatch) -> pa.Array:
        offsets = _paragraph_offsets(texts)
        return to_list_array(
            _extract_feature_indices(TextBatch(texts.data, offsets), ngrams),
            np.diff(np.searchsorted(offsets, texts.bounds)),
        )

    docs = sample_by_hash(docs, F.xxhash64("doc_id", to_utf8_bytes()), sample_size)
    paragraphs = docs.select(
        "doc_id", map_texts(featurize, "array<array<bigint>>").alias("own")
    )
    hashed = paragraphs.select("doc_id", F.posexplode("own")).select(
        F.xxhash64("doc_id", "pos").alias("draw"), "col"
    )
    return [
        np.array(row.col, int)
        for row in hashed.orderBy("draw", "col").limit(sample_size).collect()
    ]


def _generate_examples(
    class_phrases: Sequence[Sequence[str]], rng: random.Random
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(text, label, phrase_id)`` examples, augmented with random templates, word dropout and negation.

    Some are prefixed with a sentence from the unknown class, so that its words do not penalize an adjacent notice.
    """
    for phrase_id, (label, phrase) in enumerate(
        (label, text) for label, phrases in enumerate(class_phrases) for text in phrases
    ):
        for variant in range(
            max(_EXAMPLES_PER_CLASS // len(class_phrases[label]), _MIN_VARIANTS)
        ):
            words = phrase.split()
            if len(words) > 8 and rng.random() < 0.5:
                del words[rng.randrange(len(words))]
            template = rng.choice(SENTENCE_TEMPLATES) if variant else "{}"
            prefix = rng.choice(class_phrases[0]) * (variant % 2)
            yield f"{prefix} {template.format(' '.join(words))}", label, phrase_id
            if label and variant % 3 == 0:
                yield f"{prefix} {rng.choice(DENIALS).format(phrase)}", 0, phrase_id


def _extract_feature_indices(paragraphs: TextBatch, ngrams: Vocabulary) -> pa.Array:
    features = _build_feature_matrix(paragraphs, ngrams)
    return to_list_array(
        features.columns, np.bincount(features.rows, minlength=len(paragraphs))
    )


def _stack_examples(examples: Sequence[np.ndarray]) -> SparseBinaryMatrix:
    sizes = np.array([len(example) for example in examples], int)
    return SparseBinaryMatrix(
        len(examples), owners(sizes), np.concatenate([sizes[:0], *examples])
    )


def _hash_ngrams(paragraphs: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every word unigram and bigram, normalizing "licence" to "license"."""
    normalized = paragraphs.data.tobytes().lower().replace(b"licenc", b"licens")
    paragraphs = TextBatch(np.frombuffer(normalized, np.uint8), paragraphs.bounds)
    words = paragraphs.words(paragraphs.alphanumeric())
    paragraph_indices = words.owners
    unigrams = paragraphs.hashes(words.starts, words.ends)
    bigram_starts = np.flatnonzero(paragraph_indices[1:] == paragraph_indices[:-1])
    bigrams = ngram_hashes(unigrams, words.counts, 2)[bigram_starts]
    return np.concatenate(
        [paragraph_indices, paragraph_indices[bigram_starts]]
    ), np.concatenate([unigrams, bigrams])


def _build_feature_matrix(
    paragraphs: TextBatch, ngrams: Vocabulary
) -> SparseBinaryMatrix:
    paragraph_indices, hashes = _hash_ngrams(paragraphs)
    match_indices, columns = ngrams.find(hashes)
    packed_coords = np.sort(paragraph_indices[match_indices] << 32 | columns)
    packed_coords = packed_coords[run_start_mask(packed_coords)]
    return SparseBinaryMatrix(
        len(paragraphs), packed_coords >> 32, packed_coords & 0xFFFFFFFF
    )
