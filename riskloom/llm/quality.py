"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail a rule, its other documents are likely to be low quality too. Each host's
failure rate is shrunk towards the mean by a beta prior fitted across all hosts, so that a few bad documents do
not get a small host rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import GOLDEN, count_true_per_list, expand_list_indices
from riskloom.llm.frames import document_key, materialize, without
from riskloom.llm.hosts import extract_host
from riskloom.llm.texts import (
    TextBatch,
    WordSpans,
    map_texts,
    ngram_hashes,
    to_struct_array,
)
from riskloom.operators.skew import skew_join

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_REPEAT_WINDOW_WORDS = 3
# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``max_host_failure_rate`` applies to hosts, and the others to individual documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.6

    def base_failed(self) -> Column:
        """Return whether a text is too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether a text fails any rule."""
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Compute quality metrics for each document, and mark it as kept unless it fails a rule or its host is rejected.

    ``source_col`` is the column holding the hostname or a URL. Words are split on ASCII whitespace. Each output
    row has ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``, the number of words covered by trigrams that occur more than once in the text;
    - ``base_failed`` and ``rule_failed``; ``host``, ``host_failure_rate`` and ``host_rejected``; ``kept``.

    A null text has no words and fails. A document without a host is evaluated on the document rules alone and has
    a null failure rate. Duplicate rows each count towards their host's failure rate.
    """
    return _apply_quality_rules(docs_df, rules, source_col).drop("key")


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    return without(
        docs_df,
        materialize(
            _apply_quality_rules(docs_df, rules, source_col)
            .filter("not kept")
            .select("key")
        ),
    )


def evaluate_hosts(metrics_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each non-null ``host`` with its posterior mean ``rule_failed`` rate and whether that exceeds the limit."""
    host_counts_df = materialize(
        metrics_df.filter("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("rule_failed").alias("failures"))
    )
    alpha, beta = fit_beta_prior(host_counts_df)
    rate = (F.col("failures") + alpha) / (F.col("n") + alpha + beta)
    return host_counts_df.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_rejected"),
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates (``failures`` out of ``n``) by the method of moments.

    Hosts are weighted equally, so a very large one does not dominate the prior. The expected sampling variance
    is subtracted from the observed variance.
    """
    rate = F.col("failures") / F.col("n")
    mean, variance, sampling_share = host_counts_df.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, strength = _PRIOR_STRENGTH_RANGE
    if 0 < mean < 1 and sampling_share < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_share) / (
            1 - sampling_share
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules, source_col: str
) -> DataFrame:
    counts = map_texts(_count, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    metrics_df = materialize(
        docs_df.select(
            "doc_id",
            document_key(),
            extract_host(source_col).alias("host"),
            counts.alias("counts"),
        )
        .select("doc_id", "key", "host", "counts.*")
        .withColumns(
            {"base_failed": rules.base_failed(), "rule_failed": rules.failed()}
        )
    )
    host_quality_df = evaluate_hosts(metrics_df, rules.max_host_failure_rate)
    return (
        skew_join(metrics_df, host_quality_df, "host", spread_by="key")
        .fillna({"host_rejected": False})
        .select(
            "doc_id",
            "key",
            *COUNT_COLUMNS,
            "base_failed",
            "rule_failed",
            *host_quality_df.columns,
        )
        .withColumn("kept", ~F.col("rule_failed") & ~F.col("host_rejected"))
    )


def _count(texts: TextBatch) -> pa.Array:
    words = texts.words()
    is_space_or_continuation = texts.among(b" \t\n\v\f\r") | (texts.data & 0xC0 == 0x80)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(texts.bounds)
        - count_true_per_list(is_space_or_continuation, texts.bounds),
        n_symbols=count_true_per_list(texts.among(SYMBOLS), texts.bounds),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=count_true_per_list(
            _repeated_window_mask(texts, words), words.bounds
        ),
    )


def _repeated_window_mask(texts: TextBatch, words: WordSpans) -> np.ndarray:
    text_indices, positions = expand_list_indices(
        np.maximum(words.counts - _REPEAT_WINDOW_WORDS + 1, 0)
    )
    window_starts = words.bounds[text_indices] + positions
    window_hashes = ngram_hashes(
        texts.hashes(words.starts, words.ends), words.counts, _REPEAT_WINDOW_WORDS
    )[window_starts]
    window_hashes += text_indices.view(np.uint64) * GOLDEN
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.starts), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return mask
