"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ne ru sa te vo zu pé dö gra".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row id tie host count score rank length offset words spans kept bucket digest size hash".split()


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random text in which word sequences rarely repeat."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` random word replacements."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a DataFrame of documents, out of order across partitions. Ids start at 0 unless ``doc_id`` is given."""
    columns = {
        "doc_id": range(len(texts)),
        "lang": ["xx"] * len(texts),
        "source": ["site"] * len(texts),
        **overrides,
    }
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        columns["doc_id"],
        texts,
        columns["lang"],
        columns["source"],
        lengths,
        strict=True,
    )
    return create_small_df(spark, list(rows)[::-1], DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.lit(1).alias("a.b"),
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect the rows sorted by ``id_col``, with nulls last."""
    return df.toArrow().sort_by(id_col).to_pylist()
