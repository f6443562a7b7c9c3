"""Training data pipeline: filter, deduplicate, decontaminate, redact and pack raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input schema. Every stage supports empty input, extra
columns with arbitrary names, and texts of any length without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.frames import materialize_with_cleanup
from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.packing import pack_pieces
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import read_corpus_table, token_pieces
from riskloom.llm.secret_scan import redact_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail.

    Null and empty texts always fail. Long texts are evaluated in full, duplicate rows get the same result,
    and documents with a null source are exempt from the source-level filter.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Long texts are compared in full. Null and empty texts never match and are kept. Null ids sort last. Ties between
    rows with the same id and text are broken by keeping the row whose JSON serialization sorts first.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Items match anywhere in a long text. Null and empty texts never match, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars`` if the column is present.

    Long texts are scanned in full, in linear time. All rows are kept, including duplicates, and null texts stay null.
    """
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token id pieces into sequences of 2,048 tokens, returning each piece with its checksum and position.

    A null or empty text yields only the end-of-text id. Long texts are split into pieces, and duplicate rows are
    packed separately.
    """
    return pack_pieces(
        token_pieces(docs),
        finish=lambda pieces: pieces.withColumn("ids_crc32", F.crc32("ids")),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
