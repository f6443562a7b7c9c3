"""Queries that run each operator on a directory of corpus tables and report row-level results.

The directory contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Where an operator returns texts or token ids, its report includes a digest of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import encode_texts, load_codec
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.html_templates import extract_main_text
from riskloom.llm.jaccard import cluster_near_duplicates
from riskloom.llm.language import fit_language_model, identify_language
from riskloom.llm.lexical_search import rank_documents
from riskloom.llm.licences import fit_licence_model, scan_licences
from riskloom.llm.packing import pack_pieces
from riskloom.llm.quality import evaluate_quality
from riskloom.llm.repeats import remove_repeated_substrings
from riskloom.llm.secret_scan import BASE_RULES, find_secrets
from riskloom.llm.tokens import tokenize
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.llm.whitening import fit_whitening, identity_error, whiten
from riskloom.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
# Scale factor and offset used to convert embeddings to fixed point before whitening.
FIXED_POINT_STEPS = 1024
FIXED_POINT_OFFSET = 100_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def token_pieces(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = files.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize(docs_df, path, END_OF_DOCUMENT_ID)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by dropping every 100-byte substring that has an earlier occurrence."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per document and item."""
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, without menus, ads and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the rules."""
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _id_checksum() % 3 == 1
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, with the paragraphs that state a licence."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(docs_df, fit_licence_model(docs_df))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its ids."""
    pieces_df = token_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pack_pieces(pieces_df, finish=lambda df: df.select(columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fifth."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _id_checksum() % 5 == 0
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        width=3,
        threshold=0.9,
        count_links=False,
    )


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
        k=50,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid embeddings to fixed point and whiten them onto the top eight components, with fit diagnostics.

    ``deviation`` is the squared distance from the mean times the squared row count. It is exact, or null if it
    overflows 64 bits. A vector is invalid if any of its elements does not fit in 64 bits.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + FIXED_POINT_OFFSET)

    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("x")
    )
    model = fit_whitening(vectors_df, 8, "x")
    n_rows = F.lit(model.n_rows).cast("bigint")

    def center_and_scale(value: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(n_rows, F.coalesce(value, F.lit(0))), total
        )

    centered = F.zip_with(
        "x",
        F.array(*(F.lit(str(total)).try_cast("bigint") for total in model.sums)),
        center_and_scale,
    )
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return (
        whiten(vectors_df, model, "x")
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n_rows.alias("n"),
            "deviation",
            "whitened",
            F.lit(model.explained.tolist())
            .cast("array<double>")[F.col("place")]
            .alias("explained"),
            F.lit(identity_error(vectors_df, model, "x")).alias("identity_error"),
        )
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the text decoded from them."""
    codec = load_codec(
        spark,
        files.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE),
    )
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), codec, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))
