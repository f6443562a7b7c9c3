"""Exact BM25 ranking of all documents against a set of query texts, using integer arithmetic.

The index is sharded by document, so even a term found in every document creates no hot key, and neither texts nor
postings are shuffled. The first pass counts query terms in each text and aggregates their document frequencies. The
second pass searches one shard at a time using ``posting_blocks``. Only each task's top-k rows are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, owners, find_runs
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.frames import NULL_ID, materialize_with_cleanup, materialize
from riskloom.llm.posting_blocks import Query, QueryGroup, TopKResults, ShardIndex
from riskloom.llm.texts import (
    TextBatch,
    to_utf8_bytes,
    to_binary_array,
    to_list_array,
    map_texts,
    iter_text_chunks,
)
from riskloom.operators.frames import union_all
from riskloom.operators.skew import skew_join

# Approximate total terms in a batch of queries that is broadcast and searched together. More terms need extra passes.
BATCH_TERMS = 2**18
# Approximate total terms in a group of queries that shares one shard index.
GROUP_TERMS = 2**13
# Maximum documents per shard, and maximum cells in a shard's impact matrix.
SHARD_DOCUMENTS, SHARD_CELLS = 2**13, 2**24

_CHUNK_BYTES = 2**21
# Number of salt buckets per query in the first stage of merging the tasks' top-k rows.
_MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: term-frequency saturation ``k1`` in tenths and length normalization ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus statistics for BM25: the number of documents with at least one term, and their total term count."""

    n_documents: int
    n_terms: int
    scoring: BM25Params

    def weight(self, doc_freq: int) -> int:
        return math.floor(
            1000 * math.log((2 * self.n_documents + 2) / (2 * doc_freq + 1))
        )

    def impacts(self, counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        k1 = self.scoring.k1_tenths
        b = self.scoring.b_percent
        length_norms = 100 - b + b * doc_lengths * self.n_documents // self.n_terms
        return 10**9 * counts // (1000 * counts + k1 * length_norms)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, scoring: BM25Params | None = None
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each row of ``items`` (``item_id`` and ``text``).

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A term found
    in ``df`` of the ``N`` documents that have terms gets the IDF weight ``floor(1000 * ln((N + 1) / (df + 0.5)))``.
    The score is the sum, over the item's distinct terms, of that weight times the BM25 TF factor in millionths.

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by ascending id, nulls last.
    Texts are never truncated. Null or empty texts have no terms and produce no rows. Duplicate documents are each
    counted and ranked, while duplicate items are deduplicated. Items with the same id but different texts are
    ranked separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = docs.sparkSession
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
    texts = docs.select(doc_id.alias("doc_id"), to_utf8_bytes().alias("text"))

    def search() -> DataFrame:
        queries = materialize(_build_queries(items))
        n_batches = math.ceil(
            (queries.agg(F.sum(F.size("terms"))).first()[0] or 1) / BATCH_TERMS
        )
        batches = (
            queries.filter(F.pmod(F.xxhash64("query"), F.lit(n_batches)) == i)
            for i in range(n_batches)
        )
        search_batch = partial(_search_query_batch, texts, k, scoring or BM25Params())
        top_hits = union_all(
            materialize_with_cleanup(spark, partial(search_batch, batch))
            for batch in batches
        )
        item_hits = skew_join(
            top_hits,
            queries.select("query", "item_id"),
            "query",
            spread_by="rank",
            how="inner",
        )
        return item_hits.select(
            "item_id",
            "rank",
            F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id"),
            "score",
        )

    return materialize_with_cleanup(spark, search)


def _build_queries(items: DataFrame) -> DataFrame:
    terms = map_texts(
        lambda texts: to_list_array(*_extract_terms(texts)), "array<binary>"
    )
    return (
        items.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            F.md5(F.to_json(F.struct("*"))).alias("query"),
            F.array_distinct(terms).alias("terms"),
        )
        .filter("size(terms) > 0")
    )


def _extract_terms(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the term count of each text."""
    texts = texts.lowered()
    is_term_byte = (
        (texts.data - ord("a") < 26)
        | (texts.data - ord("0") < 10)
        | (texts.data >= 0x80)
    )
    words = texts.words(is_term_byte)
    return (
        to_binary_array(
            texts.data[is_term_byte], sizes_to_offsets(words.ends - words.starts)
        ),
        words.counts,
    )


def _search_query_batch(
    texts: DataFrame, k: int, scoring: BM25Params, batch: DataFrame
) -> DataFrame:
    """Return ``query``, ``doc_id``, ``score`` and ``rank`` of the top-k documents for a bounded batch of queries."""
    broadcast = partial(send_to_executors, texts.sparkSession)
    queries = batch.select("query", "terms").toArrow().sort_by("query")
    terms = queries["terms"].combine_chunks()
    encoded_terms = terms.flatten().dictionary_encode()
    schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    term_counts = materialize(
        texts.mapInArrow(
            partial(_count_terms, broadcast(encoded_terms.dictionary)), schema
        )
    )

    corpus_stats = _CorpusStats(
        *term_counts.selectExpr("count_if(length > 0)", "sum(length)").first(), scoring
    )
    weights = np.zeros(len(encoded_terms.dictionary), np.int64)
    for term_id, doc_freq in (
        term_counts.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        weights[term_id] = corpus_stats.weight(doc_freq)
    query_terms = np.split(
        encoded_terms.indices.to_numpy(), sizes_to_offsets(terms.value_lengths())[1:]
    )[:-1]
    searcher = broadcast(
        _Searcher(
            queries["query"].combine_chunks(), query_terms, weights, corpus_stats, k
        )
    )

    hits = term_counts.filter("size(terms) > 0").mapInArrow(
        lambda batches: searcher.value.best_of(batches),
        "query string, doc_id bigint, score bigint",
    )
    return _top_k_per_group(
        _top_k_per_group(
            hits, k, F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_PARTITIONS))
        ),
        k,
    )


def _top_k_per_group(hits: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy("query", *partition_cols).orderBy(
        F.desc("score"), "doc_id"
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _count_terms(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length in terms and its term frequencies for the terms in ``vocabulary``."""
    for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        terms, doc_lengths = _extract_terms(texts)
        term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
        doc_term_pairs = np.sort((owners(doc_lengths) << 32 | term_ids)[term_ids >= 0])
        run_starts, counts = find_runs(doc_term_pairs)
        terms_per_doc = np.bincount(
            doc_term_pairs[run_starts] >> 32, minlength=len(texts)
        )
        flat_columns = {
            "terms": doc_term_pairs[run_starts].astype(np.int32),
            "counts": counts.astype(np.int32),
        }
        list_columns = {
            name: to_list_array(values, terms_per_doc)
            for name, values in flat_columns.items()
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "length": doc_lengths, **list_columns}
        )


class _Searcher:
    """Searches a partition for a batch of queries. Zero-weight terms cannot affect a score and are dropped."""

    def __init__(
        self,
        names: pa.Array,
        query_terms: list[np.ndarray],
        weights: np.ndarray,
        corpus_stats: _CorpusStats,
        k: int,
    ):
        self._names = names
        self._corpus = corpus_stats
        self._k = k
        terms_by_idf = np.argsort(-weights, kind="stable")
        self._rarity = np.argsort(terms_by_idf)
        remapped_terms = [
            np.sort(self._rarity[terms[weights[terms] > 0]]) for terms in query_terms
        ]
        queries = [
            Query(terms, weights[terms_by_idf[terms]]) for terms in remapped_terms
        ]
        starts, counts = find_runs(
            sizes_to_offsets([len(terms) for terms in remapped_terms])[:-1]
            // GROUP_TERMS
        )
        self._groups = [
            QueryGroup(queries[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]
        max_vocab_size = max([1, *(len(group.vocabulary) for group in self._groups)])
        self._shard_documents = max(
            min(SHARD_DOCUMENTS, SHARD_CELLS // max_vocab_size), 1
        )

    def best_of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's top-k documents per query. Score thresholds carry over between shards."""
        rankings = [
            [TopKResults(self._k) for _ in group.queries] for group in self._groups
        ]
        for shard in _rebatch(batches, self._shard_documents):
            for group, group_rankings, index in zip(
                self._groups, rankings, self._indexes(shard), strict=True
            ):
                for query, ranking in zip(group.queries, group_rankings, strict=True):
                    index.search(query, ranking)
        if results := [
            ranking for group_rankings in rankings for ranking in group_rankings
        ]:
            yield pa.record_batch(
                {
                    "query": self._names.take(
                        owners(np.array([len(ranking.scores) for ranking in results]))
                    ),
                    "doc_id": np.concatenate([ranking.doc_ids for ranking in results]),
                    "score": np.concatenate([ranking.scores for ranking in results]),
                }
            )

    def _indexes(self, shard: pa.RecordBatch) -> Iterator[ShardIndex]:
        doc_indices = owners(shard["terms"].value_lengths().to_numpy())
        terms = self._rarity[shard["terms"].flatten()]
        counts = np.asarray(shard["counts"].flatten(), np.int64)
        impacts = self._corpus.impacts(counts, shard["length"].to_numpy()[doc_indices])
        for group in self._groups:
            term_to_column = np.full(len(self._rarity), -1)
            term_to_column[group.vocabulary] = np.arange(len(group.vocabulary))
            in_vocabulary = term_to_column[terms] >= 0
            impact_matrix = np.zeros((len(shard), len(group.vocabulary)), np.int32)
            impact_matrix[
                doc_indices[in_vocabulary], term_to_column[terms[in_vocabulary]]
            ] = impacts[in_vocabulary]
            yield ShardIndex(group, shard["doc_id"].to_numpy(), impact_matrix)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of ``size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer
