"""Exact top-k search within one document shard, using posting lists partitioned into blocks of similar documents.

Each posting list is clustered by the documents' impact vectors, and each block stores the element-wise maximum of its
vectors as a summary (based on Bruch et al., 2024). Summaries are not pruned or rounded, so their dot product with a
query is an upper bound on every score in the block. A block is skipped only if that bound is below the current k-th
best score.

Term ids are assigned rarest first, and a query traverses its posting lists in that order. A document is therefore first
seen in the list of its rarest query term and contains none of the earlier terms. A list's summaries can omit those
earlier coordinates, which keeps them small and their bounds tight precisely for the long lists of common terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_DOCUMENTS = 12
# Number of upcoming query terms that a summary covers. Later terms are bounded by their shard-wide maximum.
MAX_SUMMARY_TERMS = 64
# Dimensionality of the random projection used to cluster documents.
_SKETCH_DIMENSIONS = 32


@dataclass(frozen=True)
class Query:
    """Term ids in ascending order, and their positive integer weights."""

    terms: np.ndarray
    weights: np.ndarray


class TopKResults:
    """The top ``k`` documents seen so far for one query, ordered by descending score and then ascending id."""

    def __init__(self, k: int):
        self._k = k
        self.doc_ids = self.scores = np.empty(0, np.int64)
        self.least_score = 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the candidate documents into the results, keeping the top ``k``."""
        meets_threshold = scores >= self.least_score
        if meets_threshold.any():
            doc_ids = np.append(self.doc_ids, doc_ids[meets_threshold])
            scores = np.append(self.scores, scores[meets_threshold])
            top_indices = np.lexsort((doc_ids, -scores))[: self._k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
            if len(top_indices) == self._k:
                self.least_score = int(self.scores[-1])


class QueryGroup:
    """Queries that share an index. Their term ids are remapped to positions in ``vocabulary``."""

    def __init__(self, queries: Sequence[Query]):
        self.vocabulary, first_indices = np.unique(
            np.concatenate([query.terms for query in queries]), return_index=True
        )
        self.weights = np.concatenate([query.weights for query in queries])[
            first_indices
        ]
        self.queries = [
            Query(np.searchsorted(self.vocabulary, query.terms), query.weights)
            for query in queries
        ]
        summary_terms = defaultdict(list)
        for query in self.queries:
            for position, term in enumerate(query.terms.tolist()):
                summary_terms[term].append(
                    query.terms[position : position + MAX_SUMMARY_TERMS]
                )
        # Map each term to the coordinates that its posting list's block summaries must store.
        self.coordinates = {
            term: np.unique(np.concatenate(parts)).astype(np.int32)
            for term, parts in summary_terms.items()
        }


@dataclass(frozen=True)
class BlockedPostingList:
    """A term's documents, their block assignments, and the per-block maximum impacts on the term's coordinates."""

    documents: np.ndarray
    blocks: np.ndarray
    summaries: np.ndarray


class ShardIndex:
    """A shard's blocked posting lists. ``impacts`` has one row per document and one column per term of the group."""

    def __init__(self, group: QueryGroup, doc_ids: np.ndarray, impacts: np.ndarray):
        self._group = group
        self._doc_ids = doc_ids
        self._impacts = impacts
        self._maxima = impacts.max(axis=0, initial=0)
        projection = np.random.default_rng(0).standard_normal(
            (len(group.weights), _SKETCH_DIMENSIONS), np.float32
        )
        sketches = impacts.astype(np.float32) @ (
            projection * group.weights[:, None].astype(np.float32)
        )
        self._sketches = sketches / np.linalg.norm(
            sketches, axis=1, keepdims=True
        ).clip(1)
        has_term = np.ascontiguousarray((impacts > 0).T)
        self.lists = {
            term: self._blocked(np.flatnonzero(has_term[term]), group.coordinates[term])
            for term in np.flatnonzero(self._maxima).tolist()
        }

    def search(self, query: Query, top_k: TopKResults) -> int:
        """Score the documents of every block that could improve ``top_k``, update it, and return the number scored."""
        is_unscored = np.ones(len(self._doc_ids), bool)
        suffix_bounds = np.cumsum((query.weights * self._maxima[query.terms])[::-1])[
            ::-1
        ]
        tail_bounds = [
            *suffix_bounds[MAX_SUMMARY_TERMS:].tolist(),
            *[0] * MAX_SUMMARY_TERMS,
        ]
        for position, term in enumerate(query.terms.tolist()):
            if (postings := self.lists.get(term)) is None:
                continue
            term_slice = slice(position, position + MAX_SUMMARY_TERMS)
            columns = self._group.coordinates[term].searchsorted(
                query.terms[term_slice]
            )
            upper_bounds = (
                postings.summaries.take(columns, axis=1) @ query.weights[term_slice]
                + tail_bounds[position]
            )
            is_candidate = upper_bounds >= top_k.least_score
            doc_indices = postings.documents[
                is_candidate[postings.blocks] & is_unscored[postings.documents]
            ]
            if len(doc_indices):
                is_unscored[doc_indices] = False
                top_k.offer(
                    self._doc_ids[doc_indices],
                    self._vectors(doc_indices, query.terms) @ query.weights,
                )
        return len(is_unscored) - np.count_nonzero(is_unscored)

    def _blocked(
        self, doc_indices: np.ndarray, coordinates: np.ndarray
    ) -> BlockedPostingList:
        """Cluster a posting list into blocks by nearest centroid, using evenly spaced documents as the centroids."""
        blocks = np.zeros(len(doc_indices), np.intp)
        starts = [0]
        if len(doc_indices) > BLOCK_DOCUMENTS:
            sketches = self._sketches[doc_indices]
            cluster_ids = (sketches @ sketches[::BLOCK_DOCUMENTS].T).argmax(axis=1)
            order = cluster_ids.argsort()
            doc_indices = doc_indices[order]
            is_block_start = np.diff(cluster_ids[order], prepend=-1) > 0
            blocks = is_block_start.cumsum() - 1
            starts = np.flatnonzero(is_block_start)
        return BlockedPostingList(
            doc_indices,
            blocks,
            np.maximum.reduceat(self._vectors(doc_indices, coordinates), starts),
        )

    def _vectors(self, doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return self._impacts.take(doc_indices[:, None] * self._impacts.shape[1] + terms)
