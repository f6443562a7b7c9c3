"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeated_bytes(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, for each text in order, the spans covered by previously seen substrings and the remaining bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(window)
        deduplicated = b"".join(
            data[run.start() : run.end()]
            for run in re.finditer(b"\x00+", duplicate_mask)
        )
        results.append(
            (
                [run.span() for run in re.finditer(b"\x01+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


def windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(windows(words, width)) or ({tuple(words)} if words else set())


def similarity_clusters(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return each text's shingle count, the lowest index in its connected component, and its link count."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    shingle_sets = [shingle_set(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    neighbors = [
        {
            other_id
            for other_id, overlap in Counter(
                other_id for shingle in shingles for other_id in inverted_index[shingle]
            ).items()
            if other_id != doc_id
            and denominator * overlap
            >= numerator * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        }
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    roots = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (len(shingle_sets[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in range(len(texts))
    ]


def contamination(
    texts: list[str | None], items: list[str | None], width: int, threshold: str
) -> set[tuple]:
    """Return (text index, item index, item shingle count, overlap) for pairs meeting the containment threshold."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\W_]+", re.sub("[぀-ヿ㐀-鿿]", r" \g<0> ", (text or "").lower())
        )

    numerator, denominator = Fraction(threshold).as_integer_ratio()
    shingles_by_item = [
        set(windows(words, min(width, len(words)) or 1))
        for words in map(tokenize, items)
    ]
    shingles_by_doc = [
        {shingle for size in range(width) for shingle in windows(words, size + 1)}
        for words in map(tokenize, texts)
    ]
    return {
        (doc_id, item_id, len(item_shingles), len(doc_shingles & item_shingles))
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        for item_id, item_shingles in enumerate(shingles_by_item)
        if item_shingles
        and denominator * len(doc_shingles & item_shingles)
        >= numerator * len(item_shingles)
    }


def quality_counts(text: str | None) -> dict[str, int | bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def bm25_top_k(
    docs: list[tuple[int | None, str | None]], query: str | None, k: int
) -> list[tuple]:
    """Score every document against the query and return the top ``k`` (id, BM25 score) pairs."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        )

    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := count_terms(text))
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = count_terms(query)
    scores = []
    for doc_id, counts in doc_term_counts:
        length_norm = 50 + 50 * counts.total() * n_documents // n_terms
        score = 0
        for term in query_terms.keys() & counts.keys():
            idf = math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            score += idf * (
                10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm)
            )
        scores += [(doc_id, score)] * (score > 0)
    return sorted(scores, key=lambda row: (-row[1], row[0] is None, row[0]))[:k]
