"""Detect and redact credentials using a trigram index.

The index is sharded by document, as in code search engines: each task indexes the texts it reads, intersects
the posting lists required by a rule, and runs the rule's regex only on the candidate texts. No text is
shuffled. A rule without mandatory trigrams, such as a run of hex digits, is run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.llm.texts import TextBatch, to_utf8_bytes, iter_chunk_ranges
from riskloom.llm.trigrams import TrigramIndexer, regex_to_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Selects the leftmost non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{23,}"),
)
# Match a private key through its END line. If that is missing, match its header and base64 lines, regardless of quoting.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP, _KEY_CHARACTER = (
    r"""(?:[\s"',>#*]|\+(?=[\s"'])|\\++[nrt\s])*+""",
    r"(?:[A-Za-z0-9+/=]|\\++(?:/|u00))",
)
_KEY_LINE = rf"{_KEY_GAP}(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+|{_KEY_CHARACTER}{{16,}}+)"
_PRIVATE_KEY_PATTERN = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
    rf"|(?:{_KEY_LINE})++(?:{_KEY_GAP}{_KEY_CHARACTER}++)?)?"
)
# Published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY_PATTERN),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretSpan(NamedTuple):
    """The location of a detected secret, as code point offsets from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with the ``kind``, ``start`` and ``end`` of every full match.

    Spans are end-exclusive code point offsets, ordered by start and then by rule. Spans from different rules may
    overlap. Patterns use Python regex syntax with ASCII character classes. Null and empty texts have no spans,
    and duplicate rows are scanned independently. The built-in rules run in linear time on texts of any length.
    """
    spans = _scan_texts(
        rules,
        lambda _, spans_per_text: pa.array(spans_per_text, _SPANS_TYPE),
        from_arrow_type(_SPANS_TYPE).simpleString(),
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret, or group of overlapping or adjacent secrets, with ``mask``. Null texts stay null."""

    def redact_shard(
        texts: list[str], spans_per_text: list[list[SecretSpan]]
    ) -> pa.Array:
        redacted = [
            _mask_spans(text, spans, mask) if spans else None
            for text, spans in zip(texts, spans_per_text, strict=True)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(_scan_texts(rules, redact_shard, "string"), "text")
    )


def _scan_texts(
    rules: Sequence[SecretRule],
    build_result: Callable[[list[str], list[list[SecretSpan]]], pa.Array],
    return_type: str,
) -> Column:
    """Return a UDF column that scans each shard and applies ``build_result`` to its texts and their spans."""
    queries = [regex_to_trigram_query(rule.pattern) for rule in rules]
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    @F.arrow_udf(return_type)
    def scan_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexer = TrigramIndexer(queries)
        for shard in (
            TextBatch.of(batch.slice(*chunk_range))
            for batch in batches
            for chunk_range in iter_chunk_ranges(batch)
        ):
            index, texts = indexer.index(shard), shard.decoded()
            spans_per_text = [[] for _ in texts]
            for rule, query, pattern in zip(rules, queries, patterns, strict=True):
                for candidate in index.search(query).tolist():
                    spans_per_text[candidate] += (
                        SecretSpan(rule.kind, *match.span())
                        for match in pattern.finditer(texts[candidate])
                        if len(match[rule.group] or "") >= rule.min_length
                    )
            yield build_result(
                texts,
                [
                    sorted(spans, key=lambda span: span.start)
                    for spans in spans_per_text
                ],
            )

    return scan_shards(to_utf8_bytes())


def _mask_spans(text: str, spans: Sequence[SecretSpan], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if not parts or span.start > cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
