"""Byte-level BPE: encode texts as token ids, and decode ids back to text.

Both run in a single pass without a shuffle. Each task pre-tokenizes its partition in large chunks, and merges
the distinct uncached words of a chunk using one index of pair occurrences (see ``byte_pair_merges``).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.byte_pair_merges import Merges
from riskloom.llm.byte_pair_words import PreTokenizer
from riskloom.llm.texts import (
    TextBatch,
    to_binary_array,
    to_list_array,
    iter_text_chunks,
)

# Each applied merge rank has a fixed overhead per chunk, so chunks are as large as task memory allows.
_CHUNK_BYTES = 2**22
# Size limit of the per-task cache of token ids for words that occur more than once in a chunk.
_CACHE_BYTES = 2**23

# Tokenizer file settings that must be absent or disabled.
_UNSUPPORTED_SETTINGS = {
    "model": (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ),
    "pre_tokenizer": ("add_prefix_space",),
    "added_tokens": ("single_word", "lstrip", "rstrip"),
}


def load_codec(spark: SparkSession, path: str) -> Codec:
    """Load a ``tokenizers`` file from any Spark-readable URI, or from a local path on the submitting machine."""
    if urlsplit(path).scheme:
        return Codec(json.loads(spark.read.text(path, wholetext=True).first().value))
    return Codec(json.loads(Path(path).read_bytes()))


def encode_texts(docs: DataFrame, codec: Codec, round_trip: bool = False) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and token ``ids``, without adding tokens, padding or truncating.

    Special token strings in a text are encoded as those tokens. Null and empty texts yield no ids, invalid UTF-8
    is replaced with U+FFFD, and duplicate rows are encoded separately. Overlapping identical pairs merge leftmost
    first. Runtime is linear in text and word length. ``round_trip`` adds a ``decoded`` column containing the text
    decoded from the ids in the same task.
    """
    broadcast_codec = send_to_executors(docs.sparkSession, codec)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            ids = broadcast_codec.value.encode(texts)
            decoded = (
                {"decoded": broadcast_codec.value.decode(ids).cast(pa.string())}
                if round_trip
                else {}
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **decoded})

    text = F.make_valid_utf8(F.col("text").cast("string")).cast("binary").alias("text")
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        encode_batches, schema
    )


def decode_ids(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null array is treated as empty. Null and unknown ids are skipped, and incomplete characters become U+FFFD.
    """
    broadcast_codec = send_to_executors(encoded_df.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    ids = F.coalesce(F.col("ids").cast("array<bigint>"), F.array())
    return encoded_df.select(
        "doc_id", F.make_valid_utf8(decode_udf(ids).cast("string")).alias("text")
    )


class Codec:
    """A byte-level BPE encoder and decoder, built from the vocabulary and merges of a parsed tokenizer file."""

    def __init__(self, config: Mapping[str, Any]):
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = Merges(
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                np.int64,
            )
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)

        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

        self._cutter = PreTokenizer(special_tokens)
        special_ids = pa.array(
            [np.int32(token_id).tobytes() for token_id in special_tokens.values()],
            pa.binary(),
        )
        self._known = pa.record_batch(
            {"word": pa.array(list(special_tokens), pa.binary()), "ids": special_ids}
        )

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must be valid UTF-8."""
        word_offsets = self._cutter.cuts(texts)
        words = to_binary_array(texts.data, word_offsets).dictionary_encode()
        is_repeated = np.bincount(words.indices, minlength=len(words.dictionary)) > 1
        packed_ids = TextBatch.of(
            self._ids_of(words.dictionary, is_repeated).take(words.indices)
        )
        ids = packed_ids.data.view(np.int32)
        return to_list_array(
            ids,
            np.diff(packed_ids.bounds[np.searchsorted(word_offsets, texts.bounds)])
            // ids.itemsize,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        empty_token_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_token_id).to_numpy()
        token_bytes = TextBatch.of(
            self._spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < empty_token_id),
                    flat_ids,
                    empty_token_id,
                )
            )
        )
        return to_binary_array(
            token_bytes.data,
            token_bytes.bounds[sizes_to_offsets(ids.value_lengths().fill_null(0))],
        )

    def _ids_of(self, words: pa.Array, is_repeated: np.ndarray) -> pa.Array:
        """Return the packed token ids of each distinct word, caching repeated words until the cache is full."""
        word_indices = pc.index_in(self._known["word"], words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        word_bytes = TextBatch.of(words.take(cache_misses))
        ids, counts = self._merges.apply(
            self._byte_ids[word_bytes.data], word_bytes.bounds
        )
        new_entries = pa.record_batch(
            {
                "word": words.take(cache_misses),
                "ids": to_binary_array(ids, sizes_to_offsets(counts)),
            }
        )

        packed_ids = pa.concat_arrays(
            [self._known["ids"].filter(word_indices.is_valid()), new_entries["ids"]]
        )
        if self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_batches(
                [self._known, new_entries.filter(is_repeated[cache_misses])]
            )
        return packed_ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    sections = {
        "model": [model],
        "pre_tokenizer": [pre_tokenizer],
        "added_tokens": config["added_tokens"],
    }
    unsupported = {
        name
        for section, names in _UNSUPPORTED_SETTINGS.items()
        for name in names
        for entry in sections[section]
        if entry.get(name)
    }
    if unsupported or config.get("normalizer"):
        raise ValueError(
            f"these settings of the tokenizer are not supported: {sorted(unsupported) or ['normalizer']}"
        )
