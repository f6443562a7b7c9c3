"""Tokenize documents and split the token ids into pieces that fit a training context window."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.arrays import sizes_to_offsets, expand_list_indices
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.texts import TextBatch, to_utf8_bytes, iter_text_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_CHUNK_BYTES = 2**22
# The cache stops growing at this size and never evicts, since common words are seen early.
_MAX_CACHED_WORDS = 800_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = (
    "It's one, two.  Ça va, Straße.\n\n\tx1, (3.5) l'été... 文字 ΟΔΟΣ, we'll. "
)


def tokenize(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and split into pieces of up to ``window`` ids.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text encodes to just ``end_id``, and
    duplicate rows are each encoded. The tokenizer adds no special tokens of its own. ``tokenizer_path`` is a URI
    in any store, or a local path on the machine that submits the job.
    """
    spark = docs_df.sparkSession
    if urlsplit(tokenizer_path).scheme:
        tokenizer_json = spark.read.text(tokenizer_path, wholetext=True).first().value
    else:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_encoder = send_to_executors(spark, CachingEncoder(tokenizer_json))

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, bounds = broadcast_encoder.value.encode(texts)
            doc_lengths = np.diff(bounds) + 1
            doc_idx, piece_idx = expand_list_indices(-(-doc_lengths // window))
            piece_lengths = np.minimum(
                window, doc_lengths[doc_idx] - piece_idx * window
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": piece_idx * window,
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": _to_binary_array(
                        np.insert(ids, bounds[1:], end_id),
                        sizes_to_offsets(piece_lengths),
                    ),
                }
            )

    return docs_df.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
    ).mapInArrow(tokenize_partition, PIECE_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided they do not depend on the surrounding words."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return (
            self._by_words(texts) if self._is_wordwise else self._whole(texts.decoded())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _is_wordwise(self) -> bool:
        """Whether the vocabulary has end-of-word tokens, and per-word and full-text encoding agree on a probe text."""
        return self._ends_word.any() and np.array_equal(
            self._by_words(TextBatch.of([_PROBE_TEXT]))[0],
            self._whole([_PROBE_TEXT])[0],
        )

    def _whole(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), sizes_to_offsets([len(ids) for ids in encoded])

    def _by_words(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        word_mask = ~texts.among(b" \t\n\v\f\r")
        words = texts.words(word_mask)
        word_bytes = texts.data[word_mask]
        word_offsets = sizes_to_offsets(words.ends - words.starts)
        # Split off a trailing period or comma, so that "word", "word." and "word," share one cache entry.
        last_byte_idx = word_offsets[1:][np.diff(word_offsets) > 1] - 1
        punctuation_idx = last_byte_idx[
            np.isin(word_bytes[last_byte_idx], list(b".,"))
            & (word_bytes[last_byte_idx - 1] - ord("a") < 26)
        ]
        split_offsets = np.sort(
            np.concatenate([word_offsets, punctuation_idx]), kind="stable"
        )
        dict_encoded = _to_binary_array(word_bytes, split_offsets).dictionary_encode()
        ids = TextBatch.of(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.data.view(TOKEN_ID_DTYPE),
            ids.bounds[np.searchsorted(split_offsets, word_offsets[words.bounds])]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        positions = pc.index_in(self._known["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_entries = pa.record_batch(
            {
                "word": words.take(miss_idx),
                "ids": self._encode_words(words.take(miss_idx)),
            }
        )
        ids = pa.concat_arrays(
            [self._known["ids"].filter(positions.is_valid()), new_entries["ids"]]
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known = pa.concat_batches([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Alphabetic words are joined, encoded together, then split at end-of-word tokens."""
        texts = TextBatch.of(words).decoded()
        ids_by_word = {}
        for alpha_words in batched(filter(str.isalpha, texts), _WORDS_PER_CALL):
            ids, _ = self._whole([" ".join(alpha_words)])
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(alpha_words):
                ids_by_word.update(
                    zip(
                        alpha_words,
                        TextBatch.of(_to_binary_array(ids, np.append(0, ends))),
                        strict=True,
                    )
                )
        for remaining_words in batched(
            [text for text in texts if text not in ids_by_word], _WORDS_PER_CALL
        ):
            ids_by_word.update(
                zip(
                    remaining_words,
                    TextBatch.of(_to_binary_array(*self._whole(remaining_words))),
                    strict=True,
                )
            )
        return pa.array([ids_by_word[text] for text in texts], pa.binary())


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
