"""Text batches stored as flat UTF-8 buffers, for vectorized word splitting and hashing without a Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    expand_list_indices,
    mix_hash64,
    owners,
    find_runs,
)

# Intermediate arrays can use up to 100 times the memory of the input text.
CHUNK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[str | bytes | None]) -> TextBatch:
        """Create a batch from strings or byte strings, treating nulls as empty."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        buffer = self.data.tobytes()
        return (buffer[start:end] for start, end in pairwise(self.bounds.tolist()))

    def decoded(self) -> list[str]:
        """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self]

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        lookup = np.zeros(256, bool)
        lookup[list(characters)] = True
        return np.frombuffer(self.data.tobytes().translate(lookup.tobytes()), bool)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def alphanumeric(self) -> np.ndarray:
        """Return a mask of alphanumeric bytes, including all non-ASCII except the common punctuation blocks."""
        data = self.data
        is_alnum = (
            ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        )
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            is_alnum.put(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
                False,
                mode="clip",
            )
        return is_alnum

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Split each text into maximal runs of ``word_mask`` bytes. By default, split on ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.data != 0x20) & (self.data - 0x09 > 4)
        continues = np.zeros(len(word_mask) + 1, bool)
        continues[1:-1] = word_mask[1:] & word_mask[:-1]
        continues[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues[:-1])
        ends = np.flatnonzero(word_mask & ~continues[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian integer."""
        return np.ndarray(
            len(self.data),
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, eight bytes at a time. Ranges must be non-empty."""
        block_counts = (ends - starts + 7) >> 3
        range_idx, block_idx = expand_list_indices(block_counts)
        offsets = starts[range_idx] + 8 * block_idx
        remaining = ends[range_idx] - offsets
        block_hashes = mix_hash64(
            (self.octets()[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN
        )
        return np.diff(
            np.cumsum(block_hashes)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
        )


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
    positions = np.arange(len(word_hashes)) + (width - 1) * owners(word_counts)
    padded = np.zeros(
        len(word_hashes) + (width - 1) * (len(word_counts) + 1), np.uint64
    )
    padded[positions] = word_hashes
    combined = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        combined *= GOLDEN
        combined += padded[shift : shift + len(combined)]
    return mix_hash64(combined[positions])


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating nulls as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def iter_chunk_ranges(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the row offset and row count of each chunk of about ``chunk_bytes`` bytes. Texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, counts = find_runs(sizes_to_offsets(lengths)[:-1] // chunk_bytes)
    return zip(starts.tolist(), counts.tolist(), strict=True)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield chunks of rows with about ``chunk_bytes`` of text, each with its ``text`` column as a ``TextBatch``."""
    for batch in batches:
        for offset, length in iter_chunk_ranges(batch["text"], chunk_bytes):
            chunk = batch.slice(offset, length)
            yield chunk, TextBatch.of(chunk["text"])


def map_texts(
    func: Callable[[TextBatch], pa.Array], return_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(TextBatch.of(texts.slice(*chunk_range)))
                for chunk_range in iter_chunk_ranges(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and projections and re-evaluate it.
    return text_udf.asNondeterministic()(to_utf8_bytes(text_col))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
