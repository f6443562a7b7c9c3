"""Vectorized pre-tokenization: split a batch of texts into the words within which BPE merges apply.

A word is a run of letters, digits or other symbols with an optional leading space; a run of whitespace; or an
English contraction. The last character of a whitespace run before a word joins that word or becomes its own word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.arrays import expand_list_indices
from riskloom.llm.texts import TextBatch

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# One representative character per character class.
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!", _SPACE: "\n"}
# Suffixes that follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CODE_POINTS = 0x110000


class PreTokenizer:
    """Finds word boundaries in valid UTF-8. Each special token is a single word and splits the surrounding text."""

    def __init__(self, special_tokens: Iterable[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.zeros(_CODE_POINTS, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes().ljust(256, b"\0")

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the start byte offset of each word, followed by the end offset of the batch."""
        data, raw_bytes = texts.data, texts.data.tobytes()
        special_spans = np.array(
            list(self._reserved_spans(raw_bytes, texts.bounds)), np.int64
        ).reshape(-1, 2)
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[texts.bounds] = is_segment_boundary[special_spans] = True

        char_classes = self._kinds_of_bytes(raw_bytes)
        is_word_start = is_segment_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        after_space = (
            np.flatnonzero(
                is_word_start[1:] & (char_classes == _SPACE) & ~is_segment_boundary[1:]
            )
            + 1
        )
        last_space = after_space - 1
        is_word_start[after_space] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation_byte
        is_word_start[last_space] = True

        _split_contractions(data, is_word_start, is_segment_boundary)
        span_indices, span_offsets = expand_list_indices(
            special_spans[:, 1] - special_spans[:, 0] - 1
        )
        is_word_start[special_spans[span_indices, 0] + 1 + span_offsets] = False
        return np.flatnonzero(is_word_start)

    def _reserved_spans(
        self, raw_bytes: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._reserved and self._reserved.search(raw_bytes):
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span()
                    for match in self._reserved.finditer(raw_bytes, start, end)
                )

    def _kinds_of_bytes(self, raw_bytes: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(raw_bytes, np.uint8)
        char_classes = np.frombuffer(raw_bytes.translate(self._ascii_kinds), np.uint8)
        if raw_bytes.isascii():
            return char_classes
        char_classes = char_classes.copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with ``tokenizers``, whose Unicode version may differ from Python's; cache results."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._kinds[code_point] = next(
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
        return self._kinds[code_points]


def _split_contractions(
    data: np.ndarray, is_word_start: np.ndarray, is_segment_boundary: np.ndarray
) -> None:
    """Move the word boundary past each contraction suffix that follows a word-initial apostrophe, in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_segment_boundary[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
