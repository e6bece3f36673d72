"""Tokenize texts into words, each with its Unicode script and hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from swellframe.llm.arrays import (
    to_byte_buffer,
    dictionary_encode_slices,
    lengths_to_offsets,
    find_true_runs,
)
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The main code point ranges (inclusive) of widely used scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}

# Character class ids. The named scripts take the following ids, in the order listed above.
_SEPARATOR, MARK, _OTHER_SCRIPT = range(3)
N_CLASSES = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)

MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
N_FEATURES = 2**_FEATURE_BITS


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Per occurrence: ``start`` and ``end`` within its text, and ``which``, its dictionary index; ``offsets`` groups the
    occurrences by text. Per distinct word: ``length`` and ``script``; ``letters`` holds the concatenated code points.
    """

    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    which: np.ndarray
    letters: np.ndarray
    length: np.ndarray
    script: np.ndarray

    def features(self) -> Iterator[np.ndarray]:
        """Yield the distinct words' hashed n-grams for each n: one ending at each letter and one at the word's end."""
        offsets = lengths_to_offsets(self.length)
        symbols = np.insert(self.letters, offsets[1:], ord(" "))
        word_starts = offsets[:-1] + np.arange(len(self.length))
        ngram_hashes = np.zeros_like(symbols)
        for n in range(MAX_NGRAM_LENGTH):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[word_starts] = n << 24
            ngram_hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + symbols
            ) * np.uint32(0x9E3779B1)
            yield ngram_hashes >> (32 - _FEATURE_BITS)


class Alphabet:
    """Lookup tables for the character class and lowercase form of every code point."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._classes = np.zeros(len(all_chars), np.uint8)
        for pattern, char_class in ((r"\p{M}+", MARK), (r"\p{L}+", _OTHER_SCRIPT)):
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class
        for script, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in ranges:
                range_classes = self._classes[first : last + 1]
                range_classes[range_classes == _OTHER_SCRIPT] = script
        uppercase_chars = regex.findall(r"\p{Lu}", all_chars)
        # Higher code points have no lowercase mapping and are clipped to the last entry.
        self._to_lower = np.zeros(ord(uppercase_chars[-1]) + 2, np.int32)
        self._to_lower[list(map(ord, uppercase_chars))] = [
            ord(char.lower()[0]) - ord(char) for char in uppercase_chars
        ]

    def words(self, texts: pa.Array) -> Words:
        """Tokenize texts into lowercase runs of letters and marks. A mixed-script word gets its last listed script."""
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
        text_offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64))
        in_word = self._classes.take(code_points) != _SEPARATOR
        starts, ends = find_true_runs(in_word, text_offsets)
        word_chars = code_points[in_word]
        distinct, word_indices = dictionary_encode_slices(
            word_chars + self._to_lower.take(word_chars, mode="clip"),
            lengths_to_offsets(ends - starts),
        )
        data, byte_offsets = to_byte_buffer(distinct)
        letters = data.view("<u4")
        letter_offsets = byte_offsets // 4
        script = np.maximum.reduceat(self._classes.take(letters), letter_offsets[:-1])
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return Words(
            offsets,
            starts - text_starts,
            ends - text_starts,
            word_indices,
            letters,
            np.diff(letter_offsets),
            script,
        )
