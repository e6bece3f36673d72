"""Utilities for splitting a batch of texts into a flat array of words."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swellframe.llm.arrays import to_byte_buffer, lengths_to_offsets, find_true_runs
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# All non-alphanumeric ASCII characters, for use inside a regex character class.
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


class SplitTexts(NamedTuple):
    """Flattened binary ``words``, per-text offsets (see `lengths_to_offsets`) and each word's exclusive end byte."""

    words: pa.Array
    offsets: np.ndarray
    byte_ends: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.n_words)


def split_on_separators(texts: pa.Array, separators: str) -> SplitTexts:
    """Split texts on the ASCII characters in the regex character class ``separators``. Texts must be non-null."""
    is_separator = np.zeros(256, bool)
    is_separator[
        [
            match.start()
            for match in re.finditer(f"[{separators}]".encode(), bytes(range(128)))
        ]
    ] = True
    data, offsets = to_byte_buffer(texts)
    in_word = ~is_separator.take(data)
    starts, ends = find_true_runs(in_word, offsets)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return SplitTexts(words, np.searchsorted(starts, offsets), ends)


def split_lowercase_words(texts: pa.Array) -> SplitTexts:
    """Lowercase ASCII letters and split texts into runs of letters, digits and non-ASCII characters."""
    return split_on_separators(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, assigned in order of first occurrence."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
