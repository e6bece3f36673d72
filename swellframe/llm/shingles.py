"""Shingle (word n-gram) sets encoded as 64-bit tokens, with a global ordering that puts rare tokens first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from swellframe.llm.arrays import (
    to_byte_buffer,
    dictionary_encode_slices,
    splitmix64_mix,
    lengths_to_offsets,
    batch_slices_by_bytes,
    find_true_runs,
)
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# From high to low bits, a token packs its frequency level, shortness (inverted length) and hash, so numeric order is
# the global ordering. When frequency levels tie, the longer shingle is likely to be rarer.
_HASH_BITS = 54
_SHORTNESS_BITS = 6
_LEVEL_BITS = 4

# SQL for the frequency level of a ``token``.
TOKEN_LEVEL = f"int(shiftrightunsigned(token, {_HASH_BITS + _SHORTNESS_BITS}))"

_N_COUNTERS = 2**22
_N_STRIPES = 64


@dataclass(frozen=True)
class ShingleOrder:
    """Converts texts to sorted sets of ``n_words``-word shingles. ``levels`` has one byte per counter (2 ** 22)."""

    n_words: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct tokens of each text in ascending order.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n_words`` words
        yields one shingle, and a text with no words yields the empty set.
        """
        for batch_slice in batch_slices_by_bytes(texts):
            tokens, offsets = _hash_shingles(texts[batch_slice], self.n_words)
            tokens |= self.levels.take(_counter_indices(tokens)).astype(np.uint64) << (
                _HASH_BITS + _SHORTNESS_BITS
            )
            for start, end in pairwise(offsets.tolist()):
                sorted_tokens = np.sort(tokens[start:end])
                yield np.delete(
                    sorted_tokens,
                    np.flatnonzero(sorted_tokens[1:] == sorted_tokens[:-1]),
                )


def fit_shingle_order(texts: DataFrame, n_words: int) -> ShingleOrder:
    """Count the shingles of every ``text`` in a fixed-size sketch and assign levels by excess over the median count.

    Shingles can collide on a counter, so counts are approximate. This is safe: any ordering gives the same join result.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_COUNTERS, np.uint32)
        for batch in batches:
            for batch_slice in batch_slices_by_bytes(batch["text"]):
                np.add.at(
                    counts,
                    _counter_indices(
                        _hash_shingles(batch["text"][batch_slice], n_words)[0]
                    ),
                    np.uint32(1),
                )
        if counts.any():
            stripes = [
                zstandard.compress(stripe, 1) for stripe in np.split(counts, _N_STRIPES)
            ]
            yield pa.record_batch({"stripe": np.arange(_N_STRIPES), "counts": stripes})

    def compute_stripe_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_COUNTERS // _N_STRIPES, np.int64)
        for batch in batches:
            stripe = batch["stripe"][:1]
            for compressed_counts in batch["counts"].to_pylist():
                totals += np.frombuffer(
                    zstandard.decompress(compressed_counts), np.uint32
                )
        yield pa.record_batch(
            {"stripe": stripe, "levels": [_frequency_levels(totals).tobytes()]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "stripe bigint, counts binary"
    )
    levels = np.zeros((_N_STRIPES, _N_COUNTERS // _N_STRIPES), np.uint8)
    for stripe, stripe_levels in (
        partial_counts.groupBy("stripe")
        .applyInArrow(compute_stripe_levels, "stripe bigint, levels binary")
        .collect()
    ):
        levels[stripe] = np.frombuffer(stripe_levels, np.uint8)
    return ShingleOrder(n_words, levels.ravel())


def _counter_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_N_COUNTERS - 1)


def _frequency_levels(totals: np.ndarray) -> np.ndarray:
    """Map counts to levels: 0 if not above the median by more than noise, plus 1 for each doubling of the excess."""
    median = np.median(totals)
    excess = np.maximum(totals - median, 0) / (3 * np.sqrt(median + 1))
    return np.minimum(np.log2(1 + excess), 2**_LEVEL_BITS - 1).astype(np.uint8)


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts (with duplicates, without level bits) and the per-text offsets."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_true_runs(in_word, offsets)
    words, word_indices = dictionary_encode_slices(
        data[in_word], lengths_to_offsets(ends - starts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )[word_indices]

    # Pad each text with enough empty words to fill the single shingle of a short text.
    word_offsets = np.searchsorted(starts, offsets)
    pad_positions = np.repeat(word_offsets[1:], n_words)
    hashes = np.insert(hashes, pad_positions, 0)
    cumulative_lengths = lengths_to_offsets(np.insert(ends - starts, pad_positions, 0))
    tokens = np.zeros(len(hashes) - n_words + 1, np.uint64)
    for position in range(n_words):
        tokens = (
            tokens * np.uint64(0x9E3779B97F4A7C15)
            + hashes[position : position + len(tokens)]
        )
    shortness = np.maximum(
        2**_SHORTNESS_BITS
        - 1
        - (cumulative_lengths[n_words:] - cumulative_lengths[:-n_words]),
        0,
    ).astype(np.uint64)
    tokens = splitmix64_mix(tokens) >> (64 - _HASH_BITS) | shortness << _HASH_BITS

    word_counts = np.diff(word_offsets)
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    mask_run_lengths = np.stack(
        [n_shingles, word_counts + n_words - n_shingles], axis=1
    ).ravel()
    is_valid = np.repeat(np.tile([True, False], len(word_counts)), mask_run_lengths)
    return tokens[is_valid[: len(tokens)]], lengths_to_offsets(n_shingles)
