"""CRC-32 hashing of word n-grams, with a precomputed lookup table for the frequent ones.

A CRC can be computed incrementally from the CRC of a prefix. The *head* vocabulary, a table of a corpus's frequent
unigrams and bigrams with their CRCs, therefore resolves most n-grams by lookup and supplies prefix CRCs for others.
Its contents only affect performance: out-of-vocabulary (*tail*) n-grams get identical hashes by direct computation.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from swellframe.llm.arrays import batch_slices_by_bytes
from swellframe.llm.words import SplitTexts, split_lowercase_words
from swellframe.operators.aggregate import grouped
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer unigrams and bigrams are excluded, so the number of entries bounds the vocabulary's memory usage.
MAX_ENTRY_BYTES = 64


class HeadVocabulary(NamedTuple):
    """Frequent unigrams (``words``) and bigrams (``pairs``) with their CRCs. Bigrams are stored as packed word ids."""

    words: pa.Array
    word_crcs: np.ndarray
    pairs: pa.Array
    pair_crcs: np.ndarray

    def crcs(
        self, texts: SplitTexts, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n up to ``max_words``, yield the text index and CRC of every space-joined n-gram."""
        text_indices = texts.owners
        starts = np.arange(len(texts.words))
        word_ids = _lookup_indices(self.words, texts.words)
        crcs = np.zeros(len(starts), np.uint32)
        crcs[word_ids >= 0] = self.word_crcs[word_ids[word_ids >= 0]]
        crcs[word_ids < 0] = _extend_crcs(
            crcs[word_ids < 0], texts.words.filter(word_ids < 0)
        )
        yield text_indices, crcs

        for length in range(2, max_words + 1):
            in_bounds = starts + length <= texts.offsets[text_indices + 1]
            text_indices = text_indices[in_bounds]
            starts = starts[in_bounds]
            crcs = crcs[in_bounds]
            in_tail = np.ones(len(starts), bool)
            if length == 2:
                bigram_ids = _lookup_indices(
                    self.pairs,
                    pa.array(_encode_pair(word_ids[starts], word_ids[starts + 1])),
                )
                in_tail = bigram_ids < 0
                crcs[~in_tail] = self.pair_crcs[bigram_ids[~in_tail]]
            last_words = texts.words.take(starts[in_tail] + length - 1)
            crcs[in_tail] = _extend_crcs(
                crcs[in_tail],
                _join_with_space(pa.scalar(b"", pa.large_binary()), last_words),
            )
            yield text_indices, crcs


def build_head_vocabulary(entries: Iterable[bytes]) -> HeadVocabulary:
    """Build a vocabulary from unigrams and space-joined bigrams. The words of each bigram are added as unigrams."""
    entries = [entry.split(b" ") for entry in entries]
    word_to_id = {
        word: word_id
        for word_id, word in enumerate(
            sorted({word for entry in entries for word in entry})
        )
    }
    bigrams = [entry for entry in entries if len(entry) == 2]
    return HeadVocabulary(
        pa.array(word_to_id, pa.large_binary()),
        np.array([zlib.crc32(word) for word in word_to_id], np.uint32),
        pa.array(
            [
                _encode_pair(word_to_id[first], word_to_id[second])
                for first, second in bigrams
            ],
            pa.int64(),
        ),
        np.array([zlib.crc32(b" ".join(bigram)) for bigram in bigrams], np.uint32),
    )


def fit_head_vocabulary(
    texts: DataFrame, size: int, with_pairs: bool
) -> HeadVocabulary:
    """Fit a vocabulary of the ``size`` most frequent terms in ``text``: unigrams, plus bigrams if ``with_pairs``.

    Each task maintains a Misra-Gries summary with ``size`` counters, and Spark sums the counts across tasks.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = pa.array([], pa.large_binary())
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in batch_slices_by_bytes(batch["text"]):
                tokenized = split_lowercase_words(batch["text"][row_slice])
                ngrams = (
                    [tokenized.words, _extract_bigrams(tokenized)]
                    if with_pairs
                    else [tokenized.words]
                )
                entries, counts = _update_misra_gries(entries, counts, ngrams, size)
        yield pa.record_batch({"entry": entries.cast(pa.binary()), "n": counts})

    totals = grouped(
        texts.select("text").mapInArrow(summarise_partition, "entry binary, n bigint"),
        ["entry"],
        {"n": "sum(n)"},
    )
    return build_head_vocabulary(
        bytes(row.entry) for row in totals.orderBy(desc("n"), "entry").take(size)
    )


def _update_misra_gries(
    entries: pa.Array, counts: np.ndarray, ngrams: list[pa.Array], size: int
) -> tuple[pa.Array, np.ndarray]:
    """Add ``ngrams`` to a Misra-Gries summary, then decrement all counters until at most ``size`` remain positive."""
    encoded = pa.concat_arrays([entries, *ngrams]).dictionary_encode()
    totals = np.bincount(
        encoded.indices.to_numpy()[len(entries) :], minlength=len(encoded.dictionary)
    )
    totals[: len(entries)] += counts
    totals[pc.binary_length(encoded.dictionary).to_numpy() > MAX_ENTRY_BYTES] = 0
    if len(totals) > size:
        totals -= np.partition(totals, -size - 1)[-size - 1]
    return encoded.dictionary.filter(totals > 0), totals[totals > 0]


def _extract_bigrams(texts: SplitTexts) -> pa.Array:
    return _join_with_space(texts.words[:-1], texts.words[1:]).filter(
        np.diff(texts.owners) == 0
    )


def _join_with_space(first: pa.Array | pa.Scalar, second: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        first, second, pa.scalar(b" ", pa.large_binary())
    )


def _encode_pair(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray | int:
    """Pack two word ids into one integer. The result is negative if either id is negative."""
    return first << 32 | second


def _lookup_indices(vocabulary: pa.Array, values: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _extend_crcs(crcs: np.ndarray, suffixes: pa.Array) -> np.ndarray:
    """Return each running CRC updated with its corresponding suffix."""
    return np.fromiter(
        map(zlib.crc32, suffixes.to_numpy(zero_copy_only=False), crcs.tolist()),
        np.uint32,
        len(crcs),
    )
