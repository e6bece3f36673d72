"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

Each text is compressed into a Re-Pair grammar. Every run is contained in the expansion of some lowest nonterminal,
where it crosses the boundary between that nonterminal's two symbols. Runs crossing each boundary are therefore found
once per nonterminal, mapped to all of its occurrences, and merged when they are part of the same longer run.

Texts are processed independently, so the search requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline, when
from pyspark.sql.pandas.types import from_arrow_type

from swellframe.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    batch_slices_by_bytes,
    concat_ranges,
    run_starts,
)
from swellframe.llm.corpus import TEXT, WHITE_SPACE, repartition_small_input
from swellframe.llm.grammar import GrammarRules, re_pair
from swellframe.llm.words import SplitTexts, numbered, split_on_separators
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of candidate periods per batch. Bounds memory usage for texts with few distinct words.
_CANDIDATES_PER_BATCH = 2**19

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)


def find_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the periodic ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is ``(start, length, period)``: a
    maximal span in which words ``period`` apart are equal, where ``period`` is minimal and ``length`` is at least two
    periods and at least ``min_words``. Runs may overlap or nest, and are sorted by start and then period.
    ``collapsed`` omits every word that follows a run's first period within that run, along with its leading whitespace.

    Null text is treated as empty and has no runs. Long texts are searched in full for periods of any length, with
    memory usage that scales with the text's size. Null and duplicate ids are passed through, and other columns are
    ignored. Empty input produces empty output.
    """
    texts = repartition_small_input(documents.select("doc_id", "text"))
    # Emit the result through a generator so that a downstream filter does not re-evaluate the UDF.
    return texts.select("doc_id", inline(array(_found(min_words))))


def collapse_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Collapse each ``text`` as in `find_periodic_runs`, preserving all rows and columns. Null text stays null."""
    return repartition_small_input(documents).withColumn(
        "text", when(expr("text IS NOT NULL"), _found(min_words).collapsed)
    )


def _found(min_words: int) -> Column:
    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_search(texts[rows], min_words) for rows in batch_slices_by_bytes(texts)]
        )

    return find_runs(expr(TEXT))


def _search(texts: pa.Array, min_words: int) -> pa.StructArray:
    tokenized = split_on_separators(texts, WHITE_SPACE)
    symbols = numbered(tokenized.owners << 32 | numbered(tokenized.words))
    rules = re_pair(symbols, tokenized.offsets)
    rule, start, end, period = np.hstack(
        [np.zeros((4, 0), np.int64), *_crossing_runs(symbols, rules, min_words)]
    )
    positions = rules.places_of(rule)
    n_uses = rules.n_uses[rule]
    start, end, period = _merged(
        start.repeat(n_uses) + positions,
        end.repeat(n_uses) + positions,
        period.repeat(n_uses),
    )

    run_offsets = np.searchsorted(start, tokenized.offsets)
    relative_start = start - tokenized.offsets[:-1].repeat(np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, end - start, period], fields=list(_RUN_TYPE)
    )
    runs = pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs)
    collapsed = _remove_word_ranges(texts, tokenized, start + period, end)
    return pa.StructArray.from_arrays(
        [tokenized.n_words, runs, collapsed], fields=list(_RESULT_TYPE)
    )


def _crossing_runs(
    symbols: np.ndarray, rules: GrammarRules, min_words: int
) -> Iterator[np.ndarray]:
    """Yield the rule, start, end and period of the runs within each nonterminal that cross its boundary.

    Offsets are relative to the start of the nonterminal. A run spans at least two periods, so the word after the
    boundary recurs one period earlier or later. Its other occurrences in the nonterminal give all candidate periods.
    """
    n = len(symbols)
    lce = _LongestCommonExtension(symbols)
    long_rules = np.flatnonzero(rules.length >= min_words)
    rule_starts = rules.first_places[long_rules]
    boundaries = rule_starts + rules.boundary[long_rules]
    rule_ends = rule_starts + rules.length[long_rules]
    inverted_index = np.sort(symbols * n + np.arange(n))
    low, high = (
        np.searchsorted(inverted_index, symbols[boundaries] * n + bound)
        for bound in (rule_starts, rule_ends)
    )

    for batch in pairwise(
        [
            *run_starts(lengths_to_offsets(high - low)[:-1] // _CANDIDATES_PER_BATCH),
            len(low),
        ]
    ):
        batch = np.arange(*batch)
        rule_idx = batch.repeat(high[batch] - low[batch])
        positions = (
            inverted_index[concat_ranges(low[batch], high[batch] - low[batch])] % n
        )
        rule_idx, positions = (
            rule_idx[positions != boundaries[rule_idx]],
            positions[positions != boundaries[rule_idx]],
        )
        left = np.minimum(positions, boundaries[rule_idx])
        right = np.maximum(positions, boundaries[rule_idx])
        start = left - lce.length(
            left, right, left - rule_starts[rule_idx], backwards=True
        )
        end = right + lce.length(
            left, right, rule_ends[rule_idx] - right, backwards=False
        )
        is_run = (end - start >= np.maximum(2 * (right - left), min_words)) & (
            start < boundaries[rule_idx]
        )
        runs = np.stack(
            [
                long_rules[rule_idx],
                start - rule_starts[rule_idx],
                end - rule_starts[rule_idx],
                right - left,
            ]
        )[:, is_run]
        # Multiples of a period produce duplicate spans, so keep only the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        yield runs[:, run_starts(*runs[:3])]


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Merge spans with the same period that overlap by at least one period, then sort by start and period."""
    start, end, period = np.stack([start, end, period])[:, np.lexsort((start, period))]
    running_max_end = np.maximum.accumulate(period << 32 | end)
    group_starts = np.flatnonzero(
        np.append(0, running_max_end)[:-1] < (period << 32 | start + period)
    )
    runs = np.stack(
        [
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
            period[group_starts],
        ]
    )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _remove_word_ranges(
    texts: pa.Array, tokenized: SplitTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the words in the given ranges and their leading whitespace. No range may include a text's first word."""
    size = len(tokenized.words) + 1
    removed = np.flatnonzero(
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
    )
    byte_starts = tokenized.byte_ends[removed - 1]
    n_bytes = tokenized.byte_ends[removed] - tokenized.byte_ends[removed - 1]
    data, offsets = to_byte_buffer(texts)
    offsets = (
        offsets
        - lengths_to_offsets(n_bytes)[np.searchsorted(removed, tokenized.offsets)]
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.delete(data, concat_ranges(byte_starts, n_bytes))),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        pa.string()
    )


class _LongestCommonExtension:
    """An index for exact longest common extension (LCE) queries in logarithmic time.

    Level k assigns the same id to equal blocks of 2 ** k symbols, and 0 to blocks that occur only once.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[np.ndarray] = []
        positions = np.arange(len(symbols))
        block_ids = symbols
        while (is_repeated := np.bincount(block_ids)[block_ids] > 1).any():
            positions = positions[is_repeated]
            width = 2 ** len(self.levels)
            level = np.zeros(len(symbols) + 1, np.int32)
            level[positions] = block_ids[is_repeated] + 1
            self.levels.append(level)
            positions = positions[level[positions + width] > 0]
            block_ids = numbered(
                level[positions].astype(np.int64) << 32 | level[positions + width]
            )

    def length(
        self,
        first: np.ndarray,
        second: np.ndarray,
        max_length: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Count up to ``max_length`` matching symbols from each pair of positions, or before them if ``backwards``."""
        matched = np.zeros(len(first), np.int64)
        for power, level in reversed(list(enumerate(self.levels))):
            offset = -matched - 2**power if backwards else matched
            first_ids = level.take(first + offset, mode="clip")
            second_ids = level.take(second + offset, mode="clip")
            matched += 2**power * (
                (first_ids == second_ids)
                & (first_ids > 0)
                & (matched + 2**power <= max_length)
            )
        return matched
