"""Batched Re-Pair grammar construction (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from swellframe.llm.arrays import lengths_to_offsets, concat_ranges
from swellframe.llm.words import numbered
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# After this many passes, pairs are ranked by the bit length of their frequency instead of its exact value.
_STRICT_PASSES = 32


class GrammarRules(NamedTuple):
    """Binary production rules, each expanding a nonterminal into two symbols.

    A rule derives ``length`` words, the first ``boundary`` of them from its left symbol. It occurs ``n_uses`` times in
    the derivation, and ``places`` holds the starting word position of each occurrence, grouped by rule.
    """

    boundary: np.ndarray
    length: np.ndarray
    n_uses: np.ndarray
    places: np.ndarray

    @property
    def first_places(self) -> np.ndarray:
        return self.places[lengths_to_offsets(self.n_uses)[:-1]]

    def places_of(self, rule_ids: np.ndarray) -> np.ndarray:
        """Return the start positions of all occurrences of the given rules, grouped by rule."""
        return self.places[
            concat_ranges(
                lengths_to_offsets(self.n_uses)[rule_ids], self.n_uses[rule_ids]
            )
        ]


def re_pair(symbols: np.ndarray, offsets: np.ndarray) -> GrammarRules:
    """Build rules that derive each text, delimited by ``offsets``, from a single start symbol.

    Symbol ids start at 0 and must not be shared between texts. The most frequent pair is replaced with a rule until no
    pair repeats. The remaining symbols of each text are then combined into a balanced tree of single-use rules.
    """
    widths = np.ones(len(symbols), np.int64)
    rule_batches = [
        *_replace_pairs(symbols.copy(), widths),
        _balanced_rules(widths, offsets),
    ]
    return GrammarRules(*map(np.concatenate, zip(*rule_batches)))


def _replace_pairs(symbols: np.ndarray, widths: np.ndarray) -> Iterator[GrammarRules]:
    """Replace repeated pairs in place, yielding the rules created in each pass.

    Each symbol is stored at the position of its first word, and ``widths`` holds the number of words it spans.

    A pair that is more frequent than every pair it overlaps is unaffected by earlier replacements, so all such pairs
    are replaced in the same pass. Pairs that occur once are pruned, since no sequence containing them can repeat; in
    prose, few pairs remain after the first pass.

    When frequencies decrease monotonically along a phrase, as in a list that grows by one word per line, only its first
    pair is replaced in each pass. Ranking by rounded frequency after `_STRICT_PASSES` passes allows replacements
    throughout such a phrase in a single pass.
    """
    left = np.arange(len(symbols) - 1)
    n_symbols = len(symbols)
    n_passes = 0
    while len(left):
        right = left + widths[left]
        pair_ids = numbered(symbols[left] << 32 | symbols[right])
        overlaps_next = right[:-1] == left[1:]
        is_counted = _non_overlapping_pair_mask(
            overlaps_next & (pair_ids[:-1] == pair_ids[1:])
        )
        frequency = np.bincount(pair_ids[is_counted])
        n_passes += 1
        priority = (
            frequency
            if n_passes <= _STRICT_PASSES
            else np.frexp(frequency)[1].astype(np.int64)
        )
        is_selected = _outranks_overlapping_pairs(pair_ids, priority, overlaps_next) & (
            frequency > 1
        )
        is_replaced = is_selected[pair_ids] & is_counted

        n_uses = frequency[is_selected]
        occurrences = np.flatnonzero(is_replaced)
        occurrences = occurrences[np.argsort(pair_ids[occurrences], kind="stable")]
        left_pos = left[occurrences]
        right_pos = right[occurrences]
        first = lengths_to_offsets(n_uses)[:-1]
        yield GrammarRules(
            widths[left_pos[first]],
            widths[left_pos[first]] + widths[right_pos[first]],
            n_uses,
            left_pos,
        )

        symbols[left_pos] = np.repeat(n_symbols + np.arange(len(n_uses)), n_uses)
        widths[left_pos] += widths[right_pos]
        widths[right_pos], n_symbols = 0, n_symbols + len(n_uses)
        replaced_overlaps = np.flatnonzero(overlaps_next & is_replaced[:-1])
        left[replaced_overlaps + 1] = left[replaced_overlaps]
        left = left[(frequency[pair_ids] > 1) & ~is_replaced]


def _non_overlapping_pair_mask(equals_next: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to count. Pairs in a run of equal symbols overlap, so every other one is skipped."""
    index = np.arange(len(equals_next) + 1)
    run_start = np.maximum.accumulate(np.where(np.append(False, equals_next), 0, index))
    return (index - run_start) % 2 == 0


def _outranks_overlapping_pairs(
    pair_ids: np.ndarray, priority: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Flag each distinct pair that outranks all pairs overlapping it. Ties are broken by hash to keep rules shallow."""
    rank = (priority << 32 | np.arange(len(priority)) * 0x9E3779B1 & 0xFFFFFFFF)[
        pair_ids
    ]
    is_local_max = np.ones(len(priority), bool)
    is_local_max[pair_ids[:-1][overlaps_next & (rank[:-1] < rank[1:])]] = False
    is_local_max[pair_ids[1:][overlaps_next & (rank[1:] < rank[:-1])]] = False
    return is_local_max


def _balanced_rules(widths: np.ndarray, offsets: np.ndarray) -> GrammarRules:
    """Build a balanced binary tree for each text, with one rule per gap between adjacent symbols.

    The lowest set bit of a gap's 1-based index is the maximum number of symbols its rule spans on each side.
    """
    starts = np.append(np.flatnonzero(widths), len(widths))
    bounds = np.searchsorted(starts, offsets)
    n_gaps = np.maximum(np.diff(bounds) - 1, 0)
    gaps = concat_ranges(bounds[:-1] + 1, n_gaps)
    gap_index = gaps - np.repeat(bounds[:-1], n_gaps)
    half_span = gap_index & -gap_index
    rule_start = starts[gaps - half_span]
    rule_end = starts[np.minimum(gaps + half_span, np.repeat(bounds[1:], n_gaps))]
    return GrammarRules(
        starts[gaps] - rule_start,
        rule_end - rule_start,
        np.ones(len(gaps), np.int64),
        rule_start,
    )
