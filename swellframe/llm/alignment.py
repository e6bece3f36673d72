"""Approximate matching of word sequences with a bounded number of insertions, deletions and substitutions."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import dropwhile, islice

from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_approximate_matches(
    pattern: Sequence[Hashable], words: Sequence[Hashable], max_edits: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(start, end, edits)`` for non-overlapping approximate matches of ``pattern`` in ``words``, left to right.

    Once a span is within ``max_edits``, the next ``2 * max_edits`` words are checked too. The match ends at the first
    position with the lowest edit distance and starts as late as possible. ``max_edits`` must be less than the pattern
    length.
    """
    offset = 0
    while True:
        forward = enumerate(
            _edit_distances(pattern, map(words.__getitem__, range(offset, len(words)))),
            offset + 1,
        )
        candidates = list(
            islice(
                dropwhile(lambda candidate: candidate[1] > max_edits, forward),
                2 * max_edits + 1,
            )
        )
        if not candidates:
            return
        edits, end = min((edits, end) for end, edits in candidates)
        backward = _edit_distances(
            pattern[::-1], map(words.__getitem__, reversed(range(offset, end)))
        )
        yield end - next(
            length for length, distance in enumerate(backward, 1) if distance == edits
        ), end, edits
        offset = end


def _edit_distances(
    pattern: Sequence[Hashable], words: Iterable[Hashable]
) -> Iterator[int]:
    """For each word, yield the minimum edit distance between ``pattern`` and any span ending at that word.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas (Myers,
    "A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999).
    """
    match_masks: dict[Hashable, int] = {}
    for row, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << row
    distance = len(pattern)
    last_row = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos, v_neg = full_mask, 0
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        yield distance
