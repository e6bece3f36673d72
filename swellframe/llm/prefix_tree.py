"""A prefix tree of sorted sets for batched Jaccard similarity threshold search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from swellframe.llm.arrays import lengths_to_offsets
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Long edges are traversed in chunks of this many tokens. Probes that can no longer match are pruned after each chunk.
_TOKENS_PER_STEP = 255


@dataclass
class _TrieNode:
    """A node with its incoming ``edge`` tokens, the sets that end at it, and size and depth bounds for its subtree."""

    edge: np.ndarray
    least_size: int
    greatest_depth: int
    children: dict[int, _TrieNode] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    indexed: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``indexed`` sets with the ``probes`` whose Jaccard similarity meets ``threshold``, excluding self-matches.

    ``sets`` holds non-empty token arrays in ascending order; ``indexed``, ``probes`` and the results are indices into
    it. Indexed sets with a common prefix share a path in the tree, so each probe's overlap with that prefix is computed
    only once. A probe is pruned from a subtree when its current overlap, plus the smaller of its remaining tokens and
    the longest remaining path, cannot meet the threshold for the smallest set in that subtree.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    paths, n_tokens = _drop_singleton_tokens(sets, sizes)
    root = _TrieNode(paths[0][:0], int(sizes.max()), 0)
    for set_id in indexed.tolist():
        _insert(root, paths[set_id], set_id, int(sizes[set_id]))
    probe_index = _ProbeIndex([paths[probe] for probe in probes], n_tokens)
    probe_sizes = sizes[probes]
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return (
            overlap * (numerator + denominator)
            >= (probe_sizes[active] + size) * numerator
        )

    stack = [(root, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, depth, active, overlap = stack.pop()
        for start in range(0, len(node.edge), _TOKENS_PER_STEP):
            chunk = node.edge[start : start + _TOKENS_PER_STEP]
            depth, overlap = (
                depth + len(chunk),
                overlap + probe_index.n_held(chunk)[active],
            )
            max_remaining = np.minimum(
                probe_index.n_after(chunk[-1], active), node.greatest_depth - depth
            )
            can_match = meets_threshold(
                overlap + max_remaining, active, node.least_size
            )
            active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                break
        else:
            for set_id in node.ending:
                matches = probes[
                    active[meets_threshold(overlap, active, sizes[set_id])]
                ]
                yield set_id, matches[matches != set_id]
            stack.extend(
                (child, depth, active, overlap) for child in node.children.values()
            )


def _drop_singleton_tokens(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Drop tokens found in only one set and renumber the rest in order. Return the sets and the new vocabulary size.

    Singleton tokens never contribute to an overlap, and would only make near-duplicates branch at the root.
    """
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    keep_mask = is_shared[token_ids]
    return np.split(
        lengths_to_offsets(is_shared)[token_ids[keep_mask]],
        lengths_to_offsets(keep_mask)[np.cumsum(sizes)[:-1]],
    ), int(is_shared.sum())


def _insert(root: _TrieNode, path: np.ndarray, set_id: int, size: int) -> None:
    node, depth = root, 0
    while True:
        node.least_size, node.greatest_depth = min(node.least_size, size), max(
            node.greatest_depth, len(path)
        )
        if depth == len(path):
            node.ending.append(set_id)
            return
        suffix = path[depth:]
        child = node.children.setdefault(
            int(suffix[0]), _TrieNode(suffix, size, len(path))
        )
        length = min(len(suffix), len(child.edge))
        prefix_length = int(
            np.append(child.edge[:length] != suffix[:length], True).argmax()
        )
        if prefix_length < len(child.edge):
            split_node = _TrieNode(
                child.edge[:prefix_length],
                child.least_size,
                child.greatest_depth,
                {int(child.edge[prefix_length]): child},
            )
            child.edge = child.edge[prefix_length:]
            node.children[int(suffix[0])] = child = split_node
        node, depth = child, depth + prefix_length


class _ProbeIndex:
    """An index of the probe sets that supports vectorized token lookups across all probes."""

    def __init__(self, paths: Sequence[np.ndarray], n_tokens: int):
        self._n_tokens = n_tokens
        self._holders = np.zeros((n_tokens, len(paths) // 8 + 1), np.uint8)
        for probe, path in enumerate(paths):
            self._holders[path, probe // 8] |= np.uint8(128 >> probe % 8)
        self._listed = np.concatenate(
            [probe * n_tokens + path for probe, path in enumerate(paths)]
        )
        self._ends = np.cumsum([len(path) for path in paths])

    def n_held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each probe contains. Supports at most 255 tokens."""
        return np.unpackbits(self._holders[tokens], axis=1).sum(axis=0, dtype=np.uint8)

    def n_after(self, token: int, probes: np.ndarray) -> np.ndarray:
        """Count the tokens greater than ``token`` in each of the given probes."""
        return self._ends[probes] - np.searchsorted(
            self._listed, probes * self._n_tokens + token, side="right"
        )
