"""Build the Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of many short strings.

Construction is column by column: each pass inserts one more symbol of every string, starting from its end (Cox,
Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings", 2016).
Intermediate results are stored in files, which each pass reads and writes sequentially. Only one chunk, plus a few
numbers per string, is held in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from swellframe.llm.arrays import lengths_to_offsets
from swellframe.session import register_pickle_by_value
from swellframe.sources.task_files import resolve_file_system

register_pickle_by_value(__name__)

# Sentinel that precedes the start of a string. This byte never occurs in valid UTF-8.
NO_SYMBOL = 0xFF

# LCP values are stored as single bytes, with the largest value reserved for the minimum of an empty range.
MAX_STRING_LENGTH = 253
_UNBOUNDED = 255


class SuffixChunk(NamedTuple):
    """Consecutive rows of the sorted suffixes.

    ``bwt`` is the symbol before each suffix, ``lcp`` is the length of its common prefix with the previous row, and
    ``suffix`` is its ID: the string index times 256 plus the suffix length.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


_TYPES = {
    "bwt": np.dtype(np.uint8),
    "lcp": np.dtype(np.uint8),
    "suffix": np.dtype(np.uint32),
}


class _Insertions(NamedTuple):
    """The suffixes inserted by one pass, sorted by ``row``, and their LCP values with the adjacent rows."""

    row: np.ndarray
    string: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


def sorted_suffixes(
    strings: np.ndarray,
    folder: str,
    min_indexed_length: int = 0,
    chunk_rows: int = 2**17,
) -> Iterator[SuffixChunk]:
    """Yield chunks of all suffixes, including empty ones, in ascending order with ties broken by string index.

    ``strings`` has one row of bytes per string, left-padded with `NO_SYMBOL`. Suffixes shorter than
    ``min_indexed_length`` all get ID 0, so the early passes can skip the largest file. Files are written to a
    temporary subfolder of ``folder``, and the subfolder is removed at the end.
    """
    n_strings, width = strings.shape
    if width > MAX_STRING_LENGTH or n_strings > 2**24:
        raise ValueError(
            f"A collection holds up to 2 ** 24 strings of up to {MAX_STRING_LENGTH} bytes"
        )
    columns = np.vstack([strings.T[::-1], np.full(n_strings, NO_SYMBOL, np.uint8)])
    string_ids = np.arange(n_strings)
    zeros = np.zeros(n_strings, np.uint8)
    insertions, n_rows, length = _Insertions(string_ids, string_ids, zeros, zeros), 0, 0
    with closing(_PassFiles(folder)) as files:
        while len(insertions.row):
            new_values = {
                "bwt": columns[length][insertions.string],
                "lcp": insertions.lcp_above,
            }
            new_values |= (
                {"suffix": insertions.string * 256 + length}
                if length >= min_indexed_length
                else {}
            )
            n_rows, rank_tracker = n_rows + len(insertions.row), _RankTracker()
            for start in range(0, n_rows, chunk_rows):
                chunk, inserted_rows = _merged(
                    files,
                    insertions,
                    new_values,
                    start,
                    min(chunk_rows, n_rows - start),
                )
                files.write(chunk)
                rank_tracker.scan(chunk["bwt"], chunk["lcp"], inserted_rows)
            files.next_pass()
            insertions, length = (
                rank_tracker.next_insertions(insertions.string, n_strings),
                length + 1,
            )
        for start in range(0, n_rows, chunk_rows):
            yield SuffixChunk(
                *(
                    files.read(name, min(chunk_rows, n_rows - start))
                    for name in SuffixChunk._fields
                )
            )


class _PassFiles:
    """Input files from the previous pass and output files for the current pass, one per `SuffixChunk` column."""

    def __init__(self, parent_folder: str):
        self._system, path = resolve_file_system(parent_folder)
        self._folder = f"{path}/{uuid.uuid4().hex}"
        self._number = 0
        self._system.create_dir(self._folder)
        self._inputs: dict[str, pa.NativeFile] = {}
        self._outputs: dict[str, pa.NativeFile] = {}

    def read(self, name: str, n_rows: int) -> np.ndarray:
        """Read the next ``n_rows`` of a column, or return zeros if the previous pass did not write it."""
        if name not in self._inputs:
            return np.zeros(n_rows, _TYPES[name])
        return np.frombuffer(
            self._inputs[name].read(n_rows * _TYPES[name].itemsize), _TYPES[name]
        )

    def write(self, chunk: Mapping[str, np.ndarray]) -> None:
        for name, column in chunk.items():
            if name not in self._outputs:
                self._outputs[name] = self._system.open_output_stream(
                    self._path(name, self._number)
                )
            self._outputs[name].write(column)

    def next_pass(self) -> None:
        for stream in (*self._inputs.values(), *self._outputs.values()):
            stream.close()
        for name in self._inputs:
            self._system.delete_file(self._path(name, self._number - 1))
        self._inputs = {
            name: self._system.open_input_stream(self._path(name, self._number))
            for name in self._outputs
        }
        self._outputs, self._number = {}, self._number + 1

    def close(self) -> None:
        self._system.delete_dir(self._folder)

    def _path(self, name: str, pass_number: int) -> str:
        return f"{self._folder}/{pass_number}.{name}"


def _merged(
    files: _PassFiles,
    insertions: _Insertions,
    new_values: Mapping[str, np.ndarray],
    start: int,
    size: int,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Merge existing rows and ``new_values`` into ``size`` rows from ``start``; return them and the insert offsets."""
    in_chunk, above = (
        slice(*np.searchsorted(insertions.row, [start - lag, start + size - lag]))
        for lag in (0, 1)
    )
    inserted_rows = insertions.row[in_chunk] - start
    is_old = np.ones(size, bool)
    is_old[inserted_rows] = False
    chunk = {name: np.empty(size, _TYPES[name]) for name in new_values}
    for name, column in chunk.items():
        column[is_old], column[inserted_rows] = (
            files.read(name, size - len(inserted_rows)),
            new_values[name][in_chunk],
        )
    chunk["lcp"][insertions.row[above] + 1 - start] = insertions.lcp_below[above]
    return chunk, inserted_rows


class _RankTracker:
    """Computes the next pass's insert positions while streaming over the chunks of the current pass.

    Prepending symbol c to a suffix places it after all suffixes that start with a smaller symbol, offset by the number
    of earlier occurrences of c in the BWT (LF mapping). Its LCP with each new neighbour is one more than the minimum
    LCP over the range to the nearest occurrence of c on that side, or zero if there is none.
    """

    def __init__(self) -> None:
        self._counts = np.zeros(256, np.int64)
        self._n_seen = 0
        self._found: list[tuple[np.ndarray, ...]] = []
        # Minimum LCP since each symbol's last occurrence; -1 if it has not occurred yet.
        self._since = np.full(256, -1, np.int16)
        self._chunk_ends: list[tuple[np.ndarray, ...]] = []

    def scan(self, bwt: np.ndarray, lcp: np.ndarray, inserted_rows: np.ndarray) -> None:
        """Process the next chunk, where ``inserted_rows`` holds the indices of its new rows."""
        size = len(bwt)
        by_symbol = np.argsort(bwt, kind="stable")
        bounds = np.append(
            np.searchsorted(bwt, np.arange(256, dtype=np.uint8), sorter=by_symbol), size
        )
        is_new = np.zeros(size, bool)
        is_new[inserted_rows] = True
        positions = np.flatnonzero(is_new.take(by_symbol[: bounds[NO_SYMBOL]]))
        insertion_ids = np.argsort(bwt[inserted_rows], kind="stable")[: len(positions)]
        rows = inserted_rows[insertion_ids]
        symbols = bwt[rows]
        is_first = positions == bounds[:-1][symbols]
        is_last = positions + 1 == bounds[1:][symbols]

        lcp = np.append(lcp, np.uint8(_UNBOUNDED))
        lcp_above = _range_minima(
            lcp, np.where(is_first, 0, by_symbol[positions - 1] + 1), rows + 1
        )
        lcp_below = _range_minima(
            lcp,
            rows + 1,
            np.where(is_last, size, by_symbol.take(positions + 1, mode="clip") + 1),
        )
        lcp_above[is_first] = np.minimum(
            lcp_above[is_first], self._since[symbols[is_first]]
        )
        rank = (self._counts - bounds[:-1])[symbols] + positions
        self._found.append(
            (insertion_ids + self._n_seen, symbols, rank, lcp_above, lcp_below)
        )

        present = np.flatnonzero(np.diff(bounds))
        min_lcp = lcp.min()
        lcp_to_first = _range_minima(
            lcp, np.zeros_like(present), by_symbol[bounds[present]] + 1
        )
        self._since = np.minimum(self._since, min_lcp)
        self._since[present] = _range_minima(
            lcp, by_symbol[bounds[present + 1] - 1] + 1, np.full_like(present, size)
        )
        self._chunk_ends.append((is_last, present, lcp_to_first, min_lcp))
        self._counts += np.diff(bounds)
        self._n_seen += len(inserted_rows)

    def next_insertions(self, string_ids: np.ndarray, n_strings: int) -> _Insertions:
        """Return the next pass's insertions for the ``string_ids`` just inserted, excluding completed strings."""
        lcp_to_next = np.full(256, -1, np.int16)
        for scan_result, (is_last, present, lcp_to_first, min_lcp) in zip(
            self._found[::-1], self._chunk_ends[::-1]
        ):
            _, symbols, _, _, lcp_below = scan_result
            lcp_below[is_last] = np.minimum(
                lcp_below[is_last], lcp_to_next[symbols[is_last]]
            )
            lcp_to_next = np.minimum(lcp_to_next, min_lcp)
            lcp_to_next[present] = lcp_to_first
        insertion_ids, symbols, rank, lcp_above, lcp_below = map(
            np.concatenate, zip(*self._found)
        )
        rows = n_strings + lengths_to_offsets(self._counts)[symbols] + rank
        order = np.argsort(symbols, kind="stable")
        return _Insertions(
            rows[order],
            string_ids[insertion_ids[order]],
            lcp_above[order] + 1,
            lcp_below[order] + 1,
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. An empty range must start at the last value, and returns that value."""
    # NumPy also reduces from each end to the next start. Reversing the ranges makes nearly all of those gaps empty.
    bounds = np.stack([starts[::-1], ends[::-1]], axis=1).ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1].astype(np.int16)
