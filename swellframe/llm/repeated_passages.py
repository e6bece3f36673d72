"""Exact substring deduplication: remove passages seen in an earlier document, using suffix arrays built column-wise.

Column-wise construction suits many short strings, and a corpus is too large for a single index. Texts are therefore
split into overlapping *pieces*, each covering consecutive *windows* of the minimum match length. A window's *anchor*
(minimizer) is the smallest hash of a shorter substring within it. Equal windows have equal anchors, so bucketing the
pieces by anchor partitions the suffix array into parts that can be built in parallel without missing a match.

Documents are shuffled once into blocks, which are written to files and read three times. A block first queries the
buckets for which of its anchors occur in another document. It then sends each distinct piece with such an anchor once,
and learns which of its windows have an earlier occurrence. Finally, it removes those windows. To limit skew, windows of
a hot anchor are bucketed individually by their own hashes. Requests and replies are routed through `RelayNetwork`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from swellframe.llm.arrays import (
    to_byte_buffer,
    dictionary_encode_slices,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    find_true_runs,
)
from swellframe.llm.collection_bwt import (
    MAX_STRING_LENGTH,
    NO_SYMBOL,
    SuffixChunk,
    sorted_suffixes,
)
from swellframe.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from swellframe.llm.relays import (
    PACKET_SCHEMA,
    RelayNetwork,
    split_record_bytes,
    unpack_messages,
)
from swellframe.llm.scaling import stored
from swellframe.session import register_pickle_by_value, new_work_folder
from swellframe.sources.files import Files
from swellframe.sources.task_files import resolve_file_system, open_file

register_pickle_by_value(__name__)

# Anchor statuses returned by a bucket: unique to one document, shared, or a hot key.
_PRIVATE, _SHARED, _CROWDED = range(3)

# Topics of the two request/reply rounds between blocks and buckets.
_ANCHORS, _PIECES = range(2)

# A bucket with more pieces than this is split at anchor boundaries and sorted as several collections.
_PIECES_PER_COLLECTION = 2**20

_MAX_WINDOWS_PER_PIECE = 27
_WINDOWS_PER_BATCH = 2**15
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("n_uses", "<u2")])
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

# Returns one result for each record that a bucket receives.
_RecordClassifier = Callable[[np.ndarray], np.ndarray]


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 * 2**20,
    crowd: int = 20_000,
    fan_out: int = 2**14,
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a ``min_bytes`` window that also occurs in a document with a smaller id.
    Repeats within one document are kept, and all matching is against the original input. Ranges ``(start, end)`` are
    end-exclusive and may split a multi-byte character, which is why ``kept`` is binary. ``block_bytes`` is the text
    size per block, an anchor with more than ``crowd`` uses is treated as a hot key, and a block sends at most
    ``fan_out`` rows; none of these affects the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is kept. A very long text is processed whole, in
    a correspondingly larger block. Null ids sort last. Rows with the same id are not deduplicated against each other.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= MAX_STRING_LENGTH + 1 - _MAX_WINDOWS_PER_PIECE:
        raise ValueError(
            f"A passage must have 8 to {MAX_STRING_LENGTH + 1 - _MAX_WINDOWS_PER_PIECE} bytes"
        )
    if fan_out < 2:
        raise ValueError("Messages need a fan-out of 2 or more to reach every bucket")
    spark = documents.sparkSession
    folder = new_work_folder(spark, "suffixes")
    folder = Files(spark, folder).qualified(folder)
    n_bytes = (
        documents.selectExpr("sum(coalesce(octet_length(text), 0) + 32L)").first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    texts = select_keyed_texts(documents).selectExpr(
        f"pmod(xxhash64({', '.join(DOCUMENT_KEY)}), {n_blocks}) AS stop",
        *DOCUMENT_KEY,
        "bigint(doc_id) AS doc_id",
        "text",
    )
    network = RelayNetwork(n_blocks, fan_out)

    def write_block_and_query_anchors(block_docs: pa.Table) -> pa.Table:
        block_docs = block_docs.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        _write_block(block_docs, f"{folder}/blocks/{block_docs['stop'][0]}")
        return network.parcels(
            _DocumentBlock(block_docs, None, min_bytes, n_blocks).ask_anchors()
        )

    def load_block(block_replies: pa.Table) -> _DocumentBlock:
        with open_file(f"{folder}/blocks/{block_replies['stop'][0]}") as file:
            return _DocumentBlock(
                pa.ipc.open_stream(file).read_all(), block_replies, min_bytes, n_blocks
            )

    def query_buckets(
        classifier: _RecordClassifier,
        record_dtype: np.dtype,
        requests: DataFrame,
        topic: int,
    ) -> DataFrame:
        def handle_requests(packets: pa.Table) -> pa.Table:
            return network.parcels(
                _build_replies(unpack_messages(packets), record_dtype, classifier)
            )

        replies = network.relayed(
            network.at_stops(network.relayed(requests), handle_requests, PACKET_SCHEMA)
        )
        return stored(replies).selectExpr("*", f"{topic} AS topic")

    # Any anchor that is not a hot key must fit in a single collection.
    classifier = partial(_classify_anchors, crowd=min(crowd, _PIECES_PER_COLLECTION))
    replies = query_buckets(
        classifier,
        _ANCHOR_DTYPE,
        network.at_stops(texts, write_block_and_query_anchors, PACKET_SCHEMA),
        _ANCHORS,
    )
    piece_requests = network.at_stops(
        replies,
        lambda block_replies: network.parcels(load_block(block_replies).ask_pieces()),
        PACKET_SCHEMA,
    )
    classifier = partial(
        _flag_duplicate_windows,
        min_bytes=min_bytes,
        folder=folder,
        per_collection=_PIECES_PER_COLLECTION,
    )
    replies = replies.unionByName(
        query_buckets(classifier, _piece_dtype(min_bytes), piece_requests, _PIECES)
    )
    return network.at_stops(
        replies, lambda block_replies: load_block(block_replies).cut(), _RESULT_SCHEMA
    )


def _write_block(documents: pa.Table, uri: str) -> None:
    """Write a block file atomically. Retries are idempotent because every task attempt writes the same rows."""
    fs, path = resolve_file_system(uri)
    temp_path = f"{path}-{uuid.uuid4().hex}"
    fs.create_dir(path.rpartition("/")[0])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with fs.open_output_stream(temp_path) as file, pa.ipc.new_stream(
        file, documents.schema, options=options
    ) as writer:
        writer.write_table(documents)
    fs.move(temp_path, path)


def _windows_per_piece(min_bytes: int) -> int:
    """Return the number of anchor candidates per window, which is also how many windows one candidate can anchor."""
    return min(_MAX_WINDOWS_PER_PIECE, min_bytes - 7)


def _piece_dtype(min_bytes: int) -> np.dtype:
    width = min_bytes + _windows_per_piece(min_bytes) - 1
    return np.dtype(
        [("tag", "<u4"), ("first_id", "<i8"), ("bytes", np.uint8, (width,))]
    )


class _DocumentBlock:
    """A block of documents concatenated in key order, with the bucket replies received so far."""

    def __init__(
        self,
        documents: pa.Table,
        replies: pa.Table | None,
        min_bytes: int,
        n_buckets: int,
    ):
        self._documents = documents
        self._answers = replies
        self._min_bytes = min_bytes
        self._n_buckets = n_buckets
        self._data, self._offsets = to_byte_buffer(self._documents["text"])
        self._ids = self._documents["_id"].to_numpy()
        self._start, self._n_windows, self._anchor = _anchor_runs(
            self._data, self._offsets, min_bytes
        )
        self._by_anchor = np.argsort(self._anchor)
        self._anchor_starts = run_starts(self._anchor[self._by_anchor])

    def ask_anchors(self) -> pa.Table:
        """Build requests with each distinct anchor and its use count, which is 1 if all uses are in one document."""
        anchors = self._anchor[self._by_anchor]
        starts = self._anchor_starts
        anchor_doc_starts = run_starts(
            anchors, self._ids_at(self._start)[self._by_anchor]
        )
        records = np.empty(len(starts), _ANCHOR_DTYPE)
        records["n_uses"] = np.minimum(
            np.diff(
                run_starts(anchors[anchor_doc_starts]), append=len(anchor_doc_starts)
            ),
            2**16 - 1,
        )
        return self._messages(records, anchors[starts])

    def ask_pieces(self) -> pa.Table:
        """Build requests with each distinct piece that may contain a duplicate and its first document in this block."""
        records, keys, *_ = self._pieces()
        return self._messages(records, keys)

    def cut(self) -> pa.Table:
        """Return the documents after removing the windows that occur in an earlier document."""
        records, _, starts, n_windows, record_indices = self._pieces()
        # Every window of a later occurrence of a piece follows the first in the suffix array, so all are duplicates.
        is_later = self._ids_at(starts) > records["first_id"][record_indices]
        masks = np.where(
            is_later, (1 << n_windows) - 1, self._heard(_PIECES, "<u4")[record_indices]
        )
        is_removed = np.zeros(len(self._data), bool)
        for window in range(_windows_per_piece(self._min_bytes)):
            is_removed[(starts + n_windows - 1 - window)[masks >> window & 1 > 0]] = (
                True
            )
        for step in _doubling_steps(self._min_bytes):
            is_removed[step:] |= is_removed[:-step].copy()

        span_starts, span_ends = find_true_runs(is_removed, self._offsets)
        span_offsets = np.searchsorted(span_starts, self._offsets)
        doc_starts = np.repeat(self._offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        kept_offsets = (
            self._offsets - lengths_to_offsets(span_ends - span_starts)[span_offsets]
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(kept_offsets),
            pa.py_buffer(self._data[~is_removed]),
        ]
        return pa.table(
            {
                "doc_id": self._documents["doc_id"],
                "n_bytes": np.diff(self._offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": pa.Array.from_buffers(pa.binary(), len(self._ids), buffers),
            }
        )

    def _pieces(self) -> tuple[np.ndarray, ...]:
        """Return distinct piece records, their sorted keys, and each piece's start, window count and record index."""
        statuses = np.empty(len(self._anchor), np.uint8)
        runs_per_anchor = np.diff(self._anchor_starts, append=len(statuses))
        statuses[self._by_anchor] = np.repeat(
            self._heard(_ANCHORS, np.uint8), runs_per_anchor
        )
        runs = np.flatnonzero(statuses != _PRIVATE)
        max_windows = np.where(
            statuses[runs] == _CROWDED, 1, _windows_per_piece(self._min_bytes)
        )
        n_pieces = -(-self._n_windows[runs] // max_windows)
        runs = np.repeat(runs, n_pieces)
        max_windows = np.repeat(max_windows, n_pieces)
        offsets_in_run = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_windows
        starts = self._start[runs] + offsets_in_run
        n_windows = np.minimum(max_windows, self._n_windows[runs] - offsets_in_run)

        record_dtype = _piece_dtype(self._min_bytes)
        distinct, piece_indices = _distinct_rows(
            self._data,
            starts,
            n_windows + self._min_bytes - 1,
            record_dtype["bytes"].itemsize,
        )
        first_indices = run_starts(np.maximum.accumulate(piece_indices))
        keys = self._anchor[runs[first_indices]]
        is_hot = statuses[runs[first_indices]] == _CROWDED
        keys[is_hot] = splitmix64_mix(
            _hashes(self._data, starts[first_indices[is_hot]], self._min_bytes)
        )
        order = np.argsort(keys, kind="stable")
        records = np.empty(len(order), record_dtype)
        records["first_id"], records["bytes"] = (
            self._ids_at(starts[first_indices[order]]),
            distinct[order],
        )
        return records, keys[order], starts, n_windows, np.argsort(order)[piece_indices]

    def _ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self._offsets, positions, side="right") - 1]

    def _messages(self, records: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Partition records into messages by their sorted keys: high bits select the bucket, low bits are the tag.

        A block with no records sends one empty message, so that the reply still triggers its next stage.
        """
        records["tag"], block_id = (
            keys.astype(np.uint32),
            self._documents["stop"][0].as_py(),
        )
        buckets = ((keys >> 32) * np.uint64(self._n_buckets) >> 32).astype(np.int64)
        buckets = buckets if len(keys) else np.array([block_id])
        starts = run_starts(buckets)
        senders = np.full(len(starts), block_id)
        return pa.table(
            {
                "sender": senders,
                "receiver": buckets[starts],
                "payload": split_record_bytes(records, starts),
            }
        )

    def _heard(self, topic: int, dtype: np.dtype | str | type) -> np.ndarray:
        """Return the reply to each record that `_messages` sent for ``topic``."""
        replies = unpack_messages(
            self._answers.filter(self._answers["topic"].to_numpy() == topic)
        ).sort_by("sender")
        return to_byte_buffer(replies["payload"])[0].view(dtype)


def _build_replies(
    messages: pa.Table, record_dtype: np.dtype, classifier: _RecordClassifier
) -> pa.Table:
    """Run ``classifier`` over all of a bucket's records together and address the results back to their senders."""
    data, offsets = to_byte_buffer(messages["payload"])
    payloads = (
        split_record_bytes(
            classifier(data.view(record_dtype)), offsets[:-1] // record_dtype.itemsize
        )
        if len(data)
        else messages["payload"]
    )
    return pa.table(
        {
            "sender": messages["receiver"],
            "receiver": messages["sender"],
            "payload": payloads,
        }
    )


def _classify_anchors(records: np.ndarray, crowd: int) -> np.ndarray:
    _, anchor_indices = np.unique(records["tag"], return_inverse=True)
    n_uses = np.bincount(anchor_indices, records["n_uses"])
    return np.select(
        [n_uses == 1, n_uses <= crowd], [_PRIVATE, _SHARED], _CROWDED
    ).astype(np.uint8)[anchor_indices]


def _flag_duplicate_windows(
    records: np.ndarray, min_bytes: int, folder: str, per_collection: int
) -> np.ndarray:
    """Return a bitmask per piece of the windows seen in an earlier document. The lowest bit is the last window."""
    width = records["bytes"].shape[1]
    distinct, piece_indices = dictionary_encode_slices(
        records["bytes"].ravel(), np.arange(len(records) + 1) * width
    )
    strings = to_byte_buffer(distinct)[0].reshape(-1, width)
    first_ids = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, piece_indices, records["first_id"])

    # Deduplicate pieces before sorting. A piece that is then the only one with its anchor has nothing to match.
    pairs = np.unique(
        records["tag"].astype(np.uint64) << 32 | piece_indices.astype(np.uint64)
    )
    group_sizes = np.diff(run_starts(pairs >> 32), append=len(pairs))
    candidate_pairs = pairs[np.repeat(group_sizes > 1, group_sizes)]
    anchor_starts = lengths_to_offsets(group_sizes[group_sizes > 1])[:-1]
    earliest_ids = np.repeat(first_ids[:, None], width - min_bytes + 1, axis=1)
    for collection in np.split(
        candidate_pairs, anchor_starts[run_starts(anchor_starts // per_collection)]
    )[1:]:
        candidates = np.unique(collection.astype(np.uint32))
        suffixes, interval_starts = _find_lcp_intervals(
            sorted_suffixes(strings[candidates], folder, min_bytes), min_bytes
        )
        string_indices = candidates[suffixes >> 8]
        window = (suffixes & 255) - min_bytes
        interval_min_ids = np.minimum.reduceat(
            first_ids[string_indices], interval_starts
        )
        match_ids = np.repeat(
            interval_min_ids, np.diff(interval_starts, append=len(string_indices))
        )
        earliest_ids[string_indices, window] = np.minimum(
            earliest_ids[string_indices, window], match_ids
        )

    masks = np.zeros(len(records), "<u4")
    for window, (window_min_ids, first_byte) in enumerate(
        zip(earliest_ids.T, strings.T[width - min_bytes :: -1])
    ):
        masks |= (
            (window_min_ids[piece_indices] < records["first_id"])
            & (first_byte != NO_SYMBOL)[piece_indices]
        ).astype("<u4") << window
    return masks


def _find_lcp_intervals(
    chunks: Iterable[SuffixChunk], min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes of at least ``min_bytes`` and the start of each run sharing a prefix that long."""
    suffixes = [np.empty(0, np.uint32)]
    is_start = [np.empty(0, bool)]
    for chunk in chunks:
        is_long = chunk.suffix & 255 >= min_bytes
        suffixes.append(chunk.suffix[is_long])
        is_start.append(chunk.lcp[is_long] < min_bytes)
    return np.concatenate(suffixes), np.flatnonzero(np.concatenate(is_start))


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share an anchor within a document."""
    n_candidates = _windows_per_piece(min_bytes)
    n_windows = max(len(data) - min_bytes + 1, 0)
    ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    anchors = np.empty(n_windows, np.uint64)
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, n_windows)
        min_hashes = _hashes(
            data,
            slice(batch_start, batch_end + n_candidates - 1),
            min_bytes - n_candidates + 1,
        )
        for step in _doubling_steps(n_candidates):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        anchors[batch_start:batch_end] = min_hashes
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:n_windows] = anchors[1:] != anchors[:-1]
    is_start[offsets] = is_start[ends] = True
    starts = np.flatnonzero(is_start[:n_windows])
    is_within_doc = starts < np.repeat(ends, np.diff(np.searchsorted(starts, offsets)))
    return (
        starts[is_within_doc],
        np.diff(starts, append=n_windows)[is_within_doc],
        splitmix64_mix(anchors[starts[is_within_doc]]),
    )


def _hashes(data: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset, reading eight bytes at a time."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = np.zeros(len(words[starts]), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes ^= hashes >> 29
        hashes += words[offset:][starts]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that cover ``window_size`` positions when an array is repeatedly combined with itself."""
    return [
        min(2**level, window_size - 2**level)
        for level in range((window_size - 1).bit_length())
    ]


def _distinct_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct ranges of ``data`` as left-padded rows in first-seen order, and each range's row index."""
    windows_by_end = sliding_window_view(
        np.concatenate([np.zeros(width, np.uint8), data]), width
    )
    padding_masks = np.where(
        np.arange(width) < np.arange(width, -1, -1)[:, None], NO_SYMBOL, 0
    ).astype(np.uint8)
    rows = windows_by_end[starts + lengths]
    for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
        rows[batch_start : batch_start + _WINDOWS_PER_BATCH] |= padding_masks[
            lengths[batch_start : batch_start + _WINDOWS_PER_BATCH]
        ]
    distinct, row_indices = dictionary_encode_slices(
        rows.ravel(), np.arange(len(rows) + 1) * width
    )
    return to_byte_buffer(distinct)[0].reshape(-1, width), row_indices
