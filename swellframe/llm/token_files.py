"""Binary storage for token ids, using byte shuffling and Zstandard compression.

An output folder contains ``shards/``, with one file per range of documents, and two Parquet index tables, ``chunks``
and ``documents``. A shard is a sequence of chunks, all but the last holding a fixed number of tokens. A chunk consists
of four Zstandard frames, one per byte plane of its 32-bit ids, least significant first. Bytes within a plane are
similar, so they compress well, and planes that the vocabulary never uses take almost no space. The chunk index records
the location of every frame, which allows random access to any range of tokens.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from swellframe.llm.arrays import batch_slices_by_bytes
from swellframe.llm.corpus import TEXT
from swellframe.llm.scaling import stored
from swellframe.llm.tokenizing import ID_TYPE, Encoder
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import estimate_size_bytes
from swellframe.session import register_pickle_by_value
from swellframe.sources.files import Files
from swellframe.sources.task_files import resolve_file_system

register_pickle_by_value(__name__)

# Index entry that a task emits for each document and chunk it writes. ``first`` is the token offset within the shard.
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "first": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "plane_bytes": pa.list_(pa.int32()),
    }
)
_INPUT_BYTES_PER_SHARD = 128 * 2**20
_MAX_SHARDS = 1_000_000
_TEXT_BYTES_PER_CALL = 2**18


def write_tokens(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    chunk_ids: int = 2**16,
    n_shards: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    The ``documents`` table records each row's ``doc_id``, global token offset (``start``) and ``n_tokens``. By default
    there is one shard per 128 MiB of input, and at least one per shuffle partition. Each task attempt writes its own
    file and the index references only the attempt that Spark accepted, so task retries and executor loss are safe.

    Null or empty text produces only ``end_id``. Long text is never truncated and may span several chunks. Rows with a
    null ``doc_id`` sort last; rows with a duplicate ``doc_id`` are all written, ordered by text. Other columns are
    ignored. Empty input produces empty tables and no shards.
    """
    spark = documents_df.sparkSession
    files = Files(spark, folder)
    if files.exists(folder):
        raise FileExistsError(f"Token files need a new folder, but {folder} exists")
    shards_folder = files.qualified(f"{folder}/shards")
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _get_cached_encoder(tokenizer_bc.value)
        writer = _ShardWriter(shards_folder, chunk_ids)
        for batch in chain([first_batch], batches):
            for row_slice in batch_slices_by_bytes(batch["text"], _TEXT_BYTES_PER_CALL):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                yield writer.add(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
        yield writer.close()

    n_shards_by_size = min(
        estimate_size_bytes(documents_df) // _INPUT_BYTES_PER_SHARD, _MAX_SHARDS
    )
    n_shards = n_shards or max(
        n_shards_by_size, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sort_key = asc_nulls_last("doc_id")
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    )
    sharded_df = texts_df.repartitionByRange(n_shards, sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    entries_df = sharded_df.selectExpr("doc_id", f"{TEXT} AS text").mapInArrow(
        write_shard, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )
    _write_index(stored(entries_df), folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a `write_tokens` folder as rows of ``doc_id``, ``start`` and ``ids`` (little-endian 32-bit integers)."""
    shards_folder = Files(spark, folder).qualified(f"{folder}/shards")
    chunks_df, documents_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("chunks", "documents")
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(shards_folder)
        buffer, rows = bytearray(), []
        schema = pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
        )
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if entry["file"] is None:
                n_bytes = entry["n_tokens"] * ID_TYPE.itemsize
                rows.append(entry | {"ids": bytes(buffer[:n_bytes])})
                del buffer[:n_bytes]
                continue
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                frames = file.read_at(sum(entry["plane_bytes"]), entry["offset"])
            buffer += unpack_chunk(frames, entry["plane_bytes"]).tobytes()
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Sort each document after the chunk containing its last token, so all of its tokens are already buffered.
    entries_df = chunks_df.withColumn("_due", col("start")).unionByName(
        documents_df.withColumn("_due", expr("start + n_tokens - 1")),
        allowMissingColumns=True,
    )
    n_shards = (chunks_df.selectExpr("max(shard)").first()[0] or 0) + 1
    sorted_df = entries_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "_due", asc_nulls_last("file")
    )
    return sorted_df.drop("_due").mapInArrow(
        read_shards, "doc_id bigint, start bigint, ids binary"
    )


def pack_chunk(ids: np.ndarray) -> list[bytes]:
    """Split token ids into byte planes, least significant first, and compress each plane."""
    planes = (
        np.ascontiguousarray(ids, ID_TYPE)
        .view(np.uint8)
        .reshape(-1, ID_TYPE.itemsize)
        .T
    )
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [compressor.compress(np.ascontiguousarray(plane)) for plane in planes]


def unpack_chunk(frames: bytes, plane_bytes: Sequence[int]) -> np.ndarray:
    """Decode token ids from concatenated `pack_chunk` frames of sizes ``plane_bytes``. Raises on corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    ends = np.cumsum(plane_bytes)
    planes = [
        decompressor.decompress(frames[end - size : end])
        for size, end in zip(plane_bytes, ends)
    ]
    return (
        np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
        .view(ID_TYPE)
        .ravel()
    )


def _get_cached_encoder(broadcast_value: dict) -> Encoder:
    """Get or create the encoder. Workers reuse broadcast values, so it and its word cache persist across tasks."""
    if "encoder" not in broadcast_value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast_value["encoder"] = Encoder(broadcast_value["definition"])
    return broadcast_value["encoder"]


class _ShardWriter:
    """Buffers one task's token ids and writes them in chunks to a new shard file."""

    def __init__(self, folder: str, chunk_ids: int):
        self._shard = TaskContext.get().partitionId()
        self._chunk_ids = chunk_ids
        self._name = f"{self._shard:06d}-{uuid.uuid4().hex}.planes"
        fs, path = resolve_file_system(folder)
        fs.create_dir(path)
        self._file = fs.open_output_stream(f"{path}/{self._name}")
        self._waiting = np.empty(0, ID_TYPE)
        self._n_written = 0
        self._chunks: list[dict] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray
    ) -> pa.RecordBatch:
        """Append documents and return their index entries."""
        starts = self._n_written + len(self._waiting) + np.cumsum(n_tokens) - n_tokens
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._chunk_ids:
            self._write_chunk()
        columns = {
            "shard": np.full(len(starts), self._shard),
            "first": starts,
            "n_tokens": n_tokens,
            "doc_id": doc_ids,
        }
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(starts), field.type))
                for field in _INDEX_ENTRY_SCHEMA
            ],
            _INDEX_ENTRY_SCHEMA,
        )

    def close(self) -> pa.RecordBatch:
        """Flush buffered tokens, close the file and return the index entries for its chunks."""
        if len(self._waiting):
            self._write_chunk()
        self._file.close()
        return pa.RecordBatch.from_pylist(self._chunks, _INDEX_ENTRY_SCHEMA)

    def _write_chunk(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._chunk_ids])
        frames = pack_chunk(ids)
        location = {
            "file": self._name,
            "offset": self._file.tell(),
            "plane_bytes": list(map(len, frames)),
        }
        self._chunks.append(
            {"shard": self._shard, "first": self._n_written, "n_tokens": len(ids)}
            | location
        )
        self._file.write(b"".join(frames))
        self._n_written += len(ids)


def _write_index(entries_df: DataFrame, folder: str) -> None:
    """Convert shard-local offsets to global ones and write the index. Sorts and broadcasts only one row per shard."""
    sizes_df = grouped(
        entries_df.where("file IS NOT NULL"), ["shard"], {"size": "sum(n_tokens)"}
    )
    offsets_df = sizes_df.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS _shard_start"
    )
    index_df = entries_df.join(broadcast(offsets_df), "shard").selectExpr(
        "*", "_shard_start + first AS start"
    )
    chunks_df = index_df.where("file IS NOT NULL").select(
        "shard", "start", "n_tokens", "file", "offset", "plane_bytes"
    )
    chunks_df.write.parquet(f"{folder}/chunks")
    index_df.where("file IS NULL").select(
        "doc_id", "shard", "start", "n_tokens"
    ).write.parquet(f"{folder}/documents")
