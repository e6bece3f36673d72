"""Read Zarr v2 and v3 metadata, and write grids as Zarr v2 stores."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from swellframe.errors import FormatError, WriteError
from swellframe.functions.sql import quote, quote_all
from swellframe.functions.times import as_number
from swellframe.operators.axes import read_axes, with_indices
from swellframe.operators.joins import union_all
from swellframe.session import register_pickle_by_value
from swellframe.sources.arrays.blocks import Blocks
from swellframe.sources.task_files import resolve_file_system, open_file

register_pickle_by_value(__name__)

_AXIS_CHUNK_SIZE = 65_536
_TIME_ATTRIBUTES = {
    "units": "microseconds since 1970-01-01",
    "calendar": "proleptic_gregorian",
}


def zarr_arrays(uri: str) -> Iterator[Blocks]:
    """Yield the block layout of each top-level numeric array that has named dimensions."""
    filesystem, root = resolve_file_system(uri)
    for name in sorted(
        info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(root))
        if not info.is_file
    ):
        if (metadata := _read_json(f"{uri}/{name}/.zarray")) is not None:
            blocks = _parse_v2_metadata(
                uri, name, metadata, _read_json(f"{uri}/{name}/.zattrs") or {}
            )
        elif "shape" in (metadata := _read_json(f"{uri}/{name}/zarr.json") or {}):
            blocks = _parse_v3_metadata(uri, name, metadata)
        else:
            continue
        if blocks.dimensions and np.dtype(blocks.dtype).kind in "biuf":
            yield blocks


def _parse_v2_metadata(
    uri: str, name: str, metadata: dict[str, Any], attributes: dict[str, Any]
) -> Blocks:
    if metadata["order"] != "C" or metadata.get("filters"):
        raise FormatError(f"{uri}/{name} uses filters or column-major chunks")
    key = metadata.get("dimension_separator", ".").join("{}" for _ in metadata["shape"])
    dimensions = attributes.get("_ARRAY_DIMENSIONS")
    attributes = {"_FillValue": metadata["fill_value"]} | attributes
    layout = metadata["shape"], metadata["chunks"], metadata["dtype"]
    storage = {
        "codec": metadata["compressor"],
        "path_pattern": f"/{name}/{key}",
        "fill": metadata["fill_value"],
    }
    return Blocks(uri, name, dimensions, *layout, attributes, **storage)


def _parse_v3_metadata(uri: str, name: str, metadata: dict[str, Any]) -> Blocks:
    encoding, *compressors = (
        {"id": codec["name"], **codec.get("configuration", {})}
        for codec in metadata["codecs"]
    )
    if encoding["id"] != "bytes" or len(compressors) > 1:
        raise FormatError(
            f"{uri}/{name} uses sharding, transposing or a chain of codecs"
        )
    key_spec = metadata["chunk_key_encoding"]
    prefix, separator = (["c"], "/") if key_spec["name"] == "default" else ([], ".")
    key = (
        key_spec.get("configuration", {})
        .get("separator", separator)
        .join(prefix + ["{}"] * len(metadata["shape"]))
    )
    dtype = np.dtype(metadata["data_type"]).newbyteorder(
        ">" if encoding.get("endian") == "big" else "<"
    )
    attributes = metadata.get("attributes", {})
    if isinstance(attributes.get("_FillValue"), str):
        attributes["_FillValue"] = metadata["fill_value"]
    layout = (
        metadata["shape"],
        metadata["chunk_grid"]["configuration"]["chunk_shape"],
        dtype.str,
    )
    codec = next(iter(compressors), None)
    storage = {
        "codec": codec,
        "path_pattern": f"/{name}/{key}",
        "fill": metadata.get("fill_value"),
    }
    return Blocks(
        uri, name, metadata.get("dimension_names"), *layout, attributes, **storage
    )


def _read_json(uri: str) -> dict[str, Any] | None:
    try:
        with open_file(uri) as file:
            return json.loads(file.read())
    except FileNotFoundError:
        return None


def write_zarr(
    grid: DataFrame,
    uri: str,
    dimensions: Sequence[str],
    variables: Sequence[str],
    chunk_shape: Sequence[int],
) -> None:
    """Write a grid with numeric or time coordinates to a new float64 Zarr store, following xarray conventions.

    Cells are shuffled by chunk, and each task writes its own chunks. Metadata is written last so that a partial
    write is not mistaken for a valid store.
    """
    filesystem, root = resolve_file_system(uri)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise WriteError(f"{uri} already exists")
    axes = list(read_axes(grid, dimensions).values())
    metadata: dict[str, Any] = {".zgroup": {"zarr_format": 2}}
    writes = [_write_chunks(with_indices(grid, axes), uri, variables, chunk_shape)]
    for name in variables:
        metadata |= _build_array_metadata(
            name, dimensions, [axis.size for axis in axes], chunk_shape, {}
        )
    for axis in axes:
        name = quote(axis.name)
        axis_chunk_shape = [max(min(axis.size, _AXIS_CHUNK_SIZE), 1)]
        axis_df = axis.numbered(grid.sparkSession).selectExpr(
            "index AS _i0", f"{as_number(name, axis.data_type)} AS {name}"
        )
        writes.append(_write_chunks(axis_df, uri, [axis.name], axis_chunk_shape))
        attributes = _TIME_ATTRIBUTES if axis.data_type == "timestamp_ntz" else {}
        metadata |= _build_array_metadata(
            axis.name, [axis.name], [axis.size], axis_chunk_shape, attributes
        )
    union_all(writes).count()
    for name, document in (
        metadata | {".zmetadata": {"zarr_consolidated_format": 1, "metadata": metadata}}
    ).items():
        _write_file(f"{uri}/{name}", json.dumps(document).encode())


def _write_chunks(
    cells: DataFrame, uri: str, variables: Sequence[str], chunk_shape: Sequence[int]
) -> DataFrame:
    """Return a DataFrame that writes the chunk files when evaluated. Writes are idempotent across task retries."""

    def write_chunk(chunk_coords: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        key = ".".join(str(coord.as_py()) for coord in chunk_coords)
        local_indices = tuple(
            chunk[f"_i{n}"].to_numpy() % size for n, size in enumerate(chunk_shape)
        )
        for name in variables:
            values = np.full(chunk_shape, np.nan, "<f8")
            values[local_indices] = chunk[name].to_numpy()
            _write_file(f"{uri}/{name}/{key}", zlib.compress(values.tobytes(), 1))
        return pa.table({"chunk_key": [key]})

    key_exprs = {
        f"_chunk{n}": f"_i{n} DIV {size}" for n, size in enumerate(chunk_shape)
    }
    indices = (f"_i{n}" for n in range(len(chunk_shape)))
    cells = cells.selectExpr(
        *indices,
        *quote_all(variables),
        *(f"{sql} AS {name}" for name, sql in key_exprs.items()),
    )
    return cells.groupBy(*key_exprs).applyInArrow(write_chunk, "chunk_key string")


def _build_array_metadata(
    name: str,
    dimensions: Sequence[str],
    shape: Sequence[int],
    chunks: Sequence[int],
    attributes: dict[str, str],
) -> dict[str, Any]:
    layout = {
        "zarr_format": 2,
        "shape": list(shape),
        "chunks": list(chunks),
        "dtype": "<f8",
        "order": "C",
    }
    encoding = {
        "fill_value": "NaN",
        "filters": None,
        "compressor": {"id": "zlib", "level": 1},
    }
    return {
        f"{name}/.zarray": layout | encoding,
        f"{name}/.zattrs": {"_ARRAY_DIMENSIONS": list(dimensions)} | attributes,
    }


def _write_file(uri: str, content: bytes) -> None:
    filesystem, path = resolve_file_system(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)
