"""Header parser for classic NetCDF files (CDF-1, CDF-2 and CDF-5). HDF5-based NetCDF-4 is not supported."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any, BinaryIO

import numpy as np

from swellframe.errors import FormatError
from swellframe.session import register_pickle_by_value
from swellframe.sources.arrays.blocks import VALUES_PER_RUN, Blocks
from swellframe.sources.task_files import open_file

register_pickle_by_value(__name__)

# NumPy dtypes for NetCDF type codes 1 to 11.
_DTYPES = dict(
    enumerate(
        [">i1", "S1", ">i2", ">i4", ">f4", ">f8", ">u1", ">u2", ">u4", ">i8", ">u8"],
        start=1,
    )
)


class _HeaderReader:
    """Sequential reader for big-endian, four-byte-aligned header fields."""

    def __init__(self, file: BinaryIO, uri: str):
        self._file, magic = file, file.read(4)
        if magic not in (b"CDF\x01", b"CDF\x02", b"CDF\x05"):
            raise FormatError(
                f"{uri} is not a classic NetCDF file; NetCDF-4 can be converted with nccopy -k cdf5"
            )
        self._count_bytes = 8 if magic[3] == 5 else 4
        self.offset_bytes = 4 if magic[3] == 1 else 8

    def number(self, n_bytes: int | None = None) -> int:
        return int.from_bytes(self._file.read(n_bytes or self._count_bytes))

    def values(self, dtype: str) -> Any:
        n_bytes = self.number() * np.dtype(dtype).itemsize
        content = self._file.read(n_bytes + -n_bytes % 4)[:n_bytes]
        return (
            content.decode(errors="replace")
            if dtype == "S1"
            else np.frombuffer(content, dtype).squeeze().tolist()
        )

    def names(self) -> Iterator[str]:
        """Iterate over the names in the next list. The caller must consume the rest of each entry before advancing."""
        self.number(4)
        return (self.values("S1") for _ in range(self.number()))

    def attributes(self) -> dict[str, Any]:
        return {name: self.values(_DTYPES[self.number(4)]) for name in self.names()}


def netcdf_arrays(uri: str) -> Iterator[Blocks]:
    """Yield the block layout of each numeric array in a NetCDF file."""
    with open_file(uri) as file:
        header = _HeaderReader(file, uri)
        n_records = header.number()
        dim_sizes = {name: header.number() for name in header.names()}
        crs = header.attributes().get("crs")
        variables = []
        for name in header.names():
            dimensions = [
                list(dim_sizes)[header.number()] for _ in range(header.number())
            ]
            attributes, dtype, _ = (
                header.attributes(),
                _DTYPES[header.number(4)],
                header.number(),
            )
            variables.append(
                (
                    name,
                    dimensions,
                    attributes | {"crs": crs},
                    dtype,
                    header.number(header.offset_bytes),
                )
            )

    # Variables along the record dimension (stored with length 0) are interleaved one record at a time.
    record_sizes = [
        math.prod(dim_sizes[name] for name in dimensions[1:]) * np.dtype(dtype).itemsize
        for _, dimensions, _, dtype, _ in variables
        if dimensions and not dim_sizes[dimensions[0]]
    ]
    record_stride = sum(
        size + (-size % 4 if len(record_sizes) > 1 else 0) for size in record_sizes
    )
    for name, dimensions, attributes, dtype, offset in variables:
        shape = [dim_sizes[dimension] or n_records for dimension in dimensions]
        if dtype == "S1" or not dimensions or 0 in shape:
            continue
        is_record_var = not dim_sizes[dimensions[0]]
        n_outer = next(
            n
            for n in range(is_record_var, len(shape) + 1)
            if math.prod(shape[n:]) <= VALUES_PER_RUN
        )
        records = (offset, record_stride, math.prod(shape[is_record_var:n_outer]))
        yield Blocks(
            uri,
            name,
            dimensions,
            shape,
            [1] * n_outer + shape[n_outer:],
            dtype,
            attributes,
            records=records,
        )
