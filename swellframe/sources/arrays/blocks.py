"""Block layout metadata and block decoding for stored arrays."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

from swellframe import errors
from swellframe.errors import FormatError
from swellframe.session import register_pickle_by_value
from swellframe.sources.task_files import open_file

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)

# Approximate number of values a task decodes at a time.
VALUES_PER_RUN = 2**20

_STANDARD_CALENDARS = ("standard", "gregorian", "proleptic_gregorian")


@dataclass(frozen=True)
class Blocks:
    """A run of ``n_blocks`` consecutive blocks of the array ``variable`` in ``file``, starting at block ``first``.

    Blocks are indexed in row-major order. If ``path_pattern`` is set, each block is a separate file. Otherwise its
    byte range comes from ``spans`` (offset, length) or ``records`` (offset, stride, blocks per record). A missing
    block is filled with ``fill`` if set, and skipped otherwise.
    """

    file: str
    variable: str
    dimensions: list[str]
    shape: list[int]
    block_shape: list[int]
    dtype: str
    attributes: dict[str, Any] = field(default_factory=dict)
    codec: dict[str, Any] | None = None
    path_pattern: str | None = None
    spans: list[tuple[int, int]] | None = None
    records: tuple[int, int, int] | None = None
    differenced_axis: int | None = None
    fill: float | str | None = None
    first: int = 0
    n_blocks: int = 0

    @property
    def block_counts(self) -> list[int]:
        return [
            math.ceil(size / block_size)
            for size, block_size in zip(self.shape, self.block_shape)
        ]

    @property
    def is_time(self) -> bool:
        return " since " in str(self.attributes.get("units"))

    def runs(self) -> Iterator[Blocks]:
        """Split the array into runs of consecutive blocks, each a small unit of work."""
        total = math.prod(self.block_counts)
        length = min(max(VALUES_PER_RUN // math.prod(self.block_shape), 1), 1024)
        for start in range(0, total, length):
            spans = self.spans and self.spans[start : start + length]
            yield replace(
                self, first=start, n_blocks=min(length, total - start), spans=spans
            )

    def cells(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Yield each block's indices along every dimension and its flattened values in physical units."""
        for block_index in range(self.first, self.first + self.n_blocks):
            origin = np.unravel_index(block_index, self.block_counts) * np.array(
                self.block_shape
            )
            extent = np.minimum(self.block_shape, self.shape - origin)
            if (raw_values := self._stored_values(block_index)) is not None:
                indices = list(map(np.arange, origin, origin + extent))
                yield indices, self._physical(
                    raw_values[tuple(map(slice, extent))].ravel()
                )

    def values_at(self, indices: np.ndarray) -> np.ndarray:
        """Look up unique, ascending indices in a full 1-D array, reading only the blocks that contain them."""
        values = np.full(len(indices), np.nan)
        for block_index in np.unique(
            indices[indices < self.shape[0]] // self.block_shape[0]
        ).tolist():
            block = replace(
                self,
                first=block_index,
                n_blocks=1,
                spans=self.spans and self.spans[block_index:],
            )
            for (cell_indices,), block_values in block.cells():
                selection = slice(
                    *np.searchsorted(indices, [cell_indices[0], cell_indices[-1] + 1])
                )
                values[selection] = block_values[indices[selection] - cell_indices[0]]
        return values

    def _stored_values(self, block_index: int) -> np.ndarray | None:
        size = math.prod(self.block_shape)
        if self.path_pattern:
            try:
                with open_file(
                    self.file
                    + self.path_pattern.format(
                        *np.unravel_index(block_index, self.block_counts)
                    )
                ) as file:
                    content = file.read()
            except FileNotFoundError:
                return (
                    None
                    if self.fill is None
                    else np.full(self.block_shape, self._fill_value())
                )
        elif self.spans or self.records:
            offset, length = self._span(
                block_index, size * np.dtype(self.dtype).itemsize
            )
            with open_file(self.file) as file:
                content = file.read_at(length, offset)
            if len(content) < length:
                raise FormatError(
                    f"{self.file} ends within the data of {self.variable!r}"
                )
        else:
            return np.arange(size) + block_index * size
        if not content and self.spans:
            return None
        values = self._shaped(_decompress(content, self.codec), block_index)
        return (
            values
            if self.differenced_axis is None
            else values.cumsum(self.differenced_axis, values.dtype.type)
        )

    def _fill_value(self) -> np.generic:
        """Cast ``fill`` to the array's dtype. In JSON, a float may be a string such as "NaN" or a hex bit pattern."""
        dtype = np.dtype(self.dtype)
        if isinstance(self.fill, str) and self.fill.startswith("0x"):
            return np.frombuffer(bytes.fromhex(self.fill[2:]), dtype.newbyteorder(">"))[
                0
            ]
        return dtype.type(self.fill)

    def _shaped(self, content: bytes, block_index: int) -> np.ndarray:
        """Convert a block's bytes to an array. Only an image's last strip may omit rows, those past the image edge."""
        origin = np.unravel_index(block_index, self.block_counts) * np.array(
            self.block_shape
        )
        clipped_shape = np.minimum(self.block_shape, self.shape - origin).tolist()
        for shape in [self.block_shape, *([clipped_shape] if self.spans else [])]:
            if len(content) == math.prod(shape) * np.dtype(self.dtype).itemsize:
                return np.frombuffer(content, self.dtype).reshape(shape)
        raise FormatError(
            f"Block {block_index} of {self.variable!r} in {self.file} does not have the size of its shape"
        )

    def _span(self, block_index: int, block_bytes: int) -> tuple[int, int]:
        if self.spans:
            return self.spans[block_index - self.first]
        offset, stride, per_record = self.records
        return (
            offset
            + block_index // per_record * stride
            + block_index % per_record * block_bytes,
            block_bytes,
        )

    def _physical(self, raw_values: np.ndarray) -> np.ndarray:
        """Apply CF decoding: scale and offset, mask fill values as NaN, and convert times to epoch microseconds."""
        attrs = self.attributes
        fill_values = [
            attrs[name]
            for name in ("_FillValue", "missing_value")
            if attrs.get(name) is not None
        ]
        values = raw_values.astype(float) * attrs.get("scale_factor", 1) + attrs.get(
            "add_offset", 0
        )
        fill_type = raw_values.dtype if raw_values.dtype.kind == "f" else float
        values[np.isin(raw_values, np.array(fill_values, float).astype(fill_type))] = (
            np.nan
        )
        if not self.is_time:
            return values
        if attrs.get("calendar", "standard").lower() not in _STANDARD_CALENDARS:
            raise FormatError(
                f"{self.file} counts time in the calendar {attrs['calendar']!r}"
            )
        unit, _, origin = attrs["units"].partition(" since ")
        origin_micros = pd.Timestamp(origin).as_unit("us").asm8.astype(np.int64)
        return (
            np.rint(values * (pd.Timedelta(1, unit.lower()) / pd.Timedelta(1, "us")))
            + origin_micros
        )


def _decompress(content: bytes, codec: dict[str, Any] | None) -> bytes:
    if codec is None:
        return content
    if codec["id"] in ("zlib", "gzip"):
        return zlib.decompress(content, wbits=zlib.MAX_WBITS | 32)
    if codec["id"] in ("zstd", "bz2"):
        return pa.input_stream(pa.py_buffer(content), compression=codec["id"]).read()
    try:
        import numcodecs
    except ImportError as error:
        raise FormatError(
            f"The codec {codec['id']!r} needs the package numcodecs on the executors"
        ) from error
    return numcodecs.get_codec(codec).decode(content)
