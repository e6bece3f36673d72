"""Reader for the first image of a GeoTIFF or BigTIFF: striped or tiled; uncompressed, Deflate or Zstandard."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np

from swellframe.errors import FormatError
from swellframe.session import register_pickle_by_value
from swellframe.sources.arrays.blocks import Blocks
from swellframe.sources.task_files import open_file

register_pickle_by_value(__name__)

# Tag IDs and codes from the TIFF 6.0 and GeoTIFF 1.1 specifications.
_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "block_height",
    279: "lengths",
    284: "planar",
    317: "predictor",
    322: "block_width",
    323: "block_height",
    324: "offsets",
    325: "lengths",
    339: "sample_format",
    33550: "pixel_size",
    33922: "tie_point",
    34735: "geo_keys",
    42113: "no_data",
}
_FIELD_TYPES = {1: "u1", 2: "S1", 3: "u2", 4: "u4", 12: "f8", 16: "u8"}
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_CODECS = {1: None, 8: {"id": "zlib"}, 32946: {"id": "zlib"}, 50000: {"id": "zstd"}}
_RASTER_TYPE_KEY = 1025
_GEOGRAPHIC_CRS_KEY = 2048
_PROJECTED_CRS_KEY = 3072
_DEFAULTS = {
    "compression": [1],
    "bands": [1],
    "planar": [1],
    "predictor": [1],
    "sample_format": [1],
    "geo_keys": [],
}


def geotiff_arrays(uri: str) -> Iterator[Blocks]:
    """Yield the image array ``band_data`` and its coordinates: ``band`` (1-based), ``y`` and ``x`` (pixel centres)."""
    byte_order, tags = _read_tags(uri)
    meta = {name: values[0] for name, values in tags.items() if values}
    if (
        meta["compression"] not in _CODECS
        or meta["predictor"] > 2
        or not {"pixel_size", "tie_point"} <= tags.keys()
    ):
        raise FormatError(
            f"{uri} uses an unsupported compression or predictor, or is not a north-up map"
        )
    geo_keys = dict(zip(tags["geo_keys"][4::4], tags["geo_keys"][7::4]))
    attributes = {
        "crs": geo_keys.get(_PROJECTED_CRS_KEY, geo_keys.get(_GEOGRAPHIC_CRS_KEY))
    }
    if "no_data" in tags:
        attributes["_FillValue"] = float(b"".join(tags["no_data"]))

    sizes = {"band": meta["bands"], "y": meta["height"], "x": meta["width"]}
    interleaved = meta["planar"] == 1
    tiled = "block_width" in meta
    block_sizes = {
        "band": meta["bands"] if interleaved else 1,
        "y": (
            meta["block_height"]
            if tiled
            else min(meta.get("block_height", meta["height"]), meta["height"])
        ),
        "x": meta["block_width" if tiled else "width"],
    }
    dimensions = ["y", "x", "band"] if interleaved else ["band", "y", "x"]
    yield Blocks(
        uri,
        "band_data",
        dimensions,
        [sizes[name] for name in dimensions],
        [block_sizes[name] for name in dimensions],
        f"{byte_order}{_SAMPLE_KINDS[meta['sample_format']]}{meta['bits'] // 8}",
        attributes,
        _CODECS[meta["compression"]],
        spans=list(zip(tags["offsets"], tags["lengths"])),
        differenced_axis=dimensions.index("x") if meta["predictor"] == 2 else None,
    )

    # An array with no backing storage yields its indices (0, 1, 2, ...), which scale and offset map to coordinates.
    (column, row, _, x, y, *_), (width, height, *_) = (
        tags["tie_point"],
        tags["pixel_size"],
    )
    centre = 0.0 if geo_keys.get(_RASTER_TYPE_KEY) == 2 else 0.5
    axes = {
        "band": (1, 1),
        "y": (-height, y - (centre - row) * height),
        "x": (width, x + (centre - column) * width),
    }
    for name, (step, start) in axes.items():
        yield Blocks(
            uri,
            name,
            [name],
            [sizes[name]],
            [sizes[name]],
            "i8",
            {"scale_factor": step, "add_offset": start},
        )


def _read_tags(uri: str) -> tuple[str, dict[str, list[Any]]]:
    with open_file(uri) as file:
        magic = file.read(4)
        if magic not in (b"II*\0", b"MM\0*", b"II+\0", b"MM\0+"):
            raise FormatError(f"{uri} is not a TIFF file")
        byte_order = "<" if magic.startswith(b"II") else ">"
        word = 8 if b"+" in magic else 4

        def read(dtype: str, offset: int, count: int = 1) -> list[Any]:
            return np.frombuffer(
                file.read_at(count * int(dtype[1:]), offset), byte_order + dtype
            ).tolist()

        (ifd_offset,), count_bytes = read(f"u{word}", word), 8 if word == 8 else 2
        tags = dict(_DEFAULTS)
        for entry_index in range(read(f"u{count_bytes}", ifd_offset)[0]):
            entry = ifd_offset + count_bytes + entry_index * (4 + 2 * word)
            (tag, field_type), (count, offset) = read("u2", entry, 2), read(
                f"u{word}", entry + 4, 2
            )
            if tag in _TAGS:
                dtype = _FIELD_TYPES[field_type]
                tags[_TAGS[tag]] = read(
                    dtype,
                    entry + 4 + word if count * int(dtype[1:]) <= word else offset,
                    count,
                )
    return byte_order, tags
