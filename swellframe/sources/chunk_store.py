"""Storage for a single grid variable as dense chunks, along with its axes and shape metadata."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellframe.functions.sql import quote
from swellframe.operators.axes import read_axes
from swellframe.operators.chunks import from_chunks, to_chunks
from swellframe.operators.joins import union_all
from swellframe.session import run_concurrently
from swellframe.sources.files import Files


class ChunkStore:
    """A folder with the Parquet tables ``chunks`` and ``axes``, and an ``array.json`` metadata file written last.

    Each data file holds many chunks sorted by key, which supports single-chunk lookups without creating millions of
    small files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = Files(spark, folder)

    def write(
        self,
        grid: DataFrame,
        dimensions: Sequence[str],
        variable: str,
        chunk_shape: Sequence[int],
    ) -> None:
        """Write the chunks, axes and metadata for ``variable``. The folder must be new."""
        axes = list(read_axes(grid, dimensions).values())
        chunks = to_chunks(grid, axes, variable, chunk_shape).sortWithinPartitions(
            "chunk_key"
        )
        axis_values = union_all(axis.numbered(self._spark) for axis in axes)
        run_concurrently(
            self._spark,
            lambda: chunks.write.parquet(f"{self._folder}/chunks"),
            lambda: axis_values.write.parquet(f"{self._folder}/axes"),
        )
        metadata = {
            "variable": variable,
            "dimensions": list(dimensions),
            "shape": [axis.size for axis in axes],
            "chunk_shape": list(chunk_shape),
            "schema": chunks.schema.jsonValue(),
        }
        self._files.publish_text(f"{self._folder}/array.json", json.dumps(metadata))

    def description(self) -> dict[str, Any]:
        """Read the array metadata, including ``variable``, ``dimensions``, ``shape`` and ``chunk_shape``."""
        return json.loads(self._files.read_text(f"{self._folder}/array.json"))

    def chunks(self) -> DataFrame:
        """Read the chunks in the format produced by `to_chunks`."""
        schema = StructType.fromJson(self.description()["schema"])
        return self._spark.read.schema(schema).parquet(f"{self._folder}/chunks")

    def cells(self) -> DataFrame:
        """Read the array back as a long-format table, omitting cells with missing values."""
        metadata = self.description()
        axis_values = self._spark.read.parquet(f"{self._folder}/axes")
        axes = [
            axis_values.select("index", quote(name)).dropna()
            for name in metadata["dimensions"]
        ]
        return from_chunks(
            self.chunks(), axes, metadata["variable"], metadata["chunk_shape"]
        )
