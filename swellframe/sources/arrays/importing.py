"""Read a folder of array files into a long-format table and import it as a datasource."""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swellframe.errors import FormatError
from swellframe.functions.sql import constant, literal, is_in
from swellframe.functions.times import from_epoch_micros
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID, Datasource, infer_coordinates
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import named
from swellframe.session import measured, register_pickle_by_value
from swellframe.sources.arrays.blocks import Blocks
from swellframe.sources.arrays.geotiff import geotiff_arrays
from swellframe.sources.arrays.netcdf import netcdf_arrays
from swellframe.sources.arrays.zarr import zarr_arrays
from swellframe.sources.files import Files
from swellframe.store import Store

register_pickle_by_value(__name__)

_READERS_BY_SUFFIX = {
    "nc": netcdf_arrays,
    "tif": geotiff_arrays,
    "tiff": geotiff_arrays,
    "zarr": zarr_arrays,
}
_RUN_COLUMNS = ["variable", "dimensions", "data_type", "crs", "blocks", "axes"]
_RUN_SCHEMA = ", ".join(f"{name} string" for name in _RUN_COLUMNS)


def read_arrays(
    spark: SparkSession, folder: str, variables: Sequence[str] | None = None
) -> Dataset:
    """Read the NetCDF and GeoTIFF files under ``folder``, and its top-level ``*.zarr`` stores, as a single grid.

    The files may partition the grid by any dimension or by variable. Overlapping cells are deduplicated, and reading
    a cell fails if its values conflict. ``variables`` must share the same dimensions; by default, the variables with
    the most dimensions are read.
    """
    runs, metrics = measured(
        _list_dataset_paths(spark, folder).mapInArrow(_list_runs, _RUN_SCHEMA),
        n_runs="count(1)",
    )
    runs = (
        runs.where(f"variable = dimensions OR {is_in('variable', variables)}")
        if variables
        else runs
    )
    signatures = runs.drop("blocks", "axes").distinct().collect()
    if not (data_vars := {sig for sig in signatures if sig.dimensions != sig.variable}):
        raise FormatError(
            f"The files in {folder} do not hold the variables of one grid"
        )
    dimensions = max(sorted(sig.dimensions.split("/") for sig in data_vars), key=len)
    grid_vars = {
        sig for sig in data_vars if set(sig.dimensions.split("/")) == set(dimensions)
    }
    if skipped := sorted({sig.variable for sig in data_vars - grid_vars}):
        warnings.warn(
            f"The variables {skipped} lack the dimensions {dimensions}; read them on their own",
            stacklevel=2,
        )
    crs, *other_crs = {Crs.parse(sig.crs) for sig in grid_vars}
    if other_crs:
        raise FormatError(f"The files in {folder} use different reference systems")

    names = sorted({sig.variable for sig in grid_vars})
    grid_runs = runs.where(
        f"{is_in('variable', names)} AND {is_in('dimensions', {sig.dimensions for sig in grid_vars})}"
    )
    n_partitions = max(
        min(metrics["n_runs"], spark.sparkContext.defaultParallelism),
        metrics["n_runs"] // 8,
    )
    # If files disagree on a coordinate's type, the wider type sorts last and takes precedence.
    types = dict(
        sorted(
            (sig.variable, sig.data_type)
            for sig in signatures
            if sig.variable == sig.dimensions
        )
    )
    cells = _decode(
        grid_runs.repartition(n_partitions),
        {name: types.get(name) for name in dimensions},
    )
    agg_exprs = {name: _unique_value_expr(name, folder) for name in names}
    return Dataset(
        grouped(cells, dimensions, agg_exprs),
        _infer_coordinate_keys(dimensions),
        GRID,
        crs,
    )


def _unique_value_expr(variable: str, folder: str) -> str:
    """Build a SQL aggregate that returns a cell's value for ``variable`` and raises if files have conflicting values."""
    value = f"IF(_variable = {literal(variable)}, _value, NULL)"
    error_message = literal(
        f"Files in {folder} hold different values of {variable} for the same cell"
    )
    return (
        f"IF(min({value}) <=> max({value}), max({value}), raise_error({error_message}))"
    )


def import_arrays(
    store: Store, datasource_id: str, folder: str, **properties: Any
) -> Datasource:
    """Import a folder of array files as a grid datasource, overwriting any existing data for ``datasource_id``."""
    grid = read_arrays(store.spark, folder)
    metadata = {
        "container": GRID,
        "coordinates": grid.coordinates,
        "crs": grid.crs,
    } | properties
    return store.write_datasource(datasource_id, grid.frame, overwrite=True, **metadata)


def _list_dataset_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List the Zarr stores and files to read, without recursing into stores, which may hold millions of chunks."""
    files = Files(spark, folder)
    stores = (
        [folder]
        if folder.endswith(".zarr")
        else [f"{folder}/{name}" for name in files.children(folder, "*.zarr")]
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{nc,tif,tiff}"
    )
    if not stores:
        return reader.load(folder).select("path")
    stores_df = spark.sql(
        f"SELECT explode({constant(stores, 'array<string>')}) AS path"
    )
    siblings = (
        []
        if folder in stores
        else sorted(
            {f"{folder}/{name}" for name in files.children(folder)} - set(stores)
        )
    )
    return (
        stores_df.union(reader.load(siblings).select("path")) if siblings else stores_df
    )


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in _list_file_runs(path)
    )
    for batch_rows in batched(rows, 1024):
        yield pa.record_batch(
            [pa.array(column, pa.string()) for column in zip(*batch_rows)],
            names=_RUN_COLUMNS,
        )


def _list_file_runs(path: str) -> Iterator[tuple]:
    """Yield one row per run of blocks in a file, including the storage layout of the run's coordinate arrays."""
    arrays = list(_READERS_BY_SUFFIX[path.rpartition(".")[2]](path))
    coordinates = {
        array.variable: vars(array)
        for array in arrays
        if list(array.dimensions) == [array.variable]
    }
    for array in arrays:
        axes = json.dumps(
            {
                name: coordinates[name]
                for name in array.dimensions
                if name in coordinates
            }
        )
        yield from (
            (*_get_array_signature(array), json.dumps(vars(run)), axes)
            for run in array.runs()
        )


def _get_array_signature(array: Blocks) -> tuple[str, str, str, str | None]:
    packing = (
        array.attributes.get("scale_factor", 1),
        array.attributes.get("add_offset", 0),
    )
    is_integer = np.dtype(array.dtype).kind != "f" and all(
        isinstance(value, int) for value in packing
    )
    data_type = (
        "timestamp_ntz" if array.is_time else "bigint" if is_integer else "double"
    )
    crs = array.attributes.get("crs")
    return array.variable, "/".join(array.dimensions), data_type, crs and str(crs)


def _decode(runs: DataFrame, dim_types: Mapping[str, str | None]) -> DataFrame:
    """Decode runs into one row per ``_value``, with its ``_variable`` and its coordinates cast to ``dim_types``.

    Each task reads only the coordinate values its run needs from the same file, which avoids a join. A dimension
    whose type is None has no coordinate array and uses its index instead.
    """
    names = [*(f"_c{n}" for n in range(len(dim_types))), "_value"]

    def read_coords(
        name: str, indices: Sequence[np.ndarray], axis: dict | None
    ) -> list[np.ndarray]:
        unique_idx = np.unique(np.concatenate(indices))
        values = (
            Blocks(**axis).values_at(unique_idx)
            if axis
            else unique_idx * (np.nan if dim_types[name] else 1.0)
        )
        return [values[np.searchsorted(unique_idx, idx)] for idx in indices]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            run, axes = Blocks(**json.loads(row["blocks"])), json.loads(row["axes"])
            blocks = list(run.cells())
            dim_indices = zip(run.dimensions, zip(*(indices for indices, _ in blocks)))
            for (_, values), *coords in zip(
                blocks,
                *(read_coords(dim, idx, axes.get(dim)) for dim, idx in dim_indices),
            ):
                mesh = dict(zip(run.dimensions, np.meshgrid(*coords, indexing="ij")))
                columns = [
                    pa.array(array.ravel(), from_pandas=True)
                    for array in (*map(mesh.get, dim_types), values)
                ]
                yield pa.record_batch(
                    [pa.repeat(run.variable, len(values)), *columns],
                    names=["_variable", *names],
                )

    def cast_coord(column: str, data_type: str | None) -> str:
        is_time = data_type == "timestamp_ntz"
        return (
            from_epoch_micros(f"bigint({column})")
            if is_time
            else f"CAST({column} AS {data_type or 'bigint'})"
        )

    schema = ", ".join(["_variable string", *(f"{name} double" for name in names)])
    coord_exprs = {
        name: cast_coord(column, data_type)
        for (name, data_type), column in zip(dim_types.items(), names)
    }
    return (
        runs.select("blocks", "axes")
        .mapInArrow(decode, schema)
        .selectExpr("_variable", "_value", *named(coord_exprs))
    )


def _infer_coordinate_keys(dimensions: Sequence[str]) -> dict[str, str]:
    inferred = infer_coordinates(dimensions)
    return inferred | dict(
        zip("ijk", (name for name in dimensions if name not in inferred.values()))
    )
