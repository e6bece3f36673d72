"""Datasource writes: validate the properties, stage the rows, and commit both atomically."""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellframe.errors import CrsError, DatasourceError, GeometryError, WriteError
from swellframe.functions.sql import literal
from swellframe.model.crs import WGS84, Crs
from swellframe.model.datasource import (
    FEATURES,
    GRID,
    TABLE,
    Datasource,
    infer_coordinates,
)
from swellframe.model.geometry import Geometry
from swellframe.operators.columns import with_columns
from swellframe.operators.reproject import reproject_geometry
from swellframe.session import observe_metrics
from swellframe.sources import inference
from swellframe.sources.appending import AppendOperation
from swellframe.sources.stored import (
    GROUP_COLUMN,
    PartitionLayout,
    StoredSource,
    group_of,
)
from swellframe.sources.versioned import StagedWrite

# Driver name for datasources whose data is managed by the store itself.
STORE_DRIVER = "store"

_PROPERTY_ALIASES = {"geometry": "geom", "driver_args": "args", "dataschema": "schema"}
_IMMUTABLE_PROPERTIES = ("driver", "args", "created")


@dataclass(frozen=True)
class WriteOptions:
    """Options for writing rows; see `Store.write_datasource` for details."""

    append: str | bool = False
    overwrite: bool = False
    group: str | None = None
    order: str | None = None
    batch: tuple[str, int] | None = None
    period: str | None = None
    series: Sequence[str] | None = None

    @property
    def marks(self) -> dict[str, int]:
        return {f"batch:{self.batch[0]}": self.batch[1]} if self.batch else {}


def create_or_update_entry(
    spark: SparkSession,
    datasource_id: str,
    existing: Datasource | None,
    properties: Mapping[str, Any],
    now: dt.datetime,
    crs: Any = None,
) -> Datasource:
    """Apply ``properties`` to the ``existing`` entry or a new one. A footprint among them is interpreted in ``crs``."""
    updates = {
        _PROPERTY_ALIASES.get(name, name): value for name, value in properties.items()
    }
    for name in [
        name for name in _IMMUTABLE_PROPERTIES if existing and name in updates
    ]:
        if updates.pop(name) != getattr(existing, name):
            warnings.warn(
                f"The property {name!r} of a datasource cannot be changed", stacklevel=3
            )
    try:
        if crs is not None and updates.get("geom") is not None:
            updates["geom"] = reproject_geometry(
                spark, Geometry.parse(updates["geom"]), crs, WGS84
            )
        entry = (existing or Datasource(datasource_id, created=now)).changed(
            **updates | {"modified": now}
        )
        return entry if crs is None else entry.stamped(Crs.parse(crs))
    except (DatasourceError, GeometryError, CrsError) as error:
        raise WriteError(str(error)) from error


def write_entry(
    source: StoredSource, entry: Datasource, drop_rows: bool = False
) -> None:
    """Commit a catalog entry without writing data, optionally dropping the existing rows."""
    source.commit(
        drop=source.keys if drop_rows else (),
        entry=_with_default_footprint(_validate_entry(entry)),
    )


def write_empty(
    source: StoredSource, entry: Datasource, schema: StructType, period: str
) -> None:
    """Commit an empty datasource with the given schema."""
    entry = _validate_entry(
        inference.with_schema(entry.changed(driver=STORE_DRIVER), schema)
    )
    source.restart(
        entry,
        PartitionLayout(entry.coordinates.get("t"), period),
        StagedWrite(schema, {}),
    )


def write_rows(
    source: StoredSource, entry: Datasource, df: DataFrame, options: WriteOptions
) -> None:
    """Commit rows together with their catalog entry. All validation runs before any row is written."""
    if source.has_reached(options.marks):
        return
    df = with_columns(
        df, {GROUP_COLUMN: literal(options.group)} if options.group else {}
    )
    coordinates = entry.coordinates or infer_coordinates(df.columns)
    container = (
        FEATURES if entry.container == TABLE and "g" in coordinates else entry.container
    )
    entry = entry.changed(coordinates=coordinates, container=container)
    df = inference.with_utc_time(df, coordinates)
    _validate_entry(inference.with_schema(entry, df.schema))

    has_groups = GROUP_COLUMN in df.columns
    is_overwrite = options.overwrite or not options.append and container == GRID
    if (
        source.entry is None
        or source.entry.driver != STORE_DRIVER
        or is_overwrite
        and not (has_groups and source.layout.grouped)
    ):
        _overwrite_rows(source, entry, df, options)
    elif has_groups != source.layout.grouped:
        raise WriteError(
            f"Datasource {entry.id!r} {'has no' if has_groups else 'is kept in'} groups"
        )
    elif isinstance(options.append, str) and not is_overwrite:
        AppendOperation(
            source, entry, df, options.append, options.series, options.order
        ).all_or_nothing(options.marks)
    else:
        staged = source.stage(df)
        replaced_groups = (
            {options.group, *map(group_of, staged.partitions)}
            if is_overwrite
            else set()
        )
        source.commit(
            staged,
            [key for key in source.keys if group_of(key) in replaced_groups],
            entry,
            options.marks,
        )


def _overwrite_rows(
    source: StoredSource, entry: Datasource, df: DataFrame, options: WriteOptions
) -> None:
    """Overwrite all data of a datasource, inferring missing entry metadata in the same pass."""
    entry = inference.with_schema(entry.changed(driver=STORE_DRIVER), df.schema)
    time_col = entry.coordinates.get("t")
    partition_col = (
        time_col if dict(df.dtypes).get(time_col) == "timestamp_ntz" else None
    )
    prev = source.layout
    layout = PartitionLayout(
        partition_col,
        options.period or prev.period,
        GROUP_COLUMN in df.columns,
        prev.clustered,
    )
    df, get_extents = observe_metrics(df, **inference.extent_metrics(entry, df))
    staged = source.stage_as(df, entry, layout)
    # For empty input, Spark prunes the plan node that would have reported the observed metrics.
    entry = inference.with_extents(
        df.sparkSession,
        entry,
        get_extents() if staged.partitions else {},
        entry.modified,
    )
    source.restart(_with_default_footprint(entry), layout, staged, options.marks)


def _validate_entry(entry: Datasource) -> Datasource:
    if missing_cols := entry.unknown_coordinates():
        raise WriteError(
            f"The coordinates {missing_cols} of {entry.id!r} are not columns of its data"
        )
    return entry


def _with_default_footprint(entry: Datasource) -> Datasource:
    if entry.geom is None:
        warnings.warn(
            f"Datasource {entry.id!r} has no footprint and gets the Point (0, 0)",
            stacklevel=4,
        )
    return entry.changed(geom=entry.geom or inference.PLACEHOLDER_FOOTPRINT)
