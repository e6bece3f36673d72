"""A DataFrame wrapper with metadata describing the role of each column."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from swellframe.errors import QueryError
from swellframe.model.crs import WGS84, Crs
from swellframe.model.datasource import GRID, TABLE
from swellframe.model.geometry import FULL_TURN


@dataclass(frozen=True)
class Dataset:
    """A long-format dataset with one column per coordinate and one per variable.

    ``coordinates`` maps standard keys to column names. ``companions`` maps auxiliary columns, such as a timestamp's
    index in a requested series or a sampled point's properties, to the coordinate key they describe; they are retained
    as long as that coordinate is. ``has_bounds`` indicates that columns ``xmin`` to ``ymax`` hold each geometry's
    bounding box, and ``multipart`` that MultiPolygons are valid geometries. ``attributes`` holds per-column metadata.
    """

    frame: DataFrame
    coordinates: Mapping[str, str]
    container: str = GRID
    crs: Crs = WGS84
    row_id: str | None = None
    companions: Mapping[str, str] = field(default_factory=dict)
    has_bounds: bool = False
    multipart: bool = True
    attributes: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def column(self, key: str) -> str:
        """Return the column name for a coordinate key."""
        if key not in self.coordinates:
            raise QueryError(
                f"The datasource has no {key!r} coordinate, only {dict(self.coordinates)}"
            )
        return self.coordinates[key]

    def has(self, *keys: str) -> bool:
        """Return whether the dataset has all of the given coordinates."""
        return all(key in self.coordinates for key in keys)

    @property
    def variables(self) -> list[str]:
        excluded = {*self.coordinates.values(), *self.companions, self.row_id}
        return [name for name in self.frame.columns if name not in excluded]

    @property
    def numeric_variables(self) -> list[str]:
        return [
            name
            for name in self.variables
            if isinstance(self.frame.schema[name].dataType, NumericType)
        ]

    @property
    def directions(self) -> list[str]:
        """Circular variables in degrees, identified by ``modulo: 360`` or a directional CF ``standard_name``."""

        def is_circular(attrs: Mapping[str, Any]) -> bool:
            name_match = re.search(
                "_(from|to)_direction(_|$)", str(attrs.get("standard_name"))
            )
            return (
                attrs.get("modulo") == FULL_TURN
                or bool(name_match)
                and "deg" in attrs.get("units", "degree")
            )

        numeric_columns = self.numeric_variables
        return [
            name
            for name, attrs in self.attributes.items()
            if name in numeric_columns and is_circular(attrs)
        ]

    @property
    def wraps(self) -> bool:
        """Whether longitude is declared periodic (``modulo: 360``), so it may wrap from the last value to the first."""
        return (
            self.crs.is_geographic
            and self.attributes.get(self.coordinates.get("x"), {}).get("modulo")
            == FULL_TURN
        )

    @property
    def is_curvilinear(self) -> bool:
        """Whether this is a grid indexed by i and j, with explicit x and y coordinates for each node."""
        return self.container == GRID and self.has("i", "j", "x", "y")

    @property
    def is_rectilinear(self) -> bool:
        """Whether this is a grid with independent x and y axes, as opposed to a curvilinear or station grid."""
        return self.container == GRID and self.coordinates.keys() & {
            *self.space_keys
        } - {"g"} == {"x", "y"}

    @property
    def space_keys(self) -> tuple[str, ...]:
        """The spatial coordinate keys. Includes ``s`` unless it represents a season."""
        is_season = self.coordinates.get("s", "").lower().startswith("sea")
        return (
            "x",
            "y",
            "g",
            *(() if is_season else ("s",)),
            *(("i", "j") if self.is_curvilinear else ()),
        )

    def columns_without(self, *keys: str) -> list[str]:
        """Return the grouping columns that remain after aggregating over the coordinates in ``keys``.

        Station tables also exclude x and y, because a station's reported position may vary between readings.
        """
        is_station_table = (
            self.container == TABLE and self.has("s") and "s" in self.space_keys
        )
        dropped_keys = {*keys, "x", "y"} if is_station_table else set(keys)
        column_keys = {name: key for key, name in self.coordinates.items()} | dict(
            self.companions
        )
        return [
            name
            for name in self.frame.columns
            if name in column_keys and column_keys[name] not in dropped_keys
        ]

    @property
    def ordering(self) -> list[str]:
        """The sort columns: time, station, row id, auxiliary columns, other coordinates, then position."""
        other_keys = sorted(self.coordinates.keys() - set("tsyxg"))
        names = [
            self.coordinates.get("t"),
            self.coordinates.get("s"),
            self.row_id,
            *sorted(self.companions),
        ]
        return [
            name
            for name in [
                *names,
                *(self.coordinates.get(key) for key in [*other_keys, *"yxg"]),
            ]
            if name
        ]

    def with_frame(self, df: DataFrame, **changes: Any) -> Dataset:
        """Return a copy backed by ``df`` with ``changes`` applied, dropping coordinates that are missing from ``df``."""
        updated = dataclasses.replace(self, **changes)
        columns = set(df.columns)
        return dataclasses.replace(
            updated,
            frame=df,
            coordinates={
                key: name
                for key, name in updated.coordinates.items()
                if name in columns
            },
            companions={
                name: key for name, key in updated.companions.items() if name in columns
            },
            row_id=updated.row_id if updated.row_id in columns else None,
        )

    def where(self, condition: str) -> Dataset:
        """Filter rows by a SQL condition."""
        return dataclasses.replace(self, frame=self.frame.where(condition))
