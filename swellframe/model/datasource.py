"""Datasource catalog entries and their validation rules."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from swellframe.errors import DatasourceError
from swellframe.model.crs import Crs
from swellframe.model.geometry import Box, Geometry
from swellframe.model.times import format_iso_period, to_catalog_period, to_utc

ID_PATTERN = r"[a-z0-9_-]{3,80}"
MAX_NAME_LENGTH = 128
MAX_DESCRIPTION_LENGTH = 1500

# Placeholder driver for metadata-only entries.
NO_DRIVER = "_null"

# Container types define what each row represents: an array cell, an observation, or a geometry with properties.
GRID, TABLE, FEATURES = CONTAINERS = ("grid", "table", "features")

SCHEMA_SECTIONS = ("attrs", "dims", "coords", "data_vars")

# Standard coordinate keys and the column name prefixes used to infer them.
COORDINATE_KEYS = {
    "b": ("ban",),  # raster band
    "c": ("cat",),  # category
    "d": ("dir",),  # direction
    "e": ("ens",),  # ensemble member
    "f": ("fre",),  # frequency
    "g": ("geo",),  # geometry
    "i": (),  # generic coordinate
    "j": (),
    "k": (),
    "m": ("mon",),  # month
    "q": (),  # quantile
    "s": ("sta", "sit", "sea"),  # station or season
    "t": ("tim",),  # time
    "x": ("x", "lon", "eas"),
    "y": ("y", "lat", "nor"),
    "z": ("z", "dep", "lev"),
}
KEY_BY_PREFIX = {
    prefix: key for key, prefixes in COORDINATE_KEYS.items() for prefix in prefixes
}
PREFIX_LENGTH = 3


def infer_coordinates(column_names: Iterable[str]) -> dict[str, str]:
    """Infer coordinate keys from the first three letters of each column name, using the last match for each key."""
    key_by_column = {
        name: KEY_BY_PREFIX.get(name[:PREFIX_LENGTH].lower()) for name in column_names
    }
    return {key: name for name, key in key_by_column.items() if key}


def default_name(datasource_id: str) -> str:
    """Derive a display name from an id: ``regional_wave-hindcast`` becomes ``Regional wave hindcast``."""
    return datasource_id.capitalize().replace("_", " ").replace("-", " ")


@dataclass(frozen=True)
class Datasource:
    """Catalog metadata for a datasource, normalised and validated on construction.

    ``geom`` is the footprint in WGS84. ``parchive`` and ``pforecast`` are the archive period and forecast horizon
    of a rolling datasource. ``coordinates`` maps standard keys to column names. ``schema`` has the sections ``attrs``,
    ``dims``, ``coords`` and ``data_vars``. ``driver`` and ``args`` define the storage location, and ``parameters``
    holds the default access parameters. ``row_id`` names a column that distinguishes rows with equal coordinates;
    higher values are newer. ``has_bounds`` indicates that columns ``xmin`` to ``ymax`` hold each row's bounding box,
    and ``multipart`` allows MultiPolygons as row geometries.
    """

    id: str
    name: str = ""
    description: str = ""
    parameters: Mapping[str, Any] = field(default_factory=dict)
    geom: Geometry | None = None
    tstart: dt.datetime | None = None
    tend: dt.datetime | None = None
    parchive: dt.timedelta | None = None
    pforecast: dt.timedelta | None = None
    tags: Sequence[str] = ()
    labels: Sequence[str] = ()
    info: Mapping[str, Any] = field(default_factory=dict)
    schema: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    coordinates: Mapping[str, str] = field(default_factory=dict)
    container: str = TABLE
    row_id: str | None = None
    has_bounds: bool = False
    multipart: bool = True
    details: str | None = None
    created: dt.datetime | None = None
    modified: dt.datetime | None = None
    expires: dt.datetime | None = None
    driver: str = NO_DRIVER
    args: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        try:
            for name, value in self._normal_form().items():
                object.__setattr__(self, name, value)
        except (TypeError, ValueError, AttributeError) as error:
            raise DatasourceError(f"Datasource {self.id!r}: {error}") from error
        if violations := [
            message for message, is_valid in self._rules().items() if not is_valid
        ]:
            raise DatasourceError(f"Datasource {self.id!r}: {'; '.join(violations)}")

    def _normal_form(self) -> dict[str, Any]:
        provided = {
            name: value for name, value in vars(self).items() if value is not None
        }
        parsers = {
            "geom": Geometry.parse,
            "parchive": to_catalog_period,
            "pforecast": to_catalog_period,
        }
        parsers |= dict.fromkeys(
            ("tstart", "tend", "created", "modified", "expires"), to_utc
        )
        return {
            "name": self.name or default_name(self.id),
            "description": self.description or "",
            "schema": {
                section: dict(provided.get("schema", {}).get(section) or {})
                for section in SCHEMA_SECTIONS
            },
            **{name: list(provided.get(name, ())) for name in ("tags", "labels")},
            **{
                name: dict(provided.get(name, {}))
                for name in ("parameters", "info", "coordinates", "args")
            },
            **{
                name: parse(provided[name])
                for name, parse in parsers.items()
                if name in provided
            },
        }

    def _rules(self) -> dict[str, Any]:
        has_valid_keys = self.coordinates.keys() <= COORDINATE_KEYS.keys()
        return {
            "the id must be 3 to 80 lower-case letters, digits, '_' and '-'": re.fullmatch(
                ID_PATTERN, self.id
            ),
            f"the name has at most {MAX_NAME_LENGTH} characters": len(self.name)
            <= MAX_NAME_LENGTH,
            f"the description has at most {MAX_DESCRIPTION_LENGTH} characters": (
                len(self.description) <= MAX_DESCRIPTION_LENGTH
            ),
            "the footprint must be in WGS84 degrees": self.geom is None
            or self.geom.is_geographic,
            f"coordinates map the keys {', '.join(COORDINATE_KEYS)} to column names": (
                has_valid_keys
                and all(isinstance(name, str) for name in self.coordinates.values())
            ),
            f"the container is one of {', '.join(CONTAINERS)}": self.container
            in CONTAINERS,
            "details must be a web address": self.details is None
            or re.match(r"https?://\S", self.details),
            "a driver is needed": self.driver is not None,
        }

    @property
    def geometry(self) -> Geometry | None:
        return self.geom

    @property
    def bounds(self) -> Box | None:
        return self.geom and self.geom.bounds

    @property
    def variables(self) -> Mapping[str, Any]:
        return self.schema["data_vars"]

    @property
    def attributes(self) -> Mapping[str, Any]:
        return self.schema["attrs"]

    @property
    def crs(self) -> Crs:
        """The coordinate reference system of the data. The footprint is always in WGS84."""
        return Crs.parse(self.attributes.get("crs"))

    def time_range(self, now: dt.datetime) -> tuple[dt.datetime | None, dt.datetime]:
        """Return the time range as of ``now``, preferring fixed bounds to rolling ones. An unknown start is None."""
        rolling_start = None if self.parchive is None else now - self.parchive
        return self.tstart or rolling_start, self.tend or now + (
            self.pforecast or dt.timedelta(0)
        )

    def unknown_coordinates(self) -> list[str]:
        """Return the coordinate columns that are missing from the schema."""
        columns = self.schema["coords"].keys() | self.variables.keys()
        return [name for name in self.coordinates.values() if name not in columns]

    def changed(self, **properties: Any) -> Datasource:
        """Return a validated copy with the given properties replaced."""
        if unknown := sorted(properties.keys() - vars(self).keys()):
            raise DatasourceError(
                f"Datasource {self.id!r}: there is no property {', '.join(unknown)}"
            )
        return dataclasses.replace(self, **properties)

    def stamped(self, crs: Crs) -> Datasource:
        """Return a copy with ``crs`` set in the schema attributes. The attribute is omitted for the default, WGS84."""
        attributes = {
            name: value for name, value in self.attributes.items() if name != "crs"
        }
        return self.changed(
            schema={
                **self.schema,
                "attrs": attributes | ({"crs": crs.stamp} if crs.stamp else {}),
            }
        )

    def to_document(self) -> dict[str, Any]:
        """Serialise the entry to a JSON-compatible dict that can be loaded with ``Datasource(**document)``."""

        def to_json_value(value: Any) -> Any:
            if isinstance(value, dt.timedelta):
                return format_iso_period(value)
            return getattr(value, "__geo_interface__", str(value))

        return json.loads(json.dumps(vars(self), default=to_json_value))

    def __str__(self) -> str:
        start = self.tstart or (self.parchive and f"now - {self.parchive}") or "unknown"
        end = self.tend or (self.pforecast and f"now + {self.pforecast}") or "now"
        return (
            f"{self.name} [{self.id}]: bounds {self.bounds and tuple(self.bounds)}, times {start} to {end}, "
            f"{len(self.variables)} variables, {len(self.attributes)} attributes"
        )
