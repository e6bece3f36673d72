"""Query models that define how to filter and aggregate a datasource."""

from __future__ import annotations

import dataclasses
import datetime as dt
import difflib
import hashlib
import json
import math
import warnings
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, TypeVar

from swellframe.errors import QueryError
from swellframe.model.crs import Crs
from swellframe.model.geometry import Box, Geometry
from swellframe.model.times import Frequency, format_iso_period, to_time_or_period

FILTER_TYPES = ("range", "series", "trajectory")
GEOFILTER_TYPES = ("bbox", "feature")
INTERPOLATIONS = ("linear", "nearest")
AREA_INTERPOLATION = "area"
RESAMPLE_METHODS = ("linear", "nearest", "mean")
OPERATIONS = ("mean", "min", "max", "std", "sum")

VALID_ID_LENGTHS = range(3, 81)
DESCRIPTIVE_KEYS = ("datasource", "description", "id")
SUGGESTION_SIMILARITY = 0.6

_Part = TypeVar("_Part")


class _ValidatedModel:
    """Base class for query models that coerce and validate their input fields."""

    def _convert(self, name: str, converter: Callable[[Any], Any]) -> None:
        try:
            object.__setattr__(self, name, converter(getattr(self, name)))
        except QueryError:
            raise
        except (TypeError, ValueError, OverflowError) as error:
            raise QueryError(f"{type(self).__name__}.{name}: {error}") from error

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise QueryError(f"{type(self).__name__}: {message}")


def _choice_converter(
    options: Sequence[str], optional: bool = False
) -> Callable[[Any], str]:
    """Build a converter that accepts only ``options``. If ``optional``, None defaults to the first option."""

    def convert(value: Any) -> str:
        if value is None and optional:
            return options[0]
        if value not in options:
            raise ValueError(f"{value!r} is not one of {', '.join(options)}")
        return options[options.index(value)]

    return convert


def _list_of(converter: Callable[[Any], _Part]) -> Callable[[Any], tuple[_Part, ...]]:
    def convert_all(values: Any) -> tuple[_Part, ...]:
        if isinstance(values, (str, Mapping)) or not isinstance(values, Iterable):
            raise TypeError(f"{values!r} is not a list")
        return tuple(map(converter, values))

    return convert_all


def _optional(converter: Callable[[Any], _Part]) -> Callable[[Any], _Part | None]:
    return lambda value: None if value is None else converter(value)


def _part(model: type[_Part]) -> Callable[[Any], _Part]:
    """Build a converter from a mapping to a query model, ignoring unknown fields."""
    names = {model_field.name for model_field in dataclasses.fields(model)}

    def convert(value: Any) -> _Part:
        return (
            value
            if isinstance(value, model)
            else model(**{k: v for k, v in dict(value).items() if k in names})
        )

    return convert


@dataclass(frozen=True)
class TimeFilter(_ValidatedModel):
    """A filter on the time coordinate.

    ``range`` selects times from ``times[0]`` to ``times[1]`` (None is unbounded) and optionally downsamples them to
    ``resolution``, a pandas frequency. ``series`` samples the data at each listed time. ``trajectory`` pairs the
    i-th time with the i-th point of the geofilter. Periods such as ``-P7D`` are relative to the current time.
    """

    times: Sequence[dt.datetime | dt.timedelta | None]
    type: str = "range"
    resolution: str = "native"
    resample: str = "linear"

    def __post_init__(self) -> None:
        self._convert("type", _choice_converter(FILTER_TYPES))
        self._convert("times", _list_of(to_time_or_period))
        self._convert("resample", _choice_converter(RESAMPLE_METHODS, optional=True))
        self._convert("resolution", _resolution)
        self._require(
            self.type != "range" or len(self.times) == 2,
            "a range takes exactly 2 times, start and end",
        )
        self._require(
            self.type == "range" or not self.frequency,
            "only a range can have a resolution",
        )

    @property
    def frequency(self) -> Frequency | None:
        return None if self.resolution == "native" else Frequency.parse(self.resolution)

    def resolved(self, now: dt.datetime) -> list[dt.datetime | None]:
        """Return absolute timestamps, resolving relative periods against ``now``."""
        return [
            now + time if isinstance(time, dt.timedelta) else time
            for time in self.times
        ]


def _resolution(text: str | None) -> str:
    if text not in (None, "native"):
        Frequency.parse(text)
    return text or "native"


@dataclass(frozen=True)
class LevelFilter(_ValidatedModel):
    """A filter on depth or height, with the same types as `TimeFilter`. Linear interpolation does not extrapolate."""

    levels: Sequence[float | None]
    type: str = "range"
    interp: str = "linear"

    def __post_init__(self) -> None:
        self._convert("type", _choice_converter(FILTER_TYPES))
        self._convert("levels", _list_of(_optional(float)))
        self._convert("interp", _choice_converter(INTERPOLATIONS, optional=True))
        self._require(
            self.type != "range" or len(self.levels) == 2,
            "a range takes exactly 2 levels, start and end; use type 'series' for single levels",
        )
        self._require(len(self.levels) > 0, "at least 1 level is needed")


@dataclass(frozen=True)
class FilterGeometry(_ValidatedModel):
    """A reference to all geometries of another datasource, used as the ``geom`` of a geofilter."""

    id: str
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._require(isinstance(self.id, str), "id is the id of a datasource")
        self._convert("parameters", dict)


@dataclass(frozen=True)
class FeatureCollection(_ValidatedModel):
    """Inline GeoJSON Features in longitude and latitude, with the same filter semantics as `FilterGeometry`."""

    features: Sequence[Mapping[str, Any]]
    type: str = "FeatureCollection"

    def __post_init__(self) -> None:
        self._convert("features", _list_of(_feature))


def _feature(given: Any) -> dict[str, Any]:
    members = {
        "id": dict(given).get("id"),
        "properties": dict(dict(given).get("properties") or {}),
    }
    return {
        "type": "Feature",
        "geometry": Geometry.parse(given).__geo_interface__,
    } | members


@dataclass(frozen=True)
class GeoFilter(_ValidatedModel):
    """A spatial filter: a bounding box, a GeoJSON geometry, Feature or FeatureCollection, or another datasource.

    Boxes and polygons subset the data. Points sample a grid using ``interp``, or select table rows within a distance
    of ``resolution``. Otherwise ``resolution`` controls downsampling. ``alltouched`` keeps every grid cell that a
    polygon touches, not just those whose centres it covers. A Feature's ``properties`` are propagated to its points.

    ``interp="area"`` weights grid cells by area instead of selecting them: each polygon yields area-weighted means,
    and a box is regridded to square cells of size ``resolution`` in the query's CRS. Points fall back to ``linear``.
    """

    geom: Box | Geometry | FeatureCollection | FilterGeometry
    type: str = "bbox"
    interp: str = "linear"
    resolution: float = 0.0
    alltouched: bool = False
    properties: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.geom, Mapping) and self.geom.get("properties"):
            self._convert("properties", lambda _: dict(self.geom["properties"]))
        self._convert("type", _choice_converter(GEOFILTER_TYPES))
        self._convert("geom", _parse_filter_geometry)
        self._convert(
            "interp",
            _choice_converter([*INTERPOLATIONS, AREA_INTERPOLATION], optional=True),
        )
        self._convert("resolution", lambda value: float(value or 0))
        self._convert("alltouched", bool)
        self._require(
            0 <= self.resolution < math.inf,
            "resolution must be a finite number, 0 or more",
        )


def _parse_filter_geometry(
    geom: Any,
) -> Box | Geometry | FeatureCollection | FilterGeometry:
    if (
        isinstance(geom, FeatureCollection)
        or isinstance(geom, Mapping)
        and geom.get("type") == "FeatureCollection"
    ):
        return _part(FeatureCollection)(geom)
    if (
        isinstance(geom, FilterGeometry)
        or isinstance(geom, Mapping)
        and "id" in geom
        and "type" not in geom
    ):
        return _part(FilterGeometry)(geom)
    if isinstance(geom, Mapping) and geom.get("type") == "MultiPolygon":
        return FeatureCollection(
            [
                {"type": "Polygon", "coordinates": rings}
                for rings in geom.get("coordinates")
            ]
        )
    if isinstance(geom, (Mapping, str)) or hasattr(geom, "__geo_interface__"):
        return Geometry.parse(geom)
    bounds = _list_of(float)(geom)
    if len(bounds) != 4 or not all(map(math.isfinite, bounds)):
        raise ValueError("a box is 4 numbers: xmin, ymin, xmax, ymax")
    return Box(*bounds)


@dataclass(frozen=True)
class CoordSelector(_ValidatedModel):
    """A filter for rows whose ``coord`` is in ``values``, after casting the values to the column's type."""

    coord: str
    values: Sequence[str | int | float]

    def __post_init__(self) -> None:
        self._require(isinstance(self.coord, str), "coord is the name of a coordinate")
        self._convert(
            "values",
            _list_of(lambda value: value.item() if hasattr(value, "item") else value),
        )
        self._require(
            all(isinstance(v, (str, int, float)) for v in self.values),
            "values are texts or numbers",
        )


@dataclass(frozen=True)
class Aggregate(_ValidatedModel):
    """An aggregation over space, time or both, grouped by the remaining coordinates."""

    operations: Sequence[str] = ("mean",)
    spatial: bool = True
    temporal: bool = True

    def __post_init__(self) -> None:
        self._convert("operations", _list_of(_choice_converter(OPERATIONS)))
        self._convert("spatial", bool)
        self._convert("temporal", bool)


@dataclass(frozen=True)
class Function(_ValidatedModel):
    """A named function, applied to the variables in ``vselect`` (default all) to replace them or to add columns."""

    id: str
    args: Mapping[str, Any] = field(default_factory=dict)
    vselect: Sequence[str] | None = None
    replace: bool = False

    def __post_init__(self) -> None:
        self._require(isinstance(self.id, str), "id is the name of a function")
        self._convert("args", dict)
        self._convert("vselect", _optional(_list_of(str)))
        self._convert("replace", bool)


@dataclass(frozen=True, init=False)
class Query(_ValidatedModel):
    """A declarative request for data. Unknown keys are dropped with a warning that suggests the closest match."""

    datasource: str
    parameters: Mapping[str, Any]
    description: str | None
    variables: Sequence[str] | None
    timefilter: TimeFilter | None
    geofilter: GeoFilter | None
    levelfilter: LevelFilter | None
    coordfilter: Sequence[CoordSelector]
    crs: str | int | None
    aggregate: Aggregate | None
    functions: Sequence[Function]
    limit: int | None
    id: str | None

    def __init__(self, /, **kwargs: Any):
        for key in sorted(kwargs.keys() - KNOWN_KEYS):
            warnings.warn(unknown_key_message(key), stacklevel=2)
        for key in KNOWN_KEYS:
            object.__setattr__(self, key, kwargs.get(key))
        is_valid_id = (
            isinstance(self.datasource, str)
            and len(self.datasource) in VALID_ID_LENGTHS
        )
        self._require(
            is_valid_id,
            f"datasource is an id of {VALID_ID_LENGTHS[0]} to {VALID_ID_LENGTHS[-1]} characters",
        )
        self._convert("parameters", lambda value: dict(value or {}))
        self._convert("variables", _optional(_list_of(str)))
        self._convert("timefilter", _optional(_part(TimeFilter)))
        self._convert("geofilter", _optional(_part(GeoFilter)))
        self._convert("levelfilter", _optional(_part(LevelFilter)))
        self._convert(
            "coordfilter", lambda value: _list_of(_part(CoordSelector))(value or ())
        )
        self._convert(
            "crs",
            _optional(lambda value: Crs.parse(value).epsg or Crs.parse(value).text),
        )
        self._convert("aggregate", _optional(_part(Aggregate)))
        self._convert("functions", lambda value: _list_of(_part(Function))(value or ()))
        self._convert("limit", _optional(int))
        self._require(self.limit is None or self.limit >= 0, "limit cannot be negative")

    @classmethod
    def parse(
        cls, query: Query | Mapping[str, Any] | str | None = None, /, **kwargs: Any
    ) -> Query:
        """Parse a `Query`, mapping or JSON string. Keyword arguments override its fields or define the whole query."""
        if isinstance(query, Query):
            return cls(**vars(query) | kwargs) if kwargs else query
        try:
            document = json.loads(query) if isinstance(query, str) else query or {}
        except ValueError as error:
            raise QueryError(f"The query is not well-formed JSON: {error}") from error
        if not isinstance(document, Mapping):
            raise QueryError("A query is a JSON object")
        return cls(**{**document, **kwargs})

    def to_json(self) -> str:
        """Serialise the query to JSON with sorted keys and explicit defaults. Use `parse` to deserialise it."""
        return json.dumps(
            self, default=_to_json_value, sort_keys=True, separators=(",", ":")
        )

    @property
    def fingerprint(self) -> str:
        """The SHA-224 digest of the canonical JSON, identical for all representations of this query."""
        return hashlib.sha224(self.to_json().encode()).hexdigest()

    def __hash__(self) -> int:
        return hash(self.fingerprint)

    def __bool__(self) -> bool:
        """Return False if the query just loads the entire datasource."""
        return any(
            getattr(self, key) for key in KNOWN_KEYS if key not in DESCRIPTIVE_KEYS
        )


KNOWN_KEYS = tuple(query_field.name for query_field in dataclasses.fields(Query))


def unknown_key_message(key: str) -> str:
    """Build the warning message for an unknown query key."""
    matches = difflib.get_close_matches(
        key, KNOWN_KEYS, n=1, cutoff=SUGGESTION_SIMILARITY
    )
    hint = (
        f"did you mean {matches[0]!r}?"
        if matches
        else f"the known keys are {', '.join(sorted(KNOWN_KEYS))}"
    )
    return f"Unknown query key {key!r} is ignored; {hint}"


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Geometry):
        return value.__geo_interface__
    if isinstance(value, _ValidatedModel):
        return vars(value)
    return format_iso_period(value) if isinstance(value, dt.timedelta) else str(value)


@dataclass(frozen=True)
class Workspace(_ValidatedModel):
    """A named list of queries. Each query's optional ``label`` is stored in ``labels`` under that query's key."""

    data: Sequence[Query] = ()
    id: str | None = None
    name: str = "Workspace"
    description: str = ""
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        documents = [
            dict(vars(item) if isinstance(item, Query) else item) for item in self.data
        ]
        labels = [document.pop("label", None) for document in documents]
        self._convert("data", lambda _: tuple(map(Query.parse, documents)))
        self._require(len(self.queries) == len(self.data), "query ids must differ")
        self._convert(
            "labels",
            lambda existing: {
                **existing,
                **{k: v for k, v in zip(self.queries, labels) if v},
            },
        )

    @property
    def queries(self) -> dict[str, Query]:
        """The queries keyed by id, falling back to their zero-based index."""
        return {query.id or str(index): query for index, query in enumerate(self.data)}
