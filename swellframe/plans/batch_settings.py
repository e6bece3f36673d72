"""Parse a table of query documents into settings columns and determine how each query will be executed."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from swellframe.functions.geojson import parse_geometry
from swellframe.functions.jsontext import (
    as_double,
    as_list,
    as_object,
    as_string,
    is_absent,
    member,
)
from swellframe.functions.positions import valid_position
from swellframe.functions.sql import (
    all_of,
    any_of,
    pushdown_barrier,
    constant,
    first_failed_rule,
    let,
    literal,
    is_in,
)
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID
from swellframe.model.query import (
    AREA_INTERPOLATION,
    INTERPOLATIONS,
    RESAMPLE_METHODS,
    Query,
)
from swellframe.model.times import Frequency
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import named
from swellframe.operators.joins import join_summary
from swellframe.operators.named_functions import PER_ROW_ARGUMENT_FUNCTIONS, PerRow
from swellframe.plans import documents
from swellframe.plans.areas import AXES_REQUIRED_MESSAGE, RESOLUTION_REQUIRED_MESSAGE
from swellframe.plans.batch_shapes import Layers
from swellframe.plans.documents import field, setting
from swellframe.plans.sampling import DEGREES_REQUIRED_MESSAGE
from swellframe.session import checkpoint_frame, register_pickle_by_value

register_pickle_by_value(Frequency.__module__)
register_pickle_by_value(__name__)

_LEVELS = as_list(field("levelfilter.levels"))
_CALLS = as_list(field("functions"))
_RESOLUTION = as_double(field("geofilter.resolution"))
_ALL_TOUCHED = f"to_json({field('geofilter.alltouched')}) <=> 'true'"
_PERIOD_SCHEMA = "_in_months boolean, _length bigint, _origin bigint"

# A geofilter is one of: a bounding box, GeoJSON text, a datasource id, or the members of a collection.
_GEOMETRY_SETTINGS = ("_box", "_geometry", "_layer", "_members")
FILTER_SETTINGS = (*_GEOMETRY_SETTINGS, "_interp", "_spacing", "_touched", "_is_track")


def build_common_query(shape_json: str) -> Query:
    """Build a query from the settings shared by one ``_shape``: datasource, parameters, CRS and functions.

    Numeric function arguments are read from each query's ``_arguments``. The result has a geofilter only if the
    queries pass parameters to their layer.
    """
    common = json.loads(shape_json)
    for n, call in enumerate(common.get("functions", ())):
        call["args"] |= {
            name: PerRow(f"_arguments[{n}][{literal(name)}]") for name in call["own"]
        }
    return Query.parse(common)


def with_settings(requests: DataFrame, interp: str | None = None) -> DataFrame:
    """Parse each document into a ``verdict``, settings columns, and a flag for whether they capture the full query.

    ``_filter`` is a hash of the settings that determine a query's spatial selection, or null if it has no geofilter.
    ``interp`` overrides the interpolation method of every geofilter.
    """
    settings = _setting_exprs(interp)
    settings_json = f"to_json(struct({', '.join(settings)}), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    has_geofilter = any_of(f"{name} IS NOT NULL" for name in _GEOMETRY_SETTINGS)
    digests = {
        "identity": f"sha2(IF(is_common, {settings_json}, concat(body, submitted)), 224)",
        "_filter": f"IF({has_geofilter}, left(unhex(sha2(to_json(struct({', '.join(FILTER_SETTINGS)})), 256)), 16), NULL)",
    }
    metadata = {
        "verdict": documents.verdict(),
        "properties": documents.feature_properties(),
    }
    parsed = documents.with_document(requests).selectExpr(
        "*", pushdown_barrier(**metadata, **settings)
    )
    parsed = parsed.selectExpr(
        "*", pushdown_barrier(drawn=parse_geometry("_geometry", geographic=False))
    )
    has_valid_positions = f"forall(flatten(drawn.rings), _p -> {valid_position('_p.x', '_p.y')}) IS NOT FALSE AS is_on_globe"
    geom_type = "IF(_box IS NULL, drawn.geom_type, 'Polygon') AS drawn_type"
    n_points = "IF(drawn.geom_type = 'Polygon', NULL, size(drawn.rings[0])) AS n_points"
    derived_exprs = [
        has_valid_positions,
        geom_type,
        n_points,
        f"{_is_batchable()} AS is_common",
        *named(digests),
    ]
    return checkpoint_frame(
        parsed.selectExpr("query_id", *metadata, *settings, *derived_exprs)
    )


def _arguments(per_query: bool) -> str:
    """Return a SQL map of the per-query arguments of ``_call``, or its shared arguments if ``per_query`` is false."""
    all_args = f"coalesce({as_object(member('_call', 'args'))}, CAST(map() AS MAP<STRING, VARIANT>))"
    is_per_query = f"{is_in(as_string(member('_call', 'id')), PER_ROW_ARGUMENT_FUNCTIONS)} AND {as_double('_value')} IS NOT NULL"
    return f"map_filter({all_args}, (_name, _value) -> coalesce({is_per_query}, FALSE) = {per_query})"


def _shape() -> str:
    """Return SQL for a JSON object of the settings that queries must share to run in the same plan."""
    call_fields = ", ".join(
        f"{member('_call', name)} AS `{name}`" for name in ("id", "vselect", "replace")
    )
    arguments = f"{_arguments(False)} AS args, map_keys({_arguments(True)}) AS own"
    calls = f"transform({_CALLS}, _call -> struct({call_fields}, {arguments}))"
    function_settings = {"functions": calls, "variables": field("variables")}
    optional_fields = ", ".join(
        f"IF(array_size({_CALLS}) > 0, {sql}, NULL) AS {name}"
        for name, sql in function_settings.items()
    )
    epsg_code = f"regexp_extract({as_string(field('crs'))}, '^EPSG:([1-9][0-9]*)$', 1)"
    shared = {key: field(key) for key in ("datasource", "parameters")}
    shared["crs"] = f"coalesce(try_parse_json(nullif({epsg_code}, '')), {field('crs')})"
    shared_fields = ", ".join(
        f"IF({is_absent(field(key))}, NULL, {value}) AS {key}"
        for key, value in shared.items()
    )
    layer = documents.layer_id()
    parameters = field("geofilter.geom.parameters")
    has_layer_params = (
        f"{layer} IS NOT NULL AND to_json({parameters}) NOT IN ('null', '{{}}')"
    )
    geofilter = f"IF({has_layer_params}, struct(struct({layer} AS id, {parameters} AS parameters) AS geom), NULL) AS geofilter"
    return f"to_json(struct({shared_fields}, {optional_fields}, {geofilter}))"


def _members() -> str:
    """Return SQL for FeatureCollection or MultiPolygon members as ``struct<id, geom>``; ids follow `collection_to_layer`."""
    member_id = f"try_cast(to_json({member('_member', 'id')}) AS BIGINT)"
    geom_json = f"to_json(coalesce({member('_member', 'geometry')}, _member))"
    features = let(
        f"transform(_all, (_member, _n) -> struct(IF(_have_ids, {member_id}, _n) AS id, {geom_json} AS geom))",
        _all=documents.collection_members(),
        _have_ids=f"forall(_all, _member -> {member_id} IS NOT NULL)",
    )
    polygon_json = """concat('{"type":"Polygon","coordinates":', to_json(_part), '}')"""
    polygons = as_list(field("geofilter.geom.coordinates"))
    parts = f"transform({polygons}, (_part, _n) -> struct(_n + 0L AS id, {polygon_json} AS geom))"
    return f"IF({as_string(field('geofilter.geom.type'))} = 'MultiPolygon', {parts}, {features})"


def _setting_exprs(interp: str | None) -> dict[str, str]:
    def string_or_default(path: str, default: str) -> str:
        return f"IF({is_absent(field(path))}, '{default}', {as_string(field(path))})"

    def aggregate_flag(name: str) -> str:
        return f"NOT {is_absent(field('aggregate'))} AND coalesce(to_json({field(f'aggregate.{name}')}) = 'true', TRUE)"

    def is_type(filter_name: str, *types: str) -> str:
        return is_in(setting(filter_name, "type"), types)

    method = (
        literal(interp) if interp else string_or_default("geofilter.interp", "linear")
    )
    has_members = is_in(
        as_string(field("geofilter.geom.type")), ["FeatureCollection", "MultiPolygon"]
    )
    # Functions may read any variable, so the variables to keep afterwards are stored in _shape instead.
    variables = f"IF(array_size({_CALLS}) > 0, NULL, try_cast({field('variables')} AS ARRAY<STRING>))"
    per_query_args = f"transform_values({_arguments(True)}, (_name, _value) -> {as_double('_value')})"
    selectors = f"try_cast({field('coordfilter')} AS ARRAY<STRUCT<coord: STRING, values: ARRAY<STRING>>>)"
    return {
        "_datasource": as_string(field("datasource")),
        "_shape": _shape(),
        "_has_crs": f"NOT {is_absent(field('crs'))}",
        "_arguments": f"transform({_CALLS}, _call -> {per_query_args})",
        "_variables": f"coalesce({variables}, array())",
        "_selectors": f"coalesce({selectors}, array())",
        "_box": documents.box_coordinates(),
        "_geometry": f"IF({documents.layer_id()} IS NOT NULL OR {has_members}, NULL, {documents.geometry_text()})",
        "_layer": documents.layer_id(),
        "_members": _members(),
        "_interp": method,
        "_spacing": f"coalesce({_RESOLUTION}, 0)",
        "_touched": _ALL_TOUCHED,
        "_is_track": f"({is_type('timefilter', 'trajectory')} OR {is_type('levelfilter', 'trajectory')})",
        "_t_listed": is_type("timefilter", "series", "trajectory"),
        "_t_per_point": is_type("timefilter", "trajectory"),
        "_t_values": f"{documents.resolved_times()}.time_utc",
        "_t_interp": f"IF({is_type('timefilter', 'trajectory')}, {method}, 'linear')",
        "_resolution": string_or_default("timefilter.resolution", "native"),
        "_resample": string_or_default("timefilter.resample", "linear"),
        "_z_listed": is_type("levelfilter", "series", "trajectory"),
        "_z_per_point": is_type("levelfilter", "trajectory"),
        "_z_values": f"transform({_LEVELS}, _level -> {as_double('_level')})",
        "_z_interp": string_or_default("levelfilter.interp", "linear"),
        "_operations": f"coalesce(try_cast({field('aggregate.operations')} AS ARRAY<STRING>), array('mean'))",
        "_spatial": aggregate_flag("spatial"),
        "_temporal": aggregate_flag("temporal"),
        "_limit": f"try_cast({as_double(field('limit'))} AS INT)",
    }


def _is_batchable() -> str:
    """Return a SQL predicate for documents that `_setting_exprs` can parse without losing information."""

    def is_null_or(path: str, *allowed_json: str) -> str:
        return is_in(
            f"coalesce(to_json({field(path)}), 'null')", ["null", *allowed_json]
        )

    # A member with out-of-range coordinates does not invalidate the document: it matches nothing, as in a layer.
    is_well_formed = (
        f"{parse_geometry('_own.geom', geographic=False)}.geom_problem IS NULL"
    )
    return all_of(
        [
            f"{is_null_or('geofilter.resolution')} OR {_RESOLUTION} = 0 OR {_RESOLUTION} BETWEEN 1e-9 AND 1e300",
            f"{is_null_or('geofilter.alltouched', 'false')} OR _touched",
            f"{is_null_or('geofilter')} OR {any_of(f'{name} IS NOT NULL' for name in _GEOMETRY_SETTINGS)}",
            f"_members IS NULL OR forall(_members, _own -> {is_well_formed})",
            *(
                is_null_or(f"aggregate.{name}", "true", "false")
                for name in ("spatial", "temporal")
            ),
            *(
                f"NOT _{key}_per_point OR size(_{key}_values) = n_points"
                for key in "tz"
            ),
            f"{is_null_or('functions', '{}')} OR _arguments IS NOT NULL",
            f"{is_null_or('variables', '[]')} OR size(array_compact(_variables)) > 0 OR array_size(_arguments) > 0",
            f"{is_null_or('coordfilter', '[]')} OR size(_selectors) > 0",
            "forall(_selectors, _s -> _s.values IS NOT NULL)",
            f"{is_null_or('limit')} OR _limit >= 0",
            f"_z_values IS NULL OR forall({_LEVELS}, _z -> {is_absent('_z')} OR {as_double('_z')} IS NOT NULL)",
            "_geometry IS NULL OR drawn.geom_problem IS NULL",
            "NOT _t_listed OR _resolution = 'native'",
            is_in("_interp", [*INTERPOLATIONS, AREA_INTERPOLATION]),
            is_in("_z_interp", INTERPOLATIONS),
            is_in("_resample", RESAMPLE_METHODS),
        ]
    )


def with_status(
    queries: DataFrame, datasets: Mapping[str, Dataset], layers: Layers
) -> DataFrame:
    """Add each query's resampling period, ``result_id`` and ``status`` (``alone`` if it cannot be batched).

    ``lacks_points`` flags queries whose references all resolve but whose trajectory does not match their geofilter.
    """

    def dispatch_by_dataset(condition: Callable[[Dataset], str]) -> str:
        return any_of(
            f"_datasource = {literal(key)} AND {condition(dataset)}"
            for key, dataset in datasets.items()
        )

    def is_subset(names_expr: str, allowed: list[str]) -> str:
        return f"size(array_except({names_expr}, {constant(allowed, 'array<string>')})) = 0"

    def supports_batch_join(dataset: Dataset) -> str:
        conditions = [
            is_subset(
                "_selectors.coord", dataset.columns_without("x", "y", "z", "t", "g")
            )
        ]
        if not dataset.has("x", "y"):
            has_features = dataset.has("g") and dataset.container != GRID
            conditions.append(f"NOT _is_track AND ({has_features} OR _filter IS NULL)")
        if dataset.crs.is_geographic:
            conditions.append("_has_crs OR is_on_globe")
        # For a layer or collection, whether the grid supports the query depends on the geometries it contains.
        conditions.append(
            f"{can_weight_by_area(dataset)} AND {can_find_nearest(dataset)} OR drawn_type IS NOT NULL"
        )
        return all_of(conditions)

    def can_weight_by_area(dataset: Dataset) -> str:
        is_supported = (
            dataset.container != GRID
            or dataset.is_rectilinear
            and bool(dataset.numeric_variables)
        )
        return (
            f"({is_supported} OR _interp != '{AREA_INTERPOLATION}' OR _filter IS NULL)"
        )

    def can_find_nearest(dataset: Dataset) -> str:
        has_stations = dataset.container == GRID and not (
            dataset.is_rectilinear or dataset.is_curvilinear
        )
        return f"({dataset.crs.is_geographic or not has_stations} OR _interp != 'nearest' OR _filter IS NULL)"

    def can_warp(dataset: Dataset) -> str:
        return f"({dataset.container != GRID} OR _interp != '{AREA_INTERPOLATION}' OR _box IS NULL OR _spacing > 0)"

    def selects_numeric_variable(dataset: Dataset) -> str:
        numeric_variables = dataset.numeric_variables
        return any_of(
            f"size(_variables) = 0 OR array_contains(_variables, {literal(name)})"
            for name in numeric_variables
        )

    def has_trajectory_mismatch(dataset: Dataset) -> str:
        mismatches = (
            f"_{key}_per_point AND NOT size(_{key}_values) <=> n_points"
            for key in "tz"
            if dataset.has(key)
        )
        is_point_count_known = (
            "_geometry IS NULL OR drawn_type IS NOT NULL AND n_points > 0"
        )
        is_simple_query = (
            "json_object_keys(_shape) = array('datasource') AND size(_selectors) = 0"
        )
        return all_of(
            [
                any_of(mismatches),
                is_point_count_known,
                is_simple_query,
                is_subset("_variables", dataset.frame.columns),
            ]
        )

    rules = [
        ("unknown_datasource", is_in("_datasource", datasets)),
        ("unknown_layer", "is_layer_known"),
        (
            "alone",
            f"is_common AND (_resolution = 'native' OR _length IS NOT NULL) AND {dispatch_by_dataset(supports_batch_join)}",
        ),
        (
            "unknown_variable",
            dispatch_by_dataset(
                lambda dataset: is_subset("_variables", dataset.frame.columns)
            ),
        ),
        (
            f"refused: {AXES_REQUIRED_MESSAGE}",
            f"drawn_type != 'Polygon' OR {dispatch_by_dataset(can_weight_by_area)}",
        ),
        (f"refused: {RESOLUTION_REQUIRED_MESSAGE}", dispatch_by_dataset(can_warp)),
        (
            f"refused: {DEGREES_REQUIRED_MESSAGE}",
            f"drawn_type = 'Polygon' OR {dispatch_by_dataset(can_find_nearest)}",
        ),
        (
            "nothing_to_aggregate",
            f"NOT (_spatial OR _temporal) OR size(_operations) > 0 AND {dispatch_by_dataset(selects_numeric_variable)}",
        ),
    ]
    resolutions = (
        queries.select("_resolution").where("_resolution != 'native'").distinct()
    )
    resolutions = resolutions.select(
        "_resolution", inline(array(arrow_udf(_periods, _PERIOD_SCHEMA)("_resolution")))
    )
    with_periods = layers.with_known(queries).join(resolutions, "_resolution", "left")
    first_ids = grouped(
        queries.where("verdict = 'ok'"), ["identity"], {"first_id": "min(query_id)"}
    )
    return join_summary(with_periods, first_ids, ["identity"]).selectExpr(
        "query_id",
        *(name for name in with_periods.columns if name.startswith("_")),
        f"IF(verdict = 'ok', {first_failed_rule(rules, 'ok')}, verdict) AS status",
        "IF(status IN ('ok', 'alone'), first_id, NULL) AS result_id",
        f"{dispatch_by_dataset(has_trajectory_mismatch)} AS lacks_points",
    )


def _periods(resolutions: pa.Array) -> pa.Array:
    """Parse each resolution into a period. Invalid values yield null; `evaluate` rejects them with the reason."""

    def parse_period(resolution: str) -> tuple[bool, int, int] | None:
        try:
            frequency = Frequency.parse(resolution)
        except (ValueError, OverflowError):
            return None
        return frequency.unit == "month", frequency.length, frequency.origin

    period_type = pa.struct(
        {"_in_months": pa.bool_(), "_length": pa.int64(), "_origin": pa.int64()}
    )
    return pa.array(map(parse_period, resolutions.to_pylist()), period_type)
