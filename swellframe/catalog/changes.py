"""Validate change requests and merge them into the catalog.

Requests apply in ``request_id`` order, but each property takes its last non-null value, which can be aggregated
without sorting. Skew towards one datasource therefore costs no more than an even distribution of requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.catalog.entries import (
    CATALOG_COLUMNS,
    VALID_DESCRIPTION_LENGTH,
    VALID_NAME_LENGTH,
    VALID_ID,
)
from swellframe.functions import jsontext
from swellframe.functions.geojson import bounds, box_rings, parse_geometry, to_geojson
from swellframe.functions.positions import valid_position
from swellframe.functions.projections import convert_rings
from swellframe.functions.sql import (
    pushdown_barrier,
    first_failed_rule,
    let,
    literal,
    is_in,
)
from swellframe.model.crs import WGS84, Crs
from swellframe.model.datasource import NO_DRIVER, SCHEMA_SECTIONS
from swellframe.model.geometry import Box
from swellframe.model.times import EPOCH
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import named
from swellframe.operators.spatial import with_geometry

# EPSG codes accepted for request coordinates by default. Callers can allow others.
REQUEST_CRS_CODES = (4326, 3857, 2193)

UPDATABLE_COLUMNS = ("name", "description", "tags", "tend")
_REGISTRATION_COLUMNS = ("description", "tags", "tstart", "tend", "pforecast", "geom")

# Defaults for a new entry whose request omits the footprint or name.
DEFAULT_FOOTPRINT = literal('{"type":"Point","coordinates":[0,0]}')
NAME_FROM_ID = "translate(concat(upper(left(datasource_id, 1)), substr(datasource_id, 2)), '_-', '  ')"


def last_non_null(expr: str) -> str:
    """Build a SQL aggregate for the last non-null value of ``expr`` by ``request_id``."""
    return f"max_by({expr}, IF({expr} IS NULL, NULL, request_id))"


def _rings_to_wgs84(rings: str, crs_codes: Sequence[int]) -> str:
    """Build SQL that reprojects rings from the row's ``crs`` to WGS84, or yields null if it is not in ``crs_codes``."""
    branches = " ".join(
        f"WHEN {code} THEN {convert_rings(rings, Crs.parse(code), WGS84)}"
        for code in crs_codes
    )
    return f"CASE coalesce(crs, {WGS84.epsg}) {branches} END"


def inferred_extents(
    requests: DataFrame, crs_codes: Sequence[int] = REQUEST_CRS_CODES
) -> DataFrame:
    """Infer the entry's WGS84 bounds and time range for each distinct ``write`` request.

    Bounds are computed from the payload only when the footprint is missing or is the Point (0, 0). Explicit request
    times take precedence. A forecast horizon leaves the end open, and ``submitted`` is used as the current time.
    """
    writes = requests.where(
        f"verb = 'write' AND (crs IS NULL OR {is_in('crs', crs_codes)})"
    )
    extent = {
        f"_{side}": f"array_{side[1:]}(filter(payload.{side[0]}, _v -> NOT isnan(_v)))"
        for side in Box._fields
    }
    is_origin = let(
        "_g.geom_type = 'Point' AND _g.rings[0][0].x = 0 AND _g.rings[0][0].y = 0",
        _g=parse_geometry("geom"),
    )
    bbox = let(
        f"IF(_xmin IS NULL OR _ymin IS NULL, NULL, {box_rings(*extent)})", **extent
    )
    footprint = let(
        _rings_to_wgs84("_corners", crs_codes),
        _corners=f"IF(geom IS NULL OR {is_origin}, {bbox}, NULL)",
    )
    time_exprs = {
        "tstart": f"coalesce(tstart, array_min(payload.time_utc), {literal(EPOCH)})",
        "tend": "coalesce(tend, IF(pforecast IS NULL, coalesce(array_max(payload.time_utc), submitted), NULL))",
    }
    extents = writes.selectExpr(
        "request_id",
        "datasource_id",
        *named(time_exprs),
        pushdown_barrier(_footprint=footprint),
    )
    return extents.selectExpr(
        "request_id", "datasource_id", *named(bounds("_footprint")), *time_exprs
    ).distinct()


def validate_registrations(
    requests: DataFrame,
    crs_codes: Sequence[int] = REQUEST_CRS_CODES,
    verbs: Sequence[str] = ("register",),
) -> DataFrame:
    """Validate requests matching ``verbs``, returning ``geom`` and its bounds in WGS84 and any rejection ``reason``."""
    parsed = with_geometry(
        requests.where(is_in("verb", verbs)).drop("payload"), "geom", geographic=False
    )
    reason = first_failed_rule(
        [
            ("bad_id", VALID_ID),
            ("unsupported_crs", f"crs IS NULL OR {is_in('crs', crs_codes)}"),
            ("name_too_long", VALID_NAME_LENGTH),
            ("description_too_long", VALID_DESCRIPTION_LENGTH),
            (
                "bad_geometry",
                f"geom IS NULL OR forall(flatten(_footprint), _p -> {valid_position('_p.x', '_p.y')})",
            ),
        ]
    )
    passthrough_columns = [
        name for name in requests.columns if name not in ("payload", "geom")
    ]
    derived_columns = {
        "reason": reason,
        "geom": to_geojson("geom_type", "_footprint"),
    } | bounds("_footprint")
    reprojected = parsed.selectExpr(
        "*", pushdown_barrier(_footprint=_rings_to_wgs84("rings", crs_codes))
    )
    return reprojected.selectExpr(*passthrough_columns, *named(derived_columns))


def merge_registrations(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted registrations into the catalog, overwriting only the properties they specify.

    Adds ``is_new`` (null for entries without requests), the ``crs_stamp`` and bounds of the registered footprint,
    and ``lacks_footprint``, which flags new entries registered without one.
    """
    aggs = {
        name: last_non_null(name) for name in (*_REGISTRATION_COLUMNS, *Box._fields)
    } | {
        "name": last_non_null("nullif(name, '')"),
        "crs": last_non_null(f"nullif(crs, {WGS84.epsg})"),
        "driver": "min_by(driver, request_id)",
        "created": "min(submitted)",
        "modified": "max(submitted)",
    }
    changes = grouped(
        accepted, ["datasource_id"], {f"new_{name}": sql for name, sql in aggs.items()}
    )
    joined = catalog.selectExpr("*", "TRUE AS _known").join(
        changes, "datasource_id", "full"
    )

    def default_if_new(value: str, default: str) -> str:
        return f"IF(_known, {value}, {default})"

    columns = {
        name: f"coalesce(new_{name}, {name})" if name in aggs else name
        for name in CATALOG_COLUMNS
    } | {
        "name": f"coalesce(new_name, {default_if_new('name', NAME_FROM_ID)})",
        "geom": f"coalesce(new_geom, {default_if_new('geom', DEFAULT_FOOTPRINT)})",
        "dataschema": f"IF(new_crs IS NULL, dataschema, {_set_schema_crs('dataschema', 'new_crs')})",
        "driver": default_if_new("driver", f"coalesce(new_driver, '{NO_DRIVER}')"),
        "created": default_if_new("created", "new_created"),
        "is_new": "IF(new_modified IS NULL, NULL, _known IS NULL)",
        "crs_stamp": "new_crs",
        **{
            side: f"coalesce(new_{side}, {default_if_new('NULL', '0D')})"
            for side in Box._fields
        },
        "lacks_footprint": "_known IS NULL AND new_geom IS NULL",
    }
    return joined.selectExpr(*named(columns))


def _set_schema_crs(schema: str, crs_code: str) -> str:
    """Build SQL that sets the ``crs`` attribute in a schema's JSON, preserving key order in the other sections."""
    attrs = jsontext.as_object(
        jsontext.member(jsontext.parse_document(schema), "attrs")
    )
    other_attrs = f"map_filter(coalesce({attrs}, CAST(map() AS MAP<STRING, VARIANT>)), (_name, _value) -> _name != 'crs')"
    sections = {
        name: f"coalesce(get_json_object({schema}, '$.{name}'), '{{}}')"
        for name in SCHEMA_SECTIONS
    }
    sections["attrs"] = (
        f"to_json(map_concat({other_attrs}, map('crs', CAST({crs_code} AS VARIANT))))"
    )
    template = "{" + ",".join(f'"{name}":%s' for name in sections) + "}"
    return f"format_string({literal(template)}, {', '.join(sections.values())})"


def validate_updates(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate and validate ``update`` requests, adding a rejection ``reason`` (null if valid)."""
    updates = requests.where("verb = 'update'").select(
        "request_id", "submitted", "datasource_id", "driver", *UPDATABLE_COLUMNS
    )
    joined = updates.distinct().join(
        catalog.selectExpr("datasource_id", "TRUE AS _known"), "datasource_id", "left"
    )
    rules = [
        ("unknown_id", "_known"),
        ("name_too_long", VALID_NAME_LENGTH),
        ("description_too_long", VALID_DESCRIPTION_LENGTH),
    ]
    return joined.selectExpr(*updates.columns, f"{first_failed_rule(rules)} AS reason")


def merge_updates(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted updates into the catalog. Any non-null value, even an empty one, overwrites the old value."""
    aggs = {name: last_non_null(name) for name in UPDATABLE_COLUMNS} | {
        "modified": "max(submitted)"
    }
    changes = grouped(
        accepted, ["datasource_id"], {f"new_{name}": sql for name, sql in aggs.items()}
    )
    columns = {
        name: f"coalesce(new_{name}, {name})" if name in UPDATABLE_COLUMNS else name
        for name in CATALOG_COLUMNS
    }
    columns["modified"] = "greatest(modified, new_modified)"
    return catalog.join(changes, "datasource_id", "left").selectExpr(*named(columns))
