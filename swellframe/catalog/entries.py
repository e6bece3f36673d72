"""Catalog table schema and entry reports. All reports tolerate malformed entries."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from swellframe.errors import DatasourceError, UnknownDatasourceError
from swellframe.functions import jsontext
from swellframe.functions.geojson import bounds, parse_geometry
from swellframe.functions.sql import (
    pushdown_barrier,
    constant,
    let,
    literal,
    matches,
    is_in,
    quote,
)
from swellframe.functions.times import parse_catalog_period
from swellframe.model import datasource as model
from swellframe.model.datasource import Datasource
from swellframe.model.times import CATALOG_PERIOD_PATTERN
from swellframe.operators.columns import named
from swellframe.operators.joins import spread
from swellframe.operators.spatial import with_geometry

# Catalog table schema. geom, info, dataschema and coordinates are JSON strings.
CATALOG_COLUMNS = {
    "datasource_id": "string",
    "name": "string",
    "description": "string",
    "geom": "string",
    "tstart": "timestamp_ntz",
    "tend": "timestamp_ntz",
    "parchive": "string",
    "pforecast": "string",
    "tags": "array<string>",
    "info": "string",
    "dataschema": "string",
    "coordinates": "string",
    "driver": "string",
    "created": "timestamp_ntz",
    "modified": "timestamp_ntz",
    "expires": "timestamp_ntz",
}
_COLUMN_TO_PROPERTY = {"datasource_id": "id", "dataschema": "schema"}
_JSON_COLUMNS = ("info", "dataschema", "coordinates")
_EMPTY_OBJECT_PATTERN = r"\s*\{\s*\}\s*"

VALID_ID = matches("datasource_id", model.ID_PATTERN)
VALID_NAME_LENGTH = f"(name IS NULL OR length(name) <= {model.MAX_NAME_LENGTH})"
VALID_DESCRIPTION_LENGTH = (
    f"(description IS NULL OR length(description) <= {model.MAX_DESCRIPTION_LENGTH})"
)


def documents_to_catalog(documents: DataFrame) -> DataFrame:
    """Build the catalog table from a variant column ``document`` in `Datasource.to_document` format.

    The document is retained as a JSON string because not every entry property has its own column.
    """
    paths = {
        name: f"'$.{_COLUMN_TO_PROPERTY.get(name, name)}', '{dtype}'"
        for name, dtype in CATALOG_COLUMNS.items()
    }
    columns = {
        name: f"try_variant_get(document, {path})" for name, path in paths.items()
    }
    return documents.selectExpr(*named(columns), "to_json(document) AS document")


def get_entry_row(catalog: DataFrame, datasource_id: str) -> Row:
    """Look up a datasource's row in the catalog table or in a report derived from it."""
    row = catalog.where(f"datasource_id = {literal(datasource_id)}").first()
    if row is None:
        raise UnknownDatasourceError(datasource_id)
    return row


def row_to_entry(row: Row) -> Datasource:
    """Convert a catalog row to a validated `Datasource`."""
    if "document" in row:
        return Datasource(**json.loads(row["document"]))
    try:
        values = {
            name: (
                json.loads(row[name] or "null") if name in _JSON_COLUMNS else row[name]
            )
            for name in CATALOG_COLUMNS
        }
    except ValueError as error:
        raise DatasourceError(
            f"Datasource {row['datasource_id']!r} holds unreadable JSON: {error}"
        ) from error
    return Datasource(
        **{_COLUMN_TO_PROPERTY.get(name, name): value for name, value in values.items()}
    )


def with_time_range(catalog: DataFrame, now: dt.datetime) -> DataFrame:
    """Add each entry's ``range_start`` (null if unbounded) and ``range_end`` as of ``now``."""
    start = f"coalesce(tstart, try_subtract({literal(now)}, {parse_catalog_period('parchive')}))"
    end = f"coalesce(tend, try_add({literal(now)}, {parse_catalog_period('pforecast')}), {literal(now)})"
    return catalog.selectExpr("*", pushdown_barrier(range_start=start, range_end=end))


def validate_entries(catalog: DataFrame) -> DataFrame:
    """Validate entries against the datasource model, returning ``is_valid`` and the failing columns as ``problems``."""
    is_valid_mapping = let(
        f"forall(map_keys(_mapping), _key -> {is_in('_key', model.COORDINATE_KEYS)}) "
        f"AND forall(map_values(_mapping), _name -> {jsontext.as_string('_name')} IS NOT NULL)",
        _mapping=_parse_json_object("coordinates"),
    )
    rules = {
        "coordinates": f"coordinates IS NULL OR {is_valid_mapping}",
        "datasource_id": VALID_ID,
        "description": VALID_DESCRIPTION_LENGTH,
        "driver": "driver IS NOT NULL",
        "geom": f"geom IS NULL OR {parse_geometry('geom')}.geom_problem IS NULL",
        "name": f"name IS NOT NULL AND {VALID_NAME_LENGTH}",
        "parchive": f"parchive IS NULL OR {matches('parchive', CATALOG_PERIOD_PATTERN)}",
        "pforecast": f"pforecast IS NULL OR {matches('pforecast', CATALOG_PERIOD_PATTERN)}",
    }
    failures = ", ".join(
        f"IF({rule}, NULL, '{column}')" for column, rule in rules.items()
    )
    validated = spread(catalog).selectExpr(
        "datasource_id", pushdown_barrier(problems=f"array_compact(array({failures}))")
    )
    return validated.selectExpr(
        "datasource_id", "size(problems) = 0 AS is_valid", "problems"
    )


def describe_entries(catalog: DataFrame, now: dt.datetime) -> DataFrame:
    """Return each entry's name, bounds, time range as of ``now``, and variable and attribute counts."""
    counts = {
        "n_variables": f"size({_section_names('_schema', 'data_vars')})",
        "n_attributes": f"size({_section_names('_schema', 'attrs')})",
    }
    parsed = with_time_range(with_geometry(catalog, "geom"), now)
    return parsed.selectExpr(
        "*", pushdown_barrier(_schema=jsontext.parse_document("dataschema"))
    ).selectExpr(
        "datasource_id",
        "name",
        *named(bounds("rings")),
        "range_start",
        "range_end",
        *named(counts),
    )


def describe_entry(catalog: DataFrame, datasource_id: str, now: dt.datetime) -> Row:
    """Return the summary of one entry, or raise `UnknownDatasourceError` if it is not in the catalog."""
    return get_entry_row(describe_entries(catalog, now), datasource_id)


def build_field_report(
    catalog: DataFrame,
    fields: Mapping[str, str],
    column: str = "info",
    separator: str = ", ",
) -> DataFrame:
    """Extract one string column per path in ``fields`` from a free-form JSON column.

    Paths use dot notation, and a ``[]`` suffix selects every element of an array. Multiple matches are joined with
    ``separator``, no match yields null, and numbers keep their original formatting.
    """

    def extract_field(path: str) -> str:
        values = (
            f"CAST({jsontext.extract_path_values('_document', path)} AS ARRAY<STRING>)"
        )
        return let(
            f"IF(size(_texts) > 0, array_join(_texts, {literal(separator)}), NULL)",
            _texts=values,
        )

    document = jsontext.parse_numbers_as_strings(quote(column))
    parsed = spread(catalog).selectExpr(
        "datasource_id", pushdown_barrier(_document=document)
    )
    return parsed.selectExpr(
        "datasource_id",
        *named({name: extract_field(path) for name, path in fields.items()}),
    )


def guess_coordinate_keys(catalog: DataFrame) -> DataFrame:
    """Infer ``coord_key`` from each schema ``column_name`` prefix, for entries without a coordinate mapping."""
    unmapped = spread(catalog).where(
        f"coordinates IS NULL OR {matches('coordinates', _EMPTY_OBJECT_PATTERN)}"
    )
    has_coords = f"{jsontext.as_object(jsontext.member(jsontext.parse_document('dataschema'), 'coords'))} IS NOT NULL"
    # Read names from the raw JSON: a variant sorts its keys, but the last name in source order must take precedence.
    names = f"IF({has_coords}, json_object_keys(get_json_object(dataschema, '$.coords')), NULL)"
    key_by_prefix = constant(model.KEY_BY_PREFIX, "map<string,string>")
    inferred_keys = let(
        """transform(array_distinct(array_compact(_keys)), _key ->
               named_struct('coord_key', _key, 'column_name', _names[int(array_position(_keys, _key)) - 1]))""",
        _names=f"reverse({names})",
        _keys=f"transform(_names, _name -> try_element_at({key_by_prefix}, lower(left(_name, {model.PREFIX_LENGTH}))))",
    )
    return unmapped.selectExpr("datasource_id", f"inline({inferred_keys})")


def unknown_coordinates(catalog: DataFrame) -> DataFrame:
    """Return coordinate mappings whose ``column_name`` is neither a coordinate nor a variable in the schema."""
    unmatched = let(
        f"""filter(
            transform(map_entries({_parse_json_object("coordinates")}),
                      _m -> named_struct('coord_key', _m.key, 'column_name', {jsontext.as_string("_m.value")})),
            _m -> NOT array_contains(_columns, _m.column_name))""",
        _schema=jsontext.parse_document("dataschema"),
        _columns=f"concat({_section_names('_schema', 'coords')}, {_section_names('_schema', 'data_vars')})",
    )
    return (
        spread(catalog)
        .where("coordinates IS NOT NULL")
        .selectExpr("datasource_id", f"inline({unmatched})")
    )


def _parse_json_object(column: str) -> str:
    return jsontext.as_object(jsontext.parse_document(column))


def _section_names(schema: str, section: str) -> str:
    return f"coalesce(map_keys({jsontext.as_object(jsontext.member(schema, section))}), array())"
