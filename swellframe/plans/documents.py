"""Reports on a table of submitted query documents, with the columns ``query_id``, ``submitted`` and ``body``."""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc

from swellframe import errors
from swellframe.functions.jsontext import (
    as_double,
    as_list,
    as_object,
    as_string,
    to_canonical_json,
    is_absent,
    member,
    parse_document,
)
from swellframe.functions.sql import (
    all_of,
    pushdown_barrier,
    constant,
    first_failed_rule,
    let,
    literal,
    is_in,
)
from swellframe.functions.times import parse_time_text, parse_query_period
from swellframe.model import crs, geometry
from swellframe.model import query as model
from swellframe.model.geometry import Box
from swellframe.model.query import Query, unknown_key_message
from swellframe.model.times import Frequency
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import join_summary, spread
from swellframe.session import (
    checkpoint_frame,
    register_pickle_by_value,
    new_work_folder,
)

for _module in (
    errors.__name__,
    crs.__name__,
    geometry.__name__,
    Frequency.__module__,
    model.__name__,
    __name__,
):
    register_pickle_by_value(_module)

# Defaults for settings omitted from each section of a query document.
DEFAULT_SETTINGS = {
    "timefilter": {"type": "range", "resolution": "native", "resample": "linear"},
    "geofilter": {"type": "bbox", "interp": "linear"},
    "levelfilter": {"type": "range", "interp": "linear"},
    "aggregate": {"operations": ["mean"], "spatial": True, "temporal": True},
}
_EMPTY_VALUES = ('""', "[]", "{}", "0", "false")

# Aggregates for the earliest start and latest end across query time ranges; null means unbounded.
WIDEST_RANGE = {
    bound: f"IF(count({bound}) < count(1), NULL, {agg}({bound}))"
    for bound, agg in (("_from", "min"), ("_to", "max"))
}

# Maximum number of unknown keys to warn about individually; the rest are only listed in a table.
_MAX_KEY_WARNINGS = 20


def with_document(requests: DataFrame) -> DataFrame:
    """Parse ``body`` once into the variant column ``document``, which is null for malformed JSON."""
    return spread(requests).selectExpr(
        "*", pushdown_barrier(document=parse_document("body"))
    )


def field(path: str) -> str:
    """Build SQL for the variant at a dotted path in ``document``."""
    return member("document", path)


def setting(section: str, name: str) -> str:
    """Build SQL for a filter's string setting: the default if absent, or null if it is not a string."""
    value = field(f"{section}.{name}")
    return f"IF({value} IS NULL, {literal(DEFAULT_SETTINGS[section][name])}, {as_string(value)})"


def resolved_times() -> str:
    """Build SQL for the document's times as an array of ``struct<kind, time_utc>``.

    Periods are relative to ``submitted``. The result is null if the document has no list of times.
    """
    resolved = let(
        f"""named_struct(
            'kind', CASE WHEN {is_absent("_element")} THEN 'open' WHEN _time IS NOT NULL THEN 'time'
                         WHEN _period IS NOT NULL THEN 'period' ELSE 'invalid' END,
            'time_utc', coalesce(_time, try_add(submitted, _period)))""",
        _text=as_string("_element"),
        _time=parse_time_text("_text"),
        _period=parse_query_period("_text"),
    )
    return f"transform({as_list(field('timefilter.times'))}, _element -> {resolved})"


def box_coordinates() -> str:
    """Build SQL for the document's bounding box as an array; null unless ``geom`` is four numbers."""
    coords = f"transform({as_list(field('geofilter.geom'))}, _element -> {as_double('_element')})"
    return let(
        "IF(size(_box) = 4 AND size(array_compact(_box)) = 4, _box, NULL)", _box=coords
    )


def geometry_text() -> str:
    """Build SQL for the document's GeoJSON geometry, standalone or in a Feature; null if ``geom`` is not an object."""
    geom = field("geofilter.geom")
    return f"IF({as_object(geom)} IS NULL, NULL, to_json(coalesce({field('geofilter.geom.geometry')}, {geom})))"


def layer_id() -> str:
    """Build SQL for the id of the datasource that supplies the geofilter's geometries, or null."""
    return f"IF({is_absent(field('geofilter.geom.type'))}, {as_string(field('geofilter.geom.id'))}, NULL)"


def collection_members() -> str:
    """Build SQL for the features of the document's FeatureCollection as an array of variants, or null."""
    is_collection = f"{as_string(field('geofilter.geom.type'))} = 'FeatureCollection'"
    return f"IF({is_collection}, {as_list(field('geofilter.geom.features'))}, NULL)"


def feature_properties() -> str:
    """Build SQL for the properties of the document's Feature as JSON, or null."""
    return f"nullif(to_json({field('geofilter.geom.properties')}), 'null')"


def verdict() -> str:
    """Build SQL for the validation status: ``ok``, or a code for the first section that violates the query model."""

    def optional_section_rule(section: str, *conditions: str) -> tuple[str, str]:
        return f"bad_{section}", f"{is_absent(field(section))} OR {all_of(conditions)}"

    def has_valid_length(section: str, values_key: str, min_length: int) -> str:
        kind = setting(section, "type")
        length = f"array_size({as_list(field(f'{section}.{values_key}'))})"
        return f"{is_in(kind, model.FILTER_TYPES)} AND IF({kind} = 'range', {length} = 2, {length} >= {min_length})"

    operations = field("aggregate.operations")
    is_operation = f"coalesce({is_in(as_string('_name'), model.OPERATIONS)}, FALSE)"
    id_length = f"length({as_string(field('datasource'))})"
    rules = [
        ("bad_json", f"{as_object('document')} IS NOT NULL"),
        (
            "bad_datasource",
            f"{id_length} >= {model.VALID_ID_LENGTHS[0]} AND {id_length} <= {model.VALID_ID_LENGTHS[-1]}",
        ),
        optional_section_rule(
            "timefilter",
            has_valid_length("timefilter", "times", 0),
            f"NOT array_contains({resolved_times()}.kind, 'invalid')",
        ),
        optional_section_rule(
            "geofilter",
            is_in(setting("geofilter", "type"), model.GEOFILTER_TYPES),
            f"{box_coordinates()} IS NOT NULL OR {as_object(field('geofilter.geom'))} IS NOT NULL",
        ),
        optional_section_rule(
            "levelfilter", has_valid_length("levelfilter", "levels", 1)
        ),
        optional_section_rule(
            "aggregate",
            f"{as_object(field('aggregate'))} IS NOT NULL",
            f"{operations} IS NULL OR forall({as_list(operations)}, _name -> {is_operation})",
        ),
    ]
    return first_failed_rule(rules, "ok")


def validate_documents(requests: DataFrame) -> DataFrame:
    """Validate each query document and return its ``verdict`` and ``unknown_keys``.

    Emits a warning for each of the most frequent unknown keys. If there are more, all of them are written to a table
    with suggested corrections, and a final warning gives its path.
    """
    unknown = f"sort_array(filter(map_keys({as_object('document')}), _key -> NOT {is_in('_key', model.KNOWN_KEYS)}))"
    report = checkpoint_frame(
        with_document(requests).selectExpr(
            "query_id", f"{verdict()} AS verdict", f"{unknown} AS unknown_keys"
        )
    )
    key_counts = grouped(
        report.selectExpr("explode(unknown_keys) AS key"),
        ["key"],
        {"n_queries": "count(1)"},
    )
    top_keys = key_counts.orderBy(desc("n_queries"), "key").take(_MAX_KEY_WARNINGS + 1)
    for key, n_queries in top_keys[:_MAX_KEY_WARNINGS]:
        warnings.warn(f"{unknown_key_message(key)} ({n_queries} queries)", stacklevel=2)
    if len(top_keys) > _MAX_KEY_WARNINGS:
        folder = new_work_folder(requests.sparkSession, "unknown-keys")
        key_counts.withColumn(
            "message", arrow_udf(_key_messages, "string")("key")
        ).write.parquet(folder)
        warnings.warn(
            f"There are more unknown query keys; all are listed in {folder}",
            stacklevel=2,
        )
    return report


def _key_messages(keys: pa.Array) -> pa.Array:
    return pa.array(map(unknown_key_message, keys.to_pylist()), pa.string())


def with_validation_errors(requests: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each document's `Query` parse error, or null if valid. Runs on the executors."""
    return requests.withColumn("fault", arrow_udf(_faults, "string")("body"))


def _faults(bodies: pa.Array) -> pa.Array:
    def get_error_message(body: str) -> str | None:
        try:
            with warnings.catch_warnings(action="ignore"):
                Query.parse(body)
        except (ValueError, OverflowError) as error:
            return str(error)
        return None

    return pa.array(map(get_error_message, bodies.to_pylist()), pa.string())


def warn_on_empty_results(queries: DataFrame, results: DataFrame) -> None:
    """Emit a single warning for all ``queries`` whose ``query_id`` is missing from ``results``."""
    empty_queries = queries.join(
        grouped(results, ["query_id"], {}), "query_id", "left_anti"
    )
    n_empty, first_id = empty_queries.selectExpr("count(1)", "min(query_id)").first()
    if n_empty:
        warnings.warn(
            f"No data found for {n_empty} queries, such as query {first_id}",
            stacklevel=3,
        )


def extract_document_times(requests: DataFrame) -> DataFrame:
    """Explode each query's times into rows with ``ordinal``, ``kind`` and the resolved ``time_utc``."""
    times = with_document(requests).selectExpr(
        "query_id", f"posexplode({resolved_times()}) AS (ordinal, _time)"
    )
    return times.selectExpr("query_id", "ordinal", "_time.*")


def extract_text_fields(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each query's top-level string fields named in ``keys`` into ``field`` and ``text`` columns."""
    pairs = ", ".join(f"{literal(key)}, {as_string(field(key))}" for key in keys)
    texts = with_document(requests).selectExpr(
        "query_id", f"stack({len(keys)}, {pairs}) AS (field, text)"
    )
    return texts.where("text IS NOT NULL")


def route_documents(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each query's ``datasource_id``, its catalog lookup ``status``, and the ``driver`` that serves it."""
    queries = with_document(requests).selectExpr(
        "query_id", f"{as_string(field('datasource'))} AS datasource_id"
    )
    joined = queries.join(
        catalog.selectExpr("datasource_id", "driver", "TRUE AS _known"),
        "datasource_id",
        "left",
    )
    status = first_failed_rule(
        [("unreadable", "datasource_id IS NOT NULL"), ("not_in_catalog", "_known")],
        "found",
    )
    return joined.selectExpr(
        "query_id", "datasource_id", f"{status} AS status", "driver"
    )


def fingerprint_documents(requests: DataFrame) -> DataFrame:
    """Compute a canonical ``fingerprint`` for each query that is a JSON object, to identify duplicates.

    ``first_query_id`` and ``n_same`` are the lowest id and the count of the queries with that fingerprint.
    ``is_plain`` is true if the query just loads an entire datasource.
    """
    is_relevant = f"{is_in('_m.key', model.KNOWN_KEYS)} AND NOT {is_absent('_m.value')}"
    members = f"""transform(filter(map_entries({as_object("document")}), _m -> {is_relevant}),
                            _m -> named_struct('key', _m.key, 'text', {_canonical_member("_m")}))"""
    is_noop = f"{is_in('_m.key', model.DESCRIPTIVE_KEYS)} OR {is_in('_m.text', _EMPTY_VALUES)}"
    queries = checkpoint_frame(
        with_document(requests)
        .selectExpr("query_id", pushdown_barrier(_members=members))
        .where("_members IS NOT NULL")
        .selectExpr(
            "query_id",
            "sha2(to_json(sort_array(_members)), 224) AS fingerprint",
            f"forall(_members, _m -> {is_noop}) AS is_plain",
        )
    )
    fingerprint_stats = grouped(
        queries,
        ["fingerprint"],
        {"first_query_id": "min(query_id)", "n_same": "count(1)"},
    )
    joined = join_summary(queries, fingerprint_stats, ["fingerprint"])
    return joined.select(
        "query_id", "fingerprint", "first_query_id", "n_same", "is_plain"
    )


def _canonical_member(entry: str) -> str:
    """Build SQL for the canonical text of a top-level member, with defaults applied and times normalised."""
    defaults = {
        section: {name: json.dumps(value) for name, value in settings.items()}
        for section, settings in DEFAULT_SETTINGS.items()
    }
    canonical_time = let(
        f"coalesce(string({parse_time_text('_text')}), string({parse_query_period('_text')}), {to_canonical_json('_element')})",
        _text=as_string("_element"),
    )
    times = (
        f"IF({entry}.key = 'timefilter' AND _name = 'times', {as_list('_value')}, NULL)"
    )
    text = f"coalesce(to_json(transform({times}, _element -> {canonical_time})), {to_canonical_json('_value')})"
    overrides = (
        f"transform_values({as_object(f'{entry}.value')}, (_name, _value) -> {text})"
    )
    merged = "map_zip_with(_given, _defaults, (_name, _own, _default) -> coalesce(_own, _default))"
    return let(
        f"coalesce(concat('settings', to_json(sort_array(map_entries({merged})))), {to_canonical_json(f'{entry}.value')})",
        _defaults=f"try_element_at({constant(defaults, 'map<string,map<string,string>>')}, {entry}.key)",
        _given=f"IF(_defaults IS NULL, NULL, {overrides})",
    )


def filter_polygon_requests(
    requests: DataFrame, datasource_ids: Sequence[str]
) -> DataFrame:
    """Return requests for any of ``datasource_ids`` whose geofilter is a Polygon or MultiPolygon."""
    kind = f"coalesce({as_string(field('geofilter.geom.geometry.type'))}, {as_string(field('geofilter.geom.type'))})"
    conditions = [
        is_in(as_string(field("datasource")), datasource_ids),
        is_in(kind, ["Polygon", "MultiPolygon"]),
    ]
    return with_document(requests).where(all_of(conditions)).drop("document")


def filter_box_requests(
    requests: DataFrame, datasource: str, timed: bool = False
) -> DataFrame:
    """Return bbox requests for ``datasource``, replacing ``body`` with ``xmin``, ``ymin``, ``xmax`` and ``ymax``.

    If ``timed``, also require a valid time range and return it as ``tstart`` and ``tend``; null means unbounded.
    """
    bbox_requests = with_document(requests).where(
        f"{as_string(field('datasource'))} = {literal(datasource)} AND {setting('geofilter', 'type')} = 'bbox'"
    )
    times = f"IF({setting('timefilter', 'type')} = 'range', {resolved_times()}, NULL)"
    parsed = bbox_requests.selectExpr(
        "*",
        pushdown_barrier(
            _box=box_coordinates(), **({"_times": times} if timed else {})
        ),
    )
    columns = [name for name in requests.columns if name != "body"]
    columns += [f"get(_box, {n}) AS {bound}" for n, bound in enumerate(Box._fields)]
    if timed:
        parsed = parsed.where(
            "size(_times) = 2 AND NOT array_contains(_times.kind, 'invalid')"
        )
        columns += [
            "get(_times, 0).time_utc AS tstart",
            "get(_times, 1).time_utc AS tend",
        ]
    return parsed.where("_box IS NOT NULL").selectExpr(*columns)
