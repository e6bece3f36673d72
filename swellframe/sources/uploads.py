"""Ingest uploaded CSV time series and GeoJSON features. Invalid records are quarantined and never fail the job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.geojson import bounds
from swellframe.functions.sql import (
    all_of,
    pushdown_barrier,
    first_failed_rule,
    literal,
    matches,
    quote_all,
)
from swellframe.functions.times import parse_time_text
from swellframe.functions.values import present
from swellframe.model.crs import Crs
from swellframe.model.datasource import FEATURES, Datasource
from swellframe.operators.columns import named
from swellframe.operators.joins import spread
from swellframe.operators.spatial import with_geometry
from swellframe.session import checkpoint_frame, run_concurrently
from swellframe.store import Store

_LINE_END = r"\r?\n"

# Valid series values: empty, NaN, or a decimal number with optional sign and exponent.
_VALUE_PATTERN = r"|NaN|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def read_uploads(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read each small text file under a folder as one row with ``object_name`` and ``body``."""
    files = spark.read.text(
        folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS object_name", "value AS body")


def parse_csv_series(
    files: DataFrame, variables: Sequence[str], time_header: str = "time"
) -> DataFrame:
    """Parse unquoted CSV files with a time column and numeric ``variables`` into one row per non-empty data line.

    Valid rows have ``time_utc`` and the variables. Invalid rows have a ``problem`` and the raw ``line``. A file with
    an unexpected header produces a single invalid row.
    """
    has_header = f"_lines[0] = {literal(','.join([time_header, *variables]))}"
    file_error = first_failed_rule(
        [("no_content", "_lines IS NOT NULL"), ("wrong_header", has_header)]
    )
    data = (
        spread(files)
        .selectExpr(
            "object_name", pushdown_barrier(_lines=f"split(body, {literal(_LINE_END)})")
        )
        .selectExpr("*", f"{file_error} AS _problem")
        .selectExpr(
            "*",
            "posexplode(IF(_problem IS NULL, _lines, array(_lines[0]))) AS (_n, _line)",
        )
        .where("_problem IS NOT NULL OR _n > 0 AND _line != ''")
        .selectExpr("*", "split(_line, ',') AS _fields")
    )
    time, *values = (f"trim(get(_fields, {n}))" for n in range(len(variables) + 1))
    line_error = first_failed_rule(
        [
            ("wrong_field_count", f"size(_fields) = {len(variables) + 1}"),
            ("bad_time", "time_utc IS NOT NULL"),
            ("bad_number", all_of(matches(value, _VALUE_PATTERN) for value in values)),
        ]
    )
    numbers = {
        name: present(f"try_cast(nullif({value}, '') AS DOUBLE)")
        for name, value in zip(variables, values)
    }
    return data.selectExpr(
        "object_name",
        f"{parse_time_text(time)} AS time_utc",
        *named(numbers),
        f"coalesce(_problem, {line_error}) AS problem",
        "_n + 1 AS line_no",
        "IF(problem IS NULL, NULL, _line) AS line",
    )


def ingest_csv_series(
    store: Store, datasource_id: str, files: DataFrame, variables: Sequence[str]
) -> Datasource:
    """Append valid CSV lines to a table datasource, and quarantine invalid lines and files.

    Files that have already been ingested are skipped, so reruns are idempotent.
    """
    exists = datasource_id in store
    quarantine = store.quarantine(datasource_id)
    if exists:
        ingested = store.dataset(datasource_id).frame.select("object_name").distinct()
        files = files.join(ingested, "object_name", "left_anti")
    lines = checkpoint_frame(parse_csv_series(files, variables))
    valid = lines.where("problem IS NULL").select(
        "object_name", "time_utc", *quote_all(variables)
    )
    invalid = lines.where("problem IS NOT NULL").selectExpr(
        "object_name", "line_no", "line", "problem AS reason"
    )
    if quarantine.version.partitions:
        invalid = invalid.join(
            quarantine.read(), ["object_name", "line_no"], "left_anti"
        )
    quarantine.commit(quarantine.stage(invalid))
    return store.write_datasource(
        datasource_id,
        valid,
        append=exists,
        coordinates={"t": "time_utc", "s": "object_name"},
    )


def ingest_features(
    store: Store,
    datasource_id: str,
    features: DataFrame,
    geometry: str,
    crs: Any = None,
    **properties: Any,
) -> Datasource:
    """Write features with valid GeoJSON as a datasource, and quarantine the rest with a ``reason``.

    Stored features also get ``geom_type``, ``n_positions`` and bounding box columns, which enable data skipping.
    """
    parsed = with_geometry(
        features,
        geometry,
        Crs.parse(crs).is_geographic,
        properties.get("multipart", True),
    )
    stats = {
        "geom_type": "geom_type",
        "n_positions": "array_size(flatten(rings))",
    } | bounds("rings")
    checked = checkpoint_frame(
        parsed.selectExpr(
            *quote_all(features.columns), *named(stats), "geom_problem AS reason"
        )
    )
    valid = checked.where("reason IS NULL").drop("reason")
    invalid = checked.where("reason IS NOT NULL").drop(*stats)
    coordinates = properties.get("coordinates", {}) | {"g": geometry}
    properties |= {
        "container": FEATURES,
        "coordinates": coordinates,
        "has_bounds": True,
    }
    quarantine = store.quarantine(datasource_id)
    entry, _ = run_concurrently(
        store.spark,
        lambda: store.write_datasource(
            datasource_id, valid, overwrite=True, crs=crs, **properties
        ),
        lambda: quarantine.replace(invalid),
    )
    return entry
