"""Run a batch of point queries on one grid with a single join. Each query has its own sites, times and variables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.jsontext import as_list, as_string, is_absent
from swellframe.functions.sql import (
    pushdown_barrier,
    constant,
    literal,
    is_in,
    quote,
    quote_all,
)
from swellframe.model.dataset import Dataset
from swellframe.model.query import INTERPOLATIONS
from swellframe.operators.axes import read_axes
from swellframe.operators.interpolate import SampleCoordinate
from swellframe.operators.spatial import (
    POINT_TYPES,
    explode_points,
    filter_valid_geometries,
)
from swellframe.plans import documents
from swellframe.plans.documents import field, setting
from swellframe.plans.sampling import sample_by_own_method
from swellframe.session import checkpoint_frame, run_concurrently


class SiteResults(NamedTuple):
    """The output tables of `write_site_query_results`.

    ``series`` has one row per ``query_id``, ``point_no``, time and ``variable``, with a nullable ``value``.
    ``queries`` has the ``properties`` of each query's Feature as JSON.
    """

    series: DataFrame
    queries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SiteResults:
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls._fields))

    def load(self, query_id: int) -> DataFrame:
        """Return one query's time series joined with its properties."""
        return self.series.where(f"query_id = {literal(query_id)}").join(
            self.queries, "query_id"
        )


def write_site_query_results(
    requests: DataFrame,
    datasource_id: str,
    grid: Dataset,
    variables: Sequence[str],
    folder: str,
) -> SiteResults:
    """Run the Point and MultiPoint queries in ``requests`` that target ``grid``, and write the results to a new folder.

    A time range selects existing grid times, while a series interpolates to the requested times. Periods are relative
    to ``submitted``. Each query returns the subset of ``variables`` it requests, or all by default. Other settings are
    ignored, unrelated or malformed documents are skipped, and queries with no non-null values trigger a warning.
    """
    x, y, time = (grid.column(key) for key in "xyt")
    spark = requests.sparkSession
    queries, axes = run_concurrently(
        spark,
        lambda: checkpoint_frame(
            _parse_site_requests(requests, datasource_id, variables)
        ),
        lambda: read_axes(grid.frame, [x, y, time]),
    )
    points = explode_points(
        queries, ["query_id", "_interp", "_variables", "_is_series", "_times"], x, y
    )
    time_expr = quote(time)
    in_range = f"{time_expr} BETWEEN coalesce(get(_times, 0), {time_expr}) AND coalesce(get(_times, 1), {time_expr})"
    range_points = axes[time].spread(points.where("NOT _is_series")).where(in_range)
    series_points = points.where("_is_series").selectExpr(
        "*", f"explode(array_distinct(_times)) AS {time_expr}"
    )
    point_times = range_points.unionByName(series_points).drop("_is_series", "_times")

    pruned_grid = grid.with_frame(
        grid.frame.select(*quote_all([x, y, time, *variables]))
    )
    sampled = sample_by_own_method(
        pruned_grid, point_times, grid.crs, axes, [SampleCoordinate(time, time_expr)]
    ).frame.sortWithinPartitions("query_id")
    stack_args = ", ".join(
        f"{literal(name)}, double({quote(name)})" for name in variables
    )
    series = sampled.selectExpr(
        "*", f"stack({len(variables)}, {stack_args}) AS (variable, value)"
    )
    series = series.where("array_contains(_variables, variable)")
    series = series.select("query_id", "point_no", time_expr, "variable", "value")
    run_concurrently(
        spark,
        lambda: series.write.parquet(f"{folder}/series"),
        lambda: queries.select("query_id", "properties").write.parquet(
            f"{folder}/queries"
        ),
    )
    results = SiteResults.read(spark, folder)
    documents.warn_on_empty_results(
        results.queries, results.series.where("value IS NOT NULL")
    )
    return results


def _parse_site_requests(
    requests: DataFrame, datasource_id: str, variables: Sequence[str]
) -> DataFrame:
    timefilter_type = setting("timefilter", "type")
    available_vars = constant(list(variables), "array<string>")
    requested_vars = (
        f"transform({as_list(field('variables'))}, _name -> {as_string('_name')})"
    )
    settings = pushdown_barrier(
        _geometry=documents.geometry_text(),
        properties=documents.feature_properties(),
        _interp=setting("geofilter", "interp"),
        _variables=f"IF(array_size({requested_vars}) > 0, array_intersect({available_vars}, {requested_vars}), {available_vars})",
        _kind=f"IF({is_absent(field('timefilter'))}, 'all', {timefilter_type})",
        _given=documents.resolved_times(),
    )
    datasource = as_string(field("datasource"))
    is_candidate = f"{datasource} = {literal(datasource_id)} AND {setting('geofilter', 'type')} = 'feature'"
    has_valid_times = """CASE _kind WHEN 'all' THEN TRUE
        WHEN 'range' THEN size(_given) = 2 AND NOT array_contains(_given.kind, 'invalid')
        WHEN 'series' THEN forall(_given, _time -> _time.time_utc IS NOT NULL) END"""
    queries = (
        documents.with_document(requests)
        .where(is_candidate)
        .selectExpr("query_id", settings)
    )
    queries = queries.where(f"{has_valid_times} AND {is_in('_interp', INTERPOLATIONS)}")
    queries = queries.selectExpr(
        "*", "_kind = 'series' AS _is_series", "_given.time_utc AS _times"
    )
    return filter_valid_geometries(queries, "_geometry", POINT_TYPES).drop(
        "_geometry", "_kind", "_given"
    )
