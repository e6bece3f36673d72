"""Jobs that run query documents and report on user-submitted queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from swellframe.jobs.tables import NOW, READINGS_PROPERTIES, open_store, read_table
from swellframe.model.datasource import Datasource
from swellframe.model.query import AREA_INTERPOLATION, Query
from swellframe.operators.box_totals import estimate_box_counts, summarise_selections
from swellframe.operators.joins import union_all
from swellframe.plans import documents
from swellframe.plans.sites import write_site_query_results
from swellframe.session import checkpoint_frame, new_work_folder
from swellframe.sources.cache import DEFAULT_TIMEOUT_SECONDS
from swellframe.sources.results import load_workspace_results, save_workspace_results
from swellframe.store import LARGE_RESULT_ROWS, WrittenResult

SUBGRID_QUERY = """{
    "datasource": "wave_grid",
    "variables": ["hs", "dp"],
    "timefilter": {"times": ["2024-02-20", "2024-03-01T13:00:00+13:00"]},
    "geofilter": {"type": "bbox", "geom": [-170.5, -43, 174.75, 40]}
}"""

POINTS_QUERY = """{
    "datasource": "wave_grid",
    "variables": ["hs", "tp"],
    "timefilter": {"times": ["2024-02-16", "2024-03-03"]},
    "geofilter": {"type": "feature", "geom": {"type": "Feature", "properties": {}, "geometry": {
        "type": "MultiPoint", "coordinates": [[176.2, -39.3], [-171.4, -44.1], [179.95, -35.6], [170, -85]]}}}
}"""

TABLE_QUERY = """{
    "datasource": "observations",
    "variables": ["hs"],
    "timefilter": {"times": ["2024-02-24T20:30:00-03:30", null]},
    "limit": 1000
}"""

DIVE_QUERY = """{
    "datasource": "depth_grid",
    "geofilter": {"type": "feature", "geom": {
        "type": "MultiPoint", "coordinates": [[178.5, -41.2], [179.9, -41.5], [-178.6, -41.9], [-177.2, -42.1]]}},
    "timefilter": {"type": "trajectory", "times": ["2024-02-16", "2024-02-19 09:00:00", "-P7D", "-P2DT12H"]},
    "levelfilter": {"type": "trajectory", "levels": [1, 35, 180, 7.5]}
}"""

LAYER_QUERY = """{
    "datasource": "wave_grid",
    "variables": ["hs"],
    "geofilter": {"type": "feature", "geom": {"id": "features"}},
    "aggregate": {"operations": ["mean", "max"], "temporal": false}
}"""

REGRID_QUERY = """{
    "datasource": "survey_raster",
    "crs": 4326,
    "geofilter": {"type": "bbox", "geom": [-180, -90, 180, 90], "resolution": 0.015625}
}"""

WEB_MAP_QUERY = """{
    "datasource": "features",
    "crs": "EPSG:3857",
    "geofilter": {"type": "bbox", "geom": [-20000000, -5600000, 20000000, 8000000], "resolution": 5000}
}"""


def _deliver(spark: SparkSession, data_dir: str, query_json: str) -> WrittenResult:
    return open_store(spark, data_dir).deliver(
        new_work_folder(spark, "result"), query_json
    )


def _read_query_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_requests")


def run_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the subset of the wave grid selected by `SUBGRID_QUERY`."""
    return _deliver(spark, data_dir, SUBGRID_QUERY).frame


def run_point_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time series that `POINTS_QUERY` interpolates from the wave grid."""
    return _deliver(spark, data_dir, POINTS_QUERY).frame.select(
        "point_no", "time_utc", "hs", "tp"
    )


def run_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings matching `TABLE_QUERY`, up to its limit, and return them with the total match count."""
    readings, n_matches = _deliver(spark, data_dir, TABLE_QUERY)
    return readings.selectExpr("*", f"{n_matches}L AS n_matches")


def run_trajectory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return temperature and salinity at each `DIVE_QUERY` point's time and depth, per ensemble member."""
    sampled = _deliver(spark, data_dir, DIVE_QUERY).frame
    return sampled.select(
        "point_no", "ensemble", "time_utc", "depth_m", "temperature", "salinity"
    )


def run_layer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the `LAYER_QUERY` wave statistics per time step for cells covered by another datasource."""
    return _deliver(spark, data_dir, LAYER_QUERY).frame


def run_regrid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the projected seabed raster, regridded by `REGRID_QUERY` to means over 1/64-degree cells."""
    return _deliver(spark, data_dir, REGRID_QUERY).frame.toDF(
        "band", "latitude", "longitude", "decoded"
    )


def run_feature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the `WEB_MAP_QUERY` features, clipped, simplified and reprojected to Web Mercator metres."""
    geom_type_expr = "replace(get_json_object(geom, '$.type'), 'MultiPolygon', 'Polygon') AS geom_type"
    n_positions_expr = r"regexp_count(geom, '\\[[-\\d]') AS n_positions"
    features = _deliver(spark, data_dir, WEB_MAP_QUERY).frame
    return features.selectExpr(
        "feature_id", "layer", "props", geom_type_expr, n_positions_expr, "geom"
    )


def run_site_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return wave and wind series for all submitted point queries on the wave grid, using a single join."""
    grid = open_store(spark, data_dir).dataset("wave_grid")
    output_dir = new_work_folder(spark, "sites")
    return write_site_query_results(
        _read_query_requests(spark, data_dir),
        "wave_grid",
        grid,
        ["hs", "u10", "v10"],
        output_dir,
    ).series


def run_any_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every submitted query on the service's datasources, and return its status and a digest of its result.

    All results are written in full, with shared rows stored only once. The digest is read back from that output.
    """
    datasource_ids = ["wave_grid", "depth_grid", "observations", "features"]
    batch = open_store(spark, data_dir).answer_all(
        _read_query_requests(spark, data_dir), datasource_ids
    )
    return batch.write(new_work_folder(spark, "answers")).digest()


def run_area_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return area-weighted means for all submitted polygon queries on a grid, in one job.

    A polygon gets values no matter how few cell centres it covers. The query's other settings apply to those values.
    """
    grid_ids = ["wave_grid", "depth_grid"]
    polygon_requests = documents.filter_polygon_requests(
        _read_query_requests(spark, data_dir), grid_ids
    )
    batch = (
        open_store(spark, data_dir)
        .answer_all(polygon_requests, grid_ids, interp=AREA_INTERPOLATION)
        .write(new_work_folder(spark, "areas"))
    )
    series = batch.queries.join(batch.results, "result_id")
    return series.select("query_id", "time_utc", "level", "others", "variable", "value")


def cached_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mean wave height per station four times through the result cache, while new readings arrive.

    The calls occur at 0, 600, 601 and 900 seconds, so the second and fourth are cache hits.
    """
    query = Query(
        datasource="live_readings", variables=["hs"], aggregate={"spatial": False}
    )
    all_readings, elapsed, results = read_table(spark, data_dir, "observations"), 0, []
    initial_readings = all_readings.where("received < TIMESTAMP_NTZ '2024-02-27'")
    store = open_store(
        spark, data_dir, clock=lambda: NOW + dt.timedelta(seconds=elapsed)
    )
    for call_no, elapsed in enumerate([0, 600, 601, 900], start=1):
        store.attach(
            Datasource("live_readings", **READINGS_PROPERTIES),
            all_readings if elapsed else initial_readings,
        )
        result, from_cache = store.answer(query, DEFAULT_TIMEOUT_SECONDS)
        # Checkpoint each result, because the cache deletes its copy on expiry.
        labelled = result.selectExpr(
            f"{call_no} AS call_no",
            "station_id",
            f"{from_cache} AS from_cache",
            "hs_mean",
        )
        results.append(checkpoint_frame(labelled))
    return union_all(results)


def run_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every saved bounding-box and time-range query in one wave grid scan, and save results by workspace."""
    saved_requests = documents.filter_box_requests(
        _read_query_requests(spark, data_dir).where("workspace IS NOT NULL"),
        "wave_grid",
        timed=True,
    )
    grid = read_table(spark, data_dir, "wave_grid")
    output_dir = new_work_folder(spark, "workspaces")
    summaries = summarise_selections(
        saved_requests, grid, "longitude", "latitude", "time_utc", "hs"
    )
    save_workspace_results(
        summaries.select("query_id", "workspace", "n_cells", "hs_mean", "hs_max"),
        output_dir,
    )
    return load_workspace_results(spark, output_dir)


def estimate_result_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many readings each submitted bounding-box query would return, and flag large results."""
    box_requests = documents.filter_box_requests(
        _read_query_requests(spark, data_dir), "observations"
    )
    estimates = estimate_box_counts(
        box_requests,
        read_table(spark, data_dir, "observations"),
        "longitude",
        "latitude",
    )
    return estimates.selectExpr(
        "query_id", "est_rows", f"est_rows >= {LARGE_RESULT_ROWS} AS over_cap"
    )


def validate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted query's first validation error, if any, and its unknown keys."""
    return documents.validate_documents(_read_query_requests(spark, data_dir))


def resolve_query_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the absolute and relative times in each submitted query to UTC timestamps."""
    return documents.extract_document_times(_read_query_requests(spark, data_dir))


def query_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each submitted query so that equivalent queries can share one result."""
    return documents.fingerprint_documents(_read_query_requests(spark, data_dir))


def route_queries_through_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each submitted query's datasource in the catalog, and return the lookup status and storage driver."""
    return documents.route_documents(
        _read_query_requests(spark, data_dir),
        read_table(spark, data_dir, "datasources"),
    )
