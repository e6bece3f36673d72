"""Jobs that search, validate and report on the catalog and the file store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.catalog import entries, search
from swellframe.catalog.registry import Registry
from swellframe.jobs.selections import STUDY_AREA
from swellframe.jobs.tables import NOW, read_table
from swellframe.model.geometry import Geometry
from swellframe.operators.columns import explode_by_conditions
from swellframe.operators.joins import union_all
from swellframe.plans.documents import extract_text_fields
from swellframe.session import checkpoint_frame, run_concurrently, new_work_folder
from swellframe.sources.listing import compute_folder_totals, list_objects


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "datasources")


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of wave datasources that intersect New Zealand waters and extend to February 2024 or later."""
    catalog = _read_catalog(spark, data_dir).drop("info", "dataschema", "coordinates")
    page = search.search_catalog(
        catalog, NOW, "wave", ["2024-02-01", None], [165, -47, 188, -34], limit=10
    )
    return page.select("datasource_id", "name", "n_matches")


def catalog_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three keyword searches over IDs, names, descriptions and tags in a single scan."""
    conditions = [
        search.matches_keywords(keywords)
        for keywords in ("Wave ØRLITH", "wind_forecast", "波高 coastal")
    ]
    return explode_by_conditions(
        _read_catalog(spark, data_dir), conditions, "search_no"
    ).select("search_no", "datasource_id", "name")


def run_catalog_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the searches in all query documents against an index, before and after the logged updates and deletes."""
    registry = Registry(spark, new_work_folder(spark, "registry"))
    query_requests = read_table(spark, data_dir, "query_requests")
    registry.seed(_read_catalog(spark, data_dir))
    searches, index = run_concurrently(
        spark,
        lambda: checkpoint_frame(
            extract_text_fields(query_requests, ["datasource", "description"])
        ),
        registry.index_texts,
    )

    def apply_log_and_search() -> DataFrame:
        registry.apply_log(
            read_table(spark, data_dir, "write_requests").where(
                "verb IN ('update', 'delete')"
            )
        )
        return registry.search(searches, "text", limit=10)

    # Index segments are immutable, so the first pass can run concurrently with the catalog updates.
    pass_results = run_concurrently(
        spark, lambda: index.search(searches, "text", limit=10), apply_log_and_search
    )
    return union_all(
        matches.selectExpr(f"{pass_no} AS pass_no", "*")
        for pass_no, matches in enumerate(pass_results, 1)
    ).drop("text")


def catalog_time_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three searches for datasources whose fixed or rolling time coverage overlaps a bounded or open-ended range."""
    time_ranges = [
        ("2010-01-01", "2020-01-01"),
        ("2024-03-02", None),
        (None, "2024-02-20"),
    ]
    conditions = [search.overlaps(time_range, NOW) for time_range in time_ranges]
    matches = explode_by_conditions(
        entries.with_time_range(_read_catalog(spark, data_dir), NOW),
        conditions,
        "search_no",
    )
    return matches.select("search_no", "datasource_id", "range_start", "range_end")


def catalog_geometry_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasources whose footprint intersects the study area."""
    matches = search.search_catalog(
        _read_catalog(spark, data_dir), NOW, geofilter=Geometry.polygon(STUDY_AREA)
    )
    return matches.select("datasource_id", "name", "geom_type")


def sources_covering_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasources that cover each station's position on 25 February 2024."""
    active_sources = search.search_catalog(
        _read_catalog(spark, data_dir), NOW, timefilter=["2024-02-25", "2024-02-25"]
    )
    return search.find_covering_sources(
        active_sources,
        read_table(spark, data_dir, "stations"),
        "station_id",
        "longitude",
        "latitude",
    )


def catalog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entry against the datasource model and list its invalid columns."""
    return entries.validate_entries(_read_catalog(spark, data_dir))


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's bounds, effective time range, and variable and attribute counts."""
    return entries.describe_entries(_read_catalog(spark, data_dir), NOW)


def catalog_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entry's provider, tier and licence codes from its free-form JSON metadata."""
    field_paths = {
        "provider": "provider.name",
        "tier": "provider.tier",
        "licences": "licences[].code",
    }
    return entries.build_field_report(_read_catalog(spark, data_dir), field_paths)


def infer_coordinate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a coordinate mapping from the coordinate names of each entry that has no mapping."""
    return entries.guess_coordinate_keys(_read_catalog(spark, data_dir))


def check_coordinate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinate mappings that reference a column missing from their entry's schema."""
    return entries.unknown_coordinates(_read_catalog(spark, data_dir))


def storage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the wave NetCDF files under ``archive/``, with human-readable sizes and overall totals."""
    inventory = read_table(spark, data_dir, "storage_objects")
    return list_objects(
        inventory, "archive/", recursive=True, name_prefix="wave_", pattern="*.nc"
    )


def storage_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count, total bytes and last modified time under each folder of the file store."""
    return compute_folder_totals(read_table(spark, data_dir, "storage_objects"))
