"""Jobs that apply or audit the log of datasource write requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.catalog.changes import inferred_extents
from swellframe.catalog.registry import Registry
from swellframe.jobs.tables import NOW, read_table
from swellframe.operators.aggregate import grouped
from swellframe.operators.series_log import get_last_written_readings, replay_log
from swellframe.session import new_work_folder


def _read_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "write_requests")


def _create_registry(
    spark: SparkSession, data_dir: str, with_readings: bool = False
) -> Registry:
    """Create a working registry seeded with the catalog and, optionally, each entry's last written payload."""
    registry = Registry(spark, new_work_folder(spark, "registry"))
    catalog = read_table(spark, data_dir, "datasources")
    matched_requests = _read_write_requests(spark, data_dir).join(
        catalog, "datasource_id", "left_semi"
    )
    registry.seed(
        catalog, get_last_written_readings(matched_requests) if with_readings else None
    )
    return registry


def _entries_with_counts(registry: Registry, count_column: str) -> DataFrame:
    counts = grouped(
        registry.readings.read(), ["datasource_id"], {count_column: "count(1)"}
    )
    return (
        registry.entries.read()
        .join(counts, "datasource_id", "left")
        .fillna({count_column: 0})
    )


def series_write_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each append in the log, returning its replaced and appended counts or the rule that rejects it."""
    appends = replay_log(_read_write_requests(spark, data_dir)).where("verb = 'append'")
    return appends.select(
        "request_id", "datasource_id", "verdict", "n_replaced", "n_appended"
    )


def apply_series_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log's writes, appends and deletes, and return the stored readings of every series."""
    registry = Registry(spark, new_work_folder(spark, "registry"))
    registry.replay(_read_write_requests(spark, data_dir))
    return registry.readings.read().select(
        "datasource_id", "ordinal", "time_utc", "u10", "v10", "request_id"
    )


def infer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each written dataset's footprint and time range, inferred from its payload when not provided."""
    return inferred_extents(_read_write_requests(spark, data_dir))


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metadata-only requests into a stored catalog and return the inserted or updated entries."""
    upserted = _create_registry(spark, data_dir).register(
        _read_write_requests(spark, data_dir)
    )
    return upserted.select(
        "datasource_id",
        "is_new",
        "name",
        "driver",
        "crs_stamp",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
    )


def update_source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates into a stored catalog, leaving ``driver`` unchanged, and return the stored result."""
    updated = _create_registry(spark, data_dir).update(
        _read_write_requests(spark, data_dir)
    )
    return updated.select(
        "datasource_id", "name", "description", "tags", "tend", "driver", "n_applied"
    )


def delete_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deletes to a stored catalog and its readings; report each datasource as deleted, kept or not found."""
    registry = _create_registry(spark, data_dir, with_readings=True)
    report, _ = registry.delete(
        _read_write_requests(spark, data_dir).where("verb = 'delete'")
    )
    requested = report.selectExpr("*", "0L AS n_left")
    retained = _entries_with_counts(registry, "n_left")
    return requested.unionByName(
        retained.selectExpr(
            "datasource_id", "'kept' AS status", "0L AS n_removed", "n_left"
        )
    )


def expire_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired datasources and their readings from a stored catalog and return the remaining entries."""
    registry = _create_registry(spark, data_dir, with_readings=True)
    registry.expire(NOW)
    return _entries_with_counts(registry, "n_readings").select(
        "datasource_id", "expires", "n_readings"
    )


def replay_catalog_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply writes, registrations, updates and deletes to a stored catalog in order and return the stored result."""
    registry = _create_registry(spark, data_dir)
    registry.apply_log(_read_write_requests(spark, data_dir))
    return registry.entries.read().select(
        "datasource_id", "name", "tags", "tstart", "driver", "last_request_id"
    )


def sweep_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog and all submitted readings, apply retention as a later run would, and report what remains."""
    folder = new_work_folder(spark, "registry")
    catalog = read_table(spark, data_dir, "datasources")
    writes = (
        _read_write_requests(spark, data_dir)
        .where("verb IN ('write', 'append')")
        .join(catalog, "datasource_id", "left_semi")
    )
    payloads = writes.select("datasource_id", "request_id", "payload").dropDuplicates(
        ["request_id"]
    )
    Registry(spark, folder).seed(
        catalog, payloads.selectExpr("datasource_id", "request_id", "inline(payload)")
    )

    report, _ = Registry(spark, folder).sweep(NOW)
    aggregations = {"n_left": "count(1)", "first_time": "min(time_utc)"}
    remaining_stats = grouped(
        Registry(spark, folder).readings.read(), ["datasource_id"], aggregations
    )
    return report.join(remaining_stats, "datasource_id", "left").fillna({"n_left": 0})
