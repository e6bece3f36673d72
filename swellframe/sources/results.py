"""Persist job outputs for later runs: fitted corrections and saved query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.sql import literal
from swellframe.operators.calibration import Correction
from swellframe.sources.versioned import VersionedTable


def save_correction(correction: Correction, folder: str) -> None:
    """Save a correction as the latest version in ``folder``."""
    table = VersionedTable(correction.offsets.sparkSession, folder)
    table.replace(
        correction.offsets, intercept=correction.intercept, slope=correction.slope
    )


def load_correction(spark: SparkSession, folder: str) -> Correction:
    """Load the latest correction from ``folder``."""
    table = _require_table(spark, folder)
    return Correction(
        table.version.notes["intercept"], table.version.notes["slope"], table.read()
    )


def save_workspace_results(results: DataFrame, folder: str) -> None:
    """Save results range-partitioned by ``workspace`` and ``query_id``, so each workspace spans few files."""
    ordered = results.repartitionByRange("workspace", "query_id").sortWithinPartitions(
        "workspace"
    )
    VersionedTable(results.sparkSession, folder).replace(ordered)


def load_workspace_results(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Load the saved results for ``workspace``, or for all workspaces if it is None."""
    results = _require_table(spark, folder).read()
    return (
        results
        if workspace is None
        else results.where(f"workspace = {literal(workspace)}")
    )


def _require_table(spark: SparkSession, folder: str) -> VersionedTable:
    table = VersionedTable(spark, folder)
    if not table.version.number:
        raise FileNotFoundError(f"Nothing is stored in {folder}")
    return table
