"""Jobs that write, append to, overwrite or apply retention to datasources, then read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.sql import constant, literal
from swellframe.jobs.tables import (
    GRID_CELL_KEYS,
    READINGS_PROPERTIES,
    FEATURE_SOURCE_PROPERTIES,
    open_store,
    read_table,
)
from swellframe.model.datasource import GRID
from swellframe.model.geometry import Box
from swellframe.operators.aggregate import grouped, get_latest_records
from swellframe.operators.axes import read_axes
from swellframe.operators.columns import named
from swellframe.operators.cycles import (
    validate_cycles,
    summarise_cycles,
    build_verdict_report,
)
from swellframe.session import new_work_folder
from swellframe.sources import uploads
from swellframe.sources.chunk_store import ChunkStore
from swellframe.sources.derived import refresh_product

DAILY_MEANS_QUERY = """{
    "datasource": "wave_grid",
    "variables": ["hs", "tp"],
    "timefilter": {"times": [null, null], "resolution": "1D", "resample": "mean"}
}"""


def _literal_select_exprs(**values: object) -> list[str]:
    """Build select expressions that add catalog entry metadata as literal columns."""
    return named(
        {
            k: constant(v, "array<string>") if isinstance(v, list) else literal(v)
            for k, v in values.items()
        }
    )


def write_grid_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wave archive without explicit properties and return the inferred metadata and row count."""
    store = open_store(spark, data_dir)
    datasource_id = "regional_wave-hindcast"
    store.write_datasource(
        datasource_id, read_table(spark, data_dir, "wave_grid"), container=GRID
    )
    entry = store.get_datasource(datasource_id)
    metadata_exprs = _literal_select_exprs(
        datasource_id=entry.id,
        name=entry.name,
        **{f"{key}_column": entry.coordinates[key] for key in "txy"},
        variables=sorted(entry.variables),
        **entry.bounds._asdict(),
        tstart=entry.tstart,
        tend=entry.tend,
    )
    return store.load_datasource(datasource_id).selectExpr(
        *metadata_exprs, "count(1) AS n_rows"
    )


def write_table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings to a table datasource and read them back unchanged."""
    store = open_store(spark, data_dir)
    store.write_datasource(
        "station_readings", read_table(spark, data_dir, "observations"), overwrite=True
    )
    return store.load_datasource("station_readings")


def cluster_store_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings, cluster them into spatial blocks, and return each reading with its block number."""
    store = open_store(spark, data_dir)
    store.write_datasource(
        "placed_readings",
        read_table(spark, data_dir, "observations"),
        period="month",
        **READINGS_PROPERTIES,
    )
    store.cluster_by_place("placed_readings")
    clustered_df = store.stored("placed_readings").read_with_blocks()
    return clustered_df.select(
        "obs_id", "station_id", "time_utc", "longitude", "latitude", "hs", "block_no"
    )


def write_feature_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest features, quarantine the invalid ones, and return the valid ones with their bounds."""
    store = open_store(spark, data_dir)
    uploads.ingest_features(
        store,
        "marine_features",
        read_table(spark, data_dir, "features"),
        "geom",
        **FEATURE_SOURCE_PROPERTIES,
    )
    return store.load_datasource("marine_features").drop("geom")


def write_projected_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seabed raster in its native projected CRS and return its footprint corners in metres and degrees."""
    store = open_store(spark, data_dir)
    raster_df = read_table(spark, data_dir, "survey_raster")
    entry = store.write_datasource("seabed_survey", raster_df, container=GRID, crs=2193)
    coordinate_cols = entry.coordinates
    extent_aggs = {
        bound: f"{bound[1:]}({coordinate_cols[bound[0]]})" for bound in Box._fields
    }
    band_stats_df = grouped(
        store.load_datasource(entry.id),
        [coordinate_cols["b"]],
        extent_aggs | {"n_rows": "count(1)"},
    )
    total_aggs = {bound: f"{bound[1:]}({bound})" for bound in Box._fields} | {
        "n_bands": "int(count(1))",
        "n_rows": "sum(n_rows)",
    }
    # Footprint vertices are ordered counter-clockwise from the south-east corner.
    corner_cols = {
        "se": "xmax, ymin",
        "ne": "xmax, ymax",
        "nw": "xmin, ymax",
        "sw": "xmin, ymin",
    }
    stack_args = ", ".join(
        f"'{corner}', {xy_cols}, {literal(longitude)}, {literal(latitude)}"
        for (corner, xy_cols), (longitude, latitude) in zip(
            corner_cols.items(), entry.geom.positions
        )
    )
    return grouped(band_stats_df, [], total_aggs).selectExpr(
        f"stack(4, {stack_args}) AS (corner, easting, northing, longitude, latitude)",
        *_literal_select_exprs(crs=entry.attributes["crs"], tstart=entry.tstart),
        "n_bands",
        "n_rows",
    )


def ingest_csv_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded wind CSV files into one table with UTC timestamps, quarantining invalid rows."""
    store = open_store(spark, data_dir)
    files_df = read_table(spark, data_dir, "storage_objects")
    uploads.ingest_csv_series(
        store,
        "uploaded_winds",
        files_df.where("content_type = 'text/csv'"),
        ["u10", "v10"],
    )
    return store.load_datasource("uploaded_winds")


def append_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings in three batches by arrival time. The catalog entry keeps the first batch's time range."""
    store = open_store(spark, data_dir)
    readings_df = read_table(spark, data_dir, "observations")
    first_cutoff = "TIMESTAMP_NTZ '2024-02-27'"
    second_cutoff = "TIMESTAMP_NTZ '2024-03-02'"
    batch_filters = [
        f"received < {first_cutoff}",
        f"received >= {first_cutoff} AND received < {second_cutoff}",
        f"received >= {second_cutoff}",
    ]
    for batch_id, batch_filter in enumerate(batch_filters):
        entry = store.write_datasource(
            "readings",
            readings_df.where(batch_filter),
            append=batch_id > 0,
            batch=("intake", batch_id),
        )
    agg_exprs = {
        "n_rows": "count(1)",
        "first_time": "min(time_utc)",
        "last_time": "max(time_utc)",
    }
    station_stats_df = grouped(
        store.load_datasource("readings"), ["station_id"], agg_exprs
    )
    return station_stats_df.selectExpr(
        "*", *_literal_select_exprs(tstart=entry.tstart, tend=entry.tend)
    )


def append_table_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial readings, append an overlapping batch for stations whose times align, and return all rows."""
    store = open_store(spark, data_dir)
    readings_df = read_table(spark, data_dir, "observations")

    def get_latest_readings(condition: str, from_batch: bool) -> DataFrame:
        filtered_df = readings_df.where(f"time_utc IS NOT NULL AND {condition}").drop(
            "received"
        )
        return get_latest_records(
            filtered_df, ["station_id", "time_utc"], "obs_id"
        ).selectExpr("*", f"{from_batch} AS from_batch")

    store.write_datasource(
        "station_series",
        get_latest_readings("received < TIMESTAMP_NTZ '2024-02-23'", False),
        **READINGS_PROPERTIES,
    )
    store.append_series(
        "station_series",
        get_latest_readings("time_utc >= TIMESTAMP_NTZ '2024-02-18'", True),
        along="time_utc",
    )
    return store.load_datasource("station_series")


def refresh_derived_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily means from a partial wave archive, refresh them from the full archive, and return the result."""
    store = open_store(spark, data_dir)
    grid_df = read_table(spark, data_dir, "wave_grid")
    for run_no, snapshot_df in enumerate(
        [grid_df.where("time_utc <= TIMESTAMP_NTZ '2024-02-26 06:00:00'"), grid_df],
        start=1,
    ):
        store.attach(store.get_datasource("wave_grid"), snapshot_df)
        refresh_product(store, "wave_daily", DAILY_MEANS_QUERY, {"run_no": run_no})
    return store.load_datasource("wave_daily").select(
        *GRID_CELL_KEYS, "hs", "tp", "run_no"
    )


def overwrite_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a datasource with the latest forecast cycle, preserving properties that are not explicitly set."""
    store = open_store(spark, data_dir)
    archive_df = read_table(spark, data_dir, "wave_grid")
    store.write_datasource(
        "wave_latest",
        archive_df,
        container=GRID,
        name="Latest waves",
        tags=["wave", "operational"],
    )
    cycles_df = read_table(spark, data_dir, "forecast_grid")
    latest_cycle_df = cycles_df.where(
        f"issued = {literal(cycles_df.selectExpr('max(issued)').first()[0])}"
    ).distinct()
    store.write_datasource(
        "wave_latest", latest_cycle_df, overwrite=True, description="Newest cycle"
    )
    entry = store.get_datasource("wave_latest")
    step_stats_df = grouped(
        store.load_datasource(entry.id),
        ["time_utc"],
        {"n_cells": "count(1)", "hs_mean": "avg(hs)"},
    )
    metadata = {
        name: getattr(entry, name)
        for name in ("name", "description", "tags", "tstart", "tend")
    }
    return step_stats_df.selectExpr("*", *_literal_select_exprs(**metadata))


def write_cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each forecast cycle as a group in one datasource, overwrite the last group, and summarise all groups."""
    store = open_store(spark, data_dir)
    cycles_df = read_table(spark, data_dir, "forecast_grid")
    issued_axis = read_axes(cycles_df, ["issued"])["issued"]
    ranked_df = issued_axis.locate(cycles_df.distinct(), "issued", "_rank")
    groups_df = ranked_df.selectExpr(
        *cycles_df.columns, "format_string('cycle/%03d', _rank_index + 1) AS group_name"
    )
    store.write_datasource("forecast_cycles", groups_df, container=GRID, period="month")
    store.write_datasource(
        "forecast_cycles",
        groups_df.where(f"issued = {literal(issued_axis.ends[1])}"),
        overwrite=True,
    )
    agg_exprs = {"issued": "max(issued)", "n_cells": "count(1)", "hs_max": "max(hs)"}
    return grouped(
        store.load_datasource("forecast_cycles"), ["group_name", "time_utc"], agg_exprs
    )


def append_cycle_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run appending each forecast cycle and report what it would replace and add, or why it is rejected."""
    archive_df, cycles_df = (
        read_table(spark, data_dir, name) for name in ("wave_grid", "forecast_grid")
    )
    validated_cycles = validate_cycles(
        summarise_cycles(cycles_df, "time_utc", "issued", "step_no"),
        lambda *_: archive_df,
        "time_utc",
    )
    return build_verdict_report(validated_cycles).drop("reason", "digest")


def append_forecast_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive, append the valid forecast cycles, replacing overlapping time steps, and return the result."""
    store = open_store(spark, data_dir)
    store.write_datasource(
        "wave_archive", read_table(spark, data_dir, "wave_grid"), container=GRID
    )
    store.append_cycles(
        "wave_archive", read_table(spark, data_dir, "forecast_grid"), along="time_utc"
    )
    return store.load_datasource("wave_archive").select(
        *GRID_CELL_KEYS, "hs", "dp", "u10", "v10"
    )


def rolling_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to a rolling archive and retain the 14 days before and 7 days after a reference time."""
    store = open_store(spark, data_dir)
    store.write_datasource(
        "rolling_readings",
        read_table(spark, data_dir, "observations"),
        parchive="P14D",
        pforecast="P7D",
    )
    store.apply_retention("rolling_readings", now="2024-02-26 06:30")
    return store.load_datasource("rolling_readings").select(
        "obs_id", "station_id", "time_utc", "hs"
    )


def export_grid_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's wave height as dense 7 x 16 x 16 (time, latitude, longitude) chunks and read them back."""
    chunk_store = ChunkStore(spark, new_work_folder(spark, "chunks"))
    chunk_store.write(
        read_table(spark, data_dir, "wave_grid"), GRID_CELL_KEYS, "hs", (7, 16, 16)
    )
    return chunk_store.chunks()
