"""Jobs that aggregate or downsample in time and space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.times import period_start
from swellframe.jobs.tables import open_store, read_table
from swellframe.model.times import Frequency
from swellframe.operators import series
from swellframe.operators.aggregate import compute_percentiles
from swellframe.operators.downsample import coarsen, thin_points

_ALL_OPERATIONS = ["mean", "min", "max", "std", "sum"]


def grid_stats_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max, standard deviation and sum of wave height per grid point over the whole archive."""
    temporal_agg = {"operations": _ALL_OPERATIONS, "spatial": False}
    return open_store(spark, data_dir).query(
        datasource="wave_grid", variables=["hs"], aggregate=temporal_agg
    )


def grid_stats_over_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave height and peak period statistics over the whole grid for each time step."""
    spatial_agg = {"operations": ["mean", "min", "max", "std"], "temporal": False}
    return open_store(spark, data_dir).query(
        datasource="wave_grid", variables=["hs", "tp"], aggregate=spatial_agg
    )


def depth_stats_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and salinity statistics per ensemble member and depth, over all locations and times."""
    return open_store(spark, data_dir).query(
        datasource="depth_grid", aggregate={"operations": ["mean", "std", "sum"]}
    )


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave height statistics per station from 12 February to 3 March 2024."""
    return open_store(spark, data_dir).query(
        datasource="observations",
        variables=["hs"],
        timefilter={"times": ["2024-02-12", "2024-03-03"]},
        aggregate={"operations": _ALL_OPERATIONS, "spatial": False},
    )


def wave_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of wave height per station using a mergeable sketch."""
    return compute_percentiles(
        read_table(spark, data_dir, "observations"), ["station_id"], "hs", [50, 90, 99]
    )


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's wave height and wind to six-hour means."""
    time_filter = {"times": [None, None], "resolution": "6h", "resample": "mean"}
    resampled_df = open_store(spark, data_dir).query(
        datasource="observations", timefilter=time_filter
    )
    return resampled_df.withColumnRenamed("time_utc", "bucket_start")


def resample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's wave height to six-hour intervals by nearest reading, keeping the source timestamp."""
    return _resample_wave_heights(spark, data_dir, "nearest").withColumnRenamed(
        "hs_time", "source_time"
    )


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's wave height to six-hour intervals by linear interpolation."""
    return _resample_wave_heights(spark, data_dir, "linear")


def _resample_wave_heights(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    observations_df = read_table(spark, data_dir, "observations")
    latest_df = series.current_readings(
        observations_df, ["station_id"], "time_utc", ["hs"], revision="obs_id"
    )
    resampled_df = series.resample_at_ticks(
        latest_df, ["station_id"], "time_utc", ["hs"], "6h", method
    )
    return resampled_df.withColumnRenamed("time_utc", "tick")


def resample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the wave archive to calendar week and month means in a single scan. Weeks start on Monday."""

    def period_start_expr(time_col: str) -> str:
        week_start, month_start = (
            period_start(time_col, Frequency.parse(frequency))
            for frequency in ("W", "MS")
        )
        return f"IF(resolution = 'week', {week_start}, {month_start})"

    grid_df = read_table(spark, data_dir, "wave_grid").selectExpr(
        "*", "stack(2, 'week', 'month') AS resolution"
    )
    means_df = series.resample_by_mean(
        grid_df,
        ["resolution", "latitude", "longitude"],
        "time_utc",
        ["hs"],
        period_start_expr,
    )
    return means_df.selectExpr(
        "resolution", "time_utc AS period_start", "latitude", "longitude", "hs"
    )


def thin_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading with the lowest ``obs_id`` in each quarter-degree cell, along with the cell's row count."""
    columns = ["obs_id", "time_utc", "longitude", "latitude", "hs"]
    thinned_df = thin_points(
        read_table(spark, data_dir, "observations").select(*columns),
        "longitude",
        "latitude",
        0.25,
        "obs_id",
    )
    return thinned_df.selectExpr(
        "int(cell_x) AS cell_x", "int(cell_y) AS cell_y", "n_rows", *columns
    )


def coarsen_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the wave archive to 2.5-degree resolution using block means."""
    coarsened_df = coarsen(
        read_table(spark, data_dir, "wave_grid"),
        ["latitude", "longitude"],
        ["time_utc"],
        ["hs"],
        2.5,
    )
    return coarsened_df.withColumnsRenamed(
        {"latitude": "block_latitude", "longitude": "block_longitude"}
    )
