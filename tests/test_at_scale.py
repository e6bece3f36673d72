"""Tests for physical plans and for the code paths that handle large or skewed inputs, forced on small data."""

from __future__ import annotations

import bisect
import math
import random

import pytest

from swellframe import limits
from swellframe.errors import SwellframeError
from swellframe.jobs import (
    analysis,
    analysis_sql,
    geometry,
    interpolation,
    queries,
    selections,
    statistics,
)
from swellframe.jobs.tables import GRID_CELL_KEYS, read_table
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import PagedAxis, read_axes
from swellframe.operators.gaps import fill_gaps
from swellframe.operators.interpolate import SampleCoordinate, sample_grid
from swellframe.operators.joins import join_summary
from swellframe.operators.nearest import join_nearest_point
from swellframe.operators.regions import connected_components, find_regions_above
from swellframe.operators.series_log import get_final_readings, replay_log
from swellframe.session import CHECKPOINT_SETTING, get_shared_folder, new_work_folder
from tests import brute_force
from tests.odd_tables import write_log, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    get_physical_plan,
    rows_of,
)


@pytest.mark.parametrize(
    "values", [[5.0], [0.1 * n for n in range(40)], [-1e9, 0.0, 1e-9, 1.0, 7.0]]
)
def test_axis_locate_matches_bisect(spark, any_limits, values):
    axis = read_axes(
        make_df(spark, [(value,) for value in values * 2], "a double"), ["a"]
    )["a"]
    probes = [
        value + offset for value in values for offset in (0, -1e-12, 1e-12, 0.05)
    ] + [-1e300, 1e300]
    padded = [None, *values, None]
    indices = [bisect.bisect_right(values, probe) for probe in probes]
    expected = [
        (probe, n - 1, padded[n], padded[n + 1]) for probe, n in zip(probes, indices)
    ]
    located_df = axis.locate(
        make_df(spark, [(probe,) for probe in [*probes, None]], "p double"), "p", "p"
    )
    assert_rows(located_df, [*expected, (None,) * 4], tolerance=0)
    assert axis.ends == (values[0], values[-1])


def test_long_axis_stays_distributed(spark, tiny_limits):
    assert isinstance(read_axes(spark.range(4), ["id"])["id"], PagedAxis)


def test_fill_gaps_matches_sql_with_small_tiles(spark, awkward_tables):
    grid_df = read_table(spark, awkward_tables, "wave_grid")
    filled_df = fill_gaps(
        grid_df, "longitude", "latitude", ["time_utc"], "hs", passes=5, tile_side=3
    )
    assert_matches_sql(filled_df, analysis_sql.FILL_COASTAL_GAPS, awkward_tables)


def test_regions_are_merged_across_tile_boundaries(spark, awkward_tables):
    grid_df = read_table(spark, awkward_tables, "wave_grid")
    assert_rows(
        find_regions_above(grid_df, GRID_CELL_KEYS, "hs", 4, tile_side=4),
        rows_of(find_regions_above(grid_df, GRID_CELL_KEYS, "hs", 4)),
    )


def test_connected_components_contracts_large_graph(spark, tiny_limits):
    edges = (
        [(-n, -n - 1) for n in range(600)]
        + [(100, n) for n in range(101, 130)]
        + [(200, 201), (201, 200)]
    )
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert_rows(
        components_df.groupBy("component").count().select("count"),
        [(601,), (30,), (2,)],
    )


@pytest.mark.parametrize("with_restarts", [True, False])
def test_block_replay_of_skewed_log_matches_reference(spark, tmp_path, with_restarts):
    log = write_log(random.Random(3), 300)
    if not with_restarts:
        log = [request for request in log if request["verb"] == "append"]
        log.append(
            log[0] | {"request_id": -1, "datasource_id": "series-0", "verb": "write"}
        )
    requests_df = read_table(
        spark, write_tables(tmp_path, {"write_requests": log}), "write_requests"
    )
    spark.conf.set(limits.CALLS_PER_BLOCK.setting, "30")
    try:
        outcomes_df = replay_log(requests_df)
    finally:
        spark.conf.unset(limits.CALLS_PER_BLOCK.setting)
    expected_outcomes, expected_readings = brute_force.replay(log)
    assert len({verdict for _, _, verdict, *_ in expected_outcomes}) == 8
    appends_df = outcomes_df.where("verb = 'append'")
    assert_rows(
        appends_df.select(
            "request_id", "datasource_id", "verdict", "n_replaced", "n_appended"
        ),
        expected_outcomes,
    )
    assert_rows(
        get_final_readings(requests_df, outcomes_df).drop("x", "y"), expected_readings
    )


def test_nearest_point_join_matches_brute_force_on_dense_points(spark, tiny_limits):
    rng = random.Random(5)

    def sample_near_meridian(extent: int) -> tuple[float, float]:
        return (
            rng.randrange(-extent, extent) / 1024 % 360,
            rng.randrange(-extent, extent) / 1024,
        )

    targets = [(n, *sample_near_meridian(rng.choice([12, 200]))) for n in range(400)]
    positions = [sample_near_meridian(rng.choice([20, 400])) for _ in range(300)]
    expected = []
    for x, y in positions:
        distance, key = min(
            (math.sqrt(((x - tx + 180) % 360 - 180) ** 2 + (y - ty) ** 2), n)
            for n, tx, ty in targets
        )
        expected += [(x, y, key, distance)] * (distance <= 0.125)
    features_df = make_df(spark, targets, "key int, x double, y double").selectExpr(
        "key", "'Point' AS geom_type", "array(array(struct(x, y))) AS rings"
    )
    assert_rows(
        join_nearest_point(
            make_df(spark, positions, "x double, y double"),
            "x",
            "y",
            features_df,
            "key",
            0.125,
        ),
        expected,
    )


def test_block_total_estimates_match_direct_estimates(spark, awkward_tables, request):
    expected = rows_of(queries.estimate_result_sizes(spark, awkward_tables))
    request.getfixturevalue("tiny_limits")
    assert_rows(queries.estimate_result_sizes(spark, awkward_tables), expected)


def test_selections_push_down_filters_and_prune_columns_without_shuffle(
    spark, given_tables
):
    for job, pushed in (
        (selections.observations_in_polygon, "GreaterThanOrEqual(latitude,-46.0)"),
        (
            selections.relative_time_range,
            "GreaterThanOrEqual(time_utc,2024-02-28T12:00)",
        ),
        (selections.select_by_coordinates, "In(ensemble, [0,2,7])"),
    ):
        plan = get_physical_plan(job(spark, given_tables))
        assert (
            pushed in plan
            and "Exchange" not in plan
            and "received" not in plan
            and "salinity" not in plan
        )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (interpolation.grid_at_times, "In(time_utc"),
        (interpolation.levels_linear, "In(depth_m"),
        (interpolation.levels_nearest, "In(depth_m"),
    ],
)
def test_field_interpolation_pushes_down_filter_on_required_steps(
    spark, given_tables, job, pushed
):
    assert f"PushedFilters: [{pushed}" in get_physical_plan(job(spark, given_tables))


def test_sampling_strategies_agree_on_duplicate_points_and_infinite_values(
    spark, any_limits
):
    grid_df = make_df(
        spark, [(0.0, 1.0), (1.0, 3.0), (2.0, math.inf)], "x double, hs double"
    )
    sampled_df = sample_grid(
        grid_df,
        make_df(spark, [(0.5,), (0.5,), (2.0,)], "at double"),
        [SampleCoordinate("x", "at")],
        ["hs"],
    )
    assert_rows(sampled_df, [(0.5, 2.0), (0.5, 2.0), (2.0, math.inf)])


def test_small_block_totals_table_is_broadcast(spark, awkward_tables, tiny_limits):
    spark.conf.unset(limits.BROADCAST_BYTES.setting)
    assert "BroadcastHashJoin [_i0" in get_physical_plan(
        queries.estimate_result_sizes(spark, awkward_tables)
    )


def test_sampling_few_points_avoids_grid_shuffle(spark, given_tables):
    plan = get_physical_plan(interpolation.grid_to_stations_linear(spark, given_tables))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "job",
    [
        geometry.features_intersecting,
        interpolation.station_profiles,
        analysis.model_versus_observations,
        statistics.resample_linear,
    ],
)
def test_large_input_plans_avoid_unscalable_operators(
    spark, awkward_tables, tiny_limits, job
):
    plan = get_physical_plan(job(spark, awkward_tables))
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python")
        if operator in plan
    ]


@pytest.fixture
def eager_skew_splitting(spark, tiny_limits):
    """Lower the AQE size thresholds so that skewed partitions of a few kilobytes are split."""
    settings = ["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]
    settings += ["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    for setting in settings:
        spark.conf.set(setting, "8k")
    yield
    for setting in settings:
        spark.conf.unset(setting)


def test_aqe_splits_skewed_joins_on_hot_station_key(spark, eager_skew_splitting):
    readings_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1999) AS station", "rand(1) AS v"
    )
    grid_df = spark.range(10_000).selectExpr("double(id) AS x", "double(id) AS hs")
    means_df = grouped(readings_df, ["station"], {"mean": "avg(v)"})
    sampled_df = sample_grid(
        grid_df,
        readings_df,
        [SampleCoordinate("x", "station * 5 + v")],
        ["hs"],
        many_points=True,
    )
    for joined_df in (join_summary(readings_df, means_df, ["station"]), sampled_df):
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_work_folder_uses_shared_folder_and_cluster_requires_checkpoint_dir(
    spark, monkeypatch
):
    assert new_work_folder(spark, "anything").startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or get_shared_folder(spark)
    )
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SwellframeError, match=CHECKPOINT_SETTING):
        get_shared_folder(spark)
