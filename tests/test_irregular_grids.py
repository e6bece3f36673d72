"""Tests for curvilinear grids, scattered station datasets, circular variables and periodic longitudes."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from swellframe import Datasource, Geometry
from swellframe.jobs.interpolation import stations_to_grid
from swellframe.jobs.tables import open_store
from swellframe.limits import SITES_PER_TILE
from swellframe.operators.curvilinear import Mesh, sample_mesh
from swellframe.operators.reproject import reproject, reproject_geometry
from swellframe.operators.triangulation import triangulate
from tests.brute_force import is_valid_position
from tests.plane_geometry import cross, delaunay_triangles, locate_in_mesh
from tests.support import NAN, assert_rows, make_df, hours, rows_of, read_table_rows

MESH_COORDINATES = {"i": "i", "j": "j", "x": "x", "y": "y"}


def points_geofilter(*positions: tuple[float, float], **settings: object) -> dict:
    return {
        "type": "feature",
        "geom": {"type": "MultiPoint", "coordinates": positions},
        **settings,
    }


def test_curvilinear_sampling_matches_newtons_method(spark, any_limits):
    rng = np.random.default_rng(1)
    i, j = np.mgrid[:7, :6]
    nodes = (3 + i + rng.uniform(-0.2, 0.2, i.shape)) * np.exp(-0.4j * j)
    values = rng.uniform(0, 9, i.shape)
    values[2, 3] = NAN
    cells = zip(
        *(column.ravel().tolist() for column in (i, j, nodes.real, nodes.imag, values))
    )
    grid_df = make_df(spark, cells, "i int, j int, x double, y double, v double")
    points = rng.uniform(-9, 9, (400, 2))
    expected = []
    for x, y in points.tolist():
        if weights := locate_in_mesh(nodes, complex(x, y))[2]:
            interpolated = float(
                sum(values[node] * weight for node, weight in weights.items())
            )
            expected.append((x, y, None if math.isnan(interpolated) else interpolated))
    points_df = make_df(spark, points.tolist() * 2, "a double, b double")
    assert_rows(
        sample_mesh(
            grid_df,
            Mesh(**MESH_COORDINATES, geographic=False),
            points_df,
            ("a", "b"),
            ["v"],
        ),
        expected,
    )


def test_raster_samples_match_in_geographic_and_projected_crs(spark, given_tables):
    store = open_store(spark, given_tables)
    rank_exprs = (
        f"dense_rank() OVER (ORDER BY {axis}) AS {name}"
        for axis, name in (("easting", "i"), ("northing", "j"))
    )
    reprojected_df = reproject(
        store.dataset("survey_raster").frame,
        "easting",
        "northing",
        2193,
        4326,
        ("x", "y"),
    )
    datasource = Datasource(
        "bent", container="grid", coordinates=MESH_COORDINATES | {"b": "band"}
    )
    store.attach(
        datasource,
        spark.createDataFrame(
            reprojected_df.selectExpr(
                *rank_exprs, "x", "y", "band", "decoded"
            ).toArrow()
        ),
    )
    rng = random.Random(2)
    projected_points = tuple(
        (rng.uniform(1.725e6, 1.795e6), rng.uniform(5.9e6, 5.955e6)) for _ in range(200)
    )
    geofilter = points_geofilter(
        *reproject_geometry(
            spark, Geometry("MultiPoint", (projected_points,)), 2193, 4326
        ).positions
    )
    curvilinear_rows, rectilinear_rows = (
        rows_of(
            store.query(datasource=name, geofilter=geofilter, crs=4326).select(
                "point_no", "band", "decoded"
            )
        )
        for name in ("bent", "survey_raster")
    )
    assert 200 < sum(row[2] is not None for row in rectilinear_rows) < 600
    assert_rows(curvilinear_rows, rectilinear_rows, tolerance=5e-3)


def test_queries_on_curvilinear_grid_across_antimeridian(spark, store):
    def make_cell(t, i, j):
        east = 178 + 2 * i + j / 2
        return (
            hours(t),
            i,
            j,
            east - 360 * (east > 180),
            j - i / 4,
            t + east + 10 * (j - i / 4),
        )

    cells = [make_cell(*coords) for coords in product([0, 6], range(3), range(3))]
    df = make_df(
        spark, cells, "t timestamp_ntz, i int, j int, x double, y double, v double"
    )
    store.attach(
        Datasource("bent", container="grid", coordinates=MESH_COORDINATES | {"t": "t"}),
        df,
    )
    trajectory = {"type": "trajectory", "times": [hours(3), hours(6), hours(0)]}
    result_df = store.query(
        datasource="bent",
        geofilter=points_geofilter((-179.5, 1), (178, 0), (0, 1)),
        timefilter=trajectory,
    )
    assert_rows(result_df.select("point_no", "v"), [(0, 193.5), (1, 184.0), (2, None)])
    nearest_df = store.query(
        datasource="bent",
        geofilter=points_geofilter((180.6, 0.7), interp="nearest"),
        aggregate={},
    )
    assert_rows(nearest_df, [(3 + 180.5 + 7.5,)])
    assert store.query(datasource="bent", aggregate={"temporal": False}).columns == [
        "t",
        "v_mean",
    ]


def test_delaunay_triangulation_is_independent_of_tile_size(spark):
    rng = random.Random(3)
    groups = {
        "crowded": {
            (rng.gauss(0, stddev), rng.gauss(1, stddev))
            for stddev in (0.1, 8)
            for _ in range(300)
        },
        "lattice": set(product(range(-9, 9), range(12))),
        "ring": {
            (x, y) for x, y in product(range(-25, 26), repeat=2) if x * x + y * y == 625
        },
        "line": {(n, 2 * n) for n in range(9)},
        "alone": {(1, 1)},
    }
    rows = [
        (name, float(x), float(y), 0.0)
        for name, sites in groups.items()
        for x, y in sites
    ]
    sites_df = make_df(spark, rows, "name string, _x double, _y double, _value double")
    results = []
    for limit in (40, SITES_PER_TILE.default):
        spark.conf.set(SITES_PER_TILE.setting, limit)
        results.append(
            sorted(
                rows_of(
                    triangulate(sites_df, ["name"]).drop(
                        "_value0", "_value1", "_value2"
                    )
                )
            )
        )
    spark.conf.unset(SITES_PER_TILE.setting)
    assert results[0] == results[1]

    actual = defaultdict(set)
    for name, *vertex_coords in results[0]:
        actual[name].add(
            frozenset(map(complex, vertex_coords[::2], vertex_coords[1::2]))
        )
    for name, sites in groups.items():
        points = np.array([complex(*site) for site in sites])
        valid_triangles = set(
            map(frozenset, points[delaunay_triangles(points)].tolist())
        )
        assert actual[name] <= valid_triangles
        assert len(actual[name]) == {"lattice": 2 * 17 * 11, "ring": 18}.get(
            name, len(valid_triangles)
        )


def test_stations_to_grid_interpolates_daily_means_over_delaunay_triangles(
    spark, data_dir
):
    stations = [
        row
        for row in read_table_rows(data_dir, "stations")
        if is_valid_position(row["longitude"], row["latitude"])
    ]
    positions = {
        row["station_id"]: complex(row["longitude"] % 360, row["latitude"])
        for row in stations
    }
    observations = sorted(
        read_table_rows(data_dir, "observations"), key=lambda row: row["obs_id"]
    )
    readings = defaultdict(lambda: defaultdict(list))
    for (station, time), value in {
        (row["station_id"], row["time_utc"]): row["hs"] for row in observations
    }.items():
        if (
            time
            and station in positions
            and value is not None
            and not math.isnan(value)
        ):
            readings[time.date()][positions[station]].append(value)

    cells = read_table_rows(data_dir, "wave_grid")
    actual = rows_of(stations_to_grid(spark, data_dir))
    days = {cell["time_utc"].date() for cell in cells}
    nodes = {(cell["latitude"], cell["longitude"]) for cell in cells}
    assert_rows(
        [row[:3] for row in actual], [(day, *node) for day in days for node in nodes]
    )
    for day in days:
        sites = np.array(list(readings[day]))
        means = np.array([np.mean(values) for values in readings[day].values()])
        triangles = delaunay_triangles(sites)
        for _, y, x, value in (row for row in actual if row[0] == day):
            vertices = sites[triangles] - complex(x, y)
            weights = cross(
                np.roll(vertices, -1, axis=1), np.roll(vertices, -2, axis=1)
            )
            valid_values = (
                (weights * means[triangles]).sum(axis=1) / weights.sum(axis=1)
            )[(weights >= 0).all(axis=1)]
            assert (
                abs(valid_values - value).min() < 1e-9
                if len(valid_values)
                else value is None
            )


def test_station_interpolation_reproduces_plane_despite_missing_values(spark, store):
    station_positions = [(-2.0, 0.0), (3.0, -1.0), (2.0, 4.0), (-1.0, 3.0), (0.5, 1.0)]
    rows = [
        (
            hours(t),
            f"s{n}",
            x,
            y,
            NAN if (n, t) == (4, 6) else t + 2 * x + y,
            1.0 if n < 2 else None,
        )
        for t in (0, 6)
        for n, (x, y) in enumerate(station_positions)
    ]
    df = make_df(
        spark,
        rows,
        "t timestamp_ntz, station string, x double, y double, v double, w double",
    )
    store.attach(
        Datasource(
            "gauges",
            container="grid",
            coordinates={"s": "station", **{k: k for k in "txy"}},
        ),
        df,
    )
    query_points = (359.5, 1), (0.5, -0.5), (9, 9)
    result_df = store.query(
        datasource="gauges", geofilter=points_geofilter(*query_points)
    ).select("point_no", "t", "v", "w")
    expected = [
        (n, hours(t), t + value if n < 2 else None, None)
        for t in (0, 6)
        for n, value in enumerate([0.0, 0.5, 0])
    ]
    assert_rows(result_df, expected)
    timefilter = {"times": [None, hours(0)]}
    nearest_df = store.query(
        datasource="gauges",
        geofilter=points_geofilter(*query_points, interp="nearest"),
        timefilter=timefilter,
    )
    assert_rows(nearest_df.select("point_no", "v"), [(0, 2.0), (1, 2.0), (2, 8.0)])


@pytest.fixture
def winds(spark, store):
    """Return a store with a global direction grid, attached with (``winds``) and without (``plain``) circular metadata."""
    initial_directions = {-180.0: 10.0, -90.0: 190.0, 0.0: 20.0, 90.0: 350.0}
    cells = [
        (hours(t), y, x, (direction - 5 * t) % 360)
        for t in (0, 4)
        for y in (0.0, 1.0)
        for x, direction in initial_directions.items()
    ]
    df = make_df(spark, cells, "t timestamp_ntz, y double, x double, d double")
    circular_schema = {
        "coords": {"x": {"attrs": {"modulo": 360}}},
        "data_vars": {"d": {"attrs": {"standard_name": "wind_from_direction"}}},
    }
    for name, schema in (("winds", circular_schema), ("plain", {})):
        store.attach(
            Datasource(
                name,
                container="grid",
                coordinates={key: key for key in "tyx"},
                schema=schema,
            ),
            df,
        )
    return store


def test_directions_and_longitudes_wrap_only_when_declared_circular(winds, any_limits):
    settings = {
        "geofilter": points_geofilter((135, 0.5), (225, 0), (45, 1)),
        "timefilter": {"times": [None, hours(0)]},
    }
    results = {
        name: winds.query(datasource=name, **settings).select("point_no", "d")
        for name in ("winds", "plain")
    }
    assert_rows(results["winds"], [(0, 0.0), (1, None), (2, 5.0)])
    assert_rows(results["plain"], [(0, None), (1, 100.0), (2, 185.0)])


@pytest.mark.parametrize(
    "settings",
    [
        {"timefilter": {"type": "series", "times": [hours(2)]}},
        {"timefilter": {"times": [None, None], "resolution": "1D", "resample": "mean"}},
        {"aggregate": {"spatial": False}},
    ],
)
def test_circular_mean_of_350_and_10_degrees_is_zero(winds, settings):
    result_df = winds.query(
        datasource="winds", geofilter={"geom": [180, 0, 180, 0]}, **settings
    )
    assert [row[-1] for row in rows_of(result_df)] == [0.0]
