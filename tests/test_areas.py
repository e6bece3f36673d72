"""Tests for area-weighted aggregation over polygons and regridding onto another grid."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from swellframe import Datasource, Geometry
from swellframe.errors import QueryError
from swellframe.jobs.geometry import grid_to_polygons, warp_raster
from swellframe.plans.areas import means_over_polygons, warp
from tests import brute_force
from tests.plane_geometry import (
    LONGITUDE_SHIFTS,
    clipped,
    intersection_area,
    signed_area,
    trapezoids,
)
from tests.support import assert_rows, make_df, hours, rows_of, read_table_rows

CORNERS = (-1 - 1j, 1 - 1j, 1 + 1j, -1 + 1j)


def rectangle(x: float, y: float, width: float, height: float) -> list[complex]:
    return [
        complex(x + corner.real * width / 2, y + corner.imag * height / 2)
        for corner in CORNERS
    ]


def get_grid_step(rows: list[dict], axis: str) -> float:
    return float(min(np.diff(sorted({row[axis] for row in rows})), default=0))


def expected_polygon_series(data_dir: str) -> list[tuple]:
    cells = read_table_rows(data_dir, "wave_grid")
    steps = [get_grid_step(cells, axis) for axis in ("longitude", "latitude")]
    series_by_cell = defaultdict(dict)
    for cell in cells:
        if cell["hs"] is not None and not math.isnan(cell["hs"]):
            series_by_cell[cell["longitude"], cell["latitude"]][cell["time_utc"]] = (
                cell["hs"]
            )
    times = {cell["time_utc"] for cell in cells}
    expected = []
    for row in read_table_rows(data_dir, "features"):
        geom_type, rings = brute_force.read_geometry(row["geom"]) or (None, None)
        if geom_type != "Polygon":
            continue
        shape, bounds = trapezoids(rings), Geometry("Polygon", rings).bounds.widened(
            *steps
        )
        weights = [
            (series, intersection_area(shape, [rectangle(x + shift, y, *steps)]))
            for ((x, y), series), shift in product(
                series_by_cell.items(), LONGITUDE_SHIFTS
            )
            if bounds.xmin <= x + shift <= bounds.xmax
            and bounds.ymin <= y <= bounds.ymax
        ]
        for time in times:
            area = math.fsum(weight for series, weight in weights if time in series)
            mean = (
                sum(
                    series[time] * weight
                    for series, weight in weights
                    if time in series
                )
                / area
                if area > 1e-9
                else None
            )
            polygon_area = math.fsum(map(signed_area, shape))
            expected.append(
                (
                    row["feature_id"],
                    time,
                    row["layer"],
                    row["props"],
                    polygon_area,
                    area,
                    mean,
                )
            )
    return expected


def test_polygon_means_weight_cells_by_overlap_area(spark, data_dir):
    assert_rows(grid_to_polygons(spark, data_dir), expected_polygon_series(data_dir))


def test_polygon_means_match_reference_with_paged_axes(
    spark, awkward_tables, tiny_limits
):
    assert_rows(
        grid_to_polygons(spark, awkward_tables), expected_polygon_series(awkward_tables)
    )


def test_warped_raster_matches_clipped_footprints(spark, given_tables):
    pixels = read_table_rows(given_tables, "survey_raster")
    steps = [get_grid_step(pixels, axis) for axis in ("easting", "northing")]
    totals = defaultdict(lambda: np.zeros(2))

    @cache
    def to_target_grid(corner: complex) -> complex:
        estimate = complex(173, -37)
        for _ in range(7):
            residual = corner - complex(
                *brute_force.to_new_zealand_metres(estimate.real, estimate.imag)
            )
            estimate += complex(residual.real / 89_000, residual.imag / 111_000)
        return estimate * 128

    @cache
    def compute_weights(easting: float, northing: float) -> dict:
        footprint = [
            to_target_grid(corner) for corner in rectangle(easting, northing, *steps)
        ]
        spans = (
            range(math.floor(min(coords)), math.ceil(max(coords)))
            for coords in (np.real(footprint), np.imag(footprint))
        )
        cell_centres = [(column + 0.5, row + 0.5) for column, row in product(*spans)]
        return {
            (y / 128, x / 128): signed_area(clipped(footprint, rectangle(x, y, 1, 1)))
            for x, y in cell_centres
        }

    for pixel in pixels:
        if pixel["packed"] not in (None, -32768):
            for cell, weight in compute_weights(
                pixel["easting"], pixel["northing"]
            ).items():
                totals[pixel["band"], *cell] += weight, weight * (
                    pixel["packed"] * 0.01 + 100
                )
    expected = [
        (*key, float(area), float(total / area))
        for key, (area, total) in totals.items()
        if area > 0.01
    ]
    assert_rows(
        warp_raster(spark, given_tables).where("coverage > 0.01"),
        expected,
        tolerance=1e-5,
    )


@pytest.fixture
def globe(spark, store):
    """Store with a global grid of 10 by 5 degree cells at two timestamps; one column straddles longitude 0."""
    coords = product([0, 6], range(-60, 61, 5), range(0, 360, 10))
    cells = [
        (hours(t), float(y), float(x), float(t + y + x), (350.0, 10.0)[x // 10 % 2])
        for t, y, x in coords
    ]
    schema = {"data_vars": {"heading": {"attrs": {"modulo": 360}}}}
    datasource = Datasource(
        "globe",
        container="grid",
        coordinates={key: key for key in "tyx"},
        schema=schema,
    )
    store.attach(
        datasource,
        make_df(
            spark,
            cells,
            "t timestamp_ntz, y double, x double, v double, heading double",
        ),
    )
    return store


@pytest.mark.parametrize("resolution", [3.5, 25])
def test_warp_leaves_no_gaps_and_conserves_total_across_longitude_wrap(
    globe, resolution
):
    grid = globe.dataset("globe")
    cells = np.array(
        rows_of(warp(grid, 4326, resolution).frame.select("x", "y", "v", "v_weight"))
    )
    x, y, value, coverage = cells.T
    assert (value * coverage).sum() * resolution**2 == pytest.approx(
        grid.frame.groupBy().sum("v").first()[0] * 50
    )
    assert len(cells) == 2 * math.ceil(360 / resolution) * 2 * math.ceil(
        62.5 / resolution
    )
    assert coverage[
        (x + resolution / 2 <= 360) & (abs(y) + resolution / 2 <= 62.5)
    ] == pytest.approx(1)


@pytest.mark.parametrize("crs", [3857, "+proj=aea +lat_1=20 +lat_2=50"])
def test_warp_does_not_stretch_pixels_across_projection_boundary(globe, crs):
    warped_df = warp(globe.dataset("globe"), crs, 1e6).frame
    assert warped_df.groupBy().max("v_weight").first()[0] == pytest.approx(1)


def test_area_query_warps_bbox_and_averages_polygon(globe):
    base_query = {"datasource": "globe", "timefilter": {"times": [hours(6), None]}}
    warped_df = globe.query(
        base_query,
        geofilter={"geom": [20, 0, 40, 10], "interp": "area", "resolution": 10},
    )
    assert_rows(
        warped_df.select("x", "y", "v", "heading"),
        [(25.0, 5.0, 36.0, 0.0), (35.0, 5.0, 46.0, 0.0)],
    )

    feature = {
        "type": "Feature",
        "properties": {"n": 1},
        "geometry": Geometry.of_box((-7, 1, -3, 2)).__geo_interface__,
    }
    means_df = globe.query(base_query, geofilter={"geom": feature, "interp": "area"})
    assert_rows(means_df.drop("geom"), [('{"n": 1}', 4.0, hours(6), 181.0, 0.0)])
    with pytest.raises(QueryError, match="resolution above 0"):
        globe.query(base_query, geofilter={"geom": [20, 0, 40, 10], "interp": "area"})


def test_multipolygon_weights_sum_to_its_area(spark, globe):
    star = [
        [
            40 + (9 + 20 * (n % 2)) * math.cos(n / 8),
            (9 + 20 * (n % 2)) * math.sin(n / 8),
        ]
        for n in range(50)
    ]
    parts = [
        [[*star, star[0]], [[38, -2], [42, 1], [39, 3], [38, -2]]],
        [[[-3, 0], [-3, 1e-3], [-2, 0], [-3, 0]]],
    ]
    rows = [(json.dumps({"type": "MultiPolygon", "coordinates": parts}),)]
    globe.attach(
        Datasource("parts", container="features", coordinates={"g": "g"}),
        make_df(spark, rows, "g string"),
    )
    area = sum(signed_area(corners) for rings in parts for corners in trapezoids(rings))
    means_df = means_over_polygons(globe.dataset("globe"), globe.dataset("parts")).frame
    assert_rows(means_df.select("polygon_area", "v_weight"), [(area, area)] * 2)
