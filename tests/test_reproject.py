"""Tests for reprojection using published reference values and round trips."""

from __future__ import annotations

import json

import numpy as np
import pytest

from swellframe import Crs, Geometry
from swellframe.errors import CrsError
from swellframe.jobs.geometry import (
    DELIVERY_CRS,
    LOCAL_GRIDS,
    reproject_any_crs,
    reproject_to_local_grids,
)
from swellframe.jobs.tables import read_table
from swellframe.operators.reproject import (
    reproject,
    reproject_geometries,
    reproject_geometry,
)
from swellframe.session import checkpoint_frame
from tests.support import NAN, assert_rows, make_df, rows_of

TEXAS_IN_FEET = """PROJCRS["Texas South Central", BASEGEOGCRS["NAD27", DATUM["NAD27",
    ELLIPSOID["Clarke 1866", 6378206.4, 294.978698213898, LENGTHUNIT["metre", 1]]]],
    CONVERSION["zone", METHOD["Lambert Conic Conformal (2SP)"], PARAMETER["Latitude of false origin", 27.8333333333333],
    PARAMETER["Longitude of false origin", -99], PARAMETER["Latitude of 1st standard parallel", 28.3833333333333],
    PARAMETER["Latitude of 2nd standard parallel", 30.2833333333333], PARAMETER["Easting at false origin", 2000000]],
    CS[Cartesian, 2], LENGTHUNIT["US foot", 0.304800609601219]]"""

BORNEO = "+proj=omerc +lat_0=4 +lonc=115 +alpha=53.3158204722 +gamma=53.1301023611 +k=0.99984 +a=6377298.556 +rf=300.8017"

# Maps each projected CRS to the geographic CRS with the same datum.
BASE_GEOGRAPHIC_CRS = {
    TEXAS_IN_FEET: 4267,
    28992: 4289,
    2056: 4150,
    27200: 4272,
    31467: 4314,
}

# From IOGP Guidance Note 7-2, Snyder's manual and national survey offices: (CRS, longitude, latitude, x, y).
WORKED_EXAMPLES = [
    (
        "+proj=tmerc +lat_0=49 +lon_0=-2 +k=0.9996012717 +x_0=4e5 +y_0=-1e5 +ellps=airy",
        0.5,
        50.5,
        577274.99,
        69740.50,
    ),
    (TEXAS_IN_FEET, -96, 28.5, 2963503.91, 254759.80),
    (
        "+proj=stere +lat_0=-90 +lat_ts=-71 +lon_0=70 +x_0=6e6 +y_0=6e6",
        120,
        -75,
        7255380.79,
        7053389.56,
    ),
    (32661, 44, 73, 3320416.75, 632668.43),
    (3035, 5, 50, 3962799.45, 2999718.85),
    (3857, -100 - 1 / 3, 24 + 22 / 60 + 54.433 / 3600, -11169055.58, 2800000.00),
    ("+proj=merc +lat_ts=42 +lon_0=51 +ellps=krass", 53, 53, 165704.29, 5171848.07),
    (
        "+proj=aea +lat_1=29.5 +lat_2=45.5 +lat_0=23 +lon_0=-96 +ellps=clrk66",
        -75,
        35,
        1885472.7,
        1535925.0,
    ),
    (28992, 6, 53, 196105.283, 557057.739),
    (
        2056,
        8 + 29 / 60 + 11.11127154 / 3600,
        47 + 3 / 60 + 28.95659233 / 3600,
        2679520.05,
        1212273.44,
    ),
    (
        f"{BORNEO} +x_0=590476.87 +y_0=442857.65",
        115.8055054444,
        5.3872535833,
        679245.73,
        596562.78,
    ),
    (f"{BORNEO} +no_uoff", 115.8055054444, 5.3872535833, 679245.73, 596562.78),
    (27200, 172.739194, -34.444066, 2487100.638, 6751049.719),
    (27200, 169.172062, -46.651295, 2216746.425, 5388508.765),
]


@pytest.mark.parametrize(
    ("crs", "longitude", "latitude", "x", "y"),
    WORKED_EXAMPLES,
    ids=range(len(WORKED_EXAMPLES)),
)
def test_forward_and_inverse_projections_match_worked_examples(
    spark, crs, longitude, latitude, x, y
):
    base_crs = BASE_GEOGRAPHIC_CRS.get(crs, 4326)
    projected = reproject_geometry(
        spark, Geometry("Point", (((longitude, latitude),),)), base_crs, crs
    )
    assert projected.positions[0] == pytest.approx((x, y), abs=0.06)
    assert reproject_geometry(spark, projected, crs, base_crs).positions[
        0
    ] == pytest.approx((longitude, latitude), abs=1e-9)


def test_datum_is_resolved_by_name_or_rejected_if_unknown():
    wkt = 'GEOGCS["old", DATUM["{}", SPHEROID["Airy 1830", 6377563.396, 299.3249646]], PRIMEM["Greenwich", 0]]'
    assert (
        Crs.parse(wkt.format("OSGB_1936"))
        == Crs.parse(wkt.format("D_OSGB_1936"))
        == Crs.parse(4277)
    )
    with pytest.raises(CrsError, match="datum 'Atlantis' is not known"):
        Crs.parse(wkt.format("Atlantis"))


def test_osgb36_prime_meridian_is_west_of_wgs84_meridian(spark):
    (position,) = reproject_geometry(
        spark, Geometry("Point", (((0.0, 51.4773),),)), 4277, 4326
    ).positions
    assert position == pytest.approx((-0.0016, 51.4778), abs=5e-5)


@pytest.mark.parametrize(
    ("crs", "longitude", "latitude"),
    [
        (2193, 179, -41),
        (3851, 179, -41),
        (3031, 0, -87),
        (6931, 100, 80),
        (6933, 179, 0),
        (4087, 0, 0),
        (27700, -2, 54),
        (28992, 5, 52),
        (2056, 8, 47),
        (27200, 179, -42),
    ],
)
def test_reprojection_round_trip_preserves_positions(spark, crs, longitude, latitude):
    grid_df = spark.range(49).selectExpr(
        f"{longitude - 3}D + id % 7 AS x0", f"{latitude - 3}D + id DIV 7 + 0.01 AS y0"
    )
    round_trip_df = reproject(
        reproject(grid_df, "x0", "y0", 4326, crs, ("x", "y")), "x", "y", crs, 4326
    )
    assert (
        round_trip_df.where(
            "abs(pmod(x - x0 + 180, 360) - 180) < 1e-6 AND abs(y - y0) < 1e-6 AND abs(x) <= 180"
        ).count()
        == 49
    )


@pytest.mark.parametrize(
    ("code", "scale"),
    [
        (28992, 0.9999079),
        (2056, 1),
        (27200, 0.999975),
        (26931, 0.9999),
        (31467, 1),
        (3006, 0.9996),
    ],
)
def test_conformal_projection_scale_is_isotropic_and_matches_at_origin(
    spark, code, scale
):
    crs, step = Crs.parse(code), 1e-4
    centers = complex(crs.lon_0, crs.lat_0) + np.array([0, 3 + 2j, -4 + 5j, -2 - 5j])
    points = (centers[:, None] + step * np.array([1, -1, 1j, -1j])).ravel()
    df = make_df(
        spark,
        [(n, point.real, point.imag) for n, point in enumerate(points)],
        "n int, x double, y double",
    )
    projected = sorted(
        rows_of(reproject(df, "x", "y", BASE_GEOGRAPHIC_CRS.get(code, 4326), code))
    )
    east, west, north, south = (
        np.array([complex(x, y) for _, x, y in projected]).reshape(-1, 4).T
    )

    e2 = crs.flattening * (2 - crs.flattening)
    latitude = np.radians(centers.imag)
    curvature_term = 1 - e2 * np.sin(latitude) ** 2
    arc = crs.a * np.radians(2 * step)
    parallel_scale = (east - west) / (arc * np.cos(latitude) / np.sqrt(curvature_term))
    assert (north - south) / (arc * (1 - e2) / curvature_term**1.5) == pytest.approx(
        1j * parallel_scale, abs=1e-8
    )
    assert abs(parallel_scale[0]) == pytest.approx(scale, abs=2e-6)


def test_parses_oblique_mercator_from_wkt():
    wkt = """PROJCS["LV95", GEOGCS["CH1903+", DATUM["CH1903+", SPHEROID["Bessel 1841", 6377397.155, 299.1528128]]],
        PROJECTION["Hotine_Oblique_Mercator_Azimuth_Center"], PARAMETER["latitude_of_center", 46.9524055556],
        PARAMETER["longitude_of_center", 7.4395833333], PARAMETER["azimuth", 90], PARAMETER["rectified_grid_angle", 90],
        PARAMETER["false_easting", 2600000], PARAMETER["false_northing", 1200000], UNIT["metre", 1]]"""
    assert Crs.parse(wkt).epsg == 2056


@pytest.mark.parametrize(
    "terms",
    [
        "lcc +lat_1=0 +lat_2=0",
        "aea +lat_1=30 +lat_2=-30",
        "lcc +lat_1=90",
        "merc +a=0 +b=0",
        "merc +to_meter=0",
        "tmerc +k=0",
        "merc +a=1 +b=2",
        "merc +x_0=nan",
        "laea +lat_0=91",
        "sterea +lat_0=90",
        "omerc +lat_0=4",
    ],
)
def test_parse_rejects_invalid_proj_parameters(terms):
    with pytest.raises(CrsError):
        Crs.parse(f"+proj={terms}")


def test_readings_round_trip_through_local_grids(spark, data_dir):
    projected_df = checkpoint_frame(reproject_to_local_grids(spark, data_dir))
    for name, crs in LOCAL_GRIDS.items():
        wgs84_df = reproject(
            projected_df.dropna(subset=f"{name}_x"),
            f"{name}_x",
            f"{name}_y",
            crs,
            4326,
            ("x", "y"),
        )
        error = "coalesce(abs(sin(radians(x - longitude) / 2)) + abs(y - latitude), 1)"
        hemisphere_df = wgs84_df.where(
            "cos(radians(longitude)) < 0 AND abs(latitude) < 80"
        )
        assert hemisphere_df.selectExpr(f"max({error})").first()[0] < 1e-6
    assert projected_df.where(
        "national_x IS NULL AND longitude BETWEEN 165 AND 185 AND abs(latitude + 41) < 8"
    ).isEmpty()


def test_unprojectable_positions_become_null(spark):
    edge_cases_df = spark.createDataFrame(
        [(NAN, 0.0), (None, 0.0), (400.0, 0.0), (0.0, 90.0), (360.0, 0.0)],
        "x double, y double",
    )
    assert_rows(
        reproject(edge_cases_df, "x", "y", 4326, 3857),
        [(None, None)] * 4 + [(0.0, 0.0)],
    )


def test_reproject_geometries_converts_valid_and_nulls_malformed_input(spark):
    geojson_strings = [
        '{"type": "MultiPoint", "coordinates": [[1686592, 5682747], [2300000, 5500000]]}',
        "{",
        None,
    ]
    df = spark.createDataFrame(
        [(geojson,) for geojson in geojson_strings], "geom string"
    )
    first, *rest = [
        row.geom for row in reproject_geometries(df, "geom", 2193, 4326).collect()
    ]
    inland, offshore = json.loads(first)["coordinates"]
    assert (
        inland == pytest.approx([174, -39], abs=1e-4)
        and offshore[0] > 180
        and rest == [None, None]
    )


def test_reproject_any_crs_recovers_source_positions(spark, given_tables):
    result_df = reproject_any_crs(spark, given_tables)
    readings = read_table(spark, given_tables, "observations")
    obs_df = result_df.where("datasource = 'observations'").selectExpr(
        "crs", "row_id", "longitude AS x", "latitude AS y"
    )
    error = "abs(sin(radians(x - longitude) / 2)) * cos(radians(y)) + abs(y - latitude) AS error"
    max_errors = (
        obs_df.join(readings, obs_df.row_id == readings.obs_id)
        .selectExpr("crs", error)
        .groupBy("crs")
        .max("error")
    )
    assert dict(max_errors.collect()) == dict.fromkeys(
        DELIVERY_CRS, pytest.approx(0, abs=1e-6)
    )
    geometries = result_df.where("geom IS NOT NULL AND geom_wgs84 IS NOT NULL")
    assert geometries.select("crs").distinct().count() == len(DELIVERY_CRS)
