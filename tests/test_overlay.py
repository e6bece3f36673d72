"""Tests for polygon overlay and multipart geometry parsing."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from swellframe import Datasource, Geometry
from swellframe.jobs.geometry import overlay_features
from swellframe.operators.spatial import with_geometry
from tests import brute_force
from tests.plane_geometry import (
    LONGITUDE_SHIFTS,
    intersection_area,
    distances,
    parse_polygons,
    to_complex_points,
    signed_area,
    trapezoids,
)
from tests.support import assert_rows, make_df, rows_of, read_table_rows

WORLD_GEOFILTER = {"geom": [-180, -90, 180, 90]}


def box(*bounds: float) -> list:
    return Geometry.of_box(bounds).__geo_interface__["coordinates"][0]


def geojson(geom_type: str, coordinates: list) -> str:
    return json.dumps({"type": geom_type, "coordinates": coordinates})


def attach(store, name: str, geometries: list[str]) -> None:
    entry = Datasource(
        name, container="features", coordinates={"g": "geom"}, row_id="n"
    )
    store.attach(
        entry, make_df(store.spark, enumerate(geometries), "n int, geom string")
    )


def assert_well_formed(geom: str, expected_area: float) -> None:
    areas = [
        [signed_area(to_complex_points(ring)) for ring in rings]
        for rings in parse_polygons(geom)
    ]
    assert all(
        exterior > 0 and all(hole < 0 for hole in holes) for exterior, *holes in areas
    )
    assert sum(map(sum, areas)) == pytest.approx(expected_area, abs=1e-9)
    assert all(
        len(set(to_complex_points(ring))) == len(ring) - 1
        for rings in parse_polygons(geom)
        for ring in rings
    )


def test_lease_overlay_matches_brute_force(spark, data_dir):
    rows = [
        (row, shape)
        for row in read_table_rows(data_dir, "features")
        if (shape := brute_force.read_geometry(row["geom"]))
    ]
    leases = [
        (row["feature_id"], rings)
        for row, (geom_type, rings) in rows
        if (row["layer"], geom_type) == ("leases", "Polygon")
    ]
    other_features = [
        (row, geom_type, rings, trapezoids(rings) if geom_type == "Polygon" else None)
        for row, (geom_type, rings) in rows
        if row["layer"] != "leases"
    ]
    expected, reference_geoms = [], {}
    for filter_id, lease in leases:
        # A lease that spans more than 360 degrees of longitude is a band around the globe.
        width = np.ptp(to_complex_points(lease[0]).real)
        shifted_leases = [
            trapezoids(lease, shift * max(width / 360, 1)) for shift in LONGITUDE_SHIFTS
        ]
        for row, geom_type, rings, feature_trapezoids in other_features:
            key = filter_id, row["feature_id"], row["layer"], row["props"]
            if feature_trapezoids is None:
                inside = (
                    np.min(
                        [
                            distances(lease, True, to_complex_points(rings[0], shift))
                            for shift in LONGITUDE_SHIFTS
                        ],
                        axis=0,
                    )
                    == 0
                )
                reference_geoms[key] = [
                    list(position)
                    for position, is_inside in zip(rings[0], inside)
                    if is_inside
                ]
                expected += [(*key, int(inside.sum()), None)] * bool(inside.any())
            elif (
                area := float(
                    sum(
                        intersection_area(feature_trapezoids, shifted)
                        for shifted in shifted_leases
                    )
                )
            ) > 1e-9:
                reference_geoms[key] = feature_trapezoids, [
                    corners for shifted in shifted_leases for corners in shifted
                ]
                expected.append((*key, None, area))

    actual = rows_of(overlay_features(spark, data_dir))
    assert_rows([row[:6] for row in actual], expected)
    for *key, _, area, geom in actual:
        if area is None:
            assert [
                list(position) for position in brute_force.read_geometry(geom)[1][0]
            ] == reference_geoms[tuple(key)]
            continue
        assert_well_formed(geom, area)
        clipped = [
            corners for rings in parse_polygons(geom) for corners in trapezoids(rings)
        ]
        assert [
            intersection_area(clipped, source) for source in reference_geoms[tuple(key)]
        ] == pytest.approx([area] * 2, abs=1e-9)


def test_clip_output_can_be_stored_queried_reprojected_and_used_as_filter(spark, store):
    attach(store, "seam", [geojson("Polygon", [box(175, 0, 185, 1)])])
    store.write_datasource(
        "clipped", store.query(datasource="seam", geofilter=WORLD_GEOFILTER)
    )
    assert store.get_datasource("clipped").bounds == (-180, 0, 180, 1)
    for settings in (
        {"geofilter": WORLD_GEOFILTER},
        {"crs": 3857},
        {"geofilter": {"geom": geojson("Point", [-177, 1])}},
    ):
        assert [
            len(parse_polygons(geom))
            for _, geom in rows_of(store.query(datasource="clipped", **settings))
        ] == [2]

    readings_df = make_df(
        spark, [(176.0, 0.5), (0.0, 0.5), (184.0, 0.5)], "x double, y double"
    )
    store.attach(Datasource("readings", coordinates={"x": "x", "y": "y"}), readings_df)
    for geom in (
        {"id": "clipped"},
        json.loads(store.load_datasource("clipped").first().geom),
    ):
        assert_rows(
            store.query(datasource="readings", geofilter={"geom": geom}).select("x"),
            [(176.0,), (184.0,)],
        )


def test_invalid_multipolygons_report_validation_errors(spark):
    square = box(0, 0, 1, 1)
    cases = [
        ([[square], [square, square]], None),
        ([], "empty"),
        ([[square], []], "empty"),
        ([square], "malformed"),
        ([[square], None], "malformed"),
        ([[square], [square[:4]]], "unclosed_ring"),
    ]
    df = make_df(
        spark,
        [(geojson("MultiPolygon", parts), error) for parts, error in cases],
        "geom string, why string",
    )
    assert (
        with_geometry(df, "geom", multipart=True)
        .where("NOT why <=> geom_problem")
        .isEmpty()
    )
    assert_rows(
        with_geometry(df, "geom").select("geom_problem").distinct(),
        [("unsupported_type",)],
    )
