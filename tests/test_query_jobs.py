"""Test the query and catalog log replay jobs against pure Python reference results and hand-computed values."""

from __future__ import annotations

import json
import math
import re
from contextlib import suppress
from itertools import product

import pandas as pd
import pytest

from swellframe import Geometry
from swellframe.jobs import queries, write_log
from swellframe.model.times import (
    EPOCH,
    QUERY_PERIOD_PATTERN,
    TIMESTAMP_PATTERN,
    to_time_or_period,
)
from tests import brute_force
from tests.brute_force import EARTH_RADIUS, weights_along
from tests.odd_tables import write_tables
from tests.support import assert_rows, hours, rows_of, read_table_rows


def get_requested_times(timefilter: dict | None, submitted_at, time_axis: list) -> list:
    def resolve_timestamp(text):
        assert re.fullmatch(f"{TIMESTAMP_PATTERN}|{QUERY_PERIOD_PATTERN}", text)
        return (
            submitted_at + to_time_or_period(text)
            if "P" in text
            else to_time_or_period(text)
        )

    if timefilter is None:
        return time_axis
    if timefilter.get("type") == "series":
        return sorted(set(map(resolve_timestamp, timefilter["times"])))
    assert timefilter.get("type", "range") == "range"
    bounds = zip(timefilter["times"], (time_axis[0], time_axis[-1]), strict=True)
    start, end = (
        default if text is None else resolve_timestamp(text) for text, default in bounds
    )
    return [time for time in time_axis if start <= time <= end]


def test_site_time_series_match_brute_force(spark, data_dir):
    cells = {
        (row["time_utc"], row["latitude"], row["longitude"]): row
        for row in read_table_rows(data_dir, "wave_grid")
    }
    axes = [sorted(set(values)) for values in zip(*cells)]
    expected = []
    for request in read_table_rows(data_dir, "query_requests"):
        with suppress(AssertionError, AttributeError, KeyError, TypeError, ValueError):
            body = json.loads(request["body"])
            geom, interp = body["geofilter"]["geom"], body["geofilter"].get(
                "interp", "linear"
            )
            geom_type, (positions, *_) = brute_force.read_geometry(
                json.dumps(geom.get("geometry", geom))
            )
            assert (body["datasource"], body["geofilter"]["type"]) == (
                "wave_grid",
                "feature",
            )
            assert geom_type != "Polygon" and interp in ("linear", "nearest")
            times = get_requested_times(
                body.get("timefilter"), request["submitted"], axes[0]
            )
            variables = [
                name
                for name in ("hs", "u10", "v10")
                if name in (body.get("variables") or [name])
            ]
            for (point_no, (x, y)), time, name in product(
                enumerate(positions), times, variables
            ):
                corners = product(
                    *map(
                        weights_along,
                        axes,
                        (time, y, x % 360),
                        ("linear", interp, interp),
                    )
                )
                terms = [
                    (cells.get(coords, {}).get(name), weights)
                    for coords, weights in (zip(*c) for c in corners)
                ]
                is_missing = any(pd.isna(value) for value, _ in terms)
                value = (
                    None
                    if is_missing
                    else sum(value * math.prod(weights) for value, weights in terms)
                )
                expected.append((request["query_id"], point_no, time, name, value))
    assert_rows(queries.run_site_queries(spark, data_dir), expected)


def test_features_are_clipped_in_wgs84_and_reprojected_to_web_mercator(spark, data_dir):
    (west, south), (east, north) = (
        brute_force.to_degrees(*corner, 3857) for corner in ((-2e7, -5.6e6), (2e7, 8e6))
    )
    actual_by_id = {
        row[0]: row for row in rows_of(queries.run_feature_query(spark, data_dir))
    }
    for feature in read_table_rows(data_dir, "features"):
        geom_type, rings = brute_force.read_geometry(feature["geom"]) or ("Point", [[]])
        area = sum(
            brute_force.area_in_box(rings, west + shift, south, east + shift, north)
            for shift in (0, 360)
        )
        normalized_points = [(x - 360 * (x > 180), y) for x, y in rings[0]]
        points = [
            (x, y)
            for x, y in normalized_points
            if west <= x <= east and south <= y <= north
        ]
        if not (area > 1e-9 if geom_type == "Polygon" else points):
            continue
        *attributes, n_positions, geom_json = actual_by_id.pop(feature["feature_id"])
        assert attributes == [
            feature["feature_id"],
            feature["layer"],
            feature["props"],
            geom_type,
        ]
        result = json.loads(geom_json)
        coords = result["coordinates"]
        parts = {
            "Point": [[[coords]]],
            "MultiPoint": [[coords]],
            "Polygon": [coords],
        }.get(result["type"], coords)
        projected_rings = [ring for part in parts for ring in part]
        assert n_positions == sum(map(len, projected_rings))
        assert all(
            abs(x) <= 2e7 and -5.6e6 <= y <= 8e6
            for ring in projected_rings
            for x, y in ring
        )
        wgs84_parts = [
            [[brute_force.to_degrees(x, y, 3857) for x, y in ring] for ring in part]
            for part in parts
        ]
        if geom_type == "Polygon":
            perimeter = sum(
                math.dist(a, b) for ring in rings for a, b in zip(ring, ring[1:])
            )
            tolerance = perimeter * math.degrees(5000 / EARTH_RADIUS)
            actual_area = sum(
                brute_force.area_in_box(part, -180, -90, 180, 90)
                for part in wgs84_parts
            )
            assert actual_area == pytest.approx(area, abs=tolerance)
        else:
            assert wgs84_parts[0][0] == [
                pytest.approx(point, abs=1e-8) for point in points
            ]


def test_query_summaries_match_hand_computed_values(spark, tmp_path):
    site = {
        "type": "Feature",
        "properties": {"name": "bar"},
        "geometry": {"type": "Point", "coordinates": [10.5, 0]},
    }
    bodies = [
        {"timefilter": {"times": ["PT1H", None]}},
        {"geofilter": {"type": "feature", "geom": site}},
        {"limit": "x"},
    ]
    heights = {(0, 10.0): 1.0, (0, 11.0): 2.0, (6, 10.0): 5.0, (6, 11.0): None}
    json_bodies = (
        json.dumps({"datasource": "wave_grid", "variables": ["hs"]} | body)
        for body in bodies
    )
    tables = {
        "wave_grid": [
            dict(time_utc=hours(t), latitude=0.0, longitude=x, hs=hs)
            for (t, x), hs in heights.items()
        ],
        "query_requests": [
            dict(query_id=n, submitted=hours(0), body=text)
            for n, text in enumerate(json_bodies)
        ],
    }
    summary_df = queries.run_any_query(spark, write_tables(tmp_path, tables))
    actual_df = summary_df.selectExpr(
        "query_id", "left(status, 7)", "variable", "n_rows", "n_values", "value_mean"
    )
    assert_rows(
        actual_df,
        [
            (0, "ok", "hs", 2, 1, 5.0),
            (1, "ok", "hs", 2, 1, 1.5),
            (2, "refused", None, 0, 0, None),
        ],
    )


def write_two_cell_tables(
    folder, request_table: str, geofilters: list[dict], **extra_tables: list[dict]
) -> str:
    """Write a grid with wave heights of 1 at longitude 10 and 3 at longitude 11, plus one request per geofilter."""
    cells = product([0.0, 1.0], {10.0: 1.0, 11.0: 3.0}.items())
    bodies = (
        {"datasource": "wave_grid", "variables": ["hs"], "geofilter": geofilter}
        for geofilter in geofilters
    )
    tables = {
        "wave_grid": [
            dict(time_utc=hours(0), latitude=y, longitude=x, hs=hs)
            for y, (x, hs) in cells
        ],
        request_table: [
            dict(query_id=n, submitted=hours(0), body=json.dumps(body))
            for n, body in enumerate(bodies)
        ],
    }
    return write_tables(folder, tables | extra_tables)


def test_area_query_means_match_hand_computed_values(spark, tmp_path):
    between_nodes = {
        "type": "Feature",
        "geometry": Geometry.of_box((10.2, 0.1, 10.6, 0.9)).__geo_interface__,
    }
    geofilters = [{"type": "feature", "geom": between_nodes}] * 2 + [
        {"geom": [9, 0, 12, 1]}
    ]
    series_df = queries.run_area_queries(
        spark, write_two_cell_tables(tmp_path, "query_requests", geofilters)
    )
    assert_rows(series_df, [(n, hours(0), None, None, "hs", 1.5) for n in (0, 1)])


def test_catalog_log_is_replayed_in_order(spark, data_dir, any_limits):
    catalog = {
        row["datasource_id"]: row for row in read_table_rows(data_dir, "datasources")
    }
    for request in brute_force.deduplicate_and_sort(
        read_table_rows(data_dir, "write_requests")
    ):
        datasource_id, operation, crs = (
            request["datasource_id"],
            request["verb"],
            request["crs"],
        )
        is_allowed = datasource_id in catalog
        if operation == "delete":
            catalog.pop(datasource_id, None)
        elif operation in ("write", "register"):
            footprint = brute_force.read_geometry(
                request["geom"], lambda x, y: brute_force.to_degrees(x, y, crs)
            )
            is_spatially_valid = crs in (None, 4326, 3857, 2193) and (
                request["geom"] is None or footprint
            )
            is_allowed = is_spatially_valid and re.fullmatch(
                "[a-z0-9_-]{3,80}", datasource_id
            )
        within_length_limits = (
            len(request["name"] or "") <= 128
            and len(request["description"] or "") <= 1500
        )
        if not (
            operation in ("write", "register", "update")
            and is_allowed
            and within_length_limits
        ):
            continue
        default_name = re.sub("[_-]", " ", datasource_id[0].upper() + datasource_id[1:])
        defaults = {
            "name": default_name,
            "tags": [],
            "driver": request["driver"] or "_null",
        }
        entry = catalog.setdefault(datasource_id, defaults)
        updates = request | {
            "name": (
                request["name"] if operation == "update" else request["name"] or None
            )
        }
        entry |= {
            name: updates[name]
            for name in ("name", "tags", "tstart", "request_id")
            if updates[name] is not None
        }
        if operation == "write" and entry.get("tstart") is None:
            entry["tstart"] = min(
                filter(None, (r and r["time_utc"] for r in request["payload"] or ())),
                default=EPOCH,
            )
    output_columns = ("name", "tags", "tstart", "driver", "request_id")
    expected = [
        (datasource_id, *map(entry.get, output_columns))
        for datasource_id, entry in catalog.items()
    ]
    assert_rows(write_log.replay_catalog_log(spark, data_dir), expected)
