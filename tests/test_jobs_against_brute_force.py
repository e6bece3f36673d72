"""Test jobs with no SQL equivalent against pure-Python reference implementations or their guaranteed error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from swellframe.jobs import analysis, geometry, queries, statistics, storing, write_log
from swellframe.jobs.shared_sql import EAST_LONGITUDE, HAS_POSITION, nearest_on_axis
from swellframe.jobs.tables import GRID_CELL_KEYS
from tests import brute_force
from tests.support import assert_rows, connect_duckdb, rows_of, read_table_rows


def valid_features(data_dir: str) -> dict[int, tuple]:
    parsed = {
        row["feature_id"]: brute_force.read_geometry(row["geom"])
        for row in read_table_rows(data_dir, "features")
    }
    return {feature_id: geom for feature_id, geom in parsed.items() if geom}


def get_bounds(positions: list) -> tuple:
    xs, ys = zip(*positions)
    return tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))


def test_storm_events_match_connected_components_above_threshold(spark, data_dir):
    cells = read_table_rows(data_dir, "wave_grid")
    axis_indices = [
        {value: n for n, value in enumerate(sorted({cell[name] for cell in cells}))}
        for name in GRID_CELL_KEYS
    ]
    storm_cells = {
        tuple(axis[c[name]] for axis, name in zip(axis_indices, GRID_CELL_KEYS)): c
        for c in cells
        if (c["hs"] or 0) >= 4
    }
    expected = [
        (
            *map(storm_cells[min(component)].get, GRID_CELL_KEYS),
            storm_cells[max(component)]["time_utc"],
            len(component),
            max(storm_cells[k]["hs"] for k in component),
        )
        for component in brute_force.connected_components(storm_cells)
    ]
    assert_rows(analysis.storm_events(spark, data_dir), expected)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = "SELECT station_id, list(hs ORDER BY hs) FROM observations WHERE NOT isnan(hs) GROUP BY station_id"
    heights = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    actual = rows_of(statistics.wave_height_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (s, pct, len(v)) for s, v in heights.items() for pct in (50, 90, 99)
    )
    for station, pct, n, height in actual:
        min_rank = math.floor((pct - 0.5) * n / 100)
        max_rank = math.ceil((pct + 0.5) * n / 100)
        assert height in heights[station][max(min_rank - 1, 0) : max_rank]


def test_calibration_is_no_worse_than_linear_baseline_on_holdout(spark, data_dir):
    nearest_sql = ", ".join(
        f"{nearest_on_axis('wave_grid', name, coord)} AS {name}"
        for name, coord in zip(GRID_CELL_KEYS, "tyx")
    )
    sql = f"""
        WITH readings AS (
            SELECT DISTINCT obs_id, station_id, time_utc AS t, latitude AS y, {EAST_LONGITUDE} AS x, hs AS seen FROM observations
            WHERE {HAS_POSITION} AND NOT isnan(hs)
                AND time_utc BETWEEN (SELECT min(time_utc) FROM wave_grid) AND (SELECT max(time_utc) FROM wave_grid))
        SELECT obs_id, station_id, seen, hs, t < '2024-02-27'
        FROM (SELECT *, {nearest_sql} FROM readings) JOIN wave_grid USING (time_utc, latitude, longitude)
        WHERE NOT isnan(hs)"""
    pairs = connect_duckdb(data_dir).sql(sql).fetchall()
    actual = rows_of(analysis.calibrate_wave_height(spark, data_dir))
    assert_rows(
        [row[:4] for row in actual], [pair[:4] for pair in pairs if not pair[4]]
    )

    linear_fit = np.poly1d(
        np.polyfit(
            *zip(
                *[
                    (modelled, observed)
                    for _, _, observed, modelled, is_training in pairs
                    if is_training
                ]
            ),
            1,
        )
    )
    observed, modelled, predicted = np.array([row[2:] for row in actual]).T
    assert (predicted >= 0).all()
    assert np.linalg.norm(predicted - observed) <= 1.05 * np.linalg.norm(
        linear_fit(modelled) - observed
    )


def test_clipping_preserves_points_and_area_inside_bbox(spark, data_dir):
    bbox, expected = (168, -45, 186, -36), []
    for feature_id, (geom_type, rings) in valid_features(data_dir).items():
        lon_offset = 360 if all(x < 0 for ring in rings for x, _ in ring) else 0
        rings = [[(x + lon_offset, y) for x, y in ring] for ring in rings]
        if geom_type != "Polygon" and (
            n_points := sum(168 <= x <= 186 and -45 <= y <= -36 for x, y in rings[0])
        ):
            expected.append((feature_id, geom_type, n_points, None))
        elif (
            geom_type == "Polygon"
            and (area := brute_force.area_in_box(rings, *bbox)) > 1e-9
        ):
            expected.append((feature_id, geom_type, None, area))
    actual = rows_of(geometry.clip_features(spark, data_dir).drop("layer"))
    assert_rows([row[:4] for row in actual], expected)
    for _, _, n_points, area, clipped in actual:
        _, rings = brute_force.read_geometry(clipped)
        assert all(
            168 <= x <= 186 and -45 <= y <= -36 for ring in rings for x, y in ring
        )
        assert len(rings[0]) == n_points or brute_force.area_in_box(
            rings, *bbox
        ) == pytest.approx(area, abs=1e-9)


def test_simplified_rings_meet_tolerance_and_vertex_count_bounds(spark, data_dir):
    polygons = {
        feature_id: rings
        for feature_id, (geom_type, rings) in valid_features(data_dir).items()
        if geom_type == "Polygon"
    }
    actual = rows_of(geometry.simplify_polygons(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (feature_id, sum(map(len, rings))) for feature_id, rings in polygons.items()
    )
    for feature_id, _, n_after, simplified in actual:
        _, rings = brute_force.read_geometry(simplified)
        assert n_after == sum(map(len, rings))
        for ring, simplified_ring in zip(polygons[feature_id], rings, strict=True):
            remaining = enumerate(ring)
            indices = [
                next(n for n, position in remaining if position == vertex)
                for vertex in simplified_ring[:-1]
            ]
            for start, end in pairwise([*indices, len(ring) - 1]):
                assert all(
                    brute_force.distance_to_segment(p, ring[start], ring[end]) <= 0.02
                    for p in ring[start:end]
                )
            assert indices[0] == 0
    reference_count = sum(
        max(brute_force.douglas_peucker_count(ring, 0.02), 4)
        for rings in polygons.values()
        for ring in rings
    )
    assert sum(row[2] for row in actual) <= 1.05 * reference_count


def test_wkt_uses_shortest_positional_notation(spark, data_dir):
    def format_positions(positions, separator=", ") -> str:
        return separator.join(
            " ".join(np.format_float_positional(float(v), trim="-") for v in p)
            for p in positions
        )

    expected = []
    for feature_id, (geom_type, rings) in valid_features(data_dir).items():
        body_by_type = {
            "Point": format_positions(rings[0]),
            "MultiPoint": f"({format_positions(rings[0], '), (')})",
        }
        west, south, east, north = get_bounds(
            [position for ring in rings for position in ring]
        )
        envelope = format_positions(
            [(east, south), (east, north), (west, north), (west, south), (east, south)]
        )
        body = body_by_type.get(
            geom_type, ", ".join(f"({format_positions(ring)})" for ring in rings)
        )
        expected.append(
            (feature_id, f"{geom_type.upper()} ({body})", f"POLYGON (({envelope}))")
        )
    assert_rows(geometry.features_to_wkt(spark, data_dir), expected)


def test_projected_bbox_filters_in_metres(spark, data_dir):
    sql = f"""SELECT obs_id, time_utc, longitude, latitude, hs FROM observations
        WHERE {HAS_POSITION} AND {EAST_LONGITUDE} BETWEEN 160 AND 186 AND latitude BETWEEN -60 AND -25"""
    readings = connect_duckdb(data_dir).sql(sql).fetchall()
    projected_coords = {
        position: brute_force.to_new_zealand_metres(*position)
        for position in {row[2:4] for row in readings}
    }
    projected_rows = [
        (*row[:2], *projected_coords[row[2:4]], row[4]) for row in readings
    ]
    expected = [
        row
        for row in projected_rows
        if 1.2e6 <= row[2] <= 2.1e6 and 4.9e6 <= row[3] <= 6.1e6
    ]
    assert_rows(
        geometry.query_in_projected_crs(spark, data_dir), expected, tolerance=1e-5
    )


def test_raster_reprojection_round_trips_to_pixel_centres(spark, data_dir):
    actual = rows_of(geometry.raster_to_lonlat(spark, data_dir))
    sql = "SELECT band, northing, easting, nullif(packed, -32768) * 0.01::DOUBLE + 100 FROM survey_raster"
    assert_rows(
        [(*row[:3], row[5]) for row in actual],
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )
    for northing, easting, longitude, latitude in {row[1:5] for row in actual}:
        assert -180 <= longitude <= 180
        assert (
            math.dist(
                brute_force.to_new_zealand_metres(longitude, latitude),
                (easting, northing),
            )
            < 1e-5
        )


def test_regridding_averages_pixels_per_cell(spark, data_dir):
    values_by_cell = defaultdict(list)
    for band, _, _, longitude, latitude, value in rows_of(
        geometry.raster_to_lonlat(spark, data_dir)
    ):
        values_by_cell[
            band, math.floor(latitude * 64) / 64, math.floor(longitude * 64) / 64
        ] += [value] * (value is not None)
    expected = [
        (*cell, sum(values) / len(values) if values else None)
        for cell, values in values_by_cell.items()
    ]
    assert_rows(queries.run_regrid_query(spark, data_dir), expected)


def test_projected_raster_footprint_is_in_degrees(spark, data_dir):
    sql = """SELECT min(easting), min(northing), max(easting), max(northing), count(DISTINCT band), count(*)
        FROM survey_raster"""
    ((west, south, east, north, *counts),) = (
        connect_duckdb(data_dir).sql(sql).fetchall()
    )
    corners = {
        "sw": (west, south),
        "se": (east, south),
        "ne": (east, north),
        "nw": (west, north),
    }
    with pytest.warns(UserWarning, match="has no times, so tstart is set to 1970"):
        result_df = storing.write_projected_raster(spark, data_dir)
    start = dt.datetime(1970, 1, 1)
    assert_rows(
        result_df,
        [
            (name, *p, *brute_force.to_degrees(*p, 2193), 2193, start, *counts)
            for name, p in corners.items()
        ],
    )


def test_write_log_verdicts_and_series_match_sequential_replay(spark, data_dir):
    verdicts, readings = brute_force.replay(read_table_rows(data_dir, "write_requests"))
    assert_rows(write_log.series_write_verdicts(spark, data_dir), verdicts)
    assert_rows(write_log.apply_series_writes(spark, data_dir), readings)


def test_extents_are_inferred_from_payload_unless_specified(spark, data_dir):
    expected = []
    for request in brute_force.deduplicate_and_sort(
        read_table_rows(data_dir, "write_requests")
    ):
        if request["verb"] != "write" or request["crs"] not in (None, 4326, 3857, 2193):
            continue
        payload = list(filter(None, request["payload"] or []))
        xs, ys, times = (
            [r[name] for r in payload if not pd.isna(r[name])]
            for name in ("x", "y", "time_utc")
        )
        bbox = (None,) * 4
        if (
            xs
            and ys
            and (
                request["geom"] is None
                or brute_force.read_geometry(request["geom"]) == ("Point", [[(0, 0)]])
            )
        ):
            bbox = get_bounds(
                [
                    brute_force.to_degrees(f(xs), g(ys), request["crs"])
                    for f in (min, max)
                    for g in (min, max)
                ]
            )
        start = request["tstart"] or min(times, default=dt.datetime(1970, 1, 1))
        end = request["tend"] or (
            None if request["pforecast"] else max(times, default=request["submitted"])
        )
        expected.append(
            (request["request_id"], request["datasource_id"], *bbox, start, end)
        )
    assert_rows(write_log.infer_extents(spark, data_dir), expected)


def test_registrations_are_applied_in_order(spark, data_dir):
    catalog = {
        row["datasource_id"]: row for row in read_table_rows(data_dir, "datasources")
    }
    entries = {}
    for request in brute_force.deduplicate_and_sort(
        read_table_rows(data_dir, "write_requests")
    ):
        datasource_id, crs = request["datasource_id"], request["crs"]
        has_valid_lengths = (
            len(request["name"] or "") <= 128
            and len(request["description"] or "") <= 1500
        )
        if request["verb"] != "register" or not (
            re.fullmatch("[a-z0-9_-]{3,80}", datasource_id) and has_valid_lengths
        ):
            continue
        footprint = brute_force.read_geometry(
            request["geom"], lambda x, y: brute_force.to_degrees(x, y, crs)
        )
        if (
            crs not in (None, 4326, 3857, 2193)
            or request["geom"] is not None
            and not footprint
        ):
            continue
        defaults = {
            "name": re.sub("[_-]", " ", datasource_id[0].upper() + datasource_id[1:]),
            "driver": request["driver"] or "_null",
            "box": (0.0,) * 4,
        }
        entry = entries.setdefault(
            datasource_id,
            {"crs": None, "box": (None,) * 4} | catalog.get(datasource_id, defaults),
        )
        entry["name"] = request["name"] or entry["name"]
        entry["crs"] = crs if crs in (3857, 2193) else entry["crs"]
        entry["box"] = (
            get_bounds([p for ring in footprint[1] for p in ring])
            if footprint
            else entry["box"]
        )
    expected = [
        (key, key not in catalog, e["name"], e["driver"], e["crs"], *e["box"])
        for key, e in entries.items()
    ]
    assert_rows(write_log.register_sources(spark, data_dir), expected)


def read_query_documents(data_dir: str) -> dict[int, dict]:
    documents = {}
    for row in read_table_rows(data_dir, "query_requests"):
        try:
            documents[row["query_id"]] = json.loads(row["body"], parse_int=float)
        except (TypeError, ValueError):
            continue
    return {
        query_id: document
        for query_id, document in documents.items()
        if isinstance(document, dict)
    }


def test_size_estimates_are_within_five_percent(spark, data_dir):
    x, y = np.array(
        connect_duckdb(data_dir)
        .sql(f"SELECT longitude, latitude FROM observations WHERE {HAS_POSITION}")
        .fetchall()
    ).T
    sizes = {}
    for query_id, document in read_query_documents(data_dir).items():
        geofilter = document.get("geofilter") or {"geom": ()}
        is_bbox = (
            geofilter.get("type", "bbox") == "bbox"
            and [type(bound) for bound in geofilter["geom"]] == [float] * 4
        )
        if is_bbox and document.get("datasource") == "observations":
            west, south, east, north = geofilter["geom"]
            sizes[query_id] = (
                ((x - west) % 360 <= east - west + 360 * (west > east))
                & (y >= south)
                & (y <= north)
            ).sum()
    actual = rows_of(queries.estimate_result_sizes(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(sizes)
    assert all(
        abs(estimate - sizes[query_id]) <= 0.05 * sizes[query_id] and not exceeds_limit
        for query_id, estimate, exceeds_limit in actual
    )


def normalize_document(document: dict) -> dict:
    defaults = {
        "timefilter": {"type": "range", "resolution": "native", "resample": "linear"},
        "geofilter": {"type": "bbox", "interp": "linear"},
        "levelfilter": {"type": "range", "interp": "linear"},
        "aggregate": {"operations": ["mean"], "spatial": True, "temporal": True},
    }

    def normalize_time(element: object) -> object:
        if re.fullmatch(r"-?P(?=T?\d)(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?", str(element)):
            duration_ns = sum(
                pd.Timedelta(part.lower()).value
                for part in re.findall(r"\d+[DHMS]", element)
            )
            return {"period": -duration_ns if element[0] == "-" else duration_ns}
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?",
            str(element),
        ):
            timestamp = pd.to_datetime(element, utc=True, errors="coerce")
            return element if timestamp is pd.NaT else {"time": timestamp.value}
        return element

    known_keys = [
        *defaults,
        *"datasource parameters description variables coordfilter crs functions limit id".split(),
    ]
    normalized = {
        key: value
        for key, value in document.items()
        if key in known_keys and value is not None
    }
    normalized |= {
        key: defaults[key] | normalized[key]
        for key in defaults
        if isinstance(normalized.get(key), dict)
    }
    if isinstance(normalized.get("timefilter"), dict) and isinstance(
        normalized["timefilter"].get("times"), list
    ):
        normalized["timefilter"]["times"] = list(
            map(normalize_time, normalized["timefilter"]["times"])
        )
    return normalized


def test_fingerprints_match_iff_queries_are_equivalent(spark, data_dir):
    ids_by_query, expected = defaultdict(list), []
    for query_id, document in read_query_documents(data_dir).items():
        ids_by_query[json.dumps(normalize_document(document), sort_keys=True)].append(
            query_id
        )
    for canonical_json, query_ids in ids_by_query.items():
        is_unfiltered = not any(
            v
            for k, v in json.loads(canonical_json).items()
            if k not in ("datasource", "description", "id")
        )
        expected += [
            (query_id, min(query_ids), len(query_ids), is_unfiltered)
            for query_id in query_ids
        ]
    actual = rows_of(queries.query_fingerprints(spark, data_dir))
    assert_rows([(query_id, *rest) for query_id, _, *rest in actual], expected)
    assert len(
        {row[1] for row in actual if re.fullmatch("[0-9a-f]{56}", row[1])}
    ) == len(ids_by_query)
