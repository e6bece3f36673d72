"""Tests for aggregating many overlapping selections from block totals, checked against a pure Python reference."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from itertools import product

import pytest

from swellframe import Datasource, limits
from swellframe.model.query import OPERATIONS
from swellframe.operators import block_totals
from swellframe.operators.aggregate import grouped, summarise
from swellframe.operators.columns import named
from swellframe.operators.joins import weighed
from swellframe.operators.moments import Moments
from tests.support import NAN, assert_rows, make_df, hours, rows_of
from tests.test_queries import make_requests_df

REDUCTIONS = [(True, True), (True, False), (False, True)]


@pytest.fixture
def lookups(spark, monkeypatch):
    """Force all aggregations to use block totals and capture the queries' block lookups."""
    captured = []
    monkeypatch.setattr(
        block_totals, "weighed", lambda df: captured.append(weighed(df)) or captured[-1]
    )
    spark.conf.set(limits.BOX_OVERLAP.setting, "0")
    yield captured
    spark.conf.unset(limits.BOX_OVERLAP.setting)


def reference_statistics(values: list[float], sample: bool) -> dict[str, float | None]:
    if not values:
        return dict.fromkeys(OPERATIONS)
    stddev = (
        statistics.pstdev(values)
        if not sample
        else statistics.stdev(values) if len(values) > 1 else None
    )
    return dict(
        mean=statistics.mean(values),
        min=min(values),
        max=max(values),
        std=stddev,
        sum=math.fsum(values),
    )


def random_documents(rng: random.Random, times: list) -> list[dict]:
    queries = []
    for n in range(90):
        spatial, temporal = REDUCTIONS[n % 3]
        query = {
            "datasource": "data",
            "aggregate": dict(
                operations=OPERATIONS, spatial=spatial, temporal=temporal
            ),
        }
        if n % 5:
            (west, east), (south, north) = (
                sorted(rng.sample(range(-2, 22), 2)) for _ in "xy"
            )
            query["geofilter"] = {"geom": [west, south, east, north]}
        if n % 7:
            time_bounds = sorted(rng.sample(times, 2))
            query["timefilter"] = {
                "times": [
                    None if rng.random() < 0.2 else str(bound) for bound in time_bounds
                ]
            }
        if n % 4 == 0:
            query["levelfilter"] = {"levels": [1, None]}
        queries.append(query | {"limit": 100_000 + n})
    return queries


@pytest.mark.parametrize("container", ["grid", "table"])
def test_block_totals_match_reference_statistics(spark, store, lookups, container):
    rng = random.Random(container)
    # Cover timestamps before the Unix epoch, at day boundaries, and years apart.
    times = [
        hours(n)
        for n in (
            -500_000,
            -30_000,
            -24,
            0,
            1,
            24 - 1 / 3.6e9,
            24,
            30,
            700,
            1500,
            40_000,
        )
    ]
    points = product(
        [*times, *([None] if container == "table" else [])],
        [0.0, 5.0],
        range(20),
        range(20),
    )
    rows = [
        (*point, rng.choice([None, NAN, *[rng.random()] * 9]))
        for point in points
        if rng.random() < 0.9
    ]
    datasource = Datasource(
        "data", container=container, coordinates={key: key for key in "tzyx"}
    )
    store.attach(
        datasource,
        make_df(spark, rows, "t timestamp_ntz, z double, y double, x double, v double"),
    )

    queries = random_documents(rng, times)
    expected = []
    for n, query in enumerate(queries):
        west, south, east, north = query.get("geofilter", {"geom": [0, 0, 99, 99]})[
            "geom"
        ]
        timefilter, (_, spatial, temporal) = (
            query.get("timefilter"),
            query["aggregate"].values(),
        )
        groups = defaultdict(list)
        for t, z, y, x, v in rows:
            in_time_range = (
                not timefilter
                or t
                and (timefilter["times"][0] or "")
                <= str(t)
                <= (timefilter["times"][1] or "9")
            )
            if (
                in_time_range
                and west <= x <= east
                and south <= y <= north
                and (z or "levelfilter" not in query)
            ):
                key = (
                    None if temporal else t,
                    z,
                    *((None, None) if spatial else (float(x), float(y))),
                )
                groups[key] += [] if v is None or math.isnan(v) else [v]
        for key, values in groups.items():
            expected += [
                (n, *key, f"v_{op}", value)
                for op, value in reference_statistics(
                    values, container == "table"
                ).items()
            ]
    batch = store.answer_all(make_requests_df(spark, queries), ["data"])
    assert_rows(batch.queries.select("status").distinct(), [("ok",)])
    assert_rows(
        batch.results.select(
            "result_id", "time_utc", "level", "x", "y", "variable", "value"
        ),
        expected,
    )
    assert lookups


def test_bbox_block_lookups_scale_with_perimeter_and_station_filter_uses_raw_rows(
    spark, store, lookups
):
    site_exprs = (
        "id AS s",
        "double(id % 128) / 2 AS x",
        "double(id DIV 128) / 2 AS y",
        "1 AS v",
    )
    store.attach(
        Datasource("data", coordinates={key: key for key in "sxy"}),
        spark.range(128**2).selectExpr(*site_exprs),
    )
    bbox_query = {
        "datasource": "data",
        "geofilter": {"geom": [1.5, 1.5, 61, 61]},
        "aggregate": {"operations": ["sum"]},
    }
    station_query = bbox_query | {
        "coordfilter": [{"coord": "s", "values": [0, 1000, 2000]}]
    }
    results_df = store.answer_all(
        make_requests_df(spark, [bbox_query, station_query]), ["data"]
    ).results
    assert_rows(results_df.select("result_id", "value"), [(0, 120.0**2), (1, 2.0)])
    assert lookups[0].count() < 2 * 4 * 120


@pytest.mark.parametrize("sample", [False, True])
def test_merged_moments_are_numerically_stable_and_handle_directions(spark, sample):
    rng = random.Random(1)
    rows = [
        (
            n % 2,
            int(rng.paretovariate(1)),
            1e9 + rng.random(),
            rng.uniform(-40, 60) % 360,
        )
        for n in range(500)
    ]
    df = make_df(
        spark,
        [*rows, (2, 0, NAN, None), (3, 0, 1.0, 90.0)],
        "key int, part int, v double, d double",
    )
    moments = Moments(df, ["v", "d"], ["d"])
    partials_df = grouped(
        df.selectExpr("key", "part", *named(moments.of_one_row())),
        ["key", "part"],
        moments.merged(),
    )
    expected_df = summarise(df, ["key"], ["v", "d"], OPERATIONS, sample, ["d"])
    merged_df = grouped(partials_df, ["key"], moments.statistics(sample))
    assert_rows(
        merged_df.select(*expected_df.columns), rows_of(expected_df), tolerance=1e-6
    )
