"""Unit tests for the query, datasource, time and geometry models. No Spark session is required."""

from __future__ import annotations

import datetime as dt
import warnings

import numpy as np
import pandas as pd
import pytest

from swellframe import (
    Box,
    Crs,
    Datasource,
    FilterGeometry,
    GeoFilter,
    Geometry,
    Query,
    TimeFilter,
    Workspace,
)
from swellframe.errors import CrsError, DatasourceError, QueryError
from swellframe.model.datasource import infer_coordinates
from swellframe.model.times import to_catalog_period

NOON = dt.datetime(2024, 2, 20, 12)
POINT = {"type": "Point", "coordinates": [174, -39]}


@pytest.mark.parametrize(
    "written",
    [
        "2024-02-20T12:00:00",
        "2024-02-21T01:00:00+13:00",
        NOON,
        NOON.replace(tzinfo=dt.timezone.utc),
        pd.Timestamp("2024-02-20 07:00", tz="America/New_York"),
        np.datetime64("2024-02-20T12:00"),
    ],
)
def test_timestamps_are_normalized_to_naive_utc(written):
    assert TimeFilter([written, None]).times == (NOON, None)


@pytest.mark.parametrize(
    ("written", "hours"),
    [
        ("P7D", 168),
        ("-P1DT12H", -36),
        ("PT6H", 6),
        (-dt.timedelta(days=1), -24),
        (np.timedelta64(-2, "h"), -2),
        ("2 days", 48),
    ],
)
def test_periods_resolve_as_signed_offsets_from_now(written, hours):
    assert (
        TimeFilter([written, written]).resolved(NOON)
        == [NOON + dt.timedelta(hours=hours)] * 2
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"datasource": "ab"}, "3 to 80"),
        ({"timefilter": {"times": ["2024-01-01"]}}, "exactly 2 times"),
        ({"timefilter": {"times": ["P1M", None]}}, "not a period"),
        ({"timefilter": {"times": ["2024-02-30", None]}}, "TimeFilter.times"),
        ({"timefilter": {"times": [1, 2]}}, "not a time"),
        ({"timefilter": {"times": [None, None], "resolution": "B"}}, "back-to-back"),
        (
            {"timefilter": {"type": "series", "times": [], "resolution": "1D"}},
            "only a range",
        ),
        ({"levelfilter": {"levels": [10]}}, "use type 'series'"),
        ({"levelfilter": {"type": "series", "levels": []}}, "at least 1"),
        ({"geofilter": {"geom": [1, 2, 3]}}, "4 numbers"),
        ({"geofilter": {"type": "radius", "geom": [1, 2, 3, 4]}}, "bbox, feature"),
        (
            {
                "geofilter": {
                    "geom": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}
                }
            },
            "Not a GeoJSON",
        ),
        ({"aggregate": {"operations": ["median"]}}, "mean, min, max, std, sum"),
        ({"variables": "hs"}, "not a list"),
        ({"crs": 1234}, "not built in"),
        ({"limit": -1}, "negative"),
    ],
)
def test_malformed_queries_raise_descriptive_errors(settings, message):
    with pytest.raises(QueryError, match=message):
        Query(**{"datasource": "waves"} | settings)


def test_unknown_keys_are_ignored_with_warnings():
    with pytest.warns(UserWarning) as caught:
        query = Query(datasource="waves", varables=["hs"], zzz=1)
    assert "did you mean 'variables'?" in str(caught[0].message)
    assert "the known keys are aggregate" in str(caught[1].message)
    assert query == Query(datasource="waves")


def test_query_round_trips_through_json_and_has_canonical_fingerprint():
    with warnings.catch_warnings(action="error"):
        query = Query(
            datasource="waves",
            timefilter={"times": ["-PT36H", "2024-02-21T01:00:00+13:00"]},
            geofilter={
                "type": "feature",
                "geom": {
                    "type": "Feature",
                    "geometry": POINT,
                    "properties": {"name": "a"},
                },
            },
            coordfilter=[{"coord": "ensemble", "values": np.array([1, 2])}],
            functions=[{"id": "scale", "args": {"factor": 2}}],
            aggregate={},
            crs="epsg:2193",
        )
    assert Query.parse(query.to_json()) == query
    assert hash(
        Query.parse(query, timefilter=TimeFilter(["-P1DT12H", NOON]), crs=2193)
    ) == hash(query)
    assert Query.parse(query, limit=1).fingerprint != query.fingerprint


def test_query_without_filters_or_transformations_is_falsy():
    assert not Query(
        datasource="waves", description="all", id="q", variables=[], limit=0
    )
    assert Query(datasource="waves", aggregate={})


def test_geofilter_accepts_bboxes_geometries_and_datasource_references():
    assert GeoFilter(np.array([1, 2, 3, 4])).geom == Box(1, 2, 3, 4)
    assert GeoFilter(Geometry.parse(POINT)).geom == GeoFilter(POINT).geom
    assert GeoFilter({"id": "reserves"}).geom == FilterGeometry("reserves")


def test_bbox_covers_both_longitude_conventions():
    assert Box(175, 0, -170, 1).longitude_ranges() == [(-180, -170), (175, 190)]
    assert Box(-10, 0, 10, 1).longitude_ranges() == [(-10, 10), (350, 360)]


def test_workspace_keys_queries_and_labels_by_unique_id():
    workspace = Workspace(
        [
            {"datasource": "waves", "id": "a", "label": "Waves"},
            Query(datasource="winds"),
        ]
    )
    assert list(workspace.queries) == ["a", "1"] and workspace.labels == {"a": "Waves"}
    with pytest.raises(QueryError, match="must differ"):
        Workspace([{"datasource": "waves", "id": "a"}] * 2)


@pytest.mark.parametrize(
    ("text", "minutes"),
    [("P1M10D", 14400), ("P1Y", 0), ("PT90M", 90), ("P2DT30.5S", 2880)],
)
def test_catalog_period_uses_only_days_hours_and_minutes(text, minutes):
    assert to_catalog_period(text) == dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "properties",
    [
        {"id": "Waves"},
        {"name": "n" * 129},
        {"description": "d" * 1501},
        {"geom": {"type": "Point", "coordinates": [1686592, 5682747]}},
        {"parchive": "-P3D"},
        {"coordinates": {"w": "x"}},
        {"details": "nowhere"},
    ],
)
def test_invalid_datasource_properties_are_rejected(properties):
    with pytest.raises(DatasourceError):
        Datasource(**{"id": "waves"} | properties)


def test_datasource_round_trips_through_json_and_resolves_rolling_time_range():
    entry = Datasource(
        "regional_wave-cast",
        geom=POINT,
        parchive="P14D",
        pforecast=dt.timedelta(hours=6),
        tags=("a",),
    )
    assert Datasource(**entry.to_document()) == entry
    assert entry.time_range(NOON) == (
        dt.datetime(2024, 2, 6, 12),
        dt.datetime(2024, 2, 20, 18),
    )
    assert str(entry).startswith(
        "Regional wave cast [regional_wave-cast]: bounds (174.0, -39.0, 174.0, -39.0)"
    )


def test_coordinates_are_inferred_from_column_name_prefixes():
    assert infer_coordinates(["Time", "xc", "lon", "easting", "z", "hs"]) == {
        "t": "Time",
        "x": "easting",
        "z": "z",
    }


def test_crs_attribute_is_set_only_for_non_wgs84_crs():
    custom_crs = "+proj=merc +lon_0=170"
    crs_inputs = (
        4326,
        "+proj=longlat +datum=WGS84",
        "EPSG:2193",
        "+proj=utm +zone=60 +south",
        custom_crs,
    )
    attributes = [
        Datasource("waves").stamped(Crs.parse(crs)).attributes for crs in crs_inputs
    ]
    assert attributes == [{}, {}, {"crs": 2193}, {"crs": 32760}, {"crs": custom_crs}]


@pytest.mark.parametrize(
    "crs",
    [
        "EPSG:1",
        "+proj=robin",
        "+proj=stere +lat_0=45",
        "+proj=tmerc +pm=paris",
        "nonsense",
    ],
)
def test_unsupported_crs_is_rejected(crs):
    with pytest.raises(CrsError):
        Crs.parse(crs)


@pytest.mark.parametrize(
    ("text", "seconds"),
    [("-P1W", -604_800), ("PT0.5S", 0.5), ("-7D", -604_800), ("1.5h", 5400)],
)
def test_query_accepts_week_fractional_and_shorthand_periods(text, seconds):
    query = Query(datasource="waves", timefilter={"times": [text, None]})
    assert (
        query.timefilter.times[0].total_seconds() == seconds
        and Query.parse(query.to_json()) == query
    )
