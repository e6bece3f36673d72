"""Tests for query execution on small datasources whose values are a linear function of their coordinates."""

from __future__ import annotations

import datetime as dt
import json
from itertools import product

import pytest

from swellframe import Datasource, Geometry, Query, register_function
from swellframe.errors import QueryError, UnknownDatasourceError
from swellframe.operators.named_functions import Outputs
from swellframe.plans.batch_steps import to_long_format
from swellframe.plans.places import join_nearest_polygon
from tests import brute_force
from tests.support import NAN, assert_rows, make_df, hours, rows_of

TRIANGLE = {"type": "Polygon", "coordinates": [[[-2, 0], [2, 0], [-2, 4], [-2, 0]]]}
TWO_POINTS = {"type": "MultiPoint", "coordinates": [[359, 1], [0.75, 3.5]]}
START_TIME_FILTER = {"times": [hours(0), hours(0)]}
SURFACE_LEVEL_FILTER = {"levels": [0, 0]}


def linear_field(hour: float, depth: float, y: float, x: float) -> float:
    return hour + 10.0 * depth + 100 * y + 1000 * x


def feature(geometry: dict, **settings: object) -> dict:
    return {"type": "feature", "geom": geometry, **settings}


@pytest.fixture
def service(spark, store):
    """Return a store with a signed-longitude grid, a global direction grid, a readings table and two feature layers."""

    def attach(
        datasource_id: str, rows: list, schema_ddl: str, **properties: object
    ) -> None:
        store.attach(
            Datasource(datasource_id, **properties), make_df(spark, rows, schema_ddl)
        )

    grid_coords = product(
        [0, 6, 12, 24], [0.0, 10.0], [0.0, 2.0, 4.0], [-2.0, 0.0, 2.0]
    )
    cells = [
        (hours(t), z, y, x, linear_field(t, z, y, x), NAN if x == 2 else 1.0)
        for t, z, y, x in grid_coords
    ]
    schema_ddl = "t timestamp_ntz, z double, y double, x double, v double, w double"
    attach(
        "grid",
        cells,
        schema_ddl,
        container="grid",
        coordinates={key: key for key in "tzyx"},
    )
    winds = [
        (hours(t), y, x, (350.0 + 3 * t + x / 9) % 360)
        for t, y, x in product([0, 6], [0.0, 4.0], range(0, 360, 90))
    ]
    circular_schema = {
        "coords": {"x": {"attrs": {"modulo": 360}}},
        "data_vars": {"v": {"attrs": {"modulo": 360}}},
    }
    schema_ddl = "t timestamp_ntz, y double, x double, v double"
    attach(
        "globe",
        winds,
        schema_ddl,
        container="grid",
        coordinates={key: key for key in "tyx"},
        schema=circular_schema,
    )
    readings = [
        (1, "a", hours(0), 0.0, 0.0, 1.0, "calm"),
        (2, "a", hours(4), 0.0, 0.0, 9.0, None),
        (3, "a", hours(4), 0.0, 0.1, 5.0, "rough"),
        (4, "a", hours(8), 0.0, 0.0, NAN, "wild"),
        (5, "a", hours(14), 0.0, 0.0, 15.0, None),
        (6, "b", hours(1), 1.0, 359.0, 2.0, "calm"),
        (7, "b", None, 3.0, 3.0, 4.0, "calm"),
    ]
    schema_ddl = "n int, s string, t timestamp_ntz, y double, x double, v double, `sea state` string"
    attach(
        "table",
        readings,
        schema_ddl,
        coordinates={key: key for key in "styx"},
        row_id="n",
    )
    layer_props = {
        "container": "features",
        "coordinates": {"g": "geom"},
        "row_id": "name",
    }
    attach(
        "zones",
        [("zone", json.dumps(TRIANGLE)), ("broken", "{")],
        "name string, geom string",
        **layer_props,
    )
    attach(
        "buoys",
        [("pair", json.dumps(TWO_POINTS), 7)],
        "name string, geom string, rating int",
        **layer_props,
    )
    return store


def test_points_are_interpolated_at_listed_times_and_levels(service, any_limits):
    result = service.query(
        datasource="grid",
        geofilter=feature(
            {"type": "Feature", "geometry": TWO_POINTS, "properties": {"name": "pair"}}
        ),
        timefilter={"type": "series", "times": [hours(15), hours(30)]},
        levelfilter={"type": "series", "levels": [4], "interp": "nearest"},
    )
    assert_rows(
        result.select("point_no", "time_no", "x", "z", "properties", "v", "w"),
        [
            (0, 0, 359.0, 4.0, '{"name": "pair"}', linear_field(15, 0, 1, -1), 1.0),
            (1, 0, 0.75, 4.0, '{"name": "pair"}', linear_field(15, 0, 3.5, 0.75), None),
            (0, 1, 359.0, 4.0, '{"name": "pair"}', None, None),
            (1, 1, 0.75, 4.0, '{"name": "pair"}', None, None),
        ],
    )


def test_trajectory_pairs_each_point_with_its_time_and_level(service):
    query = Query(
        datasource="grid",
        geofilter=feature(TWO_POINTS),
        timefilter={"type": "trajectory", "times": [hours(3), hours(24)]},
        levelfilter={"type": "trajectory", "levels": [10, 2.5]},
    )
    assert_rows(
        service.query(query).select("point_no", "v"),
        [(0, linear_field(3, 10, 1, -1)), (1, linear_field(24, 2.5, 3.5, 0.75))],
    )
    with pytest.raises(QueryError, match="as many times or levels"):
        service.query(query, levelfilter={"type": "trajectory", "levels": [1]})
    with pytest.raises(QueryError, match="needs a geofilter"):
        service.query(query, geofilter=None)


def test_trajectory_samples_series_near_each_point(service):
    points = {"type": "MultiPoint", "coordinates": [[0, 0.1], [-1, 1]]}
    timefilter = {"type": "trajectory", "times": [hours(2), hours(1)]}
    result = service.query(
        datasource="table",
        geofilter=feature(points, resolution=0.25),
        timefilter=timefilter,
    )
    assert_rows(result.select("point_no", "s", "v"), [(0, "a", 3.0), (1, "b", 2.0)])


def test_point_and_bbox_filters_support_projected_crs(service):
    x, y = brute_force.to_degrees(100_000, 200_000, 3857)
    projected_query = Query(
        datasource="grid",
        timefilter=START_TIME_FILTER,
        levelfilter=SURFACE_LEVEL_FILTER,
        crs=3857,
    )
    sampled_df = service.query(
        projected_query,
        geofilter=feature({"type": "Point", "coordinates": [100_000, 200_000]}),
    )
    assert_rows(
        sampled_df.select("x", "y", "v"),
        [(100_000.0, 200_000.0, linear_field(0, 0, y, x))],
    )
    ((easting, northing, value),) = rows_of(
        service.query(projected_query, geofilter={"geom": [1e5, 1e5, 3e5, 3e5]}).select(
            "x", "y", "v"
        )
    )
    assert (*brute_force.to_degrees(easting, northing, 3857), value) == pytest.approx(
        (2, 2, linear_field(0, 0, 2, 2))
    )


@pytest.mark.parametrize("geom", [TRIANGLE, {"id": "zones"}])
def test_polygon_mask_selects_cell_centres_or_all_touched_cells(service, geom):
    query = Query(
        datasource="grid",
        timefilter=START_TIME_FILTER,
        levelfilter=SURFACE_LEVEL_FILTER,
    )
    centres = [
        (-2.0, 0.0),
        (0.0, 0.0),
        (2.0, 0.0),
        (-2.0, 2.0),
        (0.0, 2.0),
        (-2.0, 4.0),
    ]
    assert_rows(service.query(query, geofilter=feature(geom)).select("x", "y"), centres)
    all_touched_df = service.query(query, geofilter=feature(geom, alltouched=True))
    assert_rows(all_touched_df.select("x", "y"), [*centres, (2.0, 2.0), (0.0, 4.0)])


def test_densified_polygon_selects_same_rows(service):
    edge_vertices = [(2 - n / 8, n / 8) for n in range(33)]
    result = service.query(
        datasource="table",
        geofilter=feature(Geometry.polygon([(-2, 0), *edge_vertices])),
    )
    assert_rows(result.select("n"), [(n,) for n in range(1, 7)])


def test_sampling_preserves_point_layer_properties(service):
    result = service.query(
        datasource="grid",
        geofilter=feature({"id": "buoys"}),
        timefilter=START_TIME_FILTER,
        levelfilter=SURFACE_LEVEL_FILTER,
    )
    expected = [
        ("pair", 7, 0, linear_field(0, 0, 1, -1)),
        ("pair", 7, 1, linear_field(0, 0, 3.5, 0.75)),
    ]
    assert_rows(result.select("name", "rating", "point_no", "v"), expected)


def test_resolution_downsamples_grids_and_tables_or_sets_search_distance(service):
    bbox_filter = {"geom": [-2, 0, 2, 2], "resolution": 4}
    downsampled_df = service.query(
        datasource="grid",
        geofilter=bbox_filter,
        timefilter=START_TIME_FILTER,
        levelfilter=SURFACE_LEVEL_FILTER,
    )
    assert_rows(
        downsampled_df.select("x", "y", "v"),
        [(-4.0, 0.0, linear_field(0, 0, 1, -2)), (0.0, 0.0, linear_field(0, 0, 1, 1))],
    )
    assert_rows(
        service.query(datasource="table", geofilter=bbox_filter).select("n"),
        [(1,), (6,)],
    )
    counts = [
        service.query(
            datasource="table", geofilter=feature(TRIANGLE, resolution=r)
        ).count()
        for r in (2.8, 2.9)
    ]
    assert counts == [6, 7]


def test_features_are_clipped_by_bboxes_and_filtered_by_geometries(service):
    ((_, clipped),) = rows_of(
        service.query(
            datasource="zones", geofilter={"geom": [359, -1, 1, 9], "resolution": 0.01}
        )
    )
    assert (
        brute_force.area_in_box(json.loads(clipped)["coordinates"], 0, -9, 720, 9) == 4
    )
    assert service.query(datasource="zones", geofilter=feature(TWO_POINTS)).count() == 1
    assert (
        service.query(
            datasource="buoys", geofilter=feature({"id": "zones"}, resolution=5)
        ).count()
        == 1
    )
    assert service.query(
        datasource="zones", geofilter=feature({"type": "Point", "coordinates": [1, 3]})
    ).isEmpty()


def test_table_interpolation_uses_deduplicated_readings(service):
    timefilter = {"type": "series", "times": [hours(9), hours(1), None, hours(9)]}
    result = service.query(
        datasource="table",
        timefilter=timefilter,
        coordfilter=[{"coord": "s", "values": ["a"]}],
    )
    expected = [(0, 10.0, "wild"), (1, 2.0, "calm"), (2, None, None), (3, 10.0, "wild")]
    assert_rows(result.select("time_no", "v", "sea state"), expected)


@pytest.mark.parametrize(
    ("resolution", "resample", "expected"),
    [
        ("6h", "mean", [(0, 5.0), (6, None), (12, 15.0)]),
        ("6h", "linear", [(0, 1.0), (12, 13.0)]),
        ("6h", "nearest", [(0, 1.0), (12, 15.0)]),
        ("45min", "linear", [(0, 1.0), (3.75, 4.75), (13.5, 14.5)]),
        (
            "135ms",
            "nearest",
            [(0, 1.0), (4 - 0.09 / 3600, 5.0), (14 - 0.045 / 3600, 15.0)],
        ),
    ],
)
def test_table_is_resampled(service, resolution, resample, expected):
    timefilter = {"times": [None, None], "resolution": resolution, "resample": resample}
    result = service.query(
        datasource="table", variables=["v"], timefilter=timefilter
    ).where("s = 'a'")
    assert_rows(
        result.select("t", "v"), [(hours(hour), value) for hour, value in expected]
    )


@pytest.mark.parametrize(
    ("resolution", "start"),
    [
        ("W", (2024, 2, 5)),
        ("W-THU", (2024, 2, 9)),
        ("ME", (2024, 2, 1)),
        ("QS-DEC", (2023, 12, 1)),
        ("YE-JUN", (2023, 7, 1)),
    ],
)
def test_calendar_periods_are_labelled_by_their_start(service, resolution, start):
    result = service.query(
        datasource="grid",
        timefilter={
            "times": [None, None],
            "resolution": resolution,
            "resample": "mean",
        },
    )
    assert set(rows_of(result.select("t"))) == {(dt.datetime(*start),)}


def test_query_applies_functions_then_aggregation_then_limit(service):
    @register_function
    def halved(dataset, variables):
        return Outputs({name: f"{name} / 2" for name in variables})

    result = service.query(
        datasource="grid",
        variables=["w"],
        functions=[{"id": "halved", "vselect": ["v"]}],
        coordfilter=[{"coord": "z", "values": ["10", "deep"]}],
        aggregate={"operations": ["max"], "temporal": False},
        limit=2,
    )
    assert result.columns == ["t", "z", "w_max", "v_halved_max"]
    assert rows_of(result) == [
        (hours(t), 10.0, 1.0, linear_field(t, 10, 4, 2) / 2) for t in (0, 6)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"variables": ["hs"]},
        {"functions": [{"id": "unheard_of"}]},
        {"functions": [{"id": "scale", "args": {"by": 2}}]},
        {"functions": [{"id": "speed", "args": {"u": "v", "v": "nothing"}}]},
        {"coordfilter": [{"coord": "member", "values": [1]}]},
        {"geofilter": feature({"id": "table"})},
    ],
)
def test_query_incompatible_with_datasource_is_rejected(service, settings):
    with pytest.raises(QueryError):
        service.query(datasource="grid", **settings)


def test_deliver_warns_on_empty_and_large_results(service, tmp_path, monkeypatch):
    with pytest.warns(UserWarning, match="No data found"):
        service.deliver(
            str(tmp_path / "none"),
            datasource="grid",
            geofilter={"geom": [50, 50, 60, 60]},
        )
    monkeypatch.setattr("swellframe.store.LARGE_RESULT_ROWS", 7)
    with pytest.warns(UserWarning, match="matches 7 rows"):
        assert (
            service.deliver(
                str(tmp_path / "some"), '{"datasource": "table", "limit": 2}'
            ).frame.count()
            == 2
        )
    with pytest.raises(UnknownDatasourceError, match="'nowhere' not found"):
        service.query(datasource="nowhere")


def test_query_with_check_size_warns_on_empty_result(service):
    with pytest.warns(UserWarning, match="No data found"):
        service.query(datasource="table", limit=0, check_size=True)


@pytest.mark.parametrize("box", [[-180, -90, 180, 90], [0, -90, 360, 90]])
def test_global_bbox_preserves_features_across_longitude_wraparound(spark, store, box):
    wrap_lon = box[2] % 360
    shapes = [
        Geometry.of_box((wrap_lon - 5, 0, wrap_lon + 5, 1)),
        Geometry("MultiPoint", (((wrap_lon + 1, 0), (wrap_lon - 1, 0)),)),
    ]
    rows = [(n, json.dumps(shape.__geo_interface__)) for n, shape in enumerate(shapes)]
    entry = Datasource("seam", container="features", coordinates={"g": "geom"})
    store.attach(entry, make_df(spark, rows, "n int, geom string"))
    clipped_df = store.query(datasource="seam", geofilter={"geom": box})
    polygon, points = (json.loads(geom) for _, geom in sorted(rows_of(clipped_df)))
    assert polygon["type"] == "MultiPolygon"
    assert [brute_force.area_in_box(part, *box) for part in polygon["coordinates"]] == [
        5,
        5,
    ]
    assert points["coordinates"] == [[box[0] + 1, 0], [box[2] - 1, 0]]


def test_resolution_finer_than_grid_is_noop(service):
    bbox_filter = {"geom": [-9, -9, 9, 9]}
    native_df, fine_df = (
        service.query(datasource="grid", geofilter=bbox_filter | {"resolution": step})
        for step in (0, 0.3)
    )
    assert_rows(fine_df, rows_of(native_df))


def test_feature_collection_filter_matches_layer_filter(service):
    collection = {
        "type": "FeatureCollection",
        "features": [{"type": "Feature", "id": 9, "geometry": TRIANGLE}],
    }
    query = Query(datasource="table", geofilter=feature(collection))
    assert Query.parse(query.to_json()) == query
    assert_rows(
        service.query(query),
        rows_of(service.query(datasource="table", geofilter=feature({"id": "zones"}))),
    )
    nearest_df = join_nearest_polygon(
        service.dataset("table"), service.layer(query.geofilter.geom), 3
    )
    assert_rows(
        nearest_df.where("distance > 0").select("n", "feature_id", "distance"),
        [(7, 9, 8**0.5)],
    )


def test_workspace_results_are_keyed_by_query_id(service):
    results = service.run_workspace(
        {
            "data": [
                {"datasource": "table", "id": "few", "limit": 3},
                {"datasource": "zones"},
            ]
        }
    )
    assert {query_id: df.count() for query_id, df in results.items()} == {
        "few": 3,
        "1": 2,
    }


def feature_collection(*geometries: dict, ids: list | None = None) -> dict:
    features = [
        {"type": "Feature", "geometry": geom, "id": ids and ids[n]}
        for n, geom in enumerate(geometries)
    ]
    return {"type": "FeatureCollection", "features": features}


DUPLICATE_TRIANGLES = {
    "type": "MultiPolygon",
    "coordinates": [TRIANGLE["coordinates"]] * 2,
}
SMALL_TRIANGLE_IN_METRES = {
    "type": "Polygon",
    "coordinates": [[[1e5, 1e5], [1.2e5, 1e5], [1e5, 1.1e5], [1e5, 1e5]]],
}
SERIES_TIME_FILTER = {
    "type": "series",
    "times": ["2024-02-09", "-PT9H", "2024-02-10 06:00:00", None],
}
MIXED_DOCUMENTS = [
    {"datasource": "grid"},
    {
        "datasource": "grid",
        "variables": ["w"],
        "geofilter": {"geom": [359, 0, 2, 3]},
        "timefilter": {"times": ["-PT12H", None]},
    },
    {
        "datasource": "grid",
        "geofilter": feature(TRIANGLE),
        "timefilter": SERIES_TIME_FILTER,
        "limit": 31,
    },
    {
        "datasource": "grid",
        "geofilter": feature(TWO_POINTS),
        "levelfilter": {"type": "series", "levels": [2.5, 11]},
    }
    | {
        "timefilter": {"times": [None, None], "resolution": "9h"},
        "aggregate": {"operations": ["std"], "spatial": False},
    },
    {
        "datasource": "grid",
        "geofilter": feature(TWO_POINTS, interp="nearest"),
        "timefilter": SERIES_TIME_FILTER,
    },
    {
        "datasource": "grid",
        "timefilter": {
            "times": ["2024-02-10", "PT0S"],
            "resolution": "MS",
            "resample": "mean",
        },
        "limit": 4,
    },
    {
        "datasource": "grid",
        "levelfilter": {"type": "series", "levels": [5], "interp": "nearest"},
        "aggregate": {},
    },
    {"datasource": "grid", "functions": [{"id": "anomaly"}], "crs": 3857, "limit": 3},
    {
        "datasource": "table",
        "timefilter": SERIES_TIME_FILTER,
        "coordfilter": [{"coord": "s", "values": ["a"]}],
    },
    {
        "datasource": "table",
        "variables": ["v"],
        "timefilter": {
            "times": [None, None],
            "resolution": "6h",
            "resample": "nearest",
        },
    },
    {
        "datasource": "table",
        "geofilter": feature(TRIANGLE),
        "aggregate": {"operations": ["std", "sum"], "temporal": False},
    },
    {
        "datasource": "table",
        "geofilter": feature(TWO_POINTS),
        "levelfilter": {"levels": [0, 1]},
    },
    {"datasource": "zones", "geofilter": {"geom": [-1, -1, 1, 9]}},
    {"datasource": "zones", "geofilter": feature(TWO_POINTS)},
    {"datasource": "grid", "geofilter": {"geom": [-2, 0, 2, 4], "resolution": 4}},
    {
        "datasource": "grid",
        "geofilter": feature(TRIANGLE, alltouched=True),
        "parameters": {"unused": 1},
    },
    {"datasource": "grid", "geofilter": feature({"id": "zones"})},
    {"datasource": "table", "geofilter": {"geom": [-2, 0, 4, 4], "resolution": 2}},
    {"datasource": "table", "geofilter": feature(TWO_POINTS, resolution=1.5)},
    {"datasource": "zones", "geofilter": {"geom": [-1, -1, 1, 9], "resolution": 5}},
    {"datasource": "table", "crs": 3857, "geofilter": {"geom": [-2e5, -1, 1e3, 2e5]}},
    {
        "datasource": "grid",
        "crs": 3857,
        "geofilter": feature({"type": "Point", "coordinates": [-1e5, 3e5]}),
    },
    *(
        {"datasource": "grid", "variables": ["w"], "aggregate": aggregate}
        | {"functions": [{"id": "scale", "args": {"factor": factor}, "vselect": ["v"]}]}
        for factor, aggregate in [(2, None), (-0.5, {"spatial": False})]
    ),
    {
        "datasource": "grid",
        "geofilter": feature(TWO_POINTS),
        "timefilter": {"type": "trajectory", "times": ["-PT9H", "2024-02-10"]},
        "levelfilter": {"type": "trajectory", "levels": [10, 2.5]},
    },
    *(
        {
            "datasource": "grid",
            "geofilter": {"geom": [-2, 0, 1.5, 3.5], "resolution": size},
        }
        for size in (1, 3)
    ),
    {
        "datasource": "grid",
        "geofilter": {"geom": [-2, 0, 1.5, 3.5], "alltouched": True},
    },
    {
        "datasource": "grid",
        "geofilter": feature({"id": "zones"}, resolution=3, alltouched=True),
    },
    {
        "datasource": "grid",
        "geofilter": feature({"id": "buoys"}, resolution=3),
        "timefilter": SERIES_TIME_FILTER,
    },
    {
        "datasource": "grid",
        "geofilter": feature(feature_collection(TWO_POINTS, TWO_POINTS, ids=[10, 9])),
        "limit": 3,
    },
    {
        "datasource": "grid",
        "geofilter": feature(
            feature_collection(TRIANGLE, {"type": "Point", "coordinates": [2, 4]})
        ),
    },
    {"datasource": "grid", "geofilter": feature(DUPLICATE_TRIANGLES)},
    {
        "datasource": "grid",
        "crs": 3857,
        "geofilter": feature(SMALL_TRIANGLE_IN_METRES, alltouched=True),
    },
    {"datasource": "table", "geofilter": {"geom": [-2, 0, 2, 2], "resolution": 1.5}},
    {
        "datasource": "table",
        "geofilter": feature({"id": "buoys"}, resolution=1.5),
        "aggregate": {"spatial": False},
    },
    {
        "datasource": "table",
        "crs": 3857,
        "geofilter": feature(feature_collection(TRIANGLE), resolution=10),
    },
    {"datasource": "table", "geofilter": feature(TWO_POINTS, resolution=1e200)},
    {"datasource": "zones", "geofilter": feature({"id": "buoys"}, resolution=0.5)},
    {"datasource": "buoys", "geofilter": feature(feature_collection(TRIANGLE))},
    *(
        {
            "datasource": datasource_id,
            "timefilter": {
                "times": [None, None],
                "resolution": period,
                "resample": method,
            },
        }
        for datasource_id, period, method in [
            ("table", "7min", "linear"),
            ("table", "50min", "mean"),
            ("grid", "11min", "nearest"),
        ]
    ),
    {
        "datasource": "table",
        "geofilter": feature(TWO_POINTS, resolution=4),
        "timefilter": {"type": "trajectory", "times": ["-PT21H", "-PT15H"]},
    },
    {
        "datasource": "globe",
        "geofilter": feature(TWO_POINTS),
        "timefilter": {"type": "series", "times": ["-PT21H"]},
    },
    {"datasource": "globe", "geofilter": {"geom": [0, 0, 360, 4], "resolution": 200}},
    {
        "datasource": "globe",
        "timefilter": {"times": [None, None], "resolution": "1D", "resample": "mean"},
    },
    {"datasource": "globe", "aggregate": {"operations": ["mean", "std"]}},
    {"datasource": "grid", "geofilter": feature(TRIANGLE, interp="area")},
]
DATASOURCE_IDS = ["grid", "globe", "table", "zones", "buoys"]
REJECTED_DOCUMENTS = {
    "bad_timefilter": {"datasource": "grid", "timefilter": {"times": []}},
    "unknown_datasource": {"datasource": "nowhere"},
    "unknown_layer": {"datasource": "grid", "geofilter": feature({"id": "table"})},
    "unknown_variable": {"datasource": "grid", "variables": ["hs"]},
    "nothing_to_aggregate": {"datasource": "zones", "aggregate": {}},
    "refused: Query: limit cannot be negative": {"datasource": "grid", "limit": -1},
    "refused: Function: id is the name of a function": {
        "datasource": "grid",
        "functions": [{"id": ["scale"]}],
    },
    "refused: FilterGeometry: id is the id of a datasource": {
        "datasource": "grid",
        "geofilter": feature({"id": 5}),
    },
}


def make_requests_df(spark, documents):
    rows = [
        (query_id, hours(24), json.dumps(document))
        for query_id, document in enumerate(documents)
    ]
    return make_df(spark, rows, "query_id bigint, submitted timestamp_ntz, body string")


def count_spark_jobs(service, documents, folder):
    scheduler = service.spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    service.answer_all(
        make_requests_df(service.spark, documents), DATASOURCE_IDS
    ).write(folder)
    return scheduler.numTotalJobs() - jobs_before


def test_batch_results_match_individual_queries(spark, service):
    documents = [
        *MIXED_DOCUMENTS,
        {"description": "again", "datasource": "grid"},
        *REJECTED_DOCUMENTS.values(),
    ]
    batch = service.answer_all(make_requests_df(spark, documents), DATASOURCE_IDS)

    statuses = [
        *(("ok", n) for n in range(len(MIXED_DOCUMENTS))),
        ("ok", 0),
        *((reason, None) for reason in REJECTED_DOCUMENTS),
    ]
    assert_rows(batch.queries, [(n, *status) for n, status in enumerate(statuses)])
    batch_rows = rows_of(batch.results)
    for n, document in enumerate(MIXED_DOCUMENTS):
        dataset = service.evaluate(Query.parse(document), hours(24))
        expected = rows_of(
            to_long_format(
                dataset,
                dataset.frame.selectExpr("*", f"{n}L AS query_id"),
                dataset.variables,
            )
        )
        assert expected, document
        assert_rows([row for row in batch_rows if row[0] == n], expected)
