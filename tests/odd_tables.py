"""Small tables of edge-case rows. All data is synthetic, including the malformed strings."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellframe.jobs.tables import SCHEMAS
from tests.support import NAN, hours

LONGITUDES = [0.0, 0.5, 168.0, 174.75, 175.0, 178.0, 180.0, 184.0, 189.5, 190.0, 359.5]
LATITUDES = [-90.0, -45.0, -43.0, -40.0, -39.0, -35.0]
GRID_TIMES = [hours(18 * n + 96) for n in range(27) if n != 9]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every service table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def random_value() -> float | None:
        return rng.choices(
            [None, NAN, 0.0, 4.0, rng.randrange(-16, 64) / 8], [1, 1, 1, 2, 25]
        )[0]

    def random_position() -> dict:
        x = rng.choice(
            [
                *LONGITUDES,
                360.0,
                -180.0,
                -170.0,
                -176.0,
                -0.25,
                179.0,
                179.984375,
                182.5,
                361.0,
                None,
                NAN,
            ]
        )
        return {
            "longitude": x,
            "latitude": rng.choice(
                [*LATITUDES, -44.0, -41.5, -38.0, -41.5, 85.0, 91.0, None, NAN]
            ),
        }

    def random_time() -> dt.datetime | None:
        return rng.choices(
            [None, hours(9000), hours(rng.randrange(0, 432) * 1.5)], [2, 1, 40]
        )[0]

    def make_cells(axes: dict[str, list], *variables: str) -> list[dict]:
        points = [
            dict(zip(axes, point))
            for point in product(*axes.values())
            if rng.random() > 0.03
        ]
        return [
            point | {name: random_value() for name in variables} for point in points
        ]

    spatial_axes = {"latitude": LATITUDES, "longitude": LONGITUDES}
    observations = [
        {
            "obs_id": n,
            "station_id": min(rng.randrange(12), 7),
            "time_utc": random_time(),
            "received": hours(n % 631),
        }
        | random_position()
        | {name: random_value() for name in ("hs", "u10", "v10")}
        for n in range(1500)
    ]
    observations += [
        *observations[::9],
        observations[0] | {"obs_id": -1, "station_id": -5, "hs": NAN},
    ]
    cycles = [
        [528, 546, 564, 582],
        [546, 564, 564, 582],
        [582, 600, 600],
        [620, 610],
        [500, 560],
        [0, 6],
        [600],
        [590],
    ]
    # When a forecast cycle repeats a timestamp, each occurrence gets a different set of cells.
    forecasts = [
        cell
        | {
            "issued": hours(530.01 + 9 * cycle_index),
            "step_no": rng.choice([n for n, h in enumerate(steps) if h == hour]),
        }
        for cycle_index, steps in enumerate(cycles)
        for hour in sorted(set(steps))
        for cell in make_cells(
            {"time_utc": [hours(hour)], **spatial_axes}, "hs", "u10", "v10"
        )
    ]
    depth_axes = {
        "time_utc": GRID_TIMES[::9],
        "ensemble": [0, 2],
        "depth_m": [1.0, 10.0, 20.0, 50.0, 220.0],
        **spatial_axes,
    }
    return {
        "observations": observations,
        "stations": [{"station_id": n, **random_position()} for n in range(60)],
        "wave_grid": [
            cell | {"tp_packed": rng.choice([None, -32768, 32767, -250, 0, 17, 99])}
            for cell in make_cells(
                {"time_utc": GRID_TIMES, **spatial_axes}, "hs", "dp", "u10", "v10"
            )
        ],
        "forecast_grid": forecasts + forecasts[::11],
        "depth_grid": make_cells(depth_axes, "temperature", "salinity"),
        "survey_raster": [
            pixel | {"packed": rng.choice([None, -32768, 0, 32767])}
            for pixel in make_cells(
                {
                    "band": [1, 2],
                    "northing": [4.8e6, 6.2e6],
                    "easting": [1.1e6, 1.7e6, 2.3e6],
                }
            )
        ],
        "features": [
            {
                "feature_id": 4 * n + k,
                "layer": layer,
                "geom": geom,
                "props": rng.choice([None, "{}", '{"a": "é"}']),
            }
            for n, geom in enumerate(GEOMETRIES)
            for k, layer in enumerate(
                ["reserves", "leases", "forecast_areas", "structures"]
            )
            if layer != "reserves" or geom not in GLOBAL_GEOMETRIES
        ],
        "tracks": [
            {
                "track_id": n,
                "points": (
                    [rng.choice([None, *[random_position()] * 9]) for _ in range(n)]
                    if n != 3
                    else None
                ),
                "times": (
                    [random_time() for _ in range(n + (n == 5))] if n != 4 else None
                ),
                "levels": (
                    [
                        rng.choice([None, NAN, 0.0, 1.0, 15.0, 220.0])
                        for _ in range(n - (n == 6))
                    ]
                    if n % 7
                    else None
                ),
            }
            for n in range(30)
        ],
        "datasources": _make_catalog(rng),
        "write_requests": write_log(rng, 400),
        "query_requests": [
            {
                "query_id": n,
                "submitted": hours(300 + n),
                "workspace": None if n % 9 == 8 else "é/x",
                "body": body,
            }
            for n, body in enumerate(QUERY_BODIES)
        ],
        "layer_requests": [
            {"query_id": n, "submitted": hours(300), "body": body}
            for n, body in enumerate(LAYER_BODIES)
        ],
        "storage_objects": [
            {
                "object_name": name,
                "content_type": "text/csv",
                "size_bytes": size,
                "modified": random_time(),
                "body": body,
            }
            for name, size, body in STORAGE_OBJECTS
        ],
    }


def _geojson(geom_type: str, coordinates: object) -> str:
    return json.dumps({"coordinates": coordinates, "type": geom_type})


def _box(xmin: float, ymin: float, xmax: float, ymax: float) -> list:
    return [[xmin, ymin], [xmax, ymin], [xmax, ymax], [xmin, ymax], [xmin, ymin]]


GLOBAL_GEOMETRIES = [
    _geojson("Polygon", [_box(-180, -90, 180, 90)]),
    _geojson("Polygon", [_box(-180, -60, 360, 0)]),
]
GEOMETRIES = [
    *GLOBAL_GEOMETRIES,
    _geojson("Polygon", [_box(175, -45, 190, -35), _box(178, -43, 184, -40)]),
    _geojson(
        "Polygon",
        [
            _box(179, -42, 181, -41),
            _box(170, -44, 188, -37)[::-1],
            _box(178, -43, 184, -40),
        ],
    ),
    _geojson("Polygon", [_box(166, -46, 169, -44), _box(185, -37, 187, -35)]),
    _geojson(
        "Polygon",
        [_box(170, -44, 174, -40), [[170, -44], [172, -43], [171, -42], [170, -44]]],
    ),
    _geojson("Polygon", [_box(-179.5, -42.5, -177, -42.25)]),
    _geojson("Polygon", [_box(-1, -44, 1, -39)]),
    _geojson("Polygon", [_box(186, -44, 187, -43)]),
    _geojson("Polygon", [_box(175.03125, -40.0625, 175.0625, -40.03125)]),
    _geojson("Polygon", [_box(178.125, -39.875, 179, -39.5)]),
    _geojson(
        "Polygon",
        [
            [
                [166, -44],
                [172, -43],
                [166, -42],
                [166, -42],
                [172, -41],
                [165, -40],
                [166, -44, 5],
            ]
        ],
    ),
    _geojson("Polygon", [[[178, -40], [184, -40], [180, -40], [178, -40]]]),
    _geojson("Point", [-180, -40]),
    _geojson("Point", [180.015625, -41.5, 3]),
    _geojson("Point", [360, -43.03125]),
    _geojson("Point", [0, 0]),
    _geojson(
        "MultiPoint", [[168, -45], [168, -45], [-170, -44], [1e-5, -0.1], [179, -41.5]]
    ),
    _geojson("MultiPoint", [[-174, -36], [-100, -40]]),
    _geojson("MultiPoint", [[-175, -37], [100, -40]]),
    _geojson("Point", [170, 91]),
    _geojson("Point", ["170", "-40"]),
    _geojson("Point", [170]),
    _geojson("Point", [170, None]),
    _geojson("point", [170, -40]),
    _geojson("MultiPoint", []),
    _geojson("Polygon", []),
    _geojson("Polygon", [_box(170, -44, 174, -40), []]),
    _geojson("Polygon", [_box(170, -44, 174, -40)[:4]]),
    _geojson("LineString", _box(170, -44, 174, -40)),
    _geojson("Point", [170, -40])[:-1],
    _geojson("Point", [170, -40]) + "]",
    _geojson("Point", [170, -40]).replace('"', "'"),
    f"[{_geojson('Point', [170, -40])}]",
    "",
    None,
]

_SCHEMAS = [
    '{"coords": {"Longitude": {}, "x": {}, "east": {}, "xc": {}, "season": {}, "site": {}, "Z": 1}, "attrs": {"a": 1}}',
    '{"data_vars": {"hs": {}, "time ": {}}, "coords": {"time": {}, "": {}}, "attrs": []}',
    '{"coords": ["time"], "data_vars": null}',
    '{"coords": {"time": {}}',
    "[]",
    None,
]
_MAPPINGS = [
    '{"t": "time", "x": "hs", "y": "Time"}',
    " { } ",
    '{"w": "x"}',
    '{"t": 1, "x": null}',
    "[]",
    "{",
    None,
    None,
]
_INFOS = [
    '{"provider": {"name": "A \\"B\\" \\u00e9 12", "tier": 2},'
    ' "licences": [{"code": "x"}, {}, {"code": 7}, {"code": "x"}]}',
    '{"provider": {"Name": "A", "tier": null}, "licences": [{"code": null}, "x"]}',
    '{"provider": "A", "licences": []}',
    '{"provider": {"name": "A"}',
    None,
]
_PERIODS = [
    "P1M10D",
    "P1Y",
    "PT90M",
    "P2DT30.5S",
    "P1D5M",
    "P",
    "P400D",
    "-P3D",
    "P1D\n",
    "P1W",
    "",
    None,
    None,
]


def _make_catalog(rng: random.Random) -> list[dict]:
    ids = [
        "ab",
        "Upper",
        "trailing\n",
        "x" * 81,
        "wave_grid",
        "wind_forecast",
        *(f"series-{n}" for n in range(99)),
    ]
    times = [None, None, dt.datetime(2020, 1, 1), hours(360), hours(480), hours(504)]
    return [
        {
            "datasource_id": datasource_id,
            "name": rng.choice(
                [None, "", "WAVE Ørlith", "wind forecast", "😀" * 128, "n" * 129]
            ),
            "description": rng.choice([None, "Coastal waves", "d" * 1501]),
            "geom": GEOMETRIES[n % len(GEOMETRIES)],
            "tags": rng.choice([None, [], [None, "波高"], ["wa", "ve"], ["øRLITH"]]),
            "info": rng.choice(_INFOS),
            "dataschema": rng.choice(_SCHEMAS),
            "coordinates": rng.choice(_MAPPINGS),
            "driver": rng.choice([None, "arrays"]),
            **{name: rng.choice(_PERIODS) for name in ("parchive", "pforecast")},
            **{name: rng.choice(times) for name in ("tstart", "tend", "expires")},
        }
        for n, datasource_id in enumerate(ids)
    ]


def write_log(rng: random.Random, n_requests: int) -> list[dict]:
    """Generate a skewed write log that violates every append rule; one live feed sends half of the requests."""
    origins = {2193: (1.7e6, 5.6e6, 4e5), 3857: (1.9e7, -4.5e6, 6e5)}
    requests, cursor = [], 0
    for n in range(n_requests):
        is_feed = rng.random() < 0.5
        datasource_id = (
            "series-0"
            if is_feed
            else rng.choice(
                ["series-1", "series-2", "series-3", "9new_one-b", "newer", "Upper"]
            )
        )
        verb_weights = {
            "append": 40 if is_feed else 8,
            "write": 2,
            "delete": 0.5,
            "register": 3,
            "update": 3,
        }
        cursor += is_feed
        start, length = cursor + rng.choice([0, 0, 0, 0, -1, -1, 0.5, -30]), rng.choice(
            [0, 1, 2, 3, 3, 3, 3, 4]
        )
        steps = rng.choices(
            [range(length), [0, 0, 1], [0, 4], [2, 0, 1], [0, None], [-9000, 9000]],
            [20, 1, 1, 1, 1, 1],
        )[0]
        crs = rng.choice([None, None, 4326, 2193, 3857, 9999])
        x, y, extent = origins.get(crs, (170.0, -40.0, 1.0))
        payload = [
            {
                "time_utc": None if step is None else hours(start + step),
                "u10": float(n),
                "v10": NAN,
            }
            | {
                "x": rng.choice([None, NAN, x, x + 2 * extent]),
                "y": rng.choice([y, y + extent]),
            }
            for step in steps
        ]
        geoms = [
            _geojson("Point", [0.0, 0]),
            _geojson("Polygon", [_box(x, y, x + extent, y + extent)]),
            "{",
        ]
        request = {
            "request_id": 1000 * n * n,
            "submitted": hours(n),
            "datasource_id": datasource_id,
            "verb": (
                "write"
                if n < 6
                else rng.choices(list(verb_weights), verb_weights.values())[0]
            ),
            "name": rng.choice([None, None, "", f"Name {n}", "n" * 129]),
            "description": rng.choice([None, None, "", f"Text {n}", "d" * 1501]),
            "tags": rng.choice([None, [], [f"tag {n}", None]]),
            "geom": rng.choice([None, *geoms[crs == 2193 :]]),
            "crs": crs,
            "tstart": rng.choice([None, hours(-n)]),
            "tend": rng.choice([None, None, hours(2 * n)]),
            "pforecast": rng.choice([None, None, "P7D"]),
            "driver": rng.choice([None, "tabular"]),
            "payload": rng.choices([payload, None, [*payload, None]], [30, 1, 1])[0],
        }
        requests += [request] * rng.choice([1, 1, 1, 2])
    rng.shuffle(requests)
    return requests


def _query_body(datasource: object = "wave_grid", **query_fields: object) -> str:
    return json.dumps({"datasource": datasource, **query_fields})


_BOXES = [
    [175, -45, -170, -35],
    [-180, -90, 180, 90],
    [0, -90, 360, 90],
    [-1, -43, 0.5, -43],
    [535, -44, 540, -39],
    [170, -35, 180, -45],
    [350, -50, -170, 0],
    [-1e6, -1e6, 1e6, 1e6],
    [178.01, -44.3, 184.07, -38.2],
]
_TIMES = [
    [None, None],
    ["-P1DT12H", "PT6H"],
    ["2024-02-20T13:00:00+13:00", None],
    ["2024-03-01", "2024-02-01"],
]
QUERY_BODIES = [
    *(
        _query_body(geofilter={"geom": box}, timefilter={"times": times})
        for box in _BOXES
        for times in _TIMES
    ),
    *(
        _query_body("observations", geofilter={"geom": box, "type": "bbox"})
        for box in _BOXES
    ),
    _query_body(
        timefilter={
            "times": ["-PT36H", "PT360M"],
            "type": "range",
            "resample": "linear",
        },
        geofilter={"geom": _BOXES[0]},
    ),
    _query_body(
        timefilter={"times": ["2024-02-20", None]},
        geofilter={"geom": [175.0, -45, -170, -35]},
        limit=None,
        other=1,
    ),
    _query_body(
        timefilter={
            "type": "series",
            "times": [
                "2024-02-30",
                "2024-02-20T24:00:00",
                "P1Y",
                "P",
                "P1DT",
                5,
                "2024-02-20Z",
            ],
        }
    ),
    _query_body(
        timefilter={
            "type": "series",
            "times": ["2024-04-07 03:15:00.123456-00:30", "2024-09-29T03:00:00Z"],
        }
    ),
    _query_body(timefilter={"type": "trajectory", "times": []}, levelfilter=None),
    _query_body(timefilter={"type": None, "times": [None, None]}),
    _query_body(timefilter={"times": "2024-02-20"}),
    _query_body(timefilter=[None, None]),
    _query_body(geofilter={"geom": [1, 2, 3, "4"]}, timefilter={"times": [None, None]}),
    _query_body(geofilter={"geom": [1, 2, 3, True]}),
    _query_body(geofilter={"type": "feature", "geom": {}}),
    _query_body(levelfilter={"type": "series", "levels": []}),
    _query_body(levelfilter={"levels": [1]}),
    _query_body(aggregate={}),
    _query_body(aggregate={"temporal": True, "operations": ["mean"]}),
    _query_body(aggregate={"operations": ["Mean"]}),
    _query_body(
        variables=[],
        limit=0,
        parameters={},
        crs="",
        description="plain",
        é=1,
        Zed=2,
        varables=None,
    ),
    _query_body(parameters={"b": [1, {"y": 100, "x": "é"}], "a": 0.5}),
    '{"parameters":{"a":5e-1,"b":[1.0,{"x":"é","y":1E2}]},\n"datasource":"wave\\u005fgrid"}',
    _query_body(parameters={"b": [{"y": 100, "x": "é"}, 1], "a": 0.5}),
    _query_body("Wave_grid"),
    _query_body("ab"),
    _query_body(12345),
    _query_body()[:-1],
    _query_body() + " {}",
    "[]",
    "null",
    "",
    None,
]


def _feature_query_body(
    datasource: str, geom: object, query_fields: dict | None = None, **options: object
) -> str:
    return _query_body(
        datasource,
        geofilter={"type": "feature", "geom": geom, **options},
        **query_fields or {},
    )


def _feature_collection(*geometries: str) -> dict:
    features = (
        {"geometry": json.loads(geojson), "properties": {"n": n}}
        for n, geojson in enumerate(geometries)
    )
    return {
        "type": "FeatureCollection",
        "features": [None, *features, {"geometry": None}, 7],
    }


_FILTERS = [
    {"id": "reserves"},
    {"id": "ab", "type": None},
    {"id": "series-7", "parameters": {}},
    _feature_collection(*GEOMETRIES[2:30], GEOMETRIES[2], GEOMETRIES[17]),
]
_LAYER_SETTINGS = [
    ({}, {}),
    (
        {"timefilter": {"times": [None, None], "type": None}, "variables": []},
        {"resolution": 1.25, "interp": None},
    ),
    (
        {"timefilter": {"times": _TIMES[1]}, "variables": ["v10", "tp"]},
        {"alltouched": True, "interp": "nearest"},
    ),
]
SKIPPED_LAYER_BODIES = {
    "bad_json": _feature_query_body("features", {"id": "leases"})[:-1],
    "not_a_layer_query": _feature_query_body(
        "features", {"id": "leases", "type": "Feature"}
    ),
    "unknown_datasource": _feature_query_body("depth_grid", {"id": "leases"}),
    "bad_variables": _feature_query_body(
        "features", {"id": "leases"}, {"variables": ["hs", None]}
    ),
    "bad_interp": _feature_query_body("features", {"id": "leases"}, interp="cubic"),
    "bad_resolution": _feature_query_body("features", {"id": "leases"}, resolution="1"),
    "bad_alltouched": _feature_query_body(
        "features", {"id": "leases"}, alltouched="true"
    ),
    "bad_timefilter": _feature_query_body(
        "features", {"id": "leases"}, {"timefilter": {"times": ["P1Y", None]}}
    ),
    "unknown_filter_id": _feature_query_body("wave_grid", {"id": "Leases"}),
    "no_shape": _feature_query_body("observations", {"id": "series-14"}),
}
LAYER_BODIES = [
    *SKIPPED_LAYER_BODIES.values(),
    *(
        _feature_query_body(datasource, geom, query_fields, **options)
        for datasource in ("wave_grid", "observations", "features")
        for geom in _FILTERS
        for query_fields, options in _LAYER_SETTINGS
    ),
    _feature_query_body(
        "observations", _FILTERS[0], {"timefilter": {"times": _TIMES[2]}}
    ),
    _feature_query_body(
        "observations", _FILTERS[0], {"timefilter": {"times": _TIMES[3]}}
    ),
    _feature_query_body("observations", _FILTERS[2], resolution=1e300),
    _feature_query_body("wave_grid", _feature_collection()),
    None,
]

STORAGE_OBJECTS = [
    ("archive/", 9, None),
    ("archive/wave_.nc", 1023, ""),
    ("archive/a b/é/wave_1.nc", 1280, "time,u10,v10"),
    (
        "archive//wave_2.nc",
        1048575,
        "time,u10,v10\r\n2024-02-20, +1.5e1 ,NaN\r\n\r\n2024-02-20 01:00:00+01:00,,.5\n",
    ),
    ("archive/wave_3.nc/", 5, "Time,u10,v10\n2024-02-20,1,2"),
    (
        "archive/x/wave_4.nc",
        None,
        "time,u10,v10\ntime,u10,v10\n2024-02-20,1\n2024-02-20,1,2,\n2024-02-30,1,2\n \n,1,2",
    ),
    (
        "archive/x/wave_5.nc",
        2**55,
        "time,u10,v10\n2024-02-20,1d,2\n2024-02-20,nan,2\n2024-02-20,1.,2\n2024-02-20,1.,2",
    ),
    (
        "archive/x/wave_6.nc",
        1792,
        'time,u10,v10\n"2024-02-20",1,2\n2024-02-20,\t1,2\n2024-02-20,Infinity,2',
    ),
    ("archive/wave_dir/waveX7.nc", 1, None),
    ("Archive/wave_8.nc", 1, None),
    ("archived/empty/", None, None),
    ("/rooted", 3, None),
    ("loose", 4, None),
]
