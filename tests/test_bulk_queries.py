"""Bulk queries with area weighting, irregular grids, clipping in other CRSs and references to other layers."""

from __future__ import annotations

import json
from functools import partial
from itertools import product

import pytest

from swellframe import Datasource, Geometry, Query
from swellframe.errors import QueryError
from swellframe.plans.batch_steps import to_long_format
from swellframe.session import run_concurrently
from tests.support import NAN, assert_rows, make_df, hours, rows_of
from tests.test_queries import feature, make_requests_df

LAYER = {"container": "features", "coordinates": {"g": "geom"}}
SITES = {"type": "MultiPoint", "coordinates": [[1.2, 1.4], [2.5, 0.9], [40, 40]]}


def box_polygon(*bounds: float) -> dict:
    return Geometry.of_box(bounds).__geo_interface__


@pytest.fixture
def service(spark, store):
    """Return a store with a global grid, a sheared grid, its nodes as stations (degrees and metres) and two layers."""

    def attach(
        datasource_id: str,
        rows: list,
        ddl: str,
        coord_keys: str = "",
        **overrides: object,
    ) -> None:
        properties = {
            "container": "grid",
            "coordinates": dict(zip(coord_keys, coord_keys)),
        } | overrides
        store.attach(Datasource(datasource_id, **properties), make_df(spark, rows, ddl))

    coords = product([0, 6, 12], range(-20, 21, 5), range(0, 360, 10))
    cells = [
        (hours(t), y, x, NAN if x == 30 else t + y + x, (350 + t + x) % 360, "sea")
        for t, y, x in coords
    ]
    circular_schema = {"data_vars": {"heading": {"attrs": {"modulo": 360}}}}
    ddl = "t timestamp_ntz, y double, x double, v double, heading double, kind string"
    attach("globe", cells, ddl, "tyx", schema=circular_schema)

    coords = product([0, 6], range(5), range(4))
    nodes = [
        (hours(t), i, j, i + j / 4, j - i / 8, t + 3 * i + j * j) for t, i, j in coords
    ]
    attach(
        "bent",
        nodes,
        "t timestamp_ntz, i int, j int, x double, y double, v double",
        "tijxy",
    )
    stations = [(t, f"{i}-{j}", x + j * j / 50, y, v) for t, i, j, x, y, v in nodes]
    ddl = "t timestamp_ntz, s string, x double, y double, v double"
    attach("stations", stations, ddl, "tsxy")
    attach("masts", stations, ddl, "tsxy", schema={"attrs": {"crs": 3857}})

    zones = [
        (7, box_polygon(-7, 1, 12, 4)),
        (3, box_polygon(175, -9, 186, 2)),
        (5, SITES),
    ]
    attach(
        "zones",
        [(n, json.dumps(geom)) for n, geom in zones],
        "n int, geom string",
        row_id="n",
        **LAYER,
    )
    attach(
        "nameless", [(json.dumps(geom),) for _, geom in zones], "geom string", **LAYER
    )
    return store


def assert_bulk_matches_individual(service, documents, rejected=()):
    datasource_ids = ["globe", "bent", "stations", "masts", "zones", "nameless"]
    response = service.answer_all(
        make_requests_df(service.spark, [*documents, *(doc for doc, _ in rejected)]),
        datasource_ids,
    )
    statuses = [
        *("ok" for _ in documents),
        *(f"refused: {reason}" for _, reason in rejected),
    ]
    assert_rows(response.queries.select("query_id", "status"), enumerate(statuses))

    def run_single_query(query_id):
        result = service.evaluate(Query.parse(documents[query_id]), hours(24))
        return rows_of(
            to_long_format(
                result,
                result.frame.selectExpr("*", f"{query_id}L AS query_id"),
                result.variables,
            )
        )

    actions = [
        partial(rows_of, response.results),
        *(partial(run_single_query, n) for n in range(len(documents))),
    ]
    results, *expected = run_concurrently(service.spark, *actions)
    for query_id, expected_rows in enumerate(expected):
        assert expected_rows, documents[query_id]
        assert_rows([row for row in results if row[0] == query_id], expected_rows)
    for document, reason in rejected:
        with pytest.raises(QueryError, match=reason):
            service.query(document)


def test_string_variable_uses_nearest_node_and_time(service, any_limits):
    cells = [(hours(t), 0.0, x, f"{t} at {x}") for t, x in product([0, 6], [0, 2])]
    datasource = Datasource(
        "named", container="grid", coordinates={key: key for key in "tyx"}
    )
    service.attach(
        datasource,
        make_df(
            service.spark, cells, "t timestamp_ntz, y double, x double, kind string"
        ),
    )
    sites = {"type": "MultiPoint", "coordinates": [[1, 0], [1.1, 0], [3, 0]]}
    query = {
        "datasource": "named",
        "timefilter": {"type": "series", "times": [hours(4)]},
    }
    sampled_df = service.query(query, geofilter=feature(sites)).select(
        "point_no", "kind"
    )
    assert_rows(sampled_df, enumerate(["6 at 0", "6 at 2", None]))
    assert_rows(service.query(query).select("kind"), [("6 at 0",), ("6 at 2",)])


def test_geofilter_ids_resolve_and_interp_override_applies_to_all_queries(
    spark, service
):
    geometries = [
        ("bay", 4, box_polygon(5, 0, 25, 5)),
        ("bay", 9, box_polygon(41, 9, 42, 10)),
        ("zones", 0, SITES),
        ("void", 0, {}),
    ]
    ddl = "filter_id string, item_id bigint, geom string"
    filters_df = make_df(
        spark, [(*row, json.dumps(geom)) for *row, geom in geometries], ddl
    )
    base_query = {
        "datasource": "globe",
        "variables": ["v"],
        "timefilter": {"times": [None, "2024-02-10"]},
    }
    geofilters = [feature({"id": key}) for key in ("bay", "zones", "void", "nowhere")]
    # Passing the resolution as a string forces a separate plan for that query.
    documents = [
        base_query | {"geofilter": geofilter}
        for geofilter in [*geofilters, feature({"id": "bay"}, resolution="0")]
    ]
    response = service.answer_all(
        make_requests_df(spark, documents), ["globe", "zones"], filters_df, "area"
    )

    assert_rows(response.queries.where("status != 'ok'"), [(3, "unknown_layer", None)])
    expected_bay = [(n, *mean) for n in (0, 4) for mean in (("4", 17.5), ("9", 50.0))]
    expected_zones = [
        (1, "7", (2 * 350 + 7 * 10) / 19 + 2.5),
        (1, "3", (10 * 180 + 190) / 11 - (1.5 * 10 + 5 * 5) / 11),
    ]
    assert_rows(
        response.results.select("result_id", "row_id", "value"),
        expected_bay + expected_zones,
    )
    with pytest.raises(QueryError, match="cubic"):
        service.answer_all(
            make_requests_df(spark, documents), ["globe"], interp="cubic"
        )
