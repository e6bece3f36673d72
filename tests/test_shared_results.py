"""Tests that queries without a geofilter share result rows during execution and in storage."""

from __future__ import annotations

from itertools import product

import pyarrow.parquet as pq
import pytest

from swellframe import Datasource, Query
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import union_all
from swellframe.plans.batch_steps import to_long_format
from tests.support import NAN, assert_rows, make_df, hours, rows_of
from tests.test_queries import SERIES_TIME_FILTER, make_requests_df
from tests.workload import workload

TIMES = [None, *(hours(n / 8) for n in range(200))]
READINGS = [
    (n, t, s, z, NAN if n % 7 == 0 else n / 4, None if s else f"w{n % 3}")
    for n, (t, s, z) in enumerate(product(TIMES, range(3), [1.0, 5.0, NAN]))
]
SUMMARY_AGGREGATES = {
    "n_rows": "count(1)",
    "n_values": "count(value) + count(text)",
    "value_min": "min(value)",
    "value_mean": "avg(value)",
    "value_max": "max(value)",
    "first_time": "min(time_utc)",
    "last_time": "max(time_utc)",
}


@pytest.fixture
def service(spark, store):
    entry = Datasource("buoys", coordinates=dict(zip("tsz", "tsz")), row_id="n")
    store.attach(
        entry,
        make_df(
            spark,
            READINGS,
            "n int, t timestamp_ntz, s int, z double, v double, w string",
        ),
    )
    return store


def time_range_filter(*hour_bounds: float | None) -> dict:
    return {
        "timefilter": {
            "times": [
                None if bound is None else hours(bound).isoformat()
                for bound in hour_bounds
            ]
        }
    }


def run_bulk_and_individual(service, query_specs):
    documents = [{"datasource": "buoys"} | spec for spec in query_specs]
    individual_dfs = []
    for n, document in enumerate(documents):
        result = service.evaluate(Query.parse(document), hours(24))
        individual_dfs.append(
            to_long_format(
                result,
                result.frame.selectExpr("*", f"{n}L AS query_id"),
                result.variables,
            )
        )
    return service.answer_all(
        make_requests_df(service.spark, documents), ["buoys"]
    ), union_all(individual_dfs)


def test_series_filters_and_limits_avoid_per_query_shuffles(spark, service):
    filters = [
        SERIES_TIME_FILTER
        | {"times": [*SERIES_TIME_FILTER["times"], f"-PT{n * 50}M", "-PT9H"]}
        for n in range(6)
    ]
    specs = [
        {"timefilter": time_filter, "variables": [[], ["v"], ["w"]][n % 3]}
        for n, time_filter in enumerate(filters)
    ]
    specs[0] |= {
        "coordfilter": [{"coord": "s", "values": [1]}],
        "levelfilter": {"levels": [2, None]},
    }
    with workload(spark) as metrics:
        bulk, expected_df = run_bulk_and_individual(
            service, [*specs, *({"limit": n} for n in (0, 5, 9, 10, 81, 82))]
        )
        results = rows_of(bulk.results)
    assert_rows(results, rows_of(expected_df))
    assert max(metrics.shuffles) <= len(READINGS)
