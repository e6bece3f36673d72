"""Tests for spatial clustering of stored data."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from swellframe import Store
from swellframe.errors import WriteError
from swellframe.functions.curves import CURVE_BITS, hilbert_steps
from swellframe.jobs.storing import cluster_store_by_place
from swellframe.jobs.tables import READINGS_PROPERTIES, read_table
from swellframe.operators.columns import named
from swellframe.sources.versioned import VersionedTable
from tests.brute_force import is_valid_position
from tests.support import (
    assert_rows,
    hours,
    rows_of,
    count_scanned_rows,
    read_table_rows,
)

TRIANGLE = {
    "type": "Polygon",
    "coordinates": [[[-175, -40], [-172, -40], [-175, -38], [-175, -40]]],
}


@pytest.fixture
def readings(spark):
    """Return readings spanning the antimeridian in both longitude conventions, with a third from a single buoy."""
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS obs_id",
        "IF(id % 3 = 0, 0, id % 1999) AS station_id",
        f"timestampadd(MINUTE, int(id DIV 2), TIMESTAMP_NTZ '{hours(0)}') AS time_utc",
        "160 + pmod(hash(station_id), 4000) / 100D AS east",
        "IF(east > 180 AND id % 2 = 0, east - 360, east) AS longitude",
        "IF(id % 500 = 1, double('nan'), pmod(hash(station_id, 1), 2000) / 100D - 50) AS latitude",
    )


@pytest.mark.parametrize("shift", [0, CURVE_BITS - 6])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, shift):
    cells_df = spark.range(64 * 64).selectExpr("id % 64 AS x", "id DIV 64 AS y")
    steps = hilbert_steps(f"shiftleft(x, {shift})", f"shiftleft(y, {shift})", "place")
    path = np.array(
        sorted(
            rows_of(cells_df.selectExpr("*", *named(steps)).select("place", "x", "y"))
        )
    )
    assert (path[:, 0] >> 2 * shift).tolist() == list(range(64 * 64))
    assert set(np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1)) == {1}


def test_clustering_preserves_rows_with_locality_close_to_strip_partitioning(
    spark, data_dir
):
    clustered_df = cluster_store_by_place(spark, data_dir)
    rows = rows_of(clustered_df)
    input_rows = [
        tuple(row[name] for name in clustered_df.columns[:-1])
        for row in read_table_rows(data_dir, "observations")
    ]
    assert_rows([row[:-1] for row in rows], input_rows)
    assert len({row[-1] for row in rows}) <= 64

    keys, x, y, block_ids = np.array(
        [
            (row[0], row[3] % 360, row[4], row[6])
            for row in rows
            if is_valid_position(*row[3:5])
        ]
    ).T
    strips = np.array_split(np.lexsort((keys, y, x)), 8)
    baseline_blocks = [
        part
        for strip in strips
        for part in np.array_split(
            strip[np.lexsort((keys[strip], x[strip], y[strip]))], 8
        )
    ]

    def layout_cost(blocks):
        return sum(
            len(indices) * (np.ptp(x[indices]) + 1) * (np.ptp(y[indices]) + 1)
            for indices in blocks
        )

    assert layout_cost(
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    ) <= 3 * layout_cost(baseline_blocks)


def test_clustering_prunes_files_without_changing_query_results(store, readings):
    datasource = store.write_datasource(
        "readings", readings, batch=("feed", 3), period="month", **READINGS_PROPERTIES
    )
    geometries = [
        [184, -41, 187, -39],
        [-176, -41, -173, -39],
        [179, -36, -179, -33],
        TRIANGLE,
    ]
    before = [
        rows_of(store.query(datasource="readings", geofilter={"geom": geom}))
        for geom in geometries
    ]
    assert store.cluster_by_place("readings") == []
    assert store.get_datasource("readings") == datasource and store.stored(
        "readings"
    ).has_reached({"batch:feed": 3})
    assert len(list(Path(store.root).rglob("*.parquet"))) == 64
    assert (
        store.stored("readings")
        .read_with_blocks()
        .groupBy("block_no")
        .count()
        .where("count > 2000")
        .isEmpty()
    )
    for geom, expected in zip(geometries, before):
        result_df = store.query(datasource="readings", geofilter={"geom": geom})
        assert 0 < len(expected) <= count_scanned_rows(result_df) < 6000
        assert_rows(result_df, expected)


def test_layout_survives_later_writes_and_failed_clustering(
    store, readings, monkeypatch
):
    store.write_datasource(
        "readings",
        readings.where("obs_id < 40000"),
        parchive="P15D",
        period="year",
        **READINGS_PROPERTIES,
    )
    original_files = store.load_datasource("readings").inputFiles()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(VersionedTable, "commit", lambda *_, **__: 1 / 0)
        store.cluster_by_place("readings", least_blocks=4)
    assert (
        Store(store.spark, store.root).load_datasource("readings").inputFiles()
        == original_files
    )

    store.cluster_by_place("readings", rows_per_block=5000, least_blocks=1)
    store.write_datasource("readings", readings.where("obs_id >= 40000"), append=True)
    store.apply_retention("readings")
    expected_df = readings.where(
        f"time_utc >= '{hours(120)}' AND east BETWEEN 175 AND 185 AND latitude BETWEEN -45 AND -40"
    )
    assert_rows(
        store.query(datasource="readings", geofilter={"geom": [175, -45, -175, -40]}),
        rows_of(expected_df),
    )


def test_projected_grid_can_be_sampled_after_clustering(spark, store, given_tables):
    store.write_datasource(
        "seabed",
        read_table(spark, given_tables, "survey_raster"),
        container="grid",
        crs=2193,
    )
    geometries = [
        [1_750_000, 5_920_000, 1_754_000, 5_924_000],
        {"type": "Point", "coordinates": [1_760_100, 5_930_700]},
    ]
    before = [
        rows_of(store.query(datasource="seabed", geofilter={"geom": geom}))
        for geom in geometries
    ]
    store.cluster_by_place("seabed")
    after = [
        store.query(datasource="seabed", geofilter={"geom": geom})
        for geom in geometries
    ]
    assert count_scanned_rows(after[0]) < store.load_datasource("seabed").count() / 8
    for result_df, expected in zip(after, before):
        assert_rows(result_df, expected)


def test_clustering_rejects_datasource_without_coordinates(spark, store):
    store.write_datasource("numbers", spark.range(3))
    with pytest.raises(WriteError, match="no stored rows with x and y"):
        store.cluster_by_place("numbers")
