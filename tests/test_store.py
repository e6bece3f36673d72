"""Tests for Store writes, appends, retention, deletion and caching, including interrupted and concurrent writes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest

from swellframe import Box, Catalog, Datasource, Query, Store
from swellframe.errors import (
    AppendRefusedError,
    LeftoverFilesWarning,
    QueryError,
    UnknownDatasourceError,
    WriteError,
)
from swellframe.jobs.tables import read_table
from swellframe.sources.files import Files
from tests.support import NAN, assert_rows, make_df, hours, rows_of


@pytest.fixture
def grid(spark):
    """Return a factory for two-node grids at the given hours; `sent` is each time's index in the input list."""

    def make_grid(steps, hs=1.0, ordered=False):
        rows = [
            (hours(t), -38.0, x, hs, 90.0, n)
            for n, t in enumerate(steps)
            for x in (173.0, 174.0)
        ]
        df = make_df(
            spark,
            rows,
            "time timestamp_ntz, lat double, lon double, hs double, dp double, sent int",
        )
        return df if ordered else df.drop("sent")

    return make_grid


def list_data_files(store: Store) -> set[Path]:
    return set(Path(store.root).rglob("*.parquet"))


def series_at_one_node(store: Store, *variables: str) -> list[tuple]:
    rows = rows_of(
        store.load_datasource("waves").where("lon = 173").select("time", *variables)
    )
    return sorted(
        ((time - hours(0)) / dt.timedelta(hours=1), *values) for time, *values in rows
    )


def test_first_write_infers_missing_metadata(store, grid):
    store.write_datasource("waves", grid([0, 30]), container="grid", tags=["model"])
    entry = Store(store.spark, store.root).get_datasource("waves")
    assert (entry.name, entry.tags, entry.coordinates) == (
        "Waves",
        ["model"],
        {"t": "time", "y": "lat", "x": "lon"},
    )
    assert (entry.bounds, entry.tstart, entry.tend) == (
        Box(173, -38, 174, -38),
        hours(0),
        hours(30),
    )
    assert entry.variables == {"hs": {"dtype": "double"}, "dp": {"dtype": "double"}}
    assert store.write_datasource("forecast", grid([0]), pforecast="P7D").tend is None


def test_pandas_write_preserves_index_and_timestamps(store):
    times = pd.date_range("2024-09-29 02:00", periods=3, freq="h", name="time")
    with pytest.warns(UserWarning, match="no footprint"):
        store.write_datasource(
            "winds", pd.DataFrame({"u10": [1.0, 2.0, 3.0]}, index=times)
        )
    assert_rows(
        store.load_datasource("winds"), zip(times.to_pydatetime(), [1.0, 2.0, 3.0])
    )


@pytest.mark.parametrize(
    ("datasource_id", "arguments", "message"),
    [
        ("Bad id", {}, "lower-case"),
        ("waves", {"coordinates": {"x": "easting"}}, r"\['easting'\]"),
        ("waves", {"append": "time"}, "does not exist"),
        ("waves", {"colour": "blue"}, "no property colour"),
        (
            "waves",
            {"geom": {"type": "Point", "coordinates": [1686592, 5682747]}},
            "WGS84",
        ),
    ],
)
def test_rejected_write_leaves_no_entry_or_files(
    store, grid, datasource_id, arguments, message
):
    with pytest.raises(WriteError, match=message):
        store.write_datasource(datasource_id, grid([0]), **arguments)
    assert datasource_id not in store and not list_data_files(store)


def test_metadata_only_write_reprojects_footprint(store):
    entry = store.write_datasource(
        "site",
        geom={"type": "Point", "coordinates": [1686592, 5682747]},
        crs="EPSG:2193",
    )
    assert entry.geom.positions[0] == pytest.approx(
        (174, -39), abs=1e-4
    ) and entry.attributes == {"crs": 2193}
    with pytest.warns(UserWarning, match="No data found"):
        store.load_datasource("site")


def test_empty_dataframe_is_stored_and_accepts_appends(store, grid):
    store.write_datasource(
        "waves", grid([0]).repartition(2).where("rand() > 2"), container="grid"
    )
    with pytest.warns(UserWarning, match="No data found"):
        assert store.load_datasource("waves").columns == grid([]).columns
    for steps in ([], [3]):
        store.write_datasource("waves", grid(steps), append="time")
    assert series_at_one_node(store) == [(3,)]


def test_update_metadata_ignores_driver_and_schema_changes(store, grid):
    before = store.write_datasource("waves", grid([0]))
    with pytest.warns(UserWarning, match="'driver' of a datasource cannot be changed"):
        after = store.update_metadata(
            "waves", name="Renamed", driver="other", schema={}
        )
    assert after == before.changed(name="Renamed")


@pytest.mark.parametrize(
    ("stored", "new", "verdict"),
    [
        ([1, 2, 3, 4, 5, 6], [3, 4, 5, 6, 7], "accepted"),
        ([1, 2, 3, 4, 5, 6], [3, 4], "accepted"),
        ([1, 2, 5, 6], [3, 4], "accepted"),
        ([1, 2, 3, 4, 5, 6], [3, 3.5, 4], "mismatch"),
        ([5, 6, 7], [3, 4, 5], "mismatch"),
        ([1, 2, 3, 4, 5, 6], [2, 5], "too_short"),
        ([1, 2, 3, 4, 5], [3, 5, 4, 6], "not_monotonic"),
    ],
)
def test_append_replaces_overlap_or_is_rejected_atomically(
    store, grid, stored, new, verdict
):
    store.write_datasource("waves", grid(stored), container="grid")
    try:
        store.write_datasource(
            "waves",
            grid(new, hs=NAN, ordered=True).drop("dp"),
            append="time",
            order="sent",
        )
    except AppendRefusedError as error:
        assert error.verdict == verdict
        new = []
    else:
        assert verdict == "accepted"
    expected = [
        (t, None if t in new else 1.0, 90.0 if t in stored else None)
        for t in sorted({*stored, *new})
    ]
    assert series_at_one_node(store, "hs", "dp") == expected


def test_append_rewrites_only_affected_partitions(store, grid):
    store.write_datasource("waves", grid([0, 24, 48]), container="grid", period="day")
    files_before = set(store.load_datasource("waves").inputFiles())
    store.write_datasource("waves", grid([48, 72], hs=2.0), append="time")
    assert len(files_before & set(store.load_datasource("waves").inputFiles())) == 2
    assert (
        len(
            store.query(
                datasource="waves", timefilter={"times": [hours(50), None]}
            ).inputFiles()
        )
        == 2
    )
    with pytest.raises(WriteError, match="Cannot append along 'hs'"):
        store.write_datasource("waves", grid([96]), append="hs")


def test_append_handles_each_series_independently(spark, store):
    def make_readings(*rows):
        return make_df(
            spark,
            [(site, hours(t), v) for site, t, v in rows],
            "site string, time timestamp_ntz, v int",
        )

    store.write_datasource(
        "winds", make_readings(("a", 1, 0), ("a", 2, 0), ("b", 2.5, 0), (None, 2, 0))
    )
    store.write_datasource(
        "winds", make_readings(("a", 2, 1), ("a", 3, 1), (None, 2, 1)), append="time"
    )
    expected_df = make_readings(
        ("a", 1, 0), ("a", 2, 1), ("a", 3, 1), ("b", 2.5, 0), (None, 2, 1)
    )
    assert_rows(store.load_datasource("winds"), rows_of(expected_df))


def test_append_upserts_corrected_position_unless_position_is_series_key(spark, store):
    def make_readings(*rows):
        return make_df(
            spark,
            [(hours(t), x, 0.0) for t, x in rows],
            "time timestamp_ntz, lon double, lat double",
        )

    store.write_datasource("ship", make_readings((0, 170.0), (1, 171.0)))
    store.write_datasource("ship", make_readings((1, 171.5), (2, 172.0)), append="time")
    assert_rows(
        store.load_datasource("ship").select("lon"), [(170.0,), (171.5,), (172.0,)]
    )
    store.write_datasource(
        "ship", make_readings((2, 100.0)), append="time", series=["lon", "lat"]
    )
    assert store.load_datasource("ship").count() == 4


def test_append_series_rejects_only_mismatched_series_and_is_idempotent(spark, store):
    def make_readings(*rows):
        return make_df(
            spark,
            [(site, hours(t), v) for site, t, v in rows],
            "site string, time timestamp_ntz, v int",
        )

    batch = make_readings(
        ("a", 2, 1), ("a", 3, 1), ("b", 1, 1), ("b", 3, 1), ("c", 0, 1)
    )
    with pytest.raises(UnknownDatasourceError):
        store.append_series("winds", batch, "time")
    store.write_datasource("winds", make_readings(("a", 2, 0), ("b", 2, 0)))
    for _ in range(2):
        assert_rows(
            store.append_series("winds", batch, "time").drop("reason"),
            [("b", "mismatch")],
        )
        expected_df = make_readings(("a", 2, 1), ("a", 3, 1), ("b", 2, 0), ("c", 0, 1))
        assert_rows(store.load_datasource("winds"), rows_of(expected_df))
    assert store.quarantine("winds").read().where("reason IS NOT NULL").count() == 1


def test_point_query_on_reopened_store_prunes_partitions(store, grid):
    store.write_datasource("waves", grid([0, 24]), container="grid")
    store.write_datasource(
        "waves", grid([48], hs=3.0).replace(174.0, 173.5, "lon"), append="time"
    )
    # Corrupt the other daily partitions to verify that they are never read.
    for path in list_data_files(store):
        if path.parent.name.endswith(("0211", "0212")):
            path.write_text("damaged")
    points = {
        "type": "feature",
        "geom": {"type": "MultiPoint", "coordinates": [[173, -38], [173.25, -38]]},
    }
    reopened_store = Store(store.spark, store.root)
    result_df = reopened_store.query(
        datasource="waves", geofilter=points, timefilter={"times": [None, hours(1)]}
    )
    assert_rows(result_df.select("point_no", "hs"), [(0, 1.0), (1, None)])


def test_batch_writes_are_idempotent(store, grid):
    for batch_id in (0, 1, 1, 0):
        store.write_datasource("waves", grid([batch_id]), batch=("intake", batch_id))
    assert series_at_one_node(store) == [(0,), (1,)]


@pytest.fixture
def cycle(grid):
    def make_cycle(issued, steps):
        df = grid(steps, hs=float(issued), ordered=True)
        return df.selectExpr(
            "*", f"TIMESTAMP_NTZ '{hours(issued)}' AS issued"
        ).withColumnRenamed("sent", "step_no")

    return make_cycle


def test_cycle_is_validated_across_batches_and_late_rows_are_quarantined(
    store, grid, cycle
):
    store.write_datasource("waves", grid([0, 6, 12]), container="grid")
    valid_df = cycle(2, [0, 6, 12])
    invalid_df = cycle(3, [12, 30, 18])
    batches = [
        valid_df.where("step_no != 1"),
        valid_df.where("step_no = 1"),
        invalid_df.where("step_no < 2"),
    ]
    for batch in [*batches, invalid_df.where("step_no = 2"), cycle(1, [0])]:
        Store(store.spark, store.root).append_cycles("waves", batch, "time")
    assert series_at_one_node(store, "hs") == [(0, 2), (6, 2), (12, 2)]
    rejected_df = store.quarantine("waves").read().select("issued", "verdict")
    assert_rows(rejected_df, [(hours(3), "not_monotonic"), (hours(1), "late")])


def test_append_cycles_is_idempotent_and_quarantines_rejected_cycles(
    store, grid, cycle
):
    cycles = cycle(2, [6, 12]).union(cycle(3, [9, 12])).union(cycle(4, [12, 18]))
    with pytest.raises(UnknownDatasourceError):
        store.append_cycles("waves", cycles, along="time")
    store.write_datasource("waves", grid([0, 6]), container="grid")
    verdicts = store.append_cycles("waves", cycles, "time").select("issued", "verdict")
    assert_rows(
        verdicts,
        [(hours(2), "accepted"), (hours(3), "mismatch"), (hours(4), "accepted")],
    )
    assert (
        Store(store.spark, store.root).append_cycles("waves", cycles, "time").isEmpty()
    )
    assert series_at_one_node(store, "hs") == [(0, 1), (6, 2), (12, 4), (18, 4)]
    assert_rows(
        store.quarantine("waves").read().select("issued", "verdict"),
        [(hours(3), "mismatch")],
    )
    assert store.delete_datasource("waves") and not list_data_files(store)


def test_groups_are_written_loaded_and_replaced_independently(store, grid):
    for group, hour in (("cycle/001", 1.0), ("cycle/002", 2.0), ("cycle/002", 3.0)):
        store.write_datasource("waves", grid([hour]), container="grid", group=group)
    store.write_datasource(
        "waves", grid([1, 5], hs=4.0), append="time", group="cycle/001"
    )
    assert series_at_one_node(store, "group_name", "hs") == [
        (1, "cycle/001", 4),
        (3, "cycle/002", 1),
        (5, "cycle/001", 4),
    ]
    assert store.load_datasource("waves", {"group": "cycle/002"}).count() == 2


def test_failure_before_commit_preserves_existing_data(store, grid, monkeypatch):
    store.write_datasource("waves", grid([0]), name="Kept")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Files, "publish_text", lambda *_: 1 / 0)
        store.write_datasource("waves", grid([24]), overwrite=True)
    assert series_at_one_node(Store(store.spark, store.root)) == [(0,)]
    entry = store.write_datasource(
        "waves", store.load_datasource("waves").drop("dp"), overwrite=True
    )
    assert (
        entry.name,
        list(entry.variables),
        store.vacuum("waves"),
        len(list_data_files(store)),
    ) == ("Kept", ["hs"], [], 1)


def test_conflicting_concurrent_commit_is_rejected(store, grid):
    store.write_datasource("waves", grid([0]))
    stale_writer = Store(store.spark, store.root).stored("waves")
    staged = stale_writer.stage(grid([2]))
    store.write_datasource("waves", grid([1]), append=True)
    with pytest.raises(WriteError, match="Another writer"):
        stale_writer.commit(staged)
    assert series_at_one_node(store) == [(0,), (1,)]


def test_retention_removes_rows_and_their_files(store, grid):
    store.write_datasource(
        "waves",
        grid([0, 29, 30, 60, 61, 99]),
        period="day",
        parchive="P1D",
        pforecast="PT6H",
    )
    for _ in range(2):
        store.apply_retention("waves", now=hours(54))
        assert (
            series_at_one_node(store) == [(30,), (60,)]
            and len(list_data_files(store)) == 2
        )


def test_deletion_removes_only_files_written_by_current_run(store, grid):
    store.write_datasource("waves", grid([0]), expires="2024-03-01")
    store.write_datasource("lasting", expires="2024-03-02")
    reopened_store = Store(store.spark, store.root, store.clock)
    reopened_store.write_datasource("waves", grid([24]), append=True)
    with pytest.warns(LeftoverFilesWarning) as caught:
        expired_ids, leftovers = reopened_store.expire()
    assert (
        expired_ids == ["waves"]
        and "waves" not in store
        and reopened_store.get_catalog().ids == ["lasting"]
    )
    assert caught.pop(LeftoverFilesWarning).message.folders == leftovers
    assert (
        reopened_store.vacuum("waves")
        == leftovers
        == [str(path.parent) for path in list_data_files(store)]
        != []
    )
    assert store.vacuum("waves") == [] and not list_data_files(store)


def test_external_files_are_read_with_path_parameters(store, grid, tmp_path):
    grid([0]).write.parquet(str(tmp_path / "member-1"))
    args = {"path": str(tmp_path / "member-$member")}
    store.write_datasource(
        "outside", driver="files", args=args, parameters={"member": 0}
    )
    assert store.query(datasource="outside", parameters={"member": 1}).count() == 2
    with pytest.raises(QueryError, match="lead out"):
        store.load_datasource("outside", {"member": "1/../.."})
    with pytest.raises(WriteError, match="only read"):
        store.write_datasource("outside", grid([0]))
    assert store.delete_datasource("outside") and (tmp_path / "member-1").exists()


def test_catalog_searches_loads_and_queries_datasources(store, grid):
    store.write_datasource(
        "waves", grid([0, 30]), container="grid", tags=["Swell"], info={"a": [1]}
    )
    store.attach(Datasource("winds", parchive="P1D"), grid([0]))
    searches = [
        {"search": "SWELL"},
        {"timefilter": [None, "-P2D"]},
        {"geofilter": [173.5, -39, -170, -37]},
        {"limit": 1},
    ]
    assert [store.get_catalog(**search).ids for search in searches] == [["waves"]] * 4
    catalog = store.get_catalog("wa")
    assert (
        len(catalog) == 1 and "winds" not in catalog and "Waves [waves]" in str(catalog)
    )
    assert list(catalog) == [catalog["waves"]] == [store.get_datasource("waves")]
    assert (
        catalog.load("waves").count() == 4
        and catalog.query({"datasource": "waves", "limit": 1}).count() == 1
    )
    with pytest.raises(IndexError):
        catalog.query({"datasource": "winds"})


def test_catalog_returns_none_for_invalid_entry(spark, store, awkward_tables):
    assert (
        Catalog(read_table(spark, awkward_tables, "datasources"), store)["Upper"]
        is None
    )


def test_relative_time_queries_are_cached_per_reference_time(store, grid):
    store.attach(Datasource("waves", coordinates={"t": "time"}), grid([0, 48]))
    for now in (hours(1), hours(49)):
        last_day = store.query(
            datasource="waves",
            timefilter={"times": ["-P1D", "PT0S"]},
            cache_timeout=600,
            now=now,
        )
        assert_rows(
            last_day.select("time").distinct(), [(now - dt.timedelta(hours=1),)]
        )


def test_cache_skips_expired_and_corrupt_entries(spark, grid, tmp_path):
    now, query = hours(0), Query(datasource="waves")
    store = Store(spark, str(tmp_path), clock=lambda: now)
    store.attach(Datasource("waves"), grid([0]).coalesce(1))
    assert [store.answer(query, 3600).from_cache for _ in range(2)] == [False, True]
    (expired_file,), now = list_data_files(store), hours(1.01)
    assert not store.answer(query, 3600).from_cache and not expired_file.exists()

    # Simulate corruption of the cached Parquet result, then of its JSON metadata.
    for pattern in ("*.parquet", "*.json"):
        max(tmp_path.rglob(pattern)).write_text("damaged")
        reopened_store = Store(spark, store.root, store.clock)
        reopened_store.attach(Datasource("waves"), grid([0]))
        df, from_cache = reopened_store.answer(query, 3600)
        assert not from_cache and df.count() == 2
