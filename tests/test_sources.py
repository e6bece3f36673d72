"""Tests for file listings, uploads, chunk stores, array files and the bulk registry."""

from __future__ import annotations

import gzip
import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from swellframe import Datasource, Registry
from swellframe.catalog.entries import describe_entry, build_field_report
from swellframe.errors import (
    FormatError,
    LeftoverFilesWarning,
    UnknownDatasourceError,
    WriteError,
)
from swellframe.jobs import interpolation, queries, write_log
from swellframe.jobs.tables import GRID_CELL_KEYS, NOW, read_table
from swellframe.operators.columns import nan_to_null, with_columns
from swellframe.operators.series_log import get_last_written_readings
from swellframe.plans.documents import validate_documents
from swellframe.sources.arrays.importing import import_arrays, read_arrays
from swellframe.sources.arrays.zarr import write_zarr
from swellframe.sources.chunk_store import ChunkStore
from swellframe.sources.listing import build_folder_inventory, list_objects
from swellframe.sources.results import load_workspace_results, save_workspace_results
from swellframe.sources.uploads import ingest_csv_series, ingest_features, read_uploads
from tests import brute_force
from tests.support import (
    assert_rows,
    make_df,
    hours,
    get_physical_plan,
    rows_of,
    read_table_rows,
)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_list_objects_supports_local_folder_inventory(spark, tmp_path):
    root = write_files(
        tmp_path / "my files",
        {"a/wave 1.nc": bytes(1280), "a/b/wave_2.nc": b"x", "a/b/wave_x.nc": b"x"},
    )
    inventory = build_folder_inventory(spark, root)
    columns = ["object_name", "size_text", "total_objects", "total_bytes"]
    assert_rows(
        list_objects(inventory, "a").select(*columns),
        [("a/b/", None, 2, 1280), ("a/wave 1.nc", "1.2 KiB", 2, 1280)],
    )
    recursive_listing = list_objects(
        inventory, "/a/", recursive=True, pattern="wave?[!a-z].*", limit=1
    )
    assert_rows(recursive_listing.select(*columns), [("a/b/wave_2.nc", "1 B", 1, 1)])
    assert list_objects(inventory, "a", name_prefix="tide").isEmpty()
    for list_missing in (
        lambda: list_objects(inventory, "a/c"),
        lambda: build_folder_inventory(spark, f"{root}/c"),
    ):
        with pytest.raises(FileNotFoundError, match="Nothing lies under"):
            list_missing()


def test_inventory_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "wave_a.nc": b"x",
        "wave_empty.nc": b"",
        "_old/wave_b.nc": b"xy",
        "s.zarr/v/.zarray": b"{}",
    }
    inventory = build_folder_inventory(spark, write_files(tmp_path, files)).where(
        "modified IS NOT NULL"
    )
    assert_rows(
        inventory.drop("modified"),
        [(name, len(content)) for name, content in files.items()],
    )


def test_csv_ingestion_is_idempotent_and_quarantines_invalid_lines(
    spark, store, tmp_path
):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": b"time,u\r\n2024-02-10,1\r\nsoon,2\r\n", "b.csv": b"when,u\n"},
    )
    for _ in range(2):
        ingest_csv_series(store, "winds", read_uploads(spark, folder), ["u"])
        write_files(
            tmp_path / "in", {"c.csv": b"time,u\n2024-02-10T02:00:00+01:00,3\n"}
        )
    assert_rows(
        store.load_datasource("winds").select("time_utc", "u"),
        [(hours(0), 1.0), (hours(1), 3.0)],
    )
    rejected_df = store.quarantine("winds").read().select("line_no", "line", "reason")
    assert_rows(rejected_df, [(3, "soon,2", "bad_time"), (1, "when,u", "wrong_header")])


def test_feature_ingestion_enables_bbox_pushdown_and_quarantines_invalid_features(
    spark, store, awkward_tables
):
    features = read_table(spark, awkward_tables, "features")
    ingest_features(store, "stored", features, "geom")
    rejected_df = store.quarantine("stored").read()
    assert (
        rejected_df.count() + store.load_datasource("stored").count()
        == features.count()
    )
    reasons = {
        "missing",
        "malformed",
        "unsupported_type",
        "empty",
        "short_ring",
        "invalid_position",
        "unclosed_ring",
    }
    assert {row.reason for row in rejected_df.collect()} == reasons

    store.attach(
        Datasource("uploaded", container="features", coordinates={"g": "geom"}),
        features,
    )
    stored_df, uploaded_df = (
        store.query(datasource=key, geofilter={"geom": [179, -43, -178, -40]})
        for key in ("stored", "uploaded")
    )
    assert "LessThanOrEqual(ymin,-40.0)" in get_physical_plan(stored_df)
    assert_rows(stored_df.select(features.columns), rows_of(uploaded_df))


def test_chunk_store_round_trips_non_null_cells(spark, awkward_tables, tmp_path):
    grid = read_table(spark, awkward_tables, "wave_grid")
    chunk_store = ChunkStore(spark, str(tmp_path / "chunks"))
    chunk_store.write(grid, GRID_CELL_KEYS, "hs", (5, 4, 3))
    assert chunk_store.description()["shape"] == [26, 6, 11]
    assert_rows(
        chunk_store.cells(),
        rows_of(grid.select(*GRID_CELL_KEYS, "hs").dropna()),
        tolerance=0,
    )


def test_grid_round_trips_through_zarr_as_datasource(
    spark, store, awkward_tables, tmp_path
):
    grid = read_table(spark, awkward_tables, "wave_grid").select(
        *GRID_CELL_KEYS, "dp", "hs"
    )
    path = str(tmp_path / "waves.zarr")
    write_zarr(grid, path, GRID_CELL_KEYS, ["dp", "hs"], (20, 4, 8))
    entry = import_arrays(store, "waves", path, period="year")
    assert entry.coordinates == {"t": "time_utc", "y": "latitude", "x": "longitude"}
    has_value = "dp IS NOT NULL OR hs IS NOT NULL"
    assert_rows(
        store.load_datasource("waves").where(has_value),
        rows_of(nan_to_null(grid, ["dp", "hs"]).where(has_value)),
    )
    with pytest.raises(WriteError, match="already exists"):
        write_zarr(grid, path, GRID_CELL_KEYS, ["hs"], (1, 1, 1))


def test_reads_zarr_v3(spark, tmp_path):
    metadata = {
        "shape": [3],
        "data_type": "int16",
        "dimension_names": ["site"],
        "chunk_grid": {"name": "regular", "configuration": {"chunk_shape": [2]}},
        "chunk_key_encoding": {"name": "default"},
        "codecs": [
            {"name": "bytes", "configuration": {"endian": "big"}},
            {"name": "gzip"},
        ],
        "attributes": {"scale_factor": 0.5, "_FillValue": -1},
    }
    chunks = {
        f"s.zarr/v/c/{n}": gzip.compress(struct.pack(">2h", *pair))
        for n, pair in enumerate([(3, -1), (8, 99)])
    }
    folder = write_files(
        tmp_path, {"s.zarr/v/zarr.json": json.dumps(metadata).encode(), **chunks}
    )
    assert_rows(read_arrays(spark, folder).frame, [(0, 1.5), (1, None), (2, 4.0)])

    (tmp_path / "s.zarr/v/zarr.json").write_text(
        json.dumps(metadata | {"fill_value": 0, "shape": [5]})
    )
    assert_rows(
        read_arrays(spark, folder).frame.where("site > 2"), [(3, 49.5), (4, 0.0)]
    )

    # Simulate a second store with conflicting values, then a truncated chunk.
    second_store_files = {"t.zarr/v/zarr.json": json.dumps(metadata).encode()}
    for content, expected_error in (
        (bytes(4), "hold different values"),
        (bytes(2), "does not have the size"),
    ):
        write_files(
            tmp_path, second_store_files | {"t.zarr/v/c/0": gzip.compress(content)}
        )
        with pytest.raises(PySparkException, match=expected_error):
            read_arrays(spark, folder).frame.collect()


def test_reads_netcdf_spec_example_file(spark, tmp_path):
    netcdf_bytes = bytes.fromhex(
        "43444601 00000000 0000000a 00000001 00000003 64696d00 00000005 00000000 00000000 0000000b 00000001 00000002"
        "76780000 00000001 00000000 00000000 00000000 00000003 0000000c 00000050 00030001 00040001 00058001"
    )
    grid = read_arrays(
        spark, write_files(tmp_path, {"deep/tiny.nc": netcdf_bytes})
    ).frame
    assert grid.columns == ["dim", "vx"]
    assert_rows(grid, enumerate([3.0, 1.0, 4.0, 1.0, 5.0]))
    with pytest.raises(FormatError):
        read_arrays(spark, str(tmp_path), variables=["absent"])


def test_reads_tiled_interleaved_geotiff_with_predictor(spark, tmp_path):
    image = np.arange(2 * 4 * 2, dtype=">u2").reshape(2, 4, 2) ** 2
    tiles = [
        zlib.compress(np.diff(tile, axis=1, prepend=0).astype(">u2").tobytes())
        for tile in np.split(image, 2, axis=1)
    ]
    georef = struct.pack(">9d", 0.5, 0.25, 0, 0, 0, 0, 170, -40, 0)
    offset = 8 + len(georef)
    lengths = list(map(len, tiles))
    short_tags = {
        256: [3],
        257: [2],
        258: [16, 16],
        259: [8],
        277: [2],
        317: [2],
        322: [2],
        323: [2],
    }
    short_tags |= {324: [offset, offset + lengths[0]], 325: lengths}
    entries = [
        struct.pack(">HHI2H", tag, 3, len(values), *[*values, 0][:2])
        for tag, values in short_tags.items()
    ]
    entries += [
        struct.pack(">HHII", 33550, 12, 3, 8),
        struct.pack(">HHII", 33922, 12, 6, 32),
    ]
    parts = [
        b"MM\0*",
        struct.pack(">I", offset + sum(lengths)),
        georef,
        *tiles,
        struct.pack(">H", len(entries)),
        *entries,
    ]
    pixels = read_arrays(
        spark, write_files(tmp_path, {"a.tif": b"".join(parts) + bytes(4)})
    ).frame
    expected = [
        (-40.125 - r / 4, 170.25 + c / 2, b + 1, float(value))
        for (r, c, b), value in np.ndenumerate(image[:, :3])
    ]
    assert_rows(pixels, expected)


def test_registry_replays_idempotently_and_loads_series_by_id(
    spark, awkward_tables, tmp_path
):
    requests = read_table(spark, awkward_tables, "write_requests")
    verdicts, readings = brute_force.replay(
        read_table_rows(awkward_tables, "write_requests")
    )
    for num_buckets in (3, 99):
        registry = Registry(spark, str(tmp_path), num_buckets)
        registry.replay(requests)
    assert_rows(
        registry.load("series-0").drop("x", "y"),
        [row for row in readings if row[0] == "series-0"],
    )
    expected_rejections = [
        row[:3] for row in verdicts if row[2] not in ("accepted", "bad_id")
    ]
    assert_rows(
        registry.refusals.read().where("reason != 'bad_id'"), expected_rejections
    )


def test_registry_register_update_and_delete(spark, awkward_tables, tmp_path):
    catalog, requests = (
        read_table(spark, awkward_tables, name)
        for name in ("datasources", "write_requests")
    )
    registry = Registry(spark, str(tmp_path))
    registry.seed(catalog, get_last_written_readings(requests))
    with pytest.warns(UserWarning, match="new entries have no footprint"):
        changed_df = registry.register(
            requests.where("geom IS NULL OR datasource_id != 'newer'")
        )
    unchanged_df = catalog.join(changed_df, "datasource_id", "left_anti")
    assert unchanged_df.exceptAll(registry.entries.read()).isEmpty()
    stored_crs_df = registry.entries.read().selectExpr(
        "datasource_id", "int(get_json_object(dataschema, '$.attrs.crs')) AS crs"
    )
    assert_rows(
        stored_crs_df.dropna(),
        rows_of(changed_df.select("datasource_id", "crs_stamp").dropna()),
    )
    with pytest.warns(UserWarning, match="cannot be updated"):
        registry.update(requests)
    assert {"bad_id", "unsupported_crs", "name_too_long"} <= {
        row.reason for row in registry.refusals.read().collect()
    }

    registry.delete(requests.where("datasource_id != 'series-0'"))
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "readings" / "data")
    )
    assert {row.datasource_id for row in on_disk_df.collect()} == {"series-0"}


def test_sweep_is_idempotent_and_reports_leftover_files_from_earlier_runs(
    spark, awkward_tables, tmp_path
):
    catalog, requests = (
        read_table(spark, awkward_tables, name)
        for name in ("datasources", "write_requests")
    )
    Registry(spark, str(tmp_path)).seed(catalog, get_last_written_readings(requests))
    with pytest.warns(LeftoverFilesWarning):
        first, second = (
            Registry(spark, str(tmp_path)).sweep(hours(480)) for _ in range(2)
        )
    assert not first.report.where("status = 'expired'").isEmpty() and first.leftovers
    assert second.report.where("status = 'expired' OR n_removed > 0").isEmpty()


def test_sweep_rewrites_only_partitions_with_expired_readings(
    spark, awkward_tables, tmp_path
):
    entry = read_table(spark, awkward_tables, "datasources").where(
        "datasource_id = 'series-0'"
    )
    entry = with_columns(
        entry,
        {
            "parchive": "'P100D'",
            "pforecast": "string(NULL)",
            "expires": "nullif(expires, expires)",
        },
    )
    daily_rows = [("series-0", hours(-24 * n)) for n in range(200)]
    registry = Registry(spark, str(tmp_path))
    registry.seed(
        entry,
        make_df(spark, daily_rows, "datasource_id string, time_utc timestamp_ntz"),
    )
    files_before = set(registry.readings.read().inputFiles())
    assert registry.sweep(hours(0)).leftovers == []
    assert_rows(registry.load("series-0"), daily_rows[:101])
    files_after = set(registry.readings.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        8,
        4,
        1,
    )
    assert len(list((tmp_path / "readings").rglob("*.parquet"))) == 4


def test_incremental_apply_log_is_idempotent_and_matches_full_replay(
    spark, awkward_tables, tmp_path
):
    catalog, requests = (
        read_table(spark, awkward_tables, name)
        for name in ("datasources", "write_requests")
    )
    median_id = requests.selectExpr("median(request_id)").first()[0]
    Registry(spark, str(tmp_path)).seed(catalog)
    for batch in (requests.where(f"request_id < {median_id}"), requests, requests):
        Registry(spark, str(tmp_path)).apply_log(batch)
    expected_df = write_log.replay_catalog_log(spark, awkward_tables)
    assert_rows(
        Registry(spark, str(tmp_path)).entries.read().select(*expected_df.columns),
        rows_of(expected_df),
    )


def test_validation_uses_last_duplicate_key_and_writes_many_unknown_keys_to_table(
    spark,
):
    bodies = [
        '{"datasource": 1, "datasource": "waves"}',
        json.dumps({f"limit{n}": 0 for n in range(30)}),
    ]
    rows = [(n, hours(0), body) for n, body in enumerate(bodies)]
    requests = make_df(
        spark, rows, "query_id long, submitted timestamp_ntz, body string"
    )
    with pytest.warns(UserWarning, match="all are listed in") as caught:
        assert_rows(
            validate_documents(requests).select("verdict"),
            [("ok",), ("bad_datasource",)],
        )
    (folder,) = (
        str(warning.message).split()[-1]
        for warning in caught
        if "listed in" in str(warning.message)
    )
    assert (
        spark.read.parquet(folder)
        .where("message LIKE '%did you mean _limit_?'")
        .count()
        == 30
    )


def test_results_load_by_workspace(spark, tmp_path):
    rows = [(n, f"study {n % 3}") for n in range(9)]
    save_workspace_results(
        make_df(spark, rows, "query_id bigint, workspace string"), str(tmp_path)
    )
    assert_rows(load_workspace_results(spark, str(tmp_path), "study 1"), rows[1::3])


def test_describe_entry_looks_up_by_id(spark, awkward_tables):
    catalog = read_table(spark, awkward_tables, "datasources")
    assert describe_entry(catalog, "ab", NOW).xmin == -180
    with pytest.raises(UnknownDatasourceError, match="'absent' not found"):
        describe_entry(catalog, "absent", NOW)


def test_field_report_preserves_number_formatting(spark):
    catalog = make_df(
        spark,
        [("a", '{"t": [1.50, 1E3, "x 01", -0.0]}'), ("b", '{"t": [01]}')],
        "datasource_id string, info string",
    )
    assert_rows(
        build_field_report(catalog, {"t": "t[]"}),
        [("a", "1.50, 1E3, x 01, -0.0"), ("b", None)],
    )


def test_jobs_warn_about_skipped_input(spark, awkward_tables):
    with pytest.warns(
        UserWarning, match="3 tracks lack a list or have lists of unequal length"
    ):
        interpolation.track_sample_linear(spark, awkward_tables)
    with pytest.warns(
        UserWarning, match="'varables' is ignored; did you mean 'variables'"
    ):
        queries.validate_queries(spark, awkward_tables)
