"""Test long forecast cycle histories against a sequential pure-Python reference implementation."""

from __future__ import annotations

import random

import pytest

from swellframe import Store, limits
from swellframe.errors import WriteError
from swellframe.jobs.tables import read_table
from swellframe.operators.cycles import validate_cycles, summarise_cycles
from swellframe.sources.stored import StoredSource
from tests.support import assert_rows, make_df, hours, rows_of

CELL_SCHEMA = "issued timestamp_ntz, step_no int, time timestamp_ntz, lat double, lon double, hs double"


@pytest.fixture
def cycles_per_task(spark):
    yield lambda limit: spark.conf.set(limits.CYCLES_PER_PIECE.setting, limit)
    spark.conf.unset(limits.CYCLES_PER_PIECE.setting)


def make_cells_df(spark, cycles: dict[int, list[int]]):
    rows = [
        (hours(n), step, hours(hour), 0.0, 0.0, float(n))
        for n in cycles
        for step, hour in enumerate(cycles[n])
    ]
    return make_df(spark, rows, CELL_SCHEMA)


def reference_verdicts(archive: set[int], cycles: dict[int, list[int]]) -> list[tuple]:
    verdicts = []
    for issued, times in sorted(cycles.items()):
        overlap = sorted(time for time in archive if times[0] <= time <= times[-1])
        checks = [
            ("not_monotonic", times != sorted(times)),
            ("too_short", len(overlap) > len(times)),
        ]
        error = next(
            (
                name
                for name, failed in [
                    *checks,
                    ("mismatch", overlap != times[: len(overlap)]),
                ]
                if failed
            ),
            None,
        )
        archive = archive if error else archive | set(times)
        counts = (0, 0) if error else (len(overlap), len(times) - len(overlap))
        verdicts.append((hours(issued), error or "accepted", *counts))
    return verdicts


def assert_verdicts_match_reference(
    spark, archive: set[int], cycles: dict[int, list[int]]
) -> None:
    archive_df = make_df(
        spark, [(hours(time),) for time in archive], "time timestamp_ntz"
    )
    verdicts_df = validate_cycles(
        summarise_cycles(make_cells_df(spark, cycles), "time", "issued", "step_no"),
        lambda *_: archive_df,
        "time",
    )
    assert_rows(
        verdicts_df.select("issued", "verdict", "n_replaced", "n_appended"),
        reference_verdicts(archive, cycles),
    )


@pytest.mark.parametrize("per_task", [40, 1000])
def test_long_history_matches_sequential_validation(spark, cycles_per_task, per_task):
    rng, cycles = random.Random(5), {}
    for n in range(400):
        start, stride = 60 * n + rng.choice([0, 0, 0, 0, 7, -9000]), rng.choice(
            [30, 30, 30, 60, 15, -30]
        )
        cycles[n] = [start + stride * step for step in range(rng.randrange(1, 8))]
    cycles_per_task(per_task)
    assert_verdicts_match_reference(spark, set(range(-300, 300, 30)), cycles)


def test_verdict_cascades_to_all_later_blocks(spark, cycles_per_task):
    # Each cycle is valid if and only if the previous one was rejected.
    cycles_per_task(2)
    assert_verdicts_match_reference(
        spark, {5}, {n: [10 * n, 10 * n + 15] for n in range(8)}
    )


def test_empty_input_has_no_verdicts_and_null_step_raises(spark):
    assert_verdicts_match_reference(spark, {0}, {})
    with pytest.raises(WriteError, match="cannot be null"):
        summarise_cycles(
            make_df(spark, [(hours(0), None, hours(0))], CELL_SCHEMA),
            "time",
            "issued",
            "step_no",
        )


def test_quarantine_is_idempotent_and_independent_of_task_size(
    spark, store, given_tables, cycles_per_task
):
    archive_df, cycles_df = (
        read_table(spark, given_tables, name) for name in ("wave_grid", "forecast_grid")
    )
    for name in ("once", "twice"):
        store.write_datasource(name, archive_df, container="grid", period="month")
    store.append_cycles("once", cycles_df, "time_utc")
    cycles_per_task(2)
    for _ in range(2):
        Store(spark, store.root).append_cycles("twice", cycles_df, "time_utc")
    quarantined_rows = rows_of(store.quarantine("once").read())
    assert quarantined_rows and "late" not in {
        verdict for _, verdict, *_ in quarantined_rows
    }
    assert_rows(store.quarantine("twice").read(), quarantined_rows)
    assert_rows(store.load_datasource("twice"), rows_of(store.load_datasource("once")))


def test_full_and_partial_replays_of_earlier_appends_are_skipped(
    spark, store, monkeypatch
):
    cycles_df = make_cells_df(
        spark, {1: [0, 6], 2: [3, 6], 3: [6, 12, 18], 4: [24, 18], 5: [18, 24]}
    )
    first_batch_filter = (
        f"issued < '{hours(3)}' OR issued = '{hours(3)}' AND step_no = 0"
    )
    store.write_datasource(
        "waves",
        make_cells_df(spark, {0: [0]}).drop("issued", "step_no"),
        container="grid",
    )
    store.append_cycles("waves", cycles_df.where(first_batch_filter), "time")

    def fail_before_publish(*args, marks, original_commit=StoredSource.commit):
        return 1 / 0 if "last_issued" in marks else original_commit(*args, marks=marks)

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(StoredSource, "commit", fail_before_publish)
        store.append_cycles(
            "waves", cycles_df.where(f"NOT ({first_batch_filter})"), "time"
        )
    Store(spark, store.root).append_cycles(
        "waves", cycles_df.where(f"NOT ({first_batch_filter})"), "time"
    )
    for replay_df in (cycles_df.where(first_batch_filter), cycles_df):
        assert (
            Store(spark, store.root).append_cycles("waves", replay_df, "time").isEmpty()
        )
    quarantined_df = store.quarantine("waves").read().select("issued", "verdict")
    assert_rows(quarantined_df, [(hours(2), "mismatch"), (hours(4), "not_monotonic")])
    expected = [
        (hours(hour), hs)
        for hour, hs in [(0, 1.0), (6, 3.0), (12, 3.0), (18, 5.0), (24, 5.0)]
    ]
    assert_rows(store.load_datasource("waves").select("time", "hs"), expected)
