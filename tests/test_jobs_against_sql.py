"""Check that every job with reference SQL returns the same result as that SQL run in DuckDB."""

from __future__ import annotations

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from swellframe.__main__ import main
from swellframe.jobs import Job, all_jobs
from tests.support import assert_matches_sql

# Jobs that switch to a different code path when an input exceeds a size limit.
JOBS_WITH_LARGE_INPUT_PATH = [
    "grid_to_stations_nearest",
    "grid_at_times",
    "dive_sample",
    "grid_mask_all_touched",
    "features_intersecting",
    "sources_covering_stations",
    "run_workspaces",
    "write_cycle_groups",
    "append_cycle_verdicts",
    "append_forecast_cycles",
    "export_grid_chunks",
]


def get_reference_sql(job: Job) -> str | None:
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: (job, get_reference_sql(job))
    for name, job in all_jobs().items()
    if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected tests' comparisons concurrently, since one job on small tables leaves most cores idle."""

    def compare(name: str, tables_dir: str) -> None:
        job, sql = JOBS_WITH_SQL[name]
        assert_matches_sql(job(spark, tables_dir), sql, tables_dir)

    selected = [
        item
        for item in request.session.items
        if item.originalname == test_job_matches_its_sql.__name__
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["given_tables", "awkward_tables"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
def test_large_input_path_matches_sql(spark, awkward_tables, tiny_limits, name):
    job, sql = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, awkward_tables), sql, awkward_tables)


def test_cli_lists_and_runs_jobs(spark, awkward_tables, tmp_path, capsys, monkeypatch):
    main([])
    assert "storm_events: Storms" in capsys.readouterr().out
    monkeypatch.setattr("swellframe.__main__.build_session", lambda: spark)
    main(["station_stats", awkward_tables, str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        JOBS_WITH_SQL["station_stats"][1],
        awkward_tables,
    )
