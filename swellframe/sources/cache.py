"""Query result cache on shared storage, reused by all jobs and users of the same folder."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from swellframe.errors import WriteError
from swellframe.model.query import Query
from swellframe.session import observe_metrics
from swellframe.sources.files import Files
from swellframe.sources.versioned import VersionedTable, vacuum_tables

DEFAULT_TIMEOUT_SECONDS = 600


class CacheResult(NamedTuple):
    frame: DataFrame
    from_cache: bool


class ResultCache:
    """Caches results as Parquet in ``folder``, keyed by query fingerprint. ``clock`` returns the time in seconds."""

    def __init__(
        self, spark: SparkSession, folder: str, clock: Callable[[], float] = time.time
    ):
        self._spark = spark
        self._folder = folder
        self._clock = clock
        self._files = Files(spark, folder)
        self._tables: dict[str, VersionedTable] = {}

    def fetch(
        self,
        query: Query,
        compute: Callable[[], DataFrame],
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
        as_of: dt.datetime | None = None,
    ) -> CacheResult:
        """Return the cached result of ``query`` if it is readable and at most ``timeout`` seconds old.

        On a cache miss, call ``compute`` and replace the entry once the new result is fully written. A cache hit
        neither extends the entry's TTL nor checks the source data for changes. Each ``as_of`` timestamp is cached
        separately.
        """
        as_of_suffix = f"-{as_of:%Y%m%d%H%M%S%f}" if as_of else ""
        path = f"{self._folder}/{query.fingerprint}{as_of_suffix}"
        now = self._clock()
        table = self._tables.setdefault(
            path, VersionedTable(self._spark, path, self._files)
        )
        stored_at = table.refresh(forgiving=True).notes.get("stored_at")
        if stored_at is not None and now - stored_at <= timeout and _is_readable(table):
            return CacheResult(table.read(), from_cache=True)
        result_df, get_metrics = observe_metrics(compute(), n_rows="count(1)")
        staged = table.stage(result_df)
        # Ignore commit conflicts: a concurrent job's result for the same query is equally valid.
        with suppress(WriteError):
            table.commit(
                staged,
                table.version.partitions,
                stored_at=now,
                n_rows=get_metrics()["n_rows"] or 0,
            )
        vacuum_tables(table)
        return CacheResult(table.read(), from_cache=False)


def _is_readable(table: VersionedTable) -> bool:
    """Return whether the Parquet footers are readable and match the committed row count."""
    try:
        return table.read().count() == table.version.notes["n_rows"]
    except (PySparkException, Py4JJavaError):
        return False
