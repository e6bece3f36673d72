"""A persistent catalog of many small datasources and their readings, maintained in bulk from a request log."""

from __future__ import annotations

import datetime as dt
import warnings
import zlib
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from swellframe.catalog import changes, log
from swellframe.catalog.entries import CATALOG_COLUMNS
from swellframe.catalog.text_index import TextIndex
from swellframe.errors import QueryError
from swellframe.functions.sql import literal
from swellframe.functions.times import parse_catalog_period
from swellframe.operators.aggregate import grouped
from swellframe.operators.append import ACCEPTED
from swellframe.operators.joins import union_all
from swellframe.operators.series_log import get_final_readings, replay_log
from swellframe.session import checkpoint_frame, measured, run_concurrently
from swellframe.sources.files import Files
from swellframe.sources.stored import PartitionLayout
from swellframe.sources.versioned import StagedWrite, VersionedTable, vacuum_tables


class RemovalResult(NamedTuple):
    """A ``report`` with one row per datasource, and ``leftovers``: unreferenced directories written by other runs."""

    report: DataFrame
    leftovers: list[str]


class Registry:
    """Manages three tables under ``root``: catalog ``entries``, series ``readings`` and ``refusals`` (rejected requests).

    Readings are hashed into ``buckets`` by datasource id, so loading or deleting a few series touches only their
    buckets. Each bucket is partitioned by time ``period``, so `sweep` rewrites only partitions with readings to delete.
    Both settings are fixed when readings are first written; aim for tens of gigabytes per partition.

    After `index_texts` is called, a search index is stored alongside the catalog and updated in the same commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = 8, period: str = "month"
    ):
        self.spark = spark
        self.root = root
        self._buckets = buckets
        self._period = period
        files = Files(spark, root)
        self.entries = VersionedTable(spark, f"{root}/entries", files)
        self.readings = VersionedTable(spark, f"{root}/readings", files)
        self.refusals = VersionedTable(spark, f"{root}/refusals", files)

    @property
    def buckets(self) -> int:
        return self.readings.version.notes.get("buckets", self._buckets)

    @property
    def period(self) -> str | None:
        """The time partition granularity, or None if readings are partitioned by bucket only."""
        return (
            self.readings.version.notes.get("period")
            if self.readings.version.number
            else self._period
        )

    @property
    def _bucket(self) -> str:
        return f"crc32(datasource_id) % {self.buckets}"

    @property
    def _partition(self) -> str:
        return f"concat_ws('@', {self._bucket}, {PartitionLayout('time_utc', self.period).key_sql if self.period else 'NULL'})"

    @property
    def _index(self) -> TextIndex:
        return TextIndex(
            self.spark,
            f"{self.root}/text_index",
            self.entries.version.notes.get("text_index", ()),
        )

    def seed(self, catalog: DataFrame, readings: DataFrame | None = None) -> None:
        """Store a copy of a catalog table and, optionally, its readings, which must have a ``datasource_id``."""
        extra_tasks = (
            [] if readings is None else [lambda: self._replace_readings(readings)]
        )
        staged, *_ = run_concurrently(
            self.spark,
            lambda: self.entries.stage(catalog.selectExpr(*CATALOG_COLUMNS)),
            *extra_tasks,
        )
        self._publish(staged, None)

    def index_texts(self) -> TextIndex:
        """Index the whole catalog for `search`. Each later change adds a segment; calling this again merges them."""
        self.entries.commit(
            text_index=self._index.rebuilt(self.entries.read()).segments
        )
        return self._index

    def search(self, queries: DataFrame, text: str, limit: int) -> DataFrame:
        """Run a table of text queries against the index of the latest catalog version; see `TextIndex.search`."""
        self.entries.refresh()
        if not self._index.segments:
            raise QueryError(
                "The catalog has no search index yet; call index_texts first"
            )
        return self._index.search(queries, text, limit)

    def load(self, datasource_id: str) -> DataFrame:
        """Load the stored readings of one series."""
        bucket = str(zlib.crc32(datasource_id.encode()) % self.buckets)
        bucket_readings = self.readings.read(self._partitions_of({bucket}).__contains__)
        return bucket_readings.where(f"datasource_id = {literal(datasource_id)}")

    def replay(self, requests: DataFrame) -> None:
        """Rebuild the readings table by replaying the full log of writes, appends and deletes."""
        outcomes = checkpoint_frame(replay_log(requests))
        run_concurrently(
            self.spark,
            lambda: self._replace_readings(get_final_readings(requests, outcomes)),
            lambda: self._record_refusals(
                outcomes.selectExpr("*", f"nullif(verdict, '{ACCEPTED}') AS reason")
            ),
        )

    def register(self, requests: DataFrame) -> DataFrame:
        """Apply the ``register`` requests and return the upserted entries."""
        validated = checkpoint_frame(changes.validate_registrations(requests))
        merged = changes.merge_registrations(
            self.entries.read(), validated.where("reason IS NULL")
        )
        merged, metrics = measured(merged, n_unplaced="count_if(lacks_footprint)")
        self._replace_entries(merged, validated)
        if metrics["n_unplaced"]:
            warnings.warn(
                f"{metrics['n_unplaced']} new entries have no footprint and get the Point (0, 0)",
                stacklevel=2,
            )
        return merged.where("is_new IS NOT NULL").drop("lacks_footprint")

    def update(self, requests: DataFrame) -> DataFrame:
        """Apply the ``update`` requests and return the stored catalog with each entry's ``n_applied`` count."""
        catalog = self.entries.read()
        validated, metrics = measured(
            changes.validate_updates(requests, catalog), n_drivers="count(driver)"
        )
        accepted = validated.where("reason IS NULL")
        self._replace_entries(changes.merge_updates(catalog, accepted), validated)
        if metrics["n_drivers"]:
            warnings.warn(
                f"{metrics['n_drivers']} requests give a driver, which cannot be updated",
                stacklevel=2,
            )
        applied_counts = grouped(accepted, ["datasource_id"], {"n_applied": "count(1)"})
        return (
            self.entries.read()
            .join(applied_counts, "datasource_id", "left")
            .fillna({"n_applied": 0})
        )

    def apply_log(self, requests: DataFrame) -> None:
        """Apply a log of writes, registrations, updates and deletes to the catalog in ``request_id`` order.

        The log offset is committed with the catalog, so a log can be reapplied after an interruption or as it grows.
        """
        catalog = self.entries.read()
        offset = self.entries.version.notes.get("log_position")
        pending = (
            requests if offset is None else requests.where(f"request_id > {offset}")
        )
        validated, metrics = measured(
            log.validate_log(pending, catalog), position="max(request_id)"
        )
        if metrics["position"] is not None:
            merged = log.apply_log(catalog, validated.where("reason IS NULL"))
            staged, _ = run_concurrently(
                self.spark,
                lambda: self.entries.stage(merged),
                lambda: self._record_refusals(validated),
            )
            self._publish(
                staged,
                validated.where("reason IS NULL"),
                log_position=metrics["position"],
            )

    def delete(self, ids: DataFrame) -> RemovalResult:
        """Delete the entries and readings for the ``datasource_id`` values in ``ids``.

        Reports each distinct id's ``status`` (``deleted`` or ``not_found``) and deleted reading count, ``n_removed``.
        """
        existing_ids = self.entries.read().selectExpr("datasource_id", "TRUE AS _known")
        requested_ids, metrics = measured(
            ids.select("datasource_id")
            .distinct()
            .join(existing_ids, "datasource_id", "left"),
            buckets=f"collect_set(IF(_known, string({self._bucket}), NULL))",
        )
        delete_ids = requested_ids.where("_known").select("datasource_id")
        buckets = set(metrics["buckets"] or ())
        count_dfs = [requested_ids.selectExpr("*", "0L AS _n")]
        if self.readings.version.number:
            stored = self.readings.read(self._partitions_of(buckets).__contains__)
            removed = stored.join(delete_ids, "datasource_id", "left_semi")
            count_dfs.append(removed.selectExpr("datasource_id", "1L AS _n"))
        aggs = {
            "status": "IF(max(_known), 'deleted', 'not_found')",
            "n_removed": "sum(_n)",
        }
        report = checkpoint_frame(
            grouped(union_all(count_dfs), ["datasource_id"], aggs)
        )
        self._remove(delete_ids, buckets)
        return RemovalResult(report, vacuum_tables(self.readings, self.entries))

    def expire(self, now: dt.datetime) -> list[str]:
        """Delete entries expired as of ``now`` and their readings. Returns paths as in `RemovalResult.leftovers`."""
        expired_ids = (
            self.entries.read()
            .where(f"expires <= {literal(now)}")
            .select("datasource_id")
        )
        delete_ids, metrics = measured(
            expired_ids, buckets=f"collect_set(string({self._bucket}))"
        )
        self._remove(delete_ids, set(metrics["buckets"] or ()))
        return vacuum_tables(self.readings, self.entries)

    def sweep(self, now: dt.datetime) -> RemovalResult:
        """Delete expired entries and their readings, and trim each rolling archive to its retention window.

        Reports each entry's ``status`` (``expired``, ``rolling`` or ``kept``) and deleted reading count, ``n_removed``.
        An entry is rolling if its archive period or forecast horizon is positive; its readings with a null timestamp
        are also deleted.
        """
        archive_period, forecast_horizon = (
            f"nullif({parse_catalog_period(name)}, INTERVAL '0' SECOND)"
            for name in ("parchive", "pforecast")
        )
        status = f"""CASE WHEN expires <= {literal(now)} THEN 'expired'
            WHEN _before IS NOT NULL OR _after IS NOT NULL THEN 'rolling' ELSE 'kept' END AS status"""
        policies = self.entries.read().selectExpr(
            "datasource_id",
            f"{archive_period} AS _before",
            f"{forecast_horizon} AS _after",
            status,
        )
        policies, age = checkpoint_frame(policies), f"({literal(now)} - time_utc)"
        outside_retention = f"time_utc IS NULL OR {age} > _before OR -{age} > _after"
        should_delete = f"coalesce(status = 'expired' OR status = 'rolling' AND ({outside_retention}), FALSE)"

        def join_policies(readings: DataFrame) -> DataFrame:
            return readings.join(
                policies.where("status != 'kept'"), "datasource_id", "left"
            )

        report = policies.selectExpr("datasource_id", "status", "0L AS n_removed")
        if self.readings.version.number:
            to_delete = join_policies(self.readings.read()).where(should_delete)
            delete_counts = grouped(
                to_delete,
                {"datasource_id": "datasource_id", "_part": self._partition},
                {"_n": "count(1)"},
            )
            delete_counts, metrics = measured(
                delete_counts, partitions="collect_set(_part)"
            )
            delete_counts = grouped(
                delete_counts, ["datasource_id"], {"n_removed": "sum(_n)"}
            )
            report = (
                report.drop("n_removed")
                .join(delete_counts, "datasource_id", "left")
                .fillna({"n_removed": 0})
            )
            if affected_partitions := set(metrics["partitions"] or ()):
                stored = self.readings.read(affected_partitions.__contains__)
                retained = (
                    join_policies(stored)
                    .where(f"NOT {should_delete}")
                    .select(*stored.columns)
                )
                self.readings.commit(
                    self.readings.stage(retained, self._partition), affected_partitions
                )
        active_entries = self.entries.read().where(
            f"(expires <= {literal(now)}) IS NOT TRUE"
        )
        self._publish(
            self.entries.stage(active_entries), policies.where("status = 'expired'")
        )
        return RemovalResult(report, vacuum_tables(self.readings, self.entries))

    def _remove(self, delete_ids: DataFrame, buckets: set[str]) -> None:
        """Delete readings before entries, so a retry after a failure between the two still finds the entries."""
        if not buckets:
            return

        def exclude_deleted(df: DataFrame) -> DataFrame:
            return df.join(delete_ids, "datasource_id", "left_anti")

        def remove_readings() -> None:
            if affected_partitions := self._partitions_of(buckets):
                retained = exclude_deleted(
                    self.readings.read(affected_partitions.__contains__)
                )
                self.readings.commit(
                    self.readings.stage(retained, self._partition), affected_partitions
                )

        staged, _ = run_concurrently(
            self.spark,
            lambda: self.entries.stage(exclude_deleted(self.entries.read())),
            remove_readings,
        )
        self._publish(staged, delete_ids)

    def _publish(
        self, staged: StagedWrite, changed_ids: DataFrame | None, **metadata: Any
    ) -> None:
        """Commit the staged catalog and update any index for ``changed_ids``, or rebuild it if that is None."""
        if (index := self._index).segments:
            entries = self.entries.read_staged(staged)
            index = (
                index.rebuilt(entries)
                if changed_ids is None
                else index.updated(entries, changed_ids)
            )
            metadata["text_index"] = index.segments
        self.entries.commit(staged, self.entries.version.partitions, **metadata)

    def _replace_readings(self, readings: DataFrame) -> None:
        self.readings.replace(
            readings, self._partition, buckets=self.buckets, period=self.period
        )

    def _partitions_of(self, buckets: set[str]) -> set[str]:
        return {
            key
            for key in self.readings.version.partitions
            if key.partition("@")[0] in buckets
        }

    def _replace_entries(self, merged: DataFrame, validated: DataFrame) -> None:
        entries = merged.selectExpr(*CATALOG_COLUMNS)
        staged, _ = run_concurrently(
            self.spark,
            lambda: self.entries.stage(entries),
            lambda: self._record_refusals(validated),
        )
        self._publish(staged, validated.where("reason IS NULL"))

    def _record_refusals(self, validated: DataFrame) -> None:
        rejected = (
            validated.where("reason IS NOT NULL")
            .select("request_id", "datasource_id", "reason")
            .distinct()
        )
        if self.refusals.version.number:
            rejected = rejected.join(self.refusals.read(), "request_id", "left_anti")
        self.refusals.commit(self.refusals.stage(rejected))
