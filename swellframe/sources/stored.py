"""Storage for one datasource: its time-partitioned rows and its catalog entry, committed together atomically."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellframe.errors import WriteError
from swellframe.functions.sql import literal, is_in, quote, quote_all, in_range
from swellframe.model.datasource import GRID, Datasource
from swellframe.model.geometry import Box
from swellframe.operators.joins import union_all
from swellframe.sources.clustering import NORMALIZED_X, Clustering
from swellframe.sources.files import Files
from swellframe.sources.inference import with_schema
from swellframe.sources.versioned import StagedWrite, VersionedTable

GROUP_COLUMN = "group_name"

# A period ID is the digits of its start time, e.g. 20240229: yyyymmddhh integer-divided by the period's divisor.
_PERIOD_DIVISORS = {
    "hour": 1,
    "day": 100,
    "month": 10_000,
    "year": 1_000_000,
    "all": 10**12,
}
_NO_TIME = -1


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme: by ``period`` of the ``time`` column, if any, and optionally by group.

    If ``clustered`` is set, each write spatially clusters the rows within a partition.
    """

    time: str | None = None
    period: str = "day"
    grouped: bool = False
    clustered: bool = False

    def __post_init__(self) -> None:
        if self.period not in _PERIOD_DIVISORS:
            raise WriteError(
                f"The period of a partition is one of {', '.join(_PERIOD_DIVISORS)}"
            )

    @property
    def key_sql(self) -> str | None:
        period = str(_NO_TIME)
        if self.time:
            t = quote(self.time)
            hour = f" + hour({t})" if self.period == "hour" else ""
            digits = (
                f"(year({t}) * 1000000L + month({t}) * 10000 + day({t}) * 100{hour})"
            )
            null_period = 0 if self.period == "all" else _NO_TIME
            period = (
                f"coalesce({digits} DIV {_PERIOD_DIVISORS[self.period]}, {null_period})"
            )
        if self.grouped:
            return f"concat({GROUP_COLUMN}, '@', {period})"
        return period if self.time else None

    def period_of(self, time: dt.datetime) -> int:
        digits = (
            time.year * 1_000_000 + time.month * 10_000 + time.day * 100 + time.hour
        )
        return digits // _PERIOD_DIVISORS[self.period]

    def overlaps(
        self, key: str, start: dt.datetime | None, end: dt.datetime | None
    ) -> bool:
        """Return whether partition ``key`` may contain times from ``start`` to ``end``. None means unbounded."""
        if not self.time or start is None and end is None:
            return True
        period = _period(key)
        meets_lower_bound = start is None or period >= self.period_of(start)
        return (
            period != _NO_TIME
            and meets_lower_bound
            and (end is None or period <= self.period_of(end))
        )


def _period(key: str) -> int:
    return int(key.rpartition("@")[2])


def group_of(key: str) -> str:
    """Extract the group name from a partition key. It is empty if the datasource has no groups."""
    return key.rpartition("@")[0]


def _get_clustering(
    entry: Datasource | None, layout: PartitionLayout
) -> Clustering | None:
    if not (layout.clustered and {"x", "y"} <= entry.coordinates.keys()):
        return None
    return Clustering(
        entry.coordinates["x"],
        entry.coordinates["y"],
        layout.time,
        entry.crs.is_geographic,
    )


def _coordinate_record_name(folder: str, entry: Datasource) -> str:
    """Return the axis record key for the write that created ``folder``. It is specific to the coordinate columns."""
    return " ".join([folder.partition("/")[0], *sorted(entry.coordinates.values())])


class StoredSource:
    """The stored rows and catalog entry of one datasource. ``marks`` track each writer's progress.

    Alongside the main ``table``, side tables hold rejected input (``quarantine``), a grid's ``open_cycle`` and cycle
    ``receipts``, and the distinct coordinate values per grid partition, which provide the axes without a table scan.
    """

    def __init__(self, spark: SparkSession, path: str, files: Files):
        self.table = VersionedTable(spark, path, files)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", files)
        self.open_cycle = VersionedTable(spark, f"{path}/open_cycle", files)
        self.receipts = VersionedTable(spark, f"{path}/receipts", files)
        self._axis_values = VersionedTable(spark, f"{path}/axes", files)

    @property
    def tables(self) -> tuple[VersionedTable, ...]:
        return (
            self.table,
            self.quarantine,
            self.open_cycle,
            self.receipts,
            self._axis_values,
        )

    @property
    def entry(self) -> Datasource | None:
        document = self.table.version.notes.get("entry")
        return document and Datasource(**document)

    @property
    def layout(self) -> PartitionLayout:
        return PartitionLayout(**self.table.version.notes.get("layout", {}))

    @property
    def marks(self) -> Mapping[str, Any]:
        return self.table.version.notes.get("marks", {})

    def has_reached(self, marks: Mapping[str, int]) -> bool:
        """Return whether any writer in ``marks`` has already committed the given batch ID or a later one."""
        return any(
            self.marks.get(writer, -1) >= batch_id for writer, batch_id in marks.items()
        )

    @property
    def keys(self) -> list[str]:
        return list(self.table.version.partitions)

    def read(
        self,
        start: dt.datetime | None = None,
        end: dt.datetime | None = None,
        group: str | None = None,
        box: Box | None = None,
    ) -> DataFrame:
        """Read one group or all, pruning by time range and ``box``. Rows outside those bounds may still be returned."""
        layout = self.layout
        clustering = _get_clustering(self.entry, self.layout)

        def should_read(key: str) -> bool:
            return layout.overlaps(key, start, end) and group in (None, group_of(key))

        if not (clustering and box):
            return self.table.read(should_read)
        return (
            self.table.read(should_read, [NORMALIZED_X])
            .where(clustering.may_be_in(box))
            .drop(NORMALIZED_X.name)
        )

    def read_with_blocks(self) -> DataFrame:
        """Read all rows and add ``block_no``, the index of each row's file within the write that produced it."""
        block_no = (
            "regexp_extract(_metadata.file_name, '[0-9]+', 0)" if self.keys else "NULL"
        )
        return self.table.read().selectExpr("*", f"bigint({block_no}) AS block_no")

    def cluster(self, period: str, rows_per_block: int, min_blocks: int) -> None:
        """Rewrite all rows, partitioned by ``period`` and spatially clustered. The entry and marks are preserved."""
        entry = self.entry
        layout = replace(self.layout, period=period, clustered=True)
        if not (self.table.version.schema and _get_clustering(entry, layout)):
            raise WriteError(
                f"Datasource {entry.id!r} has no stored rows with x and y to be clustered by"
            )
        df = self.table.read()
        n_blocks = max(df.count() // rows_per_block, min_blocks, 1)
        self.restart(
            entry, layout, self.stage_as(df, entry, layout, n_blocks), self.marks
        )

    def read_keys(self, keys: Iterable[str], like: DataFrame) -> DataFrame:
        """Read the partitions in ``keys``. If nothing is stored, return an empty DataFrame with ``like``'s schema."""
        return self.table.read(set(keys).__contains__) if self.keys else like.limit(0)

    def read_span(
        self, coordinate: str, first: Any, last: Any, like: DataFrame
    ) -> DataFrame:
        """Call `read_keys` on the partitions that may contain ``coordinate`` values from ``first`` to ``last``."""
        layout = self.layout
        keys = (
            key
            for key in self.keys
            if coordinate != layout.time or layout.overlaps(key, first, last)
        )
        return self.read_keys(keys, like)

    def last_time(self) -> dt.datetime | None:
        """Return the latest stored timestamp, or None if there is none. Only the latest partitions are scanned."""
        if not (self.layout.time and self.keys):
            return None
        latest_period = max(map(_period, self.keys))
        df = self.table.read(lambda key: _period(key) == latest_period)
        return df.selectExpr(f"max({quote(self.layout.time)})").first()[0]

    def axis_values(self, group: str | None = None) -> DataFrame | None:
        """Return all grid coordinate values as a small null-padded DataFrame, or None if they were not recorded."""
        partitions = self.table.version.partitions
        recorded = self._axis_values.refresh().partitions
        active = [
            (key, folder)
            for key in partitions
            if group in (None, group_of(key))
            for folder in partitions[key]
        ]
        record_keys = {
            _coordinate_record_name(folder, self.entry) for _, folder in active
        }
        if not record_keys or record_keys - recorded.keys():
            return None
        parts = (
            f"{_coordinate_record_name(folder, self.entry)} {key}"
            for key, folder in active
        )
        return (
            self._axis_values.read(record_keys.__contains__)
            .where(is_in("_part", parts))
            .drop("_part")
        )

    def _record_axes(
        self,
        staged: StagedWrite | None,
        entry: Datasource | None,
        layout: PartitionLayout,
    ) -> None:
        if not (
            staged
            and staged.partitions
            and entry.container == GRID
            and entry.coordinates
        ):
            return
        name = _coordinate_record_name(next(iter(staged.partitions.values())), entry)
        columns = quote_all(
            dict.fromkeys(
                [
                    *entry.coordinates.values(),
                    *([GROUP_COLUMN] if layout.grouped else []),
                ]
            )
        )
        part = (
            f"concat({literal(name + ' ')}, {layout.key_sql or literal('')}) AS _part"
        )
        cells = self.table.read_staged(staged).selectExpr(part, *columns)
        self._axis_values.put(
            name,
            cells.groupingSets([["_part", c] for c in columns], "_part", *columns).agg(
                {}
            ),
        )

    def _forget_unused_axes(self) -> None:
        entry = self.entry
        partitions = self.table.version.partitions
        if entry is None or entry.container == GRID:
            self._axis_values.keep_only(
                _coordinate_record_name(folder, entry)
                for folders in partitions.values()
                for folder in folders
            )

    def keys_holding(self, times: Iterable[dt.datetime]) -> list[str]:
        """Return the keys of the existing partitions that cover ``times``."""
        layout = self.layout
        periods = set(map(layout.period_of, times))
        return [key for key in self.keys if not layout.time or _period(key) in periods]

    def stage(self, df: DataFrame) -> StagedWrite:
        """Stage rows with schema evolution: missing columns are filled with nulls, and new columns are added."""
        return self.stage_as(
            df.to(self._widened_by(df.schema)), self.entry, self.layout
        )

    def stage_as(
        self,
        df: DataFrame,
        entry: Datasource,
        layout: PartitionLayout,
        n_blocks: int | None = None,
    ) -> StagedWrite:
        """Stage rows in the given partition layout, e.g. for a `restart`."""
        if clustering := _get_clustering(entry, layout):
            return self.table.stage(
                df, layout.key_sql, partial(clustering.arrange, n_blocks=n_blocks)
            )
        return self.table.stage(df, layout.key_sql)

    def add_columns(self, schema: StructType) -> None:
        """Add any new columns in ``schema`` to the datasource. They are null in existing rows."""
        merged_schema = self._widened_by(schema)
        if merged_schema.names != self.table.schema.names:
            self.commit(StagedWrite(merged_schema, {}))

    def _widened_by(self, schema: StructType) -> StructType:
        stored = self.table.schema
        return StructType(
            [*stored, *(column for column in schema if column.name not in stored.names)]
        ).toNullable()

    def commit(
        self,
        staged: StagedWrite | None = None,
        drop: Iterable[str] = (),
        entry: Datasource | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged rows, partition drops, and updates to the entry and marks."""
        entry = entry or self.entry
        entry = with_schema(entry, staged.schema) if staged else entry
        self._record_axes(staged, entry, self.layout)
        self.table.commit(
            staged,
            drop,
            entry=entry.to_document(),
            marks={**self.marks, **(marks or {})},
        )
        self._forget_unused_axes()

    def restart(
        self,
        entry: Datasource | None,
        layout: PartitionLayout,
        staged: StagedWrite | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Overwrite the entry (None deletes it), the layout, all rows and all marks."""
        self._record_axes(staged, entry, layout)
        self.table.commit(
            staged,
            self.keys,
            entry=entry and entry.to_document(),
            layout=asdict(layout),
            marks=marks or {},
        )
        self._forget_unused_axes()

    def delete(self) -> None:
        """Delete the catalog entry and all rows in the main and side tables."""
        self.table.refresh()
        self.restart(None, PartitionLayout())
        for table in self.tables:
            table.keep_only(())

    def touched_keys(self, df: DataFrame) -> list[str]:
        """Return the keys of the existing partitions that rows in ``df`` map to."""
        key_sql = self.layout.key_sql
        if not self.keys or key_sql is None:
            return self.keys
        incoming_keys = {
            str(key) for (key,) in df.selectExpr(key_sql).distinct().collect()
        }
        return [key for key in self.keys if key in incoming_keys]

    def trim(
        self,
        start: dt.datetime | None,
        end: dt.datetime | None,
        new_df: DataFrame | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Retain only the rows, stored or in ``new_df``, with timestamps from ``start`` to ``end``.

        Partitions outside that range are dropped without being read, and only the boundary partitions are rewritten.
        """
        layout = self.layout
        bounds = [time for time in (start, end) if time is not None]
        if not layout.time:
            raise WriteError("Only a datasource with a time coordinate can be trimmed")
        out_of_range_keys = [
            key for key in self.keys if not layout.overlaps(key, start, end)
        ]
        edge_keys = self.keys_holding(bounds)
        dfs = ([self.table.read(edge_keys.__contains__)] if edge_keys else []) + (
            [] if new_df is None else [new_df]
        )
        staged = (
            self.stage(union_all(dfs).where(in_range(quote(layout.time), start, end)))
            if dfs
            else None
        )
        self.commit(staged, out_of_range_keys + edge_keys, marks=marks)
        self.table.vacuum()
