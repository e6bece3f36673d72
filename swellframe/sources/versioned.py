"""A versioned Parquet table with atomic commits.

Spark writes every change to a new folder. A small numbered JSON manifest then lists the folders that make up the
table. A job that stops before the manifest exists leaves the table unchanged, a plan may read the table that it
overwrites, and partitions unaffected by a change are neither read nor rewritten.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from swellframe.errors import FormatError, LeftoverFilesWarning, WriteError
from swellframe.session import register_pickle_by_value
from swellframe.sources.files import Files, OwnedFolder
from swellframe.sources.task_files import list_entries, open_file

register_pickle_by_value(__name__)

UNPARTITIONED = ""
_PARTITION_COLUMN = "partition_key"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, the folders of each partition, and caller-defined metadata in ``notes``."""

    number: int = 0
    schema: Mapping[str, Any] | None = None
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    schema: StructType
    partitions: Mapping[str, str]


def _rebalance(rows: DataFrame, *key: str) -> DataFrame:
    """Add a rebalance hint on ``key``, if given, so that AQE coalesces small partitions and splits skewed ones."""
    return rows.hint("rebalance", *key) if key else rows


class VersionedTable:
    """A single-writer table stored at ``path``. A conflicting commit fails instead of overwriting the earlier one."""

    def __init__(self, spark: SparkSession, path: str, files: Files | None = None):
        self.spark, self.path = spark, path
        self._files = files or Files(spark, path)
        self._version: TableVersion | None = None
        self._made: dict[str, tuple[OwnedFolder, str]] = {}

    @property
    def version(self) -> TableVersion:
        """The version that this object last saw; number 0 if the table does not exist."""
        return self._version or self.refresh()

    @property
    def schema(self) -> StructType:
        return (
            StructType.fromJson(self.version.schema)
            if self.version.schema
            else StructType()
        )

    def refresh(self, forgiving: bool = False) -> TableVersion:
        """Load the latest version. If ``forgiving``, treat an unreadable manifest as an empty table."""
        latest = self._newest_number()
        if self._version is None or self._version.number != latest:
            try:
                self._version = TableVersion(
                    **json.loads(
                        self._files.read_text(self._file(latest)) if latest else "{}"
                    )
                )
            except (ValueError, TypeError, Py4JJavaError) as error:
                if not forgiving:
                    raise FormatError(f"{self._file(latest)} is damaged") from error
                self._version = TableVersion(latest)
        return self._version

    def read(
        self,
        key_filter: Callable[[str], bool] | None = None,
        extra_fields: Iterable[StructField] = (),
    ) -> DataFrame:
        """Read all partitions, or those matching ``key_filter``, adding ``extra_fields`` to the read schema."""
        schema = StructType([*self.schema, *extra_fields])
        folders = self._folders(key_filter)
        if not folders:
            return self.spark.range(0).select().to(schema.toNullable()).where("FALSE")
        return self.spark.read.schema(schema).parquet(*folders)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write, which must contain at least one partition."""
        folders = (
            f"{self.path}/data/{folder}" for folder in staged.partitions.values()
        )
        return self.spark.read.schema(staged.schema).parquet(*folders)

    def stage(
        self,
        rows: DataFrame,
        partition_expr: str | None = None,
        distribute: Callable[..., DataFrame] = _rebalance,
    ) -> StagedWrite:
        """Write rows, partitioned by the SQL expression ``partition_expr``, without committing them.

        ``distribute`` controls how rows are split across files; it receives the rows and the partition column, if any.
        """
        folder = self._files.new_folder(f"{self.path}/data")
        if partition_expr is None:
            distribute(rows).write.parquet(folder.path)
            subdirs = {UNPARTITIONED: ""}
        else:
            keyed_df = rows.selectExpr("*", f"{partition_expr} AS {_PARTITION_COLUMN}")
            distribute(keyed_df, _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(folder.path)
            names = (
                name
                for name in self._files.children(folder.path)
                if name.startswith(_PARTITION_COLUMN)
            )
            subdirs = {unquote(name.partition("=")[2]): name for name in names}
        self._made |= {
            f"{folder.name}/{subdir}": (folder, subdir) for subdir in subdirs.values()
        }
        return StagedWrite(
            rows.schema,
            {key: f"{folder.name}/{subdir}" for key, subdir in subdirs.items()},
        )

    def commit(
        self, staged: StagedWrite | None = None, drop: Iterable[str] = (), **notes: Any
    ) -> None:
        """Atomically remove the partitions in ``drop``, add the staged data, and update the notes."""
        current, dropped_keys = self.version, set(drop)
        partitions = {
            key: list(folders)
            for key, folders in current.partitions.items()
            if key not in dropped_keys
        }
        for key, folder in staged.partitions.items() if staged else ():
            partitions.setdefault(key, []).append(folder)
        schema = staged.schema.jsonValue() if staged else current.schema
        new_version = TableVersion(
            current.number + 1, schema, partitions, {**current.notes, **notes}
        )
        if not self._files.publish_text(
            self._file(new_version.number), json.dumps(asdict(new_version))
        ):
            self._version = None
            raise WriteError(
                f"Another writer changed {self.path} meanwhile; run the write again"
            )
        self._version = new_version

    def replace(
        self, rows: DataFrame, partition_expr: str | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table with ``rows``."""
        self.commit(self.stage(rows, partition_expr), self.version.partitions, **notes)

    def put(self, key: str, rows: DataFrame) -> None:
        """Overwrite one partition with ``rows``. The operation is idempotent."""
        staged = self.stage(rows)
        self.refresh()
        self.commit(
            StagedWrite(staged.schema, {key: staged.partitions[UNPARTITIONED]}), [key]
        )

    def keep_only(self, keys: Iterable[str | None]) -> None:
        """Drop all partitions not in ``keys``, and `vacuum` if any were dropped."""
        if dropped_keys := self.refresh().partitions.keys() - set(keys):
            self.commit(drop=dropped_keys)
            self.vacuum()

    def vacuum(self) -> None:
        """Delete the folders written by this instance that the table no longer references.

        This invalidates DataFrames read from earlier versions. Data written by earlier runs is never deleted; see
        `unused_folders`.
        """
        referenced = {
            folder
            for folders in self.refresh().partitions.values()
            for folder in folders
        }
        for name in self._made.keys() - referenced:
            folder, subdir = self._made.pop(name)
            folder.remove(subdir)

    def unused_folders(self) -> list[str]:
        """List the unreferenced data folders, for an operator or a lifecycle rule to delete."""
        referenced = {folder.rstrip("/") for folder in self._folders()}
        unused = []
        for write_dir in (
            f"{self.path}/data/{name}"
            for name in self._files.children(f"{self.path}/data")
        ):
            names = [
                name for name in self._files.children(write_dir) if name != "_SUCCESS"
            ]
            partition_dirs = [
                f"{write_dir}/{name}"
                for name in names
                if name.startswith(_PARTITION_COLUMN)
            ]
            unused += [
                folder
                for folder in partition_dirs or [write_dir]
                if names and folder not in referenced
            ]
        return unused

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Numbers have no gaps, so no directory listing is needed."""
        number = self._version.number if self._version else 0
        stride = 1
        while stride:
            found = self._files.exists(self._file(number + stride))
            number, stride = (
                (number + stride, stride * 2) if found else (number, stride // 2)
            )
        return number

    def _folders(self, key_filter: Callable[[str], bool] | None = None) -> list[str]:
        selected = (
            folders
            for key, folders in self.version.partitions.items()
            if key_filter is None or key_filter(key)
        )
        return [
            f"{self.path}/data/{folder}" for folders in selected for folder in folders
        ]

    def _file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def vacuum_tables(*tables: VersionedTable) -> list[str]:
    """Vacuum the tables, then warn about and return the unreferenced folders left by other runs."""
    for table in tables:
        table.vacuum()
    if orphaned_folders := [
        folder for table in tables for folder in table.unused_folders()
    ]:
        warnings.warn(LeftoverFilesWarning(orphaned_folders), stacklevel=3)
    return orphaned_folders


def read_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest `TableVersion` of each table directly under the qualified path ``root``, as JSON in ``value``.

    Manifests are listed and read on the executors, so the driver's work does not grow with the number of tables.
    """

    def list_tables(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "name": pa.array(
                    [entry.base_name for entry in list_entries(root)], pa.string()
                )
            }
        )

    def read_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            f"{root}/{name}/versions"
            for batch in batches
            for name in batch["name"].to_pylist()
        ):
            if manifest_names := [
                entry.base_name
                for entry in list_entries(folder)
                if entry.base_name[0].isdigit()
            ]:
                with open_file(f"{folder}/{max(manifest_names)}") as file:
                    yield pa.record_batch({"value": [file.read().decode()]})

    tables_df = spark.range(1, numPartitions=1).mapInArrow(list_tables, "name string")
    return tables_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_manifests, "value string"
    )
