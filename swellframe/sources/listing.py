"""List objects and aggregate their sizes in a file store, from an inventory table or a file system folder.

An inventory has the columns ``object_name``, ``size_bytes`` and ``modified``. A name that ends in ``/`` is a folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from swellframe.functions.sql import all_of, literal, matches
from swellframe.functions.values import format_size
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import union_all
from swellframe.session import measured, register_pickle_by_value
from swellframe.sources.files import Files
from swellframe.sources.task_files import list_entries

register_pickle_by_value(__name__)

_IS_FILE = "NOT endswith(object_name, '/')"
_INVENTORY_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified": pa.timestamp("us"),
    }
)


def build_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Build an inventory of all files under ``root``, including empty and hidden ones, named by relative path.

    Folders are listed breadth-first in Spark tasks. File contents are not read.
    """
    files = Files(spark, root)
    if not files.exists(root):
        raise FileNotFoundError(f"Nothing lies under {root!r}")
    root_uri = files.qualified(root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["object_name"].to_pylist())
        records = (
            _to_inventory_row(name, entry)
            for name in names
            for entry in list_entries(f"{root_uri}/{name}")
        )
        for rows in batched(records, 8192):
            yield pa.record_batch(list(zip(*rows)), _INVENTORY_SCHEMA)

    folders = spark.sql("SELECT '' AS object_name")
    n_folders = 1
    levels = []
    while n_folders:
        partitioned = folders.repartition(
            min(n_folders, 4 * spark.sparkContext.defaultParallelism), "object_name"
        )
        listing = partitioned.mapInArrow(
            list_folders,
            from_arrow_schema(_INVENTORY_SCHEMA, prefer_timestamp_ntz=True),
        )
        level, metrics = measured(listing, n_folders=f"count_if(NOT {_IS_FILE})")
        levels.append(level.where(_IS_FILE))
        folders = level.where(f"NOT {_IS_FILE}").select("object_name")
        n_folders = metrics["n_folders"]
    return union_all(levels)


def _to_inventory_row(
    folder: str, entry: fs.FileInfo
) -> tuple[str, int | None, int | None]:
    if entry.type == fs.FileType.Directory:
        return f"{folder}{entry.base_name}/", None, None
    return (
        f"{folder}{entry.base_name}",
        entry.size,
        entry.mtime_ns and entry.mtime_ns // 1000,
    )


def list_objects(
    inventory: DataFrame,
    path: str = "",
    recursive: bool = False,
    name_prefix: str | None = None,
    pattern: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """List the objects under ``path``, with ``size_text`` and the listing's ``total_objects`` and ``total_bytes``.

    ``name_prefix`` and the glob ``pattern`` apply to the name after the last ``/``. Without ``recursive``, nested
    objects are collapsed into the immediate subfolders of ``path``. ``limit`` applies after sorting by name.
    """
    folder = path.strip("/") + "/" if path.strip("/") else ""
    descendants = inventory.where(
        f"startswith(object_name, {literal(folder)}) AND object_name != {literal(folder)}"
    )
    listing = descendants.select("object_name", "size_bytes", "modified")
    if not recursive:
        child = f"concat({literal(folder)}, regexp_extract(substr(object_name, {len(folder) + 1}), '^[^/]*/?', 0))"
        child_aggs = {
            name: f"max(IF(object_name = {child}, {name}, NULL))"
            for name in ("size_bytes", "modified")
        }
        listing = grouped(listing, {"_child": child}, child_aggs).withColumnRenamed(
            "_child", "object_name"
        )

    name = "substring_index(object_name, '/', -1)"
    filters = [f"startswith({name}, {literal(name_prefix)})"] if name_prefix else []
    listing = listing.where(
        all_of(filters + ([matches(name, _glob_to_regex(pattern))] if pattern else []))
    )
    if limit is not None:
        listing = listing.orderBy("object_name").limit(limit)

    n_objects, n_bytes = listing.selectExpr(
        "count(1)", "coalesce(sum(size_bytes), 0)"
    ).first()
    if n_objects == 0 and descendants.isEmpty():
        raise FileNotFoundError(f"Nothing lies under {path!r}")
    totals = f"{n_objects}L AS total_objects", f"{n_bytes}L AS total_bytes"
    return listing.selectExpr("*", f"{format_size('size_bytes')} AS size_text", *totals)


def _glob_to_regex(glob: str) -> str:
    """Convert a glob with ``*``, ``?`` and ``[...]`` to a regular expression."""

    def translate(token: re.Match[str]) -> str:
        if token["set"]:
            return (
                "["
                + ("^" if token["negated"] else "")
                + re.sub(r"[\\\[&^]", r"\\\g<0>", token["set"])
                + "]"
            )
        return {"*": "[^/]*", "?": "[^/]"}.get(token[0], re.escape(token[0]))

    return re.sub(
        r"\[(?P<negated>!?)(?P<set>[^\]]+)\]|.", translate, glob, flags=re.DOTALL
    )


def compute_folder_totals(inventory: DataFrame) -> DataFrame:
    """Compute ``n_files``, ``total_bytes`` and ``last_modified`` for each explicit or implicit ``folder`` at any depth.

    Objects are pre-aggregated by parent folder, so only folder rows, not file rows, are exploded for each ancestor.
    """
    parent = "left(object_name, length(object_name) - length(substring_index(object_name, '/', -1)))"
    parent_aggs = {
        "n_files": f"count_if({_IS_FILE})",
        "total_bytes": f"sum(IF({_IS_FILE}, coalesce(size_bytes, 0), 0))",
        "last_modified": f"max(IF({_IS_FILE}, modified, NULL))",
    }
    parents = grouped(
        inventory.where("contains(object_name, '/')"), {"_parent": parent}, parent_aggs
    )
    ancestors = parents.selectExpr(
        "*", "explode(sequence(1, regexp_count(_parent, '/'))) AS _depth"
    )
    totals = {
        "n_files": "sum(n_files)",
        "total_bytes": "sum(total_bytes)",
        "last_modified": "max(last_modified)",
    }
    return grouped(
        ancestors,
        {"folder": "concat(substring_index(_parent, '/', _depth), '/')"},
        totals,
    )
