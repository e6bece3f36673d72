"""The library's main entry point: query, load, write and maintain datasources by id."""

from __future__ import annotations

import datetime as dt
import json
import re
import warnings
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import batched
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellframe.catalog.entries import documents_to_catalog
from swellframe.catalog.search import search_catalog
from swellframe.catalog.view import Catalog
from swellframe.errors import QueryError, UnknownDatasourceError, WriteError
from swellframe.functions.sql import constant, literal
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID, ID_PATTERN, Datasource
from swellframe.model.geometry import Box
from swellframe.model.query import FeatureCollection, FilterGeometry, Query, Workspace
from swellframe.model.times import EPOCH, to_utc, utc_now
from swellframe.operators.axes import AxisReader, make_axis_reader
from swellframe.operators.columns import decode
from swellframe.operators.joins import estimate_size_bytes
from swellframe.plans.batch import Answers, answer_all
from swellframe.plans.evaluate import evaluate, apply_limit
from swellframe.plans.places import collection_to_layer, get_pushdown_box
from swellframe.session import checkpoint_frame, observe_metrics, run_concurrently
from swellframe.sources import inference, writing
from swellframe.sources.appending import AppendOperation
from swellframe.sources.cache import CacheResult, ResultCache
from swellframe.sources.cycles import append_cycles
from swellframe.sources.files import Files
from swellframe.sources.readers import READERS
from swellframe.sources.stored import GROUP_COLUMN, StoredSource
from swellframe.sources.versioned import (
    VersionedTable,
    vacuum_tables,
    read_latest_versions,
)

# Delivering a table result with at least this many rows emits a warning. The result is never truncated.
LARGE_RESULT_ROWS = 2_000_000

_DELETE_BATCH_SIZE = 256

QueryLike = Query | Mapping[str, Any] | str | None


class WrittenResult(NamedTuple):
    """A written query result and the number of rows that matched before any limit."""

    frame: DataFrame
    n_matches: int


class DeleteResult(NamedTuple):
    """The deleted ``ids`` and their ``leftovers``: folders that remain because other runs wrote them."""

    ids: list[str]
    leftovers: list[str]


class Store:
    """Datasources stored under ``root``, on any file system Spark supports. ``clock`` returns the current UTC time."""

    def __init__(
        self, spark: SparkSession, root: str, clock: Callable[[], dt.datetime] = utc_now
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock
        self._attached: dict[str, tuple[Datasource, DataFrame | None]] = {}
        self._sources: dict[str, StoredSource] = {}
        self._axis_readers: dict[str, tuple[Any, AxisReader]] = {}

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark, self.root)

    @cached_property
    def _cache(self) -> ResultCache:
        return ResultCache(
            self.spark,
            f"{self.root}/cache",
            lambda: (self.clock() - EPOCH).total_seconds(),
        )

    def __contains__(self, datasource_id: str) -> bool:
        return self._find(datasource_id) is not None

    def attach(self, entry: Datasource, frame: DataFrame | None = None) -> None:
        """Register a DataFrame, or the files that ``entry`` references, on this instance only. Nothing is written."""
        self._attached[entry.id] = entry, frame
        self._axis_readers.pop(entry.id, None)

    def get_datasource(self, datasource_id: str) -> Datasource:
        """Return the catalog entry of a datasource."""
        entry = self._find(datasource_id)
        if entry is None:
            raise UnknownDatasourceError(datasource_id)
        return entry

    def get_catalog(
        self,
        search: str | None = None,
        timefilter: Any = None,
        geofilter: Any = None,
        limit: int | None = None,
    ) -> Catalog:
        """Return the datasources that match all ``search`` terms and intersect the time range and box or geometry."""
        attached = constant(
            [json.dumps(entry.to_document()) for entry, _ in self._attached.values()],
            "array<string>",
        )
        documents_df = self.spark.sql(
            f"SELECT parse_json(col) AS document FROM explode({attached})"
        )
        if self._files.exists(sources_path := f"{self.root}/sources"):
            versions_df = read_latest_versions(
                self.spark, self._files.qualified(sources_path)
            )
            stored_df = checkpoint_frame(
                versions_df.selectExpr(
                    "variant_get(parse_json(value), '$.notes.entry') AS document"
                )
            )
            documents_df = documents_df.union(
                stored_df.where("NOT is_variant_null(document)")
            )
        catalog_df = documents_to_catalog(documents_df)
        return Catalog(
            search_catalog(
                catalog_df, self.clock(), search, timefilter, geofilter, limit
            ),
            self,
        )

    def dataset(
        self,
        datasource_id: str,
        parameters: Mapping[str, Any] | None = None,
        time_range: tuple[dt.datetime | None, dt.datetime | None] = (None, None),
        bbox: Box | None = None,
    ) -> Dataset:
        """Load a datasource's rows with their column metadata. Grid variables are decoded to physical units.

        The ``group`` parameter selects one group of a stored datasource. Rows outside ``time_range`` or ``bbox`` may be
        pruned.
        """
        entry = self.get_datasource(datasource_id)
        parameters = {**entry.parameters, **(parameters or {})}
        df = self._attached.get(datasource_id, (entry, None))[1]
        coordinates = dict(entry.coordinates)
        if self._holds_rows(entry):
            df = self._source(entry.id).read(
                *time_range, group=parameters.get("group"), box=bbox
            )
            coordinates |= (
                {"group": GROUP_COLUMN} if self._source(entry.id).layout.grouped else {}
            )
        elif df is None:
            df = READERS[entry.driver](self.spark, entry, parameters)
        df = inference.with_utc_time(df, coordinates)
        entry_flags = {"has_bounds": entry.has_bounds, "multipart": entry.multipart}
        dataset = Dataset(
            df, coordinates, entry.container, entry.crs, entry.row_id, **entry_flags
        )
        attributes = {
            name: entry.variables.get(name, {}).get("attrs", {})
            for name in dataset.variables
        }
        if entry.container == GRID:
            df = decode(df, attributes)
            attributes = {
                attrs.get("unpacked_name", name): attrs
                for name, attrs in attributes.items()
            }
        attributes |= {
            name: column.get("attrs", {})
            for name, column in entry.schema["coords"].items()
        }
        return dataset.with_frame(df, attributes=attributes)

    def load_datasource(
        self, datasource_id: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Load all rows of a datasource, warning if it is empty."""
        df = self.dataset(datasource_id, parameters).frame
        if df.isEmpty():
            warnings.warn(
                f"No data found in datasource {datasource_id!r}", stacklevel=2
            )
        return df

    def query(
        self,
        query: QueryLike = None,
        /,
        *,
        cache_timeout: float = 0,
        now: Any = None,
        check_size: bool = False,
        **query_kwargs: Any,
    ) -> DataFrame:
        """Return the result of a query, given as a `Query`, a mapping, a JSON string or keyword arguments.

        With ``cache_timeout``, a cached result of the same query is reused if it is at most that many seconds old.
        Relative times are resolved against ``now``, which defaults to the store's clock. The result is lazy;
        ``check_size`` runs one extra job to warn if it is empty or a very large table.
        """
        query = Query.parse(query, **query_kwargs)
        df = self.answer(query, cache_timeout, now).frame
        if check_size:
            _warn_on_result_size(
                df.count(), self.get_datasource(query.datasource).container
            )
        return df

    def answer(
        self, query: Query, cache_timeout: float = 0, now: Any = None
    ) -> CacheResult:
        """Like `query`, but also report whether the result came from the cache."""
        if cache_timeout:
            return self._cache.fetch(
                query,
                lambda: self.evaluate(query, now).frame,
                cache_timeout,
                now and to_utc(now),
            )
        return CacheResult(self.evaluate(query, now).frame, from_cache=False)

    def evaluate(
        self, query: Query, now: Any = None, layer: Dataset | None = None
    ) -> Dataset:
        """Return the result of a query with its column metadata. ``layer`` overrides the query's geofilter layer."""
        now, timefilter = self._now(now), query.timefilter
        time_range = (
            tuple(timefilter.resolved(now))
            if timefilter and timefilter.type == "range"
            else (None, None)
        )
        bbox = get_pushdown_box(query, self.get_datasource(query.datasource))
        dataset = self.dataset(query.datasource, query.parameters, time_range, bbox)
        axis_reader = (
            self._axes_of(query, dataset.frame) if dataset.container == GRID else None
        )
        return evaluate(
            query,
            dataset,
            now,
            layer or self.layer(query.geofilter and query.geofilter.geom),
            axis_reader,
        )

    def layer(self, geom: Any) -> Dataset | None:
        """Resolve a geofilter's ``geom`` to a feature layer, if it is a collection or references another datasource."""
        if isinstance(geom, FeatureCollection):
            return collection_to_layer(self.spark, geom)
        layer = (
            self.dataset(geom.id, geom.parameters)
            if isinstance(geom, FilterGeometry)
            else None
        )
        if layer and not layer.has("g"):
            raise QueryError(f"Datasource {geom.id!r} has no geometries to filter by")
        return layer

    def run_workspace(
        self, workspace: Workspace | Mapping[str, Any]
    ) -> dict[str, DataFrame]:
        """Return the result of every query in a workspace, keyed by query id."""
        workspace = (
            workspace if isinstance(workspace, Workspace) else Workspace(**workspace)
        )
        return {
            query_id: self.query(query) for query_id, query in workspace.queries.items()
        }

    def answer_all(
        self,
        requests_df: DataFrame,
        datasource_ids: Sequence[str],
        filters_df: DataFrame | None = None,
        interp: str | None = None,
    ) -> Answers:
        """Evaluate a DataFrame of query documents against the given datasources; see `swellframe.plans.batch`."""
        return answer_all(requests_df, self, datasource_ids, filters_df, interp)

    def deliver(
        self, folder: str, query: QueryLike = None, /, **query_kwargs: Any
    ) -> WrittenResult:
        """Write the result of a query to a new folder as Parquet, warning if it is empty or a very large table."""
        query = Query.parse(query, **query_kwargs)
        matches = self.evaluate(Query.parse(query, limit=None))
        result_df, get_metrics = observe_metrics(
            apply_limit(matches, query.limit).frame, n_rows="count(1)"
        )
        result_df.write.parquet(folder)
        n_written = get_metrics()["n_rows"] or 0
        n_matches = matches.frame.count() if n_written == query.limit else n_written
        _warn_on_result_size(n_matches, matches.container)
        return WrittenResult(
            self.spark.read.schema(result_df.schema).parquet(folder), n_matches
        )

    def write_datasource(
        self,
        datasource_id: str,
        data: DataFrame | pd.DataFrame | None = None,
        *,
        append: str | bool = False,
        overwrite: bool = False,
        crs: Any = None,
        group: str | None = None,
        order: str | None = None,
        batch: tuple[str, int] | None = None,
        period: str | None = None,
        series: Sequence[str] | None = None,
        **properties: Any,
    ) -> Datasource:
        """Write data and its catalog entry atomically, or only the entry if ``data`` is None.

        An unknown id creates a datasource, and metadata missing from ``properties`` is inferred from the data.
        ``overwrite`` replaces the data and preserves the properties. ``append=True`` adds rows.
        ``append="<coordinate>"`` replaces the overlap along that coordinate, following `swellframe.operators.append`;
        ``order`` optionally names a column, not stored, that gives the order in which the values were sent, and
        ``series`` the key columns of a table's series. With neither ``overwrite`` nor ``append``, a grid is overwritten
        and a table is appended to.

        ``crs`` is the coordinate reference system of the data and of ``geom``. ``group`` restricts the write to one
        named group of the datasource. ``batch`` is a writer name and an increasing batch id; a batch that is already
        committed is skipped. ``period`` is the time partition granularity for new data: hour, day (the default),
        month, year or all.
        """
        existing = self._find(datasource_id)
        if (
            datasource_id in self._attached
            or data is not None
            and existing
            and existing.driver in READERS
        ):
            raise WriteError(
                f"The data of {datasource_id!r} lies outside the store and is only read"
            )
        if append and existing is None:
            raise WriteError(
                f"Cannot append to {datasource_id!r}, which does not exist"
            )
        entry = writing.create_or_update_entry(
            self.spark, datasource_id, existing, properties, self.clock(), crs
        )
        source = self._source(datasource_id)
        if data is None:
            writing.write_entry(source, entry, drop_rows=overwrite)
        else:
            options = writing.WriteOptions(
                append, overwrite, group, order, batch, period, series
            )
            writing.write_rows(
                source, entry, inference.to_frame(self.spark, data), options
            )
        return source.entry

    def declare(
        self,
        datasource_id: str,
        schema: StructType,
        period: str = "day",
        **properties: Any,
    ) -> StoredSource:
        """Return a stored datasource for use as a streaming sink, creating an empty one if it does not exist."""
        if datasource_id not in self:
            entry = writing.create_or_update_entry(
                self.spark, datasource_id, None, properties, self.clock()
            )
            writing.write_empty(self._source(datasource_id), entry, schema, period)
        return self.stored(datasource_id)

    def append_cycles(
        self,
        datasource_id: str,
        cycles_df: DataFrame,
        along: str,
        issued_col: str = "issued",
        step_col: str = "step_no",
    ) -> DataFrame:
        """Append forecast cycles to a stored grid; see `swellframe.sources.cycles.append_cycles`."""
        return append_cycles(
            self.stored(datasource_id), cycles_df, along, issued_col, step_col
        )

    def append_series(
        self,
        datasource_id: str,
        df: DataFrame,
        along: str,
        series: Sequence[str] | None = None,
    ) -> DataFrame:
        """Append to each series of a stored table independently, and return the rejected series with the reasons."""
        source = self.stored(datasource_id)
        entry = source.entry.changed(modified=self.clock())
        df = inference.with_utc_time(df, entry.coordinates)
        return AppendOperation(source, entry, df, along, series).series_by_series()

    def cluster_by_place(
        self,
        datasource_id: str,
        period: str = "all",
        rows_per_block: int = 4_000_000,
        least_blocks: int = 64,
    ) -> list[str]:
        """Rewrite a stored table or grid with its rows clustered spatially, then `vacuum`.

        A box or polygon query then reads only the blocks it intersects, and later writes use the same layout. The
        new layout is committed atomically, and the catalog entry does not change. With a ``period`` of ``all``, a block
        holds the full history of its area, which is best for long series; choose a shorter period for a datasource
        that is trimmed or has overlaps replaced, since those operations rewrite whole periods.
        """
        self.stored(datasource_id).cluster(period, rows_per_block, least_blocks)
        return self.vacuum(datasource_id)

    def update_metadata(self, datasource_id: str, **properties: Any) -> Datasource:
        """Update the properties of a catalog entry. Its schema and data location cannot be changed."""
        self.stored(datasource_id)
        properties.pop("schema", None)
        return self.write_datasource(datasource_id, **properties)

    def delete_datasource(self, datasource_id: str) -> DeleteResult:
        """Delete a datasource's entry and data; see `vacuum` for which files are removed."""
        return self._delete([self.stored(datasource_id).entry.id])

    def apply_retention(self, datasource_id: str, now: Any = None) -> list[str]:
        """Delete rows older than the archive period or beyond the forecast horizon as of ``now``, then `vacuum`."""
        source = self.stored(datasource_id)
        now = self._now(now)
        retention = source.entry.parchive
        horizon = source.entry.pforecast
        if retention is not None or horizon is not None:
            source.trim(
                None if retention is None else now - retention,
                None if horizon is None else now + horizon,
            )
        return vacuum_tables(*source.tables)

    def expire(self, now: Any = None) -> DeleteResult:
        """Delete the stored datasources that have expired."""
        expired_df = self.get_catalog().frame.where(
            f"expires <= {literal(self._now(now))}"
        )
        return self._delete(
            [
                key
                for key in Catalog(expired_df, self).keys()
                if key not in self._attached
            ]
        )

    def vacuum(self, datasource_id: str) -> list[str]:
        """Delete the files that this instance wrote for a datasource and that are no longer referenced.

        Unreferenced folders written by other runs are kept. They are returned and listed in a `LeftoverFilesWarning`,
        for an operator or a lifecycle rule to delete.
        """
        return vacuum_tables(*self._source(datasource_id).tables)

    def quarantine(self, datasource_id: str) -> VersionedTable:
        """Return the table of records rejected during ingestion into a datasource, with the reasons."""
        table = self._source(datasource_id).quarantine
        table.refresh()
        return table

    def stored(self, datasource_id: str) -> StoredSource:
        """Return the `StoredSource` holding the rows and catalog entry of a stored datasource."""
        if datasource_id in self._attached:
            raise WriteError(f"Datasource {datasource_id!r} is attached, not stored")
        return self._source(self.get_datasource(datasource_id).id)

    def _delete(self, ids: list[str]) -> DeleteResult:
        sources = [self._source(datasource_id) for datasource_id in ids]
        for batch in batched(sources, _DELETE_BATCH_SIZE):
            run_concurrently(self.spark, *(source.delete for source in batch))
        return DeleteResult(
            ids,
            vacuum_tables(*(table for source in sources for table in source.tables)),
        )

    def _now(self, override: Any) -> dt.datetime:
        return self.clock() if override is None else to_utc(override)

    def _source(self, datasource_id: str) -> StoredSource:
        if not re.fullmatch(ID_PATTERN, datasource_id):
            raise WriteError(
                f"{datasource_id!r} is not 3 to 80 lower-case letters, digits, '_' and '-'"
            )
        if datasource_id not in self._sources:
            self._sources[datasource_id] = StoredSource(
                self.spark, f"{self.root}/sources/{datasource_id}", self._files
            )
        return self._sources[datasource_id]

    def _find(self, datasource_id: str) -> Datasource | None:
        if datasource_id in self._attached:
            return self._attached[datasource_id][0]
        if not re.fullmatch(ID_PATTERN, datasource_id):
            return None
        self._source(datasource_id).table.refresh()
        return self._source(datasource_id).entry

    def _holds_rows(self, entry: Datasource) -> bool:
        return entry.id not in self._attached and entry.driver not in READERS

    def _axes_of(self, query: Query, frame: DataFrame) -> AxisReader:
        """Return the axis reader for the full grid, cached until the grid changes.

        A stored grid has its axis values persisted with it. Any other grid requires one scan of its coordinates.
        """
        entry = self.get_datasource(query.datasource)
        source = self._source(entry.id)
        parameters = {**entry.parameters, **query.parameters}

        def load_axis_values() -> DataFrame:
            stored_axes_df = (
                source.axis_values(parameters.get("group"))
                if self._holds_rows(entry)
                else None
            )
            return (
                self.dataset(entry.id, parameters).frame
                if stored_axes_df is None
                else stored_axes_df
            )

        if self._holds_rows(entry):
            fingerprint = source.table.version.number, parameters
        else:
            fingerprint = (
                sorted(frame.inputFiles()),
                estimate_size_bytes(frame),
                parameters,
            )
        if self._axis_readers.get(entry.id, (None,))[0] != fingerprint:
            self._axis_readers[entry.id] = fingerprint, make_axis_reader(
                load_axis_values
            )
        return self._axis_readers[entry.id][1]


def _warn_on_result_size(n_rows: int, container: str) -> None:
    if n_rows == 0:
        warnings.warn("No data found for the query", stacklevel=3)
    elif n_rows >= LARGE_RESULT_ROWS and container != GRID:
        warnings.warn(
            f"The query matches {n_rows} rows; consider a more specific one",
            stacklevel=3,
        )
