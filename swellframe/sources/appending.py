"""Append to a stored datasource along a coordinate, rewriting only the partitions that receive new rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from swellframe.errors import AppendRefusedError, WriteError
from swellframe.functions.sql import constant, quote, quote_all, in_range
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID, Datasource
from swellframe.operators import append
from swellframe.operators.joins import join_summary, union_all
from swellframe.session import checkpoint_frame, measured
from swellframe.sources.stored import GROUP_COLUMN, StoredSource


class AppendOperation:
    """Upsert ``new_rows`` into a stored datasource, replacing the existing rows they overlap along ``coordinate``.

    For grids, variables missing from the new rows keep their stored values. For tables, each series is validated
    independently and entire rows are replaced. ``series`` lists the key columns that identify a series. It defaults to
    the table's other coordinates, excluding x and y because a platform may move and a position may be corrected.
    Groups are always validated independently.
    """

    def __init__(
        self,
        source: StoredSource,
        entry: Datasource,
        new_rows: DataFrame,
        coordinate: str,
        series: Sequence[str] | None = None,
        order: str | None = None,
    ):
        if coordinate not in source.entry.coordinates.values():
            raise WriteError(
                f"Cannot append along {coordinate!r}: the coordinates are {source.entry.coordinates}"
            )
        self._source = source
        self._entry = entry
        self._coordinate = coordinate
        self._new = new_rows.drop(order) if order else new_rows
        self._is_grid = entry.container == GRID
        dataset = Dataset(self._new, entry.coordinates, entry.container)
        if self._is_grid or series is None:
            series = (
                dataset.columns_without()
                if self._is_grid
                else dataset.columns_without("x", "y")
            )
        group_columns = [GROUP_COLUMN] if source.layout.grouped else []
        self._keys = [*dict.fromkeys([coordinate, *group_columns, *series])]
        self._series = group_columns if self._is_grid else self._keys[1:]

        self._steps = checkpoint_frame(
            append.get_coordinate_steps(new_rows, coordinate, self._series, order)
        )
        coord_min, coord_max = self._steps.selectExpr(
            f"min({quote(coordinate)})", f"max({quote(coordinate)})"
        ).first()
        self._in_range = (
            "FALSE"
            if coord_min is None
            else in_range(quote(coordinate), coord_min, coord_max)
        )
        self._overlap = source.read_span(
            coordinate, coord_min, coord_max, like=self._new
        ).where(self._in_range)

    def all_or_nothing(self, markers: Mapping[str, Any] | None = None) -> None:
        """Append all rows, or raise `AppendRefusedError` and leave the datasource unchanged."""
        status = append.validate_append(
            self._overlap, self._steps, self._coordinate, self._series
        )
        if status != append.ACCEPTED:
            raise AppendRefusedError(
                status,
                f"along {self._coordinate!r}, {append.REJECTION_REASONS[status]}",
            )
        self._publish(self._new, markers)

    def series_by_series(self) -> DataFrame:
        """Append the series that pass validation, and return the rejected ones with their ``verdict`` and ``reason``.

        Rejected series are also quarantined. This is idempotent: resubmitting the same rows adds no duplicate entries.
        """
        validation_results = append.validate_append_per_series(
            self._overlap, self._steps, self._coordinate, self._series
        )
        reason_expr = f"{constant(append.REJECTION_REASONS, 'map<string,string>')}[verdict] AS reason"
        rejected = validation_results.where(
            f"verdict != '{append.ACCEPTED}'"
        ).selectExpr("*", reason_expr)
        rejected, metrics = measured(
            rejected,
            digest=f"bit_xor(xxhash64({', '.join(quote_all(rejected.columns))}))",
        )
        if metrics["digest"] is not None:
            self._source.quarantine.put(
                f"{metrics['digest']} {self._in_range}", rejected
            )
        self._publish(
            join_summary(
                self._new,
                rejected.selectExpr(*quote_all(self._series)),
                self._series,
                "left_anti",
            )
        )
        return rejected

    def _publish(
        self, new_rows: DataFrame, markers: Mapping[str, Any] | None = None
    ) -> None:
        source = self._source
        partition_keys = source.touched_keys(
            self._steps if self._coordinate == source.layout.time else new_rows
        )
        existing_rows = source.read_keys(partition_keys, like=new_rows)
        merge = append.merge_cells if self._is_grid else append.replace_rows
        frames = [
            merge(existing_rows.where(self._in_range), new_rows, self._keys),
            existing_rows.where(f"({self._in_range}) IS NOT TRUE"),
        ]
        source.commit(
            source.stage(union_all(frames)), partition_keys, self._entry, markers
        )
