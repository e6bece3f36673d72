"""Append forecast cycles to a stored grid, regardless of how their rows are split across calls or batches.

A batch boundary may leave the latest cycle incomplete, so it stays *open*: its rows and the cells it overwrote are
saved in a side table. If more of its rows arrive, the cycle is rolled back and revalidated in full.

Every full or partial cycle gets a *receipt* containing a digest of its rows, which is used to detect redelivery.
Receipts and the open cycle are written first and take effect only once the grid's commit references them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row

from swellframe.errors import WriteError
from swellframe.functions.sql import literal, quote, quote_all, in_range
from swellframe.functions.times import epoch_micros
from swellframe.model.times import to_utc
from swellframe.operators.append import merge_cells
from swellframe.operators.cycles import (
    IS_ACCEPTED,
    validate_cycles,
    refused,
    summarise_cycles,
    build_verdict_report,
)
from swellframe.operators.joins import union_all
from swellframe.session import checkpoint_frame, run_concurrently
from swellframe.sources.stored import StoredSource
from swellframe.sources.versioned import VersionedTable

_LATE = "late"
_QUARANTINE_KEY = "cycles"


def append_cycles(
    source: StoredSource,
    cycles: DataFrame,
    time: str,
    issued: str,
    step: str,
    keep_issued: bool = False,
    marks: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Append forecast cycles to a stored grid in issue order and return the report from `build_verdict_report`.

    Rejected cycles are quarantined, and rows that arrive after a newer cycle are recorded there as ``late``. Previously
    received cycles are skipped. With ``keep_issued``, each cell keeps the issue time of the cycle that wrote it.
    """
    if time != source.entry.coordinates.get("t"):
        raise WriteError(
            f"Cannot append cycles along {time!r}: the coordinates are {source.entry.coordinates}"
        )
    feed = _CycleFeed(
        source, time, issued, step, (step,) if keep_issued else (step, issued)
    )
    summaries = feed.summarise(cycles)
    cycles, pending, late = feed.sort_out(cycles, summaries)
    validated = validate_cycles(
        pending,
        partial(source.read_span, time, like=cycles.drop(*feed.not_stored)),
        time,
    )
    verdicts = union_all([validated, refused(late, _LATE)])
    feed.apply(cycles, verdicts, summaries, marks or {})
    return build_verdict_report(verdicts)


@dataclass(frozen=True)
class _CycleFeed:
    """The target grid and column mapping for ingesting forecast cycles."""

    source: StoredSource
    time: str
    issued: str
    step: str
    not_stored: tuple[str, ...]

    def summarise(self, cycles: DataFrame) -> DataFrame:
        return summarise_cycles(cycles, self.time, self.issued, self.step)

    def sort_out(
        self, cycles: DataFrame, summaries: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows and summaries of cycles pending validation, and the summaries of late cycles."""
        source = self.source
        state = self.source.marks.get("open_cycle")
        if state is None:
            return cycles, summaries, summaries.limit(0)
        last = literal(to_utc(source.marks["last_issued"]))
        issued = quote(self.issued)
        unseen = summaries.where(f"issued <= {last}").join(
            self._receipts(summaries), ["issued", "digest"], "left_anti"
        )
        unseen = checkpoint_frame(unseen)
        can_roll_back = all(
            source.table.version.partitions.get(key) == [path]
            for key, path in state["wrote"].items()
        )
        if not can_roll_back or unseen.where(f"issued = {last}").isEmpty():
            return (
                cycles.where(f"{issued} > {last}"),
                summaries.where(f"issued > {last}"),
                unseen,
            )
        rows = (
            self._taken_back(state)
            .selectExpr(*quote_all(cycles.columns))
            .union(cycles.where(f"{issued} >= {last}"))
        )
        return rows, self.summarise(rows), unseen.where(f"issued < {last}")

    def apply(
        self,
        cycles: DataFrame,
        verdicts: DataFrame,
        summaries: DataFrame,
        marks: Mapping[str, Any],
    ) -> None:
        """Quarantine rejected cycles, upsert the accepted ones in a single commit, and leave the latest cycle open."""
        source, stats = self.source, _outline(verdicts)
        if stats.last is None:
            return self._record(verdicts, stats)
        accepted = verdicts.where(IS_ACCEPTED)
        key = uuid.uuid4().hex
        affected_keys = source.touched_keys(
            accepted.selectExpr(f"explode(times) AS {quote(self.time)}")
        )
        stored = source.read_keys(affected_keys, like=cycles.drop(*self.not_stored))
        backup = [
            cycles.where(f"{quote(self.issued)} = {literal(stats.last)}").selectExpr(
                "*", "FALSE AS _displaced"
            )
        ]
        if stats.last_is_accepted:
            before = self._merged(
                stored,
                cycles,
                accepted.where(f"issued < {literal(stats.last)}"),
                stats.span,
            )
            backup.append(
                before.where(self._within(stats.last_span)).selectExpr(
                    "*", "TRUE AS _displaced"
                )
            )
        receipts = union_all(
            df.select("issued", "digest")
            for df in (self._receipts(summaries), summaries, verdicts)
        )
        staged, *_ = run_concurrently(
            cycles.sparkSession,
            lambda: (
                source.stage(self._merged(stored, cycles, accepted, stats.span))
                if stats.n_accepted
                else None
            ),
            lambda: source.open_cycle.put(key, union_all(backup)),
            lambda: source.receipts.put(key, receipts.distinct()),
            lambda: self._record(verdicts, stats),
        )
        written = staged.partitions if stats.last_is_accepted else {}
        written = {
            part: folder
            for part, folder in written.items()
            if source.layout.overlaps(part, *stats.last_span)
        }
        state = {"key": key, "span": list(map(str, stats.last_span)), "wrote": written}
        source.commit(
            staged,
            affected_keys,
            marks={**marks, "last_issued": str(stats.last), "open_cycle": state},
        )
        for table in (source.open_cycle, source.receipts):
            table.keep_only([key])

    def _merged(
        self,
        stored: DataFrame,
        cycles: DataFrame,
        accepted: DataFrame,
        span: Sequence[dt.datetime],
    ) -> DataFrame:
        """Return the stored cells merged with the ``accepted`` cycles. Cells outside ``span`` are not shuffled."""
        updates = cycles.join(
            accepted.selectExpr(f"issued AS {quote(self.issued)}"),
            self.issued,
            "left_semi",
        )
        rank = f"{epoch_micros(quote(self.issued))} - {epoch_micros(literal(dt.datetime.min))}"
        keys = list(self.source.entry.coordinates.values())
        columns = cycles.drop(*self.not_stored).columns
        merged = merge_cells(
            stored.where(self._within(span)), updates, keys, rank, columns
        )
        return union_all([merged, stored.where(f"{self._within(span)} IS NOT TRUE")])

    def _taken_back(self, state: Mapping[str, Any]) -> DataFrame:
        """Roll back the open cycle's changes to the grid and return the cycle's rows."""
        source = self.source
        backup = self._committed(self.source.open_cycle)
        if affected_keys := list(state["wrote"]):
            others = source.table.read(affected_keys.__contains__).where(
                f"{self._within(state['span'])} IS NOT TRUE"
            )
            restored = union_all([others, backup.where("_displaced")]).selectExpr(
                *quote_all(others.columns)
            )
            source.commit(
                source.stage(restored),
                affected_keys,
                marks={"open_cycle": {**state, "wrote": {}}},
            )
        return backup.where("NOT _displaced")

    def _receipts(self, like: DataFrame) -> DataFrame:
        return (
            self._committed(self.source.receipts)
            if self.source.receipts.refresh().schema
            else like.limit(0)
        )

    def _committed(self, table: VersionedTable) -> DataFrame:
        table.refresh()
        return table.read(self.source.marks.get("open_cycle", {}).get("key", "").__eq__)

    def _record(self, verdicts: DataFrame, stats: Row) -> None:
        """Quarantine rejected cycles. An existing record is replaced only when the same cycle is revalidated."""
        quarantine = self.source.quarantine
        rejected = build_verdict_report(verdicts.where(f"NOT {IS_ACCEPTED}"))
        if _QUARANTINE_KEY in quarantine.refresh().partitions and (
            stats.last or stats.n_refused
        ):
            existing = quarantine.read(_QUARANTINE_KEY.__eq__).selectExpr(
                "*", f"verdict = '{_LATE}' AS _is_late"
            )
            validated = verdicts.where(f"verdict != '{_LATE}'").selectExpr(
                "issued", "FALSE AS _is_late"
            )
            retained = existing.join(
                validated, ["issued", "_is_late"], "left_anti"
            ).drop("_is_late")
            quarantine.put(_QUARANTINE_KEY, union_all([retained, rejected]).distinct())
            quarantine.vacuum()
        elif stats.n_refused:
            quarantine.put(_QUARANTINE_KEY, rejected)

    def _within(self, span: Sequence[Any]) -> str:
        return in_range(quote(self.time), *map(to_utc, span))


def _outline(verdicts: DataFrame) -> Row:
    """Return accepted and rejected counts, the time ``span`` of accepted cycles, and the ``last`` cycle validated."""
    sort_key = f"IF(verdict = '{_LATE}', NULL, issued)"
    first, last = "times[0]", "element_at(times, -1)"
    return verdicts.selectExpr(
        f"count_if({IS_ACCEPTED}) AS n_accepted",
        f"count_if(NOT {IS_ACCEPTED}) AS n_refused",
        f"array(min({first}) FILTER (WHERE {IS_ACCEPTED}), max({last}) FILTER (WHERE {IS_ACCEPTED})) AS span",
        f"max({sort_key}) AS last",
        f"max_by({IS_ACCEPTED}, {sort_key}) AS last_is_accepted",
        f"max_by(array({first}, {last}), {sort_key}) AS last_span",
    ).first()
