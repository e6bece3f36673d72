"""The result of a catalog search as a read-only collection of entries."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, Row

from swellframe.catalog.entries import row_to_entry, get_entry_row
from swellframe.errors import DatasourceError
from swellframe.functions.sql import literal
from swellframe.model.datasource import Datasource
from swellframe.model.query import Query

if TYPE_CHECKING:
    from swellframe.store import Store

_log = logging.getLogger(__name__)
_MAX_DISPLAY_ENTRIES = 20


class Catalog:
    """Catalog entries keyed by datasource id. Use ``frame``, the underlying DataFrame, for bulk operations.

    Entries that fail datasource validation are logged and returned as None.
    """

    def __init__(self, frame: DataFrame, store: Store):
        self.frame, self._store = frame, store

    def __len__(self) -> int:
        return self.frame.count()

    def __contains__(self, datasource_id: str) -> bool:
        return not self.frame.where(
            f"datasource_id = {literal(datasource_id)}"
        ).isEmpty()

    def __getitem__(self, datasource_id: str) -> Datasource | None:
        return _entry_or_none(get_entry_row(self.frame, datasource_id))

    def __iter__(self) -> Iterator[Datasource | None]:
        return map(
            _entry_or_none, self.frame.orderBy("datasource_id").toLocalIterator()
        )

    def __str__(self) -> str:
        preview = (
            self.frame.select("name", "datasource_id")
            .orderBy("datasource_id")
            .take(_MAX_DISPLAY_ENTRIES)
        )
        return "\n  ".join(
            [
                f"Catalog of {len(self)} datasources",
                *(f"{name} [{key}]" for name, key in preview),
            ]
        )

    def keys(self) -> Iterator[str]:
        """Iterate over the ids in sorted order, fetching one partition at a time."""
        return (
            key
            for (key,) in self.frame.select("datasource_id")
            .orderBy("datasource_id")
            .toLocalIterator()
        )

    @property
    def ids(self) -> list[str]:
        """All ids, collected to the driver. Intended for filtered or limited search results."""
        return list(self.keys())

    def load(self, datasource_id: str) -> DataFrame:
        """Load a datasource from this catalog."""
        return self._store.load_datasource(
            get_entry_row(self.frame, datasource_id).datasource_id
        )

    def query(self, query: Query | Mapping[str, Any] | str) -> DataFrame:
        """Run a query against a datasource in this catalog."""
        query = Query.parse(query)
        get_entry_row(self.frame, query.datasource)
        return self._store.query(query)


def _entry_or_none(row: Row) -> Datasource | None:
    try:
        return row_to_entry(row)
    except DatasourceError as error:
        _log.warning("Passing over a catalog entry: %s", error)
        return None
