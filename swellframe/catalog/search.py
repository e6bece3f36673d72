"""Search for datasources by keyword, time range and location."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from swellframe.catalog.entries import with_time_range
from swellframe.errors import QueryError
from swellframe.functions.sql import all_of, any_of, literal, quote
from swellframe.model.geometry import Box, Geometry
from swellframe.model.query import FilterGeometry, GeoFilter, TimeFilter
from swellframe.operators.aggregate import grouped
from swellframe.operators.spatial import (
    filter_intersecting_features,
    index_shapes,
    position_predicate,
    filter_valid_geometries,
)
from swellframe.session import measured

# Sentinel bounds for open-ended time ranges in a search.
EARLIEST = dt.datetime(1, 1, 1)
LATEST = dt.datetime(2500, 1, 1)

SEARCH_COLUMNS = ("datasource_id", "name", "description")


def matches_keywords(keywords: str) -> str:
    """Build a case-insensitive predicate requiring each keyword in an entry's id, name, description or tags."""

    def contains_word(word: str) -> str:
        in_tag = f"exists(tags, _tag -> contains(lower(_tag), {word}))"
        return any_of(
            [
                *(f"contains(lower({column}), {word})" for column in SEARCH_COLUMNS),
                in_tag,
            ]
        )

    return all_of(contains_word(f"lower({literal(word)})") for word in keywords.split())


def overlaps(time_range: TimeFilter | Sequence[Any], now: dt.datetime) -> str:
    """Build a predicate for overlap of `with_time_range` with ``time_range``, whose bounds may be open or relative."""
    timefilter = (
        time_range if isinstance(time_range, TimeFilter) else TimeFilter(time_range)
    )
    if timefilter.type != "range":
        raise QueryError("The catalog is searched by a time range")
    start, end = timefilter.resolved(now)
    return f"coalesce(range_start <= {literal(end or LATEST)}, TRUE) AND range_end >= {literal(start or EARLIEST)}"


def search_catalog(
    catalog: DataFrame,
    now: dt.datetime,
    search: str | None = None,
    timefilter: TimeFilter | Sequence[Any] | None = None,
    geofilter: Any = None,
    limit: int | None = None,
) -> DataFrame:
    """Return entries matching all filters. With ``limit``, return the first ones by id and the total ``n_matches``.

    ``geofilter`` is a `GeoFilter`, a bounding box or a geometry. If set, the footprint's ``geom_type`` is included.
    """
    matched = catalog.where(matches_keywords(search or ""))
    if timefilter:
        matched = (
            with_time_range(matched, now)
            .where(overlaps(timefilter, now))
            .drop("range_start", "range_end")
        )
    if geofilter is not None:
        matched = filter_intersecting_features(
            filter_valid_geometries(matched, "geom"), _search_geometry(geofilter)
        ).drop("rings")
    if not limit:
        return matched
    matched, metrics = measured(matched, n_matches="count(1)")
    return (
        matched.orderBy("datasource_id")
        .limit(limit)
        .selectExpr("*", f"{metrics['n_matches'] or 0}L AS n_matches")
    )


def _search_geometry(geofilter: Any) -> Geometry:
    if not isinstance(geofilter, GeoFilter):
        geofilter = GeoFilter(
            geofilter["geom"]
            if isinstance(geofilter, Mapping) and "geom" in geofilter
            else geofilter
        )
    if isinstance(geofilter.geom, FilterGeometry):
        raise QueryError("The catalog is searched by a box or a geometry")
    return (
        Geometry.of_box(geofilter.geom.unwrapped())
        if isinstance(geofilter.geom, Box)
        else geofilter.geom
    )


def find_covering_sources(
    catalog: DataFrame, points: DataFrame, key: str, x: str, y: str
) -> DataFrame:
    """Return the distinct (``key``, ``datasource_id``) pairs where the entry's footprint covers the point."""
    index = index_shapes(filter_valid_geometries(catalog, "geom"), ["datasource_id"])
    pairs = index.join_points(
        points.selectExpr(quote(key), quote(x), quote(y)),
        x,
        y,
        position_predicate("shape"),
    )
    return grouped(pairs, [key, "datasource_id"], {})
