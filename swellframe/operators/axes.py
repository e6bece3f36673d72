"""Grid axes and coordinate-to-index lookups.

An axis holds the distinct values of a coordinate column in ascending order. It is much smaller than the grid and can
usually be inlined in the query plan, so lookups need no join. Longer axes stay distributed and are split into pages.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.sql import constant, literal, is_in, quote, quote_all
from swellframe.functions.times import as_number
from swellframe.limits import LISTED_AXIS_VALUES
from swellframe.model.times import EPOCH
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import fixed_row_bytes, with_join_hint
from swellframe.session import checkpoint_frame

_PAGE_SIZE = 512


class Axis(ABC):
    """The distinct values of the coordinate column ``name``, indexed from 0; ``ends`` holds the first and last."""

    name: str
    data_type: str
    size: int
    ends: tuple[Any, Any]

    @property
    @abstractmethod
    def step(self) -> float:
        """The minimum spacing between values, in microseconds for timestamps; 0 if there is only one value."""

    @abstractmethod
    def locate(self, df: DataFrame, value: str, alias: str) -> DataFrame:
        """Look up the SQL expression ``value`` on the axis and add the result as three columns.

        ``<alias>_index`` and ``<alias>_lower`` are the index and value of the last axis entry <= ``value``
        (-1 and null if there is none), and ``<alias>_upper`` is the next axis value. All are null for a null input.
        """

    @abstractmethod
    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per axis value, adding a column named after the axis."""

    @abstractmethod
    def around(self, values: Sequence[Any]) -> list[Any]:
        """Return a sorted subset of the axis that includes at least the neighbours of the given Python values."""

    @abstractmethod
    def numbered(self, spark: SparkSession) -> DataFrame:
        """Return the axis as a DataFrame of ``index`` and value."""

    @abstractmethod
    def with_value(self, df: DataFrame, index_col: str, alias: str) -> DataFrame:
        """Add the axis value at the index in ``index_col`` as the column ``alias``; null if there is none."""

    @abstractmethod
    def extended(self, value: Any) -> Axis:
        """Return a new axis with ``value`` added."""


class InlineAxis(Axis):
    """An axis small enough to be inlined in the query plan."""

    def __init__(self, name: str, data_type: str, values: Sequence[Any]):
        self.name = name
        self.data_type = data_type
        self.values = sorted(values)
        self.size = len(values)
        self.ends = (self.values[0], self.values[-1]) if values else (None, None)
        self.array = constant(self.values, f"array<{data_type}>")

    @cached_property
    def step(self) -> float:
        return min(
            (upper - lower for lower, upper in pairwise(map(to_number, self.values))),
            default=0.0,
        )

    def index(self, value: str) -> str:
        """Return SQL for the index of the last axis entry <= the SQL expression ``value``, or -1 if there is none."""
        if not self.step:
            return _binary_search(self.array, self.size, value)
        # With buckets narrower than the minimum spacing, one bucket lookup and one comparison give the index.
        origin = to_number(self.values[0])
        width = 0.75 * self.step
        buckets = [
            int((to_number(axis_value) - origin) / width) for axis_value in self.values
        ]
        if buckets[-1] > 8 * self.size + 1024 or len(set(buckets)) < self.size:
            return _binary_search(self.array, self.size, value)
        bucket_to_index = constant(
            [bisect.bisect_right(buckets, i) - 1 for i in range(buckets[-1] + 1)],
            "array<int>",
        )
        bucket = f"({as_number(value, self.data_type)} - {literal(origin)}) / {literal(width)}"
        candidate = (
            f"{bucket_to_index}[int(least(greatest({bucket}, 0D), {buckets[-1]}D))]"
        )
        return f"({candidate} - int({self.array}[{candidate}] > {value}))"

    def locate(self, df: DataFrame, value: str, alias: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{self.index(value)} AS {alias}_index",
            f"get({self.array}, {alias}_index) AS {alias}_lower",
            f"get({self.array}, {alias}_index + 1) AS {alias}_upper",
        )

    def spread(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"explode({self.array}) AS {quote(self.name)}")

    def around(self, values: Sequence[Any]) -> list[Any]:
        return self.values

    def numbered(self, spark: SparkSession) -> DataFrame:
        return spark.sql(
            f"SELECT posexplode({self.array}) AS (index, {quote(self.name)})"
        )

    def with_value(self, df: DataFrame, index_col: str, alias: str) -> DataFrame:
        return df.selectExpr("*", f"get({self.array}, {index_col}) AS {alias}")

    def extended(self, value: Any) -> Axis:
        return InlineAxis(self.name, self.data_type, [*self.values, value])


class PagedAxis(Axis):
    """A long axis stored as a DataFrame of sorted pages. Only each page's first value is inlined in the query plan."""

    def __init__(self, distinct_values: DataFrame, size: int):
        ((self.name, self.data_type),), self.size = distinct_values.dtypes, size
        value = quote(self.name)
        self.n_pages = max(
            min(math.ceil(size / _PAGE_SIZE), LISTED_AXIS_VALUES.of(distinct_values)), 2
        )
        if self.data_type == "string":
            page_expr = f"pmod(hash({value}), {self.n_pages})"
        else:
            self.starts = compute_range_boundaries(
                distinct_values, self.name, self.n_pages
            )
            page_expr = self.starts.index(value)
        pages = grouped(
            distinct_values,
            {"_page": page_expr},
            {"_on_page": f"sort_array(collect_list({value}))"},
        )
        self.pages = checkpoint_frame(pages)

    @cached_property
    def step(self) -> float:
        next_values = f"array_append(slice(_on_page, 2, size(_on_page)), get({self.starts.array}, _page + 1))"
        gap = f"{as_number('_upper', self.data_type)} - {as_number('_lower', self.data_type)}"
        gaps = f"zip_with(_on_page, {next_values}, (_lower, _upper) -> {gap})"
        return self.pages.selectExpr(f"min(array_min({gaps}))").first()[0] or 0.0

    @cached_property
    def ends(self) -> tuple[Any, Any]:
        return tuple(
            self.pages.selectExpr(
                "min(_on_page[0])", "max(array_max(_on_page))"
            ).first()
        )

    @cached_property
    def _first_indices(self) -> str:
        page_sizes = [
            size
            for _, size in sorted(
                self.pages.selectExpr("_page", "size(_on_page)").collect()
            )
        ]
        return constant(list(accumulate(page_sizes, initial=0)), "array<int>")

    def locate(self, df: DataFrame, value: str, alias: str) -> DataFrame:
        paged = self._with_page(
            df.selectExpr("*", f"greatest({self.starts.index(value)}, 0) AS _page"),
            "left",
        )
        return paged.selectExpr(
            "*", f"{_binary_search('_on_page', self.size, value)} AS _place"
        ).selectExpr(
            *quote_all(df.columns),
            f"{self._first_indices}[_page] + _place AS {alias}_index",
            f"get(_on_page, _place) AS {alias}_lower",
            f"IF(_place + 1 = size(_on_page), get({self.starts.array}, _page + 1), get(_on_page, _place + 1)) "
            f"AS {alias}_upper",
        )

    def spread(self, df: DataFrame) -> DataFrame:
        paged = self._with_page(
            df.selectExpr("*", f"explode(sequence(0, {self.n_pages - 1})) AS _page"),
            "inner",
        )
        return paged.selectExpr(
            *quote_all(df.columns), f"explode(_on_page) AS {quote(self.name)}"
        )

    def around(self, values: Sequence[Any]) -> list[Any]:
        page_ids = {
            max(bisect.bisect_right(self.starts.values, value) - 1, 0)
            for value in values
        }
        pages = self.pages.where(is_in("_page", page_ids)).select("_on_page").collect()
        return sorted(
            {*self.starts.values, *(value for (page,) in pages for value in page)}
        )

    def numbered(self, spark: SparkSession) -> DataFrame:
        values = self.pages.selectExpr(
            "_page", "posexplode(_on_page) AS (_place, _value)"
        )
        return values.selectExpr(
            f"{self._first_indices}[_page] + _place AS index",
            f"_value AS {quote(self.name)}",
        )

    def with_value(self, df: DataFrame, index_col: str, alias: str) -> DataFrame:
        lookup = self.numbered(df.sparkSession).toDF(index_col, alias)
        return df.join(
            with_join_hint(lookup, fixed_row_bytes(2) * self.size), index_col, "left"
        )

    def extended(self, value: Any) -> Axis:
        spark = self.pages.sparkSession
        new_row = spark.sql(f"SELECT CAST({literal(value)} AS {self.data_type})")
        return PagedAxis(
            self.numbered(spark).drop("index").union(new_row), self.size + 1
        )

    def _with_page(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(with_join_hint(self.pages, 16 * self.size), "_page", how)


def read_axes(grid: DataFrame, names: Sequence[str]) -> dict[str, Axis]:
    """Read the axes of the coordinate columns ``names`` in a single scan of those columns."""
    if not names:
        return {}
    dtypes = dict(grid.dtypes)
    limit = LISTED_AXIS_VALUES.of(grid)
    columns = quote_all(names)
    values = grid.groupingSets([[column] for column in columns], *columns).agg({})
    rows = values.take(limit + 1)
    if len(rows) <= limit:
        values_by_axis = {
            name: [row[i] for row in rows if row[i] is not None]
            for i, name in enumerate(names)
        }
        return {
            name: InlineAxis(name, dtypes[name], values_by_axis[name]) for name in names
        }
    values = checkpoint_frame(values)
    return {
        name: _build_axis(values.select(quote(name)).dropna(), limit) for name in names
    }


AxisReader = Callable[[Sequence[str]], dict[str, Axis]]


def make_axis_reader(load_grid: Callable[[], DataFrame]) -> AxisReader:
    """Return a lazy, cached `read_axes` for one grid. The grid is loaded only when an uncached axis is requested."""
    cache: dict[str, Axis] = {}

    def read(names: Sequence[str]) -> dict[str, Axis]:
        if uncached := [name for name in names if name not in cache]:
            cache.update(read_axes(load_grid(), uncached))
        return {name: cache[name] for name in names}

    return read


def _build_axis(distinct_values: DataFrame, limit: int) -> Axis:
    size = distinct_values.count()
    if size > limit:
        return PagedAxis(distinct_values, size)
    return InlineAxis(
        *distinct_values.dtypes[0], [value for (value,) in distinct_values.collect()]
    )


def with_indices(grid: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Add each cell's index along every axis as ``_i0``, ``_i1`` and so on."""
    indexed = grid
    for dim, axis in enumerate(axes):
        indexed = axis.locate(indexed, quote(axis.name), f"_a{dim}")
    return indexed.selectExpr(
        *quote_all(grid.columns),
        *(f"_a{dim}_index AS _i{dim}" for dim in range(len(axes))),
    )


def compute_range_boundaries(df: DataFrame, name: str, n_partitions: int) -> InlineAxis:
    """Return up to ``n_partitions`` lower bounds, including the column minimum, for ranges of similar row count."""
    fractions = constant(
        [i / n_partitions for i in range(n_partitions)], "array<double>"
    )
    quantiles_expr = (
        f"percentile_approx({quote(name)}, {fractions}, {max(4 * n_partitions, 1000)})"
    )
    min_value, quantiles = df.selectExpr(f"min({quote(name)})", quantiles_expr).first()
    return InlineAxis(name, dict(df.dtypes)[name], {min_value, *quantiles[1:]})


def to_number(value: Any) -> float:
    """Convert a Python coordinate value to the numeric scale of `swellframe.functions.times.as_number`."""
    return (
        (value - EPOCH) // dt.timedelta(microseconds=1)
        if isinstance(value, dt.datetime)
        else float(value)
    )


def _binary_search(array: str, size: int, value: str) -> str:
    strides = ", ".join(
        str(2**power) for power in reversed(range(max(size.bit_length(), 1)))
    )
    step_expr = (
        f"IF(get({array}, _passed + _stride) <= {value}, _passed + _stride, _passed)"
    )
    return f"IF({value} IS NULL, NULL, aggregate(array({strides}), -1, (_passed, _stride) -> {step_expr}))"
