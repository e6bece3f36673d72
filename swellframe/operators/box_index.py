"""Spatial joins implemented as equi-joins on square bins at multiple resolutions.

Each box is indexed by the few bins it intersects at the *level* whose bin size is close to its own, so a global
footprint produces no more rows than a harbour. A point probes one bin per populated level. Levels with a small measured
size are broadcast. These include the coarse levels, whose few bins would otherwise skew all points into a few tasks.
The other levels shuffle a full row per bin, so they use the next coarser level's bins to reduce replication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellframe.functions.positions import in_box
from swellframe.functions.sql import all_of, literal, quote, quote_all
from swellframe.limits import BROADCAST_BYTES
from swellframe.model.geometry import FULL_TURN, Box
from swellframe.operators.joins import union_all
from swellframe.session import measured

# Bins at level n are 4 ** n units wide: from a few metres if the unit is a degree, to the globe if it is a metre.
_LEVELS = range(-8, 14)
_BINS_PER_SIDE = 3
_SIDES = Box._fields

# Builds a SQL predicate from the expressions for a position's x and y.
PositionPredicate = Callable[[str, str], str]


class BoxIndex:
    """A spatial index of ``frame`` on the struct column ``box``, with fields ``xmin``, ``ymin``, ``xmax`` and ``ymax``.

    ``row_bytes_expr`` is a SQL expression for the size of a row. ``margin`` holds SQL expressions that pad each box in
    x and y. If ``geographic`` is set, longitudes wrap modulo 360.
    """

    def __init__(
        self,
        frame: DataFrame,
        box: str,
        row_bytes_expr: str,
        margin: tuple[str, str] = ("0", "0"),
        geographic: bool = True,
    ):
        self.columns = frame.columns
        self.geographic = geographic
        entries = _filed(frame, box, margin, geographic).selectExpr(
            "*", f"{row_bytes_expr} AS _bytes"
        )
        n_bins = " * ".join(
            f"size({_bin_range('_filed', axis, '_filed.level')})" for axis in "xy"
        )
        level_bytes = ", ".join(
            f"sum(IF(_filed.level = {n}, bigint(_bytes) * {n_bins}, NULL))"
            for n in _LEVELS
        )
        extent = ", ".join(f"{name[1:]}(_filed.{name})" for name in _SIDES)
        self._copies, metrics = measured(
            entries, level_bytes=f"array({level_bytes})", extent=f"array({extent})"
        )
        self._level_bytes = {
            n: size for n, size in zip(_LEVELS, metrics["level_bytes"]) if size
        }
        self._extent = Box(*metrics["extent"]) if self._level_bytes else None

    def near(self, x: str, y: str) -> str:
        """Return a SQL prefilter, suitable for pushdown, that accepts every valid position inside an indexed box."""
        return (
            in_box(x, y, self._extent.widened(1e-9, 0), self.geographic)
            if self._extent
            else "FALSE"
        )

    def join_points(
        self,
        points: DataFrame,
        x: str,
        y: str,
        predicate: PositionPredicate | None = None,
    ) -> DataFrame:
        """Join each point to the indexed rows whose box contains it and that satisfy ``predicate``.

        The longitude is converted to the indexed row's convention, passed to the predicate and output as ``_local_x``.
        """
        x, y = quote(x), quote(y)
        wrap_offset = f"IF({x} < 0, {FULL_TURN}D, 0D)" if self.geographic else "0D"
        norm_x = f"({x} + {wrap_offset})"
        local_x = f"({x} + ({wrap_offset} - _filed.shift))"
        contains = f"{norm_x} >= _filed.xmin AND {norm_x} <= _filed.xmax AND {y} >= _filed.ymin AND {y} <= _filed.ymax"
        candidates = points.where(self.near(x, y))

        def build_probes(levels: Sequence[int], level_offset: int) -> DataFrame:
            bin_levels = (level + level_offset for level in levels)
            keys = (
                _bin_key(
                    str(n),
                    *(f"floor({coord} * {literal(4.0**-n)})" for coord in (norm_x, y)),
                )
                for n in bin_levels
            )
            return candidates.selectExpr(
                "*", f"explode(array({', '.join(keys)})) AS _probe_key"
            )

        joined = self._join(
            build_probes,
            all_of([contains, predicate(local_x, y)] if predicate else [contains]),
        )
        return joined.selectExpr(
            *quote_all([*self.columns, *points.columns]), f"{local_x} AS _local_x"
        )

    def join_index(self, other: BoxIndex, predicate: Callable[[str], str]) -> DataFrame:
        """Join the rows of two indexes whose boxes intersect and that satisfy ``predicate``.

        The offset (a multiple of 360 degrees) that converts the other row to this row's longitude convention is passed
        to the predicate and output as ``_shift``. Each pair is matched at the level of its larger box, and appears
        twice only if both boxes cross longitude 0.
        """
        self_larger = self._join_smaller(
            other, ">=", "(_probe.shift - _filed.shift)", predicate
        )
        other_larger = other._join_smaller(
            self, ">", "(_filed.shift - _probe.shift)", predicate
        )
        return self_larger.unionByName(other_larger)

    def _join_smaller(
        self,
        other: BoxIndex,
        level_op: str,
        shift: str,
        predicate: Callable[[str], str],
    ) -> DataFrame:
        def build_probes(levels: Sequence[int], level_offset: int) -> DataFrame:
            cols = quote_all(other.columns)
            df = other._copies.selectExpr(
                *cols,
                "_filed AS _probe",
                f"explode(array({_listed(levels)})) AS _level",
            )
            df = df.where(f"_level {level_op} _probe.level").selectExpr(
                *cols, "_probe", f"_level + {level_offset} AS _level"
            )
            return _with_bins(df, "_probe", "_level", "_probe_key")

        overlaps = [
            f"_probe.{a}min <= _filed.{a}max AND _probe.{a}max >= _filed.{a}min"
            for a in "xy"
        ]
        # Boxes may share several bins. To avoid duplicates, match only in the bin with their intersection's lower corner.
        corner = (
            f"floor(greatest(_probe.{a}min, _filed.{a}min) / pow(4, _level))"
            for a in "xy"
        )
        joined = self._join(
            build_probes,
            all_of(
                [
                    *overlaps,
                    f"{_bin_key('_level', *corner)} = _probe_key",
                    predicate(shift),
                ]
            ),
        )
        return joined.selectExpr(
            *quote_all([*self.columns, *other.columns]), f"{shift} AS _shift"
        )

    def _join(
        self, build_probes: Callable[[Sequence[int], int], DataFrame], condition: str
    ) -> DataFrame:
        """Join on bin key. ``build_probes`` takes the levels to probe and the offset to add to them when binning."""
        joins = []
        for levels, strategy in self._level_groups():
            entries = self._copies.where(f"_filed.level IN ({_listed(levels)})")
            level_offset = int(strategy == "merge")
            bins = _with_bins(
                entries, "_filed", f"_filed.level + {level_offset}", "_key"
            ).hint(strategy)
            joins.append(
                build_probes(levels, level_offset).join(
                    bins, expr(f"_probe_key = _key AND {condition}")
                )
            )
        return union_all(joins)

    def _level_groups(self) -> Iterator[tuple[list[int], str]]:
        """Yield levels by join strategy: broadcast the smallest that fit the limit together, sort-merge the rest."""
        remaining_bytes = BROADCAST_BYTES.of(self._copies)
        broadcast_levels = []
        merge_levels = []
        for level, size in sorted(self._level_bytes.items(), key=lambda item: item[1]):
            remaining_bytes -= size
            (broadcast_levels if remaining_bytes >= 0 else merge_levels).append(level)
        if broadcast_levels or not merge_levels:
            yield broadcast_levels or [0], "broadcast"
        if merge_levels:
            yield merge_levels, "merge"


def max_margin(geographic: bool) -> float:
    """Return an upper bound on the distance between positions. Padding a box by more adds no matches."""
    return FULL_TURN if geographic else 1e9


def bounding_box(corners: Sequence[tuple[str, str]]) -> str:
    """Return SQL for the bounding box of the given (x, y) expressions, as the struct that `BoxIndex` expects."""
    xs, ys = (", ".join(axis) for axis in zip(*corners))
    return f"struct(least({xs}) AS xmin, least({ys}) AS ymin, greatest({xs}) AS xmax, greatest({ys}) AS ymax)"


def _filed(
    frame: DataFrame, box: str, margin: tuple[str, str], geographic: bool
) -> DataFrame:
    """Add the ``_filed`` struct: the padded box, its ``level``, and the longitude ``shift`` applied to it.

    A geographic box is replicated once for each shift by a multiple of 360 that makes it overlap longitudes 0..360.
    """
    margin = [
        f"least({axis_margin}, {literal(max_margin(geographic))})"
        for axis_margin in margin
    ]
    west = f"({box}.xmin - {margin[0]})"
    east = f"({box}.xmax + {margin[0]})"
    south = f"({box}.ymin - {margin[1]})"
    north = f"({box}.ymax + {margin[1]})"
    wraps = (
        f"sequence(ceil(-{east} / {FULL_TURN}D), floor(1 - {west} / {FULL_TURN}D))"
        if geographic
        else "array(0)"
    )
    max_side = f"greatest({east} - {west}, {north} - {south})"
    shift = f"_turn * {FULL_TURN}D"
    level = f"int(least(greatest(ceil(log(4, {max_side} / {_BINS_PER_SIDE})), {_LEVELS[0]}), {_LEVELS[-1]}))"
    entry = f"""named_struct('xmin', {west} + {shift}, 'ymin', {south}, 'xmax', {east} + {shift}, 'ymax', {north},
                             'shift', {shift}, 'level', {level})"""
    return frame.selectExpr("*", f"explode({wraps}) AS _turn").selectExpr(
        *quote_all(frame.columns), f"{entry} AS _filed"
    )


def _listed(levels: Sequence[int]) -> str:
    return ", ".join(map(str, levels))


def _bin_range(box: str, axis: str, level: str) -> str:
    return f"sequence(floor({box}.{axis}min / pow(4, {level})), floor({box}.{axis}max / pow(4, {level})))"


def _bin_key(level: str, bin_x: str, bin_y: str) -> str:
    return f"xxhash64({level}, {bin_x}, {bin_y})"


def _with_bins(frame: DataFrame, box: str, level: str, key_col: str) -> DataFrame:
    x_bins = frame.selectExpr("*", f"explode({_bin_range(box, 'x', level)}) AS _column")
    bins = x_bins.selectExpr("*", f"explode({_bin_range(box, 'y', level)}) AS _row")
    return bins.selectExpr(
        *quote_all(frame.columns), f"{_bin_key(level, '_column', '_row')} AS {key_col}"
    )
