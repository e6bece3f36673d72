"""Find repeats from the nested longest-common-prefix (LCP) intervals of a suffix array, using Spark SQL.

An *interval* of depth d is a maximal range of the suffix array whose suffixes share d symbols, so it holds all copies
of one repeat (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004). Indices
with an LCP of exactly d split it into *child intervals*, each a deeper interval or a single suffix. A child's earliest
suffix shares at most d symbols with any earlier suffix. So unless it is also the earliest in the parent interval, its
longest earlier match is exactly this repeat.

No task needs a whole interval: children are numbered by running totals, and their minima come from block aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from swellframe.functions.sql import let
from swellframe.llm.scaling import (
    join_salted_groups,
    add_salt,
    aggregate_salted,
    stored,
    materialize_with_aggregates,
    with_running_totals,
)
from swellframe.operators.aggregate import grouped

# Each block of suffix array indices spans 2 ** _BLOCK_BITS blocks of the level below.
_BLOCK_BITS = 4


def longest_earlier_matches(suffixes: DataFrame) -> DataFrame:
    """Return the ``length`` and ``n_copies`` of the longest earlier match for each ``suffix`` that has one.

    ``source`` is the earliest suffix that starts with the repeat. The input must be a materialized table of complete
    depth-1 intervals, with columns ``suffix`` (sortable by text position), ``place`` (suffix array index) and ``lcp``.
    """
    children, stats = materialize_with_aggregates(
        _find_child_intervals(suffixes), widest="max(high - low + 1)"
    )
    children = add_salt(
        stored(_with_min_suffix(children, suffixes, stats["widest"] or 1)), "low"
    )
    repeats = aggregate_salted(
        children,
        ["interval_id"],
        {"source": "min(suffix)", "n_copies": "sum(high - low + 1)"},
    )
    matches = join_salted_groups(children, repeats, ["interval_id"]).where(
        "suffix != source"
    )
    return matches.selectExpr("suffix", "depth AS length", "n_copies", "source")


def _find_child_intervals(suffixes: DataFrame) -> DataFrame:
    """Return each child interval's bounds, ``low`` and ``high``, with its parent's ``interval_id`` and ``depth``."""
    next_lcps = suffixes.selectExpr("place - 1 AS place", "lcp AS next_lcp")
    lcp_pairs = (
        suffixes.select("place", "lcp")
        .join(next_lcps, "place", "left")
        .fillna({"next_lcp": 0})
    )
    # An index starts or ends a child interval at exactly the depths between its two adjacent LCP values.
    depths = "explode(sequence(greatest(least(lcp, next_lcp), 1), greatest(lcp, next_lcp))) AS depth"
    boundaries = lcp_pairs.where("lcp + next_lcp > 0").selectExpr("*", depths)
    starts_interval = "int(depth > lcp)"
    starts_child = "int(depth >= lcp)"
    numbered = with_running_totals(
        boundaries,
        ["depth", "place"],
        n_intervals=starts_interval,
        n_branches=starts_child,
    )
    children = grouped(
        numbered,
        {
            "branch_id": f"n_branches + {starts_child}",
            "interval_id": f"n_intervals + {starts_interval}",
            "depth": "depth",
        },
        {
            "low": "min(place)",
            "high": "max(place)",
            "has_sibling": "bool_or(depth IN (lcp, next_lcp))",
        },
    )
    return children.where("has_sibling").select("interval_id", "depth", "low", "high")


def _with_min_suffix(
    children: DataFrame, suffixes: DataFrame, max_width: int
) -> DataFrame:
    """Add each child interval's minimum ``suffix``, using the outermost fully contained blocks at each level."""
    shifts = (
        f"explode(sequence(0, {max_width.bit_length() - 1}, {_BLOCK_BITS})) AS shift"
    )
    block_keys = {"shift": "shift", "block": "shiftright(place, shift)"}
    block_minima = grouped(
        suffixes.selectExpr("suffix", "place", shifts),
        block_keys,
        {"suffix": "min(suffix)"},
    )
    max_offset = 2**_BLOCK_BITS - 2
    boundary_blocks = let(
        f"IF(a > b, array(), array_union(sequence(a, least(a + {max_offset}, b)), sequence(greatest(b - {max_offset}, a), b)))",
        a="shiftright(low - 1, shift) + 1",
        b="shiftright(high + 1, shift) - 1",
    )
    lookups = children.selectExpr("*", shifts).selectExpr(
        "*", f"explode({boundary_blocks}) AS block"
    )
    return grouped(
        lookups.join(block_minima.hint("merge"), list(block_keys)),
        children.columns,
        {"suffix": "min(suffix)"},
    )
