"""Grouped aggregations. All use partial aggregation before the shuffle, so skewed keys add no extra cost."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.functions.angles import circular_aggregates
from swellframe.functions.sql import literal, quote, quote_all
from swellframe.limits import GROUPS_PER_TASK
from swellframe.operators.columns import named, nan_to_null_exprs

# Spark SQL aggregate function for each operation.
POPULATION_AGGREGATES = {
    "mean": "avg",
    "min": "min",
    "max": "max",
    "std": "stddev_pop",
    "sum": "sum",
    "count": "count",
}
SAMPLE_AGGREGATES = POPULATION_AGGREGATES | {"std": "stddev_samp"}


def grouped(
    df: DataFrame,
    group_by: Sequence[str] | Mapping[str, str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Group by columns or aliased SQL expressions and compute the aliased SQL aggregates."""
    keys = named(group_by) if isinstance(group_by, Mapping) else quote_all(group_by)
    if not agg_exprs:
        return df.selectExpr(*keys).distinct()
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, named(agg_exprs)))


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], n_groups: int
) -> DataFrame:
    """Repartition by a subset of the grouping keys to limit groups per task, given about ``n_groups`` in total.

    Partial aggregation keeps every group in a partition in memory, and an input partition may contain nearly all groups.
    """
    n_partitions = math.ceil(n_groups / GROUPS_PER_TASK.of(df))
    if n_partitions <= 1 or not keys:
        return df
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism),
        *quote_all(keys),
    )


def summarise(
    df: DataFrame,
    group_by: Sequence[str] | Mapping[str, str],
    variables: Sequence[str],
    operations: Sequence[str],
    sample: bool = False,
    directions: Sequence[str] = (),
) -> DataFrame:
    """Compute one ``<variable>_<operation>`` column per variable and operation, ignoring null and NaN.

    ``std`` is the population standard deviation, which suits complete grids; set ``sample`` for the sample statistic.
    Variables in ``directions`` use a circular ``mean`` and ``std``, and also support the ``steadiness`` operation.
    """
    agg_functions = SAMPLE_AGGREGATES if sample else POPULATION_AGGREGATES
    agg_exprs = {}
    for name, expr in nan_to_null_exprs(df, variables).items():
        circular_exprs = circular_aggregates(expr) if name in directions else {}
        agg_exprs |= {
            f"{name}_{op}": circular_exprs.get(op) or f"{agg_functions[op]}({expr})"
            for op in operations
        }
    return grouped(df, group_by, agg_exprs)


def means(df: DataFrame, variables: Sequence[str]) -> dict[str, str]:
    """Build a SQL mean expression for each variable, ignoring null and NaN."""
    return {
        name: f"avg({expr})" for name, expr in nan_to_null_exprs(df, variables).items()
    }


def get_latest_records(
    df: DataFrame, keys: Sequence[str], revision_col: str
) -> DataFrame:
    """Return the row with the highest ``revision_col`` for each key, preserving its missing values.

    Rows with the same keys and revision must be exact duplicates.
    """
    agg_exprs = {
        name: f"max_by({quote(name)}, {quote(revision_col)})"
        for name in df.columns
        if name not in keys
    }
    return grouped(df, keys, agg_exprs | {revision_col: f"max({quote(revision_col)})"})


def compute_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    variable: str,
    percentiles: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per group and percentile, with ``pct``, ``n_values`` and the variable's approximate percentile.

    Each result is a value from the group, with a rank error of at most ``rank_error`` times the group size.
    """
    expr = nan_to_null_exprs(df, [variable])[variable]
    quantiles = ", ".join(literal(percentile / 100) for percentile in percentiles)
    percentile_expr = (
        f"percentile_approx({expr}, array({quantiles}), {round(1 / rank_error)})"
    )
    agg_df = grouped(
        df.where(f"{expr} IS NOT NULL"),
        group_by,
        {"n_values": "count(1)", "_found": percentile_expr},
    )
    return agg_df.selectExpr(
        "*", f"posexplode(array({', '.join(map(literal, percentiles))})) AS (_n, pct)"
    ).selectExpr(
        *quote_all(group_by), "pct", "n_values", f"_found[_n] AS {quote(variable)}"
    )
