"""Weighted aggregation using a sparse table of weights that maps grid cells to targets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from swellframe.functions.sql import any_of, literal, quote, quote_all
from swellframe.limits import BROADCAST_BYTES
from swellframe.operators.aggregate import repartition_for_aggregation, grouped
from swellframe.operators.axes import Axis
from swellframe.operators.columns import named, nan_to_null_exprs
from swellframe.operators.joins import join_summary, row_bytes_expr, with_join_hint
from swellframe.session import measured, run_concurrently

# A mean requires a total weight above this threshold. Anything smaller is a rounding artifact.
MIN_WEIGHT = 1e-9


def compute_weighted_means(
    cells: DataFrame,
    weights: DataFrame,
    join_keys: Sequence[str],
    group_cols: Sequence[str],
    variables: Sequence[str],
    condition: str = "TRUE",
) -> DataFrame:
    """Compute each variable's weighted mean and total ``<variable>_weight``, grouped by target and ``group_cols``.

    ``weights`` contains the coordinates in ``join_keys`` and a ``weight``; its remaining columns identify the target.
    Missing values and cell-target pairs that fail ``condition`` carry no weight. If the weights and the output are both
    small, cells are aggregated without repartitioning. Large outputs are repartitioned to cap the groups per task.
    """
    target_cols = [
        name for name in weights.columns if name not in (*join_keys, "weight")
    ]
    values = cells.selectExpr(
        *quote_all([*join_keys, *group_cols]),
        *named(nan_to_null_exprs(cells, variables)),
    )
    aggregates = {}
    for name in variables:
        total_weight = f"sum(IF({quote(name)} IS NULL, 0D, _weight))"
        mean = f"IF({total_weight} > {literal(MIN_WEIGHT)}, sum({quote(name)} * _weight) / {total_weight}, NULL)"
        aggregates |= {name: mean, f"{name}_weight": total_weight}
    weights = weights.withColumnRenamed("weight", "_weight")
    (weights, stats), (n_groups,) = run_concurrently(
        cells.sparkSession,
        partial(
            measured,
            weights,
            size=f"sum({row_bytes_expr(weights)})",
            n_targets=_approx_count_distinct(target_cols),
        ),
        values.selectExpr(_approx_count_distinct(group_cols)).first,
    )
    n_bytes = stats["size"] or 0
    keys = [*target_cols, *group_cols]
    n_means = (stats["n_targets"] or 0) * n_groups
    if n_bytes <= BROADCAST_BYTES.of(cells):
        pairs = (
            repartition_for_aggregation(values, group_cols, n_means)
            .join(with_join_hint(weights, n_bytes), list(join_keys))
            .where(condition)
        )
    else:
        pairs = repartition_for_aggregation(
            values.join(with_join_hint(weights, n_bytes), list(join_keys)).where(
                condition
            ),
            keys,
            n_means,
        )
    return grouped(pairs, keys, aggregates)


def _approx_count_distinct(columns: Sequence[str]) -> str:
    """Build an aggregate expression that estimates the number of distinct combinations of ``columns``."""
    return f"approx_count_distinct(xxhash64({', '.join(['0', *quote_all(columns)])}))"


def has_weight(variables: Sequence[str]) -> str:
    """Build a predicate matching rows of `compute_weighted_means` that have a mean for at least one variable."""
    return any_of(
        f"{quote(f'{name}_weight')} > {literal(MIN_WEIGHT)}" for name in variables
    )


def left_join_targets(
    targets: DataFrame,
    values: DataFrame,
    join_keys: Sequence[str],
    axes: Iterable[Axis],
) -> DataFrame:
    """Expand each target to every combination of ``axes`` and left join ``values``, leaving nulls where unmatched."""
    keys = list(join_keys)
    for axis in axes:
        targets = axis.spread(targets)
        keys = [*keys, axis.name]
    return join_summary(targets, values, keys)
