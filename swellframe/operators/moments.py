"""Statistics stored as partial aggregates, which can be merged over any union of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.functions.angles import circular_statistics, unit_vector
from swellframe.operators.columns import nan_to_null_exprs


class Moments:
    """Builds SQL for partial aggregates of ``variables``: count, sum, min, max and squared deviations from the mean.

    Variables listed in ``directions`` also accumulate their unit vectors. Null and NaN values are ignored.
    """

    def __init__(
        self, frame: DataFrame, variables: Sequence[str], directions: Sequence[str] = ()
    ):
        self._values = nan_to_null_exprs(frame, variables)
        self._directions = directions

    def of_one_row(self) -> dict[str, str]:
        """Return the column expressions that turn a single row into a partial aggregate."""
        partials = {}
        for n, (name, value) in enumerate(self._values.items()):
            partials |= {
                f"_count{n}": f"bigint({value} IS NOT NULL)",
                f"_spread{n}": "0D",
                f"_sum{n}": f"{value} + 0L",
            }
            partials |= {f"_min{n}": value, f"_max{n}": value}
            if name in self._directions:
                east, north = unit_vector(value)
                partials |= {
                    f"_east{n}": east,
                    f"_north{n}": north,
                    f"_vectors{n}": f"bigint({east} IS NOT NULL)",
                }
        return partials

    def merged(self) -> dict[str, str]:
        """Return the aggregate expressions that merge several partial aggregates into one."""
        merge_exprs = {name: f"sum({name})" for name in self.of_one_row()}
        for n in range(len(self._values)):
            merge_exprs |= {
                f"_min{n}": f"min(_min{n})",
                f"_max{n}": f"max(_max{n})",
                f"_spread{n}": _spread(n),
            }
        return merge_exprs

    def statistics(self, sample: bool) -> dict[str, str]:
        """Return the final aggregates, equivalent to `swellframe.operators.aggregate.summarise` on the source rows."""
        merge_exprs, statistics = self.merged(), {}
        for n, name in enumerate(self._values):
            exprs = {
                operation: merge_exprs[f"_{operation}{n}"]
                for operation in ("min", "max", "sum")
            }
            degrees_of_freedom = f"greatest(sum(_count{n}) - {int(sample)}, 0)"
            exprs |= {
                "mean": _mean(n),
                "std": f"sqrt(try_divide({_spread(n)}, {degrees_of_freedom}))",
            }
            if name in self._directions:
                mean_vector = (
                    f"try_divide(sum(_{component}{n}), sum(_vectors{n}))"
                    for component in ("east", "north")
                )
                exprs |= {
                    operation: sql
                    for operation, sql in circular_statistics(*mean_vector).items()
                    if operation in exprs
                }
            statistics |= {
                f"{name}_{operation}": sql for operation, sql in exprs.items()
            }
        return statistics


def _mean(n: int) -> str:
    return f"try_divide(double(sum(_sum{n})), sum(_count{n}))"


def _spread(n: int) -> str:
    """Return SQL for the sum of squared deviations: the within-group term plus the count-weighted between-group term.

    The between-group term uses two covariances rather than raw sums of squares, which would suffer catastrophic
    cancellation for a small variance around a large mean.
    """
    group_mean = f"try_divide(double(_sum{n}), _count{n})"
    between_groups = f"covar_pop(double(_sum{n}), {group_mean}) - {_mean(n)} * covar_pop(double(_count{n}), {group_mean})"
    return f"(sum(_spread{n}) + greatest(count({group_mean}) * ({between_groups}), 0D))"
