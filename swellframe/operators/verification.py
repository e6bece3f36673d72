"""Verification metrics for comparing a model with observations, or forecasts with an archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.functions.sql import quote, quote_all
from swellframe.functions.times import epoch_micros
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import nan_to_null_exprs

_MINUTE_MICROS = 60_000_000


def compute_skill_metrics(
    pairs: DataFrame, group_cols: Sequence[str], observed_col: str, modelled_col: str
) -> DataFrame:
    """Compute ``n_pairs``, ``obs_mean``, ``model_mean`` and ``rmse`` per group, using only rows that have both values."""
    observed, modelled = nan_to_null_exprs(pairs, [observed_col, modelled_col]).values()
    metrics = {
        "n_pairs": "count(1)",
        "obs_mean": f"avg({observed})",
        "model_mean": f"avg({modelled})",
        "rmse": f"sqrt(avg(pow({modelled} - {observed}, 2)))",
    }
    return grouped(
        pairs.where(f"{observed} IS NOT NULL AND {modelled} IS NOT NULL"),
        group_cols,
        metrics,
    )


def compute_error_by_lead_time(
    forecasts: DataFrame,
    archive: DataFrame,
    coordinates: Sequence[str],
    time_col: str,
    issue_time_col: str,
    variable: str,
) -> DataFrame:
    """Compute ``n_cycles``, ``n_pairs``, ``bias`` and ``rmse`` of forecast minus archive, per ``lead_minutes``.

    Only cells with a value in both inputs are included. Duplicate forecast rows are counted once.
    """

    def select_valid_values(
        df: DataFrame, keys: Sequence[str], alias: str
    ) -> DataFrame:
        value_expr = nan_to_null_exprs(df, [variable])[variable]
        return df.selectExpr(*quote_all(keys), f"{value_expr} AS {alias}").where(
            f"{alias} IS NOT NULL"
        )

    predicted = select_valid_values(
        forecasts, [issue_time_col, *coordinates], "_forecast"
    ).distinct()
    pairs = predicted.join(
        select_valid_values(archive, coordinates, "_truth"), list(coordinates)
    )
    partial_sums = {
        "_n": "count(1)",
        "_error": "sum(_forecast - _truth)",
        "_squared": "sum(pow(_forecast - _truth, 2))",
    }
    lead_micros = (
        f"({epoch_micros(quote(time_col))} - {epoch_micros(quote(issue_time_col))})"
    )
    metrics = {
        "n_cycles": f"count(DISTINCT {quote(issue_time_col)})",
        "n_pairs": "sum(_n)",
        "bias": "sum(_error) / sum(_n)",
        "rmse": "sqrt(sum(_squared) / sum(_n))",
    }
    lead_minutes = (
        f"({lead_micros} - pmod({lead_micros}, {_MINUTE_MICROS})) DIV {_MINUTE_MICROS}"
    )
    return grouped(
        grouped(pairs, [issue_time_col, time_col], partial_sums),
        {"lead_minutes": lead_minutes},
        metrics,
    )
