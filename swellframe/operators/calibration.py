"""Bias correction of modelled values against observations: a global least-squares fit plus a per-station offset.

A station's offset is its mean residual, shrunk towards the offset for its station kind according to its uncertainty,
as in a random-effects model. Stations with few, noisy or no observations therefore fall back to their kind's offset,
and unknown stations use the linear fit alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from swellframe.functions.sql import literal, quote
from swellframe.functions.values import is_finite
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import join_summary
from swellframe.session import measured

# Pseudo-count of zero-offset stations used to shrink each kind's offset towards zero.
_PRIOR_STATIONS = 3


@dataclass(frozen=True)
class Correction:
    """The model ``intercept + slope * modelled + offset``; ``offsets`` has a station column and ``offset``."""

    intercept: float
    slope: float
    offsets: DataFrame

    def predict(
        self, df: DataFrame, station_col: str, modelled_col: str, output_col: str
    ) -> DataFrame:
        """Add the corrected value, which is always finite and non-negative, as ``output_col``."""
        corrected = f"({literal(self.intercept)} + {literal(self.slope)} * {quote(modelled_col)} + coalesce(_offset, 0))"
        joined = join_summary(
            df, self.offsets.toDF(station_col, "_offset"), [station_col]
        )
        prediction = f"IF({is_finite(corrected)}, greatest({corrected}, 0), 0D) AS {quote(output_col)}"
        return joined.selectExpr("*", prediction).drop("_offset")


def fit_correction(
    pairs: DataFrame,
    kinds: DataFrame,
    station_col: str,
    observed_col: str,
    modelled_col: str,
) -> Correction:
    """Fit a correction in a single pass over ``pairs`` by aggregating sufficient statistics per station.

    ``kinds`` maps each known station to its ``kind``.
    """
    x, y = quote(modelled_col), quote(observed_col)
    terms = {
        "n": "1D",
        "x": x,
        "y": y,
        "xx": f"{x} * {x}",
        "xy": f"{x} * {y}",
        "yy": f"{y} * {y}",
    }
    valid_pairs = pairs.where(f"{is_finite(x)} AND {is_finite(y)}")
    station_sums = grouped(
        valid_pairs,
        [station_col],
        {name: f"sum({term})" for name, term in terms.items()},
    )
    station_sums, totals = measured(
        station_sums, **{name: f"sum({name})" for name in terms}
    )
    if not totals["n"]:
        return Correction(
            0.0, 1.0, station_sums.selectExpr(quote(station_col), "0D AS offset")
        )

    ss_xx = totals["xx"] - totals["x"] ** 2 / totals["n"]
    slope = (
        (totals["xy"] - totals["x"] * totals["y"] / totals["n"]) / ss_xx
        if ss_xx > 1e-12 * totals["xx"]
        else 0.0
    )
    intercept = (totals["y"] - slope * totals["x"]) / totals["n"]

    a, b = literal(intercept), literal(slope)
    residuals = station_sums.selectExpr(
        quote(station_col),
        "n",
        f"(y - {b} * x) / n - {a} AS mean",
        f"yy - 2 * {b} * xy + {b} * {b} * xx - pow(y - {b} * x, 2) / n AS scatter",
    )
    pooled_var = "greatest(try_divide(sum(scatter), sum(n - 1)), 0D)"
    within_var, between_var = residuals.selectExpr(
        pooled_var, f"avg(mean * mean) - {pooled_var} * avg(1 / n)"
    ).first()
    weight = (
        f"n / (n + {literal(within_var / between_var)})"
        if within_var > 0 and between_var > 0
        else "0D"
    )
    stations = residuals.selectExpr(
        quote(station_col), "mean", f"{weight} AS trust"
    ).join(kinds, station_col, "full")
    shrunk_mean = f"coalesce(sum(trust * mean) / (sum(trust) + {_PRIOR_STATIONS}), 0)"
    kind_offsets = grouped(stations, ["kind"], {"typical": shrunk_mean})
    offset = "typical + coalesce(trust * (mean - typical), 0) AS offset"
    return Correction(
        intercept,
        slope,
        join_summary(stations, kind_offsets, ["kind"]).selectExpr(
            quote(station_col), offset
        ),
    )
