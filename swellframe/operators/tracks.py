"""Tracks: rows with parallel arrays, where the i-th point corresponds to the i-th time and level."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from swellframe.functions.sql import all_of, first_failed_rule, quote, quote_all
from swellframe.operators.joins import spread
from swellframe.session import observe_metrics


def track_error_expr(array_cols: Sequence[str]) -> str:
    """Build SQL for a track's validation error, which is null if all its arrays are non-null and of equal length."""
    first_col, *other_cols = quote_all(array_cols)
    not_null_rules = [
        (f"no_{name}", f"{quote(name)} IS NOT NULL") for name in array_cols
    ]
    return first_failed_rule(
        [
            *not_null_rules,
            (
                "unequal_lengths",
                all_of(
                    f"size({first_col}) = size({other_col})" for other_col in other_cols
                ),
            ),
        ]
    )


def report_invalid_tracks(
    tracks: DataFrame, key: str, array_cols: Sequence[str], folder: str
) -> None:
    """Write the tracks that `explode_track_points` drops to a new folder with a ``reason``, and warn if any exist."""
    length_exprs = (
        f"array_size({quote(name)}) AS {quote('n_' + name)}" for name in array_cols
    )
    invalid_df = tracks.selectExpr(
        quote(key), f"{track_error_expr(array_cols)} AS reason", *length_exprs
    ).where("reason IS NOT NULL")
    invalid_df, get_metrics = observe_metrics(invalid_df, n_tracks="count(1)")
    invalid_df.write.parquet(folder)
    if n_tracks := get_metrics()["n_tracks"]:
        warnings.warn(
            f"{n_tracks} tracks lack a list or have lists of unequal length; see {folder}",
            stacklevel=2,
        )


def explode_track_points(
    tracks: DataFrame, key: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Explode valid tracks into one row per point: the key, a zero-based ``point_no`` and one element of each array.

    ``column_mapping`` maps each array column to the output column name for its elements.
    """
    valid_df = tracks.where(f"{track_error_expr(list(column_mapping))} IS NULL")
    exploded_df = valid_df.selectExpr(
        quote(key),
        f"posexplode(arrays_zip({', '.join(quote_all(column_mapping))})) AS (point_no, _row)",
    )
    element_exprs = (
        f"_row.{quote(name)} AS {quote(alias)}"
        for name, alias in column_mapping.items()
    )
    return spread(exploded_df).selectExpr(quote(key), "point_no", *element_exprs)
