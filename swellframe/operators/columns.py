"""Column-level DataFrame transformations: null handling, unpacking and filtering by value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from swellframe.functions.sql import any_of, literal, quote
from swellframe.functions.times import parse_time_text
from swellframe.functions.values import present, unpack_value

FLOATING_TYPES = ("float", "double")
INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

# Attributes that declare a packed variable under the CF conventions.
PACKING_ATTRIBUTES = {
    "scale_factor": "scale",
    "add_offset": "offset",
    "_FillValue": "fill",
}


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    columns = {name: quote(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*named(columns)) if expressions else df


def named(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list that aliases each SQL expression to its name."""
    return [
        sql if sql == quote(name) else f"{sql} AS {quote(name)}"
        for name, sql in expressions.items()
    ]


def is_numeric(df: DataFrame, name: str) -> bool:
    """Return whether a column has a numeric type."""
    return isinstance(df.schema[name].dataType, NumericType)


def nan_to_null_exprs(df: DataFrame, names: Iterable[str]) -> dict[str, str]:
    """Map each column name to a SQL expression that replaces NaN with null."""
    dtypes = dict(df.dtypes)
    return {
        name: present(quote(name)) if dtypes[name] in FLOATING_TYPES else quote(name)
        for name in names
    }


def nan_to_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace NaN with null in the named columns."""
    return with_columns(df, nan_to_null_exprs(df, names))


def decode(df: DataFrame, attributes: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Decode variables to physical units, replacing missing values with null.

    ``attributes`` holds each variable's declared attributes. Variables with ``scale_factor``, ``add_offset`` or
    ``_FillValue`` are unpacked, and those with ``unpacked_name`` are renamed to it.
    """
    columns = {name: quote(name) for name in df.columns}
    for name, value in nan_to_null_exprs(df, attributes).items():
        packing = {
            param: attributes[name][key]
            for key, param in PACKING_ATTRIBUTES.items()
            if key in attributes[name]
        }
        columns[name] = unpack_value(value, **packing) if packing else value
    renamed = {
        attributes.get(name, {}).get("unpacked_name", name): sql
        for name, sql in columns.items()
    }
    return df.selectExpr(*named(renamed))


def explode_by_conditions(
    df: DataFrame, conditions: Sequence[str], index_col: str
) -> DataFrame:
    """Apply several filters in one scan, emitting each row once per matching condition with its 1-based index."""
    match_exprs = ", ".join(
        f"IF({condition}, {n}, NULL)" for n, condition in enumerate(conditions, start=1)
    )
    exploded_df = df.where(any_of(conditions)).selectExpr(
        f"explode(array({match_exprs})) AS {quote(index_col)}", "*"
    )
    return exploded_df.where(f"{quote(index_col)} IS NOT NULL")


def is_in(column: str, data_type: str, values: Sequence[str | int | float]) -> str:
    """Build a SQL ``IN`` predicate, casting each of ``values`` to the column's type.

    A value that the type cannot represent exactly, such as 1.5 for an integer column, matches nothing.
    """
    in_list = ", ".join(
        try_cast_exact(literal(str(value)), data_type) for value in values
    )
    return f"{quote(column)} IN ({in_list})" if values else "FALSE"


def try_cast_exact(text: str, data_type: str) -> str:
    """Build SQL that casts a string to ``data_type``, yielding null if the type cannot represent it exactly."""
    if data_type == "timestamp_ntz":
        return parse_time_text(text)
    if data_type in INTEGRAL_TYPES:
        text = f"regexp_replace({text}, '[.]0*$', '')"
    return f"try_cast({text} AS {data_type})"
