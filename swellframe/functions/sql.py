"""Helpers for building SQL expressions safely: identifiers, literals and local bindings."""

from __future__ import annotations

import datetime as dt
import json
import math
import numbers
from collections.abc import Iterable, Sequence
from typing import Any


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal. Datetimes must be naive and are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return f"({int(value)})"
    if isinstance(value, numbers.Number):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def constant(value: Any, data_type: str) -> str:
    """Encode nested lists and dicts as one ``data_type`` constant, far cheaper to plan than a literal per element."""
    return f"from_json({literal(json.dumps(value, default=str))}, {literal(data_type)})"


def is_in(expression: str, values: Iterable[Any]) -> str:
    """Test whether ``expression`` equals one of the Python ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "FALSE"


def in_range(expression: str, low: Any, high: Any) -> str:
    """Test whether ``expression`` is between two Python values, inclusive. None leaves that side unbounded."""
    checks = [
        f"{expression} {op} {literal(bound)}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    return all_of(checks or [f"{expression} IS NOT NULL"])


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND. An empty input yields TRUE."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with OR. An empty input yields FALSE."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def matches(text: str, pattern: str) -> str:
    """Test whether ``text`` fully matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def first_failed_rule(
    rules: Sequence[tuple[str, str]], default: str | None = None
) -> str:
    """Return the name of the first ``(name, condition)`` rule that fails. A null condition counts as a failure."""
    branches = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {literal(name)}"
        for name, condition in rules
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and then ``body``, which refers to them by name."""
    # On an empty array, aggregate() passes its initial value directly to the finish function.
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (_bound, _unused) -> _bound, {name} -> {body})"
    return body


def pushdown_barrier(**expressions: str) -> str:
    """Build a select expression that adds the named columns and prevents downstream filters from recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per reference.
    It cannot inline the output of a generator, so this uses one that yields exactly one row.
    """
    fields = ", ".join(
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    )
    return f"inline(array(struct({fields})))"
