"""Strict parsing of schemaless JSON using Spark's ``variant`` type.

Spark's standard JSON readers accept single quotes and trailing text, and cannot distinguish ``"1"`` from ``1`` or a
null from a missing key. Validation needs all of these distinctions.
"""

from __future__ import annotations

from swellframe.functions.sql import let, literal, matches
from swellframe.functions.values import format_decimal

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?\d[\d.eE+-]*+"


def parse_document(text: str) -> str:
    """Parse ``text`` into a variant, or return null unless it is exactly one well-formed JSON value.

    If the session uses `swellframe.session.JSON_SETTINGS`, duplicate keys resolve to the last value, as in Python.
    Otherwise, documents with duplicate keys are treated as malformed.
    """
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    return let(
        "IF(try_variant_get(_framed, '$[1]', 'string') = 'end of text', try_variant_get(_framed, '$[0]'), NULL)",
        _framed=f"""try_parse_json(concat('[', {text}, ',"end of text"]'))""",
    )


def member(value: str, path: str) -> str:
    """Extract the variant at a dotted ``path``. A missing path yields SQL null; an explicit JSON null is preserved."""
    return f"try_variant_get({value}, {literal('$.' + path)})"


def is_absent(value: str) -> str:
    """Check whether a variant is missing or a JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_object(value: str) -> str:
    """Cast a JSON object to a map of variants. Other types yield null."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def as_list(value: str) -> str:
    """Cast a JSON array to an array of variants. Other types yield null."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def as_string(value: str) -> str:
    """Cast a JSON string to an unescaped SQL string. Other types yield null."""
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def as_double(value: str) -> str:
    """Cast a JSON number to a double. Other types yield null."""
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS DOUBLE))"


def to_canonical_json(value: str) -> str:
    """Serialize a variant to canonical JSON, normalizing key order, whitespace, escapes and number notation."""
    # Variants serialize with sorted keys and trimmed decimals; only numbers written with an exponent need normalizing.
    tokens = f"""regexp_extract_all(_json, {literal(f'"{_STRING_BODY}"|{_NUMBER}|[^"0-9-]++')}, 0)"""
    is_float = matches("_token", r"-?\d+\.(?:0|\d+E-?\d+)")
    normalized = f"transform({tokens}, _token -> IF({is_float}, {format_decimal('double(_token) + 0D')}, _token))"
    float_pattern = literal(r"\d\.0(?!\d)|\dE")
    return let(
        f"IF(_json RLIKE {float_pattern}, array_join({normalized}, ''), _json)",
        _json=f"to_json({value})",
    )


def parse_numbers_as_strings(text: str) -> str:
    """Parse like `parse_document`, but read numbers as strings to preserve their original formatting."""
    requoted = f"""regexp_replace({text}, {literal(f'"({_STRING_BODY})"|({_NUMBER})')}, '"$1$2"')"""
    return f"IF({parse_document(text)} IS NOT NULL, try_parse_json({requoted}), NULL)"


def extract_path_values(value: str, path: str) -> str:
    """Extract all non-null values at a dotted path, in order. A ``[]`` suffix selects every element of an array."""
    nodes = f"array({value})"
    for step in path.split("."):
        nodes = f"transform({nodes}, _node -> try_element_at({as_object('_node')}, {literal(step.removesuffix('[]'))}))"
        if step.endswith("[]"):
            nodes = f"flatten(transform({nodes}, _node -> coalesce({as_list('_node')}, array())))"
    return f"filter({nodes}, _node -> NOT {is_absent('_node')})"
