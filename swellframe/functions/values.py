"""SQL expressions for missing values, packed values and number formatting."""

from __future__ import annotations

from swellframe.functions.sql import let, literal

# Binary size units in increasing powers of 1024, starting at 1024 bytes.
SIZE_UNITS = ("KiB", "MiB", "GiB", "TiB")


def present(value: str) -> str:
    """Replace NaN with null so that missing values have a single representation."""
    return f"IF(isnan({value}), NULL, {value})"


def is_finite(value: str) -> str:
    """Test whether a number is neither NaN nor infinite."""
    return f"(abs({value}) < double('inf'))"


def unpack_value(
    packed: str, scale: float = 1.0, offset: float = 0.0, fill: float | None = None
) -> str:
    """Convert a packed number to physical units, mapping the fill value to null."""
    value = f"double({packed}) * {literal(float(scale))} + {literal(float(offset))}"
    return (
        f"({value})"
        if fill is None
        else f"IF({packed} = {literal(fill)}, NULL, {value})"
    )


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` between ``low`` and ``high``. Null bounds are ignored and a null value stays null."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def nearer(lower: str, upper: str, fraction: str) -> str:
    """Apply nearest-neighbour interpolation at ``fraction`` between two values. Ties resolve to ``lower``."""
    return f"CASE WHEN {fraction} > 0.5 THEN {upper} WHEN {fraction} <= 0.5 THEN {lower} END"


def blend(lower: str, upper: str, fraction: str) -> str:
    """Linearly interpolate from ``lower`` to ``upper``. When ``fraction`` is 0, ``upper`` is not evaluated."""
    return f"IF({fraction} = 0, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def format_size(size_bytes: str) -> str:
    """Format a byte count as ``'1023 B'`` or, rounded half to even to one decimal place, as ``'1.2 KiB'``."""
    branches = " ".join(
        f"WHEN {size_bytes} >= {1024**power} THEN "
        f"concat(CAST(bround(CAST({size_bytes} AS DECIMAL(19, 0)) / {1024**power}BD, 1) AS STRING), ' {unit}')"
        for power, unit in reversed(list(enumerate(SIZE_UNITS, start=1)))
    )
    return f"CASE {branches} ELSE concat(CAST({size_bytes} AS STRING), ' B') END"


def format_decimal(number: str) -> str:
    """Format a double as the shortest decimal string that round-trips.

    The result never uses scientific notation, and whole numbers have no decimal point.
    """
    plain_notation = let(
        """concat(IF(startswith(_text, '-'), '-', ''), CASE
             WHEN _point <= 0 THEN concat('0.', repeat('0', -_point), _digits)
             WHEN _point >= length(_digits) THEN rpad(_digits, _point, '0')
             ELSE concat(left(_digits, _point), '.', substr(_digits, _point + 1)) END)""",
        # Before Java 19 the JVM prints a 17th digit for some very small and very large numbers that need only 16.
        _shorter="format_string('%.15E', double(_text))",
        _parts="split(IF(double(_shorter) = double(_text), _shorter, _text), 'E')",
        _digits="trim(TRAILING '0' FROM translate(_parts[0], '-.', ''))",
        _point="int(_parts[1]) + 1",
    )
    return let(
        f"""CASE WHEN contains(_text, 'E') THEN {plain_notation}
                 WHEN endswith(_text, '.0') THEN substring_index(_text, '.', 1) ELSE _text END""",
        _text=f"CAST({number} AS STRING)",
    )
