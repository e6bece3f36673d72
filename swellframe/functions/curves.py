"""Hilbert curve indexing, which orders positions while preserving spatial locality."""

from __future__ import annotations

from functools import cache
from itertools import product

from swellframe.functions.sql import constant

# The curve covers a square grid with 2 ** CURVE_BITS cells per side.
CURVE_BITS = 28

_STEP_BITS = 4


def hilbert_steps(cell_x: str, cell_y: str, output_col: str) -> dict[str, str]:
    """Build a chain of named expressions that ends with a cell's Hilbert index in ``output_col``.

    Each step uses the previous result and looks up four bits of each coordinate in a table, so Spark can generate
    code for the entire chain.
    """
    table = constant(_build_step_table(), "array<int>")
    mask = 2**_STEP_BITS - 1
    steps, state = {}, "0L"
    for shift in reversed(range(0, CURVE_BITS, _STEP_BITS)):
        x, y = (
            f"(shiftright({value}, {shift}) & {mask})" for value in (cell_x, cell_y)
        )
        entry = f"{table}[int(shiftleft(shiftleft({state} & 3, {_STEP_BITS}) | {x}, {_STEP_BITS}) | {y})]"
        steps[f"{output_col}{shift}"] = (
            f"shiftleft({state} & -4, {2 * _STEP_BITS}) | {entry}"
        )
        state = f"{output_col}{shift}"
    return steps | {output_col: f"shiftright({state}, 2)"}


@cache
def _build_step_table() -> list[int]:
    """Build a lookup table from (orientation, x bits, y bits) to packed (next index digits, new orientation)."""
    table = []
    for swapped, mirrored, cell_x, cell_y in product(
        (0, 1), (0, 1), range(2**_STEP_BITS), range(2**_STEP_BITS)
    ):
        digits = 0
        for bit in reversed(range(_STEP_BITS)):
            x, y = (
                (value >> bit & 1) ^ mirrored
                for value in ((cell_y, cell_x) if swapped else (cell_x, cell_y))
            )
            digits = digits << 2 | (3 * x) ^ y
            if not y:
                swapped, mirrored = swapped ^ 1, mirrored ^ x
        table.append(digits << 2 | swapped << 1 | mirrored)
    return table
