"""Cluster rows spatially so that small bounding-box queries read few files.

Rows are range-partitioned by Hilbert index, and each partition becomes one Parquet file, a *block*. No separate index
is stored: Parquet statistics let a scan skip the blocks, row groups and pages outside the bounding box.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from swellframe.functions.curves import CURVE_BITS, hilbert_steps
from swellframe.functions.positions import east_longitude, in_box, usable_position
from swellframe.functions.sql import literal, quote, quote_all
from swellframe.functions.values import clamp
from swellframe.model.geometry import Box
from swellframe.operators.columns import named

# A block may mix longitude conventions, which makes that column's min/max statistics ineffective. This hidden column
# stores a normalized copy of x: 0 to 360 for longitudes, and null for invalid positions.
NORMALIZED_X = StructField("_plain_x", DoubleType())

# Square bounds of the Hilbert curve. Cells are about 20 cm wide; out-of-bounds positions are clamped to the edge.
_DEGREES = Box(0, -90, 512, 422)
_METRES = Box(-(2**25), -(2**25), 2**25, 2**25)


@dataclass(frozen=True)
class Clustering:
    """Clusters rows by the ``x`` and ``y`` columns, ordering rows at the same position by ``time``."""

    x: str
    y: str
    time: str | None
    geographic: bool

    def arrange(
        self, df: DataFrame, *leading_cols: str, n_blocks: int | None = None
    ) -> DataFrame:
        """Add `NORMALIZED_X` and range-partition by ``leading_cols`` and then Hilbert index, one range per task.

        A heavily skewed position is split across as many blocks as needed. Rows with invalid positions sort first.
        If ``n_blocks`` is omitted, adaptive query execution sizes the blocks.
        """
        x = quote(self.x)
        y = quote(self.y)
        bounds = _DEGREES if self.geographic else _METRES
        norm_x = f"IF({usable_position(x, y, self.geographic)}, {east_longitude(x) if self.geographic else x}, NULL)"
        scale = literal(2**CURVE_BITS / (bounds.xmax - bounds.xmin))
        max_index = f"{2**CURVE_BITS - 1}D"
        cell_x, cell_y = (
            f"bigint({clamp(f'({value} - {literal(float(start))}) * {scale}', '0D', max_index)})"
            for value, start in (
                (NORMALIZED_X.name, bounds.xmin),
                (f"IF({NORMALIZED_X.name} IS NULL, NULL, {y})", bounds.ymin),
            )
        )
        hashable_cols = quote_all(
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        key_exprs = {
            NORMALIZED_X.name: f"double({norm_x})",
            "_column": cell_x,
            "_row": cell_y,
        }
        key_exprs |= hilbert_steps("_column", "_row", "_place")
        key_exprs |= {
            "_is_west": f"{x} < 0",
            "_tie": f"hash({', '.join(hashable_cols)})",
        }
        columns = quote_all([*df.columns, NORMALIZED_X.name])
        order = ["_place", *quote_all(filter(None, [self.time]))]
        keyed_df = df.selectExpr("*", *named(key_exprs)).select(
            *columns, "_place", "_is_west", "_tie"
        )
        partitioned_df = keyed_df.repartitionByRange(
            *filter(None, [n_blocks]), *leading_cols, *order, "_tie"
        )
        # Sort each longitude convention into separate pages so filters on the original column can also skip data.
        return partitioned_df.sortWithinPartitions(
            *leading_cols, "_is_west", *order
        ).select(*columns)

    def may_be_in(self, box: Box) -> str:
        """Build a data-skipping predicate on the stored columns that matches at least every row in ``box``."""
        padded_box = (box.unwrapped() if self.geographic else box).widened(1e-9, 0)
        return in_box(NORMALIZED_X.name, quote(self.y), padded_box, self.geographic)
