"""Douglas-Peucker simplification of polygons.

The algorithm's recursion depth depends on the data, which SQL expressions cannot handle, so it runs as an Arrow UDF.
Processing is vectorised with NumPy across all rings in a batch; there is no per-row Python overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from swellframe.functions.geojson import RINGS_TYPE
from swellframe.functions.sql import literal
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_RING_POSITIONS = 4


def simplify(polygons: DataFrame, tolerance: float | str) -> DataFrame:
    """Drop the positions in ``rings`` that lie within ``tolerance`` of the segment between their retained neighbours.

    Every ring retains its first and closing positions, and at least four in total. The tolerance may be a SQL
    expression.
    """
    tolerance_col = expr(
        tolerance if isinstance(tolerance, str) else literal(float(tolerance))
    )
    return polygons.withColumn(
        "rings", arrow_udf(_simplify_batch, RINGS_TYPE)(expr("rings"), tolerance_col)
    )


def _simplify_batch(polygons: pa.Array, tolerances: pa.Array) -> pa.Array:
    rings = polygons.flatten()
    positions = rings.flatten()
    rings_per_polygon, ring_sizes = (
        pc.list_value_length(list_array).to_numpy() for list_array in (polygons, rings)
    )
    ring_offsets = np.concatenate([[0], np.cumsum(ring_sizes)])
    tolerance = np.repeat(
        np.repeat(tolerances.to_numpy(), rings_per_polygon), ring_sizes
    )
    points = positions.field("x").to_numpy() + 1j * positions.field("y").to_numpy()
    keep_mask = _douglas_peucker(points, ring_offsets, tolerance)
    output_offsets = np.concatenate([[0], np.cumsum(keep_mask)])
    simplified_rings = pa.ListArray.from_arrays(
        output_offsets[ring_offsets], positions.filter(keep_mask)
    )
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(rings_per_polygon)]), simplified_rings
    )


def _douglas_peucker(
    points: np.ndarray, ring_offsets: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Return a mask of the points to retain. Points are encoded as complex numbers.

    Each segment is split at its farthest point until all points are within tolerance.
    """
    ring_ids = np.repeat(np.arange(len(ring_offsets) - 1), np.diff(ring_offsets))
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[ring_offsets[:-1]] = keep_mask[ring_offsets[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        retained = np.flatnonzero(keep_mask)
        next_retained = np.searchsorted(retained, pending)
        distance = _distance_to_segment(
            points[pending],
            points[retained[next_retained - 1]],
            points[retained[next_retained]],
        )
        _, segment_starts, segment_ids = np.unique(
            next_retained, return_index=True, return_inverse=True
        )
        segment_argmax = np.lexsort((-distance, next_retained))[segment_starts]
        farthest = pending[segment_argmax]
        ring_is_short = (
            np.bincount(ring_ids[retained])[ring_ids[farthest]] < MIN_RING_POSITIONS
        )
        should_split = distance[segment_argmax] > tolerance[farthest]
        # A ring with too few positions also splits the segment with the largest error; its other segments stay pending.
        error_order = np.lexsort((-distance[segment_argmax], ring_ids[farthest]))
        max_error_segments = error_order[
            np.unique(ring_ids[farthest], return_index=True)[1]
        ]
        should_split[max_error_segments] |= ring_is_short[max_error_segments]
        keep_mask[farthest[should_split]] = True
        pending = pending[
            (should_split | ring_is_short)[segment_ids] & ~keep_mask[pending]
        ]
    return keep_mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, segment = point - start, end - start
    projection = np.divide(
        offset, segment, out=np.zeros_like(offset), where=segment != 0
    ).real
    return np.abs(offset - projection.clip(0, 1) * segment)
