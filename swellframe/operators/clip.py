"""Clip features to a bounding box."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swellframe.functions import clipping
from swellframe.functions.geojson import bounds_intersect, map_positions
from swellframe.functions.projections import convert_rings, map_span
from swellframe.functions.sql import pushdown_barrier, let, literal, quote_all
from swellframe.functions.values import clamp
from swellframe.model.crs import Crs
from swellframe.model.geometry import FULL_TURN, Box
from swellframe.operators.spatial import geometry_parts_expr

# Areas below this threshold are rounding artifacts along an edge of the box.
SLIVER_AREA = 1e-9

# Area of each clipped ring (negative for holes) and the total. _whole holds the original rings, _cut the clipped ones.
_RING_AREAS = f"zip_with(_cut, {clipping.ring_signs('_whole')}, (_ring, _sign) -> _sign * {clipping.ring_area('_ring')})"
_TOTAL_AREA = "aggregate(_areas, 0D, (_sum, _area) -> _sum + _area)"

# GeoJSON lists the outer ring before its holes.
_RINGS_OUTER_FIRST = "concat(filter(_cut, (_ring, _i) -> _areas[_i] > 0), filter(_cut, (_ring, _i) -> _areas[_i] < 0))"


def clip_to_box(
    features: DataFrame, box: Box | clipping.BoxExpressions, geographic: bool = True
) -> DataFrame:
    """Return the parsed features that intersect ``box``, with ``rings`` clipped to the full intersection.

    Geographic results use the longitude range of the box, which spans at most 360 degrees. A polygon that crosses the
    box's longitude seam is split into parts; ``part_sizes`` holds the number of rings in each part. Pass the box as
    four SQL expressions to vary it per row.
    """
    box = _box_expressions(box, geographic)
    source_parts = geometry_parts_expr(features)
    points = "rings"
    if geographic:
        box = (box[0], box[1], f"least({box[2]}, {box[0]} + {FULL_TURN}D)", box[3])
        source_parts = f"flatten(transform({source_parts}, _given -> {clipping.wrapped_ring_copies('_given', box)}))"
        points = clipping.wrap_points_to_box("rings", box)
    clipped_part = let(
        f"struct({_RINGS_OUTER_FIRST} AS rings, {_TOTAL_AREA} AS area)",
        _cut=clipping.clip_rings_to_box("_whole", box),
        _areas=_RING_AREAS,
    )
    polygons = f"transform(filter({source_parts}, _whole -> {bounds_intersect('_whole', box)}), _whole -> {clipped_part})"
    clipped_parts = f"""IF(geom_type = 'Polygon', filter({polygons}, _part -> _part.area > {SLIVER_AREA}D).rings,
        filter(array({clipping.clip_points_to_box(points, box)}), _part -> size(_part[0]) > 0))"""
    other_cols = quote_all(
        name for name in features.columns if name not in ("rings", "part_sizes")
    )
    clipped_df = features.selectExpr(
        *other_cols, pushdown_barrier(_parts=clipped_parts)
    ).where("size(_parts) > 0")
    return clipped_df.selectExpr(
        *other_cols,
        "flatten(_parts) AS rings",
        "transform(_parts, _part -> size(_part)) AS part_sizes",
    )


def should_clip_in_degrees(source: Crs, target: Crs) -> bool:
    """Return whether to clip before reprojecting, which works when a box in ``target`` is also a box in ``source``.

    Clipping first splits a geometry that crosses the map edge instead of stretching it across the whole map.
    """
    return (
        source.is_geographic
        and target.is_cylindrical
        and target.towgs84 == source.towgs84
    )


def box_in_degrees(box: Box | clipping.BoxExpressions, source: Crs, target: Crs) -> str:
    """Build a SQL array of the box's bounds in ``source``, clamped to the map, when `should_clip_in_degrees` holds."""
    xmin, ymin, xmax, ymax = _box_expressions(box, geographic=False)
    centre = target.x_0 / target.to_meter
    equator = target.y_0 / target.to_meter
    degrees_per_unit = literal(180 / (map_span(target)[1] - centre))

    def to_longitude(x: str) -> str:
        return f"{literal(float(target.lon_0))} + {clamp(f'({x} - {literal(centre)}) * {degrees_per_unit}', '-180D', '180D')}"

    def to_latitude(y: str) -> str:
        reprojected = convert_rings(
            f"array(array(named_struct('x', {literal(centre)}, 'y', {y})))",
            target,
            source,
        )
        return f"coalesce(nanvl({reprojected}[0][0].y, NULL), IF({y} < {literal(equator)}, -90D, 90D))"

    return f"array({to_longitude(xmin)}, {to_latitude(ymin)}, {to_longitude(xmax)}, {to_latitude(ymax)})"


def reproject_clipped(
    clipped_df: DataFrame, box: Box | clipping.BoxExpressions, source: Crs, target: Crs
) -> DataFrame:
    """Reproject features clipped in degrees, clamping positions so rounding cannot leave them outside the box."""
    box = _box_expressions(box, geographic=False)
    x, y = (clamp(f"_p.{axis}", box[n], box[n + 2]) for n, axis in enumerate("xy"))
    rings = map_positions(
        convert_rings("rings", source, target), f"named_struct('x', {x}, 'y', {y})"
    )
    return (
        clipped_df.selectExpr("*", pushdown_barrier(_converted=rings))
        .drop("rings")
        .withColumnRenamed("_converted", "rings")
    )


def clip_to_regional_box(features: DataFrame, box: Box) -> DataFrame:
    """Clip to a regional box like `clip_to_box`, first shifting each feature as a whole into the box's longitude range.

    Adds ``n_points`` for Points and MultiPoints, and the planar ``area``, excluding holes, for polygons.
    """
    box = _box_expressions(box, geographic=True)
    other_cols = quote_all(name for name in features.columns if name != "rings")
    wrapped_rings = clipping.wrap_rings_to_box("rings", box)
    overlapping_df = features.selectExpr(
        *other_cols, pushdown_barrier(_whole=wrapped_rings)
    ).where(bounds_intersect("_whole", box))
    is_polygon = "geom_type = 'Polygon'"
    clipped_rings = f"IF({is_polygon}, {clipping.clip_rings_to_box('_whole', box)}, {clipping.clip_points_to_box('_whole', box)})"
    areas_df = overlapping_df.selectExpr(
        "*", pushdown_barrier(_cut=clipped_rings)
    ).selectExpr(
        *other_cols,
        "_cut",
        pushdown_barrier(_areas=f"IF({is_polygon}, {_RING_AREAS}, NULL)"),
    )
    return areas_df.selectExpr(
        *other_cols,
        f"IF({is_polygon}, {_RINGS_OUTER_FIRST}, _cut) AS rings",
        f"IF({is_polygon}, NULL, size(_cut[0])) AS n_points",
        f"{_TOTAL_AREA} AS area",
    ).where(f"n_points > 0 OR area > {SLIVER_AREA}D")


def _box_expressions(
    box: Box | clipping.BoxExpressions, geographic: bool
) -> clipping.BoxExpressions:
    if not isinstance(box, Box):
        return box
    return tuple(
        literal(float(bound)) for bound in (box.unwrapped() if geographic else box)
    )
