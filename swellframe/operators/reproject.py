"""Reprojection of positions and geometries between coordinate reference systems (CRS)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swellframe.errors import CrsError, GeometryError
from swellframe.functions.geojson import RINGS_TYPE, parse_geometry, parts_to_geojson
from swellframe.functions.positions import usable_position
from swellframe.functions.projections import build_conversion, convert_rings
from swellframe.functions.sql import pushdown_barrier, constant, let, quote
from swellframe.model.crs import Crs
from swellframe.model.geometry import Geometry
from swellframe.operators.columns import named, with_columns


def reproject(
    df: DataFrame,
    x: str,
    y: str,
    source: Any,
    target: Any,
    into: tuple[str, str] | None = None,
) -> DataFrame:
    """Reproject the positions in columns ``x`` and ``y``, in place or ``into`` two other columns.

    ``source`` and ``target`` can be anything that `Crs.parse` accepts. All rows are kept; a position that is invalid
    or cannot be represented in the target CRS becomes null.
    """
    source = Crs.parse(source)
    target = Crs.parse(target)
    valid_in_source = usable_position(quote(x), quote(y), source.is_geographic)
    steps, new_x, new_y = build_conversion(
        f"IF({valid_in_source}, {quote(x)}, NULL)", quote(y), source, target
    )
    reprojected = df.selectExpr("*", *named(steps)).selectExpr(
        "*", pushdown_barrier(_new_x=new_x, _new_y=new_y)
    )
    valid_in_target = usable_position("_new_x", "_new_y", target.is_geographic)
    results = {
        name: f"IF({valid_in_target}, {value}, NULL)"
        for name, value in zip(into or (x, y), ("_new_x", "_new_y"))
    }
    return reprojected.selectExpr(
        *named({name: quote(name) for name in df.columns} | results)
    )


def reproject_geometries(
    df: DataFrame, column: str, source: Any, target: Any, multipart: bool = True
) -> DataFrame:
    """Reproject a column of GeoJSON text. A geometry that is invalid or out of range in the target CRS becomes null."""
    source = Crs.parse(source)
    target = Crs.parse(target)
    valid_in_target = f"forall(flatten(_rings), _p -> {usable_position('_p.x', '_p.y', target.is_geographic)})"
    part_sizes = "_parsed.part_sizes" if multipart else "array(size(_rings))"
    reprojected = let(
        f"IF({valid_in_target}, {parts_to_geojson('_parsed.geom_type', '_rings', part_sizes)}, NULL)",
        _parsed=parse_geometry(quote(column), source.is_geographic, multipart),
        _rings=convert_rings("_parsed.rings", source, target),
    )
    return with_columns(df, {column: reprojected})


def reproject_geometry(
    spark: SparkSession, geometry: Geometry, source: Any, target: Any
) -> Geometry:
    """Reproject a single geometry, using the same formulas as the data it will be compared with."""
    source = Crs.parse(source)
    target = Crs.parse(target)
    if source == target:
        return geometry
    rings = constant(
        [[{"x": x, "y": y} for x, y in ring] for ring in geometry.rings], RINGS_TYPE
    )
    (reprojected,) = spark.sql(
        f"SELECT {convert_rings(rings, source, target)} AS rings FROM VALUES (0)"
    ).first()
    try:
        return Geometry(
            geometry.type, tuple(tuple(map(tuple, ring)) for ring in reprojected)
        )
    except (GeometryError, TypeError) as error:
        raise CrsError(
            f"The geometry lies beyond the reach of {source.text} or {target.text}"
        ) from error
