"""Resolve the geofilters in a batch of queries to geometries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swellframe.functions.clipping import BoxExpressions
from swellframe.functions.geojson import box_rings
from swellframe.functions.sql import literal, is_in, quote, quote_all
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import FEATURES
from swellframe.model.query import FilterGeometry, Query
from swellframe.operators import spatial
from swellframe.operators.columns import is_numeric
from swellframe.operators.joins import join_summary, union_all
from swellframe.operators.reproject import reproject_geometries
from swellframe.plans.places import reproject_dataset
from swellframe.session import measured

_PLANE_BOX = ("_box[0]", "_box[1]", "_box[2]", "_box[3]")
_EAST = "least(IF(_box[0] > _box[2], _box[2] + 360, _box[2]), _box[0] + 360)"


def box_sides(crs: Crs) -> BoxExpressions:
    """Return SQL for the bounds of a query's ``_box`` in ``crs``. Geographic boxes extend east by up to 360 degrees."""
    return ("_box[0]", "_box[1]", _EAST, "_box[3]") if crs.is_geographic else _PLANE_BOX


@dataclass(frozen=True)
class Layers:
    """Resolves geofilter ids against a small set of ``datasets``, falling back to a ``geometries`` table of any size.

    That table has columns ``filter_id``, ``item_id`` and ``geom``, as returned by `swellframe.plans.layers.named_filters`.
    """

    datasets: Mapping[str, Dataset]
    geometries: DataFrame | None = None

    def with_known(self, queries: DataFrame) -> DataFrame:
        """Add ``is_layer_known``, which is true if the query's ``_layer`` exists or is null."""
        is_known = f"_layer IS NULL OR {is_in('_layer', self.datasets)}"
        if self.geometries is None:
            return queries.selectExpr("*", f"{is_known} AS is_layer_known")
        filter_ids = self.geometries.selectExpr(
            "filter_id AS _layer", "TRUE AS is_named"
        ).distinct()
        joined = join_summary(queries, filter_ids, ["_layer"])
        return joined.selectExpr(
            *queries.columns, f"{is_known} OR is_named <=> TRUE AS is_layer_known"
        )

    def named_by(self, query: Query) -> Dataset | None:
        """Return the ``geometries`` referenced by the query's geofilter, or None if it references none."""
        geom = query.geofilter and query.geofilter.geom
        if (
            self.geometries is None
            or not isinstance(geom, FilterGeometry)
            or geom.id in self.datasets
        ):
            return None
        return _to_layer(self.geometries.where(f"filter_id = {literal(geom.id)}"))

    def shapes_of(self, filters: DataFrame, source_crs: Crs, crs: Crs) -> DataFrame:
        """Return the parsed geometries of each ``_filter`` in ``crs``, along with its settings.

        Geometries from a layer or collection identify their source feature in ``_feature``. Bounding boxes produce
        a geometry only when ``crs`` equals ``source_crs``.
        """
        is_dataset = is_in("_layer", self.datasets)
        filters, metrics = measured(
            filters,
            datasets=f"collect_set(IF({is_dataset}, _layer, NULL))",
            n_named=f"count_if(_layer IS NOT NULL AND NOT {is_dataset})",
            n_collections="count(_members)",
        )
        reprojected = (
            filters
            if crs == source_crs
            else reproject_geometries(filters, "_geometry", source_crs, crs)
        )
        parts = [
            spatial.filter_valid_geometries(
                reprojected, "_geometry", geographic=False, multipart=True
            )
        ]
        settings = filters.drop("_geometry", "_members")
        box = box_sides(crs)
        if crs == source_crs:
            polygon_exprs = (
                "'Polygon' AS geom_type",
                f"{box_rings(*box)} AS rings",
                "array(1) AS part_sizes",
            )
            parts.append(
                settings.where(
                    f"{box[0]} <= {box[2]} AND {box[1]} <= {box[3]}"
                ).selectExpr("*", *polygon_exprs)
            )
        for layer_id in metrics["datasets"] or ():
            parts.append(
                _parse_layer_features(
                    self.datasets[layer_id], crs, f"{literal(layer_id)} AS _layer"
                ).join(settings, "_layer")
            )
        if metrics["n_named"]:
            filter_ids = settings.where(f"NOT {is_dataset}").selectExpr(
                "_layer AS filter_id"
            )
            named_layer = _to_layer(
                self.geometries.join(filter_ids, "filter_id", "left_semi")
            )
            parts.append(
                _parse_layer_features(named_layer, crs, "filter_id AS _layer").join(
                    settings, "_layer"
                )
            )
        if metrics["n_collections"]:
            members = Dataset(
                filters.selectExpr("_filter", "inline(_members)"),
                {"g": "geom"},
                FEATURES,
                row_id="id",
            )
            parts.append(
                _parse_layer_features(members, crs, "_filter").join(settings, "_filter")
            )
        return union_all(parts).drop("_geometry", "_layer", "_members")


def _to_layer(geometries: DataFrame) -> Dataset:
    df = geometries.select("filter_id", "item_id", "geom")
    return Dataset(df, {"g": "geom"}, FEATURES, row_id="item_id", multipart=False)


def _parse_layer_features(layer: Dataset, crs: Crs, join_key_expr: str) -> DataFrame:
    """Parse a layer's geometries and add a ``_feature`` struct that holds the row ``id`` and preserves its sort order."""
    row_id = quote(layer.row_id) if layer.row_id else "NULL"
    numeric_id = (
        row_id if layer.row_id and is_numeric(layer.frame, layer.row_id) else "NULL"
    )
    attribute_columns = quote_all(
        name for name in layer.frame.columns if name != layer.column("g")
    )
    digest = (
        f"xxhash64(to_json(struct({', '.join(attribute_columns)})))"
        if attribute_columns
        else "0L"
    )
    feature = f"struct(double({numeric_id}) AS number, string({row_id}) AS id, {digest} AS digest) AS _feature"
    return spatial.parse_dataset_geometries(reproject_dataset(layer, crs)).selectExpr(
        join_key_expr, feature, "geom_type", "rings", "part_sizes"
    )
