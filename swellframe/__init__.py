"""Spatio-temporal queries, interpolation and datasource maintenance on Spark."""

from swellframe.catalog.registry import Registry
from swellframe.catalog.view import Catalog
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import Datasource
from swellframe.model.geometry import Box, Geometry
from swellframe.model.query import (
    Aggregate,
    CoordSelector,
    FilterGeometry,
    Function,
    GeoFilter,
    LevelFilter,
    Query,
    TimeFilter,
    Workspace,
)
from swellframe.operators.named_functions import register_function
from swellframe.session import build_session
from swellframe.store import Store

__all__ = [
    "Aggregate",
    "Box",
    "Catalog",
    "CoordSelector",
    "Crs",
    "Dataset",
    "Datasource",
    "FilterGeometry",
    "Function",
    "GeoFilter",
    "Geometry",
    "LevelFilter",
    "Query",
    "Registry",
    "Store",
    "TimeFilter",
    "Workspace",
    "build_session",
    "register_function",
]
