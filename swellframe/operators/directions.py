"""Interpolate and average directions as unit vectors, so the midpoint of 350 and 10 degrees is 0."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame

from swellframe.functions.angles import vector_direction, unit_vector
from swellframe.functions.sql import quote
from swellframe.model.dataset import Dataset
from swellframe.operators.columns import nan_to_null_exprs, with_columns

_NORTH_PREFIX = "_north_of_"


def angles_to_vectors(df: DataFrame, directions: Sequence[str]) -> DataFrame:
    """Replace each direction with its unit vector's eastward component and add a column for the northward one."""
    components = {}
    for name, value in nan_to_null_exprs(df, directions).items():
        components[name], components[_NORTH_PREFIX + name] = unit_vector(value)
    return with_columns(df, components)


def vectors_to_angles(df: DataFrame, directions: Sequence[str]) -> DataFrame:
    """Invert `angles_to_vectors`. The vectors do not need to have unit length."""
    angles = {
        name: vector_direction(quote(name), quote(_NORTH_PREFIX + name))
        for name in directions
    }
    return with_columns(df, angles).drop(
        *(name for name in df.columns if name.startswith(_NORTH_PREFIX))
    )


def on_unit_vectors[**P](
    step: Callable[Concatenate[Dataset, P], Dataset],
) -> Callable[Concatenate[Dataset, P], Dataset]:
    """Decorate an interpolation or averaging step to process declared direction variables as unit vectors."""

    @wraps(step)
    def wrapper(dataset: Dataset, *args: P.args, **kwargs: P.kwargs) -> Dataset:
        if not (directions := dataset.directions):
            return step(dataset, *args, **kwargs)
        scalar_attributes = {
            name: attrs
            for name, attrs in dataset.attributes.items()
            if name not in directions
        }
        result = step(
            dataset.with_frame(
                angles_to_vectors(dataset.frame, directions),
                attributes=scalar_attributes,
            ),
            *args,
            **kwargs,
        )
        return result.with_frame(
            vectors_to_angles(result.frame, directions), attributes=dataset.attributes
        )

    return wrapper
