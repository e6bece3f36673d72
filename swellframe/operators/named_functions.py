"""Built-in functions that a query can apply by id, and the registry for user-defined ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swellframe.errors import QueryError
from swellframe.functions.sql import literal, quote
from swellframe.functions.values import clamp
from swellframe.model.dataset import Dataset
from swellframe.model.query import Function
from swellframe.operators.aggregate import grouped, means
from swellframe.operators.columns import named, nan_to_null
from swellframe.operators.joins import join_summary, with_global_aggregates


@dataclass(frozen=True)
class Outputs:
    """A function's outputs, as SQL expressions over ``frame`` (the dataset's DataFrame by default).

    ``each`` holds one result per input variable, which replaces the variable or is added as ``<variable>_<id>``.
    ``combined`` is a single result from all ``inputs``, added under the function's id; ``replace`` drops the inputs.
    """

    each: dict[str, str] | None = None
    combined: str | None = None
    inputs: Sequence[str] = ()
    frame: DataFrame | None = None


@dataclass(frozen=True)
class PerRow:
    """A numeric argument that varies by row, as a SQL expression."""

    sql: str


# Functions that accept a `PerRow` for their numeric arguments, so that many queries can share one plan.
PER_ROW_ARGUMENT_FUNCTIONS = ("scale", "clip")

_REGISTRY: dict[str, Callable[..., Outputs]] = {}


def register_function(function: Callable[..., Outputs]) -> Callable[..., Outputs]:
    """Register ``function(dataset, variables, **args)`` under its name for use in queries."""
    _REGISTRY[function.__name__] = function
    return function


def apply_functions(dataset: Dataset, functions: Iterable[Function]) -> Dataset:
    """Apply functions in order, passing the output of each to the next."""
    for function in functions:
        dataset = _apply_function(dataset, function)
    return dataset


def _apply_function(dataset: Dataset, call: Function) -> Dataset:
    if call.id not in _REGISTRY:
        raise QueryError(
            f"Unknown function {call.id!r}; the functions are {', '.join(sorted(_REGISTRY))}"
        )
    variables = (
        dataset.numeric_variables if call.vselect is None else list(call.vselect)
    )
    _require_numeric_variables(dataset, variables)
    dataset = dataset.with_frame(nan_to_null(dataset.frame, dataset.numeric_variables))
    try:
        outputs = _REGISTRY[call.id](dataset, variables, **call.args)
    except (TypeError, ValueError) as error:
        raise QueryError(f"Function {call.id!r}: {error}") from error

    columns = {
        name: quote(name)
        for name in dataset.frame.columns
        if not (call.replace and name in outputs.inputs)
    }
    columns |= {
        name if call.replace else f"{name}_{call.id}": sql
        for name, sql in (outputs.each or {}).items()
    }
    if outputs.combined is not None:
        columns[call.id] = outputs.combined
    df = dataset.frame if outputs.frame is None else outputs.frame
    return dataset.with_frame(df.selectExpr(*named(columns)))


def _require_numeric_variables(dataset: Dataset, names: Iterable[str]) -> None:
    if unknown := [name for name in names if name not in dataset.numeric_variables]:
        raise QueryError(
            f"{unknown} are not among the numeric variables {dataset.numeric_variables}"
        )


def _number(argument: float | PerRow) -> str:
    return argument.sql if isinstance(argument, PerRow) else literal(float(argument))


@register_function
def scale(
    dataset: Dataset, variables: Sequence[str], factor: float = 1.0, offset: float = 0.0
) -> Outputs:
    """Multiply each value by ``factor`` and add ``offset``."""
    return Outputs(
        {
            name: f"{quote(name)} * {_number(factor)} + {_number(offset)}"
            for name in variables
        }
    )


@register_function
def clip(
    dataset: Dataset,
    variables: Sequence[str],
    low: float | None = None,
    high: float | None = None,
) -> Outputs:
    """Clamp each value to the range ``low`` to ``high``. Missing values stay missing."""
    bounds = ["NULL" if bound is None else _number(bound) for bound in (low, high)]
    return Outputs({name: clamp(quote(name), *bounds) for name in variables})


@register_function
def anomaly(dataset: Dataset, variables: Sequence[str]) -> Outputs:
    """Subtract the mean of each time series from its values."""
    df, series_keys = dataset.frame, dataset.columns_without("t")
    mean_exprs = {
        f"_normal{n}": mean for n, mean in enumerate(means(df, variables).values())
    }
    if series_keys:
        df = join_summary(df, grouped(df, series_keys, mean_exprs), series_keys)
    else:
        df = with_global_aggregates(df, df, **mean_exprs)
    return Outputs(
        {
            name: f"{quote(name)} - {mean_column}"
            for name, mean_column in zip(variables, mean_exprs)
        },
        frame=df,
    )


@register_function
def speed(dataset: Dataset, variables: Sequence[str], u: str, v: str) -> Outputs:
    """Compute the magnitude of the vector with eastward component ``u`` and northward component ``v``."""
    _require_numeric_variables(dataset, [u, v])
    return Outputs(combined=f"hypot({quote(u)}, {quote(v)})", inputs=(u, v))


@register_function
def direction(
    dataset: Dataset, variables: Sequence[str], u: str, v: str, towards: bool = False
) -> Outputs:
    """Compute the bearing a flow comes from or goes ``towards``, in degrees clockwise from north; null at zero speed."""
    _require_numeric_variables(dataset, [u, v])
    bearing = (
        f"(degrees(atan2({quote(u)}, {quote(v)})) + {360 if towards else 180}) % 360"
    )
    return Outputs(
        combined=f"IF({quote(u)} = 0 AND {quote(v)} = 0, NULL, {bearing})",
        inputs=(u, v),
    )
