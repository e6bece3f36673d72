"""Join helpers that handle large inputs and skewed keys safely."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellframe.functions.sql import all_of, quote, quote_all
from swellframe.limits import BROADCAST_BYTES
from swellframe.session import measured

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_MIN_REPARTITION_BYTES = 128 * 2**10

# Typical size of a Parquet row group, the unit that one task reads or writes.
_ROW_GROUP_BYTES = 128 * 2**20


def with_join_hint(df: DataFrame, size_bytes: float) -> DataFrame:
    """Add a join hint to a DataFrame of known size: broadcast if it is small, otherwise sort-merge.

    Spark's own size estimate ignores the rows that ``explode`` adds, so it cannot be trusted to pick the strategy.
    """
    return df.hint("broadcast" if size_bytes <= BROADCAST_BYTES.of(df) else "merge")


def fixed_row_bytes(n_columns: int) -> int:
    """Estimate the bytes that a row of numeric and timestamp columns occupies in a hash table."""
    return _ROW_OVERHEAD_BYTES + _FIELD_BYTES * n_columns


def row_bytes_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates the bytes each row of ``df`` occupies in a hash table."""
    size_exprs = [str(fixed_row_bytes(len(df.columns)))]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary") or "<" in data_type:
            size_exprs.append(
                f"coalesce(octet_length(CAST({quote(name)} AS STRING)), 0)"
            )
    return " + ".join(size_exprs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. It is reliable for a scan but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it is large enough to use them all.

    A scan's parallelism is limited by the number of row groups in its files, regardless of the downstream cost per row.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        not df.isStreaming
        and _MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < n_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if should_repartition else df


def weighed(df: DataFrame) -> DataFrame:
    """Materialise one side of a join and add a join hint based on its measured size."""
    df, metrics = measured(df, size=f"sum({row_bytes_expr(df)})")
    return with_join_hint(df, metrics["size"] or 0)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to the single row of ``summary`` with the same keys, using null-safe equality.

    This replaces a window partitioned by the keys, which would put a skewed key into one task. The null-safe
    comparison also gives the join its own shuffles, which adaptive query execution needs to split skewed partitions.
    """
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(summary.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def with_global_aggregates(
    df: DataFrame, source_df: DataFrame, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over all of ``source_df`` to every row of ``df``, using a scalar subquery."""
    fields = ", ".join(f"{sql} AS {quote(name)}" for name, sql in aggregates.items())
    subquery = source_df.selectExpr(f"struct({fields})").scalar()
    return df.withColumn("_totals", subquery).selectExpr(
        *quote_all(df.columns), "_totals.*"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
