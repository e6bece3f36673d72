"""Spark SQL utilities for corpus-wide operations on data that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode

from swellframe.operators.aggregate import grouped
from swellframe.session import observe_metrics, new_work_folder

# Salting spreads the rows of one join key across at most this many tasks.
_N_SALTS = 1024

# A bitmap filter has 2 ** _BITMAP_FILTER_BITS bits, so it is at most 2 ** 18 rows of two numbers for any key count.
_BITMAP_FILTER_BITS = 24

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action in this context finishes, instead of waiting for garbage collection."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches in this context to 4 MiB instead of 64 MiB, unless the session already sets a size."""
    return _temporary_conf(
        spark, _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4m")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the session's shared folder, so that it survives executor loss."""
    spark = df.sparkSession
    folder = new_work_folder(spark, "corpus")
    with eager_shuffle_cleanup(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_aggregates(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` with `stored` and compute global SQL aggregates in the same pass."""
    df, get_metrics = observe_metrics(df, **aggregates)
    return stored(df), get_metrics()


def add_salt(df: DataFrame, *salt_exprs: str) -> DataFrame:
    """Add a ``_salt`` column that splits each key's rows by a hash of the SQL expressions ``salt_exprs``."""
    return df.selectExpr(
        "*",
        f"CAST(pmod(xxhash64({', '.join(salt_exprs)}), {_N_SALTS}) AS SMALLINT) AS _salt",
    )


def aggregate_salted(
    salted_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate `add_salt` output, collecting each group's salts in ``_salts``. Rows are combined map-side."""
    return grouped(salted_df, keys, {**aggregates, "_salts": "collect_set(_salt)"})


def join_salted_groups(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `add_salt` output to its `aggregate_salted` groups, replicating each group only once per salt it has."""
    replicated_df = groups_df.withColumn("_salt", explode("_salts")).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], how)


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Add a running total of each named SQL expression, ordered by ``order_by`` and excluding the current row.

    Rows are range-partitioned and summed in parallel. Only one row per partition goes through a single task.
    """
    partitioned_df = stored(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )

    def prefix_sum_sql(expr: str, window: str) -> str:
        return f"coalesce(sum({expr}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

    partition_sums = grouped(
        partitioned_df,
        ["_range"],
        {name: f"sum({expr})" for name, expr in sum_exprs.items()},
    )
    partition_offsets = partition_sums.selectExpr(
        "_range",
        *(
            f"{prefix_sum_sql(name, 'ORDER BY _range')} AS _start_{name}"
            for name in sum_exprs
        ),
    )
    partition_window = f"PARTITION BY _range ORDER BY {', '.join(order_by)}"
    total_exprs = (
        f"_start_{name} + {prefix_sum_sql(expr, partition_window)} AS {name}"
        for name, expr in sum_exprs.items()
    )
    return partitioned_df.join(broadcast(partition_offsets), "_range").selectExpr(
        *df.columns, *total_exprs
    )


class BitmapFilter:
    """A fixed-size, single-hash Bloom filter that rules out rows whose key is not in ``keys_df``, without a shuffle.

    It lets a scan drop most texts before they are shuffled. More keys mean more false positives, which cost time but
    never change a result. ``key`` is a list of SQL expressions.
    """

    def __init__(self, keys_df: DataFrame, *key: str):
        bit_index = f"shiftrightunsigned(xxhash64({', '.join(key)}), {64 - _BITMAP_FILTER_BITS})"
        self._word = f"shiftright({bit_index}, 6)"
        self._bit = f"shiftleft(1L, CAST({bit_index} & 63 AS INT))"
        self._words = stored(
            grouped(keys_df, {"_word": self._word}, {"_bits": f"bit_or({self._bit})"})
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._joined(df, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows that `passing` filters out."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self._words),
            F.expr(f"{self._word} = _word AND {self._bit} & _bits != 0"),
            how,
        )
