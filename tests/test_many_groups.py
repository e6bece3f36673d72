"""Test that high-cardinality aggregations limit the number of groups per task."""

from __future__ import annotations

from collections import Counter
from itertools import product

from swellframe import limits
from swellframe.operators.interpolate import SampleCoordinate, sample_grid
from swellframe.operators.weights import compute_weighted_means
from tests.support import assert_rows, rows_of
from tests.workload import workload

GROUPS_PER_TASK = 100


def ramp(spark):
    return spark.range(101 * 20).selectExpr(
        "double(id DIV 20) AS x", "id % 20 AS t", "x + 1000 * t AS v"
    )


def assert_midpoints_in_small_tasks(spark, build_df):
    with workload(spark, {limits.GROUPS_PER_TASK.setting: GROUPS_PER_TASK}):
        rows = rows_of(build_df().selectExpr("n", "t", "v", "spark_partition_id()"))
    assert_rows(
        [row[:3] for row in rows],
        [(n, t, n + 0.5 + 1000 * t) for n, t in product(range(100), range(20))],
    )
    assert max(Counter(row[3] for row in rows).values()) <= 5 * GROUPS_PER_TASK


def test_many_weighted_means_are_distributed_across_partitions(spark, any_limits):
    weights_df = spark.range(100).selectExpr(
        "id AS n", "explode(array(id + 0D, id + 1D)) AS x", "2D AS weight"
    )
    assert_midpoints_in_small_tasks(
        spark,
        lambda: compute_weighted_means(ramp(spark), weights_df, ["x"], ["t"], ["v"]),
    )


def test_many_samples_at_few_points_are_distributed_across_partitions(spark):
    points_df = spark.range(100).toDF("n")
    sample_coords = [SampleCoordinate("x", "n + 0.5D")]
    assert_midpoints_in_small_tasks(
        spark, lambda: sample_grid(ramp(spark), points_df, sample_coords, ["v"], ["t"])
    )
