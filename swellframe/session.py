"""Spark session setup and shared storage for intermediate job results."""

from __future__ import annotations

import json
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from swellframe.errors import SwellframeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Allow duplicate keys in JSON documents, keeping the last value. Spark has no per-call option for this.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **JSON_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("swellframe").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder; on a cluster, a node failure would lose its data.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise SwellframeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="swellframe-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/swellframe/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Use instead of `checkpoint_frame` between loop iterations.

    A checkpoint inherits its plan's size estimate, whose digit count multiplies with each iteration of joins until
    query planning stalls. Reading from Parquet resets the estimate to the size of the files.
    """
    folder = new_work_folder(frame.sparkSession, "pass")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def observe_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach SQL aggregates to ``frame`` as observed metrics, computed during its first action.

    Return the observed frame and a function that retrieves the metrics, as JSON values, once that action completes.
    """
    observation = Observation()
    fields = ", ".join(f"{sql} AS {name}" for name, sql in metrics.items())
    frame = frame.observe(observation, expr(f"to_json(struct({fields})) AS metrics"))
    return frame, lambda: dict.fromkeys(metrics) | json.loads(
        observation.get.get("metrics", "{}")
    )


def measured(frame: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute the SQL aggregates ``metrics`` in the same pass."""
    frame, get_metrics = observe_metrics(frame, **metrics)
    return checkpoint_frame(frame), get_metrics()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use task slots that large jobs leave idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        return [
            future.result()
            for future in [pool.submit(inherit_job_group(action)) for action in actions]
        ]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
