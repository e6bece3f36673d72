"""Collect Spark shuffle metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def workload(
    spark: SparkSession, settings: Mapping[str, object] | None = None
) -> Iterator[SimpleNamespace]:
    """Run a block with temporary Spark settings. On exit, ``shuffles`` lists the shuffle records written per stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    original_settings = {name: spark.conf.get(name, None) for name in settings or {}}
    for name in original_settings:
        spark.conf.set(name, str(settings[name]))
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.shuffles = [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
