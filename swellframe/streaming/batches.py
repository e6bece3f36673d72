"""Read files as a stream and write each micro-batch to a datasource exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swellframe.sources.stored import StoredSource

# Process all available data and then stop. Pass {"processingTime": "1 minute"} instead to keep running.
AVAILABLE_NOW_TRIGGER: Mapping[str, Any] = {"availableNow": True}

# Writes a micro-batch and records the given progress marks in the same commit.
BatchWriter = Callable[[DataFrame, dict[str, int]], None]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 2**40
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream with an explicit schema."""
    # A streaming source must be a folder or a glob, so use a glob to support single files as well.
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{parent}/{{{name}}}")
    )


def write_batches(
    stream_df: DataFrame,
    target: StoredSource,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    trigger: Mapping[str, Any],
    has_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, skipping those already committed to ``target``.

    On restart, Spark replays any batch that it had not marked complete. To detect replays, the batch id is committed
    with the rows, keyed by the query id, which is stable for as long as ``checkpoint_dir`` exists.
    Files replaced by a batch are deleted immediately if this run wrote them. Set ``has_state`` if the stream uses
    Spark's state store: a replayed batch is then still computed, since that is what updates the state.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marks = {f"stream:{query_id or checkpoint_dir}": batch_id}
        target.table.refresh()
        if not target.has_reached(marks):
            write_batch(batch_df, marks)
            target.table.vacuum()
        elif has_state:
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(write_once).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()
