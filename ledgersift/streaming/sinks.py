"""Shared helpers for writing micro-batches to tables through a checkpointed ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.sources import filesystem


def build_foreach_batch_writer(
    stream: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer with its checkpoint under ``folder``. The caller sets the trigger.

    After a restart, Spark replays the unfinished batch with the same batch number and rows.
    The target tables skip batches that are already committed, which gives exactly-once semantics.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(write_batch)


def batch_files(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """Read the ``uri`` of each file in a micro-batch from the checkpoint. Assumes a single file source."""
    log_paths = filesystem.find(
        spark, f"{folder}/checkpoint/sources/0", f"{batch}{{,.compact}}"
    )
    return (
        spark.read.json(log_paths, "path string, batchId bigint")
        .where(f"batchId = {batch}")
        .selectExpr("path AS uri")
    )
