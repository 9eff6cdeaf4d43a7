"""Replay stored tables as streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.errors import DataCheckError
from ledgersift.sources import filesystem
from ledgersift.sources.tables import read_table, table_path
from ledgersift.sources.workspace import SPLITTABLE_WRITE_OPTIONS
from ledgersift.stores.tables import BatchTable


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    max_batches: int = 3,
    divide_file: bool = False,
) -> DataFrame:
    """Stream all rows of a table, unchanged, in up to ``max_batches`` micro-batches.

    A directory is read in place regardless of its file count, and new files are picked up on the next run. A
    single-file table cannot grow; with ``divide_file`` it is split once into part files under ``work_dir``.
    A stream cannot retract rows, so a file modified or deleted since an earlier run raises ``DataCheckError``.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path) and not divide_file:
        raise DataCheckError(
            f"{path} is a single file; put it into a folder, or ask for it to be divided"
        )
    _require_append_only_source(spark, path, f"{work_dir}/files_seen/{name}")
    if filesystem.is_file(spark, path):
        write_options = {
            **SPLITTABLE_WRITE_OPTIONS,
            "maxRecordsPerFile": math.ceil(df.count() / max_batches),
        }
        staging_table = BatchTable(
            spark, f"{work_dir}/inbox/{name}", df.schema.toDDL(), **write_options
        )
        staging_table.append(df, 0)
        df = staging_table.read()
        path = staging_table.version(0).folder
    files_per_batch = max(math.ceil(len(df.inputFiles()) / max_batches), 1)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the writer's checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _require_append_only_source(
    spark: SparkSession, path: str, manifest_dir: str
) -> None:
    files = spark.read.load(path, "binaryFile").selectExpr(
        "path", "length", "unix_millis(modificationTime) AS changed"
    )
    manifest = BatchTable(
        spark, manifest_dir, "path string, length bigint, changed bigint"
    )
    latest = next(manifest.versions(), None)
    if latest:
        if changed_file := manifest.read().exceptAll(files).first():
            raise DataCheckError(
                f"{changed_file.path} has changed or gone since it was streamed; use a new output folder"
            )
        files = files.exceptAll(manifest.read())
    if not (latest and files.isEmpty()):
        manifest.append(files, latest.batch + 1 if latest else 0)
