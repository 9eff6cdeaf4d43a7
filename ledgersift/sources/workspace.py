"""Materialize intermediate tables in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgersift.sources.filesystem import ScratchFolder

# Small row groups let a file be split across tasks and keep each writer's buffer small.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}

_application_folders: dict[str, ScratchFolder] = {}
_scoped_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes MLlib's checkpoint folder.

    A local session without the setting gets a temporary folder, which goes when it ends. On a cluster that would be
    a different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = ScratchFolder(spark, f"file:{tempfile.gettempdir()}").path
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for temporary data that need not outlive the application."""
    parent = f"{get_shared_folder(spark)}/ledgersift"
    if parent not in _application_folders:
        _application_folders[parent] = ScratchFolder(spark, parent)
    folder = _scoped_folder.get() or _application_folders[parent]
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread materialized in the block. Intended for frequently repeated steps."""
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/ledgersift")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.close()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a cache or an RDD checkpoint, Parquet gives downstream plans column pruning and accurate
    size statistics, which Spark uses to decide whether to broadcast a side of a join.
    """
    return _store(df, new_scratch_path(df.sparkSession))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes loop state.

    Each call deletes the previous call's table, and the last table is deleted on exit.
    """
    folders: list[ScratchFolder] = []

    def materialize_state(df: DataFrame) -> DataFrame:
        folders.append(ScratchFolder(spark, f"{get_shared_folder(spark)}/ledgersift"))
        materialized = _store(df, f"{folders[-1].path}/table")
        while len(folders) > 1:
            folders.pop(0).close()
        return materialized

    try:
        yield materialize_state
    finally:
        for folder in folders:
            folder.close()


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables.

    Intended for jobs whose intermediate tables are comparable in size to the ledger.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(spark)
        with short_lived_tables(spark):
            return _store(job(spark, *args, **kwargs), path)

    return wrapper


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**SPLITTABLE_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
