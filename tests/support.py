"""Shared test helpers."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgersift.schemas import TABLES
from ledgersift.sources.filesystem import create_marker

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the input tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(files)])
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir`` and return a pandas DataFrame."""
    return connect_duckdb(data_dir).execute(sql).df()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, for instance {mismatches[0][0]} from {mismatches[0][1]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
        for name, dtype, *_ in expected.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_task_metrics(
    spark: SparkSession, event_log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return per-task metrics from its event log. ``event_log_dir`` must not already exist."""
    event_log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(event_log_dir.as_uri()),
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (event_log_dir / "job").open() as lines:
        return [
            json.loads(line)["Task Metrics"]
            for line in lines
            if '"Task Metrics"' in line
        ]


def count_rows_read(task_metrics: Iterable[dict]) -> int:
    """Return the total number of rows the tasks read from files, including intermediate tables."""
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    pdf = pd.DataFrame({"label": list(labels), "score": list(scores)})
    score_diffs = (
        pdf.score[pdf.label == 1].to_numpy()[:, None]
        - pdf.score[pdf.label == 0].to_numpy()
    )
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def interrupted(at: str, after_commit: bool = False) -> AbstractContextManager:
    """Return a context manager that fails table writes to paths containing ``at``, just before or after commit."""

    def failing_commit(spark, path: str) -> bool:
        if at not in path:
            return create_marker(spark, path)
        if after_commit:
            create_marker(spark, path)
        raise OSError(f"interrupted at {path}")

    return mock.patch("ledgersift.sources.filesystem.create_marker", failing_commit)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second
