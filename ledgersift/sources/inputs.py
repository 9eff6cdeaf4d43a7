"""Validate and read a run's inputs, each of which may be Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.errors import MissingInputError
from ledgersift.schemas import FILE_COLUMNS
from ledgersift.sources import filesystem
from ledgersift.sources.csv_files import CsvFiles
from ledgersift.sources.tables import read_parquet


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all paths exist, raising a ``MissingInputError`` that lists any that do not."""
    if missing := [path for path in paths if not filesystem.exists(spark, path)]:
        raise MissingInputError(f"missing input: {', '.join(missing)}")


def require_inputs(spark: SparkSession, **paths: str) -> None:
    """Validate input paths, keyed by kind, before a run writes anything.

    Raises ``MissingInputError`` if a path does not exist or a Parquet input is missing a required column.
    """
    require_paths(spark, *paths.values())
    for kind, path in paths.items():
        if _is_parquet(path):
            read_parquet(spark, path, kind)


def read_input(
    spark: SparkSession, path: str, kind: str, quarantine_dir: str
) -> DataFrame:
    """Read the required columns for ``kind`` from a ``.parquet`` path, or otherwise from a CSV file or directory.

    Rejected CSV files and lines are recorded in ``<quarantine_dir>/<kind>``. Raises ``MissingInputError`` if no CSV
    file is valid.
    """
    columns = FILE_COLUMNS[kind]
    if _is_parquet(path):
        return read_parquet(spark, path, kind).select(*columns)
    files = CsvFiles.from_folder(spark, path, kind)
    parsed = files.parse(columns)
    parsed.quarantine.write.parquet(f"{quarantine_dir}/{kind}")
    if files.headers.where("status = 'ok'").isEmpty():
        raise MissingInputError(
            f"no CSV file in {path} has the columns {', '.join(columns)}"
        )
    return parsed.records.select(*columns)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
