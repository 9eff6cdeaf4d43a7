"""Result file writers. Each run has its own directory, and writers fail rather than overwrite an existing path."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources import filesystem

# Account keys must match exactly, so preserve whitespace. Escape quotes by doubling them, as CSV readers expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_run_folder(spark: SparkSession, output_dir: str) -> str:
    """Reserve the first unused ``<output_dir>/<today>_<number>`` with a marker file and return its path."""
    candidates = (
        f"{output_dir}/{date.today()}_{run_number}" for run_number in itertools.count(1)
    )
    unused = (
        run_dir for run_dir in candidates if not filesystem.exists(spark, run_dir)
    )
    return next(
        run_dir
        for run_dir in unused
        if filesystem.create_marker(spark, f"{run_dir}/_STARTED")
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``acct,label`` as CSV in parallel, with a header in each part file."""
    predictions.select("acct", "label").write.csv(path, **_CSV_OPTIONS)


def write_summary(summary: DataFrame, path: str, *sort_cols: str) -> None:
    """Write a single CSV file, optionally sorted. Use only for tables whose size does not grow with the ledger."""
    repartitioned = summary.repartition(1)
    (
        repartitioned.sortWithinPartitions(*sort_cols) if sort_cols else repartitioned
    ).write.csv(path, **_CSV_OPTIONS)


def write_profiles(profiles: DataFrame, output_dir: str) -> None:
    """Write the monitoring tables as Parquet, partitioned by ``profile``."""
    profiles.write.parquet(output_dir, partitionBy="profile")


def write_diagnosis(diagnosis: DataFrame, output_dir: str) -> None:
    """Write a ``summary`` sorted by SHAP rank, and one text file per feature under ``reports``."""
    write_summary(diagnosis.drop("report"), f"{output_dir}/summary", "shap_rank")
    diagnosis.select("feature", "report").write.partitionBy("feature").text(
        f"{output_dir}/reports"
    )


def write_parquet_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each small table as Parquet to ``<output_dir>/<name>`` and return DataFrames backed by those files."""
    written = {}
    for name, df in tables.items():
        df.repartition(1).write.parquet(f"{output_dir}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).parquet(
            f"{output_dir}/{name}"
        )
    return written
