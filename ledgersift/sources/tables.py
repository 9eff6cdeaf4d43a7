"""Read Parquet input tables and create small in-memory DataFrames, both with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.errors import MissingInputError
from ledgersift.schemas import FILE_COLUMNS, TABLES
from ledgersift.sources import filesystem


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``transfers``, ``alerts``, ``score_list``, ``csv_files`` or ``saved_models`` table."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table, keeping the declared columns found by exact name in every file's footer or partition path.

    Spark would read a missing column as nulls. Instead, a missing column that the features require raises
    ``MissingInputError``. Any other missing column is dropped, so that only jobs that use it fail.
    """
    df = spark.read.schema(TABLES[table_name]).parquet(path)
    files, missing_cols = df.inputFiles(), set()
    for footer_cols, file in zip(filesystem.read_parquet_columns(spark, files), files):
        missing_cols |= {
            column
            for column in df.columns
            if column not in footer_cols and f"/{column}=" not in file
        }
        if missing_required := [
            column
            for column in FILE_COLUMNS.get(table_name, ())
            if column in missing_cols
        ]:
            raise MissingInputError(
                f"{table_name} lacks the column {' and '.join(missing_required)} in {file}"
            )
    return df.drop(*missing_cols) if missing_cols else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
