"""Bucketed Parquet directories, which Spark can join and aggregate on the bucket columns without a shuffle.

Spark supports bucketing only through its catalog, so each directory is temporarily registered as an external table.
Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources import filesystem


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Write the DataFrame to a new directory with one file per bucket."""
    with _temp_table_name(df.sparkSession) as name:
        writer = df.repartition(num_buckets, *bucket_cols).write.bucketBy(
            num_buckets, *bucket_cols
        )
        writer.saveAsTable(
            name, format="parquet", path=_absolute_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession,
    parent: str,
    paths: Sequence[str],
    schema: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read directories under ``parent`` as a single bucketed table.

    They must have been written by ``write_bucketed`` with the same bucket columns and number of buckets. A union of
    one table per directory is unsafe: Spark 4.1 treats it as bucketed but does not align its partitions.
    """
    ddl = f"({schema}) USING parquet CLUSTERED BY ({', '.join(bucket_cols)}) INTO {num_buckets} BUCKETS"
    subdirs = ",".join(path.removeprefix(f"{parent}/") for path in paths)
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} {ddl} LOCATION {{glob}}",
            glob=f"{_absolute_path(spark, parent)}/{{{subdirs}}}",
        )
        return spark.table(name)


def _absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify the path so that the catalog does not resolve it relative to the warehouse directory."""
    return unquote(filesystem.qualify_path(spark, path))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"ledgersift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
