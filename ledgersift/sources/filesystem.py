"""Path utilities for any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

_FOOTER_BATCH_SIZE = 32


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def read_parquet_columns(
    spark: SparkSession, uris: Sequence[str]
) -> Iterator[set[str]]:
    """Yield the column names from each Parquet file's footer."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls, input_file_cls, options_cls, reader_cls = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "hadoop.fs.Path",
            "parquet.hadoop.util.HadoopInputFile",
            "parquet.HadoopReadOptions",
            "parquet.hadoop.ParquetFileReader",
        )
    )
    read_options = options_cls.builder(hadoop_conf).build()

    def read_column_names(uri: str) -> set[str]:
        with closing(
            reader_cls(
                input_file_cls.fromPath(path_cls(unquote(uri)), hadoop_conf),
                read_options,
            )
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
            return {schema.getFieldName(i) for i in range(schema.getFieldCount())}

    with ThreadPoolExecutor(_FOOTER_BATCH_SIZE) as pool:
        yield from pool.map(read_column_names, uris)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves to the same location outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file and any missing parent directories. Return False if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


class ScratchFolder:
    """A uniquely named temporary directory under ``parent``. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
