"""Parquet-backed tables with restart-safe append, upsert and overwrite.

Each write goes to its own directory, ``batch=<number>/attempt=<id>``, and becomes visible only once it has a
commit marker. Failed writes are never read, retried batches are written once, and overwrites are atomic for
readers. Directories are never replaced or deleted, so object stores are supported; cleaning up superseded
directories is left to the owner's retention policy. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.errors import DataCheckError, MissingInputError
from ledgersift.sources import filesystem
from ledgersift.sources.bucketed import read_bucketed, write_bucketed
from ledgersift.sources.tables import create_small_dataframe

_COMMITTED = "_COMMITTED"
_RETRACTED = "_RETRACTED"
_ATTEMPT_PATH_PATTERN = re.compile(
    r"(batch=-?\d+/attempt=(plain|compacted)(\d*)-(?:(\w*)-)?\w+)$"
)


class Version(NamedTuple):
    """Metadata for a committed batch. ``stamp`` is the input fingerprint supplied by the writer."""

    batch: int
    folder: str
    compacted: bool
    buckets: int
    stamp: str


class BatchTable:
    """An append-only table of numbered batches. ``write_options`` are passed to Spark's Parquet writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        **write_options: str | int,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.write_options = write_options

    def version(self, batch: int) -> Version | None:
        """Return the batch's committed version, or None if it is uncommitted or retracted."""
        markers = filesystem.find(
            self.spark,
            self.path,
            f"batch={batch}/attempt=*/{{{_COMMITTED},{_RETRACTED}}}",
        )
        for folder, _, marker in (path.rpartition("/") for path in markers):
            if marker == _COMMITTED and f"{folder}/{_RETRACTED}" not in markers:
                relative_path, kind, num_buckets, stamp = _ATTEMPT_PATH_PATTERN.search(
                    folder
                ).groups(default="")
                return Version(
                    batch,
                    f"{self.path}/{relative_path}",
                    kind == "compacted",
                    int(num_buckets or 0),
                    stamp,
                )
        return None

    def versions(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, checking each batch's markers lazily."""
        batches = [
            int(folder.rpartition("=")[2])
            for folder in filesystem.find(self.spark, self.path, "batch=*")
        ]
        return filter(None, map(self.version, sorted(batches, reverse=True)))

    def append(self, df: DataFrame, batch: int) -> None:
        """Write and commit a batch, unless it is already committed."""
        if not self.version(batch):
            attempt_path = _new_attempt_path(self.path, batch)
            df.write.save(attempt_path, format="parquet", **self.write_options)
            _commit(self.spark, attempt_path)

    def retract(self, since: float) -> None:
        """Roll back batches numbered ``since`` or higher, newest first, so they can be rewritten."""
        for version in self.versions():
            if version.batch < since:
                return
            filesystem.create_marker(self.spark, f"{version.folder}/{_RETRACTED}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _read_folders(
            self.spark,
            self.path,
            [version.folder for version in self.versions()],
            self.schema,
        )


class BucketedTable(BatchTable):
    """An append-only table bucketed by ``key``. ``updated_in`` records the batch that wrote each row.

    Bucketing means a lookup shuffles only the requested keys. The table is compacted every ``compact_every`` batches
    to limit the number of directories read. Compaction also resets the bucket count to the current
    ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, f"{schema}, updated_in bigint")
        self.key = key
        self.compact_every = compact_every

    def append(self, df: DataFrame, batch: int, stamp: str = "") -> None:
        """Write and commit a batch, unless it is already committed. Batch numbers must increase."""
        if self.version(batch):
            return
        live_versions = self._live_versions(None)
        if live_versions and batch < live_versions[0].batch:
            raise DataCheckError(
                f"batch {batch} is older than batch {live_versions[0].batch} of {self.path}"
            )
        df = df.withColumn("updated_in", F.lit(batch).cast("long"))
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        kind = "plain"
        if len(live_versions) >= self.compact_every:
            df = self._resolved(self._union(live_versions).unionByName(df))
            kind = "compacted"
        elif live_versions:
            num_buckets = live_versions[0].buckets
        attempt_path = _new_attempt_path(
            self.path, batch, f"{kind}{num_buckets}", stamp
        )
        write_bucketed(df, attempt_path, self.key, num_buckets)
        _commit(self.spark, attempt_path)

    def read(
        self, through: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through``, optionally filtered to the keys in ``matching``."""
        live_versions = self._live_versions(through)
        df = self._union(live_versions)
        if live_versions and matching is not None:
            lookup_keys = (
                matching.select(*self.key)
                .distinct()
                .repartition(live_versions[0].buckets, *self.key)
            )
            df = df.join(lookup_keys, self.key, "left_semi")
        return self._resolved(df) if len(live_versions) > 1 else df

    def written_in(self, batch: int) -> DataFrame:
        """Return the rows added by a committed batch."""
        return self._union([self.version(batch)]).where(F.col("updated_in") == batch)

    def _live_versions(self, through: int | None) -> list[Version]:
        live_versions = []
        for version in self.versions():
            if through is None or version.batch <= through:
                live_versions.append(version)
                if version.compacted:
                    break
        return live_versions

    def _union(self, versions: list[Version]) -> DataFrame:
        if not all(version.buckets for version in versions):
            raise DataCheckError(
                f"{self.path} was written without buckets; build it again in a new folder"
            )
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema)
        folders = [version.folder for version in versions]
        return read_bucketed(
            self.spark, self.path, folders, self.schema, self.key, versions[0].buckets
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(BucketedTable):
    """A bucketed table with upsert semantics: an appended row supersedes earlier rows with the same key."""

    def _resolved(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("updated_in"))
        )
        return df.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


def compute_fingerprint(*inputs: object) -> str:
    """Return a short hash of plain Python values, used to detect whether a version's inputs have changed."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:24]


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    check: Callable[[DataFrame], object] | None = None,
    stamp: str = "",
) -> DataFrame:
    """Overwrite the table at ``path``, or only the partitions present in ``df``, and return the stored table.

    ``check`` validates the written rows before the commit. If it raises, the table is left unchanged. The write is
    skipped if ``stamp`` is given and matches the current version's fingerprint.
    """
    spark = df.sparkSession
    latest = next(BatchTable(spark, path, None).versions(), None)
    if not (stamp and latest and latest.stamp == stamp):
        attempt_path = _new_attempt_path(
            path, latest.batch + 1 if latest else 1, stamp=stamp
        )
        df.write.parquet(attempt_path, partitionBy=partition_by)
        if check:
            check(spark.read.schema(df.schema).parquet(attempt_path))
        _commit(spark, attempt_path)
    published_folders = _list_published_folders(spark, path, partition_by)
    return _read_folders(spark, path, published_folders, df.schema.toDDL()).select(
        *df.columns
    )


def read_published(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> DataFrame:
    """Read the current snapshot of a table written by ``publish``."""
    folders = _list_published_folders(spark, path, partition_by)
    if not folders:
        raise MissingInputError(f"nothing has been published at {path}")
    return _read_folders(spark, path, folders, schema=None)


def _list_published_folders(
    spark: SparkSession, path: str, partition_by: str | None
) -> list[str]:
    version_dirs = [
        version.folder for version in BatchTable(spark, path, None).versions()
    ][::-1]
    if partition_by is None:
        return version_dirs[-1:]
    partitions = [
        folder
        for root in version_dirs
        for folder in filesystem.find(spark, root, f"{partition_by}=*")
    ]
    latest_by_partition = {folder.rpartition("/")[-1]: folder for folder in partitions}
    return list(latest_by_partition.values())


def _new_attempt_path(
    path: str, batch: int, kind: str = "plain", stamp: str = ""
) -> str:
    return f"{path}/batch={batch}/attempt={kind}-{stamp}-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, attempt_path: str) -> None:
    filesystem.create_marker(spark, f"{attempt_path}/{_COMMITTED}")


def _read_folders(
    spark: SparkSession, path: str, folders: list[str], schema: str | None
) -> DataFrame:
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.load(
        folders, format="parquet", schema=schema, basePath=path
    ).drop("batch", "attempt")
