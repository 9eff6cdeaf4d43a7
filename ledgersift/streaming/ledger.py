"""Ingest ledger CSV files into a date-partitioned table as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.functions.amounts import rounded_sum
from ledgersift.schemas import FILE_COLUMNS
from ledgersift.sources.csv_files import QUARANTINE_SCHEMA, CsvFiles, read_text_lines
from ledgersift.sources.workspace import short_lived_tables
from ledgersift.stores.tables import BatchTable
from ledgersift.streaming.sinks import batch_files, build_foreach_batch_writer

_COLUMNS = FILE_COLUMNS["transfers"]


class LedgerLoader:
    """Loads the ``ledger`` (partitioned by ``txn_date``) and ``quarantine`` tables. Late data is never dropped."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {"file_id": "string", **_COLUMNS}.items()
        )
        self.ledger = BatchTable(
            spark, f"{output_dir}/ledger", schema, partitionBy="txn_date"
        )
        self.quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def writer(self, file_contents: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream with one whole file per row, as in the ``csv_files`` table."""
        return self._writer(
            file_contents, lambda df, _: CsvFiles.from_texts(df, ["transfers"])
        )

    def folder_writer(
        self, landing_dir: str, files_per_batch: int = 1_000
    ) -> DataStreamWriter:
        """Build a writer that ingests CSV files moved into ``landing_dir``."""
        lines = read_text_lines(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch),
            landing_dir,
        )
        get_batch_files = partial(batch_files, self.spark, self.folder)
        return self._writer(
            lines,
            lambda df, batch: CsvFiles.from_lines(
                df, "transfers", get_batch_files(batch)
            ),
        )

    def daily_summary(self) -> DataFrame:
        """Return the row count, source file count and total amount for each ``txn_date``."""
        return (
            self.ledger.read()
            .groupBy("txn_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("file_id").alias("files"),
                rounded_sum("txn_amt").alias("amount"),
            )
        )

    def _writer(
        self, stream: DataFrame, to_csv_files: Callable[[DataFrame, int], CsvFiles]
    ) -> DataStreamWriter:
        def load_batch(df: DataFrame, batch: int) -> None:
            with short_lived_tables(self.spark):
                parsed = to_csv_files(df, batch).parse(_COLUMNS)
                self.quarantine.append(parsed.quarantine, batch)
                # Rebalance to avoid small files while still splitting date partitions that are too large for one task.
                records = parsed.records.selectExpr("string(file_id)", *_COLUMNS).hint(
                    "rebalance", "txn_date"
                )
                self.ledger.append(records, batch)

        return build_foreach_batch_writer(stream, self.folder, load_batch)
