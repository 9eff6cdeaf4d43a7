"""Parse input CSV files, matching columns by header name and casting them to their declared types.

Files may differ in column order, extra columns, line endings, quoting and null markers. They are read
from a directory or from a table with one whole file per row. Both are processed line by line, so a
large file is parsed by many tasks in parallel. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgersift.errors import MissingInputError
from ledgersift.functions.csv_fields import (
    parse_header,
    split_fields,
    parse_value,
    unquote,
    strip_carriage_return,
)
from ledgersift.operators.skew import HotKeys
from ledgersift.schemas import FILE_COLUMNS
from ledgersift.sources import filesystem
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.workspace import materialize

QUARANTINE_SCHEMA = (
    "file_id string, kind string, reason string, missing_columns string, line string"
)

_LINES_PER_BLOCK = 1_000
_LAYOUT_COLUMNS = ("file_id", "kind", "status", "width", "positions")


@dataclass(frozen=True)
class ParsedFiles:
    """Typed ``records``, plus a ``quarantine`` of rejected files and lines with too many fields, each with a reason."""

    records: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files. ``headers`` has one row per file, and ``lines`` has one row per non-empty data line."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_texts(
        cls, df: DataFrame, kinds: Sequence[str] = tuple(FILE_COLUMNS)
    ) -> CsvFiles:
        """Load files of the given kinds from a DataFrame with ``file_id``, ``kind`` and ``csv_text`` columns."""
        first_line = F.regexp_replace(
            F.substring_index("csv_text", "\n", 1), r"\r\z", ""
        )
        filtered = df.where(F.col("kind").isin(*kinds))
        files = _with_layout(
            filtered.withColumn("header", F.when(F.col("csv_text") != "", first_line))
        )
        lines = (
            files.select(
                *_LAYOUT_COLUMNS,
                F.posexplode(F.split("csv_text", "\n")).alias("position", "line"),
            )
            .where("position > 0")
            .repartition("file_id", F.expr(f"position DIV {_LINES_PER_BLOCK}"))
        )
        return cls(files.drop("csv_text"), _filter_data_lines(lines))

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str, kind: str) -> CsvFiles:
        """Load one file, or all files under a directory, as the given kind. ``file_id`` is the file's URI."""
        lines = read_text_lines(spark.read, path)
        return cls.from_lines(
            lines,
            kind,
            create_small_dataframe(spark, zip(lines.inputFiles()), "uri string"),
        )

    @classmethod
    def from_inbox(
        cls, spark: SparkSession, inbox: str, kinds: Sequence[str] = tuple(FILE_COLUMNS)
    ) -> CsvFiles:
        """Load files of the given kinds from a landing directory with one subdirectory per delivered kind."""
        available_kinds = [
            kind for kind in kinds if filesystem.exists(spark, f"{inbox}/{kind}")
        ]
        if not available_kinds:
            raise MissingInputError(f"{inbox} has no folder {' or '.join(kinds)}")
        file_sets = [
            cls.from_folder(spark, f"{inbox}/{kind}", kind) for kind in available_kinds
        ]
        return reduce(
            lambda acc, x: cls(acc.headers.union(x.headers), acc.lines.union(x.lines)),
            file_sets,
        )

    @classmethod
    def from_lines(cls, lines: DataFrame, kind: str, file_uris: DataFrame) -> CsvFiles:
        """Load files from the output of ``read_text_lines``.

        Empty files produce no lines, so ``file_uris`` supplies the ``uri`` of every file.
        """
        # Line IDs depend on the scan's partitioning, so materialize them before they are reused.
        numbered = materialize(
            lines.withColumn("position", F.monotonically_increasing_id())
        )
        first_lines = (
            numbered.where("starts_file")
            .groupBy("file_id")
            .agg(
                F.min("position").alias("header_position"),
                F.min_by("line", "position").alias("header"),
            )
            .withColumn("header", strip_carriage_return(F.col("header")))
        )
        files = file_uris.selectExpr("replace(uri, ':///', ':/') AS file_id").join(
            first_lines, "file_id", "full"
        )
        headers = materialize(_with_layout(files.withColumn("kind", F.lit(kind))))
        joined = HotKeys.of(numbered, "file_id").join(
            numbered, headers, "file_id", spread_by="position"
        )
        return cls(
            headers, _filter_data_lines(joined.where("position != header_position"))
        )

    def validate(self) -> DataFrame:
        """Return each file's status, missing columns and data line counts (total, too many fields, too few fields)."""
        line_counts = (
            self.lines.withColumn("fields", F.size(split_fields(F.col("line"))))
            .groupBy("file_id")
            .agg(
                F.expr("count(*) AS data_lines"),
                F.expr("count_if(fields > width) AS long_lines"),
                F.expr("count_if(fields < width) AS short_lines"),
            )
        )
        files = self.headers.select("file_id", "kind", "status", "missing_columns")
        return files.join(line_counts, "file_id", "left").fillna(0)

    def parse(self, columns: Mapping[str, str]) -> ParsedFiles:
        """Parse each line once into ``columns``, which must match ``FILE_COLUMNS`` for the files' kinds.

        Lines with too few fields are padded with nulls. Lines with too many are quarantined, because there is no way
        to tell which fields were shifted.
        """
        tokenized = self.lines.where("status = 'ok'").withColumn(
            "fields", split_fields(F.col("line"))
        )
        raw_cols = {
            name: unquote(F.expr(f"get(fields, positions[{i}] - 1)"))
            for i, name in enumerate(columns)
        }
        typed_cols = [
            parse_value(F.col(name), data_type).alias(name)
            for name, data_type in columns.items()
        ]
        malformed_col = F.expr("if(size(fields) > width, line, NULL) AS line")
        parsed = materialize(
            tokenized.withColumns(raw_cols).select(
                "file_id", "kind", *typed_cols, malformed_col
            )
        )

        malformed_lines = parsed.where("line IS NOT NULL").selectExpr(
            "string(file_id)",
            "kind",
            "'too_many_fields' AS reason",
            "'' AS missing_columns",
            "line",
        )
        rejected_files = self.headers.where("status != 'ok'").selectExpr(
            "string(file_id)",
            "kind",
            "status AS reason",
            "missing_columns",
            "header AS line",
        )
        return ParsedFiles(
            parsed.where("line IS NULL").drop("line"),
            rejected_files.unionByName(malformed_lines),
        )


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under ``path`` using ``spark.read`` or ``spark.readStream``."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start = 0 AS starts_file",
        "value AS line",
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Derive the field count, required column positions, missing columns and status from ``kind`` and ``header``."""
    required = F.create_map(
        *[
            F.lit(item)
            for kind, names in FILE_COLUMNS.items()
            for item in (kind, list(names))
        ]
    )
    header_names = parse_header(F.coalesce("header", F.lit("")))
    return files.withColumns(
        {"needed": required[F.col("kind")], "names": header_names}
    ).selectExpr(
        *files.columns,
        "size(names) AS width",
        "transform(needed, name -> int(array_position(names, name))) AS positions",
        "array_join(array_except(needed, names), ',') AS missing_columns",
        """CASE WHEN header IS NULL THEN 'empty'
                WHEN size(array_except(needed, names)) > 0 THEN 'missing_columns'
                ELSE 'ok'
           END AS status""",
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("line").isin("", "\r")).select(
        *_LAYOUT_COLUMNS, strip_carriage_return(F.col("line")).alias("line")
    )
