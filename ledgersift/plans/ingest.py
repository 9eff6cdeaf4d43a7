"""Jobs that ingest the input CSV files.

By default, each row of the ``csv_files`` table is one file. If ``inbox`` is set, files are read from its
subfolders ``transfers``, ``alerts`` and ``score_list`` instead, and ``file_id`` is the file URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.errors import MissingInputError
from ledgersift.operators.checks import require_unique_accounts
from ledgersift.operators.features import account_features, with_label
from ledgersift.operators.sampling import stratified_split
from ledgersift.plans.common import resolve_output_folder
from ledgersift.schemas import FILE_COLUMNS
from ledgersift.sources.csv_files import CsvFiles
from ledgersift.sources.tables import read_table
from ledgersift.sources.workspace import materialize, short_lived_tables
from ledgersift.stores.tables import publish


def validate_input_files(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Report the validation status of each input file before it is used in a run.

    ``status`` is 'ok', 'empty' or 'missing_columns'. The line counts show how many lines would be quarantined for
    having too many fields, or padded with nulls for having too few.
    """
    return _load_input_files(spark, data_dir, inbox, *FILE_COLUMNS).validate()


def read_transfer_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Parse all ledger files into typed records and quarantine unparseable input with a rejection reason.

    Returns one row per record with its ``file_id``. An amount or day that is not a plain number becomes null.
    """
    files = _load_input_files(spark, data_dir, inbox, "transfers")
    return _parse_and_quarantine(
        files,
        "transfers",
        f"{resolve_output_folder(spark, output_dir)}/quarantine/transfers",
    ).drop("kind")


def read_account_list_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Read the accounts from all alert and score-list files and quarantine unparseable input.

    Returns one row per record: ``file_id``, ``kind`` and ``acct``. Other columns are ignored to prevent label leakage.
    """
    files = _load_input_files(spark, data_dir, inbox, "alerts", "score_list")
    return _parse_and_quarantine(
        files,
        "alerts",
        f"{resolve_output_folder(spark, output_dir)}/quarantine/account_lists",
    )


def build_training_table_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Build and publish the training table (features, label and split) from ledger and alert files.

    Returns one row per sender. Fails if either kind of file is missing, and a rerun overwrites the table. The
    intermediate parsed data is released once the table is written.
    """
    with short_lived_tables(spark):
        files_by_kind = {
            kind: _load_input_files(spark, data_dir, inbox, kind)
            for kind in ("transfers", "alerts")
        }
        if missing_kinds := [
            kind for kind, files in files_by_kind.items() if files.headers.isEmpty()
        ]:
            raise MissingInputError(
                f"no file of kind {' or '.join(missing_kinds)} was delivered"
            )

        folder = resolve_output_folder(spark, output_dir)
        transfers, alerts = (
            _parse_and_quarantine(files, kind, f"{folder}/quarantine/{kind}")
            for kind, files in files_by_kind.items()
        )
        accounts = stratified_split(
            materialize(with_label(account_features(transfers), alerts))
        )
        return publish(
            accounts, f"{folder}/training_table", check=require_unique_accounts
        )


def _load_input_files(
    spark: SparkSession, data_dir: str, inbox: str | None, *kinds: str
) -> CsvFiles:
    if inbox:
        return CsvFiles.from_inbox(spark, inbox, kinds)
    return CsvFiles.from_texts(read_table(spark, data_dir, "csv_files"), kinds)


def _parse_and_quarantine(
    files: CsvFiles, schema_name: str, quarantine_path: str
) -> DataFrame:
    parsed = files.parse(FILE_COLUMNS[schema_name])
    publish(parsed.quarantine, quarantine_path)
    return parsed.records
