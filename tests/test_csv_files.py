"""Tests for CSV ingestion and output writing. All file contents are synthetic."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from ledgersift.errors import MissingInputError
from ledgersift.plans import ingest
from ledgersift.schemas import FILE_COLUMNS, TABLES
from ledgersift.sources.csv_files import CsvFiles
from ledgersift.sources.inputs import read_input
from ledgersift.sources.outputs import create_run_folder, write_predictions
from ledgersift.sources.workspace import get_shared_folder
from ledgersift.stores.tables import read_published
from tests.made_up import EDGE_CASE_KEYS, EDGE_CASE_TRANSFER_FILES, write_tables
from tests.support import assert_same_rows

TRANSFER_COLUMNS = FILE_COLUMNS["transfers"]
NULL_RECORD = (None,) * 5
RECORDS = [
    ("a1", "a2", 17.5, 3, "01:02:03"),
    ("a1", "a2", 17.5, 3, "01:02:03"),
    (" ", None, None, None, None),
    NULL_RECORD,
    ("007", "a,3", 1500.0, 17, "9:5:3"),
    (None, None, None, 4, None),
    (None, None, None, 5, None),
    ('"q"', " a2 ", 0.75, None, "x"),
    ("a3", "a1", None, None, None),
    ("a3", "a1", None, -(2**31), None),
    ("a4", "a1", None, 100, None),
    ("a4", "a1", None, None, None),
    ("from_acct", "to_acct", None, None, "txn_time"),
    ("a5", "a1", 7.0, None, None),
]
QUARANTINED_RECORDS = [
    ("too_many_fields", "", "a3,a1,1,2,3,4"),
    ("missing_columns", "from_acct,txn_date", "FROM_ACCT,to_acct,txn_amt,txn_time"),
    ("missing_columns", ",".join(TRANSFER_COLUMNS), ""),
    ("empty", ",".join(TRANSFER_COLUMNS), None),
]


def write_files(directory: Path, contents: list[str]) -> str:
    directory.mkdir(parents=True)
    for i, text in enumerate(contents):
        (directory / f"day {i} é.csv").write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("source", ["table", "folder"])
def test_parses_records_and_quarantines_malformed_input(spark, table, tmp_path, source):
    if source == "table":
        rows = [
            (file_id, "transfers", 1, text)
            for file_id, text in enumerate(EDGE_CASE_TRANSFER_FILES)
        ]
        files = CsvFiles.from_texts(table(rows, TABLES["csv_files"]))
    else:
        files = CsvFiles.from_folder(
            spark,
            write_files(tmp_path / "in box", EDGE_CASE_TRANSFER_FILES),
            "transfers",
        )
    parsed = files.parse(TRANSFER_COLUMNS)
    assert_same_rows(parsed.records.select(*TRANSFER_COLUMNS), RECORDS)
    assert_same_rows(
        parsed.quarantine.select("reason", "missing_columns", "line"),
        QUARANTINED_RECORDS,
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_header_applies_to_all_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    text = "note,acct\n" + "".join(f"x,{i:05}\n" for i in range(3_000))
    accounts_df = read_input(
        spark,
        write_files(tmp_path / "in", [text]),
        "alerts",
        str(tmp_path / "quarantine"),
    )
    assert_same_rows(accounts_df, [(f"{i:05}",) for i in range(3_000)])


def test_long_quoted_field_is_not_truncated(table):
    acct = 'a,"b' * 50_000
    text = 'acct,label\n"' + acct.replace('"', '""') + '",1'
    files = CsvFiles.from_texts(
        table([(1, "score_list", 1, text)], TABLES["csv_files"])
    )
    assert_same_rows(
        files.parse(FILE_COLUMNS["score_list"]).records, [(1, "score_list", acct)]
    )


def test_read_input_raises_without_valid_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="acct"):
        read_input(
            spark,
            write_files(tmp_path / "in", ["account\na1\n"]),
            "alerts",
            str(tmp_path / "quarantine"),
        )


def test_training_table_requires_alerts_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, csv_files=[(1, "transfers", 1, EDGE_CASE_TRANSFER_FILES[0])]
    )
    with pytest.raises(MissingInputError, match="alerts"):
        ingest.build_training_table_from_files(spark, data_dir)


def test_rerun_from_inbox_overwrites_training_table(spark, odd_dir, tmp_path):
    write_files(tmp_path / "inbox" / "transfers", [EDGE_CASE_TRANSFER_FILES[1], ""])
    write_files(tmp_path / "inbox" / "alerts", ["acct\n007"])
    for inbox in (None, f"{tmp_path}/inbox"):
        ingest.build_training_table_from_files(spark, odd_dir, f"{tmp_path}/out", inbox)
    published_df = read_published(spark, f"{tmp_path}/out/training_table")
    assert_same_rows(
        published_df.select("acct", "label", "split"), [("007", 1, "test")]
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/out/quarantine/transfers").select("reason"),
        [("empty",)],
    )


def test_building_training_table_leaves_no_scratch_files(spark, odd_dir, tmp_path):
    scratch_dir = Path(get_shared_folder(spark))
    files_before = set(scratch_dir.rglob("*.parquet"))
    training_df = ingest.build_training_table_from_files(spark, odd_dir, str(tmp_path))
    assert set(scratch_dir.rglob("*.parquet")) == files_before
    assert training_df.count() > 0


def test_validation_report_matches_for_inbox_and_table_sources(spark, tmp_path):
    contents_by_kind = {
        "transfers": EDGE_CASE_TRANSFER_FILES,
        "score_list": ["acct,label\na1\n"],
    }
    rows = [
        (kind, 1, text) for kind in contents_by_kind for text in contents_by_kind[kind]
    ]
    data_dir = write_tables(
        tmp_path, csv_files=[(file_id, *row) for file_id, row in enumerate(rows)]
    )
    for kind in contents_by_kind:
        write_files(tmp_path / "inbox" / kind, contents_by_kind[kind])
    reports = [
        ingest.validate_input_files(spark, data_dir, inbox)
        for inbox in (f"{tmp_path}/inbox", None)
    ]
    assert_same_rows(*(report_df.drop("file_id") for report_df in reports))


def test_write_predictions_preserves_account_keys(table, tmp_path):
    predictions_df = table(
        [(key, 0.5, 1) for key in EDGE_CASE_KEYS],
        "acct string, score double, label int",
    )
    write_predictions(predictions_df, f"{tmp_path}/p")
    parts = [
        list(csv.reader(part.read_text(encoding="utf-8").splitlines()))
        for part in tmp_path.glob("p/*.csv")
    ]
    assert all(part[0] == ["acct", "label"] for part in parts)
    assert_same_rows(
        [row for part in parts for row in part[1:]],
        [(key, "1") for key in EDGE_CASE_KEYS],
    )


def test_run_folders_are_dated_and_numbered(spark, tmp_path):
    run_dirs = [create_run_folder(spark, str(tmp_path)) for _ in range(2)]
    assert run_dirs == [
        f"{tmp_path}/{date.today()}_{run_number}" for run_number in (1, 2)
    ]
