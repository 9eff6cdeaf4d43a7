"""Tests that streaming jobs match the batch results, even after a mid-batch failure."""

from __future__ import annotations

import shutil
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.errors import DataCheckError
from ledgersift.operators.features import account_features
from ledgersift.operators.rules import RuleThresholds
from ledgersift.plans import streams, streams_sql
from ledgersift.schemas import TABLES
from ledgersift.streaming.alarms import ActivityAfterAlert, VolumeAlarms
from ledgersift.streaming.ledger import LedgerLoader
from ledgersift.streaming.replay import run_available_now
from ledgersift.streaming.scoring import RequestScorer
from tests.made_up import (
    EDGE_CASE_TRANSFER_FILES,
    make_random_model,
    write_table,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, interrupted

STREAMED_TABLES = {
    "stream_files_to_ledger": ["csv_files"],
    "stream_account_features": ["transfers"],
    "stream_daily_volume_rule": ["transfers"],
    "stream_score_requests": ["score_list"],
    "stream_activity_after_alert": ["transfers", "alerts"],
}


class FileStreamSource:
    """A landing directory for one input table and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir, name):
        self.folder, self.name = base_dir / name, name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(TABLES[name]).parquet(str(self.folder))

    def deliver(self, *rows) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, name
):
    job = getattr(streams, name)
    for injected_failure in (
        interrupted(at="batch=1/"),
        interrupted(at="batch=1/", after_commit=True),
    ):
        with injected_failure, pytest.raises(
            StreamingQueryException, match="interrupted"
        ):
            job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), getattr(streams_sql, name.upper()), odd_dir
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_each_new_file(
    spark, odd_dir, tmp_path, name
):
    input_tables = [f"{table}.parquet" for table in STREAMED_TABLES[name]]
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(*input_tables)
    )
    for part in range(4):
        for table in input_tables:
            (data_dir / table).mkdir(exist_ok=True)
            pq.write_table(
                pq.read_table(f"{odd_dir}/{table}")[part::4],
                data_dir / table / f"{part}.parquet",
            )
        result = getattr(streams, name)(spark, str(data_dir), f"{tmp_path}/out")
        assert_matches_sql(result, getattr(streams_sql, name.upper()), str(data_dir))


def test_file_modified_after_processing_raises(spark, tmp_path):
    streams.stream_score_requests(
        spark, write_tables(tmp_path, score_list=[("A",)]), f"{tmp_path}/out"
    )
    with pytest.raises(DataCheckError, match="score_list.parquet has changed"):
        streams.stream_score_requests(
            spark,
            write_tables(tmp_path, score_list=[("A",), ("B",)]),
            f"{tmp_path}/out",
        )


def test_refund_retracts_alarm_and_late_row_restores_it(spark, tmp_path):
    transfers = FileStreamSource(spark, tmp_path, "transfers")
    monitor = VolumeAlarms(
        spark, str(tmp_path / "out"), RuleThresholds(daily_rows=1, daily_amount=100)
    )
    for amounts, expected in (
        ([60.0, 60.0], [("A", 3, 2, 120.0)]),
        ([-20.0], []),
        ([0.5], [("A", 3, 4, 100.5)]),
    ):
        transfers.deliver(
            *[("A", "B", amount, 3) for amount in amounts], ("A", "B", 1.0, 900)
        )
        run_available_now(monitor.writer(transfers.stream))
        assert_same_rows(monitor.alarms(), expected)


def test_out_of_order_alert_counts_historical_transfers(spark, tmp_path):
    transfers = FileStreamSource(spark, tmp_path, "transfers")
    alerts = FileStreamSource(spark, tmp_path, "alerts")
    monitor = ActivityAfterAlert(spark, str(tmp_path / "out"))
    transfers.deliver(
        ("A", "B", 1.0, 5),
        ("A", "A", 1.0, 9),
        (None, "A", 1.0, 7),
        ("A", "B", 1.0, None),
    )
    for alert_day, expected in (
        (9, []),
        (7, [("A", 7, 1, 1, 9)]),
        (2, [("A", 2, 2, 2, 9)]),
    ):
        alerts.deliver(("A", alert_day))
        run_available_now(monitor.writer(transfers.stream, alerts.stream))
        assert_same_rows(monitor.activity(), expected)

    transfers.deliver(("A", "B", 1.0, 12), ("A", "B", 1.0, 1))
    alerts.deliver(("A", 4))
    with mock.patch.object(
        monitor.day_counts,
        "read",
        side_effect=AssertionError("no first alert has moved"),
    ):
        run_available_now(monitor.writer(transfers.stream, alerts.stream))
    assert_same_rows(monitor.activity(), [("A", 2, 3, 2, 12)])


def test_scorer_handles_empty_request_batch(spark, table, tmp_path):
    requests = FileStreamSource(spark, tmp_path, "score_list")
    scorer = RequestScorer(spark, str(tmp_path / "out"))
    features = account_features(table([("A", "B", 1.0, 1, None)]))
    for batch in ([], [("A",), ("A",), (None,)]):
        requests.deliver(*batch)
        run_available_now(
            scorer.writer(requests.stream, features, make_random_model(3))
        )
    assert_same_rows(
        scorer.predictions.read().select("acct", "known"),
        [("A", True), ("A", True), (None, False)],
    )


def test_csv_files_in_landing_dir_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "inbox"
    loader = LedgerLoader(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    for file_indices in (range(2), range(2, len(EDGE_CASE_TRANSFER_FILES))):
        for index in file_indices:
            (landing_dir / f"{index}.csv").write_bytes(
                EDGE_CASE_TRANSFER_FILES[index].encode()
            )
        run_available_now(loader.folder_writer(str(landing_dir)))
    assert_matches_sql(
        loader.daily_summary(), streams_sql.STREAM_FILES_TO_LEDGER, odd_dir
    )
    assert {row.reason for row in loader.quarantine.read().collect()} == {
        "empty",
        "missing_columns",
        "too_many_fields",
    }
    assert loader.quarantine.read().where(
        "reason = 'empty'"
    ).count() == EDGE_CASE_TRANSFER_FILES.count("")
