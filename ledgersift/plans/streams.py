"""Jobs that replay stored tables through the streaming queries and return their output tables.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and processes new files in its input
folders. A single-file table is split into batches only once, and must not change afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.common import DataFolder, resolve_output_folder
from ledgersift.sources.workspace import materialize
from ledgersift.streaming.alarms import ActivityAfterAlert, VolumeAlarms
from ledgersift.streaming.features import FeatureUpdater
from ledgersift.streaming.ledger import LedgerLoader
from ledgersift.streaming.replay import run_available_now, read_table_stream
from ledgersift.streaming.scoring import RequestScorer


def stream_files_to_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each incoming ledger file exactly once into a table partitioned by day, and summarise that table.

    Returns one row per ``txn_date`` with its record count, source file count and total amount.
    """
    loader = LedgerLoader(
        spark, f"{resolve_output_folder(spark, output_dir)}/ledger_stream"
    )
    run_available_now(
        loader.writer(_read_stream(spark, data_dir, "csv_files", loader.folder))
    )
    return loader.daily_summary()


def stream_account_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each sender's eight features as transfers arrive."""
    updater = FeatureUpdater(
        spark, f"{resolve_output_folder(spark, output_dir)}/feature_stream"
    )
    run_available_now(
        updater.writer(_read_stream(spark, data_dir, "transfers", updater.folder))
    )
    return updater.features()


def stream_daily_volume_rule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alarm per account and day with over 50 outgoing transfers totalling over 1,000,000.

    Late rows update their transaction date's totals, and a refund that takes a day below the limit retracts its alarm.
    """
    monitor = VolumeAlarms(
        spark, f"{resolve_output_folder(spark, output_dir)}/volume_stream"
    )
    run_available_now(
        monitor.writer(_read_stream(spark, data_dir, "transfers", monitor.folder))
    )
    return monitor.alarms()


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with the current model."""
    data = DataFolder(spark, data_dir)
    scorer = RequestScorer(
        spark, f"{resolve_output_folder(spark, output_dir)}/score_stream"
    )
    requests = _read_stream(spark, data_dir, "score_list", scorer.folder)
    run_available_now(
        scorer.writer(requests, materialize(data.features()), data.current_model())
    )
    return scorer.predictions.read()


def stream_activity_after_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the alert and transfer streams to find accounts that remain active after being flagged.

    Returns one row per such account, counting its transfers after ``first_alert_day``, regardless of arrival order.
    """
    monitor = ActivityAfterAlert(
        spark, f"{resolve_output_folder(spark, output_dir)}/activity_stream"
    )
    transfers, alerts = (
        _read_stream(spark, data_dir, name, monitor.folder)
        for name in ("transfers", "alerts")
    )
    run_available_now(monitor.writer(transfers, alerts))
    return monitor.activity()


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, work_dir: str
) -> DataFrame:
    return read_table_stream(spark, data_dir, name, work_dir, divide_file=True)
