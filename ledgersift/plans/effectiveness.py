"""Jobs that measure the operational effectiveness of the screening rules and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import effectiveness, history
from ledgersift.operators.features import with_label
from ledgersift.operators.rules import rule_flags
from ledgersift.operators.scoring import with_scores
from ledgersift.plans.common import DataFolder
from ledgersift.sources.workspace import keeps_only_result


@keeps_only_result
def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each screening rule against the alerts to compare its true and false positives.

    ``lift`` is precision divided by the base rate across all senders. ``caught_alone`` counts the true positives
    that no other rule detects.
    """
    data = DataFolder(spark, data_dir)
    alerts = data.table("alerts")
    return effectiveness.rule_effectiveness(
        with_label(rule_flags(data.table("transfers"), alerts), alerts)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's scores with observed positive rates, since class weighting inflates scores."""
    return effectiveness.calibration(
        DataFolder(spark, data_dir).labelled_scores(), ["model_id"]
    )


def review_capacity_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's cumulative gains when only the top 1% to 50% of senders can be reviewed."""
    return effectiveness.cumulative_gains(
        DataFolder(spark, data_dir).labelled_scores(), ["model_id"]
    )


def alert_lead_time(
    spark: SparkSession, data_dir: str, interval_days: int = 30
) -> DataFrame:
    """Backtest the current model to measure the lead time from detection to each account's first alert.

    Accounts are scored every ``interval_days`` days. ``lead_days`` is negative if the first positive prediction
    comes after the alert, and null if there is none.
    """
    data = DataFolder(spark, data_dir)
    transfers = data.table("transfers")
    snapshots = history.feature_snapshots(
        transfers, history.get_snapshot_days(transfers, interval_days)
    )
    return effectiveness.warning_lead(
        with_scores(snapshots, data.current_model()), data.table("alerts")
    )
