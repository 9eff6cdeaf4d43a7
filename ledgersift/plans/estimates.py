"""Single-pass approximations with a small, known error, for when the exact jobs are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import estimates
from ledgersift.operators.metrics import with_model_placeholders
from ledgersift.operators.sampling import filter_train_rows
from ledgersift.operators.scoring import lookup_features
from ledgersift.plans.common import DataFolder
from ledgersift.sources.tables import read_table


def approx_account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct recipient and sender counts for each account.

    Small degrees are nearly always exact; estimates for high-degree accounts have a standard error of 1.2%.
    """
    return estimates.approx_degrees(read_table(spark, data_dir, "transfers"))


def approx_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per feature and class on the training split.

    The rank error is at most 0.01% of the group size.
    """
    return estimates.approx_quartiles(
        filter_train_rows(DataFolder(spark, data_dir).split_features()), ["label"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every saved model's AUC over all senders.

    The error is below 0.001, and the class counts are exact.
    """
    data = DataFolder(spark, data_dir)
    return estimates.approx_auc(
        with_model_placeholders(data.labelled_scores(), data.models()), ["model_id"]
    )


def approx_score_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature drift between the training split and the score list before scoring.

    ``ks_stat`` is within 0.001 of the exact Kolmogorov-Smirnov statistic. All requests are included, with
    zero-filled features for unknown accounts.
    """
    data = DataFolder(spark, data_dir)
    accounts = data.split_features()
    return estimates.approx_drift(
        filter_train_rows(accounts), lookup_features(data.table("score_list"), accounts)
    )
