"""Jobs that build the account features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import features, scoring
from ledgersift.operators.checks import require_unique_accounts
from ledgersift.plans.common import DataFolder
from ledgersift.sources.tables import read_table
from ledgersift.sources.workspace import materialize


def transfer_night_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each transfer's hour and flag transfers made between 22:00 and 06:00.

    An invalid or missing time yields a null ``txn_hour`` and does not count as night.
    """
    transfers = read_table(spark, data_dir, "transfers")
    return features.with_night_flags(
        transfers.select("from_acct", "to_acct", "txn_date", "txn_time")
    )


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer amounts per sender.

    Missing amounts are ignored. The mean and maximum are null with no amounts, and the standard deviation is
    null with fewer than two.
    """
    return features.amount_stats(read_table(spark, data_dir, "transfers"))


def time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's transfer frequency and night transfer ratio.

    ``day_span`` covers the first through the last outgoing transfer, including inactive days.
    """
    return features.time_stats(read_table(spark, data_dir, "transfers"))


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct recipients and senders.

    Returns one row per account, including receive-only accounts. A self-transfer counts towards both degrees.
    """
    return features.account_degrees(read_table(spark, data_dir, "transfers"))


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's eight input features.

    Returns one row per sender. Undefined values, such as the standard deviation of a single amount, are set to 0.
    """
    return DataFolder(spark, data_dir).features()


def label_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's features and a label that is 1 if the account has any alert."""
    data = DataFolder(spark, data_dir)
    return require_unique_accounts(
        materialize(features.with_label(data.features(), data.table("alerts")))
    )


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw features onto the score list, filling in zeros for accounts with no outgoing transfers.

    Returns one row per request, including duplicates and nulls. ``known`` is true if the account is a sender.
    """
    data = DataFolder(spark, data_dir)
    return scoring.lookup_features(data.table("score_list"), data.features())
