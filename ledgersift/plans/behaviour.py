"""Jobs that detect money laundering patterns in each account's own transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import habits, timeline
from ledgersift.operators.checks import require_unique_accounts
from ledgersift.plans.common import resolve_output_folder
from ledgersift.sources.tables import read_table
from ledgersift.sources.workspace import keeps_only_result
from ledgersift.stores.tables import publish


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's rolling 1, 7 and 30-day transfer counts for every active day.

    One row per sender and ``txn_date``. Windows are in calendar days and include that date.
    """
    return timeline.rolling_activity(read_table(spark, data_dir, "transfers"))


def transfer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gaps between each sender's consecutive transfers.

    One row per sender, with gaps in seconds. ``timed_rows`` counts its transfers with a date and a valid time.
    """
    return timeline.compute_transfer_gaps(read_table(spark, data_dir, "transfers"))


def large_transfer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that send three or more transfers above 500,000 within an hour.

    One row per matching account, for its peak one-hour window. ``end_moment`` is in seconds since the start of day 0.
    """
    return timeline.find_large_bursts(read_table(spark, data_dir, "transfers"))


@keeps_only_result
def fan_out_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which an account pays five or more others, with at most ten minutes between transfers.

    One row per run, with its start and end time in seconds since the start of day 0.
    """
    return timeline.find_fan_out_runs(read_table(spark, data_dir, "transfers"))


def pass_through_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's inflow that is forwarded by the next day.

    One row per receiving account. A ``forwarded_share`` near 1 is typical of a money mule account.
    """
    return timeline.compute_pass_through(read_table(spark, data_dir, "transfers"))


def peak_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sender's transfers made in the bank's three busiest hours."""
    return habits.peak_hour_share(read_table(spark, data_dir, "transfers"))


def amount_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify senders by transfer pattern: small and frequent, large and rare, or other.

    One row per sender: its minimum amount, its share of amounts above 500,000, and its ``pattern``.
    """
    return habits.amount_patterns(read_table(spark, data_dir, "transfers"))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: totals above 500,000 sent to one recipient in three or more smaller same-day transfers.

    One row per sender, recipient and day. Structuring splits a payment to stay under a reporting threshold.
    """
    return habits.detect_structuring(read_table(spark, data_dir, "transfers"))


def foreign_currency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sender's transfers made in a foreign currency.

    One row per sender. Currency codes are trimmed and case-insensitive, and a missing code is not foreign.
    """
    return habits.foreign_currency_share(read_table(spark, data_dir, "transfers"))


def reciprocal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sender's recipients that also send transfers to it."""
    return habits.reciprocal_share(read_table(spark, data_dir, "transfers"))


def extended_account_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a wide table of the base features plus recency, gap, amount, currency and reciprocity features."""
    df = habits.extended_features(read_table(spark, data_dir, "transfers"))
    return publish(
        df,
        f"{resolve_output_folder(spark, output_dir)}/extended_features",
        check=require_unique_accounts,
    )
