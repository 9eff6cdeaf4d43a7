"""Screening rules that an investigator can verify manually."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.amounts import finite_or_null
from ledgersift.operators.features import (
    explode_by_role,
    sent_transfers,
    with_night_flags,
)
from ledgersift.operators.network import Network, flagged_contacts

RULES = ("daily_volume", "mostly_night", "new_recipients", "flagged_contact")


@dataclass(frozen=True)
class RuleThresholds:
    """Screening thresholds. A rule fires only when its thresholds are strictly exceeded."""

    daily_rows: int = 50
    daily_amount: float = 1_000_000.0
    night_ratio: float = 0.8
    recipients: int = 20
    new_share: float = 0.5

    def many_rows(self) -> Column:
        """Return whether the daily ``row_count`` exceeds its threshold."""
        return F.col("row_count") > self.daily_rows

    def high_volume(self) -> Column:
        """Return whether the daily ``row_count`` and ``amount`` both exceed their thresholds."""
        return self.many_rows() & (F.col("amount") > self.daily_amount)


def aggregate_daily_volumes(transfers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``row_count`` and ``amount`` per sender and ``txn_date``, for batch or streaming input."""
    grouped = sent_transfers(transfers).groupBy("acct", "txn_date")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.sum(finite_or_null()).alias("amount"),
        *extra_aggs,
    )


def rule_flags(
    transfers: DataFrame,
    alerts: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return one row per sender with a 0/1 column for each rule and their sum, ``rules_hit``.

    * ``daily_volume``: high transfer count and total amount on the same day.
    * ``mostly_night``: a high proportion of transfers at night.
    * ``new_recipients``: many recipients, most of them unseen before the day the sender first paid them.
    * ``flagged_contact``: a transfer to or from another account that is flagged.
    """
    daily_volumes = aggregate_daily_volumes(
        with_night_flags(transfers), F.sum("is_night").alias("night_rows")
    )
    activity_flags = daily_volumes.groupBy("acct").agg(
        F.bool_or(F.col("txn_date").isNotNull() & thresholds.high_volume()).alias(
            "daily_volume"
        ),
        (F.sum("night_rows") / F.sum("row_count") > thresholds.night_ratio).alias(
            "mostly_night"
        ),
    )

    network = Network.of(transfers, F.min("txn_date").alias("first_paid"))
    first_seen = (
        explode_by_role(network.pairs, ["first_paid"])
        .groupBy("acct")
        .agg(F.min("first_paid").alias("debut"))
    )
    num_recipients = F.count("*")
    num_new = F.expr("count_if(first_paid = debut)")
    recipient_flags = (
        network.attach(network.links, first_seen, "to_acct", "from_acct")
        .groupBy(F.col("from_acct").alias("acct"))
        .agg(
            (
                (num_recipients > thresholds.recipients)
                & (num_new > num_recipients * thresholds.new_share)
            ).alias("new_recipients")
        )
    )
    contact_flags = (
        flagged_contacts(network, alerts)
        .selectExpr("acct", "true AS flagged_contact")
        .distinct()
    )

    return (
        activity_flags.join(recipient_flags, "acct", "left")
        .join(contact_flags, "acct", "left")
        .selectExpr("acct", *[f"if({rule}, 1, 0) AS {rule}" for rule in RULES])
        .withColumn("rules_hit", F.expr(" + ".join(RULES)))
    )
