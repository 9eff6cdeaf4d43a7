"""Effectiveness metrics for models and rules: precision, recall, calibration, gains and lead time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.statistics import equal_width_bin
from ledgersift.operators.history import first_alerts
from ledgersift.operators.metrics import score_counts
from ledgersift.operators.ordering import running_totals
from ledgersift.operators.rules import RULES

REVIEW_SHARES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)


def rule_effectiveness(labelled_flags: DataFrame) -> DataFrame:
    """Compute each rule's hit counts, precision, recall, lift and true positives that no other rule detects."""
    return (
        labelled_flags.unpivot(["label", "rules_hit"], list(RULES), "rule", "fired")
        .groupBy("rule")
        .agg(
            F.expr("sum(fired) AS hits"),
            F.expr("sum(fired * label) AS flagged_hits"),
            F.expr("count_if(fired * label * rules_hit = 1) AS caught_alone"),
            F.expr("try_divide(sum(fired * label), sum(fired)) AS precision"),
            F.expr("try_divide(sum(fired * label), sum(label)) AS recall"),
            F.expr("try_divide(sum(fired * label), sum(fired) * avg(label)) AS lift"),
        )
    )


def calibration(
    scored: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and the observed share of flagged accounts for each non-empty score bin."""
    return scored.groupBy(
        *by, equal_width_bin("score", 0.0, 1.0, num_bins).alias("band")
    ).agg(
        F.count("*").alias("accounts"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("flagged_share"),
    )


def cumulative_gains(
    scored: DataFrame, by: Sequence[str] = (), shares: Sequence[float] = REVIEW_SHARES
) -> DataFrame:
    """Compute precision and recall for each top share of accounts by score, including all ties at the cutoff."""
    counts = score_counts(scored, by).selectExpr(
        *by, "score", "positives", "positives + negatives AS accounts"
    )
    return (
        running_totals(counts, by, F.desc("score"), ["accounts", "positives"])
        .withColumn("share", F.explode(F.lit(list(shares))))
        .withColumn("capacity", F.expr("accounts_total * CAST(share AS decimal(9, 8))"))
        .where("accounts_so_far - accounts < capacity AND capacity <= accounts_so_far")
        .selectExpr(
            *by,
            "share",
            "score AS least_score",
            "accounts_so_far AS reviewed",
            "positives_so_far AS caught",
            "positives_so_far / accounts_so_far AS precision",
            "try_divide(positives_so_far, positives_total) AS recall",
        )
    )


def warning_lead(scored_snapshots: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the lead time in days from first positive prediction to first alert, per account with a dated alert."""
    warnings = (
        scored_snapshots.where("prediction = 1")
        .groupBy("acct")
        .agg(F.min("snapshot_day").alias("warned_day"))
    )
    joined = first_alerts(alerts).join(warnings, "acct", "left")
    return joined.withColumn(
        "lead_days", F.expr("bigint(first_alert_day) - warned_day")
    )
