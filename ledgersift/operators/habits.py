"""Behavioural features based on the timing, amount, currency and recipients of an account's transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.amounts import LARGE_AMOUNT, finite_or_null
from ledgersift.functions.clock import extract_hour
from ledgersift.functions.statistics import ratio_or_zero
from ledgersift.operators import features
from ledgersift.operators.history import get_max_day
from ledgersift.operators.preprocessing import compute_feature_medians
from ledgersift.operators.timeline import ACTIVITY_WINDOW_DAYS, compute_transfer_gaps
from ledgersift.schemas import FEATURES
from ledgersift.sources.workspace import materialize

HOME_CURRENCY = "LCY"


def peak_hours(transfers: DataFrame, top_n: int = 3) -> list[int]:
    """Return the ``top_n`` hours of the day by transfer count across the ledger. Ties go to the earlier hour."""
    hourly_counts = transfers.groupBy(extract_hour().alias("hour")).count().collect()
    ranked = sorted((-count, hour) for hour, count in hourly_counts if hour is not None)
    return [hour for _, hour in ranked[:top_n]]


def peak_hour_share(transfers: DataFrame) -> DataFrame:
    """Compute the count and share of each sender's transfers that fall in the peak hours."""
    return (
        features.sent_transfers(transfers)
        .groupBy("acct")
        .agg(
            F.count("*").alias("row_count"),
            _count_rows_in_hours(peak_hours(transfers)).alias("peak_rows"),
        )
        .withColumn("peak_share", F.expr("peak_rows / row_count"))
    )


def amount_patterns(
    transfers: DataFrame, large_threshold: float = LARGE_AMOUNT
) -> DataFrame:
    """Compute each sender's minimum amount, share of large amounts and transfer pattern.

    The pattern is 'small_frequent', 'large_rare' or 'other', relative to the medians of senders with a valid amount.
    """
    sender_stats = materialize(
        features.sent_transfers(transfers)
        .groupBy("acct")
        .agg(
            F.min(finite_or_null()).alias("txn_amt_min"),
            _large_share(large_threshold),
            F.avg(finite_or_null()).alias("size"),
            F.nullifzero(F.count(finite_or_null())).alias("frequency"),
        )
    )
    medians = compute_feature_medians(sender_stats, ["size", "frequency"])
    size_diff, frequency_diff = (
        F.col(name) - medians.get(name) for name in ("size", "frequency")
    )
    pattern = (
        F.when((size_diff < 0) & (frequency_diff > 0), "small_frequent")
        .when((size_diff > 0) & (frequency_diff < 0), "large_rare")
        .otherwise("other")
    )
    return sender_stats.select(
        "acct", "txn_amt_min", "large_share", pattern.alias("pattern")
    )


def detect_structuring(
    transfers: DataFrame, large_threshold: float = LARGE_AMOUNT, min_count: int = 3
) -> DataFrame:
    """Find same-day transfers from a sender to one recipient that exceed the threshold only in aggregate."""
    amount = F.col("txn_amt")
    return (
        transfers.where("from_acct != to_acct AND txn_date IS NOT NULL")
        .where((amount > 0) & (amount <= large_threshold))
        .groupBy("from_acct", "to_acct", "txn_date")
        .agg(
            F.count("*").alias("pieces"),
            F.sum(amount).alias("amount"),
            F.max(amount).alias("largest_piece"),
        )
        .where(
            (F.col("pieces") >= min_count) & (F.round("amount", 2) > large_threshold)
        )
    )


def foreign_currency_share(
    transfers: DataFrame, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Summarize each sender's foreign-currency transfers: count, share, distinct currencies and top currency."""
    return (
        features.sent_transfers(transfers)
        .groupBy("acct", _foreign_currency_code(home_currency).alias("code"))
        .count()
        .groupBy("acct")
        .agg(
            F.expr("sum(if(code IS NULL, 0, count)) AS foreign_rows"),
            F.expr("sum(if(code IS NULL, 0, count)) / sum(count) AS foreign_share"),
            F.expr("count(code) AS currencies"),
            F.expr(
                "min_by(code, struct(-count, code)) FILTER (WHERE code IS NOT NULL) AS top_currency"
            ),
        )
    )


def reciprocal_share(transfers: DataFrame) -> DataFrame:
    """Count each sender's distinct recipients, excluding itself, and how many of them also send to it.

    Grouping both directions of a pair under one key avoids a self-join on the ledger.
    """
    pairs = (
        features.sent_transfers(transfers)
        .selectExpr(
            "acct", "least(acct, to_acct) AS low", "greatest(acct, to_acct) AS high"
        )
        .groupBy("low", "high")
        .agg(
            F.expr("any(acct = low) AS low_pays"),
            F.expr("any(acct = high) AS high_pays"),
        )
    )
    endpoints = pairs.selectExpr(
        "low != high AS another",
        "low_pays AND high_pays AS both_pay",
        "stack(2, low, low_pays, high, high_pays) AS (acct, pays)",
    )
    return (
        endpoints.where("pays")
        .groupBy("acct")
        .agg(
            F.expr("count_if(another) AS recipients"),
            F.expr("count_if(another AND both_pay) AS mutual"),
        )
        .withColumn("mutual_share", ratio_or_zero("mutual", "recipients"))
    )


def extended_features(transfers: DataFrame) -> DataFrame:
    """Compute the eight base features plus recency, gap, amount, currency and reciprocity features; nulls become 0.

    Simple per-sender aggregates are computed in the same pass as the base features.
    """
    last_day = get_max_day(transfers, "txn_date")
    recency = {
        f"recent_{days}d": F.count_if(F.col("txn_date") > last_day - days)
        for days in ACTIVITY_WINDOW_DAYS
    }
    behaviour = {
        "peak_share": _count_rows_in_hours(peak_hours(transfers)) / F.count("*"),
        "txn_amt_min": F.min(finite_or_null()),
        "large_share": _large_share(LARGE_AMOUNT),
        "foreign_share": F.count(_foreign_currency_code(HOME_CURRENCY)) / F.count("*"),
    }
    totals = features.sender_totals(
        transfers,
        extra=[expr.alias(name) for name, expr in (recency | behaviour).items()],
    )
    degrees = features.compute_degrees(features.distinct_edges(transfers))
    return (
        features.features_from_totals(
            totals.join(degrees, "acct", "left"), keep=[*recency, *behaviour]
        )
        .join(compute_transfer_gaps(transfers), "acct")
        .join(reciprocal_share(transfers), "acct")
        .select(
            "acct",
            *FEATURES,
            *recency,
            "gap_mean",
            "gap_min",
            "gap_max",
            *behaviour,
            "mutual_share",
        )
        .fillna(0)
    )


def _count_rows_in_hours(hours: Sequence[int]) -> Column:
    return F.count_if(extract_hour().isin(*hours))


def _large_share(large_threshold: float) -> Column:
    return F.avg((finite_or_null() > large_threshold).cast("int")).alias("large_share")


def _foreign_currency_code(home_currency: str) -> Column:
    code = F.upper(F.trim("currency"))
    return F.when(~code.isin("", home_currency), code)
