"""Data quality reports for input issues that would otherwise silently affect the features."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.amounts import finite_or_null
from ledgersift.functions.clock import is_valid_time
from ledgersift.operators.checks import find_duplicate_keys
from ledgersift.operators.features import explode_by_role, distinct_senders
from ledgersift.schemas import FILE_COLUMNS


def compute_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and missing values for each required column of each input table."""

    def count_non_missing(source: str, df: DataFrame) -> DataFrame:
        required = FILE_COLUMNS[source]
        count_exprs = [
            F.count(finite_or_null(name) if dtype == "double" else name).alias(name)
            for name, dtype in required.items()
        ]
        counts = df.agg(
            F.lit(source).alias("source"), F.count("*").alias("row_count"), *count_exprs
        )
        return counts.unpivot(["source", "row_count"], None, "column_name", "present")

    return reduce(
        DataFrame.union, map(count_non_missing, tables, tables.values())
    ).selectExpr(
        "source",
        "column_name",
        "row_count",
        "row_count - present AS missing_values",
        "present > 0 AS has_values",
    )


def compute_ledger_quality(transfers: DataFrame, late_days: int = 2) -> DataFrame:
    """Count incomplete, malformed, late-arriving and duplicate rows per ``load_day``.

    Identical rows count as one original on their earliest load day. All other occurrences count as duplicates.
    """
    issue_counts = transfers.groupBy("load_day").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(from_acct IS NULL) AS null_senders"),
        F.expr("count_if(to_acct IS NULL) AS null_recipients"),
        F.expr("count_if(txn_date IS NULL) AS null_days"),
        F.count_if(finite_or_null().isNull()).alias("missing_amounts"),
        (F.count("*") - F.count_if(is_valid_time())).alias("bad_times"),
        F.expr(f"count_if(bigint(load_day) - txn_date >= {late_days}) AS late_rows"),
    )
    first_seen_counts = (
        transfers.groupBy(*FILE_COLUMNS["transfers"])
        .agg(F.min("load_day").alias("load_day"))
        .groupBy("load_day")
        .agg(F.count("*").alias("originals"))
    )
    duplicate_count = F.expr("row_count - zeroifnull(originals) AS repeated_rows")
    return issue_counts.join(first_seen_counts, "load_day", "left").select(
        *issue_counts.columns, duplicate_count
    )


def find_duplicate_accounts(
    account_lists: Mapping[str, DataFrame], transfers: DataFrame
) -> DataFrame:
    """Find accounts that are duplicated within a list, and flag those that appear as a sender."""
    duplicates = find_duplicate_keys(
        _union_with_source(account_lists).where("acct IS NOT NULL"), ["source", "acct"]
    )
    senders = distinct_senders(transfers).withColumn("is_sender", F.lit(True))
    return (
        duplicates.join(senders, "acct", "left")
        .fillna(False)
        .select("source", "acct", "copies", "is_sender")
    )


def compute_list_coverage(
    account_lists: Mapping[str, DataFrame], transfers: DataFrame
) -> DataFrame:
    """Count each list's rows by account status: sender, receive-only, unknown or null key."""
    roles = (
        explode_by_role(transfers).groupBy("acct").agg(F.max("sends").alias("sends"))
    )
    status = F.expr(
        """CASE WHEN acct IS NULL THEN 'null_key' WHEN sends THEN 'sender' WHEN NOT sends THEN 'receive_only'
                ELSE 'unknown'
           END AS status"""
    )
    return (
        _union_with_source(account_lists)
        .groupBy("source", "acct")
        .count()
        .join(roles, "acct", "left")
        .groupBy("source", status)
        .agg(F.sum("count").alias("row_count"), F.count("acct").alias("accounts"))
        .withColumn(
            "share",
            F.col("row_count") / F.sum("row_count").over(Window.partitionBy("source")),
        )
    )


def _union_with_source(account_lists: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("source"), "acct")
            for name, df in account_lists.items()
        ],
    )
