"""Data quality checks that fail a job before it writes invalid output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.errors import DataCheckError


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = ("acct",)) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")


def require_unique_accounts(accounts: DataFrame) -> DataFrame:
    """Return the DataFrame, or raise if ``acct`` has duplicates, which would fan out downstream joins."""
    duplicate = find_duplicate_keys(accounts).first()
    if duplicate:
        raise DataCheckError(
            f"account {duplicate.acct!r} has {duplicate.copies} rows in the feature table"
        )
    return accounts


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return the DataFrame, or raise if it is empty."""
    if df.isEmpty():
        raise DataCheckError(f"{description} is empty")
    return df


def require_no_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the DataFrame, or raise if any of ``columns`` contains a null or NaN."""
    counts = df.selectExpr(
        *[f"count_if(`{name}` IS NULL OR isnan(`{name}`))" for name in columns]
    ).first()
    missing_counts = {name: count for name, count in zip(columns, counts) if count}
    if missing_counts:
        raise DataCheckError(f"model inputs are null or NaN: {missing_counts}")
    return df
