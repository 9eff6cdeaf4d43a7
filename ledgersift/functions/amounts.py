"""Expressions for monetary amounts. Null, NaN and infinity are all treated as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single transfer above this amount counts as large.
LARGE_AMOUNT = 500_000.0


def finite_or_null(column: str = "txn_amt") -> Column:
    """Cast the column to double, replacing NaN and infinity with null so that aggregates skip them."""
    value = F.col(column).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < float("inf"), value)


def total(amount: Column | str) -> Column:
    """Aggregate: return the sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def rounded_sum(amount: Column | str) -> Column:
    """Aggregate: return the sum of the amounts rounded to cents, or 0 if there are none."""
    return F.round(total(amount), 2)
