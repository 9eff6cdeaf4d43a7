"""Per-account labels and the eight amount, time and network features.

Features are derived from *totals*: counts, sums, minima and maxima that can be merged across any partitioning
of the ledger. The batch, incremental, snapshot and streaming jobs all share them. Every step uses
map-side partial aggregation, so a high-volume account shuffles only one row per task.

``by`` lists additional grouping columns, for example to build features for several periods at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.amounts import finite_or_null
from ledgersift.functions.clock import extract_hour, night_flag
from ledgersift.schemas import FEATURES

TOTALS_SCHEMA = (
    "acct string, row_count bigint, night_rows bigint, first_day int, last_day int, txn_count bigint, "
    "amount_sum double, amount_min double, amount_max double, squared_deviations double, "
    "out_degree bigint, in_degree bigint"
)

_SENDER_TOTAL_EXPRS = (
    "count(*) AS row_count",
    "sum(is_night) AS night_rows",
    "min(txn_date) AS first_day",
    "max(txn_date) AS last_day",
    "count(amount) AS txn_count",
    "sum(amount) AS amount_sum",
    "min(amount) AS amount_min",
    "max(amount) AS amount_max",
    "var_pop(amount) * count(amount) AS squared_deviations",
)

# For partial aggregates with counts n, sums s, means m and overall mean M, the between-group sum of squares is
# sum(n * (m - M)^2) = Sxy(s, m) - M * Sxy(n, m). Co-moments avoid the catastrophic cancellation that the
# naive sum(n * m^2) - sum(n) * M^2 suffers for large amounts that differ by cents.
_MERGE_TOTAL_EXPRS = (
    "sum(row_count) AS row_count",
    "sum(night_rows) AS night_rows",
    "min(first_day) AS first_day",
    "max(last_day) AS last_day",
    "sum(txn_count) AS txn_count",
    "sum(amount_sum) AS amount_sum",
    "min(amount_min) AS amount_min",
    "max(amount_max) AS amount_max",
    """greatest(
           sum(squared_deviations) + regr_sxy(amount_sum, part_mean)
               - try_divide(sum(amount_sum), sum(txn_count)) * regr_sxy(txn_count, part_mean),
           0D
       ) AS squared_deviations""",
    "sum(out_degree) AS out_degree",
    "sum(in_degree) AS in_degree",
)

# Special-case identical amounts, since floating-point error would give a standard deviation slightly above 0.
_AMOUNT_FEATURE_EXPRS = (
    "if(amount_min = amount_max, amount_max, try_divide(amount_sum, txn_count)) AS txn_amt_mean",
    "amount_max AS txn_amt_max",
    """CASE WHEN txn_count < 2 THEN NULL
            WHEN amount_min = amount_max THEN 0D
            ELSE sqrt(squared_deviations / (txn_count - 1))
       END AS txn_amt_std""",
    "txn_count",
)
_DAY_SPAN_EXPR = "(bigint(last_day) - first_day + 1)"
_NIGHT_RATIO_EXPR = "night_rows / row_count AS night_ratio"
_TXN_PER_DAY_EXPR = f"row_count / {_DAY_SPAN_EXPR} AS txn_per_day"


def sent_transfers(transfers: DataFrame) -> DataFrame:
    """Filter to transfers with a non-null sender and rename ``from_acct`` to ``acct``."""
    return transfers.where("from_acct IS NOT NULL").withColumnRenamed(
        "from_acct", "acct"
    )


def distinct_senders(transfers: DataFrame) -> DataFrame:
    """Return the distinct sender accounts."""
    return sent_transfers(transfers).select("acct").distinct()


def explode_by_role(transfers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each transfer into a row per non-null sender and recipient, with ``acct`` and boolean ``sends``."""
    endpoints = transfers.unpivot(list(keep), ["from_acct", "to_acct"], "role", "acct")
    return endpoints.where("acct IS NOT NULL").selectExpr(
        *keep, "acct", "role = 'from_acct' AS sends"
    )


def with_night_flags(transfers: DataFrame) -> DataFrame:
    """Add ``txn_hour`` and the 0/1 ``is_night`` flag."""
    return transfers.withColumn("txn_hour", extract_hour()).withColumn(
        "is_night", night_flag(F.col("txn_hour"))
    )


def sender_totals(
    transfers: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate amount and time totals per sender, computing any ``extra`` aggregates in the same pass."""
    sent = with_night_flags(sent_transfers(transfers)).withColumn(
        "amount", finite_or_null()
    )
    return sent.groupBy(*by, "acct").agg(*map(F.expr, _SENDER_TOTAL_EXPRS), *extra)


def distinct_edges(transfers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct (sender, recipient) pairs where both are non-null."""
    non_null = transfers.where("from_acct IS NOT NULL AND to_acct IS NOT NULL")
    return non_null.select(*by, "from_acct", "to_acct").distinct()


def compute_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute in- and out-degrees from distinct edges. An edge with a null endpoint keeps its account but adds 0."""
    marked_edges = edges.withColumn(
        "linked", F.expr("from_acct IS NOT NULL AND to_acct IS NOT NULL")
    )
    return (
        explode_by_role(marked_edges, keep=[*by, "linked"])
        .groupBy(*by, "acct")
        .agg(
            F.expr("count_if(linked AND sends) AS out_degree"),
            F.expr("count_if(linked AND NOT sends) AS in_degree"),
        )
    )


def merge_totals(
    partial_totals: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge each account's partial totals from disjoint subsets of the ledger, ignoring nulls."""
    with_means = partial_totals.withColumn(
        "part_mean", F.try_divide("amount_sum", "txn_count")
    )
    return with_means.groupBy(*by, "acct").agg(*map(F.expr, _MERGE_TOTAL_EXPRS), *extra)


def features_from_totals(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive features for accounts with at least one outgoing transfer. Undefined values are null."""
    return totals.where("row_count > 0").selectExpr(
        *keep,
        "acct",
        *_AMOUNT_FEATURE_EXPRS,
        _NIGHT_RATIO_EXPR,
        _TXN_PER_DAY_EXPR,
        "coalesce(out_degree, 0) AS out_degree",
        "coalesce(in_degree, 0) AS in_degree",
    )


def zero_fill(accounts: DataFrame) -> DataFrame:
    """Fill missing feature values with 0."""
    return accounts.fillna(0, subset=list(FEATURES))


def amount_stats(transfers: DataFrame) -> DataFrame:
    """Compute the mean, maximum, sample standard deviation and count of each sender's amounts."""
    return sender_totals(transfers).selectExpr("acct", *_AMOUNT_FEATURE_EXPRS)


def time_stats(transfers: DataFrame) -> DataFrame:
    """Compute each sender's share of night transfers and its transfers per day over its active date range."""
    return sender_totals(transfers).selectExpr(
        "acct",
        "row_count",
        _NIGHT_RATIO_EXPR,
        f"{_DAY_SPAN_EXPR} AS day_span",
        _TXN_PER_DAY_EXPR,
    )


def account_degrees(transfers: DataFrame) -> DataFrame:
    """Compute exact distinct recipient and sender counts per account, including receive-only accounts."""
    return compute_degrees(transfers.select("from_acct", "to_acct").distinct())


def nullable_account_features(
    transfers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the eight features per sender, leaving undefined values null."""
    degrees = compute_degrees(distinct_edges(transfers, by), by)
    return features_from_totals(
        sender_totals(transfers, by).join(degrees, [*by, "acct"], "left"), keep=by
    )


def account_features(transfers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the eight features per sender, filling undefined values with 0."""
    return zero_fill(nullable_account_features(transfers, by))


def flagged_accounts(alerts: DataFrame) -> DataFrame:
    """Return the distinct accounts that have an alert."""
    return alerts.where("acct IS NOT NULL").select("acct").distinct()


def with_label(
    accounts: DataFrame, alerts: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Add a label column that is 1 for accounts with an alert and 0 otherwise."""
    flagged = flagged_accounts(alerts).withColumn(label_col, F.lit(1))
    return accounts.join(flagged, "acct", "left").fillna(0, subset=[label_col])
