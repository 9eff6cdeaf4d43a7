"""Point-in-time features and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators import features


def get_max_day(transfers: DataFrame, day_col: str) -> int:
    """Return the maximum of ``day_col`` (``load_day`` or ``txn_date``), or 0 if it has no values."""
    return transfers.agg(F.max(day_col)).first()[0] or 0


def get_snapshot_days(transfers: DataFrame, interval_days: int = 30) -> list[int]:
    """Return the sorted distinct load days that are multiples of ``interval_days``."""
    return sorted(
        day
        for (day,) in transfers.select("load_day").distinct().collect()
        if day % interval_days == 0
    )


def feature_snapshots(transfers: DataFrame, days: Sequence[int]) -> DataFrame:
    """Compute features as of each ``snapshot_day`` in ``days``, from the transfers loaded on or before it.

    Each transfer is aggregated once, into the earliest snapshot that includes it. Only the per-account totals
    are replicated to later snapshots, so additional snapshots need no extra passes over the ledger.
    """
    snapshot_days = F.lit(sorted(days)).cast("array<int>")
    first_snapshot = F.coalesce(
        *[F.when(F.col("load_day") <= day, day) for day in sorted(days)], F.lit(0)
    )
    loaded = transfers.where(F.col("load_day") <= max(days, default=None)).withColumn(
        "since", first_snapshot
    )

    edges = loaded.groupBy("from_acct", "to_acct").agg(F.min("since").alias("since"))
    partial_totals = features.sender_totals(loaded, ["since"]).unionByName(
        features.compute_degrees(edges, ["since"]), allowMissingColumns=True
    )
    exploded = partial_totals.withColumn(
        "snapshot_day", F.explode(snapshot_days)
    ).where("snapshot_day >= since")
    snapshots = features.features_from_totals(
        features.merge_totals(exploded, ["snapshot_day"]), ["snapshot_day"]
    )
    return features.zero_fill(snapshots)


def first_alerts(alerts: DataFrame) -> DataFrame:
    """Return the ``first_alert_day`` of each account that has a dated alert."""
    dated_alerts = alerts.where("acct IS NOT NULL AND alert_day IS NOT NULL")
    return dated_alerts.groupBy("acct").agg(F.min("alert_day").alias("first_alert_day"))


def with_label_at_snapshot(snapshots: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the account had an alert on or before ``snapshot_day``, 0 otherwise."""
    joined = snapshots.join(first_alerts(alerts), "acct", "left")
    return joined.selectExpr(
        *snapshots.columns, "if(first_alert_day <= snapshot_day, 1, 0) AS label"
    )


def period_features(transfers: DataFrame, days: int = 30) -> DataFrame:
    """Compute features by ``period``: the ledger's last ``days`` days ('recent') and the prior ``days`` ('earlier')."""
    cutoff_day = get_max_day(transfers, "txn_date") - days
    period = F.when(F.col("txn_date") > cutoff_day, "recent").otherwise("earlier")
    period_transfers = transfers.where(
        F.col("txn_date") > cutoff_day - days
    ).withColumn("period", period)
    return features.account_features(period_transfers, by=["period"])
