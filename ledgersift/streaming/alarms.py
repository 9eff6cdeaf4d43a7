"""Streaming alarms computed from transfers and alerts.

No watermark is set, so late data is never dropped. Rows are pre-aggregated by account and day before
the shuffle, so high-volume accounts do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.operators.features import explode_by_role
from ledgersift.operators.rules import RuleThresholds, aggregate_daily_volumes
from ledgersift.sources.workspace import materialize_with_metric, short_lived_tables
from ledgersift.stores.tables import BucketedTable, KeyedTable
from ledgersift.streaming.sinks import build_foreach_batch_writer

_VOLUME_ALARM_SCHEMA = "acct string, txn_date int, row_count bigint, amount double"
_DAILY_COUNTS_SCHEMA = (
    "acct string, day int, sent bigint, received bigint, alerts bigint"
)
_ACTIVITY_SCHEMA = "acct string, first_alert_day int, sent_rows bigint, received_rows bigint, last_day int"


class VolumeAlarms:
    """Raises one alarm per account and day that exceeds both the count and amount thresholds.

    The streaming state holds one small row per account and active day. For large ledgers, use
    Spark's RocksDB state store, as ``build_session`` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: RuleThresholds = RuleThresholds(),
    ):
        self.folder = output_dir
        self.limits = thresholds
        self.busy_days = KeyedTable(
            spark,
            f"{output_dir}/alarms",
            _VOLUME_ALARM_SCHEMA,
            key=["acct", "txn_date"],
        )

    def writer(self, transfers: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the alarms from a stream of transfers."""
        # Counts only increase, but refunds can lower the amount, so upsert every day over the count threshold.
        high_count_days = aggregate_daily_volumes(
            transfers.where("txn_date IS NOT NULL")
        ).where(self.limits.many_rows())
        return build_foreach_batch_writer(high_count_days, self.folder, self._store)

    def alarms(self) -> DataFrame:
        """Return the currently active alarms."""
        return self.busy_days.read().where(self.limits.high_volume()).drop("updated_in")

    def _store(self, updates: DataFrame, batch: int) -> None:
        if self.busy_days.version(batch):
            # The batch was committed just before a restart, but must still be executed to update the state store.
            updates.write.format("noop").mode("append").save()
        else:
            self.busy_days.append(updates, batch)


class ActivityAfterAlert:
    """Tracks each flagged account's sent and received transfers after the day of its first alert.

    An alert can arrive long after the transfers it applies to, so a stream-stream join would need unbounded
    state. Instead, each micro-batch of both streams is stored as counts by account and day. Flagged accounts
    are updated incrementally from the batch's counts, and historical counts are read only for accounts whose
    first alert day is new or has changed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = output_dir
        self.day_counts = BucketedTable(
            spark, f"{output_dir}/day_counts", _DAILY_COUNTS_SCHEMA, key=["acct"]
        )
        self.accounts = KeyedTable(
            spark, f"{output_dir}/accounts", _ACTIVITY_SCHEMA, key=["acct"]
        )

    def writer(self, transfers: DataFrame, alerts: DataFrame) -> DataStreamWriter:
        """Build a writer that updates account activity from the transfer and alert streams."""
        txn_events = explode_by_role(transfers, ["txn_date"]).selectExpr(
            "acct", "txn_date", "if(sends, 'sent', 'received')"
        )
        events = txn_events.union(
            alerts.selectExpr("acct", "alert_day", "'alerts'")
        ).toDF("acct", "day", "kind")
        return build_foreach_batch_writer(
            events.where("acct IS NOT NULL AND day IS NOT NULL"),
            self.folder,
            self._store,
        )

    def activity(self) -> DataFrame:
        """Return one row per flagged account with transfers after its first alert day."""
        return self.accounts.read().where("last_day IS NOT NULL").drop("updated_in")

    def _store(self, events: DataFrame, batch: int) -> None:
        count_exprs = [
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("sent", "received", "alerts")
        ]
        self.day_counts.append(events.groupBy("acct", "day").agg(*count_exprs), batch)

        batch_counts = self.day_counts.written_in(batch)
        existing = self.accounts.read(matching=batch_counts).drop("updated_in")
        first_alerts = (
            batch_counts.where("alerts > 0")
            .groupBy("acct")
            .agg(F.min("day").alias("alert_day"))
        )
        flagged = existing.join(first_alerts, "acct", "full").withColumns(
            {
                "has_moved": F.expr(
                    "NOT first_alert_day <=> least(first_alert_day, alert_day)"
                ),
                "first_alert_day": F.least("first_alert_day", "alert_day"),
            }
        )
        with short_lived_tables(self.accounts.spark):
            flagged, changed_count = materialize_with_metric(
                flagged, F.count_if("has_moved")
            )
            unchanged = flagged.where("NOT has_moved")
            partials = unchanged.select(existing.columns).union(
                _daily_activity_after_alert(batch_counts, unchanged)
            )
            if changed_count:
                changed = flagged.where("has_moved")
                partials = partials.union(
                    _daily_activity_after_alert(
                        self.day_counts.read(batch, matching=changed), changed
                    )
                )
            agg_exprs = [F.sum("sent_rows"), F.sum("received_rows"), F.max("last_day")]
            self.accounts.append(
                partials.groupBy("acct", "first_alert_day")
                .agg(*agg_exprs)
                .toDF(*existing.columns),
                batch,
            )


def _daily_activity_after_alert(
    daily_counts: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Return daily activity for flagged accounts, with zero counts on or before the first alert day."""
    return daily_counts.join(
        flagged.select("acct", "first_alert_day"), "acct"
    ).selectExpr(
        "acct",
        "first_alert_day",
        "if(day > first_alert_day, sent, 0)",
        "if(day > first_alert_day, received, 0)",
        "if(day > first_alert_day AND sent + received > 0, day, NULL)",
    )
