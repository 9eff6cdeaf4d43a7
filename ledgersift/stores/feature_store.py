"""Account feature table, updated incrementally without re-aggregating or shuffling earlier loads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.statistics import checksum
from ledgersift.operators import features
from ledgersift.schemas import FEATURES, FILE_COLUMNS
from ledgersift.stores.tables import (
    BucketedTable,
    KeyedTable,
    Version,
    compute_fingerprint,
)


class FeatureStore:
    """Feature store backed by two tables under ``path``: per-account ``totals`` and distinct edges in ``links``.

    Storing the edges keeps degrees exact, since a counterparty is counted only in the batch where it first appears.
    Receive-only accounts also have totals, so their in-degree is available when they first send.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.links = BucketedTable(
            spark,
            f"{path}/links",
            "from_acct string, to_acct string",
            ["from_acct", "to_acct"],
        )
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"{features.TOTALS_SCHEMA}, inserted_in bigint",
            ["acct"],
        )

    def merge(self, transfers: DataFrame, batch: int, stamp: str = "") -> None:
        """Upsert totals for the accounts in a batch of transfers. Batch numbers must increase.

        The final write commits the batch, so retrying an interrupted or completed batch is idempotent.
        """
        if self.totals.version(batch):
            return
        latest = next(self.totals.versions(), None)
        self.links.retract(since=latest.batch + 1 if latest else -math.inf)
        edges = features.distinct_edges(transfers)
        self.links.append(
            edges.join(self.links.read(matching=edges), edges.columns, "left_anti"),
            batch,
        )

        sender_totals = features.sender_totals(transfers).withColumn(
            "inserted_in", F.lit(batch)
        )
        partial_totals = (
            self.totals.read(matching=features.explode_by_role(transfers))
            .unionByName(sender_totals, allowMissingColumns=True)
            .unionByName(
                features.compute_degrees(self.links.written_in(batch)),
                allowMissingColumns=True,
            )
        )
        totals = features.merge_totals(
            partial_totals, extra=[F.min("inserted_in").alias("inserted_in")]
        )
        self.totals.append(totals, batch, stamp)

    def merge_deliveries(self, transfers: DataFrame) -> int:
        """Sync with a full ledger and return its latest ``load_day``, which is merged as a separate batch.

        Each batch stores a fingerprint of the row counts and checksums of all loads up to its batch number. If a load
        has since changed, for example because it was incomplete, the affected batch and all later ones are rebuilt.
        """
        day = F.col("load_day")
        load_stats = sorted(
            transfers.groupBy(day)
            .agg(F.count("*"), checksum(*FILE_COLUMNS["transfers"]))
            .collect()
        )
        latest_day = load_stats[-1].load_day if load_stats else 0

        def fingerprint_loads(batch: int) -> str:
            return compute_fingerprint(
                *[tuple(load) for load in load_stats if load.load_day <= batch]
            )

        def is_valid(version: Version) -> bool:
            is_usable = version.batch < latest_day or (
                version.batch == latest_day and self.totals.version(latest_day - 1)
            )
            return bool(is_usable) and version.stamp == fingerprint_loads(version.batch)

        last_merged = next(
            (version.batch for version in self.totals.versions() if is_valid(version)),
            -math.inf,
        )
        self.totals.retract(since=last_merged + 1)
        for batch in (latest_day - 1, latest_day):
            if last_merged < batch:
                days = [
                    load.load_day
                    for load in load_stats
                    if last_merged < load.load_day <= batch
                ]
                self.merge(
                    transfers.where(day.between(min(days, default=batch), batch)),
                    batch,
                    fingerprint_loads(batch),
                )
                last_merged = batch
        return latest_day

    def features(
        self, through: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return each sender's features, with the batches that inserted them and last updated the account."""
        totals = self.totals.read(through, matching)
        nullable_features = features.features_from_totals(
            totals, keep=["inserted_in", "updated_in"]
        )
        return features.zero_fill(nullable_features).select(
            "acct", *FEATURES, "inserted_in", "updated_in"
        )
