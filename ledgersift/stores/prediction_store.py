"""Storage for the latest prediction of each requested account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.statistics import checksum
from ledgersift.model import ModelBundle
from ledgersift.operators.features import zero_fill
from ledgersift.operators.scoring import get_requested_accounts, with_scores
from ledgersift.schemas import FEATURES
from ledgersift.stores.feature_store import FeatureStore
from ledgersift.stores.tables import KeyedTable, compute_fingerprint

_PREDICTIONS_SCHEMA = (
    "acct string, model_id bigint, score double, label int, inputs_hash bigint"
)


class PredictionStore:
    """Predictions keyed by ``acct`` and refreshed from a feature store."""

    def __init__(self, spark: SparkSession, path: str, feature_store: FeatureStore):
        self.table = KeyedTable(spark, path, _PREDICTIONS_SCHEMA, ["acct"])
        self.features = feature_store

    def refresh(
        self, requests: DataFrame, bundle: ModelBundle, batch: int
    ) -> DataFrame:
        """Return each requested account's prediction before and after a feature batch, and its label ``movement``.

        Both snapshots use the given accounts and model, and are stored as two table versions. Nothing is written if
        the accounts, model and features are unchanged since the last refresh.
        """
        accounts = get_requested_accounts(requests)
        model_hash = compute_fingerprint(bundle)
        account_count, account_checksum = accounts.agg(
            F.count("*"), checksum("acct")
        ).first()
        fingerprint = compute_fingerprint(
            model_hash,
            account_count,
            account_checksum,
            self.features.totals.version(batch),
        )
        latest = next(self.table.versions(), None)
        version = latest.batch if latest else 0
        if not latest or latest.stamp != fingerprint:
            self.table.append(
                self._rescored(accounts, bundle, model_hash, batch - 1), version + 1
            )
            self.table.append(
                self._rescored(accounts, bundle, model_hash, batch),
                version + 2,
                fingerprint,
            )
            version += 2

        previous = self.table.read(version - 1, accounts).selectExpr(
            "acct", "score AS old_score", "label AS old_label"
        )
        return previous.join(self.table.read(version, accounts), "acct").selectExpr(
            "acct",
            "old_score",
            "score AS new_score",
            "old_label",
            "label AS new_label",
            "CASE label - old_label WHEN 1 THEN 'raised' WHEN -1 THEN 'cleared' ELSE 'same' END AS movement",
        )

    def _rescored(
        self, accounts: DataFrame, bundle: ModelBundle, model_hash: str, batch: int
    ) -> DataFrame:
        """Score the accounts whose prediction is missing or stale for this model and the features as of ``batch``."""
        inputs = zero_fill(
            accounts.join(self.features.features(batch, accounts), "acct", "left")
        )
        hashed = inputs.withColumn(
            "inputs_hash", F.xxhash64(F.lit(model_hash), *FEATURES)
        )
        stale = hashed.join(
            self.table.read(matching=accounts), ["acct", "inputs_hash"], "left_anti"
        )
        return with_scores(stale, bundle).selectExpr(
            "acct", "model_id", "score", "prediction AS label", "inputs_hash"
        )
