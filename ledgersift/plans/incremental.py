"""Jobs that incrementally update stored tables from new batches. Use the same ``output_dir`` for every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators import history
from ledgersift.plans.common import DataFolder, resolve_output_folder
from ledgersift.schemas import FEATURES
from ledgersift.sources.tables import read_table
from ledgersift.stores.feature_store import FeatureStore
from ledgersift.stores.prediction_store import PredictionStore
from ledgersift.stores.tables import publish


def upsert_account_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest batch into the feature store and return each row with its merge action.

    ``merge_action`` is 'inserted' for a new sender, 'updated' for an existing one that appears in the batch, and
    'kept' otherwise. An empty store is first backfilled with all earlier batches, and a changed batch is merged again.
    """
    store = FeatureStore(spark, f"{resolve_output_folder(spark, output_dir)}/features")
    latest_load_day = store.merge_deliveries(read_table(spark, data_dir, "transfers"))
    merge_action = (
        F.when(F.col("inserted_in") == latest_load_day, "inserted")
        .when(F.col("updated_in") == latest_load_day, "updated")
        .otherwise("kept")
    )
    return store.features().select(
        "acct", *FEATURES, merge_action.alias("merge_action")
    )


def refresh_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore the score list accounts affected by the latest batch and report label changes.

    Returns one row per listed account with its old and new score and label, and the label change in ``movement``.
    Both the old and new values use the current score list and model.
    """
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    feature_store = FeatureStore(spark, f"{folder}/features")
    prediction_store = PredictionStore(spark, f"{folder}/predictions", feature_store)
    latest_load_day = feature_store.merge_deliveries(data.table("transfers"))
    return prediction_store.refresh(
        data.table("score_list"), data.current_model(), latest_load_day
    )


def feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[int] | None = None,
) -> DataFrame:
    """Write point-in-time features and labels at 30-day intervals, for backtesting without data leakage.

    If ``days`` is given, only those snapshot partitions are rebuilt; the others are left unchanged.
    """
    data = DataFolder(spark, data_dir)
    transfers = data.table("transfers")
    snapshots = history.feature_snapshots(
        transfers, days or history.get_snapshot_days(transfers)
    )
    labelled_df = history.with_label_at_snapshot(snapshots, data.table("alerts"))
    return publish(
        labelled_df,
        f"{resolve_output_folder(spark, output_dir)}/snapshots",
        partition_by="snapshot_day",
    )
