"""Update the account feature table incrementally from a stream of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.schemas import FEATURES, FILE_COLUMNS
from ledgersift.stores.feature_store import FeatureStore
from ledgersift.streaming.sinks import build_foreach_batch_writer


class FeatureUpdater:
    """Merges every micro-batch into a feature store.

    Exact degrees require the full edge history. It is kept in the store's Parquet tables rather than in
    streaming state, which could never be expired and would be tied to a fixed partition count.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = output_dir
        self.store = FeatureStore(spark, f"{output_dir}/features")

    def writer(self, transfers: DataFrame) -> DataStreamWriter:
        """Build a writer that merges a stream of transfers into the feature store."""
        return build_foreach_batch_writer(
            transfers.select(*FILE_COLUMNS["transfers"]), self.folder, self.store.merge
        )

    def features(self) -> DataFrame:
        """Return the eight features for every sender seen so far."""
        return self.store.features().select("acct", *FEATURES)
