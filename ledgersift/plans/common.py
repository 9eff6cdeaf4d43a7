"""Data loading and setup helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgersift.model import ModelBundle
from ledgersift.operators.features import account_features, distinct_senders, with_label
from ledgersift.operators.sampling import stratified_split
from ledgersift.operators.scoring import with_scores_per_model
from ledgersift.sources.bundles import load_bundle, load_bundles
from ledgersift.sources.tables import read_table, table_path
from ledgersift.sources.workspace import materialize, get_shared_folder


class DataFolder:
    """Provides the input tables in a data directory and the account tables derived from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.path, name)

    def features(self) -> DataFrame:
        """Compute the eight account features for every sender."""
        return account_features(self.table("transfers"))

    def split(self, accounts: DataFrame) -> DataFrame:
        """Add ``label`` and ``split``, materializing the labelled accounts to avoid rescanning the ledger."""
        return stratified_split(materialize(with_label(accounts, self.table("alerts"))))

    def split_features(self) -> DataFrame:
        """Return every sender with its features, label and split."""
        return self.split(self.features())

    def split_senders(self) -> DataFrame:
        """Return every sender with its label and split, reading only one column of the ledger."""
        return self.split(distinct_senders(self.table("transfers")))

    def current_model(self) -> ModelBundle:
        """Load the saved bundle with the highest ``model_id``."""
        return load_bundle(self.spark, table_path(self.path, "saved_models"))

    def models(self) -> list[ModelBundle]:
        """Load all saved bundles, oldest first."""
        return load_bundles(self.spark, table_path(self.path, "saved_models"))

    def labelled_scores(self) -> DataFrame:
        """Return one row per sender and saved model, with the sender's label and the model's score."""
        return with_scores_per_model(
            with_label(self.features(), self.table("alerts")), self.models()
        )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_folder(spark)}/ledgersift/output-{uuid.uuid4().hex}"
    )
