"""Save and load model bundles as Parquet, one row per bundle, using the ``saved_models`` schema."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.errors import MissingInputError
from ledgersift.model import FeatureScale, ModelBundle, TreeNode
from ledgersift.schemas import TABLES
from ledgersift.sources import filesystem
from ledgersift.sources.tables import create_small_dataframe


def bundle_to_table(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    """Convert the bundle to a single-row DataFrame with the ``saved_models`` schema."""
    scaler = [entry._asdict() for entry in bundle.scaler]
    nodes = [node._asdict() for node in bundle.nodes]
    row = (
        bundle.model_id,
        datetime.now(UTC),
        bundle.threshold,
        bundle.base_margin,
        scaler,
        nodes,
    )
    return create_small_dataframe(spark, [row], TABLES["saved_models"])


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    """Write the bundle's preprocessor, trees and threshold to a new directory."""
    bundle_to_table(spark, bundle).write.parquet(path)


def promote_bundle(spark: SparkSession, bundle: ModelBundle, models_path: str) -> int:
    """Append the bundle to the saved models as the current version and return its new ``model_id``."""
    max_model_id = None
    if filesystem.exists(spark, models_path):
        max_model_id = (
            _read_saved_models(spark, models_path).agg(F.max("model_id")).first()[0]
        )
    promoted = replace(bundle, model_id=(max_model_id or 0) + 1)
    bundle_to_table(spark, promoted).write.parquet(models_path, mode="append")
    return promoted.model_id


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the current bundle (highest ``model_id``) from ``path``."""
    return get_current_bundle(_read_saved_models(spark, path), path)


def get_current_bundle(models_df: DataFrame, source: str) -> ModelBundle:
    """Return the bundle with the highest ``model_id``. ``source`` identifies the table in error messages."""
    return _collect_bundles(
        models_df.drop("saved_at").orderBy(F.desc("model_id")).limit(1), source
    )[0]


def load_bundles(spark: SparkSession, path: str) -> list[ModelBundle]:
    """Load all bundles from ``path``, oldest first."""
    return sorted(
        _collect_bundles(_read_saved_models(spark, path), path),
        key=lambda bundle: bundle.model_id,
    )


def _read_saved_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLES["saved_models"]).parquet(path).drop("saved_at")


def _collect_bundles(models_df: DataFrame, path: str) -> list[ModelBundle]:
    bundles = [
        ModelBundle(
            scaler=tuple(map(FeatureScale._make, row.scaler)),
            nodes=tuple(map(TreeNode._make, row.nodes)),
            base_margin=row.base_margin,
            threshold=row.threshold,
            model_id=row.model_id,
        )
        for row in models_df.collect()
    ]
    if not bundles:
        raise MissingInputError(f"no saved model in {path}")
    return bundles
