"""Jobs that explain saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import explanation
from ledgersift.operators.sampling import filter_train_rows
from ledgersift.plans.common import DataFolder
from ledgersift.sources.tables import read_table


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean split gain.

    Returns one row per model and feature used in a split.
    """
    return explanation.gain_importance(
        explanation.tree_nodes(read_table(spark, data_dir, "saved_models"))
    )


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's SHAP values, in log-odds, for each sender in the training split.

    Returns one row per sender and feature. ``phi`` is the exact SHAP value; a sender's values plus
    ``base_value`` sum to the margin.
    """
    data = DataFolder(spark, data_dir)
    attributions = explanation.compute_attributions(
        filter_train_rows(data.split_features()), data.current_model()
    )
    return attributions.select("acct", "feature", "phi", "base_value")


def attribution_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current model's features by mean absolute SHAP value on the training split."""
    data = DataFolder(spark, data_dir)
    return explanation.rank_feature_importance(
        filter_train_rows(data.split_features()), data.current_model()
    )


def review_queue(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return the highest-scoring senders without an alert, each with its top contributing feature.

    ``risk_rank`` starts at 1. ``top_feature`` has the largest SHAP value, ``top_phi``, and ``top_value`` is
    its raw feature value.
    """
    data = DataFolder(spark, data_dir)
    return explanation.build_review_queue(
        data.features(), data.table("alerts"), data.current_model(), size
    )
