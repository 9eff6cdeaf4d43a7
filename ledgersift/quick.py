"""Training jobs preconfigured with ``settings.QUICK_SETTINGS``, for exploring a data directory in seconds.

Training hits the tree limit long before it converges, so these models are not suitable for release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans import full_run, training
from ledgersift.settings import QUICK_SETTINGS


def train_and_score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with four search trials and at most 20 trees."""
    return full_run.train_and_score_accounts(spark, data_dir, settings=QUICK_SETTINGS)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-tree model and score every sender."""
    return training.train_classifier(spark, data_dir, settings=QUICK_SETTINGS)


def early_stopping_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation curve for at most 20 boosting rounds."""
    return training.early_stopping_fit(spark, data_dir, settings=QUICK_SETTINGS)


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a 12-tree model and return the out-of-fold scores."""
    return training.cross_validated_auc(spark, data_dir, settings=QUICK_SETTINGS)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hyperparameter search of four trials with 5 trees each."""
    return training.tune_classifier(spark, data_dir, settings=QUICK_SETTINGS)


def train_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model bundle with at most 20 trees."""
    return training.train_model_bundle(spark, data_dir, settings=QUICK_SETTINGS)


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate with at most 20 trees and promote it if it outperforms the current model."""
    return training.retrain_and_promote_model(spark, data_dir, settings=QUICK_SETTINGS)


def trained_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-tree model and return its splits and leaves."""
    return training.trained_tree_nodes(spark, data_dir, settings=QUICK_SETTINGS)


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-tree model and return its Shapley values."""
    return training.explain_trained_model(spark, data_dir, settings=QUICK_SETTINGS)


def retrain_on_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-tree model on the five most important features and score the test senders."""
    return training.retrain_on_top_features(spark, data_dir, settings=QUICK_SETTINGS)


def hybrid_rule_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-tree model on features and rule flags, and return its scores."""
    return training.hybrid_rule_model(spark, data_dir, settings=QUICK_SETTINGS)


def future_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-tree model as of 30 days before the latest load day and backtest it against later alerts."""
    return training.future_alert_backtest(spark, data_dir, settings=QUICK_SETTINGS)
