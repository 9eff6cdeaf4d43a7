"""Jobs that evaluate saved models against the alert labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import metrics
from ledgersift.operators.sampling import filter_test_rows
from ledgersift.operators.scoring import (
    with_default_prediction,
    with_scores,
    with_scores_per_model,
)
from ledgersift.plans.common import DataFolder
from ledgersift.settings import StoppingSettings


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the test split and find the threshold that maximises F1.

    Returns one row per model. ``auc`` and ``log_loss`` are exact; ``accuracy`` and ``f1`` use a 0.5 threshold.
    """
    return metrics.evaluation_summary(
        _score_test_with_all_models(DataFolder(spark, data_dir)), ["model_id"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix and F1 on the test split at every candidate threshold.

    Returns 17 rows per model, from 0.10 to 0.90. ``is_best`` marks the lowest threshold with the highest F1.
    """
    return metrics.threshold_sweep(
        _score_test_with_all_models(DataFolder(spark, data_dir)), ["model_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's precision, recall and F1 on the test split at a 0.5 threshold.

    Returns five rows: the classes '0' and '1', 'accuracy', 'macro avg' and 'weighted avg'.
    """
    return metrics.classification_report(
        with_default_prediction(
            _score_test_with_current_model(DataFolder(spark, data_dir))
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's ROC curve on the test split.

    Returns one ``point`` per distinct score, numbered from the highest, with the true and false positive counts
    and rates at or above that score.
    """
    return metrics.roc_curve(
        _score_test_with_current_model(DataFolder(spark, data_dir)), ["model_id"]
    ).drop("model_id")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's AUC and log loss per boosting round on both splits to detect overfitting."""
    data = DataFolder(spark, data_dir)
    return metrics.learning_curve(
        data.split_features(), data.current_model(), ["split"]
    )


def early_stopping_round(
    spark: SparkSession, data_dir: str, patience: int = StoppingSettings.patience
) -> DataFrame:
    """Simulate early stopping on the test split to find each saved model's best boosting round.

    Returns one row per model. ``stopped`` is false if no round triggered early stopping.
    """
    data = DataFolder(spark, data_dir)
    test_df = filter_test_rows(data.split_features())
    loss_curves = reduce(
        DataFrame.union,
        [metrics.loss_curve(test_df, bundle) for bundle in data.models()],
    )
    return metrics.replay_early_stopping(loss_curves, patience)


def _score_test_with_current_model(data: DataFolder) -> DataFrame:
    return with_scores(filter_test_rows(data.split_features()), data.current_model())


def _score_test_with_all_models(data: DataFolder) -> DataFrame:
    models = data.models()
    return metrics.with_model_placeholders(
        with_scores_per_model(filter_test_rows(data.split_features()), models), models
    )
