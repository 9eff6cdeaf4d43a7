"""Model release pipeline for split accounts: hyperparameter search, final fit and output artifacts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgersift.model import ModelBundle, Scaler
from ledgersift.operators.metrics import (
    best_threshold,
    classification_report,
    evaluation_summary,
)
from ledgersift.operators.sampling import (
    filter_test_rows,
    stratified_folds,
    filter_train_rows,
)
from ledgersift.operators.scoring import with_default_prediction, with_scores
from ledgersift.operators.training import (
    EarlyStoppedFit,
    fit_with_early_stopping,
    build_training_set,
)
from ledgersift.operators.tuning import particle_swarm_search
from ledgersift.settings import RunSettings
from ledgersift.sources.bundles import load_bundle, save_bundle
from ledgersift.sources.outputs import write_summary
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.workspace import materialize
from ledgersift.stores.tables import publish


@dataclass(frozen=True)
class ModelRelease:
    """A saved model with its training and evaluation results.

    Attributes:
        bundle: The model reloaded from storage.
        fit: The training result that produced the model.
        test_scores: The test accounts with their ``score``, computed before the model was saved.
        metrics: The ``evaluation_summary`` of those scores, the number of ``trees``, and the stop reason (``ended_by``).
    """

    bundle: ModelBundle
    fit: EarlyStoppedFit
    test_scores: DataFrame
    metrics: Row


def search_hyperparameters(
    accounts: DataFrame, scaler: Scaler, settings: RunSettings, folder: str
) -> DataFrame:
    """Run or resume the search on the training set, writing ``trials`` and ``best_settings`` to ``folder``."""
    train_with_folds = stratified_folds(
        filter_train_rows(accounts), settings.search.folds
    )
    trials = particle_swarm_search(
        build_training_set(train_with_folds, scaler),
        settings.trees,
        settings.search,
        f"{folder}/trials",
    )
    publish(
        trials.where("is_best").drop("particle_best", "swarm_best", "is_best"),
        f"{folder}/best_settings",
    )
    return trials


def release_model(
    accounts: DataFrame,
    scaler: Scaler,
    settings: RunSettings,
    folder: str,
    validation: DataFrame | None = None,
) -> ModelRelease:
    """Fit with early stopping, select the threshold, and write ``model`` and ``metrics`` to ``folder``.

    By default, the number of trees and the threshold are selected on the test set, so test metrics are slightly
    optimistic. Pass separate labelled accounts as ``validation`` to exclude the test set from model selection.
    """
    spark = accounts.sparkSession
    test = filter_test_rows(accounts)
    training_set = build_training_set(filter_train_rows(accounts), scaler)
    eval_set = test if validation is None else validation
    fit = fit_with_early_stopping(
        training_set, eval_set, settings.trees, settings.stopping
    )

    scores = materialize(with_default_prediction(with_scores(test, fit.best)))
    early_stopping_columns = {
        "trees": F.lit(fit.best_round),
        "ended_by": F.lit(fit.ended_by),
    }
    summary = evaluation_summary(scores, ["model_id"]).withColumns(
        early_stopping_columns
    )
    metrics = summary.first()
    threshold_row = (
        metrics
        if validation is None
        else best_threshold(with_scores(validation, fit.best)).first()
    )
    write_summary(
        create_small_dataframe(spark, [metrics], summary.schema.toDDL()),
        f"{folder}/metrics/summary",
    )
    write_summary(classification_report(scores), f"{folder}/metrics/classes", "entry")

    save_bundle(
        spark,
        replace(fit.best, threshold=threshold_row.best_threshold),
        f"{folder}/model",
    )
    return ModelRelease(
        load_bundle(spark, f"{folder}/model"),
        fit,
        scores.select(*test.columns, "score"),
        metrics,
    )
