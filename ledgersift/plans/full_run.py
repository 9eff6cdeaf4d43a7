"""End-to-end pipeline: tune, train and save a classifier on transfers and alerts, then apply it to the score list."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.concurrency import run_concurrently
from ledgersift.operators.checks import require_non_empty, require_unique_accounts
from ledgersift.operators.diagnostics import diagnose_features
from ledgersift.operators.explanation import gain_importance, tree_nodes
from ledgersift.operators.features import with_label
from ledgersift.operators.preprocessing import fit_preprocessor
from ledgersift.operators.profiles import (
    compute_feature_distributions,
    compute_joint_histograms,
)
from ledgersift.operators.sampling import stratified_split, filter_train_rows
from ledgersift.operators.tuning import best_settings
from ledgersift.plans.common import resolve_output_folder
from ledgersift.plans.release import ModelRelease, release_model, search_hyperparameters
from ledgersift.plans.scoring import score_to_file, stored_features
from ledgersift.settings import RunSettings
from ledgersift.sources import outputs
from ledgersift.sources.bundles import bundle_to_table
from ledgersift.sources.inputs import read_input, require_inputs
from ledgersift.sources.tables import table_path
from ledgersift.sources.workspace import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the output folder, the released model and one prediction per request."""

    folder: str
    release: ModelRelease
    predictions: DataFrame


def run_training(
    spark: SparkSession,
    transfers_path: str,
    alerts_path: str,
    score_list_path: str,
    output_dir: str,
    settings: RunSettings = RunSettings(),
    search_dir: str | None = None,
) -> TrainingRun:
    """Tune and train a classifier, score the requested accounts and write reports.

    Inputs are CSV files or folders with headers, or Parquet. Outputs go to a new dated and numbered folder
    under ``output_dir``. To resume an interrupted run's hyperparameter search, pass that run's ``search``
    folder as ``search_dir``.
    """
    require_inputs(
        spark, transfers=transfers_path, alerts=alerts_path, score_list=score_list_path
    )
    folder = outputs.create_run_folder(spark, output_dir)
    _log.info("writing to %s", folder)
    read = partial(read_input, spark, quarantine_dir=f"{folder}/quarantine")
    requests = require_non_empty(read(score_list_path, "score_list"), "the score list")
    labelled_df = with_label(
        stored_features(spark, transfers_path, folder), read(alerts_path, "alerts")
    )
    accounts = stratified_split(require_unique_accounts(materialize(labelled_df)))
    outputs.write_profiles(compute_joint_histograms(accounts), f"{folder}/monitoring")

    scaler = fit_preprocessor(filter_train_rows(accounts))
    trials = search_hyperparameters(
        accounts, scaler, settings, search_dir or f"{folder}/search"
    )
    tuned_settings = replace(settings, trees=best_settings(trials, settings.trees))
    release = release_model(accounts, scaler, tuned_settings, folder)
    _log.info(
        "kept %d trees of %s; on the test accounts: %s",
        release.bundle.trees,
        tuned_settings.trees,
        release.metrics,
    )

    predictions, *_ = run_concurrently(
        spark,
        [
            lambda: score_to_file(requests, accounts, release.bundle, folder),
            lambda: _write_diagnosis(accounts, release, f"{folder}/diagnosis"),
            lambda: outputs.write_parquet_tables(
                compute_feature_distributions(accounts), f"{folder}/evidence"
            ),
            lambda: _write_model_reports(spark, release, f"{folder}/model_reports"),
        ],
    )
    return TrainingRun(folder, release, predictions)


def train_and_score_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline on a data folder and return predictions with the model's threshold and test AUC.

    Returns one row per request, including duplicates and nulls, with columns ``acct``, ``score``, ``label``,
    ``threshold`` and ``test_auc``.
    """
    paths = [
        table_path(data_dir, name) for name in ("transfers", "alerts", "score_list")
    ]
    run = run_training(
        spark, *paths, resolve_output_folder(spark, output_dir), settings
    )
    return run.predictions.select(
        "acct",
        "score",
        "label",
        F.lit(run.release.bundle.threshold).alias("threshold"),
        F.lit(run.release.metrics.auc).cast("double").alias("test_auc"),
    )


def _write_diagnosis(accounts: DataFrame, release: ModelRelease, folder: str) -> None:
    outputs.write_diagnosis(
        materialize(diagnose_features(accounts, release.bundle)), folder
    )


def _write_model_reports(
    spark: SparkSession, release: ModelRelease, folder: str
) -> None:
    nodes = tree_nodes(bundle_to_table(spark, release.bundle))
    outputs.write_summary(release.fit.curve(), f"{folder}/learning_curve", "round_no")
    outputs.write_summary(
        gain_importance(nodes).drop("model_id"),
        f"{folder}/gain_importance",
        "gain_rank",
    )
    outputs.write_summary(
        nodes.where("tree = 1").drop("model_id"), f"{folder}/first_tree", "node"
    )
