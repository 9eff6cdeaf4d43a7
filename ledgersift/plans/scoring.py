"""Jobs that score accounts with saved models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgersift.model import ModelBundle
from ledgersift.operators import scoring
from ledgersift.operators.checks import require_non_empty
from ledgersift.operators.features import account_features
from ledgersift.plans.common import DataFolder, resolve_output_folder
from ledgersift.sources.bundles import load_bundle
from ledgersift.sources.inputs import read_input, require_inputs
from ledgersift.sources.outputs import create_run_folder, write_predictions
from ledgersift.sources.tables import table_path
from ledgersift.sources.workspace import keeps_only_result, materialize


@dataclass(frozen=True)
class ScoringRun:
    """The output folder and predictions (one per request) of a scoring run."""

    folder: str
    predictions: DataFrame


def run_scoring(
    spark: SparkSession,
    transfers_path: str,
    score_list_path: str,
    model_path: str,
    output_dir: str,
    threshold: float | None = None,
) -> ScoringRun:
    """Classify a score list with a saved model bundle and write the results to a new run folder.

    Inputs are CSV or Parquet. ``threshold`` overrides the threshold saved with the model.
    """
    require_inputs(
        spark,
        transfers=transfers_path,
        score_list=score_list_path,
        saved_models=model_path,
    )
    bundle = load_bundle(spark, model_path)
    folder = create_run_folder(spark, output_dir)
    if threshold is not None:
        bundle = replace(bundle, threshold=threshold)
    requests = require_non_empty(
        read_input(spark, score_list_path, "score_list", f"{folder}/quarantine"),
        "the score list",
    )
    return ScoringRun(
        folder,
        score_to_file(
            requests, stored_features(spark, transfers_path, folder), bundle, folder
        ),
    )


@keeps_only_result
def stored_features(
    spark: SparkSession, transfers_path: str, run_folder: str
) -> DataFrame:
    """Materialize a run's account features, then release the ledger-sized intermediate tables from CSV parsing."""
    return account_features(
        read_input(spark, transfers_path, "transfers", f"{run_folder}/quarantine")
    )


def score_to_file(
    requests: DataFrame, features: DataFrame, bundle: ModelBundle, folder: str
) -> DataFrame:
    """Validate the inputs, score every request, and write ``predictions`` under ``folder``."""
    predictions = materialize(
        scoring.validate_and_score_requests(requests, features, bundle)
    )
    write_predictions(predictions, f"{folder}/predictions")
    return predictions


def score_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every request with the current model and write the predictions file.

    ``label`` uses the model's saved threshold; ``default_label`` uses a threshold of 0.5.
    """
    paths = [
        table_path(data_dir, name)
        for name in ("transfers", "score_list", "saved_models")
    ]
    predictions = run_scoring(
        spark, *paths, resolve_output_folder(spark, output_dir)
    ).predictions
    return scoring.with_default_prediction(
        predictions.select("acct", "score", "label"), "default_label"
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sender with every saved model.

    ``margin`` is in log-odds, ``score`` is its probability, and ``prediction`` uses the model's own threshold.
    """
    data = DataFolder(spark, data_dir)
    scored = scoring.with_scores_per_model(data.features(), data.models())
    return scored.select("model_id", "acct", "margin", "score", "prediction")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested accounts on which each older model agrees or disagrees with the current model.

    Returns one row per older model and pair of ``old_label`` and ``new_label``. Duplicate requests are counted once.
    """
    data = DataFolder(spark, data_dir)
    requested_accounts = scoring.attach_features(
        scoring.get_requested_accounts(data.table("score_list")), data.features()
    )
    return scoring.compare_versions(requested_accounts, data.models())
