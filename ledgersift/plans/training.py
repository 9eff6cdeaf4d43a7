"""Classifier training jobs. The default settings take hours to run; see ``ledgersift.quick`` for faster versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.statistics import sigmoid
from ledgersift.functions.trees import margin
from ledgersift.operators import explanation
from ledgersift.operators.features import account_features, with_label
from ledgersift.operators.history import get_max_day
from ledgersift.operators.metrics import auc_and_log_loss
from ledgersift.operators.preprocessing import fit_preprocessor, fit_scaler
from ledgersift.operators.rules import RULES, rule_flags
from ledgersift.operators.sampling import (
    filter_test_rows,
    stratified_folds,
    filter_train_rows,
)
from ledgersift.operators.scoring import with_scores
from ledgersift.operators.training import (
    FittedModel,
    fit,
    fit_with_early_stopping,
    build_training_set,
)
from ledgersift.operators.tuning import cross_validate
from ledgersift.plans.common import DataFolder, resolve_output_folder
from ledgersift.plans.release import release_model, search_hyperparameters
from ledgersift.schemas import FEATURES
from ledgersift.settings import RunSettings
from ledgersift.sources.bundles import bundle_to_table, get_current_bundle
from ledgersift.sources.outputs import create_run_folder
from ledgersift.sources.workspace import keeps_only_result, materialize
from ledgersift.stores.tables import publish, compute_fingerprint


def train_classifier(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Fit class-weighted boosted trees on the training senders and score every sender.

    ``score`` is the probability of label 1 under balanced classes, and ``prediction`` is 1 when it exceeds 0.5.
    """
    accounts = DataFolder(spark, data_dir).split_features()
    model = _fit_classifier(filter_train_rows(accounts), settings)
    return model.score(accounts).select("acct", "label", "split", "score", "prediction")


def early_stopping_fit(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Train until the test loss stops improving and return the validation curve used to select the number of trees.

    Returns one row per boosting round until training stops. ``is_best`` marks the last tree kept in the model.
    """
    accounts = DataFolder(spark, data_dir).split_features()
    train_df = filter_train_rows(accounts)
    stopping = settings.stopping
    training_set = build_training_set(train_df, fit_scaler(train_df))
    curve = fit_with_early_stopping(
        training_set, filter_test_rows(accounts), settings.trees, stopping
    ).curve()
    return curve.withColumns(
        {"patience": F.lit(stopping.patience), "max_rounds": F.lit(stopping.max_rounds)}
    )


def cross_validated_auc(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Cross-validate one set of hyperparameters and return the out-of-fold scores.

    Returns one row per training sender with its ``fold``, ``score``, that fold's ``fold_auc`` and the ``mean_auc``.
    """
    train_df = filter_train_rows(DataFolder(spark, data_dir).split_features())
    num_folds = settings.search.folds
    training_set = build_training_set(
        stratified_folds(train_df, num_folds), fit_scaler(train_df)
    )
    scored, mean_auc = cross_validate(training_set, settings.trees, num_folds)
    return scored.withColumn("mean_auc", F.lit(mean_auc).cast("double"))


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Tune hyperparameters to maximize cross-validated AUC. Reusing an ``output_dir`` resumes the search.

    Returns one row per particle swarm trial with its hyperparameters and ``auc``; ``is_best`` marks the best trial.
    """
    accounts = DataFolder(spark, data_dir).split_features()
    search_dir = f"{resolve_output_folder(spark, output_dir)}/search"
    return search_hyperparameters(
        accounts, fit_scaler(filter_train_rows(accounts)), settings, search_dir
    )


def train_model_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Fit and save the final model, and score the test senders both before saving and after reloading.

    ``reloaded_score`` equals ``score`` if the bundle round-trips correctly. ``prediction`` uses the saved
    ``threshold``, and ``trees`` is the number of trees selected by early stopping.
    """
    accounts = DataFolder(spark, data_dir).split_features()
    run_dir = create_run_folder(spark, resolve_output_folder(spark, output_dir))
    release = release_model(
        accounts, fit_preprocessor(filter_train_rows(accounts)), settings, run_dir
    )
    bundle = release.bundle
    return with_scores(
        release.test_scores.withColumnRenamed("score", "fitted_score"), bundle
    ).select(
        "acct",
        "label",
        F.col("fitted_score").alias("score"),
        F.col("score").alias("reloaded_score"),
        "prediction",
        F.lit(bundle.threshold).alias("threshold"),
        F.lit(bundle.trees).alias("trees"),
    )


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Train a candidate model and promote it only if it outperforms the current model on the test set.

    The saved models are copied to ``<output_dir>/models``, with the candidate added as the next version if its AUC is
    strictly higher. The decision is recorded in ``promotion``. Each table is published atomically, and a rerun with
    the same outcome rewrites neither. Returns one row per test sender, scored by the current model, the candidate,
    and the serving model reloaded from the published copy.
    """
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    accounts = data.split_features()
    saved_models = data.models()
    scaler = fit_preprocessor(filter_train_rows(accounts))
    release = release_model(
        accounts, scaler, settings, create_run_folder(spark, folder)
    )
    current = saved_models[-1]
    candidate = replace(release.bundle, model_id=saved_models[-1].model_id + 1)
    scored = materialize(
        release.test_scores.withColumn("current_score", sigmoid(margin(current)))
    )
    current_auc = (
        auc_and_log_loss(scored.selectExpr("label", "current_score AS score"))
        .first()
        .auc
    )
    promoted = current_auc is not None and release.metrics.auc > current_auc

    models_df = data.table("saved_models")
    if promoted:
        models_df = models_df.unionByName(bundle_to_table(spark, candidate))
    fingerprint = compute_fingerprint(saved_models, promoted and candidate)
    serving = get_current_bundle(
        publish(models_df, f"{folder}/models", stamp=fingerprint), f"{folder}/models"
    )
    decision = {
        "current_auc": F.lit(current_auc).cast("double"),
        "candidate_auc": F.lit(release.metrics.auc).cast("double"),
        "promoted": F.lit(promoted),
        "serving_model_id": F.lit(serving.model_id).cast("long"),
    }
    audit_df = spark.range(1).withColumns(decision).drop("id")
    publish(
        audit_df,
        f"{folder}/promotion",
        stamp=compute_fingerprint(fingerprint, current_auc, release.metrics.auc),
    )
    compared = scored.withColumns(
        {**decision, "serving_score": sigmoid(margin(serving))}
    )
    return compared.selectExpr(
        "acct",
        "label",
        "current_score",
        "score AS candidate_score",
        *decision,
        "serving_score",
    )


def trained_tree_nodes(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Train a classifier and return all its splits and leaves, with each feature's mean gain, for auditing."""
    bundle = _fit_classifier(
        filter_train_rows(DataFolder(spark, data_dir).split_features()), settings
    ).to_bundle(spark)
    nodes = explanation.with_feature_gain(
        explanation.tree_nodes(bundle_to_table(spark, bundle))
    )
    return nodes.select(
        "tree",
        "node",
        "feature",
        "cut",
        "left_node",
        "right_node",
        "gain",
        "feature_gain",
        "leaf_value",
        "cover",
    )


def explain_trained_model(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Train a classifier and attribute each training sender's log-odds to its features.

    Returns one row per sender and feature. ``base_value`` and a sender's Shapley values ``phi`` sum to its ``margin``.
    """
    train_df = filter_train_rows(DataFolder(spark, data_dir).split_features())
    return explanation.compute_attributions(
        train_df, _fit_classifier(train_df, settings).to_bundle(spark)
    )


def retrain_on_top_features(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    count: int = 5,
) -> DataFrame:
    """Retrain on the current model's top ``count`` features by SHAP importance and score the test senders."""
    data = DataFolder(spark, data_dir)
    accounts = data.split_features()
    train_df = filter_train_rows(accounts)
    ranking = explanation.rank_feature_importance(
        train_df, data.current_model()
    ).orderBy("shap_rank")
    top_features = [row.feature for row in ranking.take(count)]
    scored = _fit_classifier(train_df, settings, top_features).score(
        filter_test_rows(accounts)
    )
    return scored.select(
        "acct", "label", F.lit(",".join(top_features)).alias("kept_features"), "score"
    )


@keeps_only_result
def hybrid_rule_model(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Train on both the features and the screening rule flags, and return each score with the rules that fired."""
    data = DataFolder(spark, data_dir)
    accounts = data.split_features()
    # Exclude alerts on test senders, which would leak test labels into their neighbours' features.
    usable_alerts = (
        data.table("alerts")
        .select("acct")
        .distinct()
        .join(filter_test_rows(accounts), "acct", "left_anti")
    )
    features_df = materialize(
        accounts.join(rule_flags(data.table("transfers"), usable_alerts), "acct")
    )
    model = _fit_classifier(filter_train_rows(features_df), settings, FEATURES + RULES)
    return model.score(features_df).select(
        "acct", "label", "split", *RULES, "score", "prediction"
    )


def future_alert_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    days: int = 30,
) -> DataFrame:
    """Train on the data as of ``days`` before the latest load day and backtest the scores against later alerts.

    Returns one row per sender with no alert as of the cutoff; ``later_flagged`` is 1 if it received one afterwards.
    Alerts with a null ``alert_day`` cannot be compared with the cutoff and are excluded.
    """
    data = DataFolder(spark, data_dir)
    transfers = data.table("transfers")
    alerts = data.table("alerts")
    cutoff_day = get_max_day(transfers, "load_day") - days
    features_df = account_features(transfers.where(F.col("load_day") <= cutoff_day))
    train_df = materialize(
        with_label(features_df, alerts.where(F.col("alert_day") <= cutoff_day))
    )
    scored = (
        _fit_classifier(train_df, settings)
        .score(train_df.where("label = 0"))
        .select("acct", "score")
    )
    return with_label(
        scored, alerts.where(F.col("alert_day") > cutoff_day), "later_flagged"
    )


def _fit_classifier(
    train_df: DataFrame, settings: RunSettings, features: Sequence[str] = FEATURES
) -> FittedModel:
    return fit(
        build_training_set(train_df, fit_scaler(train_df, features)), settings.trees
    )
