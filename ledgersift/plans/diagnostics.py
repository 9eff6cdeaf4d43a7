"""Jobs for feature profiling, monitoring and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import diagnostics, profiles
from ledgersift.operators.history import period_features
from ledgersift.operators.sampling import filter_train_rows
from ledgersift.plans.common import DataFolder, resolve_output_folder
from ledgersift.sources.outputs import (
    create_run_folder,
    write_diagnosis,
    write_parquet_tables,
    write_profiles,
)
from ledgersift.sources.tables import read_table
from ledgersift.sources.workspace import materialize


def diagnose_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each feature's skewness, class separation, SHAP rank and drift, and write a summary and reports.

    Returns one row per feature. ``suggestion`` is 'transform', 'remove', 'keep', 'overfit_risk' or 'neutral',
    based on ``DiagnosticThresholds``.
    """
    data = DataFolder(spark, data_dir)
    diagnosis = materialize(
        diagnostics.diagnose_features(data.split_features(), data.current_model())
    )
    write_diagnosis(
        diagnosis,
        f"{create_run_folder(spark, resolve_output_folder(spark, output_dir))}/diagnosis",
    )
    return diagnosis


def write_feature_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feature's histogram, per-class box plot statistics and train/test densities to a run folder.

    Returns the written values as chart points. Histogram points hold the lower bin edges and counts. Box plot
    points hold the whiskers and quartiles in ``x``, with outlier counts in ``y`` at the two whiskers.
    """
    folder = (
        f"{create_run_folder(spark, resolve_output_folder(spark, output_dir))}/evidence"
    )
    tables = write_parquet_tables(
        profiles.compute_feature_distributions(
            DataFolder(spark, data_dir).split_features()
        ),
        folder,
    )
    box_points_expr = """stack(5, 1, whisker_low, outliers_low, 2, q1, NULL, 3, median, NULL, 4, q3, NULL,
                      5, whisker_high, outliers_high)"""
    return (
        tables["density"]
        .selectExpr(
            "feature",
            "'density' AS chart",
            "split AS series",
            "point",
            "x",
            "density AS y",
        )
        .union(
            tables["histogram"].selectExpr(
                "feature", "'histogram'", "'train'", "bin", "bin_low", "accounts"
            )
        )
        .union(
            tables["box"].selectExpr(
                "feature", "'box'", "string(label)", box_points_expr
            )
        )
    )


def monitor_account_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write joint and marginal histograms of the amount, time and network features.

    Returns one row per monitored feature pair and non-empty cell of a 50x50 grid, with the count in ``accounts``.
    """
    histograms = materialize(
        profiles.compute_joint_histograms(
            materialize(DataFolder(spark, data_dir).features())
        )
    )
    write_profiles(
        histograms,
        f"{create_run_folder(spark, resolve_output_folder(spark, output_dir))}/monitoring",
    )
    return histograms.drop("profile")


def feature_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each feature on the training split."""
    return diagnostics.feature_skewness(_load_training_features(spark, data_dir))


def class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's median between flagged and unflagged senders in the training split.

    A ``median_diff_ratio`` near 0 means the feature's median does not separate the two classes.
    """
    return diagnostics.class_medians(_load_training_features(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature for distribution drift between the training and test splits.

    ``ks_stat`` is the exact Kolmogorov-Smirnov statistic. A small ``ks_pvalue`` suggests an unrepresentative split.
    """
    return diagnostics.ks_drift(
        DataFolder(spark, data_dir).split_features(), "split", ("train", "test")
    )


def period_drift(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Test for drift between the last ``days`` days and the previous period, which signals a need to retrain.

    Features are computed separately from each period's transfers and compared as in ``ks_drift``.
    """
    features_by_period = period_features(read_table(spark, data_dir, "transfers"), days)
    return diagnostics.ks_drift(features_by_period, "period", ("earlier", "recent"))


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's histogram on the training split, using 50 equal-width bins."""
    return profiles.compute_histograms(_load_training_features(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate per feature and split, for overlay plots.

    Each curve has 200 (``x``, ``density``) points.
    """
    return profiles.estimate_densities(
        DataFolder(spark, data_dir).split_features(), ["split"]
    )


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per feature and class on the training split."""
    return profiles.compute_box_stats(
        _load_training_features(spark, data_dir), ["label"]
    )


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count senders by exact out-degree and in-degree, since a few hubs would distort equal-width bins."""
    return profiles.compute_degree_distribution(DataFolder(spark, data_dir).features())


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_train_rows(DataFolder(spark, data_dir).split_features())
