"""Per-feature diagnostics for skewness, class separation and drift."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.statistics import kolmogorov_pvalue, sample_skewness
from ledgersift.model import ModelBundle
from ledgersift.operators.explanation import rank_feature_importance
from ledgersift.operators.ordering import exact_quantiles, running_totals
from ledgersift.operators.preprocessing import SKEWNESS_THRESHOLD
from ledgersift.operators.reshaping import unpivot_features, add_missing_features
from ledgersift.operators.sampling import filter_train_rows
from ledgersift.schemas import FEATURES

# Round before the drift test so that values differing only by floating-point summation order count as ties.
_DRIFT_DECIMALS = 6


@dataclass(frozen=True)
class DiagnosticThresholds:
    """Thresholds that determine the suggested action for a feature."""

    skew_limit: float = SKEWNESS_THRESHOLD
    least_separation: float = 0.05
    weak_rank: int = 10
    strong_rank: int = 5
    drift_level: float = 0.01

    def suggestion(self) -> Column:
        """Return the suggestion of the first matching rule. A rule never matches on a null statistic."""
        rank = F.col("shap_rank")
        pvalue = F.col("ks_pvalue")
        return (
            F.when(F.abs("skewness") > self.skew_limit, "transform")
            .when(
                (F.col("median_diff_ratio") < self.least_separation)
                & (rank > self.weak_rank),
                "remove",
            )
            .when((rank <= self.strong_rank) & (pvalue >= self.drift_level), "keep")
            .when(pvalue < self.drift_level, "overfit_risk")
            .otherwise("neutral")
        )


def feature_skewness(
    accounts: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the bias-adjusted skewness of each feature."""
    statistics = (
        unpivot_features(accounts, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("accounts"),
            sample_skewness("value").alias("skewness"),
        )
    )
    return add_missing_features(statistics, features).fillna(0, subset=["accounts"])


def class_medians(accounts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's exact class medians and their absolute difference relative to the label 0 median."""
    medians = exact_quantiles(
        unpivot_features(accounts, features, ["label"]),
        ["feature", "label"],
        {"median": 0.5},
    )
    pivoted = medians.groupBy("feature").agg(
        F.expr("max(median) FILTER (WHERE label = 1) AS median_pos"),
        F.expr("max(median) FILTER (WHERE label = 0) AS median_neg"),
    )
    ratio = F.expr("abs(median_pos - median_neg) / (abs(median_neg) + 1e-6)")
    return add_missing_features(pivoted, features).withColumn(
        "median_diff_ratio", ratio
    )


def ks_drift(
    accounts: DataFrame,
    group_col: str,
    groups: tuple[str, str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test per feature between two ``groups`` in ``group_col``.

    The result has the sample sizes ``n_<group>``, ``ks_stat`` and ``ks_pvalue``; the last two are null if
    either group is empty.
    """
    n1_col, n2_col = (f"n_{group}" for group in groups)
    counts = (
        unpivot_features(accounts, features, [group_col])
        .groupBy("feature", F.round("value", _DRIFT_DECIMALS).alias("value"))
        .agg(
            *[
                F.count_if(F.col(group_col) == group).alias(f"n_{group}")
                for group in groups
            ]
        )
    )
    cdf_distance = f"abs(try_divide({n1_col}_so_far, {n1_col}_total) - try_divide({n2_col}_so_far, {n2_col}_total))"
    statistics = (
        running_totals(counts, ["feature"], F.asc("value"), [n1_col, n2_col])
        .groupBy("feature")
        .agg(
            F.sum(n1_col).alias(n1_col),
            F.sum(n2_col).alias(n2_col),
            F.expr(f"max({cdf_distance}) AS ks_stat"),
        )
    )
    return (
        add_missing_features(statistics, features)
        .fillna(0, subset=[n1_col, n2_col])
        .withColumn(
            "ks_pvalue",
            kolmogorov_pvalue(F.col("ks_stat"), F.col(n1_col), F.col(n2_col)),
        )
    )


def with_recommendations(
    statistics: DataFrame, thresholds: DiagnosticThresholds = DiagnosticThresholds()
) -> DataFrame:
    """Derive each feature's ``suggestion`` from its unrounded statistics, then round them and add a ``report``."""
    report = F.concat_ws(
        "\n",
        F.format_string("Feature: %s", "feature"),
        _report_line("Skewness", "%.2f", F.col("skewness")),
        _report_line(
            "Distance between class medians", "%.2f%%", F.col("median_diff_ratio") * 100
        ),
        _report_line("Attribution rank", "%d", F.col("shap_rank")),
        _report_line("Train/test drift p-value", "%.4f", F.col("ks_pvalue")),
        F.format_string("Suggestion: %s", "suggestion"),
    )
    return statistics.withColumn("suggestion", thresholds.suggestion()).select(
        "feature",
        F.round("skewness", 2).alias("skewness"),
        F.round("median_diff_ratio", 4).alias("median_diff_ratio"),
        "shap_rank",
        F.round("ks_pvalue", 4).alias("ks_pvalue"),
        "suggestion",
        report.alias("report"),
    )


def diagnose_features(
    accounts: DataFrame,
    bundle: ModelBundle,
    thresholds: DiagnosticThresholds = DiagnosticThresholds(),
) -> DataFrame:
    """Return diagnostics and a suggestion per model feature. ``accounts`` must have ``label`` and ``split``."""
    train = filter_train_rows(accounts)
    features = bundle.features
    statistics = (
        rank_feature_importance(train, bundle)
        .join(feature_skewness(train, features), "feature")
        .join(class_medians(train, features), "feature")
        .join(ks_drift(accounts, "split", ("train", "test"), features), "feature")
    )
    return with_recommendations(statistics, thresholds)


def _report_line(title: str, fmt: str, value: Column) -> Column:
    return F.when(value.isNull(), f"{title}: undefined").otherwise(
        F.format_string(f"{title}: {fmt}", value)
    )
