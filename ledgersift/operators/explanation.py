"""Model explainability: gain-based feature importance and per-account Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.trees import expected_margin, margin, shapley_values
from ledgersift.model import ModelBundle
from ledgersift.operators.features import flagged_accounts
from ledgersift.operators.scoring import with_scores


def tree_nodes(models: DataFrame) -> DataFrame:
    """Explode a table of saved models into one row per tree node (split or leaf)."""
    return models.selectExpr("model_id", "inline(nodes)")


def gain_importance(nodes: DataFrame) -> DataFrame:
    """Compute ``splits``, ``mean_gain`` and ``gain_rank`` for every feature that each model splits on."""
    rank_window = Window.partitionBy("model_id").orderBy(F.desc("mean_gain"), "feature")
    return (
        nodes.where("feature IS NOT NULL")
        .groupBy("model_id", "feature")
        .agg(F.count("*").alias("splits"), F.avg("gain").alias("mean_gain"))
        .withColumn("gain_rank", F.row_number().over(rank_window))
    )


def with_feature_gain(nodes: DataFrame) -> DataFrame:
    """Add ``feature_gain``, the mean gain of all the model's splits on the same feature."""
    return nodes.withColumn(
        "feature_gain", F.avg("gain").over(Window.partitionBy("model_id", "feature"))
    )


def compute_attributions(accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return the Shapley value ``phi`` per account and feature. Per account, ``base_value + sum(phi) = margin``."""
    attributions = accounts.withColumns(
        {"phi": shapley_values(bundle), "margin": margin(bundle)}
    )
    return attributions.select(
        "acct",
        F.expr(f"inline({_contributions_expr(bundle)})"),
        F.lit(expected_margin(bundle)).alias("base_value"),
        "margin",
    )


def rank_feature_importance(accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Rank features by mean absolute Shapley value across accounts. ``shap_rank`` starts at 1."""
    importance_exprs = [
        f"struct(-avg(abs(phi[{index}])) AS negated, '{name}' AS feature)"
        for index, name in enumerate(bundle.features)
    ]
    return (
        accounts.select(shapley_values(bundle).alias("phi"))
        .selectExpr(f"sort_array(array({', '.join(importance_exprs)})) AS ranking")
        .selectExpr("posexplode(ranking) AS (place, mean)")
        .selectExpr(
            "mean.feature",
            "abs(mean.negated) AS mean_abs_phi",
            "place + 1 AS shap_rank",
        )
    )


def build_review_queue(
    accounts: DataFrame, alerts: DataFrame, bundle: ModelBundle, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` highest-scoring accounts without an alert, each with its top contributing feature.

    Each task keeps only its local top N, and Shapley values are computed only for the final selection.
    """
    risk_order = [F.desc("score"), F.asc("acct")]
    unflagged = accounts.join(flagged_accounts(alerts), "acct", "left_anti")
    top_accounts = with_scores(unflagged, bundle).orderBy(*risk_order).limit(top_n)
    top_feature_expr = f"array_min(transform({_contributions_expr(bundle)}, c -> struct(-c.phi AS negated, c))).c"
    return (
        top_accounts.withColumn(
            "risk_rank",
            F.row_number().over(Window.partitionBy("model_id").orderBy(*risk_order)),
        )
        .withColumn("phi", shapley_values(bundle))
        .withColumn("top", F.expr(top_feature_expr))
        .select("acct", "risk_rank", "score", "top.feature", "top.phi", "top.raw_value")
        .withColumnsRenamed(
            {"feature": "top_feature", "phi": "top_phi", "raw_value": "top_value"}
        )
    )


def _contributions_expr(bundle: ModelBundle) -> str:
    """Build a SQL array expression that pairs each element of ``phi`` with its feature name and raw value."""
    struct_exprs = [
        f"struct('{name}' AS feature, double(`{name}`) AS raw_value, phi[{index}] AS phi)"
        for index, name in enumerate(bundle.features)
    ]
    return f"array({', '.join(struct_exprs)})"
