"""Sketch-based approximations of expensive statistics. Each needs one pass and one small shuffle.

For the AUC and the drift distance, each distribution is approximated by 2,000 equally weighted points: its
quantiles at the midpoints of 2,000 equal-probability bins. With the sketch's rank error of 1/10,000, the
approximate and exact CDFs differ by at most 0.00035 everywhere, regardless of ties or outliers.
A statistic comparing two such distributions has an error of at most 0.0007.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.operators.features import explode_by_role
from ledgersift.operators.metrics import AUC
from ledgersift.operators.ordering import SKETCH_ACCURACY
from ledgersift.operators.profiles import QUARTILES
from ledgersift.operators.reshaping import unpivot_features, add_missing_features
from ledgersift.schemas import FEATURES

_QUANTILE_POINTS = 2_000
# 2^13 registers give a standard error of 1.2%. At low cardinality, the sketch stores a short exact list.
_REGISTER_BITS = 13


def approx_degrees(transfers: DataFrame) -> DataFrame:
    """Estimate each account's distinct recipient and sender counts with HyperLogLog."""
    edge_hash = F.expr(
        "if(from_acct IS NULL OR to_acct IS NULL, NULL, xxhash64(from_acct, to_acct))"
    )
    sketches = (
        explode_by_role(transfers.withColumn("link", edge_hash), keep=["link"])
        .groupBy("acct")
        .agg(
            F.expr(
                f"hll_sketch_agg(if(sends, link, NULL), {_REGISTER_BITS}) AS out_degree"
            ),
            F.expr(
                f"hll_sketch_agg(if(sends, NULL, link), {_REGISTER_BITS}) AS in_degree"
            ),
        )
    )
    # An unmerged sketch's estimate depends on update order. A self-union makes it depend only on the registers.
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(F.hll_union(name, name))
            for name in sketches.columns[1:]
        }
    )


def approx_quartiles(
    accounts: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate each feature's quartiles per group, within a rank error of 1/10,000."""
    statistics = (
        unpivot_features(accounts, features, by)
        .groupBy("feature", *by)
        .agg(
            F.count("value").alias("accounts"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), SKETCH_ACCURACY
            ).alias("quartiles"),
        )
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return statistics.selectExpr("feature", *by, "accounts", *quartile_exprs)


def approx_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact class counts and the approximate ROC AUC for each group."""
    points = _merge_quantile_points(
        scored.selectExpr(*by, "label", "score AS value"), by
    )
    return (
        points.groupBy(*by)
        .agg(
            F.max("positive_rows").alias("positive_rows"),
            F.max("negative_rows").alias("negative_rows"),
            F.expr(AUC),
        )
        .withColumnsRenamed(
            {"positive_rows": "positives", "negative_rows": "negatives"}
        )
    )


def approx_drift(
    train: DataFrame, requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return both sample sizes and the approximate Kolmogorov-Smirnov statistic for each feature."""
    combined = train.selectExpr("1 AS label", *features).unionByName(
        requests.selectExpr("0 AS label", *features)
    )
    statistics = (
        _merge_quantile_points(
            unpivot_features(combined, features, ["label"]), ["feature"]
        )
        .groupBy("feature")
        .agg(
            F.max("positive_rows").alias("n_train"),
            F.max("negative_rows").alias("n_requests"),
            F.expr(
                f"max(abs(positives_so_far - negatives_so_far)) / {_QUANTILE_POINTS} AS ks_stat"
            ),
        )
        .withColumn(
            "ks_stat", F.expr("if(n_train > 0 AND n_requests > 0, ks_stat, NULL)")
        )
    )
    return add_missing_features(statistics, features).fillna(
        0, subset=["n_train", "n_requests"]
    )


def _merge_quantile_points(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge both labels' quantile points, with running counts by descending ``value``; at most 4,000 rows per group."""
    probabilities = ", ".join(
        f"{(index + 0.5) / _QUANTILE_POINTS}D" for index in range(_QUANTILE_POINTS)
    )
    sketches = df.groupBy(*by, "label").agg(
        F.expr("count(value) AS size"),
        F.expr(
            f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY}) AS points"
        ),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("value"))
    return (
        sketches.repartition(*by)
        .withColumn("value", F.explode_outer("points"))
        .groupBy(*by, "value")
        .agg(
            F.expr("count_if(label = 1 AND value IS NOT NULL) AS positives"),
            F.expr("count_if(label = 0 AND value IS NOT NULL) AS negatives"),
            F.expr("max(if(label = 1, size, 0)) AS positive_rows"),
            F.expr("max(if(label = 0, size, 0)) AS negative_rows"),
        )
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(window)
                for name in ("positives", "negatives")
            }
        )
    )
