"""Aggregate tables for distribution plots. Output size is bounded regardless of the number of accounts.

Most operators compute ranges or quartiles first and count in a second scan, so pass a materialized table. ``by``
lists low-cardinality columns, such as the label or the split; one row per feature and group is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.statistics import equal_width_bin
from ledgersift.operators.ordering import exact_quantiles
from ledgersift.operators.reshaping import unpivot_features
from ledgersift.operators.sampling import filter_train_rows
from ledgersift.schemas import FEATURES
from ledgersift.sources.tables import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Feature pairs to monitor. Pairing a feature with itself gives its marginal distribution.
MONITORED_PAIRS = {
    "amount": (
        ("txn_amt_mean", "txn_amt_mean"),
        ("txn_amt_mean", "txn_amt_max"),
        ("txn_amt_mean", "txn_amt_std"),
        ("txn_amt_max", "txn_amt_max"),
        ("txn_amt_max", "txn_amt_std"),
        ("txn_amt_std", "txn_amt_std"),
    ),
    "time": (("txn_per_day", "night_ratio"),),
    "network": (
        ("out_degree", "out_degree"),
        ("out_degree", "in_degree"),
        ("in_degree", "in_degree"),
    ),
}

# Densities below this floor, before dividing by the bandwidth, are reported as 0.
_DENSITY_FLOOR = 1e-12
# At 12 bandwidths the kernel is 5e-32, too small to affect any double above the density floor.
_KERNEL_CUTOFF = 12
_FENCE_TOLERANCE = 1e-9


def compute_feature_ranges(
    accounts: DataFrame, features: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the minimum and maximum of each feature."""
    ranges = accounts.selectExpr(
        *[f"array(double(min(`{name}`)), double(max(`{name}`)))" for name in features]
    )
    return {name: tuple(bounds) for name, bounds in zip(features, ranges.first())}


def compute_histograms(
    accounts: DataFrame, features: Sequence[str] = FEATURES, bins: int = 50
) -> DataFrame:
    """Count accounts in equal-width bins for each feature, including empty bins."""
    ranges = compute_feature_ranges(accounts, features)
    binned = accounts.select(
        *[equal_width_bin(name, *ranges[name], bins).alias(name) for name in features]
    )
    counts = (
        binned.unpivot([], None, "feature", "bin").groupBy("feature", "bin").count()
    )
    range_rows = [(name, *bounds) for name, bounds in ranges.items()]
    return (
        create_small_dataframe(
            accounts.sparkSession, range_rows, "feature string, low double, high double"
        )
        .withColumn("bin", F.expr(f"explode(sequence(1, {bins}))"))
        .join(counts, ["feature", "bin"], "left")
        .selectExpr(
            "feature",
            "bin",
            f"low + (bin - 1) * (high - low) / {bins} AS bin_low",
            f"low + bin * (high - low) / {bins} AS bin_high",
            "zeroifnull(count) AS accounts",
        )
    )


def compute_joint_histograms(accounts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of accounts for each monitored feature pair, omitting empty cells."""
    ranges = compute_feature_ranges(accounts, FEATURES)
    binned = accounts.select(
        *[equal_width_bin(name, *ranges[name], bins).alias(name) for name in FEATURES]
    )
    cells = [
        f"struct('{profile}' AS profile, '{x}' AS x_feature, '{y}' AS y_feature, {x} AS x_bin, {y} AS y_bin)"
        for profile, pairs in MONITORED_PAIRS.items()
        for x, y in pairs
    ]
    return (
        binned.selectExpr(f"inline(array({', '.join(cells)}))")
        .groupBy("profile", "x_feature", "y_feature", "x_bin", "y_bin")
        .agg(F.count("*").alias("accounts"))
    )


def compute_degree_distribution(accounts: DataFrame) -> DataFrame:
    """Compute the unbinned joint distribution of out-degree and in-degree, with both marginal counts on each row.

    A graph with E edges has at most about sqrt(2E) distinct degrees, which bounds the size of both windows.
    """
    joint = accounts.groupBy("out_degree", "in_degree").agg(
        F.count("*").alias("accounts")
    )
    return joint.withColumns(
        {
            f"{side}_accounts": F.sum("accounts").over(
                Window.partitionBy(f"{side}_degree")
            )
            for side in ("out", "in")
        }
    )


def estimate_densities(
    accounts: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    points: int = 200,
) -> DataFrame:
    """Estimate Gaussian kernel densities using Scott's rule, on a grid extending three bandwidths past the data.

    Each value contributes only to grid points within the kernel cutoff. Groups with fewer than two
    distinct values have no usable bandwidth and are omitted.
    """
    keys = ["feature", *by]
    values = unpivot_features(accounts, features, by)
    group_stats = values.groupBy(*keys).agg(
        F.expr("count(value) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("stddev_samp(value) * pow(count(value), -0.2D) AS bandwidth"),
    )
    grid_params = group_stats.where("low < high").selectExpr(
        *keys,
        "size",
        "bandwidth",
        "low - 3 * bandwidth AS start",
        f"(high - low + 6 * bandwidth) / {points - 1} AS step",
    )
    # Collect once (one row per feature and group) so both joins see the same floating-point rounding.
    grids = accounts.sparkSession.createDataFrame(
        grid_params.toArrow(), grid_params.schema
    )

    first_point = f"int(greatest(floor((value - {_KERNEL_CUTOFF} * bandwidth - start) / step), 0))"
    last_point = f"int(least(ceil((value + {_KERNEL_CUTOFF} * bandwidth - start) / step), {points - 1}))"
    kernel_sums = (
        values.join(F.broadcast(grids), keys)
        .withColumn("point", F.expr(f"explode(sequence({first_point}, {last_point}))"))
        .groupBy(*keys, "point")
        .agg(
            F.expr(
                "sum(exp(-pow((start + point * step - value) / bandwidth, 2) / 2)) AS mass"
            )
        )
    )
    return (
        grids.withColumn("point", F.expr(f"explode(sequence(0, {points - 1}))"))
        .join(kernel_sums, [*keys, "point"], "left")
        .withColumn("height", F.expr("mass / size / sqrt(2 * pi())"))
        .selectExpr(
            *keys,
            "point",
            "start + point * step AS x",
            f"if(height >= {_DENSITY_FLOOR}, height / bandwidth, 0D) AS density",
            "bandwidth",
        )
    )


def compute_feature_distributions(accounts: DataFrame) -> dict[str, DataFrame]:
    """Build the ``histogram``, ``box`` and ``density`` diagnostic tables from accounts with a ``split`` column."""
    train = filter_train_rows(accounts)
    return {
        "histogram": compute_histograms(train),
        "box": compute_box_stats(train, ["label"]),
        "density": estimate_densities(accounts, ["split"]),
    }


def compute_box_stats(
    accounts: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact quartiles, whiskers at the most extreme values within 1.5 IQR of the box, and outlier counts."""
    keys = ["feature", *by]
    values = unpivot_features(accounts, features, by)
    with_outlier_flags = values.join(
        F.broadcast(exact_quantiles(values, keys, QUARTILES)), keys
    ).selectExpr(
        "*",
        f"value < q1 - 1.5D * (q3 - q1) - {_FENCE_TOLERANCE} AS below",
        f"value > q3 + 1.5D * (q3 - q1) + {_FENCE_TOLERANCE} AS above",
    )
    return with_outlier_flags.groupBy(*keys).agg(
        F.expr("count(value) AS accounts"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.expr("least(min(value) FILTER (WHERE NOT below), max(q1)) AS whisker_low"),
        F.expr(
            "greatest(max(value) FILTER (WHERE NOT above), max(q3)) AS whisker_high"
        ),
        F.expr("count_if(below) AS outliers_low"),
        F.expr("count_if(above) AS outliers_high"),
    )
