"""Imputation, standardisation and skew-reducing transforms, fitted on the training accounts.

MLlib's ``Imputer`` and ``StandardScaler`` are not used: the first does not interpolate its median and
the second divides by the sample rather than the population standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.statistics import sample_skewness, signed_log1p
from ledgersift.functions.trees import scaled_input
from ledgersift.model import FeatureScale, Scaler
from ledgersift.operators.ordering import exact_quantiles
from ledgersift.operators.reshaping import unpivot_features
from ledgersift.schemas import FEATURES
from ledgersift.sources.tables import create_small_dataframe

# Features whose absolute skewness exceeds this threshold should be transformed.
SKEWNESS_THRESHOLD = 2.0


def compute_feature_medians(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Compute the exact median of each feature, omitting features that are entirely null."""
    medians = exact_quantiles(
        unpivot_features(train, features), ["feature"], {"median": 0.5}
    )
    return {row.feature: row.median for row in medians.collect()}


def impute(
    accounts: DataFrame,
    medians: Mapping[str, float],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fill nulls with each feature's median (0 if it has none) and count the filled values in ``imputed``."""
    null_count = F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in features))
    imputed_cols = {
        name: F.coalesce(name, F.lit(medians.get(name, 0.0))) for name in features
    }
    return accounts.withColumns({**imputed_cols, "imputed": null_count})


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit each feature's mean and population standard deviation (scale 1 if constant), leaving medians unset."""
    moments = train.selectExpr(
        *[
            f"array(avg(`{name}`), if(min(`{name}`) = max(`{name}`), 1D, stddev_pop(`{name}`)))"
            for name in features
        ]
    ).first()
    return tuple(
        FeatureScale(name, None, mean, scale)
        for name, (mean, scale) in zip(features, moments)
    )


def fit_preprocessor(train: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Compute the imputation medians, then fit the scaler on the imputed values."""
    medians = compute_feature_medians(train, features)
    scaler = fit_scaler(impute(train, medians, features), features)
    return tuple(entry._replace(median=medians.get(entry.feature)) for entry in scaler)


def preprocess(accounts: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the raw feature columns with the scaled model inputs."""
    return accounts.withColumns(
        {entry.feature: scaled_input(entry) for entry in scaler}
    )


def scaler_to_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Convert the scaler's statistics to a DataFrame with one row per feature."""
    return create_small_dataframe(
        spark, scaler, "feature string, median double, mean double, scale double"
    )


def scaler_from_table(statistics: DataFrame) -> Scaler:
    """Load a scaler from a table produced by ``scaler_to_table``."""
    return tuple(
        map(FeatureScale._make, statistics.select(*FeatureScale._fields).collect())
    )


def find_skewed_features(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    threshold: float = SKEWNESS_THRESHOLD,
) -> list[str]:
    """Return the features whose absolute skewness exceeds ``threshold``."""
    skews = train.agg(*[sample_skewness(name) for name in features]).first()
    return [
        name
        for name, skew in zip(features, skews)
        if skew is not None and abs(skew) > threshold
    ]


def log_transform(accounts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply a signed log1p transform to the given features, preserving sign, order and zeros."""
    return accounts.withColumns({name: signed_log1p(name) for name in features})
