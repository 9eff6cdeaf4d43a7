"""Maximum likelihood estimation of Box-Cox exponents for skewed features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgersift.functions.statistics import is_constant, sample_skewness
from ledgersift.operators.reshaping import unpivot_features
from ledgersift.sources.tables import create_small_dataframe

_MAX_EXPONENT = 2.0
# Each pass narrows the grid by a factor of 8, so the final step size is 1/256.
_GRID_POINTS = 17
_SEARCH_PASSES = 3
_RESULT_SCHEMA = (
    "feature string, accounts bigint, exponent double, skewness_after double"
)


def fit_box_cox(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's maximum likelihood exponent in [-2, 2] for ``1 + max(x, 0)`` and the resulting skewness.

    The likelihood is concave in the exponent, so refining the grid around its best point finds the
    maximum. Each pass is one aggregation over all features and exponents. Constant features get nulls.
    """
    if not features:
        return create_small_dataframe(train.sparkSession, [], _RESULT_SCHEMA)
    log_values = unpivot_features(train, features).selectExpr(
        "feature", "log1p(greatest(value, 0D)) AS log"
    )
    summaries = (
        log_values.groupBy("feature")
        .agg(
            F.count("*").alias("accounts"),
            F.avg("log").alias("centre"),
            is_constant("log").alias("constant"),
        )
        .collect()
    )
    log_means = {row.feature: row.centre for row in summaries if not row.constant}

    best = {name: Row(exponent=0.0, skewness=None) for name in log_means}
    radius = _MAX_EXPONENT
    for _ in range(_SEARCH_PASSES if log_means else 0):
        best = _grid_search_exponents(
            log_values,
            log_means,
            {
                name: _build_exponent_grid(row.exponent, radius)
                for name, row in best.items()
            },
        )
        radius /= _GRID_POINTS // 2

    fitted = {name: (row.exponent, row.skewness) for name, row in best.items()}
    rows = [
        (row.feature, row.accounts, *fitted.get(row.feature, (None, None)))
        for row in summaries
    ]
    return create_small_dataframe(train.sparkSession, rows, _RESULT_SCHEMA)


def _build_exponent_grid(midpoint: float, radius: float) -> list[float]:
    points = np.linspace(midpoint - radius, midpoint + radius, _GRID_POINTS)
    return points[np.abs(points) <= _MAX_EXPONENT].tolist()


def _grid_search_exponents(
    log_values: DataFrame,
    log_means: Mapping[str, float],
    grids: Mapping[str, list[float]],
) -> dict[str, Row]:
    """Select the exponent in each feature's grid that minimizes the variance of the transformed values.

    Values are first divided by their geometric mean, so minimizing the variance maximizes the likelihood.
    """
    candidates = create_small_dataframe(
        log_values.sparkSession,
        [(name, log_means[name], grid) for name, grid in grids.items()],
        "feature string, centre double, grid array<double>",
    )
    trials = (
        log_values.join(F.broadcast(candidates), "feature")
        .selectExpr("feature", "log - centre AS log", "explode(grid) AS exponent")
        .selectExpr(
            "feature",
            "exponent",
            "if(exponent = 0, log, expm1(exponent * log) / exponent) AS value",
        )
        .groupBy("feature", "exponent")
        .agg(
            F.var_pop("value").alias("variance"),
            sample_skewness("value").alias("skewness"),
        )
        .collect()
    )
    return {
        name: min(
            (row for row in trials if row.feature == name), key=lambda row: row.variance
        )
        for name in grids
    }
