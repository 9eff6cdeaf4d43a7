"""Reshaping helpers for wide (one row per account) and long (one row per feature) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.sources.tables import create_small_dataframe


def unpivot_features(
    accounts: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per account and feature, so one pass covers all features."""
    doubles = accounts.selectExpr(
        *id_cols, *[f"double(`{name}`) AS `{name}`" for name in features]
    )
    return doubles.unpivot(list(id_cols), None, "feature", "value")


def add_missing_features(statistics: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from a table keyed by ``feature``."""
    all_features = create_small_dataframe(
        statistics.sparkSession, [(name,) for name in features], "feature string"
    )
    return all_features.join(statistics, "feature", "left")
