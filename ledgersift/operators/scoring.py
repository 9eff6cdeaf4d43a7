"""Score accounts and scoring requests with model bundles.

An account may appear in the requests any number of times. Requests are therefore aggregated by account,
joined and scored once, and then expanded back to one row per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.amounts import finite_or_null
from ledgersift.functions.statistics import sigmoid
from ledgersift.functions.trees import margin
from ledgersift.model import DEFAULT_THRESHOLD, ModelBundle, Scaler
from ledgersift.operators.checks import (
    require_no_missing_values,
    require_non_empty,
    require_unique_accounts,
)
from ledgersift.operators.features import zero_fill
from ledgersift.operators.preprocessing import preprocess
from ledgersift.operators.skew import repeat_rows
from ledgersift.schemas import FEATURES
from ledgersift.sources.workspace import materialize


def with_scores(accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``model_id``, ``margin``, ``score`` and ``prediction``, using the bundle's decision threshold."""
    return with_scores_per_model(accounts, [bundle])


def with_scores_per_model(
    accounts: DataFrame, bundles: Sequence[ModelBundle]
) -> DataFrame:
    """Apply ``with_scores`` for several bundles in one pass, returning one row per account and bundle."""
    model_outputs = [
        F.struct(
            F.lit(bundle.model_id).cast("long").alias("model_id"),
            margin(bundle).alias("margin"),
            F.lit(bundle.threshold).alias("threshold"),
        )
        for bundle in bundles
    ]
    return (
        accounts.select("*", F.inline(F.array(*model_outputs)))
        .withColumn("score", sigmoid("margin"))
        .withColumn("prediction", F.expr("int(score >= threshold)"))
        .drop("threshold")
    )


def with_default_prediction(
    scored: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Set ``output_col`` to the prediction at the default threshold: 1 for a score above 0.5."""
    return scored.withColumn(
        output_col, (F.col("score") > DEFAULT_THRESHOLD).cast("int")
    )


def get_requested_accounts(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null accounts in the scoring requests."""
    return requests.where("acct IS NOT NULL").select("acct").distinct()


def count_requests(requests: DataFrame) -> DataFrame:
    """Return one row per requested ``acct``, including null, with its request count in ``copies``."""
    return requests.groupBy("acct").agg(F.count("*").alias("copies"))


def attach_features(accounts: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``known`` and the raw features to distinct accounts, zero-filling those with no sent transfers."""
    return zero_fill(_join_features(accounts, features))


def lookup_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return the ``attach_features`` columns for every request row, preserving duplicates."""
    return repeat_rows(attach_features(count_requests(requests), features), "copies")


def score_request_rows(
    requests: DataFrame, features: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Return ``acct``, ``known``, ``model_id``, ``score`` and ``label`` for every request row."""
    return _score_and_expand_requests(
        attach_features(count_requests(requests), features), bundle
    )


def validate_and_score_requests(
    requests: DataFrame, features: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Score like ``score_request_rows``, but fail on empty input, duplicate feature keys or NaN model inputs."""
    require_non_empty(requests, "the score list")
    require_unique_accounts(features)
    request_features = materialize(attach_features(count_requests(requests), features))
    require_no_missing_values(
        preprocess(request_features, bundle.scaler), bundle.features
    )
    return _score_and_expand_requests(request_features, bundle)


def build_input_report(
    requests: DataFrame, nullable_features: DataFrame, scaler: Scaler
) -> DataFrame:
    """Count, per feature, the requests with an unknown account, a null value or a non-finite model input."""
    request_features = _join_features(count_requests(requests), nullable_features)
    null_flags = {
        f"{name}_undefined": F.expr(f"known AND {name} IS NULL") for name in FEATURES
    }
    inputs = preprocess(zero_fill(request_features.withColumns(null_flags)), scaler)
    flagged = inputs.withColumns(
        {f"{name}_bad": finite_or_null(name).isNull() for name in FEATURES}
    )
    feature_stats = [
        f"""struct('{name}' AS feature,
                   zeroifnull(sum(copies)) AS requests,
                   zeroifnull(sum(copies) FILTER (WHERE NOT known)) AS unknown_accounts,
                   zeroifnull(sum(copies) FILTER (WHERE {name}_undefined)) AS undefined_values,
                   zeroifnull(sum(copies) FILTER (WHERE {name}_bad)) AS bad_inputs)"""
        for name in FEATURES
    ]
    report = flagged.selectExpr(
        f"array({', '.join(feature_stats)}) AS report"
    ).selectExpr("inline(report)")
    return report.withColumn("passed", F.expr("requests > 0 AND bad_inputs = 0"))


def compare_versions(accounts: DataFrame, bundles: Sequence[ModelBundle]) -> DataFrame:
    """Cross-tabulate each older bundle's predictions against those of the latest (highest ``model_id``)."""
    *older, current = sorted(bundles, key=lambda bundle: bundle.model_id)
    scored = with_scores(accounts, current).selectExpr(
        *FEATURES, "score AS new_score", "prediction AS new_label"
    )
    return (
        with_scores_per_model(scored, older or [current])
        .where(F.col("model_id") != current.model_id)
        .groupBy("model_id", F.col("prediction").alias("old_label"), "new_label")
        .agg(
            F.count("*").alias("accounts"),
            F.avg("score").alias("mean_old_score"),
            F.avg("new_score").alias("mean_new_score"),
        )
    )


def _join_features(accounts: DataFrame, features: DataFrame) -> DataFrame:
    joined = accounts.join(
        features.selectExpr("acct", "true AS known", *FEATURES), "acct", "left"
    )
    return joined.fillna(False, subset=["known"])


def _score_and_expand_requests(
    request_features: DataFrame, bundle: ModelBundle
) -> DataFrame:
    scored = with_scores(request_features, bundle).withColumnRenamed(
        "prediction", "label"
    )
    return repeat_rows(
        scored.select("acct", "known", "model_id", "score", "label", "copies"), "copies"
    )
