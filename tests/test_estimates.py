"""Tests that each approximation stays within its documented error bound of the exact value."""

from __future__ import annotations

import numpy as np
import pytest

from ledgersift.operators.estimates import approx_auc, approx_degrees, approx_drift
from ledgersift.plans import estimates
from ledgersift.plans.features_sql import (
    ACCOUNT_DEGREES,
    LABEL_ACCOUNTS,
    LOOKUP_FEATURES,
)
from ledgersift.plans.preparation_sql import TRAINING_VALUES
from ledgersift.plans.scoring_sql import SAVED_MODEL_SCORES
from tests.support import assert_same_rows, auc, query_duckdb

PAIR_ERROR = 0.001


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def ks_distance(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    points = np.concatenate([sample_a, sample_b])
    cdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_approx_degrees_within_error_bound(spark, data_dir):
    exact_pdf = query_duckdb(data_dir, ACCOUNT_DEGREES).set_index("acct").sort_index()
    approx_pdf = (
        estimates.approx_account_degrees(spark, data_dir)
        .toPandas()
        .set_index("acct")
        .sort_index()
    )
    assert ((approx_pdf == 0) == (exact_pdf == 0)).all(axis=None)
    assert ((approx_pdf - exact_pdf).abs() <= np.maximum(1, 0.05 * exact_pdf)).all(
        axis=None
    )


def test_approx_hub_degree_is_invariant_to_duplicates_and_partitioning(spark):
    edges_df = spark.range(60_000).selectExpr(
        "'hub' AS from_acct", "string(id) AS to_acct"
    )
    baseline_degree, degree_with_duplicates = (
        approx_degrees(df).where("acct = 'hub'").first().out_degree
        for df in (
            edges_df.coalesce(1),
            edges_df.union(edges_df).union(edges_df).repartition(5),
        )
    )
    assert baseline_degree == degree_with_duplicates == pytest.approx(60_000, rel=0.05)


def test_approx_quartiles_within_rank_error_bound(spark, data_dir):
    groups = query_duckdb(data_dir, TRAINING_VALUES).groupby(["feature", "label"]).value
    approx_rows = estimates.approx_class_quartiles(spark, data_dir).collect()
    assert len(approx_rows) == groups.ngroups
    for row in approx_rows:
        values = groups.get_group((row.feature, row.label)).to_numpy()
        assert row.accounts == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            is_tied = np.isclose(values, estimate, rtol=1e-9, atol=0)
            assert ((values < estimate) & ~is_tied).sum() <= (quantile + 0.001) * len(
                values
            ) + 1
            assert ((values < estimate) | is_tied).sum() >= (quantile - 0.001) * len(
                values
            ) - 1


def test_approx_auc_of_saved_models_within_error_bound(spark, data_dir):
    scores_pdf = query_duckdb(
        data_dir, f"FROM ({SAVED_MODEL_SCORES}) JOIN ({LABEL_ACCOUNTS}) USING (acct)"
    )
    approx_rows = estimates.approx_roc_auc(spark, data_dir).collect()
    assert len(approx_rows) == scores_pdf.model_id.nunique()
    for row in approx_rows:
        model_scores_pdf = scores_pdf[scores_pdf.model_id == row.model_id]
        assert (row.positives, row.negatives) == (
            model_scores_pdf.label.sum(),
            (1 - model_scores_pdf.label).sum(),
        )
        assert row.auc == pytest.approx(
            auc(model_scores_pdf.label, model_scores_pdf.score), abs=PAIR_ERROR
        )


def test_approx_auc_handles_clustered_and_tied_scores(table):
    rng = np.random.default_rng(8)
    labels = (rng.random(30_000) < 0.1).astype(int)
    raw_scores = rng.normal(labels, 1)
    cases = {"crowded": 1 - 1e-9 * np.exp(-raw_scores), "tied": (raw_scores > 1) / 2}
    rows = [
        (name, *pair)
        for name, scores in cases.items()
        for pair in zip(labels.tolist(), scores.tolist())
    ]
    scored_df = table(
        [*rows, ("one label", 0, 0.5)], "name string, label int, score double"
    )
    expected = {
        name: pytest.approx(auc(labels, scores), abs=PAIR_ERROR)
        for name, scores in cases.items()
    }
    assert {row.name: row.auc for row in approx_auc(scored_df, ["name"]).collect()} == {
        **expected,
        "one label": None,
    }


def test_approx_score_list_drift_within_error_bound(spark, data_dir):
    train_groups = query_duckdb(data_dir, TRAINING_VALUES).groupby("feature").value
    requests_pdf = query_duckdb(data_dir, LOOKUP_FEATURES)
    approx_rows = estimates.approx_score_list_drift(spark, data_dir).collect()
    assert len(approx_rows) == 8
    for row in approx_rows:
        samples = [
            sample.to_numpy(float).round(7)
            for sample in (
                train_groups.get_group(row.feature),
                requests_pdf[row.feature],
            )
        ]
        assert [row.n_train, row.n_requests] == [len(sample) for sample in samples]
        assert row.ks_stat == pytest.approx(ks_distance(*samples), abs=PAIR_ERROR)


def test_approx_drift_is_null_for_empty_score_list(table):
    assert_same_rows(
        approx_drift(table([(1.0,)], "x double"), table([], "x double"), ["x"]),
        [("x", 1, 0, None)],
    )
