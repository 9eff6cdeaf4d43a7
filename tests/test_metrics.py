"""Tests for evaluation metrics and feature recommendations, using hand-computed expected values."""

from __future__ import annotations

import math
from unittest import mock

import pytest

from ledgersift.operators import metrics
from ledgersift.operators.diagnostics import ks_drift, with_recommendations
from ledgersift.operators.scoring import with_scores
from ledgersift.plans import estimates, evaluation
from ledgersift.plans.common import DataFolder
from tests.made_up import make_random_model, write_tables
from tests.support import assert_same_rows

SCORED_SCHEMA = "label int, score double"
SCORES = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.3), (0, 0.2), (0, 0.05)]


def test_evaluation_summary(table):
    expected_loss = -math.log(0.9 * 0.6 * 0.4 * 0.3 * 0.8 * 0.95) / 6
    summary_df = metrics.evaluation_summary(table(SCORES, SCORED_SCHEMA))
    assert_same_rows(
        summary_df, [(6, 3, 7.5 / 9, expected_loss, 2 / 3, 2 / 3, 0.25, 6 / 7)]
    )


def test_auc_is_null_for_single_class_and_log_loss_is_finite_for_extreme_scores(table):
    summary = metrics.evaluation_summary(
        table([(0, 0.0), (0, 1.0)], SCORED_SCHEMA)
    ).first()
    assert (summary.auc, summary.f1, summary.best_threshold, summary.best_f1) == (
        None,
        0,
        0.5,
        0,
    )
    assert summary.log_loss == pytest.approx(-math.log(1e-15) / 2, rel=1e-3)


def test_thresholds_are_inclusive_and_unrounded(table):
    sweep = {
        row.step: row
        for row in metrics.threshold_sweep(table(SCORES, SCORED_SCHEMA)).collect()
    }
    assert (sweep[2].threshold, sweep[2].fp) == (0.2, 2)
    assert (sweep[4].threshold, sweep[4].tp) == (0.30000000000000004, 2)
    assert [step for step, row in sweep.items() if row.is_best] == [3]


def test_best_threshold_falls_back_to_default_without_true_positives(table):
    low_scores_df = table([(1, 0.05), (0, 0.05)], SCORED_SCHEMA)
    assert_same_rows(metrics.best_threshold(low_scores_df), [(0.5, 0.0)])
    assert [
        row.is_best for row in metrics.threshold_sweep(low_scores_df).collect()
    ] == [False] * 17


def test_classification_report_returns_zero_for_unpredicted_class(table):
    assert_same_rows(
        metrics.classification_report(
            table([(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int")
        ),
        [
            ("0", 0.75, 1.0, 6 / 7, 3),
            ("1", 0.0, 0.0, 0.0, 1),
            ("accuracy", None, None, 0.75, 4),
            ("macro avg", 0.375, 0.5, 3 / 7, 4),
            ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
        ],
    )


def test_early_stopping(table):
    losses = {
        1: [0.6, 0.5, 0.55, 0.52, 0.4],
        2: [0.6, 0.6, 0.6],
        3: [0.6, 0.7, 0.5, 0.6],
    }
    rows = [
        (model_id, round_no, loss)
        for model_id, curve in losses.items()
        for round_no, loss in enumerate(curve, 1)
    ]
    assert_same_rows(
        metrics.replay_early_stopping(
            table(rows, "model_id int, round_no int, log_loss double"), patience=2
        ),
        [(1, 5, 2, 0.5, 4, True), (2, 3, 1, 0.6, 3, True), (3, 4, 3, 0.5, 4, False)],
    )


def test_ks_drift_statistic_and_pvalue(table):
    rows = [("old", x) for x in (1.0, 2.0, 3.0, 4.0)] + [
        ("new", x) for x in (3.0000000001, 4.0, 5.0, 6.0)
    ]
    samples_df = table(rows, "side string, x double")
    drift = ks_drift(samples_df, "side", ("old", "new"), ["x"]).first()
    assert (drift.ks_stat, drift.ks_pvalue) == (0.5, pytest.approx(0.5344, abs=1e-4))
    assert_same_rows(
        ks_drift(samples_df, "side", ("old", "absent"), ["x"]),
        [("x", 4, 0, None, None)],
    )


def test_recommendation_uses_first_matching_rule(table):
    cases = [
        ("transform", -2.001, 0.0, 11, 0.0),
        ("remove", 2.0, 0.04, 11, 0.5),
        ("keep", 0.0, 0.5, 5, 0.01),
        ("overfit_risk", 0.0, 0.5, 1, 0.009999),
        ("neutral", 0.0, 0.123456, 6, 0.5),
        ("neutral", None, None, 1, None),
    ]
    schema = "feature string, skewness double, median_diff_ratio double, shap_rank int, ks_pvalue double"
    recommendations = with_recommendations(table(cases, schema)).collect()
    assert [row.suggestion for row in recommendations] == [case[0] for case in cases]
    assert "12.35%" in recommendations[4].report
    assert recommendations[5].report.count("undefined") == 3


def test_evaluation_returns_rows_per_model_for_empty_ledger(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path)
    assert_same_rows(
        evaluation.evaluate_saved_models(spark, empty_data_dir),
        [(1, 0, 0, None, None, None, 0.0, 0.5, 0.0)],
    )
    assert_same_rows(
        evaluation.early_stopping_round(spark, empty_data_dir),
        [(1, 4, None, None, 4, False)],
    )
    assert_same_rows(estimates.approx_roc_auc(spark, empty_data_dir), [(1, 0, 0, None)])
    expected_sweep = [
        (1, step, threshold, 0, 0, 0, 0, 0.0, False)
        for step, threshold in enumerate(metrics.THRESHOLDS)
    ]
    assert_same_rows(evaluation.threshold_sweep(spark, empty_data_dir), expected_sweep)


def test_learning_curve_for_2000_trees_is_exact_and_computed_in_bounded_blocks(
    spark, odd_dir
):
    features_df = DataFolder(spark, odd_dir).split_features()
    bundle = make_random_model(2_000, depth=1)
    with mock.patch.object(
        metrics, "staged_margins", wraps=metrics.staged_margins
    ) as staged_margins_spy:
        curve = (
            metrics.learning_curve(features_df, bundle).orderBy("round_no").collect()
        )
    assert (
        max(call.args[0].trees for call in staged_margins_spy.call_args_list)
        == metrics.ROUNDS_PER_BLOCK
    )
    assert [row.round_no for row in curve] == list(range(1, 2_001))
    for num_trees in (200, 201, 2_000):
        direct_metrics_df = metrics.auc_and_log_loss(
            with_scores(features_df, bundle.first_trees(num_trees))
        )
        assert_same_rows(direct_metrics_df, [curve[num_trees - 1][1:]])
