"""Test reports and signals against hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from ledgersift.model import FeatureScale, ModelBundle, TreeNode
from ledgersift.operators import components, effectiveness, profiles
from ledgersift.operators.rules import RULES
from ledgersift.plans import behaviour, explanation, quality
from ledgersift.schemas import FEATURES
from tests.made_up import model_row, write_tables
from tests.support import assert_same_rows

SCORED_SCHEMA = "label int, score double"


def test_rule_effectiveness(table):
    flags = [
        (1, 1, 1, 0, 0, 0),
        (1, 2, 1, 1, 0, 0),
        (0, 1, 1, 0, 0, 0),
        (0, 1, 0, 0, 1, 0),
    ]
    metrics_df = effectiveness.rule_effectiveness(
        table(flags, f"label int, rules_hit int, {' int, '.join(RULES)} int")
    )
    expected = [(3, 2, 1, 2 / 3, 1.0, 4 / 3), (1, 1, 0, 1.0, 0.5, 2.0)]
    expected += [(1, 0, 0, 0.0, 0.0, 0.0), (0, 0, 0, None, 0.0, None)]
    assert_same_rows(
        metrics_df, [(rule, *metrics) for rule, metrics in zip(RULES, expected)]
    )


def test_score_calibration(table):
    bins_df = effectiveness.calibration(
        table([(0, 0.0), (1, 0.05), (0, 0.5), (1, 0.95), (1, 1.0)], SCORED_SCHEMA)
    )
    assert_same_rows(
        bins_df, [(1, 2, 0.025, 0.5), (6, 1, 0.5, 0.0), (10, 2, 0.975, 1.0)]
    )


def test_cumulative_gains_includes_all_accounts_tied_at_cutoff(table):
    scored_df = table([(1, 0.9), (0, 0.6), (1, 0.6), (1, 0.1)], SCORED_SCHEMA)
    expected = [(0.25, 0.9, 1, 1, 1.0, 1 / 3), (0.5, 0.6, 3, 2, 2 / 3, 2 / 3)]
    assert_same_rows(
        effectiveness.cumulative_gains(scored_df, shares=[0.25, 0.5]), expected
    )


def test_alert_lead_time(table):
    predictions = [("A", 30, 0), ("A", 60, 1), ("A", 90, 1), ("B", 90, 1)]
    snapshots_df = table(predictions, "acct string, snapshot_day int, prediction int")
    alerts_df = table(
        [("A", 99), ("A", 70), ("B", 80), ("C", 5), ("D", None)],
        "acct string, alert_day int",
    )
    expected = [("A", 70, 60, 10), ("B", 80, 90, -10), ("C", 5, None, None)]
    assert_same_rows(effectiveness.warning_lead(snapshots_df, alerts_df), expected)


def test_histogram_includes_empty_bins_and_max_value(table):
    bins_df = profiles.compute_histograms(
        table(zip([0.0, 1.0, 4.0, 6.0, 6.0]), "x double"), ["x"], bins=3
    )
    assert_same_rows(
        bins_df, [("x", 1, 0.0, 2.0, 2), ("x", 2, 2.0, 4.0, 0), ("x", 3, 4.0, 6.0, 3)]
    )


def test_kernel_density_of_two_values(table):
    bandwidth = math.sqrt(2) * 2**-0.2
    kernel_peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    tail_density = (
        kernel_peak * (math.exp(-4.5) + math.exp(-((3 + 2 / bandwidth) ** 2) / 2)) / 2
    )
    values_df = table([("a", -1.0), ("a", 1.0), ("b", 7.0)], "side string, v double")
    density_df = profiles.estimate_densities(values_df, ["side"], ["v"], points=3)
    expected = [
        (-1 - 3 * bandwidth, tail_density),
        (0.0, kernel_peak * math.exp(-0.5 / bandwidth**2)),
        (1 + 3 * bandwidth, tail_density),
    ]
    assert_same_rows(
        density_df.select("point", "x", "density"),
        [(point, *row) for point, row in enumerate(expected)],
    )


def test_box_whiskers_end_at_most_extreme_values_within_fences(table):
    values_df = table(
        [(0, float(value)) for value in (-9, 1, 4, 5, 6, 7, 8, 14, 15)],
        "label int, x double",
    )
    assert_same_rows(
        profiles.compute_box_stats(values_df, ["label"], ["x"]),
        [("x", 0, 9, 4.0, 6.0, 8.0, 1.0, 14.0, 1, 1)],
    )


def test_review_queue_excludes_alerted_accounts_and_reports_top_feature(
    spark, tmp_path
):
    leaves = [
        TreeNode(1, node_id, *[None] * 5, value, cover)
        for node_id, value, cover in ((1, -1, 3), (2, 3, 1))
    ]
    scaler = tuple(FeatureScale(name, 0.0, 0.0, 1.0) for name in FEATURES)
    model = ModelBundle(
        scaler, (TreeNode(1, 0, "txn_amt_max", 100.0, 1, 2, 1.0, None, 4.0), *leaves)
    )
    transfers = [
        (account, "shop", amount)
        for account, amount in zip("ABCD", (900.0, 200.0, 100.0, 5.0))
    ]
    data_dir = write_tables(
        tmp_path, transfers=transfers, alerts=[("A",)], saved_models=[model_row(model)]
    )
    high_score = 1 / (1 + math.exp(-3))
    low_score = 1 / (1 + math.exp(1))
    expected = [
        ("B", 1, high_score, "txn_amt_max", 3.0, 200.0),
        ("C", 2, high_score, "txn_amt_max", 3.0, 100.0),
    ]
    assert_same_rows(
        explanation.review_queue(spark, data_dir),
        [*expected, ("D", 3, low_score, "in_degree", 0.0, 0.0)],
    )


def test_suspicious_groups_only_use_edges_between_suspicious_accounts(table):
    transfers = [("B", "A", 1.25), ("B", "A", 1.25), ("C", "B", None)]
    transfers += [("C", "x", 7.0), ("x", "D", 7.0), ("D", "D", 7.0)]
    alerts_df = table(zip("AAD"), "acct string")
    predicted_df = table(zip("BC"), "acct string")
    groups_df = components.suspicious_groups(table(transfers), alerts_df, predicted_df)
    assert_same_rows(groups_df, [("A", 3, 1, 3, 2.5)])


@pytest.mark.parametrize(
    ("job", "transfers", "expected"),
    [
        (
            behaviour.amount_patterns,
            list(
                zip(
                    "AAABBCD",
                    "xxxxxxx",
                    (1.0, -2.0, 4.0, 500_000.0, 2.0, 500_001.0, math.nan),
                )
            ),
            [
                ("A", -2.0, 0.0, "small_frequent"),
                ("B", 2.0, 0.0, "other"),
                ("C", 500_001.0, 1.0, "large_rare"),
            ]
            + [("D", None, None, "other")],
        ),
        (
            behaviour.rolling_activity,
            [("A", None, None, day) for day in (1, 1, 7, 8, 30, 31, None)],
            [
                ("A", 1, 2, 2, 2),
                ("A", 7, 1, 3, 3),
                ("A", 8, 1, 2, 4),
                ("A", 30, 1, 1, 5),
                ("A", 31, 1, 2, 4),
            ],
        ),
        (
            quality.ledger_quality_report,
            [("A", "B", 1.0, 1, "9:5:3", None, day) for day in (2, 2, 3)]
            + [(None, None, math.inf, None, "24:0:0", None, 3)],
            [(2, 2, 0, 0, 0, 0, 0, 0, 1), (3, 2, 1, 1, 1, 1, 1, 1, 1)],
        ),
    ],
)
def test_ledger_reports(spark, tmp_path, job, transfers, expected):
    assert_same_rows(job(spark, write_tables(tmp_path, transfers=transfers)), expected)
