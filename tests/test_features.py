"""Tests for account features and labels, using hand-computed expected values."""

from __future__ import annotations

import math
import statistics
from decimal import Decimal

import pytest

from ledgersift.errors import DataCheckError
from ledgersift.functions.clock import extract_hour, moment
from ledgersift.operators import checks, features
from ledgersift.operators.scoring import lookup_features
from tests.made_up import INVALID_TIMES, LEDGER_SCHEMA
from tests.support import assert_same_rows

TRANSFERS = [
    ("A", "B", 100.0, 1, "05:59:59"),
    ("A", "B", 200.0, 1, "06:00:00"),
    ("A", "C", 300.0, 4, "22:00:00"),
    ("A", "Z", None, 4, "21:59:59"),
    ("B", "A", 50.0, 2, "bad"),
    ("C", "C", 10.0, 3, "9:5:3"),
    ("C", None, 30.0, 7, "00:00:00"),
    (None, "A", 999.0, 5, "12:00:00"),
    ("D", "B", math.nan, None, None),
]
EXPECTED_FEATURES_A = (200.0, 300.0, 100.0, 3, 0.5, 1.0, 3, 1)


def test_computes_account_features_and_labels(table):
    alerts_df = table([("A",), ("A",), ("Z",), ("b",), (None,)], "acct string")
    assert_same_rows(
        features.with_label(features.account_features(table(TRANSFERS)), alerts_df),
        [
            ("A", *EXPECTED_FEATURES_A, 1),
            ("B", 50.0, 50.0, 0.0, 1, 0.0, 1.0, 1, 2, 0),
            ("C", 20.0, 30.0, math.sqrt(200), 2, 0.5, 0.4, 1, 2, 0),
            ("D", 0.0, 0.0, 0.0, 0, 0.0, 0.0, 1, 0, 0),
        ],
    )


def test_lookup_preserves_duplicates_and_zero_fills_unmatched_accounts(table):
    requests_df = table(
        [("A", 1), ("A", 0), ("Z", 1), (None, None)], "acct string, label int"
    )
    unmatched_defaults = (False, 0.0, 0.0, 0.0, 0, 0.0, 0.0, 0, 0)
    assert_same_rows(
        lookup_features(requests_df, features.account_features(table(TRANSFERS))),
        [
            ("A", True, *EXPECTED_FEATURES_A),
            ("A", True, *EXPECTED_FEATURES_A),
            ("Z", *unmatched_defaults),
            (None, *unmatched_defaults),
        ],
    )


def test_parses_only_valid_time_strings(table):
    valid_times = {"0:0:0": (0, 0), "9:5:3": (9, 32_703), "23:59:59": (23, 86_399)}
    df = table(
        [(-2, text) for text in [*valid_times, *INVALID_TIMES]],
        "txn_date int, txn_time string",
    )
    expected = [
        (text, hour, seconds - 2 * 86_400)
        for text, (hour, seconds) in valid_times.items()
    ]
    expected += [(text, None, None) for text in INVALID_TIMES]
    assert_same_rows(df.select("txn_time", extract_hour(), moment()), expected)


def test_stddev_of_equal_amounts_is_exactly_zero(table):
    stats = features.amount_stats(
        table([("A", "B", 0.1, 1, None)] * 37).repartition(5)
    ).first()
    assert (stats.txn_amt_mean, stats.txn_amt_std) == (0.1, 0.0)


def test_merged_stddev_is_numerically_stable_for_large_similar_amounts(table):
    amounts = [1e10 + cents / 100 for cents in range(0, 700, 7)]
    rows = [
        ("A", "B", amount, 1, None, math.isqrt(i))
        for i, amount in enumerate([*amounts, None])
    ]
    partial_totals_df = features.sender_totals(
        table(rows, f"{LEDGER_SCHEMA}, part int"), by=["part"]
    )
    merged_df = features.merge_totals(
        partial_totals_df.selectExpr("*", "0L AS out_degree", "0L AS in_degree")
    )
    account = features.features_from_totals(merged_df).first()
    assert account.txn_amt_std == pytest.approx(statistics.stdev(amounts), rel=1e-5)


def test_handles_extreme_dates_and_decimal_amounts(table):
    rows = [
        ("A", "B", Decimal("1.50"), -(2**31), None),
        ("A", "B", Decimal("2.50"), 2**31 - 1, None),
    ]
    account = features.account_features(
        table(rows, LEDGER_SCHEMA.replace("double", "decimal(9, 2)"))
    ).first()
    assert (account.txn_amt_mean, account.txn_per_day) == (2.0, 2 / 2**32)


def test_data_quality_checks_reject_invalid_tables(table):
    df = table([("A", 1.0), ("A", math.nan), ("B", None)], "acct string, x double")
    with pytest.raises(DataCheckError, match="'A' has 2 rows"):
        checks.require_unique_accounts(df)
    with pytest.raises(DataCheckError, match="'x': 2"):
        checks.require_no_missing_values(df, ["x"])
    with pytest.raises(DataCheckError, match="the list is empty"):
        checks.require_non_empty(df.limit(0), "the list")
