"""Boundary tests for behaviour signals and screening rules, using hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from ledgersift.operators import habits, timeline
from ledgersift.operators.rules import RuleThresholds, rule_flags
from ledgersift.plans import behaviour
from tests.made_up import write_tables
from tests.support import assert_same_rows, count_rows_read, collect_task_metrics

SECONDS_PER_DAY = 86_400


def at(
    timestamp: int,
    sender: str = "A",
    recipient: str | None = "B",
    amount: float | None = 1.0,
) -> tuple:
    day, seconds = divmod(timestamp, SECONDS_PER_DAY)
    return (
        sender,
        recipient,
        amount,
        day,
        f"{seconds // 3600}:{seconds // 60 % 60}:{seconds % 60}",
    )


def test_transfer_gaps_span_midnight_and_are_zero_for_duplicates(table):
    rows = [
        at(SECONDS_PER_DAY + 5),
        at(-10),
        at(SECONDS_PER_DAY - 2),
        ("A", "B", 1.0, 1, "noon"),
    ]
    rows += [at(7, "twice"), at(7, "twice"), at(0, "once")]
    assert_same_rows(
        timeline.compute_transfer_gaps(table(rows)),
        [
            ("A", 3, (SECONDS_PER_DAY + 15) / 2, 7, SECONDS_PER_DAY + 8),
            ("twice", 2, 0.0, 0, 0),
            ("once", 1, None, None, None),
        ],
    )


def test_burst_window_is_inclusive_and_ties_resolve_to_earliest(table):
    def make_large_transfers(sender: str, *timestamps: int) -> list[tuple]:
        return [at(timestamp, sender, amount=500_000.5) for timestamp in timestamps]

    rows = make_large_transfers(
        "A",
        SECONDS_PER_DAY - 3_600,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY,
    ) + make_large_transfers(
        "slow", SECONDS_PER_DAY - 3_601, SECONDS_PER_DAY - 1, SECONDS_PER_DAY
    )
    rows += [
        at(SECONDS_PER_DAY, "slow", amount=amount)
        for amount in (500_000.0, math.inf, math.nan)
    ]
    assert_same_rows(
        timeline.find_large_bursts(table(rows)),
        [("A", SECONDS_PER_DAY, 3, 1_500_001.5)],
    )


def test_fan_out_run_splits_only_when_gap_exceeds_ten_minutes(table):
    start = SECONDS_PER_DAY - 1_199
    contiguous_rows = [
        at(start + 600 * i, recipient=acct)
        for i, acct in enumerate(["v", "w", "A", None, "x", "y", "z"])
    ]
    gapped_rows = [
        at(600 * i + (i > 2), "broken", acct) for i, acct in enumerate("uvwxyz")
    ]
    runs_df = timeline.find_fan_out_runs(
        table(contiguous_rows + contiguous_rows[:1] + gapped_rows)
    )
    assert_same_rows(runs_df, [("A", start, start + 3_600, 8, 5, 8.0)])


@pytest.mark.usefixtures("as_if_large")
def test_dense_time_bucket_across_midnight_keeps_edge_case_and_duplicate_rows(table):
    rows = [
        at(-SECONDS_PER_DAY + i - 2, recipient=acct)
        for i, acct in enumerate(["v", "w", "x", "y", ""])
    ] * 5
    rows += [
        at(-SECONDS_PER_DAY, recipient=acct, amount=amount)
        for acct in ("A", None)
        for amount in (None, math.nan, math.inf)
    ]
    rows += [
        ("A", "z", 1.0, day, txn_time)
        for day, txn_time in [(None, "0:0:0"), (-1, None), (-1, ""), (-1, "24:0:0")]
    ]
    rows += [at(0, None, acct) for acct in "vwxyz"] + [at(0, "loyal")] * 30
    rows += [at(0, "no amounts", acct, None) for acct in "vwxyz"]
    assert_same_rows(
        timeline.find_fan_out_runs(table(rows), max_gap=700),
        [
            ("A", -SECONDS_PER_DAY - 2, -SECONDS_PER_DAY + 2, 31, 5, 25.0),
            ("no amounts", 0, 0, 5, 5, 0.0),
        ],
    )
    assert timeline.find_fan_out_runs(table([])).isEmpty()


def test_transfers_outside_long_runs_are_not_materialized(spark, tmp_path):
    transfers = [at(3_600 * hour, "quiet") for hour in range(1_000)] + [
        at(0, recipient=acct) for acct in "vwxyz"
    ]
    data_dir = write_tables(tmp_path, transfers=transfers)
    task_metrics = collect_task_metrics(
        spark, tmp_path / "events", lambda: behaviour.fan_out_runs(spark, data_dir)
    )
    assert count_rows_read(task_metrics) < 2.1 * len(transfers)
    assert sum(task["Output Metrics"]["Records Written"] for task in task_metrics) < 10


def test_pass_through_counts_only_same_day_and_next_day_outflows(table):
    inflows = {1: 100.0, 2: 50.0, 7: 30.0}
    outflows = {1: 20.0, 2: 90.0, 3: 500.0, 9: 30.0}
    rows = [(None, "M", amount, day, None) for day, amount in inflows.items()]
    rows += [("M", None, amount, day, None) for day, amount in outflows.items()] + [
        ("M", "M", 9.0, 7, None)
    ]
    assert_same_rows(
        timeline.compute_pass_through(table(rows)),
        [("M", 180.0, 640.0, 150.0, 150 / 180)],
    )


def test_structuring_requires_total_above_threshold(table):
    rows = [
        ("A", "over", amount, 1, None)
        for amount in (500_000.0, 0.01, 0.01, 500_000.01, -5.0, math.nan)
    ]
    rows += [("A", "exact", amount, 1, None) for amount in (499_999.7, 0.1, 0.2)]
    assert_same_rows(
        habits.detect_structuring(table(rows)),
        [("A", "over", 1, 3, 500_000.02, 500_000.0)],
    )


def test_rules_fire_only_strictly_above_thresholds(table):
    rows = [("busy", "known", 60.0, 1, "12:0:0")] * 2 + [
        ("even", "known", 50.0, 1, "12:0:0")
    ] * 2
    rows += [
        ("undated", "known", 60.0, None, txn_time)
        for txn_time in ["1:0:0"] * 4 + ["bad"]
    ]
    rows += [
        ("owl", "owl", None, 2, "23:0:0"),
        ("owl", "paid by owl", None, 2, "5:0:0"),
    ]
    rows += [("paid by owl", acct, None, 3, None) for acct in ("new1", "new2", "known")]
    thresholds = RuleThresholds(daily_rows=1, daily_amount=100, recipients=2)
    assert_same_rows(
        rule_flags(table(rows), table([("owl",), ("owl",)], "acct string"), thresholds),
        [
            ("busy", 1, 0, 0, 0, 1),
            ("even", 0, 0, 0, 0, 0),
            ("undated", 0, 0, 0, 0, 0),
            ("owl", 0, 1, 0, 0, 1),
            ("paid by owl", 0, 0, 1, 1, 2),
        ],
    )
