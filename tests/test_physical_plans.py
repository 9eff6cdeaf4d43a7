"""Tests that full-ledger jobs avoid unnecessary reads and shuffles."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from ledgersift.plans import behaviour, diagnostics, estimates, features, scoring
from ledgersift.sources import filesystem
from ledgersift.sources.workspace import (
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from tests.support import get_physical_plan

ACCOUNT_COLUMNS = {"from_acct", "to_acct"}
SENDER_COLUMNS = {"from_acct", "txn_amt", "txn_date", "txn_time"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (features.amount_stats, [{"from_acct", "txn_amt"}], 1),
        (features.account_degrees, [ACCOUNT_COLUMNS], 2),
        (features.account_features, [SENDER_COLUMNS, ACCOUNT_COLUMNS], 3),
        (scoring.saved_model_scores, [SENDER_COLUMNS, ACCOUNT_COLUMNS], 3),
        (estimates.approx_account_degrees, [ACCOUNT_COLUMNS], 1),
        (behaviour.reciprocal_share, [ACCOUNT_COLUMNS], 2),
        (diagnostics.degree_profile, [{"from_acct"}, ACCOUNT_COLUMNS], 6),
    ],
)
def test_column_pruning_and_shuffle_count(spark, small_dir, job, scans, shuffles):
    plan = get_physical_plan(job(spark, small_dir))
    assert [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == scans
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_amount_filters_are_pushed_down(spark, small_dir):
    assert "GreaterThan(txn_amt,500000.0)" in get_physical_plan(
        behaviour.large_transfer_bursts(spark, small_dir)
    )
    assert "LessThanOrEqual(txn_amt,500000.0)" in get_physical_plan(
        behaviour.split_payments(spark, small_dir)
    )


def test_saved_models_share_one_arrow_udf_evaluation(spark, small_dir):
    assert (
        len(
            re.findall(
                r"\) ArrowEvalPython",
                get_physical_plan(scoring.saved_model_scores(spark, small_dir)),
            )
        )
        == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        paths = materialize(outer_df).inputFiles()
        assert all(filesystem.exists(spark, path) for path in paths)
    assert not any(filesystem.exists(spark, path) for path in paths)
    assert materialize(outer_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
