"""Tests for stored tables under reruns, interrupted writes and incremental loads."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgersift.errors import DataCheckError, MissingInputError
from ledgersift.operators.checks import require_unique_accounts
from ledgersift.operators.features import account_features
from ledgersift.plans import incremental, incremental_sql
from ledgersift.schemas import FEATURES
from ledgersift.sources.tables import read_table
from ledgersift.stores.feature_store import FeatureStore
from ledgersift.stores.tables import (
    BatchTable,
    BucketedTable,
    KeyedTable,
    publish,
    read_published,
)
from tests.made_up import (
    model_row,
    make_edge_case_transfers,
    make_random_model,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    interrupted,
    get_physical_plan,
)


def test_batch_append_is_atomic_and_idempotent(spark, table, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "n int")
    assert batch_table.read().isEmpty()
    with interrupted(at="batch=0"), pytest.raises(OSError):
        batch_table.append(table([(1,)], "n int"), 0)
    assert batch_table.read().isEmpty()
    for value, batch_id in ((2, 0), (3, 0), (4, 1)):
        batch_table.append(table([(value,)], "n int"), batch_id)
    assert_same_rows(batch_table.read(), [(2,), (4,)])


def test_compaction_preserves_upserts(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], compact_every=2
    )
    for batch_id in range(8, 13):
        keyed_table.append(
            table([(0, batch_id), (batch_id, 0)], "k int, v int"), batch_id
        )
    assert_same_rows(
        keyed_table.read(),
        [(0, 12, 12)] + [(batch_id, 0, batch_id) for batch_id in range(8, 13)],
    )
    assert_same_rows(keyed_table.read(through=9), [(0, 9, 9), (8, 0, 8), (9, 0, 9)])
    assert all("batch=12" in path for path in keyed_table.read().inputFiles())
    with pytest.raises(DataCheckError, match="older"):
        keyed_table.append(table([], "k int, v int"), 3)


def test_append_only_table_supports_compaction_and_rollback(
    spark, table, tmp_path, configure
):
    bucketed_table = BucketedTable(
        spark, f"{tmp_path}/with space", "k int", ["k"], compact_every=2
    )
    for batch_id in range(4):
        configure({"spark.sql.shuffle.partitions": str(2 + batch_id)})
        bucketed_table.append(table([(0,)], "k int"), batch_id)
    assert_same_rows(
        bucketed_table.read(matching=table([(0,), (1,)], "k int")),
        [(0, batch_id) for batch_id in range(4)],
    )
    assert not any("batch=1" in path for path in bucketed_table.read().inputFiles())
    assert_same_rows(bucketed_table.written_in(2), [(0, 2)])
    bucketed_table.retract(since=2)
    assert_same_rows(bucketed_table.read(), [(0, 0), (0, 1)])
    assert not spark.catalog.listTables()


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_lookup_does_not_shuffle_history(spark, table, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    batch_df = table([("A", "B", 1.0, 1, None)])
    for batch_id in (1, 2):
        store.merge(batch_df, batch_id)
    for lookup in (
        store.links.read(matching=batch_df),
        store.totals.read(matching=table([("A",)], "acct string")),
    ):
        plan = get_physical_plan(lookup)
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
        assert plan.count("Bucketed: true") == 1 and not any(
            "updated_in" in columns for columns in shuffle_inputs
        )
        assert lookup.count() == 1


def test_failed_check_leaves_published_table_unchanged(spark, table, tmp_path):
    with pytest.raises(MissingInputError):
        read_published(spark, str(tmp_path))
    publish(
        table([("A",)], "acct string"), str(tmp_path), check=require_unique_accounts
    )
    with pytest.raises(DataCheckError):
        publish(
            table([("B",), ("B",)], "acct string"),
            str(tmp_path),
            check=require_unique_accounts,
        )
    assert_same_rows(read_published(spark, str(tmp_path)), [("A",)])


def test_retrying_interrupted_merge_applies_batch_exactly_once(
    spark, odd_dir, tmp_path
):
    transfers = read_table(spark, odd_dir, "transfers")
    store = FeatureStore(spark, str(tmp_path))
    first_batch = transfers.where("load_day < 31")
    second_batch = transfers.where("load_day >= 31")
    store.merge(first_batch, 1)
    with interrupted(at="totals/batch=2"), pytest.raises(OSError):
        store.merge(second_batch, 2)
    assert_same_rows(
        store.features().select("acct", *FEATURES), account_features(first_batch)
    )
    store.merge(second_batch, 2)
    store.merge(second_batch, 2)
    assert_same_rows(
        store.features().select("acct", *FEATURES), account_features(transfers)
    )


@pytest.mark.parametrize("name", ["upsert_account_features", "refresh_predictions"])
def test_incremental_job_backfills_missed_batches_and_is_idempotent(
    spark, tmp_path, name
):
    job = getattr(incremental, name)
    sql = getattr(incremental_sql, name.upper())
    output_dir = tmp_path / "out"
    transfers = make_edge_case_transfers(random.Random(2))
    requests = [row[:1] for row in transfers]
    initial_transfers = [row for row in transfers if row[-1] < 9]
    job(
        spark,
        write_tables(
            tmp_path / "then", transfers=initial_transfers, score_list=requests
        ),
        str(output_dir),
    )

    data_dir = write_tables(tmp_path / "now", transfers=transfers, score_list=requests)
    assert_matches_sql(job(spark, data_dir, str(output_dir)), sql, data_dir)
    files = sorted(output_dir.rglob("*"))
    assert_matches_sql(job(spark, data_dir, str(output_dir)), sql, data_dir)
    assert sorted(output_dir.rglob("*")) == files


@pytest.mark.parametrize("name", ["upsert_account_features", "refresh_predictions"])
def test_rerun_applies_late_data_corrections_and_new_requests_and_models(
    spark, tmp_path, name
):
    job = getattr(incremental, name)
    sql = getattr(incremental_sql, name.upper())
    transfers = make_edge_case_transfers(random.Random(3))
    requests = sorted({row[:1] for row in transfers if row[0]})
    models = [
        model_row(make_random_model(4, model_id=model_id, seed=model_id))
        for model_id in (1, 2)
    ]
    partial_load = [
        row for index, row in enumerate(transfers) if row[-1] < 61 or index % 2
    ]
    corrected = [
        (*row[:2], 77.0, *row[3:]) if row[-1] == 2 else row for row in transfers
    ]
    runs = [
        (partial_load, requests[:50], models[:1]),
        (transfers, requests[30:], models),
        (corrected, requests[30:], models),
    ]
    for step, (ledger, score_list, saved_models) in enumerate(runs):
        data_dir = write_tables(
            tmp_path / str(step),
            transfers=ledger,
            score_list=score_list,
            saved_models=saved_models,
        )
        assert_matches_sql(job(spark, data_dir, f"{tmp_path}/out"), sql, data_dir)


def test_snapshot_rerun_overwrites_only_requested_day(spark, odd_dir, tmp_path):
    before = incremental.feature_snapshots(spark, odd_dir, str(tmp_path / "out"))
    corrected_dir = write_tables(
        tmp_path, transfers=[("only", "one", 1.0, 3, None, None, 3)]
    )
    after = incremental.feature_snapshots(
        spark, corrected_dir, str(tmp_path / "out"), days=[30]
    )
    is_rebuilt = F.col("snapshot_day") == 30
    assert [row.acct for row in after.where(is_rebuilt).collect()] == ["only"]
    assert_same_rows(after.where(~is_rebuilt), before.where(~is_rebuilt))
    assert {row.snapshot_day for row in after.collect()} == {0, 30, 60}
