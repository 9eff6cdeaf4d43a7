"""End-to-end tests for the pipeline and CLI."""

from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgersift.cli import main
from ledgersift.errors import DataCheckError, MissingInputError
from ledgersift.operators.metrics import THRESHOLDS
from ledgersift.plans.common import DataFolder
from ledgersift.plans.features_sql import ACCOUNT_DEGREES, LABEL_ACCOUNTS
from ledgersift.plans.full_run import train_and_score_accounts
from ledgersift.plans.quality import validate_input_tables
from ledgersift.plans.scoring import run_scoring, score_accounts
from ledgersift.schemas import FEATURES
from ledgersift.settings import QUICK_SETTINGS, RunSettings
from ledgersift.sources.bundles import save_bundle
from tests.made_up import make_random_model, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    auc,
    connect_duckdb,
    query_duckdb,
)

TINY_BUDGET_CONFIG = """
[stopping]
patience = 2
max_rounds = 4

[search]
particles = 2
iterations = 0
trees = 2
bounds = { max_depth = [3, 4], learning_rate = [0.05, 0.1] }
"""


def read_csv_folder(directory: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, dtype=str, keep_default_na=False)
        for part in directory.glob("*.csv")
    )


def run_command(capsys, *args) -> Path:
    main([str(arg) for arg in args])
    return Path(capsys.readouterr().out.splitlines()[-1])


def test_full_run_scores_all_requests_and_writes_reports(spark, medium_dir, tmp_path):
    scored_pdf = train_and_score_accounts(
        spark, medium_dir, str(tmp_path), QUICK_SETTINGS
    ).toPandas()
    assert_same_rows(
        scored_pdf[["acct"]].values,
        query_duckdb(medium_dir, "SELECT acct FROM score_list").values,
    )
    assert scored_pdf.threshold.unique().item() in THRESHOLDS
    assert (scored_pdf.label == (scored_pdf.score >= scored_pdf.threshold)).all()

    senders_pdf = query_duckdb(medium_dir, LABEL_ACCOUNTS)
    matched_pdf = senders_pdf.merge(
        scored_pdf[["acct", "score"]].drop_duplicates(), on="acct", validate="1:1"
    )
    assert auc(matched_pdf.label, matched_pdf.score) > max(
        auc(matched_pdf.label, matched_pdf[name]) for name in FEATURES
    )
    assert scored_pdf.score[~scored_pdf.acct.isin(senders_pdf.acct)].nunique() == 1

    (run_dir,) = tmp_path.iterdir()
    expected_pdf = scored_pdf[["acct", "label"]].fillna("").astype(str)
    assert_same_rows(
        read_csv_folder(run_dir / "predictions").values, expected_pdf.values
    )
    assert (
        float(read_csv_folder(run_dir / "metrics" / "summary").auc.item())
        == scored_pdf.test_auc.unique().item()
    )
    assert list(read_csv_folder(run_dir / "diagnosis" / "summary").shap_rank) == list(
        "12345678"
    )
    assert (
        read_csv_folder(run_dir / "metrics" / "summary").ended_by.item() == "max_rounds"
    )
    for name, row_count in {"histogram": 400, "box": 16, "density": 3_200}.items():
        assert len(pd.read_parquet(run_dir / "evidence" / name)) == row_count
    assert len(list(run_dir.glob("diagnosis/reports/feature=*/*.txt"))) == 8
    assert pd.read_parquet(run_dir / "monitoring").accounts.sum() == 10 * len(
        senders_pdf
    )
    for report in ("learning_curve", "gain_importance", "first_tree"):
        assert len(read_csv_folder(run_dir / "model_reports" / report)) > 1


def test_cli_trains_from_csv_and_rescores_with_saved_model(
    spark, small_dir, tmp_path, capsys
):
    connection = connect_duckdb(small_dir)
    for name in ("transfers", "alerts", "score_list"):
        connection.table(name).write_csv(str(tmp_path / f"{name}.csv"))
    (tmp_path / "settings.toml").write_text(TINY_BUDGET_CONFIG)

    train_run_dir = run_command(
        capsys,
        "train",
        f"--transfers={tmp_path}/transfers.csv",
        f"--alerts={tmp_path}/alerts.csv",
        f"--score-list={tmp_path}/score_list.csv",
        f"--settings={tmp_path}/settings.toml",
        f"--output={tmp_path}/out",
    )
    score_run_dir = run_command(
        capsys,
        "score",
        f"--transfers={small_dir}/transfers.parquet",
        f"--score-list={small_dir}/score_list.parquet",
        f"--model={train_run_dir}/model",
        f"--output={tmp_path}/out",
    )
    assert train_run_dir != score_run_dir
    assert_same_rows(
        read_csv_folder(score_run_dir / "predictions").values,
        read_csv_folder(train_run_dir / "predictions").values,
    )


def test_explicit_threshold_overrides_saved_threshold(spark, odd_dir, tmp_path):
    paths = [
        f"{odd_dir}/{name}.parquet"
        for name in ("transfers", "score_list", "saved_models")
    ]
    scored_pdf = run_scoring(
        spark, *paths, str(tmp_path), threshold=0.4
    ).predictions.toPandas()
    assert scored_pdf.score.between(0.4, 0.5).any()
    assert (scored_pdf.label == (scored_pdf.score >= 0.4)).all()


def test_promoted_model_becomes_current(spark, tmp_path):
    for seed in (1, 2):
        save_bundle(spark, make_random_model(3, seed=seed), f"{tmp_path}/model{seed}")
        main(["promote", f"--model={tmp_path}/model{seed}", f"--data={tmp_path}"])
    assert DataFolder(spark, str(tmp_path)).models() == [
        make_random_model(3, model_id=seed, seed=seed) for seed in (1, 2)
    ]


def test_cli_run_writes_result_of_listed_job(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "account_degrees" in capsys.readouterr().out.split()
    output_path = run_command(
        capsys, "run", "account_degrees", "--data", small_dir, "--output", tmp_path
    )
    assert_matches_sql(spark.read.parquet(str(output_path)), ACCOUNT_DEGREES, small_dir)


def test_missing_inputs_fail_before_writing_output(spark, small_dir, tmp_path, capsys):
    missing_input_args = [
        f"--alerts={tmp_path}/a.csv",
        f"--score-list={tmp_path}/s.csv",
    ]
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "train",
                f"--transfers={small_dir}/transfers.parquet",
                *missing_input_args,
                f"--output={tmp_path}",
            ]
        )
    assert (
        f"missing input: {tmp_path}/a.csv, {tmp_path}/s.csv" in capsys.readouterr().err
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job", [train_and_score_accounts, score_accounts, validate_input_tables]
)
@pytest.mark.parametrize(
    ("name", "column"), [("transfers", "txn_amt"), ("score_list", "acct")]
)
def test_parquet_file_missing_required_column_raises_with_file_name(
    spark, odd_dir, tmp_path, job, name, column
):
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "da ta", ignore=shutil.ignore_patterns(f"{name}*")
    )
    (table_dir := data_dir / f"{name}.parquet").mkdir()
    source_table = pq.read_table(f"{odd_dir}/{name}.parquet")
    pq.write_table(source_table, table_dir / "0.parquet")
    pq.write_table(
        source_table.rename_columns({column: column.upper()}), table_dir / "1.parquet"
    )
    with pytest.raises(
        MissingInputError, match=f"{name} lacks the column {column} in .*1.parquet"
    ):
        job(spark, str(data_dir))


def test_transfers_table_allows_partition_columns_and_missing_unused_columns(
    spark, table, tmp_path
):
    table([("A", "B", 1.0, 7, None)]).write.parquet(
        f"{tmp_path}/transfers.parquet", partitionBy="txn_date"
    )
    transfers_df = DataFolder(spark, str(tmp_path)).table("transfers")
    assert transfers_df.first().txn_date == 7 and "currency" not in transfers_df.columns


def test_empty_score_list_fails_run(spark, tmp_path):
    with pytest.raises(DataCheckError, match="score list is empty"):
        train_and_score_accounts(spark, write_tables(tmp_path))


def test_example_settings_match_defaults_and_unknown_keys_are_rejected():
    assert (
        RunSettings.from_toml(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == RunSettings()
    )
    with pytest.raises(ValueError, match="serach"):
        RunSettings.from_toml("[serach]")
    with pytest.raises(TypeError, match="depth"):
        RunSettings.from_toml("[trees]\ndepth = 3")
