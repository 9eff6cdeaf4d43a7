"""Tests that trained models satisfy their invariants and outperform single-feature baselines on held-out accounts."""

from __future__ import annotations

import shutil
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from ledgersift import quick
from ledgersift.errors import DataCheckError
from ledgersift.operators import tuning
from ledgersift.operators.metrics import THRESHOLDS
from ledgersift.operators.preprocessing import fit_scaler
from ledgersift.operators.scoring import with_scores
from ledgersift.operators.training import (
    TrainingSet,
    fit,
    fit_with_early_stopping,
    estimate_next_tree_count,
    build_training_set,
)
from ledgersift.plans import training
from ledgersift.plans.explanation_sql import ATTRIBUTION_RANK
from ledgersift.plans.features_sql import ACCOUNT_FEATURES, account_features_sql
from ledgersift.plans.network_sql import RULE_FLAGS
from ledgersift.plans.preparation_sql import PREPROCESS_FEATURES, STRATIFIED_SPLIT
from ledgersift.plans.release import release_model
from ledgersift.schemas import FEATURES
from ledgersift.settings import (
    QUICK_SETTINGS,
    SEARCH_BOUNDS,
    RunSettings,
    SearchSettings,
    StoppingSettings,
    TreeSettings,
)
from ledgersift.stores.tables import read_published
from tests.support import (
    assert_same_rows,
    auc,
    connect_duckdb,
    get_physical_plan,
    query_duckdb,
)

TOY_SCHEMA = "acct string, signal double, noise double, label int"


@pytest.fixture(scope="module", params=["learnable_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def senders(data_dir) -> pd.DataFrame:
    return query_duckdb(data_dir, PREPROCESS_FEATURES).set_index("acct")


def make_toy_accounts(seed: int, error_rate: float) -> list[tuple]:
    rng = np.random.default_rng(seed)
    signal = rng.integers(0, 9, 400).astype(float)
    noise = rng.normal(size=400)
    labels = (signal > 6) != (rng.random(400) < error_rate)
    return list(
        zip(
            map(str, range(400)),
            signal.tolist(),
            noise.tolist(),
            labels.astype(int).tolist(),
        )
    )


def assert_beats_single_features(accounts: pd.DataFrame, model_auc: float) -> None:
    feature_aucs = [auc(accounts.label, accounts[name]) for name in FEATURES]
    assert model_auc > max(*feature_aucs, 1 - min(feature_aucs))


def assert_good_scores(accounts: pd.DataFrame, scored: pd.DataFrame) -> None:
    assert sorted(scored.acct) == sorted(accounts.index)
    assert scored.score.between(0, 1).all()
    assert_beats_single_features(
        accounts, auc(accounts.label[scored.acct], scored.score)
    )


def test_training_requires_both_classes(table):
    unflagged = table(make_toy_accounts(1, 0), TOY_SCHEMA).where("label = 0")
    with pytest.raises(DataCheckError, match="both labels"):
        build_training_set(unflagged, fit_scaler(unflagged, ["signal"]))


def test_exported_bundle_matches_model_scores_regardless_of_row_order(spark, table):
    rows = make_toy_accounts(1, 0.1)
    accounts = table(rows, TOY_SCHEMA)
    scaler = fit_scaler(accounts, ["noise", "signal"])
    settings = TreeSettings(trees=3, max_depth=3)
    model = fit(build_training_set(accounts, scaler), settings)
    bundle = fit(
        build_training_set(table(rows[::-1], TOY_SCHEMA).repartition(3), scaler),
        settings,
    ).to_bundle(spark)
    bundle_scores = with_scores(accounts, bundle)
    model_scores = model.score(accounts)
    assert_same_rows(
        bundle_scores.select("acct", "score"), model_scores.select("acct", "score")
    )
    assert (
        max(
            (node for node in bundle.nodes if node.feature), key=lambda node: node.gain
        ).feature
        == "signal"
    )


@pytest.mark.parametrize(
    ("validation_errors", "last_round", "best_round"), [(0.5, 2, 1), (0.0, 6, 6)]
)
def test_early_stopping_triggers_only_on_plateau(
    table, validation_errors, last_round, best_round
):
    accounts = table(make_toy_accounts(1, 0), TOY_SCHEMA)
    validation = table(make_toy_accounts(2, validation_errors), TOY_SCHEMA)
    training_set = build_training_set(accounts, fit_scaler(accounts, ["signal"]))
    result = fit_with_early_stopping(
        training_set, validation, TreeSettings(), StoppingSettings(1, max_rounds=6)
    )
    expected = [
        (round_no, round_no == best_round) for round_no in range(1, last_round + 1)
    ]
    assert_same_rows(result.curve().select("round_no", "is_best"), expected)
    assert result.best.trees == best_round
    assert result.ended_by == ("max_rounds" if last_round == 6 else "patience")


@pytest.mark.parametrize(
    "loss",
    [lambda n: 1 / n, lambda n: 0.99**n, lambda n: 1 - n / 9_999, lambda n: n % 7],
)
def test_total_trees_across_refits_is_under_twice_max_rounds(loss):
    tree_counts = [400]
    while tree_counts[-1] < 5_000:
        tree_counts.append(
            estimate_next_tree_count(
                [loss(n) for n in range(1, tree_counts[-1] + 1)], StoppingSettings()
            )
        )
    assert tree_counts[-1] == 5_000 and sum(tree_counts) < 10_000


def test_seeded_training_is_deterministic_across_core_counts(spark):
    def fit_and_score(cores: int):
        accounts = spark.range(0, 25_000, numPartitions=cores).selectExpr(
            "string(id) AS acct",
            "sin(id) AS signal",
            "cos(3 * id) AS noise",
            "int(sin(id) > pmod(hash(id), 9) / 4) AS label",
        )
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            training_set = build_training_set(
                accounts, fit_scaler(accounts, ["signal", "noise"])
            )
            return (
                fit(training_set, TreeSettings(trees=3))
                .score(accounts)
                .select("acct", "score")
            )

    assert_same_rows(fit_and_score(2), fit_and_score(8))


def test_search_caches_training_set_and_reuses_trials_only_for_same_data(
    table, tmp_path
):
    accounts = table(make_toy_accounts(1, 0), TOY_SCHEMA).withColumn(
        "fold", F.expr("int(acct) % 3")
    )
    scaler = fit_scaler(accounts, ["signal"])
    trial_counter = iter(range(9))

    def count_trials(training_set, _settings, _folds) -> float:
        assert "InMemoryTableScan" in get_physical_plan(
            training_set.where(F.col("fold") != 0).rows
        )
        return float(next(trial_counter))

    def run_search(df) -> float:
        training_set = TrainingSet(df, scaler)
        search = SearchSettings(particles=1, iterations=0)
        result = (
            tuning.particle_swarm_search(
                training_set, TreeSettings(), search, str(tmp_path), count_trials
            )
            .first()
            .auc
        )
        assert not training_set.rows.is_cached
        return result

    assert [run_search(accounts), run_search(accounts.repartition(3))] == [0, 0]
    for trial, name in enumerate(["signal", "label", "fold", "acct"], 1):
        replacement_sql = f"CAST(999 AS {dict(accounts.dtypes)[name]})"
        accounts = accounts.withColumn(
            name, F.expr(f"if(acct = '7', {replacement_sql}, {name})")
        )
        assert run_search(accounts) == trial


def test_separate_validation_set_prevents_test_label_leakage(table, tmp_path):
    accounts = table(make_toy_accounts(1, 0.1), TOY_SCHEMA).selectExpr(
        "*", "if(length(acct) < 3, 'test', 'train') AS split"
    )
    relabelled = accounts.withColumn(
        "label", F.expr("if(split = 'test', 1 - label, label)")
    )
    scaler = fit_scaler(accounts, ["signal", "noise"])
    validation = table(make_toy_accounts(2, 0.1), TOY_SCHEMA)
    settings = RunSettings(stopping=StoppingSettings(patience=2, max_rounds=3))
    first, second = (
        release_model(df, scaler, settings, f"{tmp_path}/{name}", validation)
        for name, df in (("first", accounts), ("second", relabelled))
    )
    assert first.bundle == second.bundle
    assert first.metrics.auc == pytest.approx(1 - second.metrics.auc)


def test_particle_swarm_improves_and_resumes_without_repeating_trials(spark, tmp_path):
    evaluated_settings, max_trials = [], 7

    def objective(_training_set, settings, _folds):
        if len(evaluated_settings) >= max_trials:
            raise OSError("stopped")
        evaluated_settings.append(settings)
        return 1 - abs(settings.row_share - 0.8) - abs(settings.feature_share - 0.7)

    def run_search(seed: int = 42):
        search = SearchSettings(particles=4, iterations=5, parallel_trials=1, seed=seed)
        dummy_training_set = TrainingSet(
            spark.range(1).selectExpr("id AS acct", "0 AS label", "0 AS fold"), ()
        )
        return tuning.particle_swarm_search(
            dummy_training_set, TreeSettings(), search, str(tmp_path), objective
        )

    with pytest.raises(OSError):
        run_search()
    max_trials = 24
    trials = run_search()

    history = trials.toPandas().sort_values(["iteration", "particle"])
    assert len(evaluated_settings) == len(history) == 24
    assert list(history.particle_best) == list(history.groupby("particle").auc.cummax())
    assert list(history.swarm_best) == list(
        history.groupby("iteration").auc.max().cummax().repeat(4)
    )
    assert list(history.index[history.is_best]) == [history.auc.idxmax()]
    assert history.swarm_best.iloc[-1] > history.swarm_best.iloc[0]
    assert tuning.best_settings(trials, TreeSettings()) in evaluated_settings
    with pytest.raises(DataCheckError, match="other settings"):
        run_search(seed=1)


def test_train_classifier(spark, data_dir, senders):
    scored = quick.train_classifier(spark, data_dir).toPandas()
    assert_same_rows(
        scored[["acct", "label", "split"]].values,
        senders[["label", "split"]].itertuples(),
    )
    assert (scored.prediction == (scored.score > 0.5)).all()
    assert_good_scores(
        senders.query("split == 'test'"), scored.query("split == 'test'")
    )


def test_early_stopping_fit(spark, data_dir, senders):
    curve = (
        quick.early_stopping_fit(spark, data_dir)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    best_round = curve.log_loss.idxmin()
    assert list(curve.index) == list(
        range(
            1,
            min(
                best_round + QUICK_SETTINGS.stopping.patience,
                QUICK_SETTINGS.stopping.max_rounds,
            )
            + 1,
        )
    )
    assert list(curve.index[curve.is_best]) == [best_round]
    assert_beats_single_features(
        senders.query("split == 'test'"), curve.auc[best_round]
    )


def test_cross_validated_auc(spark, data_dir, senders):
    scored = quick.cross_validated_auc(spark, data_dir).toPandas()
    expected_aucs = pd.Series(
        {fold: auc(rows.label, rows.score) for fold, rows in scored.groupby("fold")}
    )
    assert list(expected_aucs.index) == [0, 1, 2]
    assert np.allclose(scored.fold_auc, expected_aucs[scored.fold]) and np.allclose(
        scored.mean_auc, expected_aucs.mean()
    )
    assert_good_scores(senders.query("split == 'train'"), scored)


def test_tune_classifier(spark, data_dir, senders, tmp_path):
    trials = training.tune_classifier(
        spark, data_dir, str(tmp_path), QUICK_SETTINGS
    ).toPandas()
    assert sorted(zip(trials.iteration, trials.particle)) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]
    assert all(
        trials[name].between(*bounds).all() for name, bounds in SEARCH_BOUNDS.items()
    )
    assert_beats_single_features(
        senders.query("split == 'train'"), trials.auc[trials.is_best].item()
    )
    saved_settings = pd.read_parquet(tmp_path / "search" / "best_settings")
    assert_same_rows(
        saved_settings[[*SEARCH_BOUNDS]].values,
        trials[trials.is_best][[*SEARCH_BOUNDS]].values,
    )


def test_train_model_bundle(spark, data_dir, senders):
    scored = quick.train_model_bundle(spark, data_dir).toPandas()

    def f1(threshold: float) -> float:
        predicted = scored.score >= threshold
        return (
            2 * scored.label[predicted].sum() / (predicted.sum() + scored.label.sum())
        )

    assert (scored.score == scored.reloaded_score).all()
    assert set(scored.threshold) == {max(THRESHOLDS, key=f1)}
    assert (scored.prediction == (scored.score >= scored.threshold)).all()
    assert_good_scores(senders.query("split == 'test'"), scored)


def test_candidate_is_promoted_once_and_only_if_better(spark, learnable_dir, tmp_path):
    def retrain(data_dir: str) -> pd.DataFrame:
        settings = RunSettings(stopping=StoppingSettings(patience=2, max_rounds=4))
        return training.retrain_and_promote_model(
            spark, data_dir, f"{tmp_path}/out", settings
        ).toPandas()

    first_run = retrain(learnable_dir)
    _ = retrain(learnable_dir)
    assert first_run.promoted.all() and set(first_run.serving_model_id) == {2}
    assert first_run.serving_score.equals(first_run.candidate_score)
    for role in ("current", "candidate"):
        assert first_run[f"{role}_auc"].unique().item() == pytest.approx(
            auc(first_run.label, first_run[f"{role}_score"])
        )
    assert (
        len(list(tmp_path.glob("out/models/batch=*")))
        == len(list(tmp_path.glob("out/promotion/batch=*")))
        == 1
    )

    next_run_dir = shutil.copytree(
        learnable_dir, tmp_path / "data", ignore=shutil.ignore_patterns("saved_models*")
    )
    read_published(spark, f"{tmp_path}/out/models").write.parquet(
        f"{next_run_dir}/saved_models.parquet"
    )
    tied_run = retrain(str(next_run_dir))
    assert not tied_run.promoted.any() and set(tied_run.serving_model_id) == {2}
    assert tied_run.serving_score.equals(tied_run.current_score)
    assert not read_published(spark, f"{tmp_path}/out/promotion").first().promoted


def test_trained_tree_nodes(spark, data_dir, senders):
    nodes = quick.trained_tree_nodes(spark, data_dir).collect()
    nodes_by_id = {(node.tree, node.node): node for node in nodes}
    splits = [node for node in nodes if node.feature]
    assert (
        len(nodes_by_id) == len(nodes) == 2 * len(splits) + QUICK_SETTINGS.trees.trees
    )
    for split in splits:
        children = [
            nodes_by_id[split.tree, child]
            for child in (split.left_node, split.right_node)
        ]
        assert split.cover == pytest.approx(sum(child.cover for child in children))
        assert split.feature_gain == pytest.approx(
            np.mean([s.gain for s in splits if s.feature == split.feature])
        )

    def get_leaf_value(account, node) -> float:
        while node.feature:
            node = nodes_by_id[
                node.tree,
                node.left_node if account[node.feature] < node.cut else node.right_node,
            ]
        return node.leaf_value

    test = senders.query("split == 'test'")
    roots = [node for node in nodes if node.node == 0]
    margins = [
        sum(get_leaf_value(account, root) for root in roots)
        for account in test.to_dict("records")
    ]
    assert_beats_single_features(test, auc(test.label, margins))


def test_explain_trained_model(spark, data_dir, senders):
    explanations = quick.explain_trained_model(spark, data_dir).toPandas()
    train = senders.query("split == 'train'")
    raw = explanations.pivot(index="acct", columns="feature", values="raw_value")
    assert sorted(raw.index) == sorted(train.index)
    assert np.allclose(
        raw,
        query_duckdb(data_dir, ACCOUNT_FEATURES)
        .set_index("acct")
        .loc[raw.index, raw.columns],
    )
    totals = explanations.groupby("acct").agg(
        {"phi": "sum", "base_value": "first", "margin": "first"}
    )
    assert np.allclose(totals.base_value + totals.phi, totals.margin, rtol=0, atol=1e-9)
    assert_beats_single_features(train, auc(train.label[totals.index], totals.margin))


def test_retrain_on_top_features(spark, data_dir, senders):
    scored = quick.retrain_on_top_features(spark, data_dir).toPandas()
    ranking = query_duckdb(data_dir, ATTRIBUTION_RANK).sort_values("shap_rank").feature
    assert set(scored.kept_features) == {",".join(ranking[:5])}
    assert_good_scores(senders.query("split == 'test'"), scored)


def test_hybrid_rule_model_excludes_test_sender_alerts(spark, data_dir, senders):
    scored = quick.hybrid_rule_model(spark, data_dir).toPandas()
    conn = connect_duckdb(data_dir)
    conn.execute(
        f"DELETE FROM alerts WHERE acct IN (SELECT acct FROM ({STRATIFIED_SPLIT}) WHERE split = 'test')"
    )
    flags = conn.execute(RULE_FLAGS).df().drop(columns="rules_hit")
    assert_same_rows(scored[flags.columns].values, flags.values)
    assert_good_scores(
        senders.query("split == 'test'"), scored.query("split == 'test'")
    )


def test_future_alert_backtest(spark, data_dir):
    cutoff = "(SELECT max(load_day) - 30 FROM transfers)"
    unflagged_at_cutoff = query_duckdb(
        data_dir,
        f"""SELECT *, EXISTS (FROM alerts WHERE alerts.acct = known.acct AND alert_day > {cutoff})::INT AS label
            FROM ({account_features_sql(f"(FROM transfers WHERE load_day <= {cutoff})")}) known
            WHERE NOT EXISTS (FROM alerts WHERE alerts.acct = known.acct AND alert_day <= {cutoff})""",
    ).set_index("acct")
    scored = quick.future_alert_backtest(spark, data_dir).toPandas()
    assert list(scored.later_flagged) == list(unflagged_at_cutoff.label[scored.acct])
    assert_good_scores(unflagged_at_cutoff, scored)
