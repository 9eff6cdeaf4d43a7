"""Tests for train/test splits, cross-validation folds and preprocessing."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgersift.operators import preprocessing
from ledgersift.operators.box_cox import fit_box_cox
from ledgersift.operators.diagnostics import feature_skewness
from ledgersift.operators.sampling import stratified_folds, stratified_split
from ledgersift.operators.training import compute_class_weight
from ledgersift.plans import preparation
from ledgersift.plans.preparation_sql import TRAINING_VALUES
from ledgersift.stores.tables import read_published
from tests.support import assert_same_rows, query_duckdb

LABELLED_SCHEMA = "acct string, label int"


def accounts(size: int, num_flagged: int) -> list[tuple[str, int]]:
    return [(f"account {index}", int(index < num_flagged)) for index in range(size)]


@pytest.mark.parametrize(
    ("size", "flagged", "places"),
    [
        (0, 0, (0, 0)),
        (1, 0, (1, 0)),
        (2, 1, (0, 1)),
        (11, 11, (0, 3)),
        (30, 1, (6, 0)),
        (30_001, 1_502, (5_701, 300)),
    ],
)
def test_split_selects_test_accounts_in_hash_order(table, size, flagged, places):
    shuffled = sorted(
        accounts(size, flagged),
        key=lambda row: hashlib.md5(f"42:{row[0]}".encode()).hexdigest(),
    )
    held_out = [
        [row for row in shuffled if row[1] == label][: places[label]]
        for label in (0, 1)
    ]
    split = stratified_split(table(accounts(size, flagged), LABELLED_SCHEMA))
    assert_same_rows(
        split.where("split = 'test'").drop("split"), held_out[0] + held_out[1]
    )
    assert split.where("split = 'train'").count() == size - sum(places)


@pytest.mark.parametrize(
    ("size", "flagged", "folds"), [(3, 1, 3), (1_000, 47, 3), (1_000, 2, 5)]
)
def test_folds_are_balanced_and_ignore_row_order(table, size, flagged, folds):
    assignments = stratified_folds(
        table(accounts(size, flagged), LABELLED_SCHEMA), folds
    ).collect()
    sizes = Counter((row.label, row.fold) for row in assignments)
    for label, class_size in ((1, flagged), (0, size - flagged)):
        expected_sizes = [(class_size + fold) // folds for fold in range(folds)]
        assert sorted(sizes[label, fold] for fold in range(folds)) == expected_sizes
    assert_same_rows(
        stratified_folds(
            table(accounts(size, flagged)[::-1], LABELLED_SCHEMA).repartition(3), folds
        ),
        assignments,
    )


def test_folds_cover_training_senders_and_are_randomized(spark, medium_dir):
    folds = (
        preparation.stratified_folds(spark, medium_dir).toPandas().sort_values("acct")
    )
    assert list(folds.acct) == sorted(
        set(query_duckdb(medium_dir, TRAINING_VALUES).acct)
    )
    assert abs(np.corrcoef(folds.fold, np.arange(len(folds)))[0, 1]) < 0.1


def test_class_weight_without_positives_is_one(table):
    assert_same_rows(
        compute_class_weight(table(accounts(4, 1), LABELLED_SCHEMA)), [(3, 1, 3.0)]
    )
    assert_same_rows(
        compute_class_weight(table(accounts(4, 0), LABELLED_SCHEMA)), [(4, 0, 1.0)]
    )


def test_preprocessor_imputes_and_then_scales(table):
    train = table(
        [(x, 0.1) for x in (1.0, 2.0, 4.0, 100.0, None)], "x double, constant double"
    )
    scaler = preprocessing.fit_preprocessor(train, ["x", "constant"])
    stddev = float(np.std([1, 2, 4, 100, 3]))
    assert_same_rows(scaler, [("x", 3.0, 22.0, stddev), ("constant", 0.1, 0.1, 1.0)])
    unseen = table([(None, 2.1)], "x double, constant double")
    assert_same_rows(preprocessing.preprocess(unseen, scaler), [(-19 / stddev, 2.0)])


def test_saved_statistics_can_be_loaded_for_scoring(spark, odd_dir, tmp_path):
    fitted = preparation.fit_preprocessor(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        preprocessing.scaler_from_table(
            read_published(spark, f"{tmp_path}/preprocessor")
        ),
        fitted,
    )


def test_skewness_is_bias_adjusted(table):
    df = table(
        zip([1.0, 2.0, 4.0, 100.0], [3.0] * 4, [1.0, 2.0, None, None]),
        "a double, b double, c double",
    )
    expected = [
        ("a", 4, float(pd.Series([1, 2, 4, 100]).skew())),
        ("b", 4, 0.0),
        ("c", 2, None),
    ]
    assert_same_rows(feature_skewness(df, ["a", "b", "c"]), expected)


def assert_max_likelihood_exponent(fit, values: np.ndarray) -> None:
    shifted = 1 + np.maximum(values, 0)

    def apply_box_cox(exponent: float) -> np.ndarray:
        return (
            np.log(shifted)
            if abs(exponent) < 1e-9
            else (shifted**exponent - 1) / exponent
        )

    def log_likelihood(exponent: float) -> float:
        return (exponent - 1) * np.log(shifted).sum() - len(shifted) / 2 * math.log(
            apply_box_cox(exponent).var()
        )

    assert fit.accounts == len(values)
    assert fit.exponent == pytest.approx(
        max(np.linspace(-2, 2, 4_001), key=log_likelihood), abs=0.004
    )
    assert fit.skewness_after == pytest.approx(
        pd.Series(apply_box_cox(fit.exponent)).skew(), abs=1e-6
    )


def test_box_cox_matches_brute_force_search(spark, small_dir):
    values = query_duckdb(small_dir, TRAINING_VALUES).groupby("feature").value
    fits = preparation.box_cox_fit(spark, small_dir).collect()
    assert {fit.feature for fit in fits} == {
        name for name, skew in values.skew().items() if abs(skew) > 2
    }
    for fit in fits:
        assert_max_likelihood_exponent(fit, values.get_group(fit.feature).to_numpy())


def test_box_cox_clamps_exponent_and_skips_constant_features(table):
    values = np.array([-5.0, 20.0, *np.linspace(90, 100, 80)])
    df = table(
        [(value, -abs(value)) for value in values.tolist()],
        "left_skewed double, negative double",
    )
    fits = {fit.feature: fit for fit in fit_box_cox(df, df.columns).collect()}
    assert_max_likelihood_exponent(fits["left_skewed"], values)
    assert (
        fits["left_skewed"].exponent,
        fits["negative"].exponent,
        fits["negative"].skewness_after,
    ) == (2, None, None)
    assert fit_box_cox(df, []).isEmpty()
