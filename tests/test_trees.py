"""Tests for tree scores and Shapley values against reference implementations, and for bundle serialization."""

from __future__ import annotations

import itertools
import math
import random
from dataclasses import replace

import pytest

from ledgersift.errors import DataCheckError, MissingInputError
from ledgersift.functions import trees
from ledgersift.model import ModelBundle
from ledgersift.operators.scoring import validate_and_score_requests, compare_versions
from ledgersift.schemas import FEATURES
from ledgersift.sources.bundles import load_bundle, save_bundle
from tests.made_up import make_random_model, write_tables

BUNDLE = make_random_model(trees=5, depth=7)
ACCOUNTS_SCHEMA = "acct string, " + ", ".join(f"{name} double" for name in FEATURES)


def expected_value(
    bundle: ModelBundle, known_features: dict[str, float], num_trees: int
) -> float:
    nodes_by_id = {(node.tree, node.node): node for node in bundle.nodes}

    def visit(node) -> float:
        if node.feature is None:
            return node.leaf_value
        left = nodes_by_id[node.tree, node.left_node]
        right = nodes_by_id[node.tree, node.right_node]
        if node.feature in known_features:
            return visit(left if known_features[node.feature] < node.cut else right)
        return (left.cover * visit(left) + right.cover * visit(right)) / node.cover

    return bundle.base_margin + sum(
        visit(nodes_by_id[tree, 0]) for tree in range(1, num_trees + 1)
    )


def brute_force_shapley_values(
    bundle: ModelBundle, inputs: dict[str, float]
) -> list[float]:
    num_features = len(inputs)
    subsets = [
        frozenset(subset)
        for size in range(num_features + 1)
        for subset in itertools.combinations(inputs, size)
    ]
    payoffs = {
        subset: expected_value(
            bundle, {name: inputs[name] for name in subset}, bundle.trees
        )
        for subset in subsets
    }
    weights = [
        1 / num_features / math.comb(num_features - 1, size)
        for size in range(num_features)
    ]
    return [
        sum(
            weights[len(subset)] * (payoffs[subset | {name}] - payoffs[subset])
            for subset in subsets
            if name not in subset
        )
        for name in inputs
    ]


def test_margins_and_shapley_values_match_reference(table):
    rng = random.Random(4)
    # Multiples of 1/8 put half of the values exactly on a split threshold.
    scaled = [
        {name: rng.randrange(-10, 11) / 8 for name in BUNDLE.features}
        for _ in range(12)
    ]
    scaled += [
        dict.fromkeys(BUNDLE.features, non_finite)
        for non_finite in (math.inf, -math.inf, math.nan)
    ]
    raw = [
        [inputs[stats.feature] * stats.scale + stats.mean for stats in BUNDLE.scaler]
        for inputs in scaled
    ]
    accounts = table(raw, ", ".join(f"{name} double" for name in BUNDLE.features))
    results = accounts.select(
        trees.margin(BUNDLE), trees.staged_margins(BUNDLE), trees.shapley_values(BUNDLE)
    )

    for inputs, (margin, staged_margins, phi) in zip(
        scaled, results.collect(), strict=True
    ):
        assert staged_margins == [
            expected_value(BUNDLE, inputs, num_trees)
            for num_trees in range(1, BUNDLE.trees + 1)
        ]
        assert (
            margin
            == staged_margins[-1]
            == pytest.approx(trees.expected_margin(BUNDLE) + sum(phi))
        )
        assert phi == pytest.approx(
            brute_force_shapley_values(BUNDLE, inputs), abs=1e-12
        )
        assert phi[BUNDLE.features.index("txn_amt_std")] == 0


def test_bundle_save_load_round_trip(spark, tmp_path):
    save_bundle(spark, BUNDLE, str(tmp_path / "model"))
    assert load_bundle(spark, str(tmp_path / "model")) == BUNDLE


def test_load_bundle_from_empty_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_bundle(
            spark, f"{write_tables(tmp_path, saved_models=[])}/saved_models.parquet"
        )


def test_compare_versions_is_empty_for_single_model(table):
    assert compare_versions(
        table([("A", *[1.0] * 8)], ACCOUNTS_SCHEMA), [BUNDLE]
    ).isEmpty()


def test_scoring_rejects_invalid_inputs(table):
    features = table([("A", *[1.0] * 8)], ACCOUNTS_SCHEMA)
    requests = table([("A",)], "acct string")
    invalid_bundle = replace(
        BUNDLE, scaler=tuple(stats._replace(mean=math.nan) for stats in BUNDLE.scaler)
    )
    with pytest.raises(DataCheckError, match="empty"):
        validate_and_score_requests(requests.limit(0), features, BUNDLE)
    with pytest.raises(DataCheckError, match="2 rows"):
        validate_and_score_requests(requests, features.union(features), BUNDLE)
    with pytest.raises(DataCheckError, match="NaN"):
        validate_and_score_requests(requests, features, invalid_bundle)
