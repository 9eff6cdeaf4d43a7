"""Column functions for boosted-tree inference: margins, staged margins and Shapley values.

These are the only expressions in the library that run outside the JVM. As nested ``CASE`` expressions, an
ensemble of a few thousand nodes exceeds the 64 KB codegen limit, so each Arrow batch
is evaluated with NumPy instead. All arithmetic is elementwise and in tree order, so equal inputs give
bit-identical results regardless of row position. The trees are serialised in the task closure; their size is
fixed by the training settings and does not grow with the ledger.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.model import FeatureScale, ModelBundle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# node id -> (feature index or None for a leaf, split threshold, left child, right child, leaf value, cover)
_Tree = dict[int, tuple]
# feature index -> (inclusive lower bound, exclusive upper bound, cover fraction) along a root-to-leaf path
_Path = dict[int, tuple[float, float, float]]


def scaled_input(entry: FeatureScale) -> Column:
    """Impute and standardise a raw feature column."""
    median, mean, scale = (
        f"try_cast('{value}' AS double)"
        for value in (entry.median, entry.mean, entry.scale)
    )
    return F.expr(f"(coalesce(double(`{entry.feature}`), {median}) - {mean}) / {scale}")


def margin(bundle: ModelBundle, start: Column | None = None) -> Column:
    """Predict the log-odds of label 1 from the raw feature columns. ``start`` overrides the base margin."""
    trees = _build_trees(bundle)

    def predict_margins(inputs: np.ndarray) -> pa.Array:
        margins = inputs[-1]
        for tree in trees:
            margins += _predict_tree(tree, inputs)
        return pa.array(margins)

    return _apply_tree_udf(
        bundle,
        predict_margins,
        "double",
        F.lit(bundle.base_margin) if start is None else start,
    )


def staged_margins(bundle: ModelBundle, start: Column | None = None) -> Column:
    """Return an array of the cumulative log-odds after each tree.

    A batch needs 16 bytes per row per tree, so evaluate large models in ``blocks``, passing each block's
    final margin as the next block's ``start``.
    """
    trees = _build_trees(bundle)

    def predict_staged(inputs: np.ndarray) -> pa.Array:
        margins = np.tile(inputs[-1], (len(trees) + 1, 1))
        for tree_idx, tree in enumerate(trees):
            margins[tree_idx + 1] = margins[tree_idx] + _predict_tree(tree, inputs)
        return _to_list_array(margins[1:])

    return _apply_tree_udf(
        bundle,
        predict_staged,
        "array<double>",
        F.lit(bundle.base_margin) if start is None else start,
    )


def shapley_values(bundle: ModelBundle) -> Column:
    """Return an array of exact path-dependent Shapley values in log-odds, in ``bundle.features`` order."""
    leaves = [
        (value, path)
        for tree in _build_trees(bundle)
        for value, path in _leaf_paths(tree)
        if path
    ]
    quadrature = np.polynomial.legendre.leggauss((len(bundle.features) + 1) // 2)

    def compute_attributions(inputs: np.ndarray) -> pa.Array:
        phi = np.zeros_like(inputs)
        for value, path in leaves:
            bitmasks = _condition_bitmasks(path, inputs)
            for feature_idx, phi_by_bitmask in zip(
                path, value * _shapley_weights(path, *quadrature)
            ):
                phi[feature_idx] += phi_by_bitmask.take(bitmasks)
        return _to_list_array(phi)

    return _apply_tree_udf(bundle, compute_attributions, "array<double>")


def expected_margin(bundle: ModelBundle) -> float:
    """Return the expected log-odds with no features known, weighting each leaf by its training cover fraction."""
    return bundle.base_margin + math.fsum(
        value * math.prod(cover_fraction for _, _, cover_fraction in path.values())
        for tree in _build_trees(bundle)
        for value, path in _leaf_paths(tree)
    )


def _apply_tree_udf(
    bundle: ModelBundle,
    compute: Callable[[np.ndarray], pa.Array],
    return_type: str,
    *extra_columns: Column,
) -> Column:
    def evaluate_trees(*columns):
        inputs = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        # NaN and infinity always branch right. Mapping them to the largest double keeps them within a leaf's interval.
        return compute(np.nan_to_num(inputs, copy=False, nan=sys.float_info.max))

    return F.arrow_udf(evaluate_trees, return_type)(
        *map(scaled_input, bundle.scaler), *extra_columns
    )


def _build_trees(bundle: ModelBundle) -> list[_Tree]:
    feature_indices = {
        name: feature_idx for feature_idx, name in enumerate(bundle.features)
    }
    trees: list[_Tree] = [{} for _ in range(bundle.trees)]
    for node in bundle.nodes:
        feature_idx = None if node.feature is None else feature_indices[node.feature]
        trees[node.tree - 1][node.node] = (
            feature_idx,
            node.cut,
            node.left_node,
            node.right_node,
            node.leaf_value,
            node.cover,
        )
    return trees


def _predict_tree(tree: _Tree, inputs: np.ndarray, node: int = 0) -> np.ndarray | float:
    feature_idx, threshold, left, right, value, _ = tree[node]
    if feature_idx is None:
        return value
    return np.where(
        inputs[feature_idx] < threshold,
        _predict_tree(tree, inputs, left),
        _predict_tree(tree, inputs, right),
    )


def _leaf_paths(tree: _Tree) -> Iterator[tuple[float, _Path]]:
    stack: list[tuple[int, _Path]] = [(0, {})]
    while stack:
        node, path = stack.pop()
        feature_idx, threshold, left, right, value, _ = tree[node]
        if feature_idx is None:
            yield value, path
            continue
        low, high, cover_fraction = path.get(feature_idx, (-math.inf, math.inf, 1.0))
        left_cover = tree[left][-1]
        right_cover = tree[right][-1]
        cover_scale = cover_fraction / (left_cover + right_cover)
        stack.append(
            (
                left,
                {
                    **path,
                    feature_idx: (low, min(high, threshold), cover_scale * left_cover),
                },
            )
        )
        stack.append(
            (
                right,
                {
                    **path,
                    feature_idx: (max(low, threshold), high, cover_scale * right_cover),
                },
            )
        )


def _condition_bitmasks(path: _Path, inputs: np.ndarray) -> np.ndarray:
    """Return a bitmask per row with one bit per path feature, set if the value satisfies its split conditions."""
    bitmasks = np.zeros(inputs.shape[1], dtype=np.min_scalar_type((1 << len(path)) - 1))
    for feature_idx, (low, high, _) in reversed(path.items()):
        bitmasks += bitmasks + (
            (inputs[feature_idx] >= low) & (inputs[feature_idx] < high)
        )
    return bitmasks.astype(np.intp)


def _shapley_weights(
    path: _Path, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each path feature's Shapley value for a leaf of value 1, for every condition bitmask.

    A leaf's weight is a product with one factor per feature: 1 or 0 if the feature is known, its cover
    fraction otherwise. The Shapley value of such a game is the integral of its partial derivative
    along the diagonal (Owen, 1972), a polynomial that Gauss-Legendre quadrature integrates exactly.
    """
    cover_fractions = np.array(
        [[cover_fraction] for _, _, cover_fraction in path.values()]
    )
    conditions_met = (np.arange(1 << len(path)) >> np.arange(len(path))[:, None]) & 1
    deltas = conditions_met - cover_fractions
    factors = cover_fractions + deltas * ((points[:, None, None] + 1) / 2)
    other_factors = factors.prod(axis=1, keepdims=True) / factors
    return deltas * (other_factors * weights[:, None, None]).sum(axis=0) / 2


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    width, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )
