"""Fitted model artifacts: the preprocessing statistics, the trees and the decision threshold.

These are plain data objects whose size depends on the training settings, not on the size of the ledger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

DEFAULT_THRESHOLD = 0.5


class FeatureScale(NamedTuple):
    """A feature's training statistics. Values are scaled as ``(x - mean) / scale``; ``median`` imputes nulls."""

    feature: str
    median: float | None
    mean: float | None
    scale: float | None


Scaler = tuple[FeatureScale, ...]


class TreeNode(NamedTuple):
    """A split node, which routes scaled values below ``cut`` to the left, or a leaf, whose ``feature`` is null.

    Trees are numbered from 1 and node 0 is the root. ``leaf_value`` is in log-odds, ``gain`` is the split's
    loss reduction, and ``cover`` is the total training weight at the node.
    """

    tree: int
    node: int
    feature: str | None
    cut: float | None
    left_node: int | None
    right_node: int | None
    gain: float | None
    leaf_value: float | None
    cover: float


@dataclass(frozen=True)
class ModelBundle:
    """Everything needed to score and classify an account from its raw features."""

    scaler: Scaler
    nodes: tuple[TreeNode, ...]
    base_margin: float = 0.0
    threshold: float = DEFAULT_THRESHOLD
    model_id: int = 1

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's input features."""
        return tuple(entry.feature for entry in self.scaler)

    @property
    def trees(self) -> int:
        """The number of trees."""
        return max((node.tree for node in self.nodes), default=0)

    def first_trees(self, count: int) -> ModelBundle:
        """Return the model truncated to its first ``count`` boosting rounds."""
        return replace(
            self, nodes=tuple(node for node in self.nodes if node.tree <= count)
        )

    def blocks(self, size: int) -> Iterator[tuple[int, ModelBundle]]:
        """Split the trees into blocks of ``size``, yielding each block's tree offset and the block as a model."""
        for offset in range(0, max(self.trees, 1), size):
            nodes = (
                node._replace(tree=node.tree - offset)
                for node in self.nodes
                if 0 < node.tree - offset <= size
            )
            yield offset, replace(self, nodes=tuple(nodes))
