"""Deterministic stratified splits with exact class counts.

Accounts are ordered by a seeded MD5 hash of their key, so assignment is independent of row order and
partitioning. No class is fully sorted: a histogram of hash prefixes locates each split boundary, only
the accounts in that bucket are ranked, and each account is assigned by comparison with the boundary key.

Both operators scan ``accounts`` (``acct``, ``label``) three times, so pass a materialized table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Three hex digits: at most 4,096 histogram rows per class, and about 1/4,096 of a class to rank per boundary.
_PREFIX_LENGTH = 3


def stratified_split(
    accounts: DataFrame, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a stratified ``split`` column: 'test' for ``test_share`` of the accounts (rounded up), otherwise 'train'."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def compute_test_boundaries(class_counts: Counter[int]) -> dict[int, list[int]]:
        test_size = math.ceil(Fraction(str(test_share)) * class_counts.total())
        positives = math.floor(
            Fraction(test_size * class_counts[1], class_counts.total() or 1)
            + Fraction(1, 2)
        )
        return {0: [test_size - positives], 1: [positives]}

    split_index = _stratified_part_index(accounts, f"{seed}:", compute_test_boundaries)
    return accounts.withColumn(
        "split", F.when(split_index == 0, "test").otherwise("train")
    )


def stratified_folds(
    accounts: DataFrame, num_folds: int = 3, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")

    def compute_fold_boundaries(class_counts: Counter[int]) -> dict[int, list[int]]:
        return {
            label: [size * fold // num_folds for fold in range(1, num_folds)]
            for label, size in class_counts.items()
        }

    return accounts.withColumn(
        "fold",
        _stratified_part_index(accounts, f"fold:{seed}:", compute_fold_boundaries),
    )


def filter_train_rows(accounts: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'train'."""
    return accounts.where("split = 'train'")


def filter_test_rows(accounts: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'test'."""
    return accounts.where("split = 'test'")


def _stratified_part_index(
    accounts: DataFrame,
    salt: str,
    boundary_fn: Callable[[Counter[int]], dict[int, list[int]]],
) -> Column:
    """Count the split boundaries preceding each account in its class. A boundary is a row offset in hash order."""
    sort_key = F.concat(F.md5(F.concat(F.lit(salt), "acct")), "acct")
    keyed = accounts.select("label", sort_key.alias("key")).withColumn(
        "bucket", F.expr(f"concat(label, ':', left(key, {_PREFIX_LENGTH}))")
    )
    histogram = sorted(keyed.groupBy("bucket", "label").count().collect())
    class_counts: Counter[int] = Counter()
    for _, label, count in histogram:
        class_counts[label] += count
    boundaries = boundary_fn(class_counts)

    positions, offsets = [], Counter()
    for bucket, label, count in histogram:
        positions += [
            (label, bucket, boundary - offsets[label])
            for boundary in boundaries[label]
            if 0 < boundary - offsets[label] <= count
        ]
        offsets[label] += count
    boundary_keys = _get_keys_at_ranks(keyed, positions)
    boundary_keys += [
        (label, "")
        for label in boundaries
        for boundary in boundaries[label]
        if boundary == 0
    ]

    past_boundary = [
        ((F.col("label") == label) & (sort_key > key)).cast("int")
        for label, key in boundary_keys
    ]
    return sum(past_boundary, F.lit(0))


def _get_keys_at_ranks(
    keyed: DataFrame, positions: list[tuple[int, str, int]]
) -> list[tuple[int, str]]:
    """Return the label and sort key at each (label, bucket, rank within the bucket) position."""
    if not positions:
        return []
    ranked_rows = (
        keyed.where(F.col("bucket").isin([bucket for _, bucket, _ in positions]))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
        )
        .where(F.col("rank").isin([rank for _, _, rank in positions]))
        .collect()
    )
    keys = {(row.bucket, row.rank): row.key for row in ranked_rows}
    return [(label, keys[bucket, rank]) for label, bucket, rank in positions]
