"""Tests that skew-aware operators spread large groups across tasks and match the naive results."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.operators.ordering import exact_quantiles, running_totals
from ledgersift.operators.skew import HOT_ROWS, HotKeys, repeat_rows
from tests.support import assert_same_rows


def largest_task_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_span_partitions(table):
    rng = random.Random(3)
    counts = {
        "big": [rng.randrange(5) for _ in range(900)],
        "small": [4],
        "zero": [0, 0],
    }
    rows = [
        (group, -index, n)
        for group, values in counts.items()
        for index, n in enumerate(values)
    ]
    totals = running_totals(
        table(rows, "g string, v int, n bigint"), ["g"], F.desc("v"), ["n"]
    )
    assert_same_rows(
        totals,
        [
            (group, -index, values[index], running_total, sum(values))
            for group, values in counts.items()
            for index, running_total in enumerate(itertools.accumulate(values))
        ],
    )
    assert largest_task_share(totals.where("n_so_far >= 0")) < 0.5


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(table, accuracy):
    rng = np.random.default_rng(5)
    groups = {
        "skewed": rng.lognormal(0, 4, 5_001),
        "tied": np.concatenate([np.zeros(2_000), rng.integers(0, 4, 2_000)]),
        "two humps": np.concatenate(
            [rng.normal(-1e9, 1, 500), rng.normal(1e9, 1, 500)]
        ),
        "four": np.array([1.0, 2.0, 4.0, 100.0]),
        "one": np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("four", None), ("none", None)]
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    assert_same_rows(
        exact_quantiles(
            table(rows, "g string, value double").repartition(7),
            ["g"],
            probabilities,
            accuracy,
        ),
        [
            (name, *np.quantile(values, list(probabilities.values())).tolist())
            for name, values in groups.items()
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, how):
    keys = ["hub"] * 200 + ["unmatched hub"] * 50 + [None] * 50 + ["cold", "unmatched"]
    df = table(zip(keys, itertools.count()), "k string, other int")
    lookup = table(
        [("hub", 1), ("cold", 2), ("unused", 3), (None, 4)], "k string, v int"
    )
    hot_keys = HotKeys.of(df, "k")
    assert len(hot_keys.hashes) == 3
    assert_same_rows(
        hot_keys.join(df, lookup, "k", spread_by="other", how=how),
        df.join(lookup, "k", how),
    )


def test_salted_join_spreads_hot_key_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(4 * HOT_ROWS).selectExpr(
        "id AS other", f"if(id < {2 * HOT_ROWS}, 0, id) AS k"
    )
    lookup = spark.range(4 * HOT_ROWS).toDF("k")
    assert largest_task_share(df.join(lookup, "k")) > 0.5
    assert (
        largest_task_share(HotKeys.of(df, "k").join(df, lookup, "k", spread_by="other"))
        < 0.2
    )


def test_repeat_rows_spreads_large_counts_across_tasks(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = [("hot", 40 * HOT_ROWS + 1), ("exact", HOT_ROWS), (None, 1)]
    repeated = repeat_rows(table(counts, "acct string, copies bigint"), "copies")
    assert_same_rows(repeated.groupBy("acct").count(), counts)
    assert largest_task_share(repeated) < 0.3
