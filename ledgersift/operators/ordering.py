"""Exact running totals and quantiles over groups that are far too large for one task.

A window partitioned by label, feature or model would sort every account in a handful of tasks, and
Spark's exact ``percentile`` holds a whole group in one buffer. These operators avoid both bottlenecks.

They are intended for grouping keys whose cardinality does not grow with the data (features, labels, models,
boosting rounds), because they broadcast up to one row per group and shuffle partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.sources.workspace import materialize

SKETCH_ACCURACY = 10_000


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, count_cols: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum (``_so_far``) and a group total (``_total``) for each of ``count_cols``.

    ``order_by`` must be unique within a group, so aggregate ties first; this also removes skew from a
    dominant value. Rows are range-partitioned into similar sizes. Each partition is summed independently
    and offset by the totals of the preceding partitions, which take one row per partition and group.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*by, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*by, "_range"]

    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *range_keys,
            *[
                F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(f"{name}_so_far")
                for name in count_cols
            ],
            *[
                F.sum(name).over(all_ranges).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), range_keys)
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far")
                + F.sum(name).over(local_window)
                for name in count_cols
            }
        )
        .drop("_range")
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value``, one column per entry in ``quantiles``.

    A sketch with a guaranteed rank error brackets each quantile. A second pass only counts the values
    outside the brackets, so no more than 8 / ``accuracy`` of a group per quantile is shuffled and
    sorted. ``accuracy`` trades sketch size against that fraction and never changes the result.
    ``df`` is scanned twice, so it should be materialized.
    """
    non_null = df.where("value IS NOT NULL").select(*by, "value")
    edges = [
        min(max(q + sign * 3 / accuracy, 0.0), 1.0)
        for q in quantiles.values()
        for sign in (-1, 1)
    ]
    brackets = non_null.groupBy(*by).agg(
        F.percentile_approx("value", edges, accuracy).alias("edges")
    )

    lower_indices = range(0, len(edges), 2)
    gap_index = " + ".join(f"int(value > edges[{i + 1}])" for i in lower_indices)
    in_bracket = " OR ".join(
        f"value BETWEEN edges[{i}] AND edges[{i + 1}]" for i in lower_indices
    )
    buckets = (
        non_null.join(F.broadcast(brackets), list(by))
        .groupBy(
            *by,
            F.expr(f"{gap_index} AS gap"),
            F.expr(f"if({in_bracket}, value, NULL) AS kept"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
    )

    cumulative_window = Window.partitionBy(*by).orderBy("low")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = buckets.withColumns(
        {
            "end": F.sum("size").over(cumulative_window),
            "last_rank": F.sum("size").over(group_window) - 1,
        }
    )
    return ranked.groupBy(*by).agg(
        *[_interpolate_quantile(q).alias(name) for name, q in quantiles.items()]
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Interpolate a quantile over ranked buckets. Each target rank is in a bracket or at the boundary of a gap."""
    position = f"({quantile}D * last_rank)"
    lower = f"max(if(end - size <= floor({position}), if(end - size = floor({position}), low, high), NULL))"
    upper = f"min(if(end > ceil({position}), if(end - size = ceil({position}), low, high), NULL))"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )
