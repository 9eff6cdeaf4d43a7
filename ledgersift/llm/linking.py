"""Compare bucket members in tiles of bounded size and group the matches into connected components.

The full list of pairs is never materialized: each tile is compared in memory and emits only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import groups, rebatch_by_key
from ledgersift.operators.components import connected_components
from ledgersift.operators.skew import HotKeys
from ledgersift.sources.workspace import materialize


def assign_tiles(
    members_df: DataFrame, block_rows: int, clique_col: str | None = None
) -> DataFrame:
    """Add ``tile`` and ``side`` to a materialized table of ``bucket`` and ``node``, dropping single-member buckets.

    Each bucket is hashed into blocks of about ``block_rows`` members, with one tile per block and per pair of blocks.
    Any two members are thus compared in exactly one tile, and a skewed bucket is spread across many tasks. Members with
    the same ``clique_col`` value need no comparison, so a bucket's largest clique gets its own blocks, which are paired
    only with blocks outside the clique.
    """
    labelled_df = members_df.withColumn(
        "label", F.col(clique_col) if clique_col else F.lit(None).cast("long")
    )
    counts_df = labelled_df.selectExpr("bucket", "label", "1 AS count", "0 AS inner")
    if clique_col:
        counts_df = labelled_df.groupBy("bucket", "label").agg(
            F.expr("count(*) AS count"), F.expr("count(label) AS inner")
        )
    sizes_df = materialize(
        counts_df.groupBy("bucket")
        .agg(
            F.expr("sum(count) AS count"),
            F.expr("max(inner) AS inner"),
            F.expr("max_by(label, inner) AS largest"),
        )
        .where("count > greatest(inner, 1)")
    )
    block_expr = """if(label = largest, plain_blocks + pmod(xxhash64(node), blocks - plain_blocks),
                      pmod(xxhash64(node), plain_blocks))"""
    return (
        HotKeys.from_sizes(sizes_df, "count", "bucket")
        .join(labelled_df, sizes_df, "bucket", spread_by="node")
        .withColumn("plain_blocks", F.expr(f"ceil((count - inner) / {block_rows})"))
        .withColumn("blocks", F.expr(f"plain_blocks + ceil(inner / {block_rows})"))
        .withColumn("own", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, if(label = largest, plain_blocks, blocks) - 1))"
            ),
        )
        .withColumn("tile", F.expr("least(own, other) * blocks + greatest(own, other)"))
        .selectExpr(*members_df.columns, "tile", "int(sign(own - other)) AS side")
    )


def compare_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``compare(left, right)`` to every tile. When a block is compared with itself, ``left is right``."""

    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        if tile["side"][0].as_py() == 0:
            return compare(tile, tile)
        left, right = (tile.filter(pc.equal(tile["side"], side)) for side in (-1, 1))
        return compare(left, right) if left and right else None

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", "tile"):
            if results := list(
                filter(None, map(compare_tile, groups([batch], "bucket", "tile")))
            ):
                yield pa.concat_batches(results)

    return (
        tiled_df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(compare_partition, schema)
    )


def extract_tile_edges(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Convert a left-by-right adjacency matrix into the tile's nodes and each edge's source and destination indices."""
    if left is right:
        return left["node"], *np.nonzero(np.triu(adjacency, 1))
    src, dst = np.nonzero(adjacency)
    return pa.concat_arrays([left["node"], right["node"]]), src, dst + len(left)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest index in its connected component."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each component's ``root`` node and ``component_id`` (its minimum ``first_id``) to distinct ``node`` rows."""
    roots_df = connected_components(edges_df.toDF("from_acct", "to_acct")).toDF(
        "node", "root"
    )
    labelled_df = materialize(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components_df = materialize(
        labelled_df.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
        )
    )
    hot_keys = HotKeys.from_sizes(components_df, "nodes", "root")
    return hot_keys.join(
        labelled_df, components_df.drop("nodes"), "root", spread_by="node"
    )
