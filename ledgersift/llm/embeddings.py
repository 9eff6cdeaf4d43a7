"""Find near-duplicate embeddings by bucketing vectors with spherical-cap filters and verifying cosine similarity.

Each vector lands in tens of buckets, so only a quantized copy is shuffled to all of them. The full vector is sent
only to the buckets where its quantized copy has a candidate match.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import find_key_runs
from ledgersift.llm.cap_filters import CapFilters, normalize_vectors
from ledgersift.llm.coarse_vectors import quantize_vectors, may_meet_threshold
from ledgersift.llm.linking import (
    assign_tiles,
    compare_tiles,
    label_components,
    extract_tile_edges,
    with_component_id,
)
from ledgersift.operators.skew import HotKeys
from ledgersift.sources.workspace import materialize, short_lived_shuffles

BLOCK_ROWS = 1_024

_VECTOR_BATCH_SIZE = 2_048
_ROUNDING_TOLERANCE = 1e-9
_CANDIDATES_SCHEMA = "node struct<a: long, b: long>, bucket long, tile long, side int"
_EDGES_SCHEMA = (
    "node struct<a: long, b: long>, other struct<a: long, b: long>, partners long"
)


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995, seed: int = 42
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` per ``vec_id``/``embedding`` row.

    Two rows match if they share a filter and their double-precision cosine similarity is at least ``threshold``. There
    are no false positives, and each match is found with a probability of about ``recall`` or more. Identical vectors
    are deduplicated before the search and always match. Matches in a dense cluster are counted without pairwise checks.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of different
    lengths never match. Duplicate rows and ids each get an output row and count as separate vectors. A null id is never
    the minimum and is not kept. Other columns are ignored, and empty input produces empty output.
    """
    is_valid_expr = "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"
    hash_expr = "struct(xxhash64(1, embedding) AS a, xxhash64(2, embedding) AS b)"
    hashed_df = vectors.selectExpr(
        "vec_id", f"if({is_valid_expr}, {hash_expr}, NULL) AS node", "embedding"
    )
    distinct_df = materialize(
        hashed_df.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    with short_lived_shuffles(vectors.sparkSession):
        edges_df = materialize(
            _find_similarity_edges(distinct_df, threshold, recall, seed)
        )

    degrees_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes_df = with_component_id(
        distinct_df.drop("embedding").join(degrees_df, "node", "left"),
        edges_df.select("node", "other"),
    )
    joined_df = HotKeys.from_sizes(distinct_df, "copies", "node").join(
        hashed_df, nodes_df, "node", spread_by="vec_id"
    )
    return (
        joined_df.selectExpr(
            "vec_id", "copies - 1 + zeroifnull(partners) AS n_links", "component_id"
        )
        .union(hashed_df.where("node IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))
    )


def _find_similarity_edges(
    distinct_df: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return an edge from each matched ``node`` to its root ``other``, with its match count, per tile or clique."""
    dimension, num_vectors = distinct_df.selectExpr(
        "zeroifnull(max(size(embedding)))", "count(*)"
    ).first()
    cap_filters = CapFilters(dimension, num_vectors, threshold, recall, seed)

    @F.arrow_udf("filters array<long>, coarse binary")
    def index_vectors(vectors: pa.Array) -> pa.Array:
        batches = [
            vectors.slice(start, _VECTOR_BATCH_SIZE)
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
        ]
        filters = pa.concat_arrays([cap_filters.passed_by(batch) for batch in batches])
        quantized = pa.concat_arrays(
            [quantize_vectors(cap_filters.rotated(batch)) for batch in batches]
        )
        return pa.StructArray.from_arrays([filters, quantized], ["filters", "coarse"])

    indexed_df = materialize(
        distinct_df.select("node", index_vectors("embedding").alias("found")).select(
            "node", "found.*"
        )
    )
    cliques_df = materialize(
        _find_cliques(
            indexed_df.selectExpr("node", "explode(filters) AS bucket"),
            distinct_df,
            threshold,
        )
    )
    labelled_df = materialize(
        indexed_df.join(cliques_df.select("node", "clique"), "node", "left")
    )
    members_df = labelled_df.selectExpr(
        "node", "clique", "coarse", "explode(filters) AS bucket"
    )
    quantized_tiles_df = assign_tiles(members_df, BLOCK_ROWS, "clique").drop("clique")
    candidates_df = (
        materialize(
            compare_tiles(
                quantized_tiles_df,
                partial(_find_tile_candidates, threshold),
                _CANDIDATES_SCHEMA,
            )
        )
        .join(labelled_df.join(distinct_df, "node"), "node")
        .withColumn(
            "counted_in",
            F.expr(
                "filter(array_append(filters, -1 - clique), other -> other < bucket)"
            ),
        )
        .drop("filters", "coarse", "first_id", "clique")
    )
    verified_df = compare_tiles(
        candidates_df, partial(_verify_candidates, threshold), _EDGES_SCHEMA
    )

    sizes_df = materialize(
        cliques_df.groupBy("clique").agg(
            F.min("node").alias("other"), F.sum("copies").alias("rows")
        )
    )
    clique_edges_df = HotKeys.from_sizes(sizes_df, "rows", "clique").join(
        cliques_df, sizes_df, "clique", spread_by="node"
    )
    return verified_df.union(
        clique_edges_df.selectExpr("node", "other", "rows - copies")
    )


def _find_cliques(
    members_df: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    """Find nodes in oversized buckets within half the threshold angle of a leader, which must all match each other.

    Each node is compared only with the leader of its largest bucket, whose id is used as the ``clique`` id.
    """

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        dimension = max(
            pc.max(pc.list_value_length(side)).as_py() for side in (left, right)
        )
        return pa.array(
            np.vecdot(
                normalize_vectors(left, dimension), normalize_vectors(right, dimension)
            )
        )

    large_buckets_df = materialize(
        members_df.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
    )
    hot_keys = HotKeys.from_sizes(large_buckets_df, "count", "bucket")
    by_node = hot_keys.join(
        members_df, large_buckets_df, "bucket", spread_by="node"
    ).groupBy("node")
    assigned_df = materialize(
        by_node.agg(F.expr("max(struct(count, bucket)).bucket AS clique")).join(
            distinct_df, "node"
        )
    )
    leaders_df = assigned_df.groupBy("clique").agg(
        F.min_by("embedding", "node").alias("leader")
    )
    return (
        hot_keys.join(assigned_df, leaders_df, "clique", spread_by="node")
        .where("size(embedding) = size(leader)")
        .where(
            cosine_similarity("embedding", "leader")
            >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
        )
        .select("node", "clique", "copies")
    )


def _find_tile_candidates(
    threshold: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the members of a tile that may have a match in it, based on their quantized vectors."""
    is_candidate = may_meet_threshold(left["coarse"], right["coarse"], threshold)
    if left is right:
        np.fill_diagonal(is_candidate, False)
        candidates = left.filter(is_candidate.any(axis=1))
    else:
        candidates = pa.concat_batches(
            [
                left.filter(is_candidate.any(axis=1)),
                right.filter(is_candidate.any(axis=0)),
            ]
        )
    return candidates.select(["node", "bucket", "tile", "side"])


def _verify_candidates(
    threshold: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return a tile's verified edges. Each pair is counted once, in its clique or else in its first shared filter."""
    lengths = [
        pc.list_value_length(side["embedding"]).to_numpy() for side in (left, right)
    ]
    dimension = max(map(np.max, lengths))
    left_unit = normalize_vectors(left["embedding"], dimension)
    is_match = (
        left_unit
        @ (
            left_unit
            if left is right
            else normalize_vectors(right["embedding"], dimension)
        ).T
        >= threshold
    )
    if left is right:
        np.fill_diagonal(is_match, False)
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    if not len(rows):
        return None
    already_counted = _pairwise_overlap(
        left["counted_in"].take(rows), right["counted_in"].take(columns)
    )
    is_match[np.ix_(rows, columns)] &= ~already_counted & np.equal.outer(
        lengths[0][rows], lengths[1][columns]
    )

    nodes, src, dst = extract_tile_edges(left, right, is_match)
    copies = np.concatenate([left["copies"], right["copies"]])
    match_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = label_components(len(nodes), src, dst)
    edges = pa.record_batch(
        {
            "node": nodes,
            "other": nodes.take(roots),
            "partners": match_counts.astype(np.int64),
        }
    )
    return edges.filter(match_counts > 0)


def _pairwise_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a boolean matrix of whether each list in ``left`` shares a value with each list in ``right``."""
    values, value_indices = np.unique(
        np.concatenate([left.flatten(), right.flatten()]), return_inverse=True
    )
    row, column = (pc.list_parent_indices(side).to_numpy() for side in (left, right))
    value_bitmaps = np.zeros((len(values), len(right) // 64 + 1), "<i8")
    np.bitwise_or.at(
        value_bitmaps, (value_indices[len(row) :], column // 64), 1 << column % 64
    )
    overlap_bitmaps = np.zeros((len(left), value_bitmaps.shape[1]), "<i8")
    starts, _ = find_key_runs(row)
    overlap_bitmaps[row[starts]] = np.bitwise_or.reduceat(
        value_bitmaps[value_indices[: len(row)]], starts
    )
    return np.unpackbits(
        overlap_bitmaps.view(np.uint8), axis=1, count=len(right), bitorder="little"
    ).view(bool)
