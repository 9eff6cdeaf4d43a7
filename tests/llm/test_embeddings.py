"""Test spherical-cap filters against brute-force codeword search and all-pairs comparison."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs
from ledgersift.llm.cap_filters import CapFilters, ProductCode
from ledgersift.llm.embeddings import find_near_duplicate_vectors
from ledgersift.llm.linking import assign_tiles
from tests.llm.made_up import min_reachable_ids
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    ids = list(range(len(vectors)))
    return [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in zip(ids, min_reachable_ids(ids, adjacency))
    ]


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    rng = np.random.default_rng(1)
    code = ProductCode.random(3, 8, 6, rng)
    vectors = l2_normalize(rng.standard_normal((200, 24)))
    directions = np.zeros((6**3, 24))
    for codeword_id, word_indices in enumerate(product(range(6), repeat=3)):
        directions[codeword_id, code.coordinates] = [
            codebook[:, i] for codebook, i in zip(code.words, word_indices)
        ]
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    assert sorted(zip(*code.decode(vectors, 0.4))) == list(
        zip(*np.nonzero(vectors @ directions.T >= 0.4))
    )


@pytest.mark.parametrize("count", [1_000, 1_000_000, 100_000_000])
def test_filters_maintain_recall_and_become_more_selective_as_table_grows(count):
    rng = np.random.default_rng(2)
    filters = CapFilters(64, count, 0.9, 0.995, seed=42)
    vectors = l2_normalize(rng.standard_normal((500, 64)))
    neighbors = rotate_vectors(vectors, 0.9, rng)
    buckets, neighbor_buckets = (
        filters.passed_by(pa.array(side.tolist())).to_pylist()
        for side in (vectors, neighbors)
    )
    assert (
        np.mean(
            [bool({*left} & {*right}) for left, right in zip(buckets, neighbor_buckets)]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                len({*left} & {*right})
                for left, right in zip(buckets, neighbor_buckets[1:])
            ]
        )
        < 50_000 / count
    )


def test_matches_pairs_just_above_threshold_and_none_below(table):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.standard_normal((600, 64)))
    vectors = np.vstack(
        [
            vectors,
            rotate_vectors(vectors[:300], 0.9 + 1e-9, rng),
            rotate_vectors(vectors[300:], 0.9 - 1e-9, rng),
        ]
    )
    result = (
        find_near_duplicate_vectors(
            table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        )
        .orderBy("vec_id")
        .toPandas()
    )
    assert result.n_links[:300].mean() > 0.97 and result.n_links.max() == 1
    assert result.n_links[300:600].sum() == 0


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
def test_counts_each_edge_once_for_dense_cluster_duplicates_and_chain(
    table, monkeypatch
):
    monkeypatch.setattr("ledgersift.llm.embeddings.BLOCK_ROWS", 70)
    rng = np.random.default_rng(4)
    chain = [l2_normalize(rng.standard_normal(48))]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.94, rng))
    cluster = np.vstack(
        [
            rotate_vectors(np.tile(chain[0], (150, 1)), cosine, rng)
            for cosine in (0.998, 0.97)
        ]
    )
    duplicates = [*[cluster[:2]] * 30, 7 * cluster[:5]]
    unrelated = rng.normal(size=(99, 48))
    vectors = rng.permutation(np.vstack([cluster, *duplicates, chain[5:], unrelated]))
    result = find_near_duplicate_vectors(
        table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), recall=0.9999
    )
    assert_same_rows(result, brute_force_duplicate_clusters(vectors))


def test_tiling_skips_pairs_within_large_clique_and_covers_others_once(table):
    members = [
        (7, node, 1 if node < 200 else 2 if node < 204 else None) for node in range(215)
    ]
    members += [(8, 0, 1), (8, 1, 1)]
    tiled = assign_tiles(
        table(members, "bucket long, node long, clique long"), 10, "clique"
    ).collect()
    pairs = [
        sorted([a.node, b.node])
        for a, b in combinations(tiled, 2)
        if a.tile == b.tile and a.side == -b.side
    ]
    assert sorted(pairs) == [
        [left, right] for left, right in combinations(range(215), 2) if right >= 200
    ]


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, 0.0]),
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
        (None, [0.0, 2.0]),
        (None, None),
    ]
    vectors = table(rows, EMBEDDINGS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("node", "copies", "kept", "bucket")}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (None, 0, None, False),
    ]
    assert_same_rows(find_near_duplicate_vectors(vectors), expected)


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicate_vectors(table([], EMBEDDINGS_SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    vectors = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
        .embedding
    )
    assert_same_rows(
        jobs.embedding_components(spark, small_dir),
        brute_force_duplicate_clusters(np.stack(vectors).astype(float)),
    )
