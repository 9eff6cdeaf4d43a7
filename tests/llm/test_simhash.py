"""Test SimHash fingerprints against a reference implementation, and clusters against an all-pairs comparison."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from ledgersift.llm import jobs
from ledgersift.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_texts,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    min_reachable_ids,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_duplicate_clusters(
    rows: list[tuple], max_distance: int = 3
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    adjacency = np.array(
        [
            [(left ^ right).bit_count() <= max_distance for right in fingerprints]
            for left in fingerprints
        ]
    )
    return list(zip(ids, fingerprints, min_reachable_ids(ids, adjacency)))


def make_near_duplicates(count: int) -> list[tuple]:
    """Generate documents that each differ from an earlier one by one word, forming chains and dense clusters."""
    rng = Random(1)
    texts = [generate_text(1, 150).split()]
    for i in range(count):
        texts.append(words := rng.choice(texts).copy())
        words[rng.randrange(len(words))] = f"edit{i}"
    return [(1_000 + i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "four words tie bits",
        generate_text(1),
        pytest.param("a b " * 70_000, id="long"),
    ],
)
def test_fingerprints_match_reference(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (7, 3)])
def test_finds_all_near_duplicates_in_skewed_buckets(
    documents, monkeypatch, distance, segments
):
    monkeypatch.setattr("ledgersift.llm.simhash.BLOCK_ROWS", 4)
    rows = (
        make_edge_case_documents(3_000)
        + make_near_duplicates(200)
        + [(doc_id, generate_text(9)) for doc_id in range(300, 400)]
    )
    actual = find_near_duplicate_texts(
        documents(rows), max_distance=distance, segments=segments
    ).collect()
    assert_same_rows(
        [(i, fingerprint % 2**64, cluster_id) for i, fingerprint, cluster_id in actual],
        brute_force_duplicate_clusters(rows, distance),
    )


def test_deduplication_keeps_one_full_row_per_cluster(documents):
    rows = [
        (5, generate_text(1), "en"),
        (3, generate_text(1).encode().upper().decode(), "de"),
        (None, generate_text(1)),
        (7, None),
        (8, " "),
    ]
    rows += [
        (9, generate_text(2)),
        (9, generate_text(2)),
        (9, generate_text(3)),
        (None, generate_text(4)),
        (None, generate_text(4)),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(rows)),
        documents([rows[i] for i in (1, 3, 5, 7, 8)]),
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_shuffles_text_once(spark, small_dir):
    deduped_df = drop_near_duplicates(jobs.read_documents(spark, small_dir))
    shuffles = re.findall(r"\) Exchange\nInput .*", get_physical_plan(deduped_df))
    assert (
        sum(bool(re.search(r"\b(text|row|first)#", columns)) for columns in shuffles)
        == 1
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        find_near_duplicate_texts(documents([])).count()
        == drop_near_duplicates(documents([])).count()
        == 0
    )


def test_job_matches_brute_force(spark, small_dir):
    reference_rows = brute_force_duplicate_clusters(
        jobs.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_rows
    ]
    assert_same_rows(jobs.simhash_components(spark, small_dir), expected)
