"""Test suffix arrays against a naive sort, and passage deduplication against a brute-force index of all windows."""

from __future__ import annotations

import hashlib
import math
import re
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import jobs
from ledgersift.llm.batches import sizes_to_offsets
from ledgersift.llm.repeated_passages import remove_repeated_passages
from ledgersift.llm.suffix_array import build_suffix_arrays
from tests.llm.made_up import make_edge_case_documents, generate_text
from tests.support import assert_same_rows


def brute_force_deduplicate_passages(rows: list[tuple], width: int = 50) -> list[tuple]:
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for _, rank, text in sorted(texts, key=lambda entry: entry[1]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)

    results = []
    for doc_id, rank, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                keep_mask[start : start + width] = bytes(width)
        removed = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, len(text), bytes(compress(text, keep_mask)), removed))
    return results


def assert_matches_brute_force(documents, rows: list[tuple], width: int = 50) -> None:
    actual = remove_repeated_passages(documents(rows), width).collect()
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.removed))) for row in actual],
        brute_force_deduplicate_passages(rows, width),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.binary(max_size=30), st.text("ab", max_size=60).map(str.encode)),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = [
        offset + i
        for text, offset in zip(texts, offsets)
        for i in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_handles_edge_cases_duplicates_and_varied_passage_lengths(documents):
    source = generate_text(1, 400)
    rows = [*make_edge_case_documents(), (50, source), (900, source), (None, source)]
    rows += [(901, generate_text(100, 30_000)[5_000:]), (902, "z" * 51)]
    rows += [
        (200 + size, f"<{source[10 * size : 11 * size]}>") for size in range(40, 60)
    ]
    rows += [
        (20, source[700:730]),
        (21, source[730:760]),
        (30, source[900:1_000] + generate_text(2)),
        (903, generate_text(3) * 3),
    ]
    assert_matches_brute_force(documents, rows)


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
def test_handles_skew_from_shared_line_and_many_duplicates(documents):
    shared_line = generate_text(1, 14)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {shared_line} {generate_text(-doc_id - 999, 9)}",
        )
        for doc_id in range(2, 200)
    ]
    rows += [(doc_id, generate_text(0)) for doc_id in range(200, 400)]
    rows += [(doc_id, "ab " * doc_id) for doc_id in range(400, 410)]
    assert_matches_brute_force(documents, rows)


@pytest.mark.parametrize("width", [16, 50])
def test_handles_spliced_texts_over_binary_alphabet(documents, width):
    rng = Random(width)
    texts = ["".join(rng.choices("a\0", k=400))]
    for _ in range(60):
        slices = [
            (rng.choice(texts), rng.randrange(300), rng.randrange(90)) for _ in range(8)
        ]
        texts.append(
            "".join(text[start : start + size] for text, start, size in slices)
        )
    rng.shuffle(texts)
    assert_matches_brute_force(documents, list(enumerate(texts)), width)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_input_with_no_full_window(documents, rows):
    assert_matches_brute_force(documents, rows)


def test_job_reports_correct_digests(spark, small_dir):
    reference_rows = brute_force_deduplicate_passages(
        jobs.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = [
        (i, n, n - len(deduped), len(spans), hashlib.sha256(deduped).hexdigest())
        for i, n, deduped, spans in reference_rows
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)
