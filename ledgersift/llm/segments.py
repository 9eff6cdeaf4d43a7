"""Shard the windows of a corpus by content and filter out those that cannot match, without shuffling any text.

A window is a substring of the minimum length to remove. Its anchor is its minimizer: the smallest hash among its
substrings of half that length. Identical windows therefore have the same anchor regardless of position. Consecutive
windows with the same anchor form a segment.

Identical segments are deduplicated, keeping the earliest. If no other remaining segment shares its anchor, nothing
else can match it. Otherwise it is a candidate (``_CONTESTED``), and its bytes must be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgersift.llm.batches import (
    binary_column,
    byte_view,
    groups,
    sizes_to_offsets,
    concat_ranges,
    find_key_runs,
    split_text_batches,
)

# A document is keyed by its id (``rank``) and, since ids may repeat, a hash of its text (``variant``).
DOC_KEY_COLUMNS = ["rank", "variant"]
# A mark is a run of consecutive windows in a document: ``start`` is its byte offset and ``windows`` the window count.
MARKS_SCHEMA = "rank long, variant int, start int, windows byte"

# Bytes of text processed at a time when hashing, and when classifying segments before and after the shuffle.
_HASHED_BYTES = 64 << 10
_SLICE_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20
_MAX_SEGMENT_WINDOWS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ALONE, _CONTESTED, _COPY = range(3)
_SEGMENT_DTYPES = {
    "anchor": "u4",
    "digest": "u8",
    "rank": "i8",
    "variant": "i4",
    "start": "i4",
    "windows": "i1",
    "state": "i1",
}

_Segments = dict[str, np.ndarray]


def find_candidate_segments(
    texts: DataFrame, width: int, num_partitions: int
) -> DataFrame:
    """Return marks for the candidate and duplicate (``is_copy``) segments of binary texts with document keys."""
    buckets = max(
        num_partitions,
        texts.selectExpr("zeroifnull(sum(length(text)))").first()[0] // _BUCKET_BYTES,
    )
    packed_schema = ", ".join(f"{name} binary" for name in _SEGMENT_DTYPES)
    # A segment's bucket depends on its neighbours in the task, so sort to keep task retries deterministic.
    return (
        texts.sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(
            partial(_partition_segments, width, buckets), f"bucket int, {packed_schema}"
        )
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_classify_bucket_segments, f"{MARKS_SCHEMA}, is_copy boolean")
    )


def window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of the window at every position. Windows that extend past the end are zero-padded."""
    ngram_length = width // 2 + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)).copy()
    hashes = np.zeros(len(padded) - ngram_length, np.uint64)
    for offset in [*range(0, ngram_length - 8, 8), ngram_length - 8]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    ngrams_covered = 1
    ngrams_per_window = width - ngram_length + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered = ngrams_covered + step
    return hashes


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of windows with the same anchor."""
    positions, values = [], []
    for chunk_start in range(0, len(data) + 1, _HASHED_BYTES):
        anchors = window_anchors(
            data[chunk_start : chunk_start + _HASHED_BYTES + width], width
        )[:_HASHED_BYTES]
        run_starts, _ = find_key_runs(anchors)
        positions.append(chunk_start + run_starts)
        values.append(anchors[run_starts])
    return np.concatenate(positions), np.concatenate(values)


def _extract_segments(docs: pa.RecordBatch, width: int) -> _Segments:
    data, offsets = byte_view(docs["text"])
    run_starts, anchors = _find_anchor_changes(data, width)
    window_start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds = np.sort(
        np.concatenate([run_starts, offsets, window_start_limits]), kind="stable"
    )
    doc_indices = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    sizes = np.where(bounds[:-1] < window_start_limits[doc_indices], np.diff(bounds), 0)

    # Periodic text can keep the same anchor indefinitely, so split long runs.
    segments_per_run = -(-sizes // _MAX_SEGMENT_WINDOWS)
    offsets_in_run = (
        concat_ranges(np.zeros_like(segments_per_run), segments_per_run)
        * _MAX_SEGMENT_WINDOWS
    )
    starts = bounds[:-1].repeat(segments_per_run) + offsets_in_run
    sizes = (sizes.repeat(segments_per_run) - offsets_in_run).clip(
        max=_MAX_SEGMENT_WINDOWS
    )
    doc_indices = doc_indices.repeat(segments_per_run)
    byte_slices = map(slice, memoryview(starts), memoryview(starts + sizes + width - 1))
    return {
        "anchor": anchors[np.searchsorted(run_starts, starts, "right") - 1],
        "digest": np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(data.tobytes().__getitem__, byte_slices)),
            np.uint64,
        ),
        "rank": docs["rank"].to_numpy()[doc_indices],
        "variant": docs["variant"].to_numpy()[doc_indices],
        "start": (starts - offsets[doc_indices]).astype(np.int32),
        "windows": sizes.astype(np.int8),
        "state": np.full(len(starts), _ALONE, np.int8),
    }


def _classify_segments(segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
    """Update each segment's ``state`` in place by comparing anchors and digests across the given segments.

    Returns the indices of representative non-duplicate segments: one per digest, and one per anchor.
    """
    order = np.argsort(
        segments["anchor"].astype(np.uint64) << 32 | segments["digest"] >> 32
    )
    anchor, rank, state = (
        segments[name][order] for name in ("anchor", "rank", "state")
    )
    digest_starts, digest_counts = find_key_runs(anchor, segments["digest"][order])
    is_copy = (state == _COPY) | (
        rank > np.minimum.reduceat(rank, digest_starts).repeat(digest_counts)
    )
    anchor_starts, anchor_counts = find_key_runs(anchor)
    is_shared_anchor = np.logical_or.reduceat(state == _CONTESTED, anchor_starts) | (
        np.add.reduceat(~is_copy, anchor_starts) > 1
    )
    segments["state"][order] = np.where(
        is_copy, _COPY, is_shared_anchor.repeat(anchor_counts) * _CONTESTED
    )

    earliest_indices = order[~is_copy]
    anchor = anchor[~is_copy]
    return (
        earliest_indices[
            find_key_runs(anchor, segments["digest"][earliest_indices])[0]
        ],
        earliest_indices[find_key_runs(anchor)[0]],
    )


def _partition_segments(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Classify the segments of each text slice locally, and pack them into one row per bucket.

    To avoid skew, each slice sends an anchor's bucket only one segment, whose state summarizes the rest. Other distinct
    segments are bucketed by digest to co-locate them with their duplicates, and the remainder by document.
    """
    for docs in split_text_batches(batches, _SLICE_BYTES):
        segments = _extract_segments(docs, width)
        first_per_digest, first_per_anchor = _classify_segments(segments)
        bucket_ids = segments["variant"] % buckets
        bucket_ids[first_per_digest] = segments["digest"][first_per_digest] % buckets
        bucket_ids[first_per_anchor] = (
            segments["anchor"][first_per_anchor] * _HASH_MULTIPLIER >> 32
        ) % buckets

        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        starts, sizes = find_key_runs(bucket_ids[order])
        bucket_offsets = sizes_to_offsets(sizes)
        packed_columns = {
            name: binary_column(segments[name][order].astype(dtype), bucket_offsets)
            for name, dtype in _SEGMENT_DTYPES.items()
        }
        yield pa.record_batch({"bucket": bucket_ids[order[starts]], **packed_columns})


def _classify_bucket_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield marks for the duplicate and candidate segments in each bucket.

    Anchors arrive truncated to 32 bits; at worst, a collision produces a false-positive candidate.
    """
    for bucket in groups(batches, "bucket"):
        segments = {
            name: byte_view(bucket[name])[0].view(dtype)
            for name, dtype in _SEGMENT_DTYPES.items()
        }
        state = segments["state"] = segments["state"].copy()
        _classify_segments(segments)
        marks = {
            name: segments[name] for name in (*DOC_KEY_COLUMNS, "start", "windows")
        }
        yield pa.record_batch({**marks, "is_copy": state == _COPY}).filter(
            state != _ALONE
        )
