"""Exact substring deduplication: remove passages that appear in an earlier document, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so windows are sharded by anchor (see ``segments``) and
duplicate segments are reduced to their earliest occurrence. The bytes of each shard's candidate segments are then
shuffled to one task, where a suffix array makes identical windows adjacent. A skewed anchor with too many bytes for
one shard, such as at the edge of a very common line, is split further by window hash, so that each group holds one
window and its duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.batches import (
    binary_column,
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    find_key_runs,
    slice_by_size,
    split_text_batches,
    rebatch_by_key,
)
from ledgersift.llm.segments import (
    DOC_KEY_COLUMNS,
    MARKS_SCHEMA,
    find_candidate_segments,
    window_anchors,
)
from ledgersift.llm.suffix_array import build_suffix_arrays
from ledgersift.operators.skew import HotKeys
from ledgersift.sources.workspace import (
    keeps_only_result,
    materialize,
    short_lived_shuffles,
)

SHARD_BYTES = 4_096

_BATCH_BYTES = 512 << 10
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged ``removed`` ranges and the ``kept`` bytes of ``text`` for each row.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in the original text of a
    document with a smaller id. Ranges are UTF-8 byte offsets and may split a character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated against
    each other, and each gets its own result. A null id sorts last. Other columns are ignored, and empty input gives
    empty output.
    """
    if min_bytes < 16:
        raise ValueError("passages must be at least 16 bytes long")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce(bigint(doc_id), {np.iinfo(np.int64).max}) AS rank",
        "hash(text) AS variant",
        "binary(text) AS text",
    )
    with short_lived_shuffles(docs.sparkSession):
        duplicate_marks = _find_duplicate_windows(docs.sparkSession, texts, min_bytes)
    return texts.join(
        _group_marks_by_document(duplicate_marks), DOC_KEY_COLUMNS, "left"
    ).mapInArrow(partial(_remove_marked_bytes, min_bytes), _RESULT_SCHEMA)


@keeps_only_result
def _find_duplicate_windows(
    spark: SparkSession, texts: DataFrame, width: int
) -> DataFrame:
    """Return marks for all windows that also occur in an earlier document."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = materialize(find_candidate_segments(texts, width, num_partitions))
    candidates = materialize(
        texts.join(
            _group_marks_by_document(marks.where("NOT is_copy")), DOC_KEY_COLUMNS
        ).mapInArrow(
            partial(_fetch_bytes, width), f"{MARKS_SCHEMA}, anchor long, bytes binary"
        )
    )
    shards = _with_group_stats(
        candidates, ["anchor"], F.sum(F.length("bytes")).alias("shard_bytes")
    )
    shard_duplicates = (
        shards.where(F.col("shard_bytes") <= SHARD_BYTES)
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("shard_bytes", "anchor")
        .mapInArrow(partial(_sort_shards, width), MARKS_SCHEMA)
    )
    skewed_windows = (
        shards.where(F.col("shard_bytes") > SHARD_BYTES)
        .withColumn("skip", F.expr("explode(sequence(0, windows - 1))"))
        .withColumn("digest", F.expr(f"xxhash64(substr(bytes, skip + 1, {width}))"))
        .selectExpr(*DOC_KEY_COLUMNS, "start + skip AS start", "anchor", "digest")
    )
    skewed_duplicates = _with_group_stats(skewed_windows, ["anchor", "digest"]).where(
        "rank > first_rank"
    )
    segment_duplicates = marks.where("is_copy").drop("is_copy")
    return segment_duplicates.union(shard_duplicates).union(
        skewed_duplicates.selectExpr(*DOC_KEY_COLUMNS, "start", "1Y")
    )


def _with_group_stats(df: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Materialize the rows of groups that span multiple documents, adding ``first_rank`` and ``extra_aggs``."""
    base_aggs = map(
        F.expr,
        ["count(*) AS members", "min(rank) AS first_rank", "max(rank) AS last_rank"],
    )
    group_stats = materialize(
        df.groupBy(*keys).agg(*base_aggs, *extra_aggs).where("first_rank < last_rank")
    )
    joined = HotKeys.from_sizes(group_stats, "members", *keys).join(
        df, group_stats, keys, spread_by="variant"
    )
    return materialize(joined.drop("members", "last_rank"))


def _group_marks_by_document(marks: DataFrame) -> DataFrame:
    """Collect each document's distinct marks, each packed into a long.

    Repartitions first because map-side partial aggregation would combine too few rows to be worthwhile.
    """
    packed_marks = F.expr("collect_set(shiftleft(bigint(start), 8) + windows) AS marks")
    return (
        marks.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS).agg(packed_marks)
    )


def _unpack_marks(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, ``start`` and ``windows`` of each mark."""
    return pc.list_parent_indices(docs["marks"]).to_numpy(), *np.divmod(
        docs["marks"].flatten().to_numpy(), 1 << 8
    )


def _mark_columns(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    doc_keys = {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
    return {
        **doc_keys,
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int8),
    }


def _fetch_bytes(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per mark, including its anchor and the bytes it covers."""
    for docs in split_text_batches(batches, _BATCH_BYTES):
        (data, offsets), marks = byte_view(docs["text"]), _unpack_marks(docs)
        for mark_slice in slice_by_size(marks[-1] + width, _BATCH_BYTES):
            row_indices, starts, window_counts = (
                values[mark_slice] for values in marks
            )
            segment_bytes = data[
                concat_ranges(offsets[row_indices] + starts, window_counts + width - 1)
            ]
            segment_offsets = sizes_to_offsets(window_counts + width - 1)
            anchors = window_anchors(segment_bytes, width)[segment_offsets[:-1]].view(
                np.int64
            )
            content_columns = {
                "anchor": anchors,
                "bytes": binary_column(segment_bytes, segment_offsets),
            }
            yield pa.record_batch(
                _mark_columns(docs, row_indices, starts, window_counts)
                | content_columns
            )


def _sort_shards(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        shard_offsets = sizes_to_offsets(find_key_runs(batch["anchor"].to_numpy())[1])
        for shard_slice in slice_by_size(
            batch["shard_bytes"].to_numpy()[shard_offsets[:-1]], _BATCH_BYTES
        ):
            yield _mark_duplicate_windows(
                batch[
                    shard_offsets[shard_slice.start] : shard_offsets[shard_slice.stop]
                ],
                width,
            )


def _mark_duplicate_windows(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Group identical windows with a suffix array and return marks for those that occur in an earlier document."""
    data, offsets = byte_view(segments["bytes"])
    window_counts = segments["windows"].to_numpy().astype(np.int64)
    row_by_position = np.full(len(data), -1)
    row_by_position[concat_ranges(offsets[:-1], window_counts)] = np.arange(
        len(segments)
    ).repeat(window_counts)

    suffix_order = build_suffix_arrays(
        data, offsets[sizes_to_offsets(find_key_runs(segments["anchor"].to_numpy())[1])]
    )
    suffix_order = suffix_order[row_by_position[suffix_order] >= 0]
    group_starts, sizes = find_key_runs(
        np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))[suffix_order]
    )
    rank = segments["rank"].to_numpy()[row_by_position[suffix_order]]
    duplicate_positions = np.sort(
        suffix_order[rank > np.minimum.reduceat(rank, group_starts).repeat(sizes)]
    )

    run_starts, sizes = find_key_runs(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    row_indices = row_by_position[duplicate_positions[run_starts]]
    starts = (
        segments["start"].to_numpy()[row_indices]
        + duplicate_positions[run_starts]
        - offsets[row_indices]
    )
    return pa.record_batch(_mark_columns(segments, row_indices, starts, sizes))


def _remove_marked_bytes(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_text_batches(batches, _BATCH_BYTES):
        data, offsets = byte_view(docs["text"])
        row_indices, starts, ends = _merge_marked_ranges(*_unpack_marks(docs), width)
        bounds = np.column_stack(
            [offsets[row_indices] + starts, offsets[row_indices] + ends]
        ).ravel()
        keep_mask = (np.arange(len(bounds) + 1) % 2 == 0).repeat(
            np.diff(bounds, prepend=0, append=len(data))
        )
        range_offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(docs)))
        removed_ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "kept": binary_column(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[range_offsets],
                ),
                "removed": pa.ListArray.from_arrays(
                    range_offsets.astype(np.int32), removed_ranges
                ),
            }
        )


def _merge_marked_ranges(
    row_indices: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent marks and return the row index, start and end of each resulting byte range."""
    packed_starts = np.sort((row_indices << 32) + starts)
    packed_ends = np.sort((row_indices << 32) + starts + window_counts + width - 1)
    is_range_start = np.ones(len(row_indices), bool)
    is_range_start[1:] = packed_starts[1:] > packed_ends[:-1]
    row_indices, starts = np.divmod(packed_starts[is_range_start], 1 << 32)
    return (
        row_indices,
        starts,
        packed_ends[np.roll(is_range_start, -1)] - (row_indices << 32),
    )
