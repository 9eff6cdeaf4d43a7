"""Pack documents into training sequences in order, choosing cut points that minimize padding and cut penalties."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import (
    binary_column,
    byte_sizes,
    groups,
    sizes_to_offsets,
    concat_ranges,
)
from ledgersift.llm.shards import SHARD_BYTES, build_sorted_shards
from ledgersift.llm.tokens import ID_TYPE, EncodedBatch, broadcast_encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, doc_no long, ids binary"
_SHARD_ID_STRIDE = 1 << 32


@dataclass(frozen=True)
class CutPenalties:
    """The cost of each kind of cut, measured in padding tokens. Cuts between documents have no penalty.

    A sentence longer than ``stride`` tokens may also be cut after every ``stride`` tokens.
    """

    between_sentences: int = 16
    within_sentence: int = 64
    stride: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document piece in a sequence, with its token ``ids`` as little-endian 32-bit integers.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids increase with ``doc_id``, with gaps between shards. Within a
    shard, cuts minimize the sum of padding and penalties; the only forced cut ends the shard's last sequence.

    A null or empty text is encoded as just ``end_id``, and a long one spans as many sequences as it needs. Null ids
    sort first. Every row is packed, including duplicates: rows with the same id are ordered by text and distinguished
    by ``doc_no``. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = num_docs = 0
        for block in _split_into_blocks(batches, 2 * shard_bytes):
            encoded = get_encoder().encode(block["text"])
            cuts = np.array(
                find_optimal_cuts(
                    *_find_candidate_cuts(encoded, penalties, sequence_length),
                    sequence_length,
                )
            )
            base_id = block["shard"][0].as_py() * _SHARD_ID_STRIDE
            yield _build_pieces_batch(
                block["doc_id"],
                encoded,
                cuts,
                base_id + num_sequences,
                base_id + num_docs,
            )
            num_sequences = num_sequences + len(cuts) - 1
            num_docs = num_docs + len(block)

    return build_sorted_shards(docs, shard_bytes).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces_df: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids`` and the ``piece_lengths`` for an attention mask.

    A sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.length").alias("piece_lengths"),
            F.when(F.bit_count("n_tokens") == 1, token_ids)
            .otherwise(padded_ids)
            .alias("ids"),
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of the ascending ``positions``, at most ``max_length`` apart.

    Total padding is the number of sequences times ``max_length``, minus the token count, so each cut adds
    ``max_length`` plus its penalty to the lowest cost in the preceding window. A monotonic queue keeps that minimum at
    its head, so the search runs in linear time. Each entry is a tuple of (cost, position, previous entry).
    """
    window = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while window[0][1] < position - max_length:
            window.popleft()
        predecessor = window[0]
        cost = predecessor[0] + max_length + penalty
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, position, predecessor))

    cuts, entry = [], window[-1]
    while entry:
        _, position, entry = entry
        cuts.append(position)
    return cuts[::-1]


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a shard into one block, or several if it is oversized, regardless of input batch boundaries."""

    def assign_block_ids() -> Iterator[pa.RecordBatch]:
        bytes_read = 0
        for batch in batches:
            offsets = bytes_read + sizes_to_offsets(byte_sizes(batch["text"]) + 1)
            yield batch.append_column("block", pa.array(offsets[:-1] // block_bytes))
            bytes_read = offsets[-1]

    return groups(assign_block_ids(), "block")


def _find_candidate_cuts(
    encoded: EncodedBatch, penalties: CutPenalties, max_length: int
) -> tuple[list[int], list[int]]:
    """Return the positions at which a sequence may end, and their penalties."""
    penalty = np.full(len(encoded.ids) + 1, -1, np.int32)
    penalty[encoded.sentence_ends] = penalties.between_sentences
    penalty[encoded.doc_ends] = penalty[0] = 0

    bounds = np.flatnonzero(penalty >= 0)
    stride = min(penalties.stride, max_length)
    cut_counts = (np.diff(bounds) - 1) // stride
    penalty[
        bounds[:-1].repeat(cut_counts)
        + stride * concat_ranges(np.ones_like(cut_counts), cut_counts)
    ] = penalties.within_sentence
    positions = np.flatnonzero(penalty >= 0)[1:]
    return positions.tolist(), penalty[positions].tolist()


def _build_pieces_batch(
    doc_ids: pa.Array,
    encoded: EncodedBatch,
    cuts: np.ndarray,
    first_sequence_id: int,
    first_doc_no: int,
) -> pa.RecordBatch:
    doc_bounds = np.concatenate([[0], encoded.doc_ends])
    bounds = np.union1d(doc_bounds, cuts)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "doc_no": first_doc_no + doc_idx,
            "ids": binary_column(encoded.ids, bounds),
        }
    )
