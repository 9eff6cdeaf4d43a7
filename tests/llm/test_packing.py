"""Test that packing emits every token exactly once, in order, and chooses minimum-cost cuts."""

from __future__ import annotations

import zlib
from itertools import accumulate, groupby, pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgersift.llm import jobs
from ledgersift.llm.packing import (
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.made_up import sort_documents, make_edge_case_documents, generate_text

TOKENIZER_PATH = jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def ids_of(text: str | None) -> bytes:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def collect_sorted(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_match_naive_dynamic_programming(seed):
    rng, length = Random(seed), 20
    positions = list(
        accumulate(rng.randint(1, rng.choice([3, length])) for _ in range(60))
    )
    penalty = {position: rng.choice([0, 4, 4, 30]) for position in positions}
    min_cost = {0: 0}
    for end in positions:
        min_cost[end] = penalty[end] + min(
            cost + length - (end - start)
            for start, cost in min_cost.items()
            if end - start <= length
        )

    cuts = find_optimal_cuts(positions, list(penalty.values()), length)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= length
    assert (
        sum(length - (end - start) + penalty[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("length", [16, 2048])
def test_edge_case_documents_round_trip_in_order(documents, length):
    rows = make_edge_case_documents() + [(7_000, generate_text(7))] * 150
    pieces = collect_sorted(
        pack_documents(documents(rows), TOKENIZER_PATH, length, shard_bytes=20_000)
    )

    by_document = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.doc_no)
    ]
    rebuilt = [
        (doc_pieces[0].doc_id, b"".join(piece.ids for piece in doc_pieces))
        for doc_pieces in by_document
    ]
    assert rebuilt == [(doc_id, ids_of(text)) for doc_id, text in sort_documents(rows)]
    for doc_pieces in by_document:
        assert [*(piece.start for piece in doc_pieces), doc_pieces[0].doc_tokens] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
    for sequence_pieces in (
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ):
        *offsets, total = 0, *accumulate(piece.length for piece in sequence_pieces)
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= length


def test_cuts_prefer_document_then_sentence_boundaries(documents):
    sentence = " one two three four five six seven eight nine."
    pieces = collect_sorted(
        pack_documents(
            documents([(1, sentence * 2), (2, sentence * 5)]), TOKENIZER_PATH, 32
        )
    )
    assert [piece.offset for piece in pieces] == [0, 0, 0]
    assert pieces[0].length == 21 and pieces[1].length % 10 == 0


def test_result_is_independent_of_partitioning_and_batch_size(documents, configure):
    docs = documents([(i * i, generate_text(i)) for i in range(60)])
    baseline = collect_sorted(
        pack_documents(docs, TOKENIZER_PATH, 256, shard_bytes=9_000)
    )
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert (
        collect_sorted(
            pack_documents(docs.repartition(5), TOKENIZER_PATH, 256, shard_bytes=9_000)
        )
        == baseline
    )


def test_pads_sequences_unless_length_is_power_of_two(documents):
    pieces_df = pack_documents(
        documents([(1, " a" * 6), (2, " b" * 3)]), TOKENIZER_PATH, 8
    )
    sequences = (
        build_padded_sequences(pieces_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [row.ids for row in sequences] == [
        ids_of(" a" * 6) + b"\x09\0\0\0",
        ids_of(" b" * 3),
    ]


def test_empty_input_returns_no_rows(documents):
    assert pack_documents(documents([]), TOKENIZER_PATH).count() == 0


def test_job_has_low_padding_and_correct_checksums(spark, medium_dir):
    pieces = jobs.packed_pieces(spark, medium_dir).collect()
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in jobs.read_documents(spark, medium_dir).collect()
    }
    assert all(
        p.ids_crc32
        == zlib.crc32(ids_by_doc[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        for p in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
