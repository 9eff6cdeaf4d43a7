"""Test each stage on edge cases, and the full pipeline on handcrafted inputs. The email address below is fake."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgersift.llm import jobs
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_documents, generate_text


@pytest.mark.parametrize(
    "stage",
    [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES[:-1]],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, documents, table, stage):
    result_df = stage(spark, documents(make_edge_case_documents()), "")
    assert result_df.dtypes == table([], DOCUMENTS_SCHEMA).dtypes
    assert {generate_text(103), generate_text(100, 30_000)} <= {
        row.text for row in result_df.collect()
    }


def test_pack_stage_includes_every_edge_case_document(spark, documents):
    pieces_df = corpus_pipeline.pack(spark, documents(make_edge_case_documents()), "")
    assert pieces_df.where("start = 0").count() == len(make_edge_case_documents())


def test_pipeline_applies_all_stages_end_to_end(spark, documents, tmp_path):
    rows = [
        (1, f"Home | News | Shop\n{generate_text(1)}"),
        (2, generate_text(1)),
        (3, "spam " * 50),
        (4, None),
    ]
    rows += [(5, f"Write to jo@example.org today. {generate_text(5)}")]
    filler_rows = [
        (doc_id, generate_text(doc_id), "en", "b") for doc_id in range(10, 40)
    ]
    documents([(*row, "en", "a") for row in rows] + filler_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    texts = [
        (
            doc_id,
            tokenizer.decode(
                np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4")[:-1]
            ),
        )
        for (doc_id, _), doc_pieces in groupby(
            pieces, lambda piece: (piece.doc_id, piece.doc_no)
        )
    ]
    assert (
        texts[:6]
        == [(1, generate_text(1))] * 3
        + [(5, f"Write to [EMAIL] today. {generate_text(5)}")] * 3
    )
    assert len(texts[6:]) == 26 and set(texts[6:]) < {row[:2] for row in filler_rows}


def test_empty_corpus_returns_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
