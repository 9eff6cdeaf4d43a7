"""Test code lengths against a reference PPM implementation, and accuracy on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs
from ledgersift.llm.language import identify_language, train_language_model
from tests.llm.made_up import make_edge_case_documents, generate_text
from tests.support import assert_same_rows


def reference_surprisal_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(sample: str):
        data = b" " * order + sample.encode()
        for end in range(order, len(data)):
            yield [data[end - size : end] for size in range(order, -1, -1)], data[end]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        entry for sample in training_texts for entry in iter_contexts(sample)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded: set[int] = set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in next_byte_counts[context].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference(documents, order):
    training_texts = {
        "aa": [generate_text(1), generate_text(2), generate_text(2), "x"],
        "bb": ["abracadabra", "日本語 abra"],
    }
    rows = [
        (None, text, lang) for lang, texts in training_texts.items() for text in texts
    ]
    model = train_language_model(
        documents([*rows, (1, None, "cc"), (2, "", "cc"), (3, "unlabelled", None)]),
        order,
    )
    texts = [generate_text(1), generate_text(3), "abracadabra", "z", "日本\x00😀"]
    expected = [
        [reference_surprisal_bits(lang_texts, text, order) for text in texts]
        for lang_texts in training_texts.values()
    ]
    assert np.allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-12)


def test_pruned_tree_respects_max_nodes_and_probabilities_sum_to_one(documents):
    tree = train_language_model(
        documents([(1, generate_text(1, 3_000), "aa")]), max_nodes=500
    ).trees["aa"]
    assert 100 < len(tree) <= 500
    for context in (b"    ", generate_text(1).encode()[:4], b"a. S", b"\xff\xfe\0\0"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_documents_and_ties(documents):
    model = train_language_model(
        documents([(1, generate_text(1), "twin"), (2, generate_text(1), "first")])
    )
    rows = [*make_edge_case_documents(), (500, "12 + 3 = 15 😀")]
    expected = [
        (i, "first", 0.5) if any(map(str.isalpha, text or "")) else (i, "und", 0.0)
        for i, text in rows
    ]
    assert_same_rows(
        identify_language(documents(rows), model).select(
            "doc_id", "lang_pred", "score"
        ),
        expected,
    )


def test_handles_empty_training_set_and_empty_input(documents):
    model = train_language_model(documents([]))
    assert identify_language(documents([]), model).count() == 0
    assert_same_rows(
        identify_language(documents([(1, "text")]), model).select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = jobs.read_documents(spark, medium_dir)
    masked_lang = F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 'leaked', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        jobs.predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert "leaked" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
