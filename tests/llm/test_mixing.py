"""Test source targets against worked examples, and samples against their targets and inclusion probabilities."""

from __future__ import annotations

from random import Random

import pandas as pd
import pytest

from ledgersift.llm import jobs, jobs_sql
from ledgersift.llm.mixing import mix_sources
from tests.llm.made_up import (
    make_edge_case_documents,
    run_duckdb_query,
    split_on_whitespace,
)
from tests.support import assert_same_rows


def assert_near_targets(mixed_pdf: pd.DataFrame) -> None:
    assert mixed_pdf.copies.between(0, 3).all()
    for _, group in mixed_pdf.groupby("source", dropna=False):
        assert (
            abs((group["size"] * group.copies).sum() - group.target.unique().item())
            <= group["size"].max() / 2
        )


def test_redistributes_excess_until_no_cap_is_exceeded(documents):
    sizes = {"a": 10, "b": 30, "c": 120, "d": 120, "e": 120}
    docs = documents([(1, "w " * size, None, source) for source, size in sizes.items()])
    mixed_df = mix_sources(
        docs, dict(zip(sizes, (5, 2, 1, 2, 0))), budget_share=0.25, max_copies=1
    )
    assert dict(mixed_df.select("source", "target").collect()) == {
        "a": 10,
        "b": 30,
        "c": 20,
        "d": 40,
        "e": 0,
    }


def test_assigns_weights_in_code_point_order_with_nulls_last(documents):
    sizes = {"B": 1, "a": 100, "ａ": 100, "\U0001f600": 0, None: 102}
    mixed_df = mix_sources(
        documents([(1, "w " * size, None, source) for source, size in sizes.items()]),
        (5, 2, 1),
    )
    targets = {"B": 3.0, "a": 120.0, "ａ": 60.0, "\U0001f600": 0.0, None: 120.0}
    assert dict(mixed_df.select("source", "target").collect()) == targets


@pytest.mark.usefixtures("as_if_large")
def test_sample_meets_targets_and_is_deterministic_per_seed(documents):
    rng = Random(1)
    sources = rng.choices(["a", "b", "hot", "tiny", None], [8, 20, 60, 1, 11], k=2_000)
    docs = documents(
        [
            (i, "w " * int(rng.lognormvariate(3, 1)), None, source)
            for i, source in enumerate(sources)
        ]
    )
    mixed_df = mix_sources(docs, (5, 2, 1))
    assert_near_targets(mixed_df.toPandas())
    assert_same_rows(mix_sources(docs.repartition(7), (5, 2, 1)), mixed_df)
    assert mix_sources(docs, (5, 2, 1), seed=1).exceptAll(mixed_df).count() > 0


@pytest.mark.parametrize(
    ("bias", "chances"),
    [(0.0, [0.7, 0.7, 0.7]), (0.5, [0.2014, 0.4027, 0.8055]), (3.0, [0, 0.014, 0.915])],
)
def test_sampling_rates_match_inclusion_probabilities(documents, bias, chances):
    docs = documents(
        [(doc_id, "w " * 4 ** (doc_id % 3), None, "a") for doc_id in range(6_000)]
    )
    mixed_pdf = mix_sources(
        docs, {"a": 1}, budget_share=1.7, length_bias=bias
    ).toPandas()
    assert list(mixed_pdf.groupby("size").copies.mean() - 1) == pytest.approx(
        chances, abs=0.03
    )


def test_inclusion_probability_is_capped_at_one(documents):
    rows = [(0, "w " * 1_024, None, "a"), (1, "w", None, "unweighted")] + [
        (i, "w", None, "a") for i in range(2, 1_025)
    ]
    mixed_pdf = (
        mix_sources(documents(rows), {"a": 1}, budget_share=0.75)
        .toPandas()
        .set_index("doc_id")
    )
    assert (mixed_pdf.copies[0], mixed_pdf.copies[1], mixed_pdf.copies.sum()) == (
        1,
        0,
        513,
    )


def test_returns_one_row_per_edge_case_document(documents):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len(split_on_whitespace(text)), int(bool(split_on_whitespace(text))))
        for doc_id, text in rows
    ]
    assert_same_rows(
        mix_sources(documents(rows), (5, 2, 1)).select("doc_id", "size", "copies"),
        expected,
    )


def test_empty_input_returns_no_rows(documents):
    assert mix_sources(documents([]), (5, 2, 1)).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_join_fallback_matches_broadcast_join(documents, monkeypatch):
    rng = Random(2)
    sources = [f"host {rng.randrange(300)}" if i % 3 else None for i in range(1_500)]
    docs = documents(
        [
            (i, "w " * int(rng.lognormvariate(3, 1)), None, source)
            for i, source in enumerate(sources)
        ]
    )
    broadcast_df = mix_sources(docs, (5, 2, 1))
    monkeypatch.setattr("ledgersift.llm.mixing.MAX_BROADCAST_ROWS", 2)
    shuffled_df = mix_sources(docs, (5, 2, 1))
    assert_same_rows(shuffled_df, broadcast_df)
    assert_near_targets(shuffled_df.toPandas())


def test_job_matches_sql_sizes_and_meets_targets(spark, medium_dir):
    mixed_df = jobs.source_mix(spark, medium_dir)
    assert_same_rows(
        mixed_df.select("doc_id", "size", "source_size"),
        run_duckdb_query(medium_dir, jobs_sql.SOURCE_SIZES_SQL),
    )
    assert_near_targets(
        mixed_df.join(jobs.read_documents(spark, medium_dir), "doc_id").toPandas()
    )
