"""Test line rules on worked examples, metrics against Python and SQL references, and filtering against labels."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from ledgersift.llm import jobs, jobs_sql
from ledgersift.llm.quality import QualityRules, clean_lines
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_physical_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LINES = {
    "A plain sentence.": None,
    'He said: "Is it so?"\r': None,
    "One sentence ends. The next is cut": None,
    "これは文です。": None,
    "It costs $5 & 3% more, or less / more / whatever you and all your friends would like to pay.": None,
    " \t": None,
    "Home | Products | About us | Contact.": "navigation",
    "News > World > Europe": "navigation",
    "[Sign in]": "navigation",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    generate_text(1, 60).replace("\n", " ")
    + " Their privacy policy was the topic.": None,
    "cheap shoes best shoes buy shoes": "punctuation",
    "BUY!! NOW!! TODAY!!": "punctuation",
    "Win### big$$$ money&&& now.": "punctuation",
}


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_reports_expected_rule_violation_per_line(table):
    lines_df = table([(line,) for line in LINES], "line string")
    assert (
        dict(lines_df.select("line", QualityRules().broken_by(F.col("line"))).collect())
        == LINES
    )


def test_rejects_documents_that_are_too_short_or_lose_too_much_text(documents):
    valid_line = generate_text(1).replace("\n", " ")[:699] + "."
    rows = [
        (1, f"{valid_line}\n\n{'x' * 300}"),
        (2, f"{valid_line}\n{'x' * 301}"),
        (3, generate_text(3)),
        (4, generate_text(4, 19)),
        (5, None),
    ]
    expected = [
        (1, f"{valid_line}\n", True),
        (2, valid_line, False),
        (3, generate_text(3), True),
        (4, generate_text(4, 19), False),
        (5, "", False),
    ]
    assert_same_rows(
        clean_lines(documents(rows)).select("doc_id", "clean_text", "kept"), expected
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_documents(documents):
    rng = Random(1)
    rows = [
        *make_edge_case_documents(),
        (200, "la " * 100_000),
        (201, "same line\n" * 50_000),
        (202, "x " * 8),
        (203, "x " * 9),
    ]
    rows += [
        (n, "".join(rng.choices(["a ", "b ", "<\n", "\n"], [9, 9, 1, 1], k=n)))
        for n in range(300, 330)
    ]
    assert_same_rows(
        clean_lines(documents(rows)).select(METRIC_COLUMNS),
        [expected_quality_metrics(*row) for row in rows],
    )


def test_empty_input_returns_no_rows(documents):
    assert clean_lines(documents([])).count() == 0


def test_job_matches_sql_without_python_udfs_or_shuffles(spark, small_dir):
    result_df = jobs.quality_results(spark, small_dir)
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        run_duckdb_query(small_dir, jobs_sql.TEXT_STATS_SQL),
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_filter_results_match_quality_labels(spark, medium_dir):
    labelled_df = jobs.quality_results(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rate = labelled_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate[1] > 0.97 and pass_rate[0] < 0.1
