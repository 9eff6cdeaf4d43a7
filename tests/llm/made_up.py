"""Test data and shared reference implementations. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import re
from random import Random

import duckdb
import numpy as np

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "Target",
    "copies",
    "band",
    "rank",
    "node",
    "identity",
    "kept",
    "N_Words",
    "clean_text",
    "spans",
    "redacted",
    "score",
    "shard",
    "start",
    "ids",
    "marks",
    "copy",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "nul\x00byte and no break \u0085 　 spaces\x1c\x1f",
    "İstanbul ΣΊΣΥΦΟΣ Straße ﬁn é \U0001f600\U0001f600 日本語の文章です。",
    "line\r\n\r\n  indented\n\n\nthey'll  go , it's'  <|endoftext|> 1,234.5.\n",
    "z" * 300,
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate multiline text from random words. Texts with different seeds share no passages."""
    rng, sentences = Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 16))
        words = (
            "".join(rng.choices("aeiouéstnrlmdk", k=rng.randint(2, 8)))
            for _ in range(sentence_length)
        )
        sentences.append(
            " ".join(words).capitalize() + rng.choice([". ", ". ", "? ", ".\n"])
        )
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_edge_case_documents(long_text_words: int = 30_000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with unusual and long texts, null and extreme ids, and duplicate ids and rows."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (100, generate_text(100, long_text_words))]
    rows += [
        (101, generate_text(101)),
        (101, generate_text(101)),
        (101, generate_text(102)),
        (None, generate_text(103)),
        (None, None),
    ]
    return [*rows, (-(2**63), generate_text(104)), (2**63 - 2, generate_text(105))]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_documents(rows: list[tuple]) -> list[tuple]:
    """Sort ``(doc_id, text)`` rows by id, nulls first, then by text."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))


def min_reachable_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the smallest non-null id reachable from each node of an adjacency matrix, including its own."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(float) @ reachable.astype(float) > 0
    return [
        min({ids[index] for index in np.flatnonzero(row)} - {None}, default=None)
        for row in reachable
    ]


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the documents table in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.execute(sql).fetchall()
