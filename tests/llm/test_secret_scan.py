"""Test the prefiltered secret scanner against plain regex searches. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import checksums, jobs
from ledgersift.llm.secret_scan import SecretScanner, scan_secrets
from ledgersift.llm.spans import Span
from tests.llm.made_up import make_edge_case_documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *" =:\"'İK😀",
    "secre",
    "token",
    "PassWord=",
    "api_key: ",
    "apikey",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
]


def reference_secret_spans(text: str) -> list[Span]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        Span(kind, *match.span(), True)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span.start)


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_token_with_checksum(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "X")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_prefiltered_scan_matches_reference(text):
    assert SecretScanner().scan(text) == reference_secret_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_token_with_checksum("ghp_")),
        ("npm", make_token_with_checksum("npm_")),
        ("wallet", make_wallet_key()),
    ],
)
def test_detects_secret_only_with_valid_checksum(kind, secret):
    assert SecretScanner().scan(f"é {secret}.") == [Span(kind, 2, 2 + len(secret))]
    assert SecretScanner().scan(f"é {secret[:20]}z{secret[21:]}.") == []


def test_bech32_matches_spec_test_vectors():
    assert checksums.passes_bech32("A12UEL5L") and checksums.passes_bech32(
        f"abcdef1{checksums.BECH32}mqqqxw"
    )
    assert not checksums.passes_bech32("A12UEL5M")


def test_redaction_merges_overlapping_secrets_and_preserves_edge_case_documents(
    documents,
):
    pem_key = (
        f"-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END EC PRIVATE KEY-----"
    )
    secret_text = f"😀 token = {'ab12' * 10} and {pem_key}"
    rows = [
        *make_edge_case_documents(),
        (500, secret_text),
        (501, f"{generate_text(5, 20_000)} {secret_text}"),
    ]
    expected = [
        (
            i,
            text and text.replace(secret_text, "😀 [ASSIGN] and [PEM]"),
            3 * (secret_text in (text or "")),
        )
        for i, text in rows
    ]
    assert_same_rows(
        scan_secrets(documents(rows)).selectExpr("doc_id", "redacted", "size(spans)"),
        expected,
    )


def test_empty_input_returns_no_rows(documents):
    assert scan_secrets(documents([])).count() == 0


def test_job_matches_reference(spark, medium_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = [
            sum(span.kind == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = jobs.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    assert_same_rows(
        jobs.secret_spans(spark, medium_dir), [build_expected_row(*doc) for doc in docs]
    )
