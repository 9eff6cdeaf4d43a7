"""Test the tagger's gradients, decoding and held-out accuracy, and the regex patterns. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import jobs, personal_data
from ledgersift.llm.personal_data import (
    PII_KINDS,
    default_tagger,
    detect_pii,
    pattern_spans,
    personal_spans,
)
from ledgersift.llm.personal_data_examples import generate_synthetic_examples
from ledgersift.llm.spans import Span
from ledgersift.llm.tagger import (
    TrainingConfig,
    Weights,
    viterbi_decode,
    init_weights,
    loss_and_gradients,
)
from tests.llm.made_up import make_edge_case_documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *"a_@@..-+ ()é",
    "1",
    "25",
    "256",
    "007",
    "1.2.3",
    "x.org",
    "4111 1111 1111 1111",
    "+49 30",
    "123456",
    "😀",
]


def reference_pii_spans(text: str) -> list[Span]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(extract_digits(str(digit << i % 2)))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        Span(kind, *match.span(), True)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *[
            array.astype(float)
            for array in init_weights(3, TrainingConfig(hidden=3, embedded=2), rng)
        ]
    )
    weights.gates[:, :, :-1] *= 5
    symbols = rng.integers(4, size=(9, 5))
    tags = rng.integers(3, size=(9, 5))
    loss, gradients = loss_and_gradients(weights, symbols, tags)
    for name, array in weights._asdict().items():
        step = 1e-7 * rng.standard_normal(array.shape)
        perturbed_loss, _ = loss_and_gradients(
            weights._replace(**{name: array + step}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(2)
    scores = rng.standard_normal((5, 3, 40)) + [[1.5], [0], [0]]
    transition = rng.standard_normal((3, 3)) / 2
    windows, paths = viterbi_decode(scores, transition)
    decoded_paths = dict(zip(windows, map(tuple, paths.T)))
    assert 0 < len(decoded_paths) < 40
    for window in range(40):
        path_scores = {
            path: scores[range(5), path, window].sum()
            + sum(transition[tag_pair] for tag_pair in pairwise(path))
            for path in product(range(3), repeat=5)
        }
        assert decoded_paths.get(window, (0,) * 5) == max(
            path_scores, key=path_scores.get
        )


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert sorted(pattern_spans(text)) == sorted(reference_pii_spans(text))


def test_patterns_avoid_quadratic_backtracking():
    adversarial_text = " ; ".join(
        ["a" * 300_000 + "@", "7" * 300_000, "+1 " * 100_000, "0" * 9_000 + "1.2.3.4"]
    )
    assert [span.kind for span in pattern_spans(adversarial_text)] == ["ip"]


def test_exact_span_precision_and_recall_on_held_out_examples():
    texts, labels = zip(*generate_synthetic_examples(2_000, length=120, seed=7))
    expected = {(i, *span[:3]) for i, spans in enumerate(labels) for span in spans}
    tagged = personal_spans(default_tagger(), texts)
    predicted = {(i, *span[:3]) for i, spans in enumerate(tagged) for span in spans}
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.95 * len(predicted)
    assert sum(map(len, map(pattern_spans, texts))) < 0.25 * len(expected)


def test_detects_value_once_across_window_boundary():
    value = "(415) 555-0132"
    offsets = range(personal_data.CORE - 45, personal_data.CORE + 30)
    texts = [
        f"{generate_text(1)[: offset - 1]} {value} {generate_text(2)}"
        for offset in offsets
    ]
    assert list(personal_spans(default_tagger(), texts)) == [
        [Span("phone", offset, offset + len(value))] for offset in offsets
    ]


def test_selects_disjoint_spans_with_highest_total_score():
    scored = [
        (Span("card", 0, 20), 5.0),
        (Span("phone", 0, 10), 3.0),
        (Span("phone", 10, 22), 3.0),
    ]
    assert personal_data.select_best_disjoint_spans(scored) == [
        span for span, _ in scored[1:]
    ]


def test_tagger_learns_new_pii_kind_from_labelled_data(table):
    rng = Random(1)
    rows = [(None, None), ("no spans", None)]
    for seed in range(300):
        prefix = generate_text(seed, rng.randint(1, 400))
        value = f"PX-{rng.randrange(10_000, 99_999)}"
        rows.append(
            (
                f"{prefix} {value} {generate_text(seed, 9)}",
                [("badge", len(prefix) + 1, len(prefix) + 9)],
            )
        )
    labelled_df = table(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    tagger = personal_data.fit_tagger(labelled_df, training=TrainingConfig(steps=150))
    assert list(personal_spans(tagger, ["so ask PX-31415 at noon"])) == [
        [Span("badge", 7, 15)]
    ]


def test_redacts_pii_and_preserves_edge_case_documents(documents):
    pii_text = "😀 mail jo.doe@example.org or call 415-555-0132 from 10.0.0.1 with 4111 1111 1111 1111 today."
    rows = [
        *make_edge_case_documents(),
        (500, pii_text),
        (501, f"{generate_text(5, 20_000)} {pii_text}"),
    ]
    redacted = "😀 mail [EMAIL] or call [PHONE] from [IP] with [CARD] today."
    expected = [
        (
            doc_id,
            text and text.replace(pii_text, redacted),
            4 * (pii_text in (text or "")),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        detect_pii(documents(rows)).selectExpr("doc_id", "redacted", "size(spans)"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(documents, rows):
    assert_same_rows(detect_pii(documents(rows)).select("doc_id", "redacted"), rows)


def test_job_reports_all_base_spans_and_ignores_plain_prose(spark, medium_dir):
    texts = dict(
        jobs.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    reports = jobs.pii_spans(spark, medium_dir).collect()
    assert len(reports) == len(texts)
    for report in reports:
        base_spans = reference_pii_spans(texts[report.doc_id])
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end, _ in base_spans
        ]
        assert [report[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.kind == kind for span in base_spans) for kind in PII_KINDS
        ]
        assert (
            report.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert {*serialized_spans} <= {*report.spans.split(",")}
        assert not report.spans or re.search("[0-9@]", texts[report.doc_id])
