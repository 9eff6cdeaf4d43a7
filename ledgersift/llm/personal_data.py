"""Detect PII: email addresses, IP addresses, card numbers and phone numbers.

Regular expressions match the standard formats. A sequence tagger scans each text in overlapping windows to catch the
rest, such as obfuscated email addresses, IPv6, mistyped card numbers and phone numbers without a country code.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import sizes_to_offsets, concat_ranges
from ledgersift.llm.checksums import passes_luhn
from ledgersift.llm.personal_data_examples import generate_synthetic_examples
from ledgersift.llm.spans import Span, with_findings
from ledgersift.llm.tagger import Tagger, TrainingConfig, encode_symbols, train_tagger

PII_KINDS = ("email", "ip", "card", "phone")
# Window cores cover the text without overlap. Each window also includes MARGIN characters of context on both sides.
CORE, MARGIN = 336, 24

_WINDOW_BATCH_SIZE = 512
_EXAMPLE_CHARS = 2_000

# Patterns for the standard formats. To keep the scan linear in the text length, emails are matched outward from the
# @, and number patterns run only within runs of digits and separators.
_REVERSED_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_RUN = re.compile(r"[0-9+][0-9\x20().+-]{6,}")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_OBFUSCATED_EMAIL = re.compile(
    r"(?i)\S+( ?(@|[\[(]at[\])]) ?\S+?(\.| ?[\[(]dot[\])] ?)| at \S+ dot )[a-z]{2,}"
)
_MAX_VALUE_LENGTH = 254

_ScoredSpan = tuple[Span, float]


def detect_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add ``spans``, the PII found in ``text``, and ``redacted``, the text with each span replaced by ``[KIND]``.

    Each row is processed independently and in full, in fixed-size windows and without a shuffle, so duplicate rows get
    the same spans and empty input gives empty output. Null or empty text has no spans and is left unchanged. Spans
    with the same start follow the order of ``PII_KINDS``. Other columns pass through, except that existing columns
    with the output names are overwritten.
    """
    return with_findings(docs, partial(personal_spans, tagger or default_tagger()))


@cache
def default_tagger() -> Tagger:
    """Train a tagger on synthetic examples of the four PII kinds. Takes a few seconds and is cached per process."""
    return train_tagger(generate_synthetic_examples(12_000))


def fit_tagger(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on a DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end``). Any kinds are allowed.

    Texts are split into 2,000-character passages, and a sample of at most ``max_examples`` is collected to the driver.
    """
    passages = (
        labelled_df.where("text != ''")
        .selectExpr(
            "text",
            "spans",
            f"explode(sequence(0, length(text) - 1, {_EXAMPLE_CHARS})) AS at",
        )
        .selectExpr(
            f"substr(text, at + 1, {_EXAMPLE_CHARS}) AS text",
            f"""transform(filter(spans, s -> s.end > at AND s.start < at + {_EXAMPLE_CHARS} AND s.kind IS NOT NULL),
                          s -> struct(s.kind, greatest(s.start - at, 0), s.end - at)) AS spans""",
        )
    )
    sample = (
        passages.orderBy(F.xxhash64(F.lit(training.seed), "text", "spans"))
        .limit(max_examples)
        .collect()
    )
    return train_tagger(
        [(text, [Span(*span) for span in spans or ()]) for text, spans in sample],
        training,
    )


def personal_spans(tagger: Tagger, texts: Sequence[str]) -> Iterator[list[Span]]:
    """Yield the PII spans of each text: the regex matches plus any tagger spans that do not overlap them."""
    kind_order = [*PII_KINDS, *tagger.kinds]
    for text, tagged_spans in zip(texts, _tag_windows(tagger, texts)):
        base_spans = pattern_spans(text)
        yield sorted(
            base_spans + _merge_window_spans(text, tagged_spans, base_spans),
            key=lambda span: (span.start, kind_order.index(span.kind)),
        )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each kind, excluding those that fail validation."""
    spans, search_start = [], 0
    for domain in _DOMAIN.finditer(text):
        local_part_length = _REVERSED_LOCAL_PART.match(
            text[search_start : domain.start()][::-1]
        ).end()
        search_start = domain.end() if local_part_length else domain.start()
        if local_part_length:
            spans.append(
                Span(
                    "email", domain.start() - local_part_length, domain.end(), base=True
                )
            )
    for run in _NUMBER_RUN.finditer(text):
        for kind, pattern in _NUMBER_PATTERNS.items():
            matches = pattern.finditer(text, *run.span())
            spans += [
                Span(kind, *match.span(), base=True)
                for match in matches
                if _is_valid_number(kind, match[0])
            ]
    return spans


def select_best_disjoint_spans(scored_spans: Iterable[_ScoredSpan]) -> list[Span]:
    """Select the non-overlapping spans with the highest total score, using weighted interval scheduling."""
    sorted_spans = sorted(scored_spans, key=lambda entry: (entry[0].end, entry[0]))
    ends = [span.end for span, _ in sorted_spans]
    best_scores = [0.0]
    for span, score in sorted_spans:
        best_scores.append(
            max(best_scores[-1], best_scores[bisect_right(ends, span.start)] + score)
        )
    selected, count = [], len(sorted_spans)
    while count:
        if best_scores[count] == best_scores[count - 1]:
            count -= 1
        else:
            selected.append(span := sorted_spans[count - 1][0])
            count = bisect_right(ends, span.start)
    return selected[::-1]


def _tag_windows(tagger: Tagger, texts: Sequence[str]) -> list[list[_ScoredSpan]]:
    """Return each text's decoded spans that overlap their window's core, where there is context on both sides."""
    window_counts = np.array([-(-len(text) // CORE) for text in texts])
    padded_sizes = window_counts * CORE + 2 * MARGIN
    padded = "".join(
        (" " * MARGIN + text).ljust(size) for text, size in zip(texts, padded_sizes)
    )
    windows = sliding_window_view(
        encode_symbols(padded + " " * CORE), CORE + 2 * MARGIN
    )
    text_indices = np.arange(len(texts)).repeat(window_counts)
    core_starts = concat_ranges(np.zeros_like(window_counts), window_counts) * CORE
    window_starts = sizes_to_offsets(padded_sizes)[text_indices] + core_starts

    spans_by_text: list[list[_ScoredSpan]] = [[] for _ in texts]
    for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
        for window_index, start, end, kind, score in tagger.decode(
            windows[window_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]].T
        ):
            if end > MARGIN and start < MARGIN + CORE:
                offset = int(core_starts[batch_start + window_index]) - MARGIN
                spans_by_text[text_indices[batch_start + window_index]].append(
                    (Span(kind, max(start + offset, 0), end + offset), score)
                )
    return spans_by_text


def _merge_window_spans(
    text: str, tagged_spans: list[_ScoredSpan], base_spans: list[Span]
) -> list[Span]:
    """Merge the per-window predictions for a text into a single list of spans.

    Overlapping spans of the same kind are merged, which reassembles values longer than the margin. Spans that are
    implausible or overlap a base span are dropped, and the highest-scoring non-overlapping subset is returned.
    """
    merged_spans: list[_ScoredSpan] = []
    for span, score in sorted(tagged_spans):
        if (
            merged_spans
            and merged_spans[-1][0].kind == span.kind
            and merged_spans[-1][0].end >= span.start
        ):
            prev_span, prev_score = merged_spans.pop()
            span, score = prev_span._replace(end=max(prev_span.end, span.end)), max(
                score, prev_score
            )
        merged_spans.append((span, score))

    base_mask = np.zeros(len(text) if merged_spans else 0, bool)
    for span in base_spans:
        base_mask[span.start : span.end] = True
    snapped_spans = [
        (_snap_to_word_boundaries(text, span), score) for span, score in merged_spans
    ]
    return select_best_disjoint_spans(
        (span, score)
        for span, score in snapped_spans
        if not base_mask[span.start : span.end].any()
        and _is_plausible(span.kind, text[span.start : span.end])
    )


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Trim punctuation from both ends of the span, then extend it over any partially covered word or number."""
    start, end = span.start, min(span.end, len(text))
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    while (
        0 < start < end < start + _MAX_VALUE_LENGTH
        and text[start - 1 : start + 1].encode().isalnum()
    ):
        start -= 1
    while (
        start < end < min(len(text), start + _MAX_VALUE_LENGTH)
        and text[end].encode().isalnum()
    ):
        end += 1
    return span._replace(start=start, end=end)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_number(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    return (
        14 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 10 <= len(digits) <= 15
    )


def _is_plausible(kind: str, value: str) -> bool:
    """Check the length and format constraints that the tagger is too small to learn. Custom kinds are not validated."""
    if kind == "email":
        return len(value) <= _MAX_VALUE_LENGTH and bool(
            _OBFUSCATED_EMAIL.fullmatch(value)
        )
    if kind == "ip":
        try:
            return ipaddress.ip_address(value.replace("[.]", ".")) is not None and bool(
                _extract_digits(value)
            )
        except ValueError:
            return False
    if kind in ("card", "phone"):
        min_digits, max_digits = (14, 19) if kind == "card" else (10, 15)
        return min_digits <= len(_extract_digits(value)) <= max_digits and not any(
            map(str.isalpha, value)
        )
    return bool(value)
