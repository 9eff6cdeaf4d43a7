"""Detected text spans and their redaction."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import slice_by_text_bytes
from ledgersift.llm.columns import sanitized_text, expand_struct

_SLICE_BYTES = 2 << 20
_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, base: boolean>>, redacted string"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``base`` is true if one of the base patterns matched it."""

    kind: str
    start: int
    end: int
    base: bool = False


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_findings(
    docs: DataFrame, find_spans: Callable[[Sequence[str]], Iterable[list[Span]]]
) -> DataFrame:
    """Add ``spans`` and ``redacted`` columns. ``find_spans`` must return each text's spans, sorted by start."""

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def detect_and_redact(texts: pa.Array) -> pa.Array:
        findings = []
        for row_slice in slice_by_text_bytes(texts, _SLICE_BYTES):
            batch = texts[row_slice].to_pylist()
            # Return null for texts without findings to avoid sending them back to the JVM.
            findings += [
                (spans, redact(text, spans) if spans else None)
                for text, spans in zip(batch, find_spans(batch))
            ]
        return pa.array(findings, _FINDINGS_TYPE)

    return expand_struct(docs, detect_and_redact(sanitized_text())).withColumn(
        "redacted", F.coalesce("redacted", "text")
    )
