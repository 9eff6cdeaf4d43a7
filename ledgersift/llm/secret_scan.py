"""Detect credentials: one Aho-Corasick pass for keywords, a regex anchored at each hit, then checksum validation."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from ledgersift.llm.checksums import (
    BASE58,
    BECH32,
    passes_base58_check,
    passes_base62_crc,
    passes_bech32,
)
from ledgersift.llm.spans import Span, with_findings


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    The pattern is tried only where a keyword starts. Keywords must be lower-case ASCII and match case-insensitively.
    A rule without keywords is tried at the start of each run of at least 32 lower-case hex digits.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    base: bool = False


# Generic secret patterns, followed by the published formats of specific tokens and keys.
RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
        base=True,
    ),
    SecretRule(
        "access",
        ("akia",),
        r"AKIA[A-Z0-9]+",
        lambda match: len(match[0]) >= 16,
        base=True,
    ),
    SecretRule("hex", (), r"[0-9a-f]{32,}", base=True),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        lambda match: passes_base62_crc(match[0]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        lambda match: passes_base62_crc(match[0]),
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"\b[xyzt]prv[{BASE58}]{{107}}\b",
        lambda match: passes_base58_check(match[0]),
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        lambda match: passes_bech32(match[0]),
    ),
    SecretRule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{32,}+-----END \1-----",
    ),
)

_HEX_LOOKUP_TABLE = bytes(byte in b"0123456789abcdef" for byte in range(256))
_HEX_RUN_START = bytes([False] + [True] * 32)


class SecretScanner:
    """Finds the leftmost non-overlapping matches of each rule and drops those that fail its ``accepts`` check."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._hex_rules = [
            rule_index for rule_index, rule in enumerate(rules) if not rule.keywords
        ]
        self._keywords = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_indices = [
                rule_index
                for rule_index, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return the spans of detected secrets, sorted by start offset and then by rule order."""
        spans, resume_offsets = [], defaultdict(int)
        for start, rule_index in sorted(self._hits(text)):
            if start >= resume_offsets[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                resume_offsets[rule_index], rule = match.end(), self._rules[rule_index]
                if rule.accepts(match):
                    spans.append(Span(rule.kind, *match.span(), rule.base))
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        # Encode one byte per code point to preserve offsets; lower-casing non-ASCII text can change its length.
        ascii_bytes = text.encode("ascii", "replace")
        for end_index, (keyword_length, rule_indices) in (
            self._keywords.iter(ascii_bytes.lower().decode())
            if len(self._keywords)
            else ()
        ):
            yield from (
                (end_index + 1 - keyword_length, rule_index)
                for rule_index in rule_indices
            )

        hex_mask, start = (b" " + ascii_bytes).translate(_HEX_LOOKUP_TABLE), -1
        while (start := hex_mask.find(_HEX_RUN_START, start + 1)) >= 0:
            yield from ((start, rule_index) for rule_index in self._hex_rules)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``spans``, the secrets found in ``text``, and ``redacted``, the text with each span replaced by ``[KIND]``.

    Each row is scanned independently and in full, in linear time and without a shuffle, so duplicate rows get the
    same spans and empty input gives empty output. Null or empty text has no spans and is left unchanged. Other columns
    pass through, null or not, except that existing columns with the output names are overwritten.
    """
    return with_findings(docs, lambda texts: map(SecretScanner(rules).scan, texts))
