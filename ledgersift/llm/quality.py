"""Remove low-quality lines and flag documents that lose too much text. Uses only built-in Spark SQL functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.columns import WORD_PATTERN, let, expand_struct, words

REPEAT_WINDOW = 8

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?~^{}\\]"
# Terminal punctuation followed by any closing quotes or brackets. Full-width punctuation needs no trailing space.
_SENTENCE_END = r"""[.!?…:।؟]["'”’»)\]]*+(?!\S)|[。！？]"""
# Separators between menu or breadcrumb entries.
_SEPARATOR = r"\s[|>»›·•/](?!\S)"
# Site navigation labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "log ?out",
    "sign (in|up|out)",
    "register",
    "contact( us)?",
    "about( us)?",
    "next( page)?",
    "previous( page)?",
    "back to top",
    "read more",
    "share",
    "print",
    "skip to (main )?content",
)
# Phrases from legal notices, consent banners and calls to action, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright (©|\\(c\\)|[12][0-9]{3})",
    "©",
    "privacy policy",
    "cookie (policy|settings)",
    "(uses?|accept( all)?) cookies",
    "terms (of (use|service)|and conditions)",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "click here",
    "follow us on",
    "share (this|on) (facebook|twitter|article|page|post)",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Labels and phrases are lower-case regular expressions."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3
    max_noise_share: float = 0.1
    max_words_per_link: int = 4
    longest_notice: int = 200
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null. Lines without words always pass.

        ``navigation``: a menu label on its own, or short entries delimited by two or more separators.
        ``boilerplate``: a short line containing a boilerplate phrase.
        ``punctuation``: no terminal punctuation, or more than three symbols making up over ``max_noise_share`` of it.
        """
        length = F.length(line)
        is_short = F.length(line) <= self.longest_notice
        is_label = is_short & line.rlike(
            rf"(?iu)^\W*+({'|'.join(self.menu_labels) or '(?!)'})\W*+$"
        )
        is_boilerplate = is_short & line.rlike(
            f"(?iu){'|'.join(self.boilerplate_phrases) or '(?!)'}"
        )
        is_noisy = let(
            _count_matches(line, _NOISE),
            lambda noise_count: (noise_count > 3)
            & (noise_count > self.max_noise_share * length),
        )
        is_menu = let(
            _count_matches(line, _SEPARATOR),
            lambda sep_count: (sep_count >= 2)
            & (
                _count_matches(line, WORD_PATTERN) - sep_count
                <= self.max_words_per_link * (sep_count + 1)
            ),
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(is_label | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
        )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text`` (the text without lines that violate a rule), a ``kept`` flag and quality metrics.

    ``base_failed`` flags texts with too few words, or too many words in repeated n-grams. A document is kept if it
    passes that check and ``lost_share``, the fraction of line characters removed, is within the threshold. The other
    metrics are the input's ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, and
    the number of lines removed by each rule.

    Each row is evaluated independently and in full, without a shuffle, so duplicate rows get the same result and
    empty input gives empty output. Null text is treated as empty and rejected. Other columns pass through, null or
    not, except that existing columns with the output names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    classified_lines = F.transform(
        lines,
        lambda line: F.struct(line.alias("text"), rules.broken_by(line).alias("rule")),
    )
    stats_df = expand_struct(
        expand_struct(docs, let(words(text), _word_stats)),
        let(classified_lines, _line_stats),
    )
    is_repetitive = F.expr(
        f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return stats_df.withColumns(
        {
            "n_symbols": _count_matches(text, _SYMBOL).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
        }
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")


def _total_chars(texts: Column) -> Column:
    return F.length(F.array_join(texts, "")).cast("long")


def _word_stats(found: Column) -> Column:
    return F.struct(
        _array_size(found).alias("n_words"),
        _total_chars(found).alias("word_chars"),
        let(_window_hashes(found), _count_words_in_repeats).alias("n_repeat_words"),
    )


def _line_stats(lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return _array_size(F.filter(lines, lambda line: line["rule"] == rule)).alias(
            f"n_{rule}_lines"
        )

    lines_with_words = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())["text"]
    rejected_lines = F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
    return F.struct(
        let(
            lines_with_words,
            lambda texts: _array_size(texts) - _array_size(F.array_distinct(texts)),
        ).alias("n_dup_lines"),
        *map(count_violations, ("navigation", "boilerplate", "punctuation")),
        (
            _total_chars(rejected_lines)
            / F.greatest(_total_chars(lines["text"]), F.lit(1))
        ).alias("lost_share"),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )


def _window_hashes(found: Column) -> Column:
    """Compute a 64-bit hash of each word n-gram by combining hashes of one, two and then four words pairwise."""

    def combine_adjacent_hashes(width: int, hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - width, F.lit(0))
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, width + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes = F.transform(found, lambda word: F.xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(combine_adjacent_hashes, 1 << power))
    return hashes


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped for texts without duplicates."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    windows = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))
    )
    repeat_word_count = let(
        let(F.sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeat_word_count)
        .otherwise(0)
        .cast("long")
    )
