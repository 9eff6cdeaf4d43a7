"""Test that word-by-word encoding produces the same token IDs as the tokenizers library."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersift.llm.jobs import (
    PACKING_TOKENIZER,
    RECORD_TOKENIZER,
    resolve_tokenizer_path,
)
from ledgersift.llm.tokens import ID_TYPE, WordEncoder, WordCache
from tests.llm.made_up import generate_text

FRAGMENTS = [
    *" \n\n\t\r.,!'sAéÉßµª×1< \u0085 　́Σİ日\x00\x1c",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, RECORD_TOKENIZER])
def both(request) -> tuple[WordEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return WordEncoder(tokenizer_json, end_id=1), Tokenizer.from_str(tokenizer_json)


def assert_same_token_ids(
    encoder: WordEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    encoded = encoder.encode(pa.array(texts))
    ids_per_text = [
        ids.tolist() for ids in np.split(encoded.ids, encoded.doc_ends[:-1])
    ]
    assert ids_per_text == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_matches_tokenizer_on_mixed_whitespace_punctuation_and_unicode(both, texts):
    assert_same_token_ids(*both, texts)


def test_cache_overflow_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr("ledgersift.llm.tokens._KNOWN_WORDS", 20)
    monkeypatch.setattr("ledgersift.llm.tokens._SLICE_BYTES", 500)
    assert_same_token_ids(*both, [generate_text(seed % 3) for seed in range(9)])


def test_cache_misses_only_on_new_or_very_long_words():
    cache = WordCache()
    misses = []
    long_word = b"z" * 40
    for words in ([b"ab", b" ", long_word], [long_word, b"c", b" ", b"ab"], [b"c"]):
        actual = cache.ids_of(
            pa.array(words), lambda word: misses.append(word) or list(word.strip())
        ).to_pylist()
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
            list(word.strip()) for word in words
        ]
    assert misses == [b"ab", b" ", long_word, long_word, b"c"]


@pytest.mark.parametrize("at_once", [1, 7, 50])
def test_cache_respects_size_limit_and_retains_earliest_words(monkeypatch, at_once):
    monkeypatch.setattr("ledgersift.llm.tokens._KNOWN_WORDS", 20)
    cache, misses = WordCache(), []
    for start in range(0, 150, at_once):
        words = [b"the", *[b"%d" % i for i in range(start, start + at_once)]]
        actual = cache.ids_of(
            pa.array(words), lambda word: misses.append(word) or list(word)
        ).to_pylist()
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == list(
            map(list, words)
        )
        assert 0 < len(cache) <= 20
    assert misses.count(b"the") == 1


def test_sentences_end_at_punctuation_before_space_and_at_line_breaks(both):
    encoder, tokenizer = both
    sentences = ["It is 2.5 km.", " Really?", " Yes", "\nEnd"]
    expected = [
        len(tokenizer.encode("".join(sentences[:count])).ids) for count in (1, 2, 3)
    ]
    assert (
        encoder.encode(pa.array(["".join(sentences)])).sentence_ends.tolist()
        == expected
    )


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    assert_same_token_ids(
        WordEncoder(tokenizer_json, end_id=1),
        Tokenizer.from_str(tokenizer_json),
        [generate_text(1), "", "a, b"],
    )
