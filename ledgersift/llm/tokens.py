"""Tokenization with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

The library encodes only about 1 MB/s, but BPE never merges across pre-tokenizer boundaries. Texts are therefore split
at boundaries common to all such pre-tokenizers, and only words missing from the worker's cache go to the library.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgersift.llm.batches import (
    binary_column,
    byte_sizes,
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
# Per-worker cache limits: number of words and bytes per word. A full cache takes about 40 MB.
_KNOWN_WORDS, _LONGEST_KNOWN = 1_000_000, 32
_CACHE_ENTRY_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# This byte never occurs in valid UTF-8, so it is a safe end-of-document marker.
_END_MARKER = b"\xff"
_WHITESPACE = string.whitespace.encode()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE = _ALPHANUMERIC + string.punctuation.encode()
# Lead bytes C2 and E1 to E3 are excluded because they can also start Unicode whitespace.
_WORD_START = _ALPHANUMERIC + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = f"{_LETTERS} {_LETTERS[::-1]} It's 1,250.5 km.\nNext  line:\t(déjà vu)!\r\n\r\nÉnd   x; y?\n\n  z \n"


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ids of several documents, with document and sentence end offsets."""

    ids: np.ndarray
    doc_ends: np.ndarray
    sentence_ends: np.ndarray


class WordCache:
    """A cache of token ids by word, backed by Arrow arrays, which use a third of the memory of a dict."""

    def __init__(self) -> None:
        self._parts: list[pa.RecordBatch] = []

    def __len__(self) -> int:
        return sum(map(len, self._parts))

    def ids_of(
        self, words: pa.Array, encode_word: Callable[[bytes], list[int]]
    ) -> pa.Array:
        """Return each word's token ids as one binary value, encoding only cache misses. Words must be distinct."""
        cached = pa.Table.from_batches(self._parts, _CACHE_ENTRY_SCHEMA)
        # The input words are the smaller side, so build the hash table on them and probe it with the cached words.
        indices = pc.index_in(cached["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_entries = _build_cache_entries(words.filter(is_miss), encode_word)
        ids = pa.concat_arrays(
            [*cached["ids"].filter(indices.is_valid()).chunks, new_entries["ids"]]
        )
        self._remember(
            new_entries.filter(byte_sizes(new_entries["word"]) <= _LONGEST_KNOWN)
        )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Add entries, copying at most one batch. Evict the newest batch, as early words tend to be frequent."""
        if len(self._parts) > 1 and len(self) + len(new_entries) > _KNOWN_WORDS:
            self._parts.pop()
        to_insert = new_entries[: _KNOWN_WORDS - len(self)]
        partial_batches = (
            [self._parts.pop()]
            if self._parts and len(self._parts[-1]) < _KNOWN_WORDS // 8
            else []
        )
        self._parts.append(pa.concat_batches([*partial_batches, to_insert]))


class WordEncoder:
    """A caching encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)`` followed by ``end_id``.

    If splitting a probe text into words changes its encoding, the encoder falls back to encoding whole texts and
    does not mark sentence boundaries.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._spelled(" a")[:-1]

        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word, self._memory = True, WordCache()
        self._by_word = self.encode(pa.array([probe])).ids.tolist() == [
            *expected_ids,
            end_id,
        ]
        self._memory = WordCache()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a non-empty array of non-null texts."""
        parts = [
            self._encode_slice(texts[row_slice])
            for row_slice in slice_by_text_bytes(texts, _SLICE_BYTES)
        ]
        # Arrow would otherwise retain freed pages for the lifetime of the worker, even when it is idle.
        pa.default_memory_pool().release_unused()
        starts = sizes_to_offsets([len(part.ids) for part in parts])
        return EncodedBatch(
            np.concatenate([part.ids for part in parts]),
            np.concatenate(
                [part.doc_ends + start for part, start in zip(parts, starts)]
            ),
            np.concatenate(
                [part.sentence_ends + start for part, start in zip(parts, starts)]
            ),
        )

    def _encode_slice(self, texts: pa.Array) -> EncodedBatch:
        data, doc_offsets = byte_view(
            pc.binary_join_element_wise(texts.cast(pa.binary()), _END_MARKER, b"")
        )
        is_boundary = (
            _word_boundary_mask(data.tobytes())
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[doc_offsets] = is_boundary[doc_offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_column(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = byte_view(
            self._memory.ids_of(words.dictionary, self._look_up)
        )
        id_offsets = byte_offsets // ID_TYPE.itemsize
        word_indices = words.indices.to_numpy()
        sizes = np.diff(id_offsets)[word_indices]
        ends = sizes.cumsum()

        last_byte = data[boundaries[1:] - 1]
        next_byte = data.take(boundaries[1:], mode="clip")
        is_sentence_end = (
            np.isin(last_byte, list(b".!?")) & np.isin(next_byte, list(b" \t\r"))
        ) | (next_byte == ord("\n"))
        return EncodedBatch(
            id_bytes.view(ID_TYPE)[concat_ranges(id_offsets[word_indices], sizes)],
            ends[last_byte == _END_MARKER[0]],
            ends[is_sentence_end],
        )

    def _look_up(self, word_bytes: bytes) -> list[int]:
        """Encode one word. A run of letters is a single pre-token, so it goes directly to the model (4x faster)."""
        if word_bytes == _END_MARKER:
            return [self._end_id]
        word = word_bytes.decode()
        if self._by_word and _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids

    def _spelled(self, text: str) -> str:
        """Normalize and pre-tokenize the text into the form the tokenizer passes to its model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], WordEncoder]:
    """Read and broadcast the tokenizer file, and return a function that tasks call to get their worker's encoder.

    A worker retains a broadcast value while its tasks use it, so the word cache persists across tasks but not jobs.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> WordEncoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["definition"], end_id)
        return worker_state["encoder"]

    return get_encoder


def _build_cache_entries(
    words: pa.Array, encode_word: Callable[[bytes], list[int]]
) -> pa.RecordBatch:
    ids, offsets = array("I"), array("q", [0])
    for word in words.to_numpy(zero_copy_only=False):
        ids.extend(encode_word(word))
        offsets.append(len(ids))
    return pa.record_batch(
        [words, binary_column(np.array(ids, ID_TYPE), np.array(offsets))],
        schema=_CACHE_ENTRY_SCHEMA,
    )


def _word_boundary_mask(text: bytes) -> np.ndarray:
    """Return a mask of the positions where the text can be split without changing its tokenization."""

    def byte_mask(charset: bytes) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(byte in charset for byte in range(256))), bool
        )

    is_visible = byte_mask(_VISIBLE)
    is_word_start = byte_mask(_WORD_START)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & byte_mask(_WHITESPACE)[1:]) | (
        byte_mask(_ALPHANUMERIC)[:-1] & byte_mask(b".,;:!?")[1:]
    )
    is_boundary[:-2] |= byte_mask(b" ")[:-1] & is_word_start[1:]
    is_boundary[2:-1] |= is_visible[:-2] & byte_mask(b"\n")[1:-1] & is_word_start[2:]
    return is_boundary
