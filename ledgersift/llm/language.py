"""Identify languages using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat's escape method C).

Each language has a tree of byte contexts with the counts of their successor bytes. A text is assigned to the
language whose static tree encodes it in the fewest bits.

An n-gram is a context plus its next byte, packed into an integer with that byte least significant. A tree node also
has a marker bit above its first byte that encodes its length, so ``node >> 8`` is its context and the root is 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.errors import DataCheckError
from ledgersift.llm.batches import (
    byte_sizes,
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    find_key_runs,
    slice_by_size,
    slice_by_text_bytes,
)
from ledgersift.llm.columns import sanitized_text, expand_struct
from ledgersift.sources.workspace import materialize, short_lived_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_SLICE_BYTES = 3 << 20
_MAX_BUFFERED_COUNTS = 1_500_000
# Prepended to every text so that its first bytes also have a context.
_START_PADDING = b" " * 7


class ContextTree:
    """N-gram statistics for one language. Each node's context and shorter suffixes must also be present."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(nodes)
        self.order = order
        self._nodes = nodes[sort_idx]
        self._counts = counts[sort_idx]
        starts, self._followers = find_key_runs(self._nodes >> 8)
        self._contexts = self._nodes[starts] >> 8
        self._totals = np.add.reduceat(self._counts, starts)

        # Sum the counts of each context's successors at the next lower order, where they are excluded after an escape.
        markers = 1 << 8 * np.arange(order + 2)
        suffix_markers = markers[np.searchsorted(markers, self._nodes, "right") - 2]
        suffix_idx, _ = _search_sorted(
            self._nodes, suffix_markers | self._nodes & suffix_markers - 1
        )
        self._excluded = np.add.reduceat(self._counts[suffix_idx], starts)

    def __len__(self) -> int:
        return len(self._nodes)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, including an escape per context that lacks it.

        The escape count is the number of distinct successors. Successors of a longer context are excluded from the
        shorter ones, so the probabilities of all 256 bytes sum to one.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        num_excluded = excluded_total = np.zeros(len(ngrams), np.int64)
        for marker in 1 << 8 * np.arange(self.order + 1, 0, -1):
            nodes = marker | ngrams[pending] & marker - 1
            context_idx, has_context = _search_sorted(self._contexts, nodes >> 8)
            node_idx, has_node = _search_sorted(self._nodes, nodes)
            escape_count = has_context * self._followers[context_idx] - num_excluded
            total = (
                has_context * self._totals[context_idx] - excluded_total + escape_count
            )
            bits[pending] += np.log2(
                total.clip(1)
                / np.where(has_node, self._counts[node_idx], escape_count.clip(1))
            )

            pending = pending[~has_node]
            context_idx = context_idx[~has_node]
            has_context = has_context[~has_node]
            num_excluded = has_context * self._followers[context_idx]
            excluded_total = has_context * self._excluded[context_idx]
        bits[pending] += np.log2(256 - num_excluded)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits as an array of shape (languages, texts). Every text must be non-empty."""
        encoded = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        distinct_ngrams, indices = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
        )
        sort_idx = np.argsort(distinct_ngrams)
        ngrams, indices = distinct_ngrams[sort_idx], np.argsort(sort_idx)[indices]
        starts = sizes_to_offsets(byte_sizes(texts))[:-1]
        return np.array(
            [
                np.add.reduceat(tree.code_lengths(ngrams)[indices], starts)
                for tree in self.trees.values()
            ]
        )


def train_language_model(
    labelled_docs: DataFrame, order: int = 4, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Count the contexts of up to ``order`` bytes in every ``text`` that has a ``lang``, including duplicate rows.

    ``max_nodes`` is split evenly across languages, which bounds the data collected and broadcast. A tree over its limit
    has its rarest nodes pruned once counting is complete, and backs off to shorter contexts for those n-grams.
    """
    if not 0 <= order < len(_START_PADDING):
        raise ValueError(f"the order must be from 0 to {len(_START_PADDING) - 1}")
    train_df = labelled_docs.where("lang IS NOT NULL AND text != ''").select(
        F.col("lang").cast("string"), "text"
    )
    markers = F.lit([1 << 8 * length for length in range(1, order + 2)]).cast(
        "array<bigint>"
    )
    counts_df = (
        train_df.toDF("lang", "text")
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("marker", F.explode(markers))
        .groupBy("lang", F.expr("marker | (gram & (marker - 1)) AS node"))
        .agg(F.sum("n").alias("n"))
    )
    with short_lived_tables(labelled_docs.sparkSession):
        nodes = materialize(counts_df)
        languages = sorted(
            lang
            for (lang,) in nodes.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise DataCheckError(f"lang has more than {MAX_LANGUAGES} values")
        retained_nodes = _prune_by_frequency(
            nodes, max_nodes // max(len(languages), 1)
        ).toArrow()

    trees = {}
    for lang in languages:
        if lang_nodes := retained_nodes.filter(pc.field("lang") == lang):
            trees[lang] = ContextTree(
                lang_nodes["node"].to_numpy(), lang_nodes["n"].to_numpy(), order
            )
    return LanguageModel(trees, order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability under a uniform prior over the model's languages.

    Only ``text`` is read, without truncation. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model has no languages. Ties go to the first language by name. Rows are scored independently,
    without a shuffle, so duplicate rows get the same result and empty input produces empty output. Other columns pass
    through, but existing columns with the same names as the added ones are overwritten.
    """
    languages = list(model.trees)

    # Spark broadcasts a large closure, so each executor fetches the model once.
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lang_idx = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        scorable_idx = (
            np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            if languages
            else np.arange(0)
        )
        for rows in (
            scorable_idx[chunk]
            for chunk in slice_by_size(byte_sizes(texts)[scorable_idx], _SLICE_BYTES)
        ):
            bits = model.code_lengths(texts.take(rows))
            lang_idx[rows], scores[rows] = bits.argmin(axis=0), 1 / np.exp2(
                bits.min(axis=0) - bits
            ).sum(axis=0)
        predictions = pa.array([*languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    return expand_struct(docs, predict(sanitized_text()))


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in ``sorted_array`` and a mask of the values that were found."""
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def _extract_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Return the n-gram of ``order + 1`` bytes ending at each byte of the texts."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(_START_PADDING, texts.cast(pa.binary()), b"")
    )
    is_text_byte = np.ones(len(data), bool)
    is_text_byte[
        concat_ranges(offsets[:-1], np.full(len(texts), len(_START_PADDING)))
    ] = False
    byte_windows = np.ndarray(
        len(data) - len(_START_PADDING), ">i8", data, strides=(1,)
    )
    return (byte_windows & (1 << 8 * (order + 1)) - 1)[
        is_text_byte[len(_START_PADDING) :]
    ]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams, pre-aggregating in bounded memory before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    buffer: list[pa.Table] = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in slice_by_text_bytes(texts, _SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[rows], order)
                ).flatten()
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer).to_batches()
                    buffer = []
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _prune_by_frequency(nodes: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` nodes per language, using a count threshold so that no node loses its context or suffixes.

    Counts are bucketed into log-scale bands, four per doubling, so each language has at most 256 bands.
    """
    banded_df = nodes.withColumn("band", F.expr("floor(4 * log2(n))"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    bands_df = (
        banded_df.groupBy("lang", "band").count().withColumn("nodes", cumulative_count)
    )
    return banded_df.join(
        F.broadcast(bands_df.where(F.col("nodes") <= limit)),
        ["lang", "band"],
        "left_semi",
    ).drop("band")
