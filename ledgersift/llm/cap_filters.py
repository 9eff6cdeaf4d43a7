"""Locality-sensitive spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches vectors whose cosine similarity to it is at least the cap height. Similar vectors
are likely to share a filter, and only those that do are compared. The directions form random product codes: every
concatenation of one short codeword per block. This finds a vector's few matching filters without a full scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.batches import sizes_to_offsets

# Comparing a vector with this many others costs about as much as shuffling it to one more filter.
_VECTORS_PER_FILTER = 256
_MAX_CAP_FRACTION = 0.01
_FILTERS_PER_CODE = 2
_MOST_WORDS, _LEAST_BLOCK_WIDTH = 256, 16
_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class ProductCode:
    """A product code with one codebook per block.

    ``coordinates`` has shape (blocks, width) and splits a vector into blocks.
    ``words`` holds the codebooks and has shape (blocks, width, codewords).
    """

    coordinates: np.ndarray
    words: np.ndarray

    @classmethod
    def random(
        cls, num_blocks: int, width: int, num_codewords: int, rng: np.random.Generator
    ) -> ProductCode:
        """Generate a random code in which every concatenation of codewords is a unit vector."""
        codebooks = rng.standard_normal((num_blocks, width, num_codewords))
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            num_blocks
        )
        return cls(
            rng.permutation(num_blocks * width).reshape(num_blocks, width),
            codebooks.astype(np.float32),
        )

    def decode(
        self, vectors: np.ndarray, cap_height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and codeword ids of all pairs whose dot product is at least ``cap_height``.

        Codewords are chosen block by block, pruning candidates that cannot reach the cap height even with the
        best codewords of the remaining blocks. Every surviving candidate therefore produces a result.
        """
        scores = [
            vectors[:, dims] @ codebook
            for dims, codebook in zip(self.coordinates, self.words)
        ]
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        slack = sum(max_scores) - cap_height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        ids = np.zeros(len(rows), np.int64)
        for block_scores, block_max in zip(scores, max_scores):
            next_slack = slack[:, None] - (block_max[rows, None] - block_scores[rows])
            prefix, word = np.nonzero(next_slack >= 0)
            rows = rows[prefix]
            slack = next_slack[prefix, word]
            ids = ids[prefix] * block_scores.shape[1] + word
        return rows, ids


class CapFilters:
    """Independent product codes that share one random rotation, sized for ``count`` vectors.

    The caps narrow as the table grows, so that a filter matches a bounded number of unrelated vectors. Codes are added
    until a ``recall`` fraction of random pairs at exactly ``threshold`` share a filter; closer pairs do so more often.
    """

    def __init__(
        self, dimension: int, count: int, threshold: float, recall: float, seed: int
    ):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )
        cap_fraction = min(_VECTORS_PER_FILTER / max(count, 1), _MAX_CAP_FRACTION)
        num_blocks = max(
            2, math.ceil(math.log(_FILTERS_PER_CODE / cap_fraction, _MOST_WORDS))
        )
        num_codewords = math.ceil(
            (_FILTERS_PER_CODE / cap_fraction) ** (1 / num_blocks)
        )
        width = max(math.ceil(dimension / num_blocks), _LEAST_BLOCK_WIDTH)

        rng = np.random.default_rng(seed)
        self._code_size = num_codewords**num_blocks
        self._height = _cap_height(num_blocks * width, cap_fraction)
        self._rotation = np.linalg.qr(
            rng.standard_normal((num_blocks * width,) * 2)
        ).Q.astype(np.float32)
        self._codes: list[ProductCode] = []
        left, right = _sample_pairs_at_cosine(threshold, num_blocks * width, rng)
        while len(left) > (1 - recall) * _TRIAL_PAIRS:
            self._codes.append(
                code := ProductCode.random(num_blocks, width, num_codewords, rng)
            )
            decoded = [code.decode(side, self._height) for side in (left, right)]
            matched_rows = np.intersect1d(
                *[ids * len(left) + rows for rows, ids in decoded]
            ) % len(left)
            left, right = np.delete(left, matched_rows, axis=0), np.delete(
                right, matched_rows, axis=0
            )

    def rotated(self, vectors: pa.Array) -> np.ndarray:
        """Normalise, zero-pad and rotate the vectors so that no component dominates. Preserves cosine similarity."""
        return (
            normalize_vectors(vectors, len(self._rotation)).astype(np.float32)
            @ self._rotation
        )

    def passed_by(self, vectors: pa.Array) -> pa.Array:
        """Return the list of matching filter ids for each vector."""
        unit_vectors = self.rotated(vectors)
        rows, codeword_ids = zip(
            *[code.decode(unit_vectors, self._height) for code in self._codes]
        )
        filter_ids = np.concatenate(
            [
                ids + code_idx * self._code_size
                for code_idx, ids in enumerate(codeword_ids)
            ]
        )
        rows = np.concatenate(rows)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(vectors))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, filter_ids[np.argsort(rows, kind="stable")]
        )


def normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return L2-normalised vectors in double precision, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten()
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cap_height(dimension: int, cap_fraction: float) -> float:
    """Return the cosine threshold of a cap that covers ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, 0, 100_000)
    tail_mass = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(tail_mass, 2 * cap_fraction * tail_mass[-1])])


def _sample_pairs_at_cosine(
    cosine: float, dimension: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random pairs of unit vectors with the given cosine similarity."""
    base, orthogonal = np.linalg.qr(
        rng.standard_normal((_TRIAL_PAIRS, dimension, 2), np.float32)
    ).Q.transpose(2, 0, 1)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
