"""Test that the quantized-vector prefilter prunes dissimilar pairs with no false negatives."""

from __future__ import annotations

import numpy as np
import pytest

from ledgersift.llm.coarse_vectors import quantize_vectors, may_meet_threshold


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimension", [1, 2, 7, 64, 769])
@pytest.mark.parametrize("cosine", [0.1, 0.9, 0.999, 1.0])
def test_prefilter_has_no_false_negatives(dimension, cosine):
    rng = np.random.default_rng(dimension)
    # Heavy-tailed samples produce vectors with one dominant component, the worst case for 4-bit quantization.
    centroids = l2_normalize(
        np.vstack(
            [rng.standard_normal((20, dimension)), rng.standard_cauchy((20, dimension))]
        )
    )
    noise = (
        l2_normalize(rng.standard_normal((400, dimension)))
        * rng.uniform(0, 0.8, (400, 1)) ** 2
    )
    vectors = l2_normalize(centroids.repeat(10, axis=0) + noise)
    quantized = quantize_vectors(vectors.astype(np.float32))

    assert may_meet_threshold(quantized, quantized, cosine)[
        vectors @ vectors.T >= cosine - 1e-12
    ].all()


def test_quantization_compresses_8x_and_prunes_unrelated_pairs():
    quantized = quantize_vectors(
        l2_normalize(np.random.default_rng(0).standard_normal((500, 128), np.float32))
    )

    assert {len(value) for value in quantized.to_pylist()} == {128 * 4 // 8 + 1}
    assert not may_meet_threshold(quantized[:200], quantized[200:], 0.9).any()
