"""Quantize unit vectors to four bits per component (8x compression) to prune distant pairs.

The last byte of a quantized vector bounds its quantization error. By the triangle inequality, a pair whose quantized
distance exceeds the match threshold plus both error bounds cannot match, so pruning causes no false negatives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from ledgersift.llm.batches import binary_column, byte_view

_ZERO_POINT = np.float32(7.5)
_ERROR_STEP = np.float32(1 / 128)


def quantize_vectors(vectors: np.ndarray) -> pa.Array:
    """Quantize a matrix of unit vectors into one packed binary value per row."""
    vectors = np.pad(vectors, [(0, 0), (0, vectors.shape[1] % 2)])
    levels = np.rint(
        (vectors / np.abs(vectors).max(axis=1, keepdims=True) + 1) * _ZERO_POINT
    ).astype(np.uint8)
    # Add half a step to cover single-precision rounding error.
    error = np.ceil(
        np.linalg.norm(_levels_to_unit_vectors(levels) - vectors, axis=1) / _ERROR_STEP
        + 0.5
    )
    high_nibbles, low_nibbles = np.hsplit(levels, 2)
    packed = np.column_stack([high_nibbles << 4 | low_nibbles, error.astype(np.uint8)])
    return binary_column(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])


def may_meet_threshold(
    left: pa.Array, right: pa.Array, min_cosine: float
) -> np.ndarray:
    """Return a left-by-right mask of the quantized pairs whose true cosine similarity may reach ``min_cosine``."""
    (left_vectors, left_error), (right_vectors, right_error) = _dequantize(
        left
    ), _dequantize(right)
    max_distance = np.add.outer(left_error + math.sqrt(2 - 2 * min_cosine), right_error)
    return left_vectors @ right_vectors.T >= 1 - max_distance * max_distance / 2


def _dequantize(quantized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = byte_view(quantized)[0].reshape(len(quantized), -1)
    return (
        _levels_to_unit_vectors(np.hstack([packed[:, :-1] >> 4, packed[:, :-1] & 15])),
        packed[:, -1] * _ERROR_STEP,
    )


def _levels_to_unit_vectors(levels: np.ndarray) -> np.ndarray:
    centred = levels - _ZERO_POINT
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
