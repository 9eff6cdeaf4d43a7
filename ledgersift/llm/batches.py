"""Split a task's Arrow batches into chunks of bounded size and view them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, treating null as empty."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their offsets, treating null as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value for the items between each pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the last row, is below ``target_size``."""
    starts, _ = find_key_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_text_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``target_bytes`` of text. An oversized text is not split."""
    return slice_by_size(byte_sizes(texts) + 1, target_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_text_bytes`` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_text_bytes(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no key group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if buffered and any(buffered[-1][key][-1] != batch[key][0] for key in keys):
            yield pa.concat_batches(buffered)
            buffered = []
        last_group_start = find_key_runs(*[batch[key].to_numpy() for key in keys])[0][
            -1
        ]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key group. The input must be sorted by the keys."""
    for batch in rebatch_by_key(batches, *keys):
        for start, size in zip(
            *find_key_runs(*[batch[key].to_numpy() for key in keys])
        ):
            yield batch.slice(start, size)
