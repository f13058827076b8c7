"""Flatten Arrow text batches into NumPy arrays for vectorized operations on bytes or words.

Ragged data is stored as a flat array plus offsets (`bounds`): segment i is values[bounds[i]:bounds[i + 1]].
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20x the memory of the input text.
_BATCH_BYTES = 2 << 20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `batch_bytes` in its `text` column, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            [*run_starts(sizes_to_bounds(sizes)[:-1] // batch_bytes), len(sizes)]
        ):
            yield batch.slice(start, stop - start)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, including their first occurrence."""
    return pd.Index(values).duplicated(keep=False)


def seen_before(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding their first occurrence."""
    return pd.Index(values).duplicated()


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct (left, right) pair. Inputs must be non-negative integers."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Dictionary-encoded words, each with its `vocabulary` index and byte offset in the concatenated texts."""

    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split the texts on ASCII whitespace."""
        data, text_bounds = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[text_bounds] = True
        is_start = in_word & after_boundary[:-1]
        starts = np.flatnonzero(is_start)
        chars = data[in_word]
        words = binary_array(
            chars, np.append(np.flatnonzero(is_start[in_word]), len(chars))
        ).dictionary_encode()
        return cls(
            words.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_bounds),
            words.dictionary,
        )
