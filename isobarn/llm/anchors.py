"""Anchors (minimizers) for grouping identical byte windows without processing each window individually.

A window's anchor is the minimum hash of its 32-byte substrings. Identical windows share an anchor, and consecutive
windows usually do, so a text splits into a few runs of windows with one anchor each.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from isobarn.llm.arrays import concat_ranges, run_starts, mix64
from isobarn.llm.suffix_sort import build_prefix_keys

ANCHOR_BYTES = 32

# Number of windows hashed per slice, chosen so the working arrays fit in the CPU cache.
_SLICE_WINDOWS = 1 << 16
# Periodic text has the same anchor throughout, so long runs are split to keep row size bounded.
_MAX_RUN_LENGTH = 256


class WindowRuns(NamedTuple):
    """Runs of windows. Only a `periodic` run, in which the anchor repeats, can contain duplicate windows."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def find_anchored_runs(
    data: np.ndarray, bounds: np.ndarray, window_size: int
) -> WindowRuns | None:
    """Assign every `window_size`-byte window within a single text to exactly one run; None if `data` is too short."""
    slices = list(_iter_runs_by_slice(data, bounds, window_size))
    if not slices:
        return None
    runs = WindowRuns(*map(np.concatenate, zip(*slices, strict=True)))
    chunk_counts = -(-runs.windows // _MAX_RUN_LENGTH)
    offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_RUN_LENGTH
    runs = WindowRuns(*(np.repeat(column, chunk_counts) for column in runs))
    return runs._replace(
        start=runs.start + offsets,
        windows=np.minimum(runs.windows - offsets, _MAX_RUN_LENGTH),
    )


def _iter_runs_by_slice(
    data: np.ndarray, bounds: np.ndarray, window_size: int
) -> Iterator[WindowRuns]:
    # Between consecutive breakpoints, windows either all lie within one text or all cross a text boundary.
    breakpoints = np.union1d(bounds, bounds - window_size + 1)
    position_mask = np.uint64((1 << (_SLICE_WINDOWS + window_size).bit_length()) - 1)
    for offset in range(0, len(data) - window_size + 1, _SLICE_WINDOWS):
        hashes = _compute_hashes(
            data[offset : offset + _SLICE_WINDOWS + window_size - 1]
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        anchor_pos = (
            _sliding_minimum(packed_keys, window_size - ANCHOR_BYTES + 1)
            & position_mask
        ).view(np.int64)

        first, last = np.searchsorted(breakpoints, [offset, offset + len(anchor_pos)])
        starts = np.sort(
            np.concatenate(
                [run_starts(hashes[anchor_pos]), breakpoints[first:last] - offset]
            )
        )
        stops = np.append(starts[1:], len(anchor_pos))
        text_indices = np.searchsorted(bounds, offset + starts, "right") - 1
        is_valid = (starts < stops) & (
            offset + starts + window_size <= bounds[text_indices + 1]
        )
        starts = starts[is_valid]
        stops = stops[is_valid]
        text_indices = text_indices[is_valid]
        anchors = mix64(hashes[anchor_pos[starts]])
        periodic = anchor_pos[starts] != anchor_pos[stops - 1]
        yield WindowRuns(
            anchors,
            text_indices,
            offset + starts - bounds[text_indices],
            stops - starts,
            periodic,
        )


def _compute_hashes(data: np.ndarray) -> np.ndarray:
    hashes = build_prefix_keys(data)[: len(data) - 7] * 0x9E3779B97F4A7C15
    for half_width in (8, 16):
        hashes = (
            (hashes ^ (hashes >> 29))[:-half_width] + hashes[half_width:]
        ) * 0xBF58476D1CE4E5B9
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
