"""Pigeonhole filter for Jaccard similarity joins, based on Deng, Li, Wen and Feng (2015).

Similar sets differ by at most d tokens. Hash-partition the token universe into segments and allocate 0, 1 or 2 units to
each segment of a set, d + 1 in total. In at least one segment, a similar set must then differ by fewer tokens than the
units allocated: the two subsets are either equal or, with 2 units, equal after a single deletion from either side.

Sets are only comparable if they are partitioned the same way, so partitioning is defined per size band, and each pair
is compared in the larger set's band. A set is partitioned for its own band, and for the next if it could match there.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from isobarn.llm.arrays import sizes_to_bounds, parent_indices, concat_ranges, mix64
from isobarn.llm.shingles import ShingleSets

_BAND_GROWTH = Fraction(3, 2)
_MAX_SET_SIZE = 1 << 34
# Having more segments than units lets the allocation skip segments that are empty or contain boilerplate.
_SEGMENTS_PER_UNIT = 1.25


class Cuts(NamedTuple):
    """Sets partitioned into segments. A signature is a hash of (band, segment, subset)."""

    # Per (set, band): the set index, the number of units to allocate, and the segment bounds.
    sets: np.ndarray
    units: np.ndarray
    bounds: np.ndarray
    # Per segment: an additive hash of its tokens, so a token can be removed by subtraction.
    sums: np.ndarray
    # Per token of each (set, band): the token hash and its segment index.
    tokens: np.ndarray
    segments: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, threshold: Fraction) -> "Cuts":
        """Partition every non-empty set into segments."""
        sizes, edges = sets.sizes, _band_edges(threshold)
        max_match_sizes = sizes * threshold.denominator // threshold.numerator
        own_band, max_band = (
            np.searchsorted(edges, size, "right") for size in (sizes, max_match_sizes)
        )
        primary = np.flatnonzero(sizes)
        replica = np.flatnonzero(max_band > own_band)
        set_ids = np.concatenate([primary, replica])
        bands = np.concatenate([own_band[primary], max_band[replica]])

        sizes, band_max_sizes = sizes[set_ids], edges[bands] - 1
        units = (
            _max_differences(
                sizes + np.minimum(max_match_sizes[set_ids], band_max_sizes), threshold
            )
            + 1
        )
        counts = (
            _max_differences(2 * band_max_sizes, threshold) * _SEGMENTS_PER_UNIT
        ).astype(np.int64) + 1
        bounds = sizes_to_bounds(counts)

        tokens = sets.tokens[concat_ranges(sets.bounds[set_ids], sizes)]
        segments = np.repeat(bounds[:-1], sizes) + (
            (tokens >> 33).astype(np.int64) * np.repeat(counts, sizes) >> 31
        )
        sums = mix64(concat_ranges(bands << 40, counts))
        np.add.at(sums, segments, tokens)
        return cls(set_ids, units, bounds, sums, tokens, segments)

    def subset_signatures(self) -> np.ndarray:
        """Return one signature per segment."""
        return mix64(self.sums)

    def deletion_signatures(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token removed."""
        return mix64(self.sums[self.segments] - self.tokens)

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Greedily allocate units to segments, given how many candidates each segment's first and second unit add."""
        # The second unit requires the first, so when the second is cheaper, both are assigned their mean cost.
        mean = (first_costs + second_costs) / 2
        costs = np.column_stack(
            [np.minimum(first_costs, mean), np.maximum(second_costs, mean)]
        ).ravel()
        order = np.lexsort((costs, parent_indices(2 * self.bounds)))
        return np.bincount(
            order[concat_ranges(2 * self.bounds[:-1], self.units)] // 2,
            minlength=len(self.sums),
        )


def _max_differences(combined_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return combined_sizes * ratio.numerator // ratio.denominator


def _band_edges(threshold: Fraction) -> np.ndarray:
    """Return the minimum set size of each band. Bands are wide enough that a match is at most one band higher."""
    edges = [1]
    while edges[-1] * threshold < _MAX_SET_SIZE:
        edges.append(math.ceil(edges[-1] * max(_BAND_GROWTH, 1 / threshold)))
    return np.array(edges)
