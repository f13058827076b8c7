"""Sort a bucket of suffixes with a difference cover, following Kärkkäinen's blockwise suffix sorting (2007).

For any two positions, some shift smaller than the period moves both onto positions in the cover. Once the suffixes at
these sampled positions (under a quarter of the total) are ranked, any two suffixes that match for one period can be
ordered with two rank lookups, regardless of the length of their common prefix.
"""

import numpy as np

from isobarn.llm.arrays import run_starts

_PERIOD = 32
# Every remainder modulo the period is the difference of two of these.
_DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
_COVERED = np.isin(
    (np.arange(_PERIOD)[:, None] + np.arange(_PERIOD)) % _PERIOD, _DIFFERENCE_COVER
)
_SHIFTS = (_COVERED[:, None, :] & _COVERED[None, :, :]).argmax(axis=2)


def build_prefix_keys(text: np.ndarray) -> np.ndarray:
    """Encode the eight bytes at each position, up to one period past the end, as an order-preserving integer key."""
    padded = np.pad(text, (0, _PERIOD + 8))
    return np.ndarray(len(text) + _PERIOD, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


class SuffixSorter:
    """Sorts the suffixes of a byte array using precomputed ranks of its difference cover sample."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._words = build_prefix_keys(text)
        self._ranks = np.zeros(self._size, np.int64)
        sample = self._by_first_period(
            np.flatnonzero(np.resize(_COVERED[0], self._size))
        )
        self._ranks[sample.positions] = np.arange(len(sample.positions))
        # A shift by whole periods stays within the sample, so its ranks can be found by prefix doubling.
        prefix_length = _PERIOD
        while len(tied_indices := sample.tied):
            self._ranks[sample.positions[tied_indices]] = sample.heads
            sample.refine(self._rank_at(sample.positions[tied_indices] + prefix_length))
            self._ranks[sample.positions[tied_indices]] = tied_indices
            prefix_length *= 2

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort distinct positions by the lexicographic order of their suffixes."""
        order = self._by_first_period(positions)
        while len(order.tied):
            # Ranks only support pairwise comparison, so run one quicksort partition step on all tie groups at once.
            tied_positions = order.positions[order.tied]
            pivots = order.middles()
            shifts = _SHIFTS[tied_positions % _PERIOD, pivots % _PERIOD]
            order.refine(
                np.sign(
                    self._rank_at(tied_positions + shifts)
                    - self._rank_at(pivots + shifts)
                )
            )
        return order.positions

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether the `length` bytes at each pair of positions are equal. `length` must be at least eight."""
        matches = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            matches = matches[
                self._words[left[matches] + offset]
                == self._words[right[matches] + offset]
            ]
        return np.bincount(matches, minlength=len(left)) > 0

    def _by_first_period(self, positions: np.ndarray) -> "_Order":
        order = _Order(positions)
        for offset in range(0, _PERIOD, 8):
            order.refine(self._words[order.positions[order.tied] + offset])
        return order

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up ranks. Past the end of the text they are negative and decreasing, so shorter suffixes sort first."""
        return np.where(
            positions < self._size, self._ranks.take(positions, mode="clip"), -positions
        )


class _Order:
    """Partially sorted positions. `tied` holds the indices still tied, and `heads` the start of each one's tie group."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.tied = np.arange(len(positions))
        self.heads = np.zeros(len(positions), np.int64)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by `keys`, which holds one tie-breaking key per tied index."""
        key_order = np.argsort(keys)
        # Two plain integer sorts are several times faster than a single two-key sort.
        order = key_order[
            np.sort(self.heads[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        ]
        self.positions[self.tied] = self.positions[self.tied[order]]
        starts = run_starts(self.heads, keys[order])
        sizes = np.diff(starts, append=len(order))
        is_tied = sizes > 1
        self.heads = np.repeat(self.tied[starts[is_tied]], sizes[is_tied])
        self.tied = self.tied[np.repeat(is_tied, sizes)]

    def middles(self) -> np.ndarray:
        """Return the pivot for each tied index: the position in the middle of its tie group."""
        starts = run_starts(self.heads)
        sizes = np.diff(starts, append=len(self.heads))
        return np.repeat(self.positions[self.heads[starts] + sizes // 2], sizes)
