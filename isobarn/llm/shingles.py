"""Convert texts to sets of word shingles.

ASCII letters are lowercased. A text with fewer words than the shingle width yields a single shingle of all its words,
and a text with no words yields none.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from isobarn.llm.arrays import (
    Words,
    sizes_to_bounds,
    parent_indices,
    factorize_pairs,
    concat_ranges,
    mix64,
    seen_before,
    segment_sums,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking near-duplicate documents. `task_shingles` only controls how much data a task holds at once."""

    shingle_words: int = 5
    threshold: float = 0.8
    task_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000)


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, encoded as integers."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def of(self, text_index: int) -> np.ndarray:
        """Return the shingle set of the text at `text_index`."""
        return self.tokens[self.bounds[text_index] : self.bounds[text_index + 1]]

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded, starts, bounds = _build_shingle_windows(
            hashes[words.codes], words.bounds, width
        )
        tokens = padded[starts]
        for offset in range(1, width):
            tokens = tokens * 0x9E3779B97F4A7C15 + padded[offset:][starts]
        tokens = mix64(tokens)
        return cls._distinct(
            tokens, tokens + parent_indices(bounds).astype(np.uint64), bounds
        )

    @classmethod
    def exact(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as zero-based, collision-free ids that are comparable only within these texts."""
        words = Words.of(pc.ascii_lower(texts))
        padded, starts, bounds = _build_shingle_windows(
            words.codes + 1, words.bounds, width
        )
        tokens = padded[starts]
        for offset in range(1, width):
            tokens = factorize_pairs(tokens, padded[offset:][starts])
        return cls._distinct(tokens, parent_indices(bounds) << 32 | tokens, bounds)

    @classmethod
    def _distinct(
        cls, tokens: np.ndarray, dedup_keys: np.ndarray, bounds: np.ndarray
    ) -> "ShingleSets":
        is_first = ~seen_before(dedup_keys)
        return cls(tokens[is_first], sizes_to_bounds(segment_sums(is_first, bounds)))


def _build_shingle_windows(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words with short texts zero-padded, each shingle's start offset, and the shingle bounds per text."""
    word_counts = np.diff(bounds)
    padded_bounds = sizes_to_bounds(np.maximum(word_counts, width))
    padded = np.zeros(padded_bounds[-1], words.dtype)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = words
    shingle_counts = np.where(word_counts > 0, np.diff(padded_bounds) - width + 1, 0)
    return (
        padded,
        concat_ranges(padded_bounds[:-1], shingle_counts),
        sizes_to_bounds(shingle_counts),
    )
