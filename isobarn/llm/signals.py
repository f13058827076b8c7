"""Word-level text quality signals, summed per document by the rules and per passage by the classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobarn.llm.arrays import (
    Words,
    sizes_to_bounds,
    flatten_bytes,
    parent_indices,
    factorize_pairs,
    is_repeated,
    seen_before,
    segment_sums,
)

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


class WordSignals(NamedTuple):
    """Quality signal arrays with one entry per word. Repetition is detected within each text."""

    characters: np.ndarray
    symbols: np.ndarray
    shouted: np.ndarray
    letterless: np.ndarray
    ends_sentence: np.ndarray
    opens_line: np.ndarray
    in_repeated_line: np.ndarray
    in_repeated_triple: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words: Words) -> "WordSignals":
        """Compute the signals for the `words` of `texts`, which must not contain nulls."""
        vocabulary = words.vocabulary.cast(pa.large_string())
        data, bounds = flatten_bytes(vocabulary)
        char_counts = pc.utf8_length(vocabulary).to_numpy()
        vocab_signals = (
            char_counts,
            segment_sums(np.isin(data, _SYMBOLS), bounds),
            pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
            & (char_counts > 1),
            ~pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
                zero_copy_only=False
            ),
            np.isin(data[bounds[1:] - 1], _SENTENCE_ENDS),
        )
        return cls(
            *(values[words.codes] for values in vocab_signals),
            *_compute_line_flags(texts, words),
            _flag_repeated_trigrams(words)
        )


def _compute_line_flags(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flag whether each word starts its line, and whether that line duplicates an earlier one in the same text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    preceding_newlines = np.arange(len(lines)) - text_indices
    line_starts = (
        sizes_to_bounds(pc.binary_length(lines).to_numpy())[:-1] + preceding_newlines
    )
    word_to_line = np.searchsorted(line_starts, words.starts, "right") - 1
    is_duplicate = seen_before(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    return np.diff(word_to_line, prepend=-1) > 0, is_duplicate[word_to_line]


def _flag_repeated_trigrams(words: Words) -> np.ndarray:
    """Flag words that belong to a trigram occurring more than once in the same text."""
    text_indices = parent_indices(words.bounds)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids = factorize_pairs(
        factorize_pairs(text_indices[starts], words.codes[starts]),
        words.codes[starts + 1],
    )
    starts = starts[is_repeated(bigram_ids << 32 | words.codes[starts + 2])]
    in_repeated_trigram = np.zeros(len(text_indices), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram
