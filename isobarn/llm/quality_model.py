"""A multiple-instance quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. Mean pooling would dilute low-quality passages in a long document; attention pooling
lets a few passages determine the score. Scores depend only on the text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from isobarn.llm.arrays import (
    Words,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    parent_indices,
    concat_ranges,
    seen_before,
    segment_sums,
    split_text_batches,
)
from isobarn.llm.attention import GatedAttention
from isobarn.llm.documents import deduplicate_by_id, quality_labels, select_texts
from isobarn.llm.signals import WordSignals
from isobarn.session import checkpoint

# Character classes for the byte histogram: one per entry, plus a final catch-all class.
_CHAR_CLASSES = (
    *string.ascii_lowercase,
    *string.punctuation,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [[*(chr(byte) in chars for chars in _CHAR_CLASSES), True] for byte in range(256)]
).argmax(axis=1)
_FEATURE_COUNT = len(WordSignals._fields) + 2 + len(_CHAR_CLASSES) + 1


@dataclass(frozen=True)
class QualityModel:
    """A trained attention network and its maximum passage length in words."""

    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        passage_words: int = 64,
        max_docs: int = 20_000,
        most_passages: int = 150_000,
        steps: int = 1_500,
    ) -> "QualityModel":
        """Train on a deterministic sample of the labelled documents.

        Whole documents are taken in doc_id hash order up to the `max_docs` and `most_passages` limits, which keeps the
        sample under 50 MB by default. If the sample is empty, the model scores every text 0.5.
        """
        label_sample = (
            quality_labels(labels)
            .selectExpr("*", "xxhash64(doc_id) AS lot")
            .orderBy("lot")
            .limit(max_docs)
        )
        sample = deduplicate_by_id(select_texts(docs)).join(
            broadcast(label_sample), "doc_id"
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                features, bounds = encode_passages(batch["text"], passage_words)
                bags = binary_array(features.ravel(), bounds * _FEATURE_COUNT).cast(
                    pa.binary()
                )
                sizes = np.diff(bounds)
                yield pa.record_batch(
                    {
                        "lot": batch["lot"],
                        "good": batch["good"],
                        "size": sizes,
                        "bag": bags,
                    }
                )

        bags = checkpoint(
            sample.mapInArrow(
                encode, "lot BIGINT, good BOOLEAN, size BIGINT, bag BINARY"
            )
        )
        bags = bags.filter(f"size <= {most_passages}")
        sizes = bags.select("lot", "size").toArrow().sort_by("lot")
        train_keys = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= most_passages
        ]
        train = (
            bags.filter(
                col("lot") <= int(train_keys[-1]) if len(train_keys) else "false"
            )
            .toArrow()
            .sort_by("lot")
        )

        instances = (
            flatten_bytes(train["bag"])[0].view(np.float32).reshape(-1, _FEATURE_COUNT)
        )
        network = GatedAttention.fit(
            instances,
            sizes_to_bounds(train["size"].to_numpy()),
            train["good"].to_numpy(),
            steps,
        )
        return cls(network, passage_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `score` (the probability of good quality) and per-passage `attention` weights for each row.

        Null and duplicate ids pass through. A text that is null or has no words is treated as one empty passage.
        """

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                features, bounds = encode_passages(batch["text"], self.passage_words)
                scores, weights = self.network.predict(features, bounds)
                attention = list_array(weights, bounds)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "attention": attention}
                )

        return select_texts(docs).mapInArrow(
            predict, "doc_id BIGINT, score DOUBLE, attention ARRAY<DOUBLE>"
        )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages. Return one feature row per passage and each text's row bounds."""
    words = Words.of(texts)
    counts = np.diff(words.bounds)
    n_passages = np.maximum(-(-counts // passage_words), 1)
    bounds = sizes_to_bounds(n_passages)
    text_idx = parent_indices(bounds)
    positions = concat_ranges(np.zeros_like(n_passages), n_passages)
    word_bounds = np.append(
        words.bounds[text_idx] + positions * counts[text_idx] // n_passages[text_idx],
        len(words.codes),
    )
    sizes = np.diff(word_bounds)

    repeats = seen_before(parent_indices(word_bounds) << 32 | words.codes)
    means = [
        segment_sums(values, word_bounds) / np.maximum(sizes, 1)
        for values in (*WordSignals.of(texts, words), repeats)
    ]

    data, text_bounds = flatten_bytes(texts)
    byte_starts = np.where(
        positions == 0,
        text_bounds[text_idx],
        np.append(words.starts, 0)[word_bounds[:-1]],
    )
    n_classes = len(_CHAR_CLASSES) + 1
    bin_idx = (
        parent_indices(np.append(byte_starts, len(data))) * n_classes
        + _BYTE_TO_CHAR_CLASS[data]
    )
    histograms = np.bincount(bin_idx, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    sqrt_freqs = np.sqrt(
        histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )
    return (
        np.column_stack(
            [*np.log2(1 + np.array(means)), sizes / passage_words, sqrt_freqs]
        ).astype(np.float32),
        bounds,
    )
