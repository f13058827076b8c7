"""Batched SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Each text starts as a sequence of characters. A priority queue holds every adjacent symbol pair that forms a piece. The
highest-scoring pair (leftmost on ties) is merged and the new adjacent pairs are queued, until the queue is empty. No
piece spans a word and the space after it, so each distinct word in a batch only needs to be encoded once.
"""

import heapq
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from isobarn.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    segment_sums,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
_REMOVED = -1
_NO_MERGE = np.iinfo(np.int32).max
# For words up to this many characters, a linear scan for the best pair is cheaper than maintaining a heap.
_SHORT_WORD_LENGTH = 48
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceMismatchError(RuntimeError):
    """Raised when this implementation's output differs from the sentencepiece library's."""


def read_model(path: str | None = None) -> bytes:
    """Read a serialized model. Defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


class PieceModel:
    """A BPE tokenizer. A symbol is a piece id, or vocabulary size + code point for an out-of-vocabulary character."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        _require_supported(model)
        piece_types = model.SentencePiece
        self._content = model_bytes
        self._size = len(model.pieces)
        self._dummy_prefix = model.normalizer_spec.add_dummy_prefix
        self.begin_id = model.trainer_spec.bos_id
        self.end_id = model.trainer_spec.eos_id

        vocab, surfaces = {}, [b""] * self._size
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                piece_text = piece.piece.replace(_SPACE_MARK, " ")
                vocab[piece_text], surfaces[piece_id] = piece_id, piece_text.encode()
            elif piece.type == piece_types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif piece.type == piece_types.UNKNOWN:
                surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_with_space = np.isin(
            np.arange(self._size), [vocab[text] for text in vocab if text[0] == " "]
        )
        self._characters = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }

        def lookup_symbol(text: str) -> int | None:
            return vocab.get(text, self._size + ord(text) if len(text) == 1 else None)

        merges = {
            left << 32 | right: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if (left := lookup_symbol(text[:split])) is not None
            and (right := lookup_symbol(text[split:])) is not None
        }
        ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )[1]
        # A lookup miss returns index -1, which selects the trailing sentinel entry.
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _REMOVED])
        self._ranks = np.append(ranks[self._merged[:-1]], _NO_MERGE).astype(np.int32)

    def library(self) -> SentencePieceProcessor:
        """Return the sentencepiece library's processor for the same model."""
        return SentencePieceProcessor(model_proto=self._content)

    def encode(
        self,
        texts: pa.Array,
        *,
        whole: bool = True,
        check: SentencePieceProcessor | None = None,
    ) -> pa.Array:
        """Encode each text as token ids, wrapped in BOS and EOS. Nulls are treated as empty strings.

        With `whole=False`, texts are fragments of a longer text and get no BOS, EOS or dummy prefix. With `check`,
        the ids of every distinct word are validated against that processor (intended for whole texts only).
        """
        texts = pc.replace_substring(texts.fill_null(""), _SPACE_MARK, " ")
        data, bounds = flatten_bytes(texts)
        if whole and self._dummy_prefix:
            non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][non_empty], 0x20)
            bounds = bounds + sizes_to_bounds(non_empty)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = binary_array(data, word_bounds).dictionary_encode()

        distinct_words = words.dictionary.cast(pa.large_string())
        word_ids = self._encode_words(distinct_words)
        if check is not None:
            self._compare_words(distinct_words, word_ids, check)
        encoded = word_ids.take(words.indices)
        ids = encoded.flatten().to_numpy()
        id_bounds = encoded.offsets.to_numpy()[word_bounds.searchsorted(bounds)]
        if whole:
            ids = np.insert(
                ids,
                np.repeat(id_bounds, 2)[1:-1],
                np.tile([self.begin_id, self.end_id], len(texts)),
            )
            id_bounds = id_bounds + 2 * np.arange(len(id_bounds))
        return list_array(ids, id_bounds)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null lists are treated as empty; each invalid UTF-8 byte becomes U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        data, piece_bounds = flatten_bytes(self._surfaces.take(ids))
        # Control tokens have no text, but a multi-byte character must not span one.
        breaks = piece_bounds[1:][
            (np.diff(piece_bounds) == 0) & (piece_bounds[1:] < len(data))
        ]
        data = data.copy()
        data[breaks[data[breaks] & 0xC0 == 0x80]] = 0xFF
        starts = piece_bounds[bounds[:-1]]
        stops = piece_bounds[bounds[1:]]
        if self._dummy_prefix:
            non_empty = starts < stops
            starts[non_empty] += self._opens_with_space[
                ids[piece_bounds.searchsorted(starts[non_empty], "right") - 1]
            ]
        return pa.array(
            [
                _decode_utf8(data[start:stop])
                for start, stop in zip(starts, stops, strict=True)
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            str(flatten_bytes(words)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        symbol_table = np.arange(self._size, self._size + _CODE_POINTS)
        symbol_table[list(self._characters)] = list(self._characters.values())
        symbols = symbol_table[code_points]
        lengths = pc.utf8_length(words).to_numpy()
        bounds = sizes_to_bounds(lengths)
        for length in np.unique(lengths[lengths > 1]):
            idx = bounds[:-1][lengths == length, None] + np.arange(length)
            is_short = length <= _SHORT_WORD_LENGTH
            symbols[idx] = (
                self._merge_short(symbols[idx])
                if is_short
                else [*map(self._merge_long, symbols[idx])]
            )
        keep_mask = symbols != _REMOVED
        return self._with_byte_fallback(
            symbols[keep_mask], sizes_to_bounds(segment_sums(keep_mask, bounds))
        )

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def _merge_short(self, words: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges to equal-length words. Each pair is indexed by its left symbol's position."""
        padded = np.pad(words, ((0, 0), (1, 1)), constant_values=_REMOVED)
        symbols, width = padded.ravel(), padded.shape[1]
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        ranks = self._ranks[pairs]
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        rows = np.arange(len(words))
        while len(rows):
            best = rows * width + ranks.reshape(-1, width)[rows].argmin(axis=1)
            can_merge = ranks[best] != _NO_MERGE
            rows, best = rows[can_merge], best[can_merge]
            right_pos = next_pos[best]
            symbols[best], symbols[right_pos], ranks[right_pos] = (
                self._merged[pairs[best]],
                _REMOVED,
                _NO_MERGE,
            )
            next_pos[best] = next_pos[right_pos]
            prev_pos[next_pos[best]] = best
            for pos in (prev_pos[best], best):
                pairs[pos] = pair_idx = self._find_pairs(
                    symbols[pos], symbols[next_pos[pos]]
                )
                ranks[pos] = self._ranks[pair_idx]
        return padded[:, 1:-1]

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one word using a heap with lazy deletion of stale pairs."""
        symbols = [_REMOVED, *word.tolist(), _REMOVED]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_pair(pos: int) -> None:
            if (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in self._pairs:
                pair_idx = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        self._ranks.item(pair_idx),
                        pos,
                        pair,
                        self._merged.item(pair_idx),
                    ),
                )

        for pos in range(1, len(word)):
            push_pair(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] << 32 | symbols[right_pos] == pair:
                symbols[pos], symbols[right_pos] = merged, _REMOVED
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols[1:-1]

    def _with_byte_fallback(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Convert symbols to token ids, encoding out-of-vocabulary characters as UTF-8 byte tokens."""
        is_unknown = symbols >= self._size
        code_points = (symbols[is_unknown] - self._size).astype("<u4")
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
        ]
        return list_array(ids, sizes_to_bounds(counts)[bounds])

    def _compare_words(
        self, words: pa.Array, word_ids: pa.Array, processor: SentencePieceProcessor
    ) -> None:
        for chunk, ids in _concat_words(words, word_ids):
            text = chunk[1:] if self._dummy_prefix else chunk
            if processor.encode(text) != ids:
                raise PieceMismatchError(
                    f"the library encodes {text[:500]!r} differently"
                )


def _concat_words(
    words: pa.Array, word_ids: pa.Array, chunk_size: int = 32
) -> list[tuple[str, list[int]]]:
    """Concatenate words into short (text, ids) chunks to avoid one library call per word."""
    joinable = pc.and_(
        pc.starts_with(words, " "), pc.invert(pc.ends_with(words, " "))
    ).to_numpy(zero_copy_only=False)
    standalone = np.flatnonzero(~joinable)
    edges = np.unique(
        np.concatenate(
            [
                np.arange(0, len(words), chunk_size),
                standalone,
                standalone + 1,
                [len(words)],
            ]
        )
    )
    data, bounds = flatten_bytes(words)
    texts = binary_array(data, bounds[edges]).cast(pa.large_string()).to_pylist()
    ids = np.split(word_ids.flatten().to_numpy(), word_ids.offsets.to_numpy()[edges])[
        1:-1
    ]
    return [
        (text, chunk_ids.tolist()) for text, chunk_ids in zip(texts, ids, strict=True)
    ]


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", str(data, "utf-8", "surrogateescape"))


def _require_supported(model: "sentencepiece_model_pb2.ModelProto") -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = model.SentencePiece
    requirements = {
        "the merge type (BPE)": trainer.model_type == trainer.BPE,
        "byte fallback": trainer.byte_fallback,
        "no rewriting of characters": not (
            normalizer.precompiled_charsmap or model.HasField("denormalizer_spec")
        ),
        "white space kept as it is": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "no user-defined or unused pieces": all(
            p.type not in (types.USER_DEFINED, types.UNUSED) for p in model.pieces
        ),
        "spaces only at the start of pieces": all(
            _SPACE_MARK not in p.piece.lstrip(_SPACE_MARK) for p in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the vocabulary must have {' and '.join(unmet)}")
