"""Shuffle-free SentencePiece encoding and decoding of a corpus.

Both return one row per input row; null and duplicate doc_ids pass through.
"""

from collections.abc import Iterator
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import DataFrame

from isobarn.llm.arrays import binary_array, split_text_batches
from isobarn.llm.documents import select_texts
from isobarn.llm.piece_model import PieceMismatchError, PieceModel, read_model

CheckMode = Literal["words", "texts", "nothing"]

# Each distinct word is encoded once per batch, so larger batches benefit more from deduplication.
_BATCH_BYTES = 3 << 20
_DECODE_BATCH_ROWS = 256


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    round_trip: bool = False,
    check: CheckMode = "words",
) -> DataFrame:
    """Tokenize each text and return doc_id and `ids`, matching the sentencepiece library with BOS and EOS added.

    A null text is treated as empty and gets only BOS and EOS. `round_trip` adds `packed` (the ids as little-endian
    uint32 values) and `decoded` (the text decoded from the ids).

    Each batch is validated against the library, and a mismatch fails the job. `check` sets the scope: 'words' checks
    the encoding of every distinct word, plus the encoding and decoding of the batch's first text; 'texts' checks every
    text, at several times the cost; 'nothing' skips validation.
    """
    if check not in get_args(CheckMode):
        raise ValueError(f"check must be one of {get_args(CheckMode)}")
    model = PieceModel(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = model.library()
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ids = model.encode(
                batch["text"], check=processor if check == "words" else None
            )
            for row in range(
                {"texts": batch.num_rows, "words": 1, "nothing": 0}[check]
            ):
                expected = processor.encode(
                    batch["text"][row].as_py(), add_bos=True, add_eos=True
                )
                decoded = model.decode(ids.slice(row, 1))[0].as_py()
                if ids[
                    row
                ].values.to_numpy().tolist() != expected or decoded != processor.decode(
                    expected
                ):
                    raise PieceMismatchError(
                        f"the library treats document {batch['doc_id'][row]} differently"
                    )
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            if round_trip:
                packed = binary_array(
                    ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
                )
                columns |= {
                    "packed": packed.cast(pa.binary()),
                    "decoded": model.decode(ids),
                }
            yield pa.record_batch(columns)

    extra_fields = ", packed BINARY, decoded STRING" if round_trip else ""
    return select_texts(docs).mapInArrow(
        encode, f"doc_id BIGINT, ids ARRAY<INT>{extra_fields}"
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` and return doc_id and `text`. Null lists and null ids produce no text; invalid ids fail the job."""
    model = PieceModel(read_model(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    token_ids = encoded.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(array_compact(ids) AS ARRAY<INT>) AS ids",
    )
    return token_ids.mapInArrow(decode, "doc_id BIGINT, text STRING")
