"""Test token encoding and decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from isobarn.llm.piece_model import PieceMismatchError, PieceModel, read_model
from isobarn.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    paragraphs,
    with_duplicate_and_null_ids,
)

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "▁",
        "\n",
        "the",
        "ing",
        "aa",
        "=",
        "<s>",
        "<0x41>",
        "é",
        "雨",
        "🧿",
        "12",
    ]
)
TEXTS = st.text() | st.lists(
    st.builds(str.__mul__, TEXT_FRAGMENTS, st.integers(1, 40))
).map("".join)


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_model())


@pytest.fixture(scope="module")
def library(model):
    return model.library()


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()), check=library)
    assert ids.to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert model.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 2, 198, 172]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_dataframe_encode_decode_round_trip(spark, library):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, paragraphs(rng, 60_000), "ab" * 30_000, " " * 1_001]
    encoded_df = encode_pieces(
        documents(spark, texts), round_trip=True, check="texts"
    ).orderBy("doc_id")
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    rows = encoded_df.collect()
    assert [row.ids for row in rows] == expected
    assert [row.packed for row in rows] == [
        b"".join(token_id.to_bytes(4, "little") for token_id in ids) for ids in expected
    ]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.text for row in decode_pieces(encoded_df).collect()] == [
        row.decoded for row in rows
    ]


def test_preserves_null_and_duplicate_doc_ids_and_handles_empty_input(spark):
    assert [
        row.doc_id
        for row in encode_pieces(
            with_duplicate_and_null_ids(documents(spark, ["a"]))
        ).collect()
    ] == [0, 0, None]
    assert encode_pieces(documents(spark, [])).collect() == []
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, 264])], "doc_id BIGINT, ids ARRAY<BIGINT>"
    )
    assert [row.text for row in decode_pieces(ids_df).collect()] == ["", "", "a"]


def test_encode_raises_on_sentencepiece_mismatch(library):
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(read_model())
    for piece in model_proto.pieces:
        piece.score = -piece.score
    with pytest.raises(PieceMismatchError):
        PieceModel(model_proto.SerializeToString()).encode(
            pa.array([paragraphs(random.Random(7), 99)]), check=library
        )


def test_rejects_unsupported_model_type():
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(read_model())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        PieceModel(model_proto.SerializeToString())
