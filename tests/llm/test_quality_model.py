"""Test the quality classifier on held-out documents and check its gradients against finite differences."""

import random

import numpy as np
import pyarrow as pa
import pytest

from isobarn.llm.attention import GatedAttention
from isobarn.llm.quality_model import QualityModel, encode_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    paragraphs,
    with_duplicate_and_null_ids,
)
from tests.llm.test_quality_rules import make_labelled_df


@pytest.fixture(scope="module")
def spoiled_texts():
    """Return texts where each odd-indexed text contains one junk passage at a random position."""
    rng = random.Random(14)
    passages = [(junk if i % 2 else paragraphs)(rng, 50) for i in range(400)]
    return [
        f"{paragraphs(rng, rng.randint(0, 400))} {text} {paragraphs(rng, rng.randint(0, 400))}"
        for text in passages
    ]


@pytest.fixture(scope="module")
def model(spark, spoiled_texts):
    return QualityModel.fit(
        documents(spark, spoiled_texts),
        make_labelled_df(spark, ((i, 1 - i % 2) for i in range(250))),
    )


def test_detects_single_junk_passage_in_held_out_documents(spark, model, spoiled_texts):
    rows = (
        model.score(documents(spark, spoiled_texts)).filter("doc_id >= 250").collect()
    )
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in rows]) >= 0.95
    )


def test_attention_peaks_on_junk_at_end_of_long_text(spark, model):
    rng = random.Random(15)
    row = model.score(
        documents(spark, [f"{paragraphs(rng, 50_000)} {junk(rng, 200)}"])
    ).first()
    assert len(row.attention) > 780 and np.argmax(row.attention) > 778
    assert sum(row.attention) == pytest.approx(1)


def test_every_row_gets_a_score(spark, model):
    scores = [
        row.score
        for row in model.score(
            with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS))
        ).collect()
    ]
    assert len(scores) == 3 * len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_score_is_neutral_without_valid_labels(spark, texts):
    model = QualityModel.fit(
        with_duplicate_and_null_ids(documents(spark, texts)),
        make_labelled_df(spark, [(0, None), (None, 1), (99, 1)]),
    )
    assert model.score(documents(spark, ["any"])).first().score == 0.5


def test_capped_training_sample_is_independent_of_partitioning(spark, spoiled_texts):
    docs = documents(spark, spoiled_texts)
    labels = make_labelled_df(spark, ((i, 1 - i % 2) for i in range(250)))
    models = [
        QualityModel.fit(df, labels, most_passages=300, steps=5)
        for df in (docs, docs.repartition(5))
    ]
    assert np.array_equal(*(model.network.weights["encode"] for model in models))


def test_passage_encoding_is_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        paragraphs(random.Random(16), 200),
        "",
    ]
    per_text_features = [encode_passages(pa.array([text]), 64)[0] for text in texts]
    assert np.array_equal(
        encode_passages(pa.array(texts), 64)[0], np.concatenate(per_text_features)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(17)
    network = GatedAttention.untrained(4, rng)
    for weight in network.weights.values():
        weight += rng.normal(0, 0.3, weight.shape)
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores, _ = GatedAttention(
            {**network.weights, name: network.weights[name] + delta}
        ).predict(instances, offsets)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(instances, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )
