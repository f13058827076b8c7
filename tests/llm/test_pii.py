"""Test PII detection against Python regex matching. All addresses, numbers and keys here are synthetic."""

import random
import re

import numpy as np
import pytest

from isobarn.llm.boosting import BoostedTrees
from isobarn.llm.pii import PiiModel
from isobarn.llm.pii_examples import generate_synthetic_annotations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    paragraphs,
    with_duplicate_and_null_ids,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    for kind, (pattern, is_valid) in REFERENCE_RULES.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_synthetic_annotations(spark))


def test_base_spans_match_reference_rules(spark, model):
    rng = random.Random(19)
    fragments = [
        *"0125 .-+@(_a🌧é\n",
        "4111 1111 1111 1111",
        "0004.255.0.1",
        "256.",
        "b@c.d",
        "+1 (555) 010-9999",
        "1.2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    rows = model.find(documents(spark, texts)).orderBy("doc_id").collect()
    actual = [
        sorted((span.kind, span.start, span.end) for span in row.spans if span.base)
        for row in rows
    ]
    assert actual == [sorted(find_reference_spans(text)) for text in texts]


def test_model_uses_context_to_redact_pii_missed_by_base_rules(spark, model):
    redactions = {
        "🌧 pay with 5927243074273351 today": "🌧 pay with [CARD] today",
        "Call (415) 555-0142, or write to jo [at] example [dot] org.": "Call [PHONE], or write to [EMAIL].",
        'set token = "0123456789abcdef0123456789abcdef01234567" first': 'set token = "[SECRET]" first',
        "SSN 000-12-3456; IBAN DE00 1234 5678 9012 3456 78": "SSN [NATIONAL_ID]; IBAN [IBAN]",
        "+1 (555) 010-9999 a@192.0.2.1 é": "[PHONE] [EMAIL] é",
    }
    non_pii_texts = [
        "Your order 5927243074273351 has shipped.",
        "Fixed in commit 0123456789abcdef0123456789abcdef01234567.",
        "Version 2.0 of 2024-03-28, at 12:30:45, cost 1,200,000 or 3.141592653589793 each in 1998-2004.",
        paragraphs(random.Random(20), 300),
        "",
    ]
    rows = (
        model.redact(documents(spark, [*redactions, *non_pii_texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [*redactions.values(), *non_pii_texts]


def test_span_accuracy_on_held_out_texts(spark, model):
    held_out_df = generate_synthetic_annotations(spark, 14_000).filter(
        "doc_id >= 12000"
    )
    predicted = {
        row.doc_id: [span[:2] for span in row.spans]
        for row in model.find(held_out_df).collect()
    }
    assert (
        np.mean(
            [
                predicted[row.doc_id] == [*map(tuple, row.spans)]
                for row in held_out_df.collect()
            ]
        )
        > 0.95
    )


def test_redact_handles_long_runs_and_many_spans(spark, model):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1-" * 150_000,
        "a@b" + ".c" * 150_000,
        "é a@b.cd\n" * 20_000,
    ]
    rows = (
        model.redact(documents(spark, texts)).orderBy("doc_id").select("text").collect()
    )
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL]", "é [EMAIL]\n" * 20_000]


def test_handles_null_and_duplicate_ids_empty_input_and_empty_training_set(spark):
    untrained_model = PiiModel.fit(generate_synthetic_annotations(spark, 0))
    (row,) = untrained_model.find(
        with_duplicate_and_null_ids(documents(spark, ["a@b.cd"]))
    ).collect()
    assert (row.doc_id, [tuple(span) for span in row.spans]) == (
        0,
        [(0, 6, "email", True, 0.5)],
    )
    assert untrained_model.redact(documents(spark, [])).collect() == []


def test_probabilities_are_calibrated_and_match_sql(spark):
    rng = np.random.default_rng(21)
    features = rng.integers(4, size=(20_000, 3))
    true_probs = np.where((features[:, 0] > 1) != (features[:, 1] > 0), 0.8, 0.1)
    labels = (rng.random(20_000) < true_probs).astype(int)
    trees = BoostedTrees.fit(features[::2], labels[::2], rounds=2).calibrated(
        features[1::2], labels[1::2]
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.02
    scored_df = spark.createDataFrame(
        features[:50].tolist(), "a INT, b INT, c INT"
    ).selectExpr(trees.as_sql("abc"))
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        trees.probabilities(features[:50])
    )
