"""Test quality metrics against a Python reference, and calibrated thresholds on held-out documents."""

import math
import random
from collections import Counter

import pytest

from isobarn.llm.quality_rules import (
    RiskGuarantee,
    QualityRules,
    binomial_cdf,
    drop_rejected,
    evaluate_documents,
    measure_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    paragraphs,
    generate_words,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    split_words,
)


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeat_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
        base_failed,
    )


def get_quality_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def make_labelled_df(spark, labels):
    return with_conflicting_columns(
        spark.createDataFrame(list(labels), "doc_id BIGINT, quality INT")
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(10)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n x\nx\r\n \n \nx",
        "<a> $b #*%&|",
        "a b",
        "c a b c",
        "a b\nc a b c",
    ]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        " ".join(unique_words[:45] + unique_words[:15]),
    ]
    texts += [" ".join(unique_words[:44] + unique_words[:15]), paragraphs(rng, 400_000)]
    rows = (
        evaluate_documents(documents(spark, texts), make_labelled_df(spark, []))
        .orderBy("doc_id")
        .collect()
    )
    assert [get_quality_metrics(row) for row in rows] == [
        compute_reference_counts(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in rows)


def test_per_stratum_thresholds_keep_good_documents(spark):
    rng = random.Random(11)
    rows = []
    for doc_id in range(3_600):
        lang = ("prose", "tables", None)[doc_id % 3]
        is_good = rng.random() < 0.85
        if lang == "tables":
            text = (
                " | ".join(generate_words(rng, 60))
                if is_good
                else " ".join(generate_words(rng, 60)).upper()
            )
        else:
            text = paragraphs(rng, 70) if is_good else junk(rng, 70)
        rows.append((doc_id, text, lang, int(is_good)))
    metrics_df = measure_documents(
        spark.createDataFrame(
            rows, "doc_id BIGINT, text STRING, lang STRING, quality INT"
        )
    )
    rules = QualityRules.calibrate(
        metrics_df, make_labelled_df(spark, ((row[0], row[3]) for row in rows[:1_800]))
    )
    assert (
        set(rules.strata) == {"prose", "tables", None} and len(rules.certificates) == 3
    )
    assert all(
        binomial_cdf(cert.rejected, cert.tested, 0.05) <= 0.05 / 3
        for cert in rules.certificates.values()
    )

    outcomes = Counter(
        (*rows[row.doc_id][2:], row.kept)
        for row in rules.judge(metrics_df).collect()[1_800:]
    )
    for lang in rules.strata:
        assert outcomes[lang, 1, False] <= 0.02 * outcomes[lang, 1, True]
        assert outcomes[lang, 0, True] <= 0.05 * outcomes[lang, 0, False]


def test_duplicate_texts_do_not_inflate_calibration_sample(spark):
    rng = random.Random(12)
    docs = documents(spark, [paragraphs(rng, 70) for _ in range(30)] * 20)
    labels = make_labelled_df(spark, ((doc_id, 1) for doc_id in range(600)))
    assert QualityRules.calibrate(measure_documents(docs), labels).certificates == {}
    assert (
        QualityRules.calibrate(
            measure_documents(docs), labels, RiskGuarantee(risk=0.3)
        ).certificates
        != {}
    )


def test_handles_null_and_duplicate_ids_and_invalid_labels(spark):
    docs = documents(spark, [paragraphs(random.Random(13), 70), None])
    labels = make_labelled_df(
        spark, [(0, 1), (0, 0), (0, None), (None, 1), (1, 7), (9, 1)]
    )
    assert evaluate_documents(with_duplicate_and_null_ids(docs), labels).count() == 6
    assert (
        drop_rejected(with_duplicate_and_null_ids(docs), labels).collect()
        == docs.filter("doc_id = 0").collect()
    )
    assert evaluate_documents(documents(spark, []), labels).collect() == []


@pytest.mark.parametrize(("successes", "trials"), [(0, 0), (0, 59), (3, 200), (20, 20)])
def test_binomial_cdf_matches_direct_sum(successes, trials):
    terms = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(sum(terms))
