"""Test source targets against a reference allocation, and the guarantees of pivotal sampling."""

import random
from collections import Counter, defaultdict

import pytest

from isobarn.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    split_words,
)

CYCLIC_RECIPE = MixConfig((3, 1, 2), total=1.5)


def make_documents_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        spark.createDataFrame(
            rows_with_ids, "doc_id BIGINT, source STRING, text STRING"
        )
    )


def compute_expected_targets(sizes, weights, total, max_epochs=2):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (total * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        caps = {source: max_epochs * sizes[source] for source in remaining}
        shares = {source: scale * weights[source] for source in remaining}
        targets |= {
            source: cap for source, cap in caps.items() if shares[source] > cap
        } or shares
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = ["hot"] * 12 + ["", "Zed", "a", "b", "￿", "\U0001f600", None]
    random_rows = [
        (rng.choice(sources), "word " * rng.randint(1, 80)) for _ in range(900)
    ]
    return [
        *random_rows,
        *(("a", text) for text in EDGE_CASE_TEXTS),
        ("wordless", None),
        ("long", "word " * 20_000),
    ]


def test_source_sizes_are_within_half_a_document_of_targets(spark, rows):
    plan_rows = plan_mix(
        make_documents_df(spark, rows), CYCLIC_RECIPE, fan_in=8
    ).collect()
    assert sorted((row.doc_id, row.size) for row in plan_rows) == [
        (i, len(split_words(row[1]))) for i, row in enumerate(rows)
    ]

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )
    for source, group in rows_by_source.items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert group[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(
            abs(row.copies - targets[source] / sizes[source]) < 1
            for row in group
            if row.size
        )


def test_partitioning_does_not_change_the_mix(spark, rows):
    docs = make_documents_df(spark, rows)
    assert sorted(plan_mix(docs, CYCLIC_RECIPE).collect()) == sorted(
        plan_mix(docs.repartition(5), CYCLIC_RECIPE).collect()
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = make_documents_df(
        spark, [("web", "word " * size) for size in [1, 30] * 3_000]
    )
    sampled_counts = Counter(
        row.size
        for row in plan_mix(docs, MixConfig((1,), total=0.3)).collect()
        if row.copies
    )
    assert sampled_counts[1] == pytest.approx(900, abs=100) and sampled_counts[
        30
    ] == pytest.approx(900, abs=5)


def test_named_weights_upsample_rows_up_to_epoch_limit(spark):
    docs = make_documents_df(spark, [("a", "x y"), (None, "z"), ("unnamed", "u v w")])
    mixed_df = mix_sources(
        with_duplicate_and_null_ids(docs),
        MixConfig({"a": 1, None: 5}, total=9, most_epochs=3),
    )
    assert mixed_df.columns == docs.columns
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == {
        (0, "clash"): 3,
        (1, "clash"): 3,
    }


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(make_documents_df(spark, []), CYCLIC_RECIPE).collect() == []
