"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from isobarn.llm import jaccard
from isobarn.llm.components import connected_components
from isobarn.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from isobarn.llm.pigeonhole import Cuts
from isobarn.llm.scratch import ScratchDir
from isobarn.llm.shingles import ShingleSets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_duplicate_and_null_ids,
    split_words,
)


def shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(sets, threshold=Fraction(4, 5)):
    pairs = combinations([doc_id for doc_id in sorted(sets) if sets[doc_id]], 2)
    overlapping_pairs = ((a, b) for a, b in pairs if not sets[a].isdisjoint(sets[b]))
    return {
        (b, a)
        for a, b in overlapping_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed):
    """Generate near-duplicate texts with similarities on both sides of the threshold.

    Includes transitive chains, one dense cluster and texts that share a common passage.
    """
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    shared_passage = generate_words(rng, 40)
    for length in (5, 8, 9, 13, 20, 31, 44, 66, 100, 150, 400):
        original = shifted = generate_words(rng, length)
        texts += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 30))
            )
            for _ in range(6)
        ]
        texts += [
            " ".join(
                shifted := shifted[1 + length // 14 :]
                + generate_words(rng, 1 + length // 14)
            )
            for _ in range(4)
        ]
        texts += [
            " ".join(original).replace("k", "K"),
            "\n".join(original[: round(length * 0.83)]),
        ]
    texts += [
        " ".join(shared_passage + generate_words(rng, rng.randint(1, 12)))
        for _ in range(30)
    ]
    cluster_base = generate_words(rng, 150)
    texts += [" ".join(apply_random_edits(rng, cluster_base, 3)) for _ in range(80)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "task_shingles"),
    [(5, 0.8, 400_000), (5, 0.8, 500), (1, 0.5, 900)],
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, task_shingles):
    if task_shingles == 500:
        # Force the small test cluster through the extra leader rounds that a large cluster would trigger.
        monkeypatch.setattr(jaccard, "_FEW_PER_PROBE", 0)
    texts = generate_near_duplicates(task_shingles)
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = find_connected_components(sets, all_links(sets, Fraction(str(threshold))))
    actual = find_similarity_groups(
        documents(spark, texts), SimilarityConfig(width, threshold, task_shingles)
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets
    )


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(1)
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    links = all_links(sets)
    actual = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(task_shingles=2_000)
    )
    canonical_ids = {
        doc_id
        for doc_id in sets
        if doc_id == min(other for other in sets if sets[other] == sets[doc_id])
    }
    assert sorted(row[:2] for row in actual.links.collect()) == sorted(
        pair for pair in links if canonical_ids.issuperset(pair)
    )
    counts = {row.doc_id: row.n_links for row in actual.link_counts().collect()}
    assert counts == {doc_id: sum(doc_id in pair for pair in links) for doc_id in sets}


def test_links_very_long_texts_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(100_004)]
    texts = [" ".join(words), " ".join(words[:80_004]), " ".join(words[20_001:])]
    actual = find_similarity_groups(documents(spark, texts)).collect()
    assert sorted(row[:3] for row in actual) == [
        (0, 100_000, 0),
        (1, 80_000, 0),
        (2, 79_999, 2),
    ]


def test_keeps_one_document_per_group_with_duplicate_and_null_ids(spark):
    docs_df = documents(spark, ["a b c", "A  b c", None, None, "d"])
    deduped_df = drop_near_duplicates(with_duplicate_and_null_ids(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3, 4]


def test_empty_input_produces_no_groups(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []


def test_allocate_assigns_second_units_to_avoid_costly_segments():
    sets = ShingleSets.hashed(
        pa.array([" ".join(generate_words(random.Random(2), 200))]), 5
    )
    cuts = Cuts.of(sets, Fraction(4, 5))
    is_costly = np.arange(len(cuts.sums)) % 2 == 0
    units = cuts.allocate(np.where(is_costly, 1_000, 0), np.ones(len(is_costly), int))
    assert np.add.reduceat(units, cuts.bounds[:-1]).tolist() == cuts.units.tolist()
    assert units.max() == 2 and not units[is_costly].any()


def test_connected_components_handles_long_path_and_hub_spanning_tasks(spark):
    nodes = random.Random(3).sample(range(1_000), 150)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[70], other) for other in nodes[70:]),
    ]
    labels = find_connected_components(nodes, edges)
    with ScratchDir(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges), scratch, links_per_task=20
        ).collect()
    assert dict(actual) == {node: root for node, root in labels.items() if root != node}
