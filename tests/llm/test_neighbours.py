"""Test approximate nearest neighbour search against brute-force inner product search."""

import numpy as np
import pytest

from isobarn.llm.centroids import CentroidGraph
from isobarn.llm.neighbours import IndexConfig, VectorIndex, find_nearest_neighbours
from tests.llm.corpora import with_conflicting_columns, with_duplicate_and_null_ids


def make_embeddings_df(spark, vectors):
    rows = list(
        enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    )
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>").coalesce(
            3
        )
    )


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(count, spread):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(30, size=count)
    ] + spread * rng.normal(size=(count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("norm_spread", [0, 0.7])
def test_search_reaches_90_percent_recall_with_exact_scores(spark, norm_spread):
    vectors = generate_clustered_vectors(3_000, 1.0) * np.random.default_rng(
        9
    ).lognormal(0, norm_spread, (3_000, 1))
    df = make_embeddings_df(spark, vectors)
    actual = find_nearest_neighbours(df, df.filter("vec_id % 5 = 0"), k=10).collect()
    expected = brute_force_neighbours(vectors, range(0, 3_000, 5), 10)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9


def test_index_covers_all_clustered_vectors_and_probes_few_lists(spark):
    df = make_embeddings_df(spark, generate_clustered_vectors(4_000, 0.3))
    index = VectorIndex.build(df, IndexConfig(list_size=32, sample_size=1_500))
    assert index.home_sizes.sum() == 4_000 < index.sizes.sum()
    assert index.home_sizes.max() < 3 * 32
    tuning = index.tune(df, 10, 0.95)
    assert tuning.recall >= 0.95 and tuning.share_read < 0.05


def test_search_splits_skewed_lists_and_breaks_ties_by_lowest_id(spark):
    vectors = generate_clustered_vectors(600, 1.0)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    actual = (
        VectorIndex.build(df, IndexConfig(task_vectors=90))
        .search(df.filter("vec_id % 4 = 0"), 5, np.inf)
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force_neighbours(
        vectors, range(0, 600, 4), 5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
        [1.0, 2.0, 3.0],
    ]
    df = with_duplicate_and_null_ids(
        make_embeddings_df(spark, [[1.0, 0.0], [-2.0, 1.0], [3.0, 0.5], *invalid]),
        "vec_id",
    )
    actual = find_nearest_neighbours(df, df.filter("vec_id != 1")).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -5.5),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [[1.0]])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        result_df = find_nearest_neighbours(vectors_df, queries_df)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_graph_search_finds_centroids_within_distance_ratio():
    points = generate_clustered_vectors(6_000, 0.6).astype(np.float32)
    graph = CentroidGraph.fit(points, 500)
    missed = total = 0
    for point in points[:100]:
        distances = 2 - 2 * graph.centroids @ point
        expected = set(np.flatnonzero(distances <= 2 * distances.min()))
        missed = missed + len(expected - set(graph.search(point, 2, np.ones(500), 1)))
        total = total + len(expected)
    assert missed < 0.03 * total
