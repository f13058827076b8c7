"""Approximate maximum inner product search with balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to its nearest centroid's posting list and, near a boundary, replicated to a few more. A query
traverses the centroid graph and probes the lists within a distance ratio of its nearest centroid. The ratio is tuned
against brute-force search, as the right value depends on the data. To reduce inner product search to distance search,
vectors are augmented with an extra component that gives them all the same norm.

Vectors are ignored if they are null, zero, contain a null or non-finite component, or do not have the most common
dimension. For null and duplicate ids, see `deduplicate_by_id`.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, size, xxhash64

from isobarn.functions import exprs
from isobarn.llm.arrays import sizes_to_bounds, list_array, run_starts
from isobarn.llm.centroids import CentroidGraph
from isobarn.llm.documents import deduplicate_by_id
from isobarn.session import checkpoint

_PAIR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_EMPTY_PAIRS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()
_NORM = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
_DISTANCE_RATIOS = (*(1 + 0.02 * 1.15 ** np.arange(63)), np.inf)
_QUERY_BLOCK_SIZE = 512
_SAMPLE_PER_LIST = 8


class IndexConfig(NamedTuple):
    """Parameters for building a vector index.

    Centroids are fitted on a hash-based sample of at most `sample_size` vectors, targeting about `list_size` vectors
    per posting list before replication, with at most one centroid per eight sampled vectors. A vector is assigned to up
    to `replicas` lists, each within `boundary` times the distance to its nearest centroid. A task handles about
    `task_vectors` postings and the same number of queries.
    """

    list_size: int = 64
    replicas: int = 4
    boundary: float = 1.25
    sample_size: int = 100_000
    task_vectors: int = 32_768


DEFAULT_INDEX_CONFIG = IndexConfig()


class TuningResult(NamedTuple):
    """A distance ratio, its measured recall and the average fraction of all postings read per query."""

    ratio: float
    recall: float
    share_read: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    config: IndexConfig = DEFAULT_INDEX_CONFIG,
) -> DataFrame:
    """Return the approximate top k vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs have vec_id and embedding columns, and self-matches are excluded. Returns query_id, rank (1-based, with
    ties broken by the smaller id), vec_id and score, the inner product in double precision.
    """
    index = VectorIndex.build(vectors, config)
    if index is None:
        return _select_top_k(vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA), k)
    return index.search(queries, k, index.tune(queries, k, recall).ratio)


@dataclass(frozen=True)
class _Router:
    """The index metadata that tasks need: the centroid graph, the maximum norm and the replication settings."""

    graph: CentroidGraph
    largest_norm: float
    layout: IndexConfig

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _lift_to_unit_sphere(_to_matrix(batch), self.largest_norm)
            list_ids, is_assigned = self.graph.assign(
                points, self.layout.replicas, self.layout.boundary
            )
            yield batch.append_column(
                "lists",
                list_array(
                    list_ids[is_assigned], sizes_to_bounds(is_assigned.sum(axis=1))
                ),
            )

    def probes(
        self, queries: np.ndarray, ratio: float, primary_sizes: np.ndarray, k: int
    ) -> list[np.ndarray]:
        points = _lift_to_unit_sphere(
            queries, np.linalg.norm(queries, axis=1, keepdims=True)
        )
        return [
            self.graph.search(point, ratio, primary_sizes, k + 1) for point in points
        ]


@dataclass(frozen=True)
class VectorIndex:
    """Vectors with their posting `lists`, and each list's size without replicas (`home_sizes`) and with (`sizes`)."""

    vectors: DataFrame
    router: _Router
    home_sizes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = DEFAULT_INDEX_CONFIG
    ) -> "VectorIndex | None":
        """Build an index over the valid vectors, or return None if there are none."""
        valid_vectors = _filter_valid_vectors(vectors)
        dim_stats = valid_vectors.groupBy(size("embedding").alias("width")).agg(
            *exprs("count(*) AS rows", f"max({_NORM})")
        )
        if (most_common := dim_stats.orderBy(desc("rows"), "width").first()) is None:
            return None
        dim, num_vectors, max_norm = most_common
        valid_vectors = valid_vectors.where(f"size(embedding) = {dim}")

        sample_hashes = (
            valid_vectors.selectExpr("vec_id", "xxhash64(vec_id) AS lot")
            .orderBy("lot")
            .limit(config.sample_size)
        )
        sample = valid_vectors.where(
            xxhash64("vec_id") <= sample_hashes.agg(F.max("lot")).first()[0]
        ).toArrow()
        num_centroids = max(
            min(num_vectors // config.list_size, len(sample) // _SAMPLE_PER_LIST), 1
        )
        router = _Router(
            CentroidGraph.fit(
                _lift_to_unit_sphere(_to_matrix(sample), max_norm), num_centroids
            ),
            max_norm,
            config,
        )

        assigned = checkpoint(
            valid_vectors.mapInArrow(
                router.postings, f"{_schema_ddl(valid_vectors)}, lists ARRAY<BIGINT>"
            )
        )
        postings = assigned.selectExpr(
            "posexplode(lists) AS (replica, list_id)"
        ).groupBy("list_id")
        sizes = np.zeros((len(router.graph.centroids), 2), np.int64)
        for list_id, *counts in postings.agg(
            *exprs("count_if(replica = 0)", "count(*)")
        ).collect():
            sizes[list_id] = counts
        return cls(assigned, router, *sizes.T)

    def tune(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> TuningResult:
        """Find the smallest distance ratio that reaches `recall` on up to `max_queries` queries sampled by hash."""
        query_sample = (
            self._fitting(queries)
            .orderBy(xxhash64("vec_id"))
            .limit(max_queries)
            .toArrow()
        )
        if not len(query_sample):
            return TuningResult(_DISTANCE_RATIOS[0], 1.0, 0.0)
        ids = query_sample["vec_id"].to_numpy()
        points = _to_matrix(query_sample)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _PostingLists(batch, np.zeros(batch.num_rows, int), k).best(
                    ids, points, [np.zeros(1, int)] * len(ids)
                )

        ground_truth = _select_top_k(
            self.vectors.mapInArrow(search_brute_force, _PAIR_SCHEMA), k
        )
        neighbour_lists = (
            ground_truth.join(self.vectors.select("vec_id", "lists"), "vec_id")
            .select("query_id", "lists")
            .collect()
        )

        def evaluate_ratio(ratio: float) -> TuningResult:
            probes = self.router.probes(points, ratio, self.home_sizes, k)
            probed_lists = {
                query_id: set(list_ids.tolist())
                for query_id, list_ids in zip(ids.tolist(), probes, strict=True)
            }
            hits = [
                not probed_lists[query_id].isdisjoint(list_ids)
                for query_id, list_ids in neighbour_lists
            ]
            fraction_read = (
                self.sizes[np.concatenate(probes)].sum() / self.sizes.sum() / len(ids)
            )
            return TuningResult(
                float(ratio), float(np.mean(hits or [1])), float(fraction_read)
            )

        return evaluate_ratio(
            _DISTANCE_RATIOS[
                bisect_left(
                    _DISTANCE_RATIOS,
                    recall,
                    hi=len(_DISTANCE_RATIOS) - 1,
                    key=lambda ratio: evaluate_ratio(ratio).recall,
                )
            ]
        )

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Search the index at a given distance ratio. See `find_nearest_neighbours` for the output.

        Neighbouring posting lists are grouped into shards (the `shelf` column), and a query is sent once to each shard
        it probes. A shard with too many postings or queries for one task, for example due to a heavily duplicated
        vector, is split by hashing both the vector and query ids.
        """
        router = self.router
        primary_sizes = self.home_sizes
        vectors_per_task = self.router.layout.task_vectors
        list_to_shard = np.unique(
            sizes_to_bounds(self.sizes)[:-1] // vectors_per_task, return_inverse=True
        )[1]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_query_blocks(batches):
                probes = [
                    np.sort(list_ids)
                    for list_ids in router.probes(
                        _to_matrix(block), ratio, primary_sizes, k
                    )
                ]
                rows, list_ids = np.repeat(
                    np.arange(len(probes)), [*map(len, probes)]
                ), np.concatenate(probes)
                starts = run_starts(rows, list_to_shard[list_ids])
                routed_queries = block.take(rows[starts]).append_column(
                    "shelf", pa.array(list_to_shard[list_ids[starts]])
                )
                yield routed_queries.append_column(
                    "lists", list_array(list_ids, np.append(starts, len(list_ids)))
                )

        def search_shard(postings: pa.Table, shard_queries: pa.Table) -> pa.Table:
            if not len(postings) or not len(shard_queries):
                return _EMPTY_PAIRS
            shard = _PostingLists(postings, postings["list_id"].to_numpy(), k)
            return pa.Table.from_batches(
                shard.best(
                    block["vec_id"].to_numpy(),
                    _to_matrix(block),
                    block["lists"].to_numpy(zero_copy_only=False),
                )
                for block in _iter_query_blocks(shard_queries.to_batches())
            )

        valid_queries = self._fitting(queries)
        routed_queries = checkpoint(
            valid_queries.mapInArrow(
                route_queries,
                f"{_schema_ddl(valid_queries)}, shelf BIGINT, lists ARRAY<BIGINT>",
            )
        )
        query_counts = dict(routed_queries.groupBy("shelf").count().collect())
        plan = pd.DataFrame(
            {"list_id": np.arange(len(list_to_shard)), "shelf": list_to_shard}
        )
        plan["parts"] = np.maximum(
            np.bincount(list_to_shard, self.sizes).astype(int) // vectors_per_task, 1
        )[list_to_shard]
        plan["turns"] = [
            -(-query_counts.get(shard, 0) // vectors_per_task)
            for shard in list_to_shard
        ]
        list_plan, shard_plan = (
            broadcast(
                queries.sparkSession.createDataFrame(
                    pa.Table.from_pandas(pdf[pdf.turns > 0], None, False)
                )
            )
            for pdf in (plan, plan.drop(columns="list_id").drop_duplicates())
        )

        postings = self.vectors.selectExpr(
            "vec_id", "embedding", "explode(lists) AS list_id"
        ).join(list_plan, "list_id")
        postings = postings.selectExpr(
            "*",
            "pmod(xxhash64(vec_id), parts) AS part",
            f"{_explode_range('turns')} AS turn",
        )
        routed_queries = routed_queries.join(shard_plan, "shelf")
        routed_queries = routed_queries.selectExpr(
            "*",
            f"{_explode_range('parts')} AS part",
            "pmod(xxhash64(vec_id), turns) AS turn",
        )
        group_keys = ["shelf", "part", "turn"]
        return _select_top_k(
            postings.groupBy(group_keys)
            .cogroup(routed_queries.groupBy(group_keys))
            .applyInArrow(search_shard, _PAIR_SCHEMA),
            k,
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            f"size(embedding) = {self.router.graph.centroids.shape[1] - 1}"
        )


class _PostingLists:
    """In-memory posting lists for a single task."""

    def __init__(
        self, postings: pa.Table | pa.RecordBatch, list_ids: np.ndarray, k: int
    ):
        ids = postings["vec_id"].to_numpy()
        vectors = _to_matrix(postings)
        order = np.lexsort((ids, list_ids))
        # Among identical vectors only the k smallest ids can make the top k; keep one extra in case of a self-match.
        dedup_keys = pd.DataFrame(
            {
                "list": list_ids[order],
                "vector": [vectors[row].tobytes() for row in order],
            }
        )
        order = order[
            dedup_keys.groupby(["list", "vector"], sort=False).cumcount() <= k
        ]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lists = list_ids[order]
        self._k = k
        self._largest_norm = np.linalg.norm(vectors, axis=1).max()

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, probes: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Return each query's top k matches from the posting lists it probes."""
        rows, columns = self._shortlist(queries, probes)
        # Sum in a fixed order so that scores do not depend on a vector's position in a matrix and equal vectors tie.
        scores = np.zeros(len(rows))
        for query_component, component in zip(queries.T, self._vectors.T, strict=True):
            scores += query_component[rows] * component[columns]
        pairs = pd.DataFrame(
            {"query_id": query_ids[rows], "vec_id": self._ids[columns], "score": scores}
        )
        pairs = pairs[pairs.query_id != pairs.vec_id].drop_duplicates()
        top_k = (
            pairs.sort_values(["score", "vec_id"], ascending=[False, True])
            .groupby("query_id")
            .head(self._k)
        )
        return pa.RecordBatch.from_pandas(
            top_k, _EMPTY_PAIRS.schema, preserve_index=False
        )

    def _shortlist(
        self, queries: np.ndarray, probes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and posting indices of candidate top-k pairs, allowing for floating-point error."""
        query_indices = np.repeat(np.arange(len(queries)), [*map(len, probes)])
        list_ids = np.concatenate(probes)
        order = np.argsort(list_ids, kind="stable")
        thresholds = np.full(len(queries), -np.inf)
        tolerance = 1e-12 * np.linalg.norm(queries, axis=1) * self._largest_norm
        candidates = []
        for start, stop in pairwise([*run_starts(list_ids[order]), len(order)]):
            rows = query_indices[order[start:stop]]
            list_start, list_stop = self._lists.searchsorted(
                list_ids[order[start]] + np.arange(2)
            )
            scores = queries[rows] @ self._vectors[list_start:list_stop].T
            if list_stop - list_start > self._k:
                list_thresholds = (
                    np.partition(scores, -self._k - 1)[:, -self._k - 1]
                    - tolerance[rows]
                )
                thresholds[rows] = np.maximum(thresholds[rows], list_thresholds)
            row, column = np.nonzero(scores >= thresholds[rows, None])
            candidates.append((rows[row], list_start + column, scores[row, column]))
        rows, columns, scores = map(np.concatenate, zip(*candidates, strict=True))

        ranking = pd.DataFrame(
            {"row": rows, "id": self._ids[columns], "score": scores}
        )[scores >= thresholds[rows]]
        ranking = ranking.sort_values("score", ascending=False).drop_duplicates(
            ["row", "id"]
        )
        cutoffs = ranking.groupby("row").nth(self._k)
        thresholds[cutoffs.row] = cutoffs.score - tolerance[cutoffs.row]
        return rows[scores >= thresholds[rows]], columns[scores >= thresholds[rows]]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "FLOAT" if dict(vectors.dtypes)["embedding"] == "array<float>" else "DOUBLE"
    )
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )
    # Spark sorts NaN above infinity, and array_contains returns null if the array contains a null but not the value.
    is_finite = "NOT array_contains(embedding, float('-inf')) AND array_max(embedding) < double('inf')"
    is_nonzero = "(array_max(embedding) > 0 OR array_min(embedding) < 0)"
    return deduplicate_by_id(typed_vectors, "vec_id", "embedding").where(
        f"{is_finite} AND {is_nonzero}"
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    # Spark also limits by rank before the shuffle. A vector found in several lists gets one rank and is deduplicated.
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        pairs.selectExpr("query_id", rank_expr, "vec_id", "score")
        .where(f"rank <= {k}")
        .distinct()
    )


def _explode_range(count_expr: str) -> str:
    return f"explode(sequence(0L, {count_expr} - 1))"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _iter_query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _QUERY_BLOCK_SIZE)
        for batch in batches
        for start in range(0, len(batch), _QUERY_BLOCK_SIZE)
    )


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .reshape(len(batch), -1)
        .astype(np.float64)
    )


def _lift_to_unit_sphere(vectors: np.ndarray, scale: float | np.ndarray) -> np.ndarray:
    """Divide the vectors by `scale` and append a component that gives each unit norm."""
    scaled = (vectors / scale).astype(np.float32)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("nd,nd->n", scaled, scaled), 0))]
    )
