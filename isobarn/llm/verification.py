"""Verify the similarity of sets that share a posting list in an inverted index, without materializing candidate pairs.

Sets are hash-partitioned into blocks, and each (probe block, indexed block) pair forms a tile. A text is shuffled only
to the tiles where it may have a match, and candidate pairs are generated and verified there. Small tiles share a task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.pandas.types import from_arrow_schema

from isobarn.functions import exprs
from isobarn.llm.documents import estimate_partition_count
from isobarn.llm.scratch import ScratchDir
from isobarn.llm.shingles import ShingleSets, SimilarityConfig

_LINK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


def find_verified_links(
    postings: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
    *,
    whole_lists: bool = True,
) -> DataFrame:
    """Link each set to similar sets from other components on the lists it probes, as doc_id, other_id and jaccard.

    `postings` has list_id, doc_id, component_id, `probes` (false for indexed entries) and `inside` (marks the entries
    of one component per list); `sets` has doc_id, n_shingles and text. With `whole_lists`, both sides would find the
    same pair, so only the side with the higher component id probes for it.
    """
    num_blocks = estimate_partition_count(
        sets, "n_shingles", 2 * similarity.task_shingles
    )
    candidates = _with_candidate_blocks(
        postings, num_blocks, similarity, whole_lists, scratch
    )
    tiles_expr = f"transform(blocks, other -> if(probes, block * {num_blocks} + other, other * {num_blocks} + block))"
    agg_exprs = exprs(
        "collect_list(if(probes, list_id, NULL)) AS probed",
        "collect_list(if(probes, NULL, list_id)) AS listed",
        f"array_distinct(flatten(collect_list({tiles_expr}))) AS tiles",
    )
    grouped = candidates.repartition("doc_id").groupBy(
        "doc_id", "component_id", "block", "n_shingles"
    )
    tiles_by_doc = scratch.keep(grouped.agg(*agg_exprs))
    # Keep the task and block counts coprime; otherwise all the tiles of a hot block would go to a few tasks.
    min_tasks = estimate_partition_count(
        tiles_by_doc, "n_shingles * size(tiles)", 2 * similarity.task_shingles
    )
    num_tasks = next(n for n in count(min_tasks) if math.gcd(n, num_blocks) == 1)

    def verify_candidates(table: pa.Table) -> pa.Table:
        links = np.array(
            [
                *_iter_verified_links(
                    table, num_blocks, num_tasks, similarity, whole_lists
                )
            ],
            "i8, i8, f8",
        )
        return pa.table(
            [np.ascontiguousarray(links[field]) for field in links.dtype.names],
            _LINK_SCHEMA,
        )

    task_expr = (
        f"explode(array_distinct(transform(tiles, tile -> tile % {num_tasks}))) AS task"
    )
    task_inputs = tiles_by_doc.join(sets.select("doc_id", "text"), "doc_id").selectExpr(
        "* EXCEPT (tiles)", task_expr
    )
    return task_inputs.groupBy("task").applyInArrow(
        verify_candidates, from_arrow_schema(_LINK_SCHEMA)
    )


def _with_candidate_blocks(
    postings: DataFrame,
    num_blocks: int,
    similarity: SimilarityConfig,
    whole_lists: bool,
    scratch: ScratchDir,
) -> DataFrame:
    """Add each posting's `block` and the `blocks` that may hold a match on its list. Drop postings with no such blocks."""
    with_block = postings.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {num_blocks}) AS block"
    )
    # Each posting's block is a candidate for the opposite side (probe or indexed), unless both are `inside` one component.
    match_keys = (
        "NOT probes AS probes",
        "explode(if(inside, array(false), array(false, true))) AS inside",
    )
    join_keys = ["list_id", "probes", "inside"]
    range_exprs = [
        f"{agg}({name}) AS {agg}_{name}"
        for name in ("n_shingles", "component_id")
        for agg in ("min", "max")
    ]
    block_stats = (
        with_block.selectExpr("* EXCEPT (probes, inside)", *match_keys)
        .groupBy(*join_keys, "block")
        .agg(*exprs(*range_exprs))
    )
    stats_agg = collect_list(struct(*block_stats.columns[len(join_keys) :])).alias(
        "offers"
    )
    joined = with_block.join(
        scratch.keep(
            block_stats.repartition(*join_keys).groupBy(join_keys).agg(stats_agg)
        ),
        join_keys,
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_size_filter = f"it.max_n_shingles * {denominator} >= n_shingles * {numerator}"
    size_filter = f"{min_size_filter} AND n_shingles * {denominator} >= it.min_n_shingles * {numerator}"
    has_lower = "it.min_component_id < component_id"
    has_higher = "it.max_component_id > component_id"
    component_filter = (
        f"if(probes, {has_lower}, {has_higher})"
        if whole_lists
        else f"({has_lower} OR {has_higher})"
    )
    blocks_expr = f"explode(array(filter(offers, it -> {component_filter} AND {size_filter}).block)) AS blocks"
    return joined.selectExpr("* EXCEPT (offers)", blocks_expr).where("size(blocks) > 0")


def _iter_verified_links(
    table: pa.Table,
    num_blocks: int,
    num_tasks: int,
    similarity: SimilarityConfig,
    whole_lists: bool,
) -> Iterator[tuple[int, int, float]]:
    doc_ids, components, blocks = (
        table[name].to_numpy() for name in ("doc_id", "component_id", "block")
    )
    sets = ShingleSets.exact(table["text"], similarity.shingle_words)
    task_id = table["task"][0].as_py()
    sizes, (numerator, denominator) = sets.sizes, similarity.ratio.as_integer_ratio()
    inverted_index = defaultdict(list)
    for row, list_ids in enumerate(table["listed"].to_numpy()):
        for list_id in list_ids.tolist():
            inverted_index[list_id].append(row)

    last_row_by_token = np.full(sets.tokens.max() + 1, -1)
    for row, list_ids in enumerate(table["probed"].to_numpy()):
        candidates = np.fromiter(
            {
                candidate
                for list_id in list_ids.tolist()
                for candidate in inverted_index.get(list_id, ())
            },
            np.int64,
        )
        component_mask = (np.less if whole_lists else np.not_equal)(
            components[candidates], components[row]
        )
        size_mask = (
            np.minimum(sizes[candidates], sizes[row]) * denominator
            >= np.maximum(sizes[candidates], sizes[row]) * numerator
        )
        last_row_by_token[sets.of(row)] = row
        for candidate in candidates[
            component_mask
            & size_mask
            & ((blocks[row] * num_blocks + blocks[candidates]) % num_tasks == task_id)
        ]:
            intersection_size = np.count_nonzero(
                last_row_by_token[sets.of(candidate)] == row
            )
            union_size = sizes[row] + sizes[candidate] - intersection_size
            if intersection_size * denominator >= union_size * numerator:
                yield doc_ids[row], doc_ids[candidate], intersection_size / union_size
