"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Partition each shingle set into segments (see `pigeonhole`). A set that can allocate all its probe units to subsets
   found in no other set cannot have a match. This prunes most of a corpus without indexing it.
2. Deduplicate the rest to one document per distinct set. Build an inverted index of their subsets and one-deletion
   neighbourhoods, and allocate each set's probe units to the shortest posting lists.
3. Verify the candidates on the probed lists by exact word comparison (see `verification`).

Frequent signatures are pre-aggregated before every shuffle, so a hot key never overloads a task. Texts that are null or
have no words produce no shingles and match nothing. For null and duplicate ids, see `deduplicate_by_id`.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from isobarn.functions import exprs
from isobarn.llm.arrays import (
    parent_indices,
    factorize_pairs,
    is_repeated,
    mix64,
    seen_before,
    segment_sums,
    split_text_batches,
)
from isobarn.llm.components import connected_components
from isobarn.llm.documents import (
    deduplicate_by_id,
    estimate_partition_count,
    select_texts,
    filter_by_ids,
)
from isobarn.llm.parcels import RecordCodec
from isobarn.llm.pigeonhole import Cuts
from isobarn.llm.scratch import ScratchDir
from isobarn.llm.shingles import ShingleSets, SimilarityConfig
from isobarn.llm.verification import find_verified_links
from isobarn.session import checkpoint

# 32-bit signatures are sufficient within a bucket: a collision only causes a set to be indexed instead of pruned.
_SUBSET_CODEC = RecordCodec(
    signature=np.uint32, doc_id=np.int64, cut=np.int8, spare=np.int32, size=np.int32
)
_BALANCE_CODEC = RecordCodec(
    doc_id=np.int64, cut=np.int8, spare=np.int32, size=np.int32
)
# A posting list's id is the sum of its members' hashed ids, which deduplicates lists with the same members.
_LIST_FIELDS = {
    "holders": np.int64,
    "holder_list": np.uint64,
    "supersets": np.int64,
    "superset_list": np.uint64,
}
_ENTRY_CODEC = RecordCodec(
    signature=np.uint64,
    block=np.int32,
    deleted=np.bool_,
    sets=np.int32,
    members=np.uint64,
)
_LIST_CODEC = RecordCodec(signature=np.uint64, **_LIST_FIELDS)
_NO_CUT = -1
_SINGLETON_COLUMNS = ("doc_id AS component_id", "false AS inside")
_TEXT_BYTES_PER_SUBSET = 12
# Up to this many pending pairs per probe, verifying them all is cheaper than another round of leader comparisons.
_FEW_PER_PROBE = 20

DEFAULT_SIMILARITY = SimilarityConfig()


class SimilarPairs(NamedTuple):
    """`members` (doc_id, n_shingles, copy_of) maps each document to its canonical id, the smallest with the same set.

    `links` (doc_id, other_id, jaccard) has one row per similar pair of canonical documents; other_id is the smaller id.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with n_links, the number of other documents each is similar to, including duplicates."""
        group_sizes = self.members.groupBy("copy_of").count()
        directed_links = self.links.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (linked, copy_of)"
        )
        match_counts = (
            directed_links.join(group_sizes, "copy_of")
            .select("linked", "count")
            .union(group_sizes)
        )
        totals = match_counts.groupBy(col("linked").alias("copy_of")).agg(
            *exprs("sum(count) - 1 AS n_links")
        )
        return self.members.join(totals, "copy_of").select(
            *self.members.columns, "n_links"
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> SimilarPairs:
    """Find all similar pairs. n near-duplicates produce n (n - 1) / 2 pairs, which `find_similarity_groups` avoids."""
    with ScratchDir(docs.sparkSession) as scratch:
        members, sets = _deduplicate_sets(docs, similarity, scratch)
        entries = scratch.keep(_index_and_probe(sets, similarity)).selectExpr(
            "*", *_SINGLETON_COLUMNS
        )
        return SimilarPairs(
            checkpoint(members),
            checkpoint(find_verified_links(entries, sets, similarity, scratch)),
        )


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest id reachable by links) and copy_of for each document.

    Links within a component are redundant, so a group of near-duplicates is not compared pairwise. Each set is first
    compared with one leader per posting list it probes. The initial leader is the most typical member; further rounds
    use pseudorandom leaders while many pairs are pending and each round more than halves them. Finally, all pairs that
    could still merge two components are verified.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        members, sets = _deduplicate_sets(docs, similarity, scratch)
        entries = scratch.keep(_index_and_probe(sets, similarity)).selectExpr(
            "*", *_SINGLETON_COLUMNS
        )
        components = entries.select("doc_id", "component_id").limit(0)

        def merge_components(candidates: DataFrame, whole_lists: bool) -> DataFrame:
            links = find_verified_links(
                candidates, sets, similarity, scratch, whole_lists=whole_lists
            ).drop("jaccard")
            return connected_components(components.union(links), scratch)

        pair_threshold, pending_pairs, rank_expr = (
            _FEW_PER_PROBE * entries.where("probes").count(),
            math.inf,
            "own_subsets",
        )
        for iteration in count():
            components = merge_components(
                _keep_leaders_and_probes(entries, rank_expr, scratch), whole_lists=False
            )
            previous_pairs, (entries, pending_pairs) = (
                pending_pairs,
                _filter_multi_component_lists(entries, components, scratch),
            )
            if not pair_threshold < pending_pairs < previous_pairs / 2:
                break
            rank_expr = f"xxhash64(list_id, doc_id, {iteration})"
        if pending_pairs:
            components = merge_components(entries, whole_lists=True)
        groups = _with_component_ids(members, "copy_of", components)
        return checkpoint(
            groups.select("doc_id", "n_shingles", "component_id", "copy_of")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each similarity group, preserving all columns."""
    return filter_by_ids(
        deduplicate_by_id(docs),
        find_similarity_groups(docs, similarity).where("doc_id = component_id"),
    )


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return every document with n_shingles and copy_of, and the canonical text of each set that may have a match."""
    docs = deduplicate_by_id(select_texts(docs))
    unmatchable_docs = scratch.keep(_find_unmatchable_docs(docs, similarity))
    candidates = docs.join(unmatchable_docs.hint("shuffle_hash"), "doc_id", "left_anti")
    digest_schema = "doc_id BIGINT, text STRING, n_shingles BIGINT, digest BINARY"
    candidates = scratch.keep(
        candidates.mapInArrow(partial(_describe_sets, similarity), digest_schema)
    )

    grouped_by_digest = candidates.where("n_shingles > 0").groupBy(
        "digest", "n_shingles"
    )
    sets = scratch.keep(
        grouped_by_digest.agg(
            *exprs("min(doc_id) AS doc_id", "min_by(text, doc_id) AS text")
        )
    )
    with_canonical_ids = candidates.drop("text").join(
        sets.selectExpr("digest", "doc_id AS copy_of"), "digest", "left"
    )
    members = with_canonical_ids.selectExpr(
        "doc_id", "n_shingles", "coalesce(copy_of, doc_id) AS copy_of"
    )
    return members.union(
        unmatchable_docs.select("doc_id", "n_shingles", "doc_id")
    ), sets.drop("digest")


def _describe_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets = ShingleSets.hashed(batch["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(np.sort(sets.of(row)))
            for row in range(batch.num_rows)
        ]
        yield batch.append_column("n_shingles", pa.array(sets.sizes)).append_column(
            "digest", pa.array(digests)
        )


def _find_unmatchable_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return doc_id and n_shingles of documents with a unique subset per probe unit in every segmentation (`cut`).

    Each segmentation's balance starts at its number of spare segments and is decremented for every shared subset.
    """
    buckets = estimate_partition_count(
        docs,
        "octet_length(text)",
        2 * similarity.task_shingles * _TEXT_BYTES_PER_SUBSET,
    )

    def emit_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = ShingleSets.hashed(batch["text"], similarity.shingle_words)
            cuts = Cuts.of(sets, similarity.ratio)
            doc_ids = batch["doc_id"].to_numpy()[cuts.sets]
            cut_numbers = seen_before(cuts.sets)
            signatures = cuts.subset_signatures()
            is_shared = is_repeated(signatures)
            is_first = ~seen_before(signatures)
            spare_segments = segment_sums(~is_shared, cuts.bounds) - cuts.units
            sizes = sets.sizes[cuts.sets]
            yield _SUBSET_CODEC.pack(
                mix64(doc_ids) % buckets,
                doc_id=doc_ids,
                cut=cut_numbers,
                spare=spare_segments,
                size=sizes,
            )

            # Subsets shared within the batch are already deducted. Emit each once so other batches can still match it.
            cut_indices = parent_indices(cuts.bounds)[is_first]
            signatures = signatures[is_first]
            subset_cuts = np.where(
                is_shared[is_first], _NO_CUT, cut_numbers[cut_indices]
            )
            yield _SUBSET_CODEC.pack(
                (signatures >> 32) % buckets,
                signature=signatures,
                doc_id=doc_ids[cut_indices],
                cut=subset_cuts,
            )

    def deduct_shared_subsets(parcels: pa.Table) -> pa.Table:
        records = pd.DataFrame(vars(_SUBSET_CODEC.unpack(parcels)))
        initial_balances = records[records["size"] > 0]
        subsets = records[records["size"] == 0]
        decrements = subsets[
            is_repeated(subsets.signature) & (subsets.cut != _NO_CUT)
        ].assign(spare=-1)
        balances = (
            pd.concat([initial_balances, decrements])
            .groupby(["doc_id", "cut"], as_index=False)[["spare", "size"]]
            .sum()
        )
        columns = {name: values.to_numpy() for name, values in balances.items()}
        return pa.table(
            _BALANCE_CODEC.pack(mix64(columns["doc_id"]) % buckets, **columns)
        )

    def select_unmatchable(parcels: pa.Table) -> pa.Table:
        balances = (
            pd.DataFrame(vars(_BALANCE_CODEC.unpack(parcels)))
            .groupby(["doc_id", "cut"])
            .sum()
        )
        min_balances = balances.groupby("doc_id").min()
        sizes = min_balances["size"][min_balances.spare >= 0]
        return pa.table(
            {"doc_id": sizes.index.to_numpy(), "n_shingles": sizes.to_numpy(np.int64)}
        )

    partial_balances = (
        docs.mapInArrow(emit_subsets, _SUBSET_CODEC.schema)
        .groupBy("bucket")
        .applyInArrow(deduct_shared_subsets, _BALANCE_CODEC.schema)
    )
    return partial_balances.groupBy("bucket").applyInArrow(
        select_unmatchable, "doc_id BIGINT, n_shingles BIGINT"
    )


def _index_and_probe(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row (list_id, doc_id, n_shingles, own_subsets, probes) for each of a set's postings and probes.

    The sets are hash-partitioned into blocks. Each block emits its signatures, receives the global lengths of their
    posting lists, and uses those lengths to allocate its sets' probe units.
    """
    num_blocks = estimate_partition_count(sets, "n_shingles", similarity.task_shingles)
    partitioned = sets.selectExpr(
        f"pmod(xxhash64(doc_id), {num_blocks}) AS block", "doc_id", "text"
    )

    def build_index_entries(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_SetBlock(rows, similarity).entries(num_blocks))

    def allocate_probes(rows: pa.Table, list_stats: pa.Table) -> pa.Table:
        return _SetBlock(rows, similarity).postings_and_probes(list_stats)

    entries = partitioned.groupBy("block").applyInArrow(
        build_index_entries, _ENTRY_CODEC.schema
    )
    list_stats = entries.groupBy("bucket").applyInArrow(
        _aggregate_list_stats, _LIST_CODEC.schema
    )
    realiased = partitioned.toDF(*partitioned.columns)
    output_schema = "list_id BIGINT, doc_id BIGINT, n_shingles BIGINT, own_subsets BIGINT, probes BOOLEAN"
    return (
        realiased.groupBy("block")
        .cogroup(list_stats.groupBy("bucket"))
        .applyInArrow(allocate_probes, output_schema)
    )


class _SetBlock:
    """A block of shingle sets held in memory by one task."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        sets = ShingleSets.hashed(rows["text"], similarity.shingle_words)
        self._number = rows["block"][0].as_py()
        self._ids = rows["doc_id"].to_numpy()
        self._sizes = sets.sizes
        self._cuts = Cuts.of(sets, similarity.ratio)
        self._segment_sets = self._cuts.sets[parent_indices(self._cuts.bounds)]

    def entries(self, buckets: int) -> Iterator[pa.RecordBatch]:
        """Yield this block's index entries: the set count and sum of hashed ids per subset or one-deletion signature."""
        cuts = self._cuts
        member_hashes = mix64(self._ids)[self._segment_sets]
        signature_groups = (False, cuts.subset_signatures(), member_hashes), (
            True,
            cuts.deletion_signatures(),
            member_hashes[cuts.segments],
        )
        for is_deletion, signatures, hashed_ids in signature_groups:
            encoded = pa.array(signatures).dictionary_encode()
            unique_signatures = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            yield _ENTRY_CODEC.pack(
                unique_signatures % buckets,
                signature=unique_signatures,
                block=np.full(len(unique_signatures), self._number),
                deleted=np.full(len(unique_signatures), is_deletion),
                sets=np.bincount(indices),
                members=_sum_by_index(indices, hashed_ids, len(unique_signatures)),
            )

    def postings_and_probes(self, parcels: pa.Table) -> pa.Table:
        """Allocate each set's probe units using global posting list statistics, and return its postings and probes."""
        cuts = self._cuts
        list_stats = _LIST_CODEC.unpack(parcels)
        # Signatures that match no other set have no statistics, so they map to an empty sentinel list at the end.
        matched_signatures = pa.array(list_stats.signature)
        subset_indices, deletion_indices = (
            pc.index_in(signatures, matched_signatures)
            .fill_null(len(matched_signatures))
            .to_numpy()
            for signatures in (cuts.subset_signatures(), cuts.deletion_signatures())
        )
        holders, holder_list, supersets, superset_list = (
            np.pad(getattr(list_stats, name), (0, 1)) for name in _LIST_FIELDS
        )

        exact_matches = np.maximum(holders[subset_indices] - 1, 0)
        probe_units = cuts.allocate(
            exact_matches,
            supersets[subset_indices]
            + _sum_by_index(
                cuts.segments, holders[deletion_indices], len(subset_indices)
            ),
        )
        unique_subset_counts = np.bincount(
            self._segment_sets[exact_matches == 0], minlength=len(self._ids)
        )

        def build_rows(
            is_probe: bool, *selections: tuple[np.ndarray, np.ndarray, np.ndarray]
        ) -> pa.Table:
            set_indices = np.concatenate(
                [indices[mask] for indices, _, mask in selections]
            )
            list_ids = np.concatenate([ids[mask] for _, ids, mask in selections]).view(
                np.int64
            )
            is_first = ~seen_before(
                factorize_pairs(
                    set_indices, np.unique(list_ids, return_inverse=True)[1]
                )
            )
            set_indices = set_indices[is_first]
            doc_columns = {
                "doc_id": self._ids[set_indices],
                "n_shingles": self._sizes[set_indices],
                "own_subsets": unique_subset_counts[set_indices],
            }
            return pa.table(
                {
                    "list_id": list_ids[is_first],
                    **doc_columns,
                    "probes": np.full(len(set_indices), is_probe),
                }
            )

        segment_sets = self._segment_sets
        token_sets = self._segment_sets[cuts.segments]
        postings = build_rows(
            False,
            (segment_sets, holder_list[subset_indices], holders[subset_indices] > 0),
            (
                token_sets,
                superset_list[deletion_indices],
                holders[deletion_indices] > 0,
            ),
        )
        probes = build_rows(
            True,
            (
                segment_sets,
                holder_list[subset_indices],
                (probe_units > 0) & (exact_matches > 0),
            ),
            (
                segment_sets,
                superset_list[subset_indices],
                (probe_units > 1) & (supersets[subset_indices] > 0),
            ),
            (
                token_sets,
                holder_list[deletion_indices],
                (probe_units[cuts.segments] > 1) & (holders[deletion_indices] > 0),
            ),
        )
        return pa.concat_tables([postings, probes])


def _aggregate_list_stats(parcels: pa.Table) -> pa.Table:
    """Aggregate entries across blocks, and return to each block the totals for its signatures on which sets match."""
    entries = _ENTRY_CODEC.unpack(parcels)
    signatures, signature_indices = np.unique(entries.signature, return_inverse=True)
    totals = [
        _sum_by_index(signature_indices[mask], values[mask], len(signatures))
        for mask in (~entries.deleted, entries.deleted)
        for values in (entries.sets.astype(np.int64), entries.members)
    ]
    holders, _, supersets, _ = totals
    matched_rows = np.flatnonzero(
        ((holders > 0) & (holders + supersets > 1))[signature_indices]
    )
    matched_rows = matched_rows[
        ~seen_before(
            factorize_pairs(
                signature_indices[matched_rows], entries.block[matched_rows]
            )
        )
    ]
    list_stats = {
        name: total[signature_indices[matched_rows]]
        for name, total in zip(_LIST_FIELDS, totals, strict=True)
    }
    return pa.table(
        _LIST_CODEC.pack(
            entries.block[matched_rows],
            signature=entries.signature[matched_rows],
            **list_stats,
        )
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, values.dtype)
    np.add.at(totals, indices, values)
    return totals


def _keep_leaders_and_probes(
    entries: DataFrame, rank_expr: str, scratch: ScratchDir
) -> DataFrame:
    """Keep all probes and each posting list's leader, the member with the lowest `rank_expr`."""
    leader_agg = expr(
        f"min(struct({rank_expr} AS lead, {', '.join(entries.columns)})) AS leader"
    )
    leaders = (
        entries.where("NOT probes")
        .groupBy("list_id")
        .agg(leader_agg)
        .select("leader.*")
        .drop("lead")
    )
    return entries.where("probes").union(scratch.keep(leaders))


def _filter_multi_component_lists(
    entries: DataFrame, components: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, float]:
    """Return the entries of probed lists that span multiple components, and the estimated cross-component pair count."""
    entries = scratch.keep(
        _with_component_ids(
            entries.drop("component_id", "inside"), "doc_id", components
        )
    )
    component_aggs = exprs(
        "double(count_if(probes)) AS asking", "count_if(NOT probes) AS listed"
    )
    list_aggs = exprs(
        "(sum(asking) * sum(listed) - sum(asking * listed)) / 2 AS pairs",
        "max_by(component_id, listed) AS largest",
        "count(*) > 1 AND sum(asking) > 0 AS mixed",
    )
    list_stats = (
        entries.groupBy("list_id", "component_id")
        .agg(*component_aggs)
        .groupBy("list_id")
        .agg(*list_aggs)
    )
    multi_component_lists = scratch.keep(list_stats.where("mixed"))
    filtered_entries = entries.join(multi_component_lists, "list_id").selectExpr(
        *entries.columns, "component_id = largest AS inside"
    )
    return (
        scratch.keep(filtered_entries),
        multi_component_lists.selectExpr("sum(pairs)").first()[0] or 0,
    )


def _with_component_ids(rows: DataFrame, key: str, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("doc_id", key), key, "left")
    return joined.withColumn("component_id", coalesce("component_id", key))
