"""Exact substring deduplication using a suffix array built one bucket at a time.

Each suffix is bucketed by the anchor of its leading bytes (see `anchors`), so suffixes with the same long prefix share
a bucket, and each task needs only its own bucket's fragments of the corpus.

1. Skip runs of suffixes whose anchor is unique, since they cannot be duplicates.
2. Extract the remaining runs as text fragments and deduplicate them, keeping the earliest.
3. Sort each bucket's suffixes with a difference cover (see `suffix_sort`). Adjacent suffixes with identical prefixes
   form an equivalence class, whose earliest member is the first occurrence.
4. Mark every suffix from step 2 that is not a first occurrence as the start of a duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.llm.anchors import ANCHOR_BYTES, find_anchored_runs
from isobarn.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    concat_ranges,
    is_repeated,
    run_starts,
    mix64,
    seen_before,
    segment_sums,
    split_text_batches,
)
from isobarn.llm.documents import deduplicate_by_id, estimate_partition_count
from isobarn.llm.parcels import RecordCodec
from isobarn.llm.scratch import ScratchDir
from isobarn.llm.suffix_sort import SuffixSorter
from isobarn.session import checkpoint

_RUN_CODEC = RecordCodec(
    anchor=np.int64, doc_id=np.int64, start=np.int32, windows=np.int16, repeats=np.bool_
)
_TEXT_BYTES_PER_RUN = 32
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = 400_000
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    Occurrences are ordered by doc_id, then by byte offset, and may overlap. Substrings are matched against the original
    input and never cross document boundaries. A task sorts about `bucket_suffixes` suffixes at a time.

    Returns per document: doc_id, n_bytes, `removed` (the maximal spans of removed bytes, end exclusive), `kept` (the
    remaining bytes) and `text` (`kept` as a string, with a replacement character wherever a removal split a character).
    Null text is treated as empty. For null and duplicate ids, see `deduplicate_by_id`.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"repeats must be at least {ANCHOR_BYTES} bytes long")
    docs = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    docs = deduplicate_by_id(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        runs = scratch.keep(_find_candidate_runs(docs, length, bucket_suffixes))
        # Materialize between steps so the text shuffle and the fragment shuffle never occupy disk at the same time.
        fragments = scratch.keep(
            _deduplicate_fragments(scratch.keep(_extract_fragments(docs, runs, length)))
        )
        buckets = _assign_buckets(fragments, length, bucket_suffixes, scratch).groupBy(
            "bucket"
        )
        originals = buckets.applyInArrow(
            lambda bucket: _find_first_occurrences(bucket, length),
            "doc_id BIGINT, start INT, windows INT",
        )
        duplicate_bounds = checkpoint(
            _collect_duplicate_bounds(runs, scratch.keep(originals))
        )
    deduped = docs.join(
        duplicate_bounds.hint("shuffle_hash"), "doc_id", "left"
    ).mapInArrow(partial(_remove_spans, length), _RESULT_SCHEMA)
    return deduped.selectExpr("*", "make_valid_utf8(CAST(kept AS STRING)) AS text")


def _find_candidate_runs(docs: DataFrame, length: int, runs_per_task: int) -> DataFrame:
    num_buckets = estimate_partition_count(
        docs, "octet_length(text)", runs_per_task * _TEXT_BYTES_PER_RUN
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            if runs := find_anchored_runs(*flatten_bytes(batch["text"]), length):
                doc_ids = batch["doc_id"].to_numpy()[runs.text]
                # Route only the batch's first run per anchor by that anchor. The rest are known candidates and can go anywhere.
                partition_keys = np.where(
                    seen_before(runs.anchor), mix64(doc_ids), runs.anchor
                )
                is_candidate = runs.periodic | is_repeated(runs.anchor)
                yield _RUN_CODEC.pack(
                    partition_keys % num_buckets,
                    **runs._asdict(),
                    doc_id=doc_ids,
                    repeats=is_candidate,
                )

    def filter_candidates(packed_runs: pa.Table) -> pa.Table:
        runs = _RUN_CODEC.unpack(packed_runs)
        return (
            pa.table(vars(runs))
            .drop_columns("repeats")
            .filter(runs.repeats | is_repeated(runs.anchor))
        )

    output_schema = "anchor BIGINT, doc_id BIGINT, start INT, windows SMALLINT"
    return (
        docs.mapInArrow(partition_runs, _RUN_CODEC.schema)
        .groupBy("bucket")
        .applyInArrow(filter_candidates, output_schema)
    )


def _extract_fragments(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    agg_expr = "collect_list(struct(anchor, start, windows)) AS runs"
    runs_by_doc = runs.repartition("doc_id").groupBy("doc_id").agg(*exprs(agg_expr))
    runs_with_text = docs.join(runs_by_doc.hint("shuffle_hash"), "doc_id").selectExpr(
        "doc_id", "text", "inline(runs)"
    )
    return runs_with_text.selectExpr(
        "* EXCEPT (text)",
        f"substring(text, start + 1, windows + {length - 1}) AS fragment",
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    first_occurrences = fragments.groupBy("anchor", "windows", "fragment").agg(
        *exprs("min(struct(doc_id, start)) AS first")
    )
    return first_occurrences.select("anchor", "windows", "fragment", "first.*")


def _assign_buckets(
    fragments: DataFrame, length: int, bucket_suffixes: int, scratch: ScratchDir
) -> DataFrame:
    """Assign fragments to buckets by anchor.

    A short phrase that occurs in many different contexts can give one anchor more fragments than a bucket should hold.
    To avoid skew, those fragments are split into single windows, each using its own hash as the anchor.
    """
    num_buckets = estimate_partition_count(fragments, "windows", bucket_suffixes)
    window_counts = fragments.groupBy("anchor").agg(*exprs("sum(windows) AS load"))
    hot_anchors = scratch.keep(
        window_counts.filter(f"load > {bucket_suffixes}").select("anchor")
    )
    exploded = fragments.join(hot_anchors, "anchor", "left_semi").selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS step"
    )
    window_expr = f"substring(fragment, step + 1, {length})"
    single_windows = exploded.selectExpr(
        f"xxhash64({window_expr}) AS anchor",
        "1 AS windows",
        f"{window_expr} AS fragment",
        "doc_id",
        "start + step AS start",
    )
    balanced = fragments.join(hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_fragments(single_windows)
    )
    return balanced.selectExpr(
        f"pmod(anchor, {num_buckets}) AS bucket", "fragment", "doc_id", "start"
    )


def _find_first_occurrences(bucket: pa.Table, length: int) -> pa.Table:
    """Return the first occurrence of each distinct window in a bucket, merging consecutive windows into runs."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text, bounds = flatten_bytes(bucket["fragment"])
    sorter = SuffixSorter(text)
    suffixes = sorter.sort(concat_ranges(bounds[:-1], np.diff(bounds) - length + 1))
    class_starts = np.flatnonzero(
        np.append(True, ~sorter.agree(suffixes[:-1], suffixes[1:], length))
    )
    first_positions = np.sort(np.minimum.reduceat(suffixes, class_starts))

    rows = np.searchsorted(bounds, first_positions, "right") - 1
    run_offsets = run_starts(rows, first_positions - np.arange(len(first_positions)))
    rows = rows[run_offsets]
    window_counts = np.diff(run_offsets, append=len(first_positions))
    starts = (
        bucket["start"].to_numpy()[rows] + first_positions[run_offsets] - bounds[rows]
    )
    doc_ids = bucket["doc_id"].take(rows)
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
    )


def _collect_duplicate_bounds(
    runs: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Collect the sorted endpoints of each document's candidate runs and first-occurrence runs.

    First occurrences lie within candidate runs, so each successive pair of endpoints encloses duplicate windows.
    """
    runs_by_doc = (
        runs.drop("anchor")
        .unionByName(first_occurrences)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    return runs_by_doc.agg(
        *exprs(
            "sort_array(flatten(collect_list(array(start, start + windows)))) AS edges"
        )
    )


def _remove_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, bounds = flatten_bytes(batch["text"])
        rows = np.repeat(
            np.arange(batch.num_rows),
            batch["edges"].value_lengths().fill_null(0).to_numpy() // 2,
        )
        starts, stops = (
            batch["edges"].flatten().to_numpy().astype(np.int64).reshape(-1, 2).T
        )
        is_nonempty = starts < stops
        rows = rows[is_nonempty]
        starts = starts[is_nonempty]
        ends = stops[is_nonempty] + length - 1

        is_span_start = np.ones(len(rows), bool)
        is_span_start[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        span_bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))

        remaining_bytes = np.delete(
            data, concat_ranges(bounds[rows] + starts, ends - starts)
        )
        remaining_bounds = bounds - sizes_to_bounds(
            segment_sums(ends - starts, span_bounds)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    span_bounds,
                ),
                "kept": binary_array(remaining_bytes, remaining_bounds).cast(
                    pa.binary()
                ),
            }
        )
