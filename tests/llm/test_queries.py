"""Test the queries and pipeline on sample data, using reference implementations from the other test modules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from isobarn.llm import queries
from isobarn.llm.piece_model import PieceModel, read_model
from tests.llm.corpora import documents, split_words
from tests.llm.test_jaccard import all_links, shingles, find_connected_components
from tests.llm.test_neighbours import brute_force_neighbours, recall
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_quality_rules import compute_reference_counts, get_quality_metrics
from tests.llm.test_repeats import find_repeats_brute_force


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))
    )


def sha256_hex(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_data):
    return column(sample_data, "documents", "text")


@pytest.fixture(scope="module")
def qualities(sample_data):
    return column(sample_data, "labels", "quality")


def test_piece_digests(spark, sample_data, texts):
    tokenizer = PieceModel(read_model()).library()
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(np.array(ids, "<u4")),
                sha256_hex(tokenizer.decode(ids).encode()),
            )
        )
    assert (
        sorted(map(tuple, queries.piece_digests(spark, sample_data).collect()))
        == expected
    )


def test_near_copy_groups(spark, sample_data, texts):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    component_ids = find_connected_components(shingle_sets, all_links(shingle_sets))
    rows = queries.near_copy_groups(spark, sample_data).collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def test_embedding_neighbours(spark, sample_data):
    vectors = np.array([*column(sample_data, "embeddings", "embedding").values()])
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert (
        recall(queries.embedding_neighbours(spark, sample_data).collect(), expected)
        >= 0.9
    )


def test_source_mix(spark, sample_data, texts):
    rows = queries.source_mix(spark, sample_data).collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * len(split_words(" ".join(texts.values()))), rel=0.01
    )


def test_quality_verdicts(spark, sample_data, texts, qualities):
    rows = queries.quality_verdicts(spark, sample_data).collect()
    assert {row.doc_id: get_quality_metrics(row) for row in rows} == {
        doc_id: compute_reference_counts(text) for doc_id, text in texts.items()
    }
    outcomes = Counter(
        (qualities.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        outcomes[1, False] <= 0.02 * outcomes[1, True]
        and outcomes[0, True] <= 0.1 * outcomes[0, False]
    )


def test_repeat_removal(spark, sample_data, texts):
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for doc_id, size, spans, kept_bytes in find_repeats_brute_force(texts)
    ]
    assert (
        sorted(map(tuple, queries.repeat_removal(spark, sample_data).collect()))
        == expected
    )


def test_personal_data(spark, sample_data, texts):
    for row in queries.personal_data(spark, sample_data).collect():
        text = texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert row.base_sha256 == sha256_hex(",".join(base_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        extra_patterns = [("card", r"\b\d{16}\b"), ("secret", r'(?<=token = ")\w+')]
        extra_spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern in extra_patterns
            for m in re.finditer(pattern, text)
        ]
        assert {*base_spans, *extra_spans} <= set(row.spans.split(","))
        assert base_spans or extra_spans or row.spans == ""


def test_quality_scores(spark, sample_data, texts, qualities):
    rows = queries.quality_scores(spark, sample_data).collect()
    correct = [
        row.predicted == qualities[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in qualities
    ]
    assert len(rows) == len(texts) and np.mean(correct) >= 0.97


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_data, texts, tmp_path
):
    encoded = corpus_pipeline.run(spark, sample_data, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read_corpus_table(spark, sample_data, "documents").dtypes
        for df in stage_dfs
    )
    filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs)

    assert 0.7 * len(texts) < len(filtered) < len(texts) and all(
        row.text == texts[row.doc_id] for row in filtered
    )
    lines = [
        line
        for row in line_deduped
        for line in row.text.split("\n")
        if split_words(line)
    ]
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert {row.doc_id for row in line_deduped} < {row.doc_id for row in filtered}
    assert (
        set(mixed) <= set(doc_deduped) <= set(line_deduped)
        and max(Counter(mixed).values()) == 2
    )
    tokenizer = PieceModel(read_model()).library()
    assert sorted((row.doc_id, tokenizer.decode(row.ids)) for row in encoded) == sorted(
        row[:2] for row in mixed
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, sample_data, stage):
    assert stage(spark, documents(spark, []), sample_data).collect() == []
