"""Queries that run each operator on a full table in a data directory and summarize the results as counts and digests."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.llm.jaccard import find_similarity_groups
from isobarn.llm.lines import dedup_lines
from isobarn.llm.mixing import MixConfig, plan_mix
from isobarn.llm.neighbours import find_nearest_neighbours
from isobarn.llm.pieces import encode_pieces
from isobarn.llm.pii import PiiModel
from isobarn.llm.pii_candidates import BASE_KINDS, KINDS
from isobarn.llm.pii_examples import generate_synthetic_annotations
from isobarn.llm.quality_model import QualityModel
from isobarn.llm.quality_rules import evaluate_documents
from isobarn.llm.repeats import remove_duplicate_substrings
from isobarn.sources.folders import literal_path
from isobarn.sources.tables import table_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total=1.5, most_epochs=2)
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return find_similarity_groups(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, find its 20 nearest neighbours by inner product, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under `MIX_CONFIG`."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and per-language cutoffs calibrated on the labels."""
    evaluated = evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings, returning per-document removal counts and a digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the unambiguous (base) spans."""
    detections = PiiModel.fit(generate_synthetic_annotations(spark)).find(
        read_corpus_table(spark, data_dir, "documents")
    )

    def format_spans(spans_expr: str) -> str:
        text_expr = "concat_ws(':', span.kind, span.start, span.end) AS text"
        sortable_spans = f"transform({spans_expr}, span -> struct(array_position(array{KINDS}, span.kind), span.start, {text_expr}))"
        return f"concat_ws(',', sort_array({sortable_spans}).text)"

    count_exprs = (
        f"bigint(size(filter(spans, span -> span.base AND span.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    )
    digest_expr = (
        f"sha2({format_spans('filter(spans, one -> one.base)')}, 256) AS base_sha256"
    )
    return detections.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans('spans')} AS spans"
    )


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the labels of the `HELD_OUT` third."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    )
    return model.score(docs).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )
