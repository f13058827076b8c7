"""Turn raw documents into training token IDs: filter, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from isobarn.llm.jaccard import drop_near_duplicates
from isobarn.llm.lines import drop_duplicate_lines
from isobarn.llm.mixing import mix_sources
from isobarn.llm.pieces import encode_pieces
from isobarn.llm.quality_rules import drop_rejected
from isobarn.llm.queries import MIX_CONFIG, read_corpus_table
from isobarn.llm.scratch import materialize_parquet
from isobarn.session import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified on the `labels` table."""
    return drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents with no lines left."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster found by the Jaccard similarity join."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their doc_id."""
    return mix_sources(docs, MIX_CONFIG)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and return `doc_id`, `ids` and `n_tokens`."""
    return encode_pieces(docs).withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes Parquet to `output_dir/<stage name>`. `output_dir` defaults to a new shared scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
