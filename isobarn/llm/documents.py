"""Helpers that normalize document tables into the form the operators expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct, to_json

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(text), '') AS text"


def normalize_whitespace(text_expr: str) -> str:
    """Build a SQL expression that replaces each ASCII whitespace character except line feeds with a space."""
    whitespace_chars = (r"\t", r"\u000b", r"\u000c", r"\r")
    replace_expr = text_expr
    for char in whitespace_chars:
        replace_expr = f"replace({replace_expr}, '{char}', ' ')"
    # Check first: few texts contain these characters, and `contains` scans much faster than `replace`.
    contains_expr = " OR ".join(
        f"contains({text_expr}, '{char}')" for char in whitespace_chars
    )
    return f"if({contains_expr}, {replace_expr}, {text_expr})"


def split_words(line_expr: str) -> str:
    """Build a SQL expression that splits a line, already passed through `normalize_whitespace`, into words.

    Splitting on a single character costs a third as much as matching `WORD_PATTERN`.
    """
    return f"array_remove(split({line_expr}, ' '), '')"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, converting null text to an empty string and invalid UTF-8 to replacement characters."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", CLEAN_TEXT_EXPR)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, for operators that compare rows with each other and require unique ids.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `content_col` is kept. Uniqueness is
    first checked on the id column alone, to avoid shuffling a table that has no duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.select(count(id_col) == count_distinct(id_col)).first()[0]:
        return df
    ranked = df.select(
        id_col,
        struct("*").alias("row"),
        struct(content_col, to_json(struct("*"))).alias("rank"),
    )
    return (
        ranked.groupBy(id_col).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return doc_id and `good` for each id with a `quality` of 0 or 1. Conflicting labels resolve to false."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))


def filter_by_ids(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Keep the documents whose doc_id appears in `selected_ids`, preserving all columns."""
    return docs.join(
        selected_ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    ).select(docs["*"])


def estimate_partition_count(df: DataFrame, size_expr: str, target_size: int) -> int:
    """Estimate how many partitions are needed for the SQL expression `size_expr` to sum to about `target_size` in each."""
    return df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0] // target_size + 1
