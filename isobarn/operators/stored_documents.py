"""Convert between the two document storage formats: `src_json` as a JSON string or as a variant.

Variants can be queried by path without parsing. The rare document that is too large or deep for a variant is stored
as a string in `src_text`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import VariantType

from isobarn.functions.json import parse_for_text
from isobarn.schemas import Schema


def variant_schema(schema: Schema) -> Schema:
    """Return the table schema for storing documents as variants."""
    return {**schema, "src_json": "VARIANT", "src_text": "STRING"}


def holds_variants(documents: DataFrame) -> bool:
    """Return whether `src_json` is a variant column."""
    return isinstance(documents.schema["src_json"].dataType, VariantType)


def as_variant(documents: DataFrame) -> DataFrame:
    """Convert documents to variants. A SQL NULL stays NULL and is distinct from a variant JSON null."""
    if holds_variants(documents):
        return documents
    parsed_df = documents.withColumns(
        {"src_json": expr(parse_for_text("src_json")), "src_text": col("src_json")}
    )
    return parsed_df.withColumn(
        "src_text", expr("if(src_json IS NULL, src_text, NULL)")
    )


def as_text(documents: DataFrame) -> DataFrame:
    """Convert documents to JSON strings."""
    if not holds_variants(documents):
        return documents
    fallback_expr = "src_text" if "src_text" in documents.columns else "NULL"
    return documents.withColumn(
        "src_json", expr(f"coalesce(to_json(src_json), {fallback_expr})")
    ).drop("src_text")
