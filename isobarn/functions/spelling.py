"""Text normalization for comparing location names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType


def normalize_text(column: str) -> Column:
    """Normalize to Unicode NFC, lowercase and trim spaces, preserving accents.

    Spark has no Unicode normalization, so this is an Arrow UDF and returns a `Column` rather than a SQL string.
    """
    return arrow_udf(_normalize_batch, StringType())(column)


def _normalize_batch(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFC", text).lower().strip(" ")
        for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())
