"""Profile the leaf paths of JSON documents at any nesting depth."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.functions.large_json import within_limits
from isobarn.operators.stored_documents import as_text

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}

_LEAF_SCHEMA = (
    "path STRING, json_type STRING, occurrences BIGINT, created_ts TIMESTAMP_NTZ"
)
_LEAF_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "json_type": pa.string(),
        "occurrences": pa.int64(),
        "created_ts": pa.timestamp("us"),
    }
)
_BATCH_ROWS = 50_000


def count_leaves(text: str) -> Counter[tuple[str, str]]:
    """Count a document's leaves (scalars, nulls and empty arrays or objects) by (path, JSON type).

    A document that exceeds Python's recursion limit is truncated with a null at depth 100.
    """
    try:
        root = json.loads(text, parse_int=float)
    except RecursionError:
        root = json.loads(within_limits(text), parse_int=float)
    leaves = []
    stack = [("$", root)]
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        if value_type is dict and value:
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif value_type is list and value:
            stack += [(f"{path}[]", child) for child in value]
        else:
            leaves.append((path, _JSON_TYPES[value_type]))
    return Counter(leaves)


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Compute occurrences, documents, first_seen and last_seen for each path and json_type.

    Documents are traversed in Python because Spark SQL would need one pass per nesting level. The traversal emits
    one row per document, path and type, which Spark partially aggregates before the shuffle.
    """
    json_df = (
        as_text(documents)
        .filter("src_json IS NOT NULL")
        .select("src_json", "created_ts")
    )
    leaves_df = json_df.mapInArrow(_iter_leaf_batches, _LEAF_SCHEMA)
    return leaves_df.groupBy("path", "json_type").agg(
        *exprs(
            "sum(occurrences) AS occurrences",
            "count(*) AS documents",
            "min(created_ts) AS first_seen",
            "max(created_ts) AS last_seen",
        )
    )


def _iter_leaf_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for text, created_ts in zip(
            batch["src_json"],
            batch["created_ts"].cast(pa.int64()).to_pylist(),
            strict=True,
        ):
            # A key may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
            rows += [
                (path.encode(errors="replace"), json_type, count, created_ts)
                for (path, json_type), count in count_leaves(text.as_py()).items()
            ]
            if len(rows) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows, strict=True)), _LEAF_ARROW_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), _LEAF_ARROW_SCHEMA)
