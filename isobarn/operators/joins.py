"""Joins between a large DataFrame and a narrow one whose size grows with it.

The size of the narrow side is estimated first. Up to `spark.isobarn.broadcastLimitBytes` it is broadcast to avoid
shuffling the large side; above that limit the large side is shuffled once, into balanced partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from isobarn.functions import exprs
from isobarn.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.isobarn.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20

# Hash table overhead per row and per column, excluding string contents.
_ROW_BYTES = 48
_COLUMN_BYTES = 24

_ID_RANGES = 32


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `lookup_df`, which has one row per join key, onto `df` using null-safe equality.

    The lookup is read twice, so it should be checkpointed or stored. If it is too large to broadcast, each skewed key
    (one with more rows than the average shuffle partition) is salted across as many partitions as it needs.
    """
    if lookup_df.selectExpr(_estimate_size_bytes(lookup_df)).first()[
        0
    ] <= _get_broadcast_limit(df):
        return _null_safe_left_join(df, broadcast(lookup_df), keys)

    key_hash = f"xxhash64({', '.join(keys)})"
    salt_factors_df = broadcast(_compute_salt_factors(df, key_hash))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.join(
            salt_factors_df, expr(f"{key_hash} = hot_hash"), "left"
        )
        return joined_df.selectExpr("* EXCEPT (hot_hash, ways)", f"{salt_expr} AS salt")

    # Salt by input partition ID so that duplicate rows are spread out too and task retries produce the same salt.
    left_df = add_salt(df, "pmod(spark_partition_id(), coalesce(ways, 1))")
    right_df = add_salt(lookup_df, "explode(sequence(0, coalesce(ways, 1) - 1))")
    return _null_safe_left_join(left_df, right_df.hint("merge"), [*keys, "salt"]).drop(
        "salt"
    )


def fetch_by_id(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Inner-join `df` with `ids_df` on an integer `key` that is unique in both.

    This lets callers select rows by their small columns and read the payloads last. IDs mostly increase over time, so
    filtering on the requested ID ranges also enables file skipping, even if a few IDs arrive late.
    """
    ids_df = checkpoint(ids_df)
    bounds = exprs(f"min({key})", f"max({key})")
    size_bytes, count, min_id, max_id = ids_df.agg(
        *exprs(_estimate_size_bytes(ids_df), "count(*)"), *bounds
    ).first()
    id_ranges = [] if min_id is None else [(min_id, max_id)]
    if id_ranges and max_id - min_id > _ID_RANGES * count:
        bucket_expr = f"{key} DIV {(max_id - min_id) // _ID_RANGES}L AS cell"
        id_ranges = (
            ids_df.groupBy(expr(bucket_expr)).agg(*bounds).drop("cell").collect()
        )
    filtered_df = df.filter(
        " OR ".join(f"{key} BETWEEN {low}L AND {high}L" for low, high in id_ranges)
        or "false"
    )
    return filtered_df.join(ids_df.hint(_choose_join_strategy(size_bytes, df)), key)


def semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose join key appears in `lookup_df`. The lookup is read twice."""
    keys_df = lookup_df.select(key)
    return df.join(
        keys_df.hint(
            _choose_join_strategy(
                keys_df.selectExpr(_estimate_size_bytes(keys_df)).first()[0], df
            )
        ),
        key,
        "left_semi",
    )


def _choose_join_strategy(size_bytes: int, df: DataFrame) -> str:
    return "broadcast" if size_bytes <= _get_broadcast_limit(df) else "shuffle_hash"


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), "left"
    ).drop(*key_aliases.values())


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_size_bytes(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the size of `df` as a hash table, in bytes."""
    columns = df.dtypes
    # Each key is stored twice: as the hash key and in the row.
    string_sizes = [
        f"2L * coalesce(octet_length({name}), 0)"
        for name, dtype in columns
        if dtype == "string"
    ]
    row_bytes = " + ".join(
        [str(_ROW_BYTES + _COLUMN_BYTES * len(columns)), *string_sizes]
    )
    return f"coalesce(sum({row_bytes}), 0)"


def _compute_salt_factors(df: DataFrame, key_hash: str) -> DataFrame:
    """Return the hash (`hot_hash`) and salt factor (`ways`) of each skewed key.

    A skewed key has more rows than the average shuffle partition, so there are fewer such keys than partitions.
    """
    spark = df.sparkSession
    counts_df = checkpoint(df.groupBy(expr(f"{key_hash} AS hot_hash")).count())
    total_rows = counts_df.selectExpr("coalesce(sum(count), 1)").first()[0]
    threshold = math.ceil(
        total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    skewed_df = counts_df.filter(f"count > {threshold}").selectExpr(
        "hot_hash", f"CAST(ceil(count / {threshold}) AS INT) AS ways"
    )
    return spark.createDataFrame(skewed_df.toArrow())
