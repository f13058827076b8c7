"""The first transformation stage: load landed documents into the all-string flat table."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.operators.flatten import flatten, parse_with_fallback
from isobarn.sources.changes import read_input_changes
from isobarn.sources.tables import (
    Tables,
    read_landed_documents,
    read_new_flat_rows,
    table_path,
)
from isobarn.warehouse import Warehouse


def load_flat_table(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten new and parked landing documents into the flat table, one row per forecast hour, and return the table.

    On failure, no rows are added, the whole batch is parked for retry, and the raised error names the failed step.
    """
    flat_table = Warehouse(spark, warehouse).flat
    flat_table.adopt(table_path(data, "landing_parked"))
    flat_table.load(
        read_input_changes(data, "forecast_landing", flat_table.snapshot, spread=True)
    )
    return flat_table.rows()


def flatten_by_day(spark: SparkSession, data: Tables) -> DataFrame:
    """Flatten landed documents, pairing each hour with its own day's astronomy data to avoid multi-day fan-out."""
    return flatten(
        parse_with_fallback(read_landed_documents(spark, data), for_text=True), "day"
    )


def widen_flat_table(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten landed documents with schema evolution, adding a string column for each new hour field.

    Returns the existing flat rows, which are not rewritten and are null in the added columns, followed by the new rows.
    Nested values are kept as JSON strings. Loads without `widen` store any further new fields in `other_hour_fields`.
    """
    flat_table = Warehouse(spark, warehouse).flat
    flat_table.load(
        read_input_changes(data, "forecast_landing", flat_table.snapshot, spread=True),
        widen=True,
    )
    return read_new_flat_rows(spark, data).unionByName(
        flat_table.wide_rows(), allowMissingColumns=True
    )
