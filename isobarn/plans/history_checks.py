"""Read-only data quality checks on the history table: key uniqueness, SCD Type 2 integrity and value plausibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from isobarn.functions import exprs
from isobarn.functions.conversion import to_epoch
from isobarn.functions.measures import PLAUSIBLE_RANGES, UNIT_PAIRS, is_plausible
from isobarn.functions.spelling import normalize_text
from isobarn.operators.versions import IS_ACTIVE, OPEN_END_DATE
from isobarn.schemas import DECLARED_KEY, LOCATION_KEY, POINT_HOUR_KEY, VERSION_KEY
from isobarn.sources.tables import Tables, read_table

# Maps each row-level rule to a SQL predicate that is true when the rule is violated.
_ROW_RULES = {
    "required_null": " OR ".join(f"{name} IS NULL" for name in (*DECLARED_KEY, "time")),
    "flag_null": "dw_current_version_ind IS NULL OR dw_logical_delete_ind IS NULL",
    "open_not_current": f"dw_last_effective_dt = {OPEN_END_DATE} AND NOT dw_current_version_ind",
    "closed_but_current": f"NOT dw_last_effective_dt <=> {OPEN_END_DATE} AND dw_current_version_ind",
    "ends_before_start": "dw_last_effective_dt < dw_first_effective_dt",
}


def primary_key_duplicates(spark: SparkSession, data: Tables) -> DataFrame:
    """Report duplicates of the declared primary key; `surplus_rows` counts rows beyond one per distinct hour."""
    return (
        read_table(spark, data, "forecast_history")
        .groupBy(*DECLARED_KEY)
        .agg(
            *exprs(
                "count(*) AS key_rows",
                "count(DISTINCT time) AS distinct_hours",
                "count(DISTINCT dw_source_create_nm) AS files",
            )
        )
        .filter("key_rows > 1")
        .selectExpr("*", "key_rows - distinct_hours AS surplus_rows")
    )


def history_integrity_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the rows and locations that violate each rule on required columns, effective dates and flags.

    A 'missed_close' is a row that is still active after a later load of its location. The count is the location's
    active rows minus those in its latest version, so the audit needs a single scan and no join.
    """
    rule_names = (*_ROW_RULES, "missed_close")
    location_violations_df = (
        read_table(spark, data, "forecast_history")
        .groupBy(*VERSION_KEY)
        .agg(
            *exprs(
                *(
                    f"count_if({predicate}) AS {name}"
                    for name, predicate in {**_ROW_RULES, "active": IS_ACTIVE}.items()
                )
            )
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in _ROW_RULES),
                "sum(active) - max_by(active, dw_create_ts) AS missed_close",
            )
        )
    )
    totals_sql = ", ".join(
        f"struct('{name}' AS rule_name, coalesce(sum({name}), 0) AS bad_rows, count_if({name} > 0) AS bad_locations)"
        for name in rule_names
    )
    return location_violations_df.selectExpr(
        f"array({totals_sql}) AS totals"
    ).selectExpr("inline_outer(totals)")


def incomplete_forecast_days(spark: SparkSession, data: Tables) -> DataFrame:
    """Find loaded files with fewer than 24 hours in a forecast day, and list the missing hours."""
    return (
        read_table(spark, data, "forecast_history")
        .groupBy("dw_source_create_nm", "dw_create_ts", "forecast_date")
        .agg(*exprs("bit_or(shiftleft(1, hour(time))) AS hour_bits"))
        .filter("bit_count(hour_bits) < 24")
        .selectExpr(
            "* EXCEPT (hour_bits)",
            "bit_count(hour_bits) AS present_hours",
            "filter(sequence(0, 23), number -> getbit(hour_bits, number) = 0) AS missing_hours",
        )
    )


def repeated_active_hours(spark: SparkSession, data: Tables) -> DataFrame:
    """Find duplicate active rows per point and hour, caused by a load with multiple files or a multi-day document."""
    return (
        read_table(spark, data, "forecast_history")
        .filter(IS_ACTIVE)
        .groupBy(*POINT_HOUR_KEY)
        .agg(
            *exprs(
                "count(*) AS active_rows",
                "count(DISTINCT dw_source_create_nm) AS files",
                "min(temp_c) AS min_temp_c",
                "max(temp_c) AS max_temp_c",
            )
        )
        .filter("active_rows > 1")
    )


def stale_active_locations(spark: SparkSession, data: Tables) -> DataFrame:
    """Find locations whose active forecast predates the latest load date; without new data, rows never expire."""
    history_df = read_table(spark, data, "forecast_history")
    latest_load_date = history_df.selectExpr("max(dw_first_effective_dt)").scalar()
    return (
        history_df.filter(IS_ACTIVE)
        .groupBy(*LOCATION_KEY)
        .agg(
            *exprs(
                "max(forecast_date) AS last_forecast_date",
                "max(dw_create_ts) AS last_loaded",
                "count(*) AS active_rows",
            )
        )
        .withColumn("days_stale", datediff(latest_load_date, "last_forecast_date"))
        .filter("days_stale > 0")
        .selectExpr(
            *LOCATION_KEY,
            "last_forecast_date",
            "days_stale",
            "last_loaded",
            "active_rows",
        )
    )


def late_file_takeovers(spark: SparkSession, data: Tables) -> DataFrame:
    """Find loads in which late-arriving files superseded a more recently fetched forecast.

    A load's fetch time is its maximum parseable `localtime_epoch`. The window processes one row per location and load.
    """
    load_window = "OVER (PARTITION BY country, region ORDER BY dw_create_ts)"
    return (
        read_table(spark, data, "forecast_history")
        .groupBy(*VERSION_KEY)
        .agg(*exprs(f"max({to_epoch('localtime_epoch')}) AS fetched_epoch"))
        .filter("fetched_epoch IS NOT NULL")
        .selectExpr(
            "*",
            f"lag(dw_create_ts) {load_window} AS previous_create_ts",
            f"lag(fetched_epoch) {load_window} AS previous_epoch",
        )
        .filter("fetched_epoch < previous_epoch")
        .selectExpr("*", "previous_epoch - fetched_epoch AS seconds_older")
    )


def location_spelling_variants(spark: SparkSession, data: Tables) -> DataFrame:
    """Find locations stored under multiple spellings, which the exact-match merge versions as separate keys.

    Names are normalized after aggregation, so the Python UDF processes each spelling rather than every history row.
    """
    return (
        read_table(spark, data, "forecast_history")
        .groupBy(*LOCATION_KEY)
        .agg(
            *exprs("count(*) AS history_rows", f"count_if({IS_ACTIVE}) AS active_rows")
        )
        .withColumns({f"normal_{name}": normalize_text(name) for name in LOCATION_KEY})
        .selectExpr(
            *LOCATION_KEY,
            "normal_country",
            "normal_region",
            "count(*) OVER (PARTITION BY normal_country, normal_region) AS spellings",
            "history_rows",
            "active_rows",
        )
        .filter("spellings > 1")
    )


def unit_pair_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Report mismatches between metric and imperial columns by file and measure."""
    counts_sql = ", ".join(
        f"""struct('{measure}' AS measure, count({pair.converted}, {pair.base}) AS compared_rows,
            count_if({pair.mismatch}) AS mismatched_rows)"""
        for measure, pair in UNIT_PAIRS.items()
    )
    return (
        read_table(spark, data, "forecast_history")
        .groupBy("dw_source_create_nm")
        .agg(*exprs(f"array({counts_sql}) AS counts"))
        .selectExpr("dw_source_create_nm", "inline_outer(counts)")
        .filter("mismatched_rows > 0")
    )


def implausible_measures(spark: SparkSession, data: Tables) -> DataFrame:
    """List values that were cast successfully but are out of range, such as sentinels and percentages above 100."""
    invalid_values_sql = ", ".join(
        f"'{name}', if({is_plausible(name)}, NULL, {name})" for name in PLAUSIBLE_RANGES
    )
    return (
        read_table(spark, data, "forecast_history")
        .filter(f"NOT {is_plausible(*PLAUSIBLE_RANGES)}")
        .selectExpr(
            *LOCATION_KEY,
            "time",
            "dw_create_ts",
            "dw_source_create_nm",
            f"explode(map({invalid_values_sql})) AS (column_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
    )
