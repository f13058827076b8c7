"""Slowly changing dimension (SCD) Type 2 logic for the forecast history.

A version is the set of rows for one location from one load. A load closes every active row of the locations it
contains, whether or not the values changed and whichever hours it covers. Other locations are unaffected, and rows
from the same load never close each other.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isobarn.functions import exprs
from isobarn.functions.times import timestamp
from isobarn.operators.joins import join_lookup
from isobarn.schemas import LOCATION_KEY, TIMESTAMP

# Sentinel end date for a version that is still open.
OPEN_END_DATE = "DATE '9999-12-31'"

IS_ACTIVE = (
    f"(dw_current_version_ind <=> true AND dw_last_effective_dt <=> {OPEN_END_DATE})"
)
"""Whether a row is current and open. Null-safe, so every row matches either this predicate or its negation."""

_OPEN_STATE = {
    "dw_last_update_ts": f"CAST(NULL AS {TIMESTAMP})",
    "dw_last_effective_dt": OPEN_END_DATE,
    "dw_current_version_ind": "true",
    "dw_logical_delete_ind": "false",
}
_CLOSED_STATE = {
    "dw_last_update_ts": "closed_ts",
    "dw_last_effective_dt": "CAST(closed_ts AS DATE)",
    "dw_current_version_ind": "false",
    "dw_logical_delete_ind": "true",
}
STATE_COLUMNS = tuple(_OPEN_STATE)


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the rows in effect at the end of `day`, by effective dates only. Rows closed on that day are excluded."""
    return history.filter(
        f"dw_first_effective_dt <= DATE '{day}' AND dw_last_effective_dt > DATE '{day}'"
    )


def open_versions(rows: DataFrame) -> DataFrame:
    """Replace `run_ts` with the SCD metadata columns of a version that opens at that time."""
    return rows.selectExpr(
        "* EXCEPT (run_ts)",
        "run_ts AS dw_create_ts",
        "CAST(run_ts AS DATE) AS dw_first_effective_dt",
        *(f"{value} AS {name}" for name, value in _OPEN_STATE.items()),
    )


def apply_loads(
    existing_rows: DataFrame,
    new_rows: DataFrame,
    versions: DataFrame | None = None,
    keys: Sequence[str] = LOCATION_KEY,
) -> DataFrame:
    """Merge the loads in `new_rows` into `existing_rows` in dw_create_ts order, closing superseded versions.

    All loads are applied in a single pass. Close times are derived from `versions`, the distinct keys and load times
    of `new_rows` (pass it if already computed). The only window runs over `versions`, with one row per key and load.
    """
    if versions is None:
        versions = new_rows.select(*keys, "dw_create_ts").distinct()
    close_times = versions.selectExpr(
        *keys,
        f"lag(dw_create_ts) OVER (PARTITION BY {', '.join(keys)} ORDER BY dw_create_ts) AS load_ts",
        "dw_create_ts AS closed_ts",
    )
    # On both sides of the join, a null load_ts means "before all of these loads".
    all_rows = existing_rows.selectExpr(
        "*", f"CAST(NULL AS {TIMESTAMP}) AS load_ts"
    ).unionByName(new_rows.selectExpr("*", "dw_create_ts AS load_ts"))
    joined = join_lookup(all_rows, close_times, [*keys, "load_ts"])
    return _set_state(
        joined, f"closed_ts IS NOT NULL AND {IS_ACTIVE}", _CLOSED_STATE
    ).drop("load_ts", "closed_ts")


def roll_back_history(history: DataFrame, cut: datetime) -> DataFrame:
    """Return the history as of just before `cut`, dropping rows added since and reopening rows closed since."""
    before_cutoff = history.filter(f"dw_create_ts < {timestamp(cut)}")
    return _set_state(
        before_cutoff, f"dw_last_update_ts >= {timestamp(cut)}", _OPEN_STATE
    )


def get_rows_added_since(history: DataFrame, cut: datetime) -> DataFrame:
    """Return the rows that `roll_back_history` removes, reset to their initial open state."""
    return _set_state(
        history.filter(f"dw_create_ts >= {timestamp(cut)}"), "true", _OPEN_STATE
    )


def count_stored_states(
    history: DataFrame, keys: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Return the row `count` per version and combination of end dates and flags."""
    return history.groupBy(*keys, "dw_create_ts", *STATE_COLUMNS).count()


def compute_expected_states(
    stored_states: DataFrame, keys: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Derive the expected end dates and flags from the load order, for each version from `count_stored_states`.

    `version_rows` counts the version's rows and `repaired_rows` those that differ from the expected state.
    """
    version_key = [*keys, "dw_create_ts"]
    closed_ts_expr = f"lead(dw_create_ts) OVER (PARTITION BY {', '.join(keys)} ORDER BY dw_create_ts) AS closed_ts"
    close_times = (
        stored_states.select(*version_key).distinct().selectExpr("*", closed_ts_expr)
    )
    expected = {
        name: f"if(closed_ts IS NULL, {_OPEN_STATE[name]}, {_CLOSED_STATE[name]})"
        for name in STATE_COLUMNS
    }
    matches_expected = " AND ".join(
        f"{name} <=> {value}" for name, value in expected.items()
    )
    return (
        stored_states.join(close_times, version_key)
        .groupBy(*version_key, "closed_ts")
        .agg(
            *exprs(
                "sum(count) AS version_rows",
                f"sum(if({matches_expected}, 0, count)) AS repaired_rows",
            )
        )
        .selectExpr(
            *version_key,
            *(f"{value} AS {name}" for name, value in expected.items()),
            "version_rows",
            "repaired_rows",
        )
    )


def repair(
    history: DataFrame, expected_states: DataFrame, keys: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Apply the end dates and flags from `compute_expected_states`. Only inconsistent versions are looked up."""
    version_key = [*keys, "dw_create_ts"]
    expected_cols = {name: f"right_{name}" for name in STATE_COLUMNS}
    corrections = (
        expected_states.filter("repaired_rows > 0")
        .select(*version_key, *STATE_COLUMNS)
        .withColumnsRenamed(expected_cols)
    )
    joined = join_lookup(history, corrections, version_key)
    return _set_state(
        joined, "right_dw_last_effective_dt IS NOT NULL", expected_cols
    ).drop(*expected_cols.values())


def _set_state(rows: DataFrame, condition: str, state: Mapping[str, str]) -> DataFrame:
    return rows.withColumns(
        {
            name: expr(f"if({condition}, {value}, {name})")
            for name, value in state.items()
        }
    )
