"""DuckDB SQL fragments shared by the `*_sql` modules.

The reference queries express each job's output as directly as possible, using joins and correlated subqueries where
the job uses a single pass, so that the tests compare two independent implementations.
"""

from isobarn.schemas import (
    ASTRO_FIELDS,
    FORECAST_SCHEMA,
    HOUR_FIELDS,
    LOCATION_FIELDS,
    NUMBER_COLUMNS,
)

OPEN_END_DATE = "DATE '9999-12-31'"
IS_ACTIVE = (
    f"(dw_current_version_ind IS TRUE AND dw_last_effective_dt = {OPEN_END_DATE})"
)
IS_COMPLETE = "(country IS NOT NULL AND region IS NOT NULL AND local_time IS NOT NULL AND time IS NOT NULL)"

NEW_DOCUMENTS = "(SELECT * FROM forecast_landing WHERE metadata_action = 'INSERT')"
NEW_FLAT_ROWS = "(SELECT * FROM forecast_flat WHERE metadata_action = 'INSERT')"
PENDING_FLAT_ROWS = f"(FROM {NEW_FLAT_ROWS} UNION ALL FROM flat_parked)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as DECIMAL(12,2), or return null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DECIMAL(12,2)) END"


def parse_timestamp(text: str) -> str:
    """Parse a yyyy-MM-dd H:mm string as a timestamp, or return null if it is invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):[0-9]{2}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%d %H:%M') END"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from start to end, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def to_utc(local_ts: str, zone: str) -> str:
    """Convert a local timestamp in `zone` to UTC. Ambiguous times use the previous day's offset."""
    default_utc = f"timezone('UTC', timezone({zone}, {local_ts}))"
    prev_offset_utc = f"(timezone('UTC', timezone({zone}, {local_ts} - INTERVAL 1 DAY)) + INTERVAL 1 DAY)"
    return f"CASE WHEN timezone({zone}, timezone('UTC', {prev_offset_utc})) = {local_ts} THEN {prev_offset_utc} ELSE {default_utc} END"


def to_pacific_date(utc_ts: str) -> str:
    """Convert a UTC timestamp to a date in America/Los_Angeles."""
    return f"timezone('America/Los_Angeles', timezone('UTC', {utc_ts}))::DATE"


def extract_json_members(value: str, path: str = "$") -> str:
    """Extract a JSON array's elements or an object's values as a list."""
    return f"list_concat(json_extract({value}, '{path}[*]'), json_extract({value}, '{path}.*'))"


def extract_json_string(value: str, path: str) -> str:
    """Extract the JSON string at `path`, or return null if the value is missing or not a string."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


def extract_json_text(value: str, path: str) -> str:
    """Extract the JSON value at `path`, of any type, as text in the flat table's format."""
    text = f"json_extract_string({value}, '{path}')"
    return rf"CASE WHEN json_type({value}, '{path}') = 'DOUBLE' THEN regexp_replace({text}, '\.0$', '') ELSE {text} END"


def with_json_validity(rows: str, text_col: str) -> str:
    """Add a `sound` column that is true when `text_col` is a single JSON value with no duplicate object keys."""
    return f"""(
        WITH candidates AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {rows}
        ), repeating AS (
            SELECT row_id
            FROM (SELECT row_id, {text_col} AS content FROM candidates WHERE json_valid({text_col})), json_tree(content)
            GROUP BY row_id, parent, key HAVING count(*) > 1
        )
        SELECT * EXCLUDE (row_id), json_valid({text_col}) AND row_id NOT IN (FROM repeating) AS sound FROM candidates
    )"""


INVALID_NUMBER_COUNT = " + ".join(
    f"({name} IS NOT NULL AND {parse_decimal(name)} IS NULL)::INT"
    for name in NUMBER_COLUMNS
)
IS_UNCONVERTIBLE = f"({parse_timestamp('time')} IS NULL OR {INVALID_NUMBER_COUNT} > 0)"

_CONVERSIONS = {
    "forecast_date": f"({parse_timestamp('flat.time')})::DATE",
    "time": parse_timestamp("flat.time"),
    **{name: parse_decimal(f"flat.{name}") for name in NUMBER_COLUMNS},
}
TYPED_COLUMNS = ", ".join(
    f"{_CONVERSIONS.get(name, f'flat.{name}')} AS {name}" for name in FORECAST_SCHEMA
)
"""Select list that builds the history's forecast columns from a table of flat rows aliased as `flat`."""


def split_file_records(files: str) -> str:
    """Split files into records (doc_no, text, sound): the whole body if it is valid JSON, else its non-blank lines."""
    lines = r"list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^ \t\r]'))"
    record_lists = f"""(
        SELECT * EXCLUDE (body, sound), if(sound, [body], {lines}) AS texts FROM {with_json_validity(files, "body")}
    )"""
    numbered_records = f"""(
        SELECT * EXCLUDE (texts), generate_subscripts(texts, 1)::INT AS doc_no, unnest(texts) AS text FROM {record_lists}
    )"""
    return with_json_validity(numbered_records, "text")


def parse_file_documents(files: str) -> str:
    """Return the documents (doc_no, src_json, local_time) of fully valid files. Expects one file per filename."""
    return f"""(
        SELECT * EXCLUDE (text, sound), text AS src_json,
            {extract_json_string("if(sound, text, NULL)", "$.location.localtime")} AS local_time
        FROM {split_file_records(files)}
        QUALIFY bool_and(sound) OVER (PARTITION BY filename)
    )"""


def flatten_documents(documents: str, *, by_day: bool = False) -> str:
    """Flatten documents to the flat columns and created_ts by left-joining locations to their days and hours."""
    columns = [
        *(
            f"{extract_json_text('place', f'$.{key}')} AS {name}"
            for name, key in LOCATION_FIELDS.items()
        ),
        *(
            f"{extract_json_text('astro', f'$.{name}')} AS {name}"
            for name in ASTRO_FIELDS
        ),
        *(
            f"{extract_json_text('one_hour', f'$.{name}')} AS {name}"
            for name in HOUR_FIELDS
        ),
    ]
    return f"""(
        WITH located AS MATERIALIZED (
            SELECT row_number() OVER () AS doc_id, filename, created_ts, json_extract(src_json, '$.location') AS place,
                {extract_json_members("src_json", "$.forecast.forecastday")} AS day_list
            FROM {documents} WHERE json_type(src_json, '$.location') IS NOT NULL
        ), day_rows AS (
            SELECT doc_id, generate_subscripts(day_list, 1) AS day_no, unnest(day_list) AS one_day FROM located
        ), astro_rows AS (
            SELECT doc_id, day_no, json_extract(one_day, '$.astro') AS astro FROM day_rows
        ), hour_rows AS (
            SELECT doc_id, day_no, unnest({extract_json_members("one_day", "$.hour")}) AS one_hour FROM day_rows
        )
        SELECT filename, 'Weather API' AS source, {", ".join(columns)}, created_ts
        FROM located LEFT JOIN astro_rows USING (doc_id) LEFT JOIN hour_rows USING (doc_id{", day_no" * by_day})
    )"""


def schedule_pending_rows() -> str:
    """Return the pending flat rows with is_new and run_ts, the first daily run that processes them."""
    scheduled_ts = to_utc(
        f"({to_pacific_date('dw_createts')} + later + TIME '01:20')",
        "'America/Los_Angeles'",
    )
    return f"""(
        WITH due_times AS (
            SELECT dw_createts, {scheduled_ts} AS due
            FROM (SELECT DISTINCT dw_createts FROM forecast_flat), (VALUES (0), (1)) t(later)
        ), taken AS (
            SELECT *, true AS is_new, (SELECT min(due) FROM due_times d
                WHERE d.dw_createts = n.dw_createts AND due >= n.dw_createts) AS run_ts
            FROM {NEW_FLAT_ROWS} n
        )
        FROM taken
        UNION ALL
        SELECT *, false, (SELECT min(run_ts) FROM taken) FROM flat_parked WHERE EXISTS (FROM taken)
    )"""


def filter_unblocked_rows(run_rows: str) -> str:
    """Keep complete rows from the runs before the first run with a complete row that fails type conversion."""
    return f"""(
        WITH complete AS MATERIALIZED (FROM {run_rows} WHERE {IS_COMPLETE})
        FROM complete WHERE run_ts < ALL (SELECT run_ts FROM complete WHERE {IS_UNCONVERTIBLE})
    )"""


def merge_history(run_rows: str, *, from_empty: bool = False) -> str:
    """Merge flat rows into the SCD Type 2 history, loading each in the run given by its run_ts."""
    existing_history_union = f"""
        UNION ALL BY NAME
        SELECT *, CASE WHEN {IS_ACTIVE} THEN
            (SELECT min(run_ts) FROM loads l WHERE l.country = h.country AND l.region = h.region) END AS closed_ts
        FROM forecast_history h"""
    return f"""(
        WITH loaded AS MATERIALIZED (FROM {run_rows}
        ), loads AS (SELECT DISTINCT country, region, run_ts FROM loaded
        ), every_row AS (
            SELECT {TYPED_COLUMNS}, run_ts AS dw_create_ts, NULL::TIMESTAMP AS dw_last_update_ts,
                run_ts::DATE AS dw_first_effective_dt, {OPEN_END_DATE} AS dw_last_effective_dt,
                filename AS dw_source_create_nm, false AS dw_logical_delete_ind, true AS dw_current_version_ind,
                (SELECT min(l.run_ts) FROM loads l
                 WHERE l.country = flat.country AND l.region = flat.region AND l.run_ts > flat.run_ts) AS closed_ts
            FROM loaded flat {"" if from_empty else existing_history_union}
        )
        SELECT * EXCLUDE (closed_ts) FROM every_row WHERE closed_ts IS NULL
        UNION ALL
        SELECT * EXCLUDE (closed_ts) REPLACE (closed_ts AS dw_last_update_ts, closed_ts::DATE AS dw_last_effective_dt,
            true AS dw_logical_delete_ind, false AS dw_current_version_ind)
        FROM every_row WHERE closed_ts IS NOT NULL
    )"""


def roll_back_history(history: str, cutoff: str) -> str:
    """Return the history as of just before `cutoff`."""
    return f"""(
        WITH remaining AS (FROM {history} WHERE dw_create_ts < TIMESTAMP '{cutoff}')
        FROM remaining WHERE dw_last_update_ts IS NULL OR dw_last_update_ts < TIMESTAMP '{cutoff}'
        UNION ALL
        SELECT * REPLACE (NULL AS dw_last_update_ts, {OPEN_END_DATE} AS dw_last_effective_dt,
            false AS dw_logical_delete_ind, true AS dw_current_version_ind)
        FROM remaining WHERE dw_last_update_ts >= TIMESTAMP '{cutoff}'
    )"""


def build_daily_history(documents: str) -> str:
    """Build the history from scratch with one strict run at the end of each created_ts day."""
    run_rows = f"(SELECT *, created_ts::DATE + TIME '23:59:59.999999' AS run_ts FROM {flatten_documents(documents)})"
    return merge_history(filter_unblocked_rows(run_rows), from_empty=True)
