"""Forecast document fields and the table schema of each layer."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

DECIMAL = "DECIMAL(12,2)"
TIMESTAMP = "TIMESTAMP_NTZ"

# The value of the flat table's `source` column.
SOURCE_NAME = "Weather API"

# Flat column -> key in a document's `location` object.
LOCATION_FIELDS = {
    "country": "country",
    "region": "region",
    "latitude": "lat",
    "longitude": "lon",
    "local_time": "localtime",
    "localtime_epoch": "localtime_epoch",
    "timezone_id": "tz_id",
}

# Keys of a forecast day's `astro` object; the flat columns have the same names.
ASTRO_FIELDS = (
    "is_moon_up",
    "is_sun_up",
    "moon_illumination",
    "moon_phase",
    "moonrise",
    "moonset",
    "sunrise",
    "sunset",
)

# Keys of each element in a forecast day's `hour` array; the flat columns have the same names.
HOUR_FIELDS = (
    "chance_of_rain",
    "chance_of_snow",
    "cloud",
    "dewpoint_c",
    "dewpoint_f",
    "feelslike_c",
    "feelslike_f",
    "gust_kph",
    "gust_mph",
    "heatindex_c",
    "heatindex_f",
    "humidity",
    "is_day",
    "precip_in",
    "precip_mm",
    "pressure_in",
    "pressure_mb",
    "temp_c",
    "temp_f",
    "time",
    "time_epoch",
    "uv",
    "vis_km",
    "vis_miles",
    "will_it_rain",
    "will_it_snow",
    "wind_degree",
    "wind_dir",
    "wind_kph",
    "wind_mph",
    "windchill_c",
    "windchill_f",
)

EXTRACTED_COLUMNS = (*LOCATION_FIELDS, *ASTRO_FIELDS, *HOUR_FIELDS)

# Extracted columns that are not cast to decimal.
TEXT_COLUMNS = (
    "country",
    "region",
    "local_time",
    "localtime_epoch",
    "timezone_id",
    "moon_phase",
    "moonrise",
    "moonset",
    "sunrise",
    "sunset",
    "time",
    "time_epoch",
    "wind_dir",
)
NUMBER_COLUMNS = tuple(name for name in EXTRACTED_COLUMNS if name not in TEXT_COLUMNS)

# A flat row is loaded into the history table only if all of these columns are populated.
REQUIRED_COLUMNS = ("country", "region", "local_time", "time")

# Location is the history table's business key; each location has one or more forecast points.
LOCATION_KEY = ("country", "region")
POINT_KEY = (*LOCATION_KEY, "latitude", "longitude")
POINT_HOUR_KEY = (*POINT_KEY, "time")
VERSION_KEY = (*LOCATION_KEY, "dw_create_ts")

# The history table's declared primary key. It omits the hour, so it is informational and never enforced.
DECLARED_KEY = (
    *LOCATION_KEY,
    "forecast_date",
    "dw_first_effective_dt",
    "dw_last_effective_dt",
)

LANDING_SCHEMA: Schema = {
    "filename": "STRING",
    "src_json": "STRING",
    "created_ts": TIMESTAMP,
}

FLAT_SCHEMA: Schema = {
    "filename": "STRING",
    "source": "STRING",
    **dict.fromkeys(EXTRACTED_COLUMNS, "STRING"),
    "dw_createts": TIMESTAMP,
}

FORECAST_SCHEMA: Schema = {
    "country": "STRING",
    "region": "STRING",
    "forecast_date": "DATE",
    "time": TIMESTAMP,
    **{
        name: DECIMAL if name in NUMBER_COLUMNS else "STRING"
        for name in EXTRACTED_COLUMNS
        if name not in REQUIRED_COLUMNS
    },
}

HISTORY_SCHEMA: Schema = {
    **FORECAST_SCHEMA,
    "dw_create_ts": TIMESTAMP,
    "dw_last_update_ts": TIMESTAMP,
    "dw_first_effective_dt": "DATE",
    "dw_last_effective_dt": "DATE",
    "dw_source_create_nm": "STRING",
    "dw_logical_delete_ind": "BOOLEAN",
    "dw_current_version_ind": "BOOLEAN",
}

TASK_RUNS_SCHEMA: Schema = {
    "run_id": "BIGINT",
    "task_name": "STRING",
    "feed_name": "STRING",
    "scheduled_ts": TIMESTAMP,
    "started_ts": TIMESTAMP,
    "completed_ts": TIMESTAMP,
    "run_state": "STRING",
    "error_message": "STRING",
}

_ACTION_SCHEMA: Schema = {"metadata_action": "STRING"}

INPUT_TABLES: Mapping[str, Schema] = {
    "api_responses": {
        "call_id": "BIGINT",
        "called_ts": TIMESTAMP,
        "place": "STRING",
        "http_status": "INT",
        "body": "STRING",
        "error_text": "STRING",
    },
    "stage_files": {
        "put_id": "BIGINT",
        "filename": "STRING",
        "put_ts": TIMESTAMP,
        "body": "STRING",
    },
    "stage_archives": {
        "archive_id": "BIGINT",
        "filename": "STRING",
        "put_ts": TIMESTAMP,
        "body": "BINARY",
    },
    "file_notices": {
        "notice_id": "BIGINT",
        "put_id": "BIGINT",
        "filename": "STRING",
        "event_name": "STRING",
        "sent_ts": TIMESTAMP,
    },
    "forecast_landing": {**LANDING_SCHEMA, **_ACTION_SCHEMA},
    "landing_parked": {**LANDING_SCHEMA, **_ACTION_SCHEMA},
    "forecast_flat": {**FLAT_SCHEMA, **_ACTION_SCHEMA},
    "flat_parked": {**FLAT_SCHEMA, **_ACTION_SCHEMA},
    "forecast_history": HISTORY_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
