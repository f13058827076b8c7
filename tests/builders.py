"""Builders for small test rows and tables. All locations and values are synthetic."""

import json
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from isobarn.schemas import (
    DECIMAL,
    FLAT_SCHEMA,
    INPUT_TABLES,
    LANDING_SCHEMA,
    TIMESTAMP,
    to_ddl,
)

OPEN_END_DATE = date(9999, 12, 31)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    DECIMAL: pa.decimal128(12, 2),
}
_PARSERS = {
    TIMESTAMP: datetime.fromisoformat,
    "DATE": date.fromisoformat,
    DECIMAL: Decimal,
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts. Missing columns are null; timestamps, dates and decimals may be strings."""

    def parse_value(row, name):
        value = row.get(name)
        parser = _PARSERS.get(schema[name])
        return parser(str(value)) if parser and value is not None else value

    assert all(set(row) <= {*schema, "metadata_action"} for row in rows)
    return pa.table(
        {
            name: pa.array(
                [parse_value(row, name) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in schema.items()
        }
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts. `schema` may also be the name of an input table."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def add_file(data_dir, table, rows):
    """Atomically add a Parquet file to a table's directory, so that a running stream never reads a partial file."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(INPUT_TABLES[table], rows), path / "_draft")
    (path / "_draft").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def hour(time="2024-03-29 0:00", **fields):
    return {"time": time, "temp_c": 10.5, **fields}


def make_day(*hours, sunrise="06:00 AM", **fields):
    return {
        "date": "2024-03-29",
        "astro": {"sunrise": sunrise},
        "hour": list(hours or [hour()]),
        **fields,
    }


def make_document(*days, region="North", current=None, **place):
    """Build a forecast document as a JSON string."""
    location = {
        "country": "Aland",
        "region": region,
        "lat": 1.5,
        "lon": 2,
        "localtime": "2024-03-28 9:00",
        **place,
    }
    sections = {
        "location": location,
        "current": current or {},
        "forecast": {"forecastday": list(days or [make_day()])},
    }
    return json.dumps(sections)


def landed(
    src_json, filename="a.json", created_ts="2024-03-28 07:00", metadata_action="INSERT"
):
    return {
        "filename": filename,
        "src_json": src_json,
        "created_ts": created_ts,
        "metadata_action": metadata_action,
    }


def flat_row(region="North", loaded="2024-03-28 08:00", **columns):
    return {
        "filename": "a.json",
        "source": "Weather API",
        "country": "Aland",
        "region": region,
        "latitude": "1.5",
        "longitude": "2",
        "local_time": "2024-03-28 9:00",
        "time": "2024-03-29 0:00",
        "temp_c": "10.5",
        "dw_createts": loaded,
        "metadata_action": "INSERT",
        **columns,
    }


def make_history_row(
    region="North",
    loaded="2024-03-10 08:20",
    closed=None,
    time="2024-03-11 00:00",
    **columns,
):
    return {
        "country": "Aland",
        "region": region,
        "forecast_date": time[:10],
        "time": time,
        "latitude": "1.5",
        "longitude": "2",
        "temp_c": "5",
        "dw_create_ts": loaded,
        "dw_last_update_ts": closed,
        "dw_first_effective_dt": loaded[:10],
        "dw_last_effective_dt": closed[:10] if closed else OPEN_END_DATE,
        "dw_source_create_nm": "old.json",
        "dw_logical_delete_ind": closed is not None,
        "dw_current_version_ind": closed is None,
        **columns,
    }


def make_upload(put_id, filename, body, put_ts="2024-03-28 07:00"):
    return {"put_id": put_id, "filename": filename, "body": body, "put_ts": put_ts}


def make_notice(notice_id, put_id, sent_ts, event_name="created", filename="a.json"):
    event = {"event_name": event_name, "filename": filename}
    return {"notice_id": notice_id, "put_id": put_id, "sent_ts": sent_ts, **event}


def make_api_call(call_id, place, body, called_ts="2024-03-28 07:00", **columns):
    return {
        "call_id": call_id,
        "place": place,
        "body": body,
        "called_ts": called_ts,
        "http_status": 200,
        **columns,
    }


def make_task_run(
    run_id, run_state, scheduled_ts, feed_name="east", task_name="flat_load", **columns
):
    task_key = {"feed_name": feed_name, "task_name": task_name}
    return {
        "run_id": run_id,
        "run_state": run_state,
        "scheduled_ts": scheduled_ts,
        **task_key,
        **columns,
    }


def make_landing_df(spark, *rows):
    return make_df(spark, LANDING_SCHEMA, rows)


def make_flat_df(spark, *rows):
    return make_df(spark, FLAT_SCHEMA, rows)
