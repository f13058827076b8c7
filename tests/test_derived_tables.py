"""Test the hourly tables, work tables and exports derived from the flat and history tables."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from isobarn.operators.conform import convert_validated
from isobarn.operators.flatten import flatten
from isobarn.operators.versions import IS_ACTIVE
from isobarn.plans import flat_checks, history_loads, history_loads_sql
from isobarn.schemas import FLAT_SCHEMA, HISTORY_SCHEMA, HOUR_FIELDS, POINT_KEY
from isobarn.sources.changes import Changes
from isobarn.sources.tables import read_new_flat_rows, read_table
from tests.builders import make_flat_df, flat_row, make_df, make_history_row
from tests.compare import assert_same_rows, run_sql, values


def test_upsert_rewrites_only_affected_week_partitions(spark, store):
    table = store.latest_hours
    table.upsert(
        Changes(make_flat_df(spark, flat_row())),
        history=make_df(spark, HISTORY_SCHEMA, [make_history_row()]),
    )
    earlier_week = table.snapshot.parts("rewritten")[0]
    updates_df = make_flat_df(
        spark,
        flat_row(temp_c="1", loaded="2024-03-27 08:00"),
        flat_row(time="2024-03-30 0:00"),
    )

    table.upsert(Changes(updates_df))

    assert table.snapshot.parts("untouched") == [earlier_week]
    assert values(table.rows(), "day(time)", "int(temp_c)", "outcome") == [
        (11, 5, "kept"),
        (29, 1, "updated"),
        (30, 10, "inserted"),
    ]
    before_df = table.rows().drop("outcome")
    table.upsert(Changes(updates_df))
    assert_same_rows(table.rows().drop("outcome"), before_df)


def test_changed_hours_merge_is_order_independent_and_idempotent(
    spark, awkward_data, store
):
    flat_df = read_new_flat_rows(spark, awkward_data)
    for bucket in (2, 0, 1, 0):
        store.changed_hours.merge(
            Changes(flat_df.filter(f"pmod(hash(dw_createts, filename), 3) = {bucket}"))
        )
    assert_same_rows(
        store.changed_hours.rows(),
        run_sql(awkward_data, history_loads_sql.MERGE_CHANGED_HOURS),
    )


def test_typed_batch_is_written_in_sort_order(spark, sample_data):
    files = sorted(flat_checks.typed_forecast_batch(spark, sample_data).inputFiles())
    sort_keys = [
        ("country", "ascending"),
        ("region", "ascending"),
        ("forecast_date", "ascending"),
        ("time", "descending"),
    ]
    table = pa.concat_tables(
        pq.read_table(urlparse(file).path, columns=list(dict(sort_keys)))
        for file in files
    )
    assert table.equals(table.sort_by(sort_keys))


def test_rejected_rows_are_stored_with_all_columns(spark, store):
    rejected_row = flat_row(None, uv="3")
    tables = {
        "forecast_flat": make_df(spark, "forecast_flat", [flat_row()]),
        "flat_parked": make_df(spark, "flat_parked", [rejected_row]),
    }
    flat_checks.rejected_flat_rows(spark, tables, store.folder)
    assert_same_rows(
        store.work.read("rejects").select(*FLAT_SCHEMA),
        make_flat_df(spark, rejected_row),
    )


def test_export_and_flatten_round_trips_active_hours(spark, any_data):
    exported_df = history_loads.export_forecast_documents(spark, any_data)
    restored_df = convert_validated(
        flatten(exported_df.selectExpr("filename", "body AS src_json"))
    )
    active_df = read_table(spark, any_data, "forecast_history").filter(IS_ACTIVE)
    truncated_df = active_df.selectExpr(
        "* EXCEPT (time)",
        "time - extract(SECOND FROM time) * INTERVAL 1 SECOND AS time",
    )

    assert_same_rows(
        restored_df.select(*POINT_KEY, *HOUR_FIELDS),
        truncated_df.select(*POINT_KEY, *HOUR_FIELDS),
    )
    for body in values(exported_df, "body"):
        (forecast_day,) = json.loads(body)["forecast"]["forecastday"]
        times = [hour["time"] for hour in forecast_day["hour"]]
        assert times == sorted(times)
        assert all(time.startswith(forecast_day["date"]) for time in times)


def test_reexport_overwrites_only_affected_date_partition(spark, store):
    store.exports.export(
        make_df(
            spark,
            HISTORY_SCHEMA,
            [
                make_history_row("Gone"),
                make_history_row("Kept", time="2024-03-12 00:00"),
            ],
        )
    )
    store.exports.export(make_df(spark, HISTORY_SCHEMA, [make_history_row("New")]))

    regions_by_day = {
        day: [json.loads(line)["location"]["region"] for line in text.splitlines()]
        for day, partition_dir in store.exports.folders().items()
        for text in [
            "".join(
                path.read_text()
                for path in Path(urlparse(partition_dir).path).glob("part-*")
            )
        ]
    }
    assert regions_by_day == {"2024-03-11": ["New"], "2024-03-12": ["Kept"]}
