"""Tests for the daily tasks across repeated scheduler invocations."""

from isobarn.plans.scheduled import run_scheduled_tasks
from tests.builders import (
    add_file,
    make_day,
    make_document,
    flat_row,
    make_history_row,
    hour,
    landed,
    write_tables,
)
from tests.compare import values
from tests.test_against_sql import assert_matches_sql


def test_incremental_invocations_match_single_invocation(spark, tmp_path, store):
    queues = {
        "landing_parked": [landed(make_document(region="South"))],
        "flat_parked": [flat_row(None)],
    }
    data_dir = write_tables(
        tmp_path / "data", forecast_history=[make_history_row()], **queues
    )
    batches = [
        [landed(make_document(), created_ts="2024-03-28 08:00")],
        [
            landed(make_document(), created_ts="2024-03-29 08:01"),
            landed(make_document(make_day(hour(uv=""))), "b", "2024-03-31"),
        ],
        [],
    ]
    for rows in batches:
        add_file(data_dir, "forecast_landing", rows)
        run_log_df = run_scheduled_tasks(spark, data_dir, store.folder)

    assert_matches_sql(run_log_df, run_scheduled_tasks, data_dir)
    assert [
        row[2:]
        for row in run_log_df.filter("task_name = 'history_load'")
        .orderBy("run_date")
        .collect()
    ] == [
        ("Done", 2, 2, 1, 0, None),
        ("Skipped", 0, 0, 0, 0, None),
        ("Done", 1, 1, 1, 0, None),
        ("Failed", 1, 0, 0, 1, "convert rows"),
        ("Skipped", 0, 0, 0, 1, None),
    ]
    assert values(store.history.active(), "region", "day(dw_create_ts)") == [
        ("North", 30),
        ("South", 28),
    ]


def test_late_row_is_processed_by_next_run(spark, tmp_path, store):
    data_dir = write_tables(tmp_path / "data")
    for _ in range(2):
        add_file(data_dir, "forecast_landing", [landed("null")])
        run_log_df = run_scheduled_tasks(spark, data_dir, store.folder)
    assert values(
        run_log_df.filter("status = 'Done'"), "task_name", "day(run_date)"
    ) == [("flat_load", 28), ("flat_load", 29)]
