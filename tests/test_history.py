"""Tests for the history layer across loads: SCD Type 2, retries, quarantine, late data, rollback and repair."""

import random
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from isobarn.functions.times import timestamp
from isobarn.operators.versions import STATE_COLUMNS, apply_loads, open_versions
from isobarn.plans import (
    flat_checks,
    flat_loads,
    history_checks,
    history_loads,
    task_reports,
)
from isobarn.schemas import FLAT_SCHEMA, HISTORY_SCHEMA, INPUT_TABLES
from isobarn.sources.changes import Changes
from isobarn.sources.snapshots import Snapshot
from isobarn.sources.tables import read_table
from isobarn.warehouse import BlockedRunError, Outcome, StepError, Warehouse
from tests.builders import (
    OPEN_END_DATE,
    add_file,
    make_arrow_table,
    make_document,
    make_flat_df,
    flat_row,
    make_history_row,
    landed,
    write_tables,
)
from tests.compare import assert_same_rows, values


def make_march_row(day_of_march, region="North", **overrides):
    return flat_row(region, f"2024-03-{day_of_march} 08:00", **overrides)


def make_change_batch(spark, *rows):
    return Changes(make_flat_df(spark, *rows))


def spans(history):
    """Return each version's region and the start and end of its validity interval, as days of March."""
    return values(
        history.rows(), "region", "day(dw_create_ts)", "day(dw_last_update_ts)"
    )


def build_expected_history(rows):
    """Build the expected SCD Type 2 history in DuckDB with one UPDATE and one INSERT per load."""
    varying_columns = ("country", "region", "temp_c")
    with duckdb.connect() as connection:
        connection.from_arrow(make_arrow_table(HISTORY_SCHEMA, [])).create("history")
        for load_ts in sorted({row["dw_createts"] for row in rows}):
            new_rows = [
                make_history_row(
                    loaded=load_ts,
                    time="2024-03-29 00:00",
                    **{name: row[name] for name in varying_columns},
                )
                for row in rows
                if row["dw_createts"] == load_ts
            ]
            connection.register("added", make_arrow_table(HISTORY_SCHEMA, new_rows))
            connection.execute(
                f"""UPDATE history SET dw_last_update_ts = '{load_ts}', dw_last_effective_dt = '{load_ts[:10]}',
                    dw_current_version_ind = false, dw_logical_delete_ind = true
                WHERE dw_current_version_ind AND (country, region) IN (SELECT (country, region) FROM added);
                INSERT INTO history FROM added"""
            )
        return connection.sql("FROM history").to_arrow_table()


@pytest.mark.parametrize("in_order", [True, False], ids=["in order", "shuffled"])
def test_history_matches_scd2_reference_regardless_of_batching(spark, store, in_order):
    rng = random.Random(7)
    rows = [
        make_march_row(
            rng.randint(10, 19),
            rng.choice("abcd"),
            country=country,
            temp_c=str(n),
            filename="old.json",
        )
        for n, country in enumerate(rng.choices("xy", k=60))
    ]
    incoming_rows = (
        sorted(rows, key=lambda row: row["dw_createts"]) if in_order else rows
    )
    for start in range(0, len(rows), 15):
        assert (
            store.history.load(
                make_change_batch(spark, *incoming_rows[start : start + 15])
            )
            == "Done"
        )
    assert_same_rows(store.history.rows(), build_expected_history(rows))


def test_scd2_merge_supports_custom_keys(spark):
    source_df = spark.sql(
        "VALUES (1, 10), (1, 12), (NULL, 11), (NULL, 13), (2, 11) AS t(id, march)"
    )
    versions_df = open_versions(
        source_df.selectExpr(
            "id", "make_timestamp_ntz(2024, 3, march, 0, 0, 0) AS run_ts"
        )
    )
    merged_df = apply_loads(versions_df.filter("id = 2"), versions_df, keys=["id"])
    assert values(merged_df, "id", "day(dw_create_ts)", "day(dw_last_update_ts)") == [
        (1, 10, 12),
        (1, 12, None),
        (2, 11, 11),
        (2, 11, None),
        (None, 11, 13),
        (None, 13, None),
    ]


def test_loads_rollbacks_and_late_rows_do_not_rewrite_older_closed_parts(spark, store):
    history = store.history
    history.load(make_change_batch(spark, make_march_row(10), make_march_row(11)))
    initial_parts = history.snapshot.parts("closed")
    history.load(make_change_batch(spark, make_march_row(14), make_march_row(15)))
    history.load(make_change_batch(spark, make_march_row(13)))
    assert spans(history) == [
        ("North", *days)
        for days in [(10, 11), (11, 13), (13, 14), (14, 15), (15, None)]
    ]
    for _ in range(2):
        history.undo(datetime(2024, 3, 14))
        assert spans(history) == [
            ("North", 10, 11),
            ("North", 11, 13),
            ("North", 13, None),
        ]
    assert history.snapshot.parts("closed")[:1] == initial_parts


def test_single_location_batch_does_not_rewrite_other_buckets(spark, store):
    history = store.history
    regions = "abcdefghijklmnop"
    rows = [
        make_march_row(day, region, filename="old.json")
        for day in (10, 13)
        for region in regions
    ]
    history.load(make_change_batch(spark, *rows))
    initial_parts = set(history.snapshot.parts("active"))
    for row in (
        make_march_row(14, "a", filename="old.json"),
        make_march_row(11, "a", filename="old.json"),
    ):
        history.load(make_change_batch(spark, row))
        rows.append(row)
        assert (
            len(initial_parts - set(history.snapshot.parts("active")))
            == 1
            < len(initial_parts)
        )
    assert_same_rows(history.rows(), build_expected_history(rows))


def test_skewed_bucket_is_written_by_multiple_tasks(spark, store):
    skewed_df = make_flat_df(
        spark, *(make_march_row(10, temp_c=str(n)) for n in range(400))
    ).repartition(4)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        store.history.load(Changes(skewed_df))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert (
        len(store.history.snapshot.parts("active"))
        == 1
        < len(store.history.active().inputFiles())
    )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            flat_loads.load_flat_table,
            "forecast_landing",
            lambda region: landed(make_document(region=region)),
        ),
        (history_loads.load_forecast_history, "forecast_flat", flat_row),
    ],
)
def test_input_file_is_loaded_once_unless_overwritten(
    spark, tmp_path, store, job, table, row
):
    data_dir = tmp_path / "the data %20"
    add_file(data_dir, table, [row("a")])
    (first_file,) = (data_dir / f"{table}.parquet").iterdir()
    assert values(job(spark, str(data_dir), store.folder), "region") == ["a"]

    first_file.touch()
    assert values(job(spark, str(data_dir), store.folder), "region") == ["a"]
    add_file(data_dir, table, [row("b")])
    assert values(job(spark, str(data_dir), store.folder), "region") == ["a", "b"]
    pq.write_table(make_arrow_table(INPUT_TABLES[table], [row("c")]), first_file)
    assert values(job(spark, str(data_dir), store.folder), "region") == ["a", "b", "c"]


def test_upsert_consumes_retry_queue_once(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data",
        flat_parked=[make_march_row(27, temp_c="1")],
        forecast_flat=[make_march_row(28, temp_c="2")],
    )
    history_loads.upsert_latest_forecast(spark, data_dir, store.folder)
    add_file(data_dir, "forecast_flat", [make_march_row(29, "South", temp_c="3")])
    assert values(
        history_loads.upsert_latest_forecast(spark, data_dir, store.folder), "temp_c"
    ) == [2, 3]


def test_invalid_value_blocks_loads_until_backlog_is_cleared(spark, store):
    history = store.history
    with pytest.raises(BlockedRunError, match="^convert rows: 1 rows"):
        history.load(
            make_change_batch(
                spark,
                make_march_row(10),
                make_march_row(11, uv="12,5"),
                make_march_row(11, None),
                make_march_row(12, "South"),
            )
        )
    with pytest.raises(BlockedRunError):
        history.load(make_change_batch(spark, make_march_row(13, "East")))
    assert spans(history) == [("North", 10, None)]
    assert values(history.parked(), "day(dw_createts)") == [11, 11, 12, 13]
    assert values(
        task_reports.task_failures_by_step(spark, store.tables()), "step", "failed_runs"
    ) == [("convert rows", 2)]

    history.load_with_quarantine(
        make_change_batch(spark), timestamp(datetime(2024, 3, 14))
    )
    assert spans(history) == [
        ("East", 14, None),
        ("North", 10, None),
        ("South", 14, None),
    ]
    assert history.parked().isEmpty()
    assert_same_rows(
        history.quarantined().select(*FLAT_SCHEMA),
        make_flat_df(spark, make_march_row(11, uv="12,5")),
    )


@pytest.mark.parametrize(
    "job",
    [history_loads.merge_batch_with_quarantine, history_loads.merge_latest_file_only],
)
def test_backlog_can_be_cleared_without_new_extract(spark, tmp_path, store, job):
    data_dir = write_tables(
        tmp_path / "data",
        forecast_flat=[
            make_march_row(28),
            make_march_row(29, uv="N/A"),
            make_march_row(29, "South"),
        ],
    )
    history_loads.load_forecast_history(spark, data_dir, store.folder)
    for _ in range(2):
        assert (
            job(spark, data_dir, store.folder).filter("region = 'South'").count() == 1
        )
    assert store.history.parked().isEmpty()


def test_release_quarantine_backfills_corrected_rows_and_leaves_invalid_rows_unchanged(
    spark, store
):
    history = store.history
    uncorrectable_row = make_march_row(11, "South", uv="12,5", cloud="many")
    history.load_with_quarantine(
        make_change_batch(
            spark,
            make_march_row(10),
            make_march_row(11, uv="12,5", cloud="N/A"),
            uncorrectable_row,
            make_march_row(12),
        ),
        "dw_createts",
    )
    corrections = {"12,5": "12.5", "N/A": None}

    assert [history.release_quarantine(corrections) for _ in range(2)] == [
        Outcome.DONE,
        Outcome.SKIPPED,
    ]

    assert spans(history) == [("North", 10, 11), ("North", 11, 12), ("North", 12, None)]
    assert values(history.rows().filter("uv IS NOT NULL"), "uv", "cloud") == [
        (Decimal("12.5"), None)
    ]
    assert_same_rows(
        history.quarantined().select(*FLAT_SCHEMA),
        make_flat_df(spark, uncorrectable_row),
    )


def test_initial_load_does_not_require_history_or_retry_queue(spark, tmp_path):
    add_file(tmp_path, "forecast_flat", [flat_row()])
    assert values(
        history_loads.load_forecast_history(spark, str(tmp_path)), "region"
    ) == ["North"]


def test_retry_queue_is_not_processed_without_new_rows(spark, tmp_path, store):
    tables = {
        "flat_parked": [flat_row()],
        "forecast_flat": [flat_row(metadata_action="DELETE")],
    }
    data_dir = write_tables(
        tmp_path / "data", forecast_history=[make_history_row()], **tables
    )
    assert values(
        history_loads.load_forecast_history(spark, data_dir, store.folder),
        "dw_last_effective_dt",
    ) == [OPEN_END_DATE]
    assert store.history.parked().count() == 1


def test_late_row_is_loaded_by_next_scheduled_run(spark, store):
    store.history.load_on_schedule(
        make_change_batch(spark, make_march_row("09"), make_march_row(10))
    )
    store.history.load_on_schedule(make_change_batch(spark, make_march_row("08")))
    assert values(store.history.rows(), "string(dw_create_ts)") == [
        "2024-03-09 09:20:00",
        "2024-03-10 09:20:00",
        "2024-03-11 08:20:00",
    ]


def test_backlog_of_hourly_loads_is_split_into_daily_runs(spark, store):
    rows = [
        flat_row(loaded=f"2024-04-{1 + n // 24:02} {n % 24:02}:00")
        for n in range(24 * 6)
    ]
    store.history.load_on_schedule(make_change_batch(spark, *rows))
    rows_per_run_df = store.history.rows().groupBy("dw_first_effective_dt").count()
    expected = [9, 24, 24, 24, 24, 24, 15]
    assert dict(rows_per_run_df.collect()) == {
        date(2024, 4, 1 + n): count for n, count in enumerate(expected)
    }


def test_failed_write_preserves_history_and_queues_rows_for_retry(
    spark, store, monkeypatch
):
    store.history.load(make_change_batch(spark, make_march_row(10)))
    original_write_split = Snapshot.write_split

    def fail_after_writing(*args, **kwargs):
        original_write_split(*args, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StepError, match="^load table: made-up failure"
    ):
        patch.setattr(Snapshot, "write_split", fail_after_writing)
        store.history.load(make_change_batch(spark, make_march_row(11)))

    history = Warehouse(spark, store.folder).history
    assert spans(history) == [("North", 10, None)]
    history.load(make_change_batch(spark, make_march_row(12, "South")))
    assert spans(history) == [
        ("North", 10, 12),
        ("North", 12, None),
        ("South", 12, None),
    ]
    assert history.parked().isEmpty()


def test_rejects_load_timestamps_in_session_timezone(spark, store):
    flat_df = make_flat_df(spark, make_march_row(10)).selectExpr(
        "* EXCEPT (dw_createts)", "current_timestamp() AS dw_createts"
    )
    with pytest.raises(
        StepError, match="^build work set: dw_createts is TIMESTAMP, not TIMESTAMP_NTZ"
    ):
        store.history.load(Changes(flat_df))


def test_retry_queue_report_matches_rows_queued_by_load(spark, sample_data, store):
    report_df = flat_checks.rerun_queue_ledger(spark, sample_data, store.folder)
    first_run_df = history_loads.load_forecast_history(spark, sample_data, store.folder)
    second_run_df = history_loads.load_forecast_history(
        spark, sample_data, store.folder
    )

    assert sorted(second_run_df.inputFiles()) == sorted(first_run_df.inputFiles())
    assert (
        store.history.parked().count()
        == report_df.selectExpr("max_by(parked_out, run_date)").first()[0]
        > 0
    )
    assert_same_rows(store.work.read("rerun queue"), store.history.parked())


def test_repair_changes_only_state_columns_and_is_idempotent(
    spark, awkward_data, store
):
    first_run_df = history_loads.repair_history_intervals(
        spark, awkward_data, store.folder
    )
    second_run_df = history_loads.repair_history_intervals(
        spark, awkward_data, store.folder
    )

    assert max(values(first_run_df, "repaired_rows")) > 0
    assert set(values(second_run_df, "repaired_rows")) == {0}
    assert set(
        values(
            history_checks.history_integrity_audit(spark, store.tables()), "bad_rows"
        )
    ) == {0}
    original_df = read_table(spark, awkward_data, "forecast_history")
    assert_same_rows(
        store.history.rows().drop(*STATE_COLUMNS), original_df.drop(*STATE_COLUMNS)
    )


def test_repair_does_not_rewrite_valid_history(spark, store):
    store.history.load(make_change_batch(spark, make_march_row(10), make_march_row(11)))
    initial_files = sorted(store.history.rows().inputFiles())
    store.history.repair()
    assert sorted(store.history.rows().inputFiles()) == initial_files
    assert values(store.history.last_repair(), "version_rows", "repaired_rows") == [
        (1, 0),
        (1, 0),
    ]
