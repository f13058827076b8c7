"""Streams over tables that arrive in pieces, with stops, crashes and replays in between."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from isobarn.operators import versions
from isobarn.plans import flows
from isobarn.sources import stage, tables
from isobarn.sources.snapshots import Snapshot
from isobarn.streaming import loads, monitors
from isobarn.streaming.follow import Pace
from isobarn.warehouse import StepError, Warehouse
from tests import awkward
from tests.builders import (
    add_file,
    make_day,
    make_document,
    flat_row,
    hour,
    landed,
    make_notice,
    make_upload,
    write_tables,
)
from tests.compare import values
from tests.test_against_sql import assert_matches_sql
from tests.test_ingest import GZIPPED_DOCUMENT, DOCUMENT_BYTES, write_file_with_mtime

# Each job with the table it follows and, if its result depends on it, the order in which the rows must arrive.
STREAMS = [
    (loads.auto_ingest_stream, "file_notices", lambda row: row["sent_ts"]),
    (loads.load_flat_table_stream, "forecast_landing", None),
    (loads.load_forecast_history_stream, "forecast_flat", None),
    (loads.landing_to_history_stream, "forecast_landing", None),
    (monitors.stream_active_forecast, "forecast_flat", None),
    (monitors.stream_file_arrivals, "file_notices", None),
    (monitors.stream_validation_counts, "forecast_flat", None),
]


def inject_commit_failure(patch, *, after_publishing):
    """Make the job die at its next commit: just before it, or between it and Spark's own record of the batch."""
    publish = Snapshot.publish

    def publish_and_die(*arguments):
        if after_publishing:
            publish(*arguments)
        raise OSError("made-up crash")

    patch.setattr(Snapshot, "publish", publish_and_die)


@pytest.mark.parametrize(
    ("job", "table", "order"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_batch_boundaries_and_crashes_do_not_change_the_result(
    spark, tmp_path, monkeypatch, job, table, order
):
    rows = random.Random(3).sample(awkward.TABLES[table], len(awkward.TABLES[table]))
    rows = sorted(rows, key=order) if order else rows
    third = len(rows) // 3
    data = write_tables(tmp_path / "data", **{**awkward.TABLES, table: rows[:third]})
    warehouse = tmp_path / "warehouse"

    def run():
        return job(spark, data, str(warehouse), Pace(files_per_batch=1))

    run()
    for piece, after_publishing in [(rows[third:-third], True), (rows[-third:], False)]:
        add_file(data, table, piece)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            inject_commit_failure(patch, after_publishing=after_publishing)
            run()
    assert_matches_sql(run(), job, data)

    commits = sorted(warehouse.glob("*/versions/*.json"))
    run()
    assert sorted(warehouse.glob("*/versions/*.json")) == commits


def test_the_chain_resumes_after_a_failure_in_its_second_hop(
    spark, awkward_data, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    job = loads.landing_to_history_stream
    with monkeypatch.context() as patch, pytest.raises(
        StepError, match="^load table: made-up failure"
    ):
        patch.setattr(versions, "apply_loads", fail)
        job(spark, awkward_data, str(tmp_path))
    assert_matches_sql(job(spark, awkward_data, str(tmp_path)), job, awkward_data)


@pytest.mark.parametrize(
    "job", [loads.landing_to_history_stream, flows.files_to_active_forecast]
)
def test_late_rows_join_their_own_day_and_a_bad_one_takes_it_back(
    spark, tmp_path, store, job
):
    data = write_tables(tmp_path / "data")
    # Each arrival's day and value, with the days then in the history (and when they were closed) and in the queue.
    steps = [
        (27, 1, [(27, None)], []),
        (29, 1, [(27, 29), (29, None)], []),
        (29, "N/A", [(27, None)], [29, 29]),
        (28, 1, [(27, 28), (28, None)], [29, 29]),
        (30, 1, [(27, 28), (28, None)], [29, 29, 30]),
        (27, "N/A", [], [27, 27, 28, 29, 29, 30]),
    ]
    for number, (march, uv, versions_held, parked) in enumerate(steps):
        text = make_document(make_day(hour(uv=uv)))
        moment = f"2024-03-{march} 07:00"
        add_file(data, "forecast_landing", [landed(text, created_ts=moment)])
        add_file(
            data, "stage_files", [make_upload(number, f"{number}.json", text, moment)]
        )
        job(spark, data, store.folder)
        history = Warehouse(spark, store.folder).history
        assert (
            values(history.rows(), "day(dw_create_ts)", "day(dw_last_update_ts)")
            == versions_held
        )
        assert values(history.parked(), "day(dw_createts)") == parked


def test_a_restart_between_notices_of_one_instant_does_not_change_the_winner(
    spark, tmp_path, store
):
    files = [
        make_upload(1, "a", "1"),
        make_upload(2, "a", "2"),
        make_upload(3, "b", "3"),
        make_upload(4, "b", "{"),
        make_upload(5, "c", "{"),
    ]
    files += [
        make_upload(6, "c", "6"),
        make_upload(7, "d", "7"),
        make_upload(8, "d", "8"),
    ]
    data = write_tables(tmp_path / "data", stage_files=files)
    for put_ids in ([2, 4, 6, 7], [1, 3, 5, 8]):
        add_file(
            data,
            "file_notices",
            [make_notice(put_id, put_id, "2024-03-28 07:00") for put_id in put_ids],
        )
        result = loads.auto_ingest_stream(spark, data, store.folder)
    assert values(result, "put_id") == [1, 3, 7]
    assert values(store.landing.skipped(), "upload_id") == [5]


def test_announced_files_come_from_a_folder_that_is_never_listed(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(stage, "list_files", None)
    folder = str(tmp_path / "stage")
    data = write_tables(tmp_path / "data")
    for name, content in {
        "_a.json": DOCUMENT_BYTES,
        "x/b.gz": GZIPPED_DOCUMENT,
        "cut.gz": GZIPPED_DOCUMENT[:-4],
        "unannounced": DOCUMENT_BYTES,
    }.items():
        write_file_with_mtime(folder, name, content)
    for names in (
        ["_a.json", "_a.json", "gone", "x"],
        ["x/b.gz", "cut.gz", "_a.json", "gone", "_a.json/c"],
    ):
        add_file(
            data,
            "file_notices",
            [make_notice(1, None, "2024-03-28 07:00", filename=name) for name in names],
        )
        result = loads.auto_ingest_folder_stream(spark, data, folder, store.folder)
    assert values(result, "filename", "src_json") == [
        ("_a.json", make_document()),
        ("x/b.gz", make_document()),
    ]
    reasons = [
        ("_a.json/c", "absent"),
        ("cut.gz", "damaged"),
        ("gone", "absent"),
        ("x", "absent"),
    ]
    assert values(store.landing.skipped(), "filename", "skip_reason") == reasons


def test_a_running_monitor_does_not_size_its_tasks_by_the_table_it_starts_on(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(tables, "_spread", None)
    monkeypatch.setattr(monitors, "follow", lambda *_: None)
    assert monitors.stream_validation_counts(
        spark, sample_data, pace=Pace(every="1 hour")
    ).isEmpty()


def test_a_missing_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="file_notices"):
        monitors.stream_file_arrivals(spark, str(tmp_path))


def test_rows_are_routed_to_one_output_per_verdict(spark, tmp_path, store):
    rows = [
        flat_row("a"),
        flat_row("b", time=None),
        flat_row("c", uv="x"),
        flat_row("d", metadata_action="DELETE"),
    ]
    monitors.stream_validation_counts(
        spark, write_tables(tmp_path / "data", forecast_flat=rows), store.folder
    )
    verdicts = ("loadable", "incomplete", "unconvertible", "ignored")
    assert [
        values(store.validation.rows(verdict), "region") for verdict in verdicts
    ] == [["a"], ["b"], ["c"], ["d"]]


def test_a_running_chain_carries_each_new_file_into_the_history(spark, tmp_path):
    data = write_tables(tmp_path / "data")
    warehouse = str(tmp_path / "warehouse")
    with ThreadPoolExecutor(1) as background:
        running = background.submit(
            loads.landing_to_history_stream,
            spark,
            data,
            warehouse,
            Pace(every="0.2 seconds"),
        )
        add_file(data, "forecast_landing", [landed(make_document())])
        deadline = time.monotonic() + 300
        while (
            not Warehouse(spark, warehouse).history.snapshot.version
            and time.monotonic() < deadline
        ):
            assert not running.done(), running.result()
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert time.monotonic() < deadline
        assert values(running.result(), "region") == ["North"]
