"""Tests for the producer, staging directory and landing layer. The corrupt files used here are synthetic."""

import bz2
import gzip
import json
import os
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from isobarn.functions.compression import unpack
from isobarn.operators import bodies
from isobarn.plans import flows, ingest, stage_reports
from isobarn.sources import stage
from isobarn.warehouse import Warehouse
from tests.builders import (
    make_api_call,
    make_day,
    make_document,
    make_df,
    hour,
    landed,
    make_upload,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, values

DOCUMENT_BYTES = make_document().encode()
GZIPPED_DOCUMENT = gzip.compress(DOCUMENT_BYTES)


def make_archive_row(archive_id, filename, body, put_ts="2024-03-28 07:00"):
    return {
        "archive_id": archive_id,
        "filename": filename,
        "body": body,
        "put_ts": put_ts,
    }


def write_file_with_mtime(directory, filename, content, mtime="2024-03-28 07:00"):
    path = Path(directory) / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    epoch_seconds = datetime.fromisoformat(mtime).replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress])
def test_decompression_handles_concatenated_and_corrupt_streams(pack):
    assert unpack(pack(b"ab") + pack(b"") + pack(b"c") + b"\0\0") == b"abc"
    assert unpack(pack(DOCUMENT_BYTES)[:-1]) is None
    assert unpack(pack(DOCUMENT_BYTES) + pack(DOCUMENT_BYTES)[:20]) is None
    assert unpack(pack(DOCUMENT_BYTES) + b"junk") is None
    large_payload = random.Random(1).randbytes(1_500_000) + b"x" * 5_000_000
    assert (
        unpack(pack(large_payload) + b"\0" + pack(large_payload))
        == large_payload + large_payload
    )


def test_decompression_preserves_row_alignment_when_batches_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(bodies, "_BATCH_BYTES", 10)
    files = [make_archive_row(n, "a", gzip.compress(b"x" * n)) for n in range(20)]
    decompressed_df = bodies.decompress_bodies(
        make_df(spark, "stage_archives", files).coalesce(1)
    )
    assert dict(values(decompressed_df, "archive_id", "length(body)")) == {
        n: n for n in range(20)
    }


def test_compressed_and_uncompressed_files_yield_same_documents(
    spark, sample_data, tmp_path
):
    def decompress_to_text(body):
        decompress = {b"\x1f\x8b": gzip.decompress, b"BZ": bz2.decompress}.get(
            body[:2], bytes
        )
        try:
            return decompress(body).decode()
        except (EOFError, OSError, ValueError):
            return "damaged"

    archives = run_sql(sample_data, "FROM stage_archives").to_pylist()
    uncompressed_uploads = [
        make_upload(
            row["archive_id"],
            row["filename"],
            decompress_to_text(row["body"]),
            row["put_ts"],
        )
        for row in archives
    ]
    expected_df = ingest.ingest_stage_files(
        spark, write_tables(tmp_path, stage_files=uncompressed_uploads)
    )
    actual_df = ingest.ingest_compressed_files(spark, sample_data).withColumnRenamed(
        "archive_id", "put_id"
    )
    assert actual_df.count() > 0
    assert_same_rows(actual_df.drop("created_ts"), expected_df.drop("created_ts"))


def test_invalid_archives_are_recorded_with_skip_reasons(spark, store):
    files = [
        make_archive_row(
            1, "misnamed.json.bz2", GZIPPED_DOCUMENT + gzip.compress(b"\n7")
        ),
        make_archive_row(2, "cut.json.gz", GZIPPED_DOCUMENT[:-5]),
        make_archive_row(3, "cut.json.gz", GZIPPED_DOCUMENT),
        make_archive_row(4, "latin.json", '"é"'.encode("latin-1")),
        make_archive_row(5, "blank.json.gz", gzip.compress(b" \n")),
        make_archive_row(6, "half.json.bz2", bz2.compress(DOCUMENT_BYTES + b"\n{")),
        make_archive_row(7, "junk.json", b"junk"),
    ]
    tables = {"stage_archives": make_df(spark, "stage_archives", files)}
    result_df = ingest.ingest_compressed_files(spark, tables, store.folder)
    assert values(result_df, "archive_id", "doc_no", "local_time") == [
        (1, 1, "2024-03-28 9:00"),
        (1, 2, None),
    ]
    assert values(store.landing.skipped(), "upload_id", "skip_reason") == [
        (2, "damaged"),
        (4, "not_utf8"),
        (5, "empty"),
        (6, "partly_valid"),
        (7, "invalid"),
    ]
    assert values(store.landing.skipped().filter("upload_id = 7"), "body") == [b"junk"]


def test_large_archives_are_chunked_and_loaded_atomically(spark, store, monkeypatch):
    monkeypatch.setattr(bodies, "PIECE_BYTES", 20)
    monkeypatch.setattr(bodies, "_LARGEST_VALUE_BYTES", 500)
    json_lines = b"".join(
        b'{"n": %d}\r\n' % n + b" " * (n % 50) + b"\n" for n in range(200)
    )
    contents = [json_lines, json_lines + b"{", json_lines + b"\xff", b" \n" * 99]
    contents += [b"[\n" + b"1,\n" * 99 + b"2]", b"[\n" + b"1,\n" * 999]
    files = [
        make_archive_row(n, str(n), gzip.compress(content))
        for n, content in enumerate(contents)
    ]
    tables = {
        "stage_archives": make_df(
            spark,
            "stage_archives",
            [*files, make_archive_row(6, "6", bz2.compress(json_lines)[:-3])],
        )
    }

    assert (
        max(
            values(
                bodies.decompress_bodies(
                    tables["stage_archives"].filter("archive_id = 0")
                ),
                "length(body)",
            )
        )
        < 99
    )
    result = (
        ingest.ingest_compressed_files(spark, tables, store.folder)
        .orderBy("archive_id", "doc_no")
        .collect()
    )
    expected = [*((0, n + 1, {"n": n}) for n in range(200)), (4, 1, [1] * 99 + [2])]
    assert [
        (row.archive_id, row.doc_no, json.loads(row.src_json)) for row in result
    ] == expected
    expected_reasons = {
        1: "partly_valid",
        2: "not_utf8",
        3: "empty",
        5: "too_large",
        6: "damaged",
    }
    assert (
        dict(values(store.landing.skipped(), "upload_id", "skip_reason"))
        == expected_reasons
    )


def test_json_exceeding_parser_limits_is_loaded_end_to_end(spark, store, tmp_path):
    extra_sections = [
        "[" * 20_000 + "]" * 20_000,
        "9" * 5_000,
        f'"{"x" * 20_000_001}"',
        f'{{"{"k" * 60_000}": 1}}',
    ]
    valid_bodies = [
        make_document(region=str(n))[:-1] + f', "extra": {extra}}}'
        for n, extra in enumerate(extra_sections)
    ]
    invalid_bodies = [
        "[" * 2_000 + "]" * 1_999,
        "[" * 2_000 + '{"a": 1, "a": 2}' + "]" * 2_000,
        valid_bodies[0] + "\n{",
    ]
    files = [
        make_upload(n, str(n), body)
        for n, body in enumerate(valid_bodies + invalid_bodies)
    ]
    data_dir = write_tables(tmp_path / "data", stage_files=files)
    expected_reasons = {4: "invalid", 5: "invalid", 6: "partly_valid"}

    assert (
        dict(
            values(
                stage_reports.skipped_file_report(spark, data_dir), "put_id", "reason"
            )
        )
        == expected_reasons
    )
    assert values(
        flows.files_to_active_forecast(spark, data_dir, store.folder), "region"
    ) == ["0", "1", "2", "3"]
    assert values(store.landing.documents(), "src_json") == valid_bodies
    assert (
        dict(values(store.landing.skipped(), "upload_id", "skip_reason"))
        == expected_reasons
    )


@pytest.mark.parametrize(
    "job", [ingest.ingest_stage_files, flows.files_to_active_forecast]
)
def test_each_filename_is_processed_once_across_runs(spark, tmp_path, job):
    initial_uploads = [
        make_upload(1, "good.json", make_document()),
        make_upload(2, "bad.json", "{"),
    ]
    reuploads = [
        make_upload(3, "good.json", make_document(region="Changed")),
        make_upload(4, "bad.json", make_document(region="Mended")),
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    first_run_df = job(
        spark,
        write_tables(tmp_path / "first", stage_files=initial_uploads),
        warehouse_dir,
    )
    second_run_df = job(
        spark, write_tables(tmp_path / "again", stage_files=reuploads), warehouse_dir
    )
    assert first_run_df.count() == 1
    assert_same_rows(second_run_df, first_run_df)


def test_backfill_loads_missed_and_corrected_files_once_and_preserves_existing_rows(
    spark, tmp_path, store
):
    initial_uploads = [
        make_upload(1, "early.json", "1"),
        make_upload(5, "mended.json", "{"),
        make_upload(7, "bad.json", "{"),
    ]
    new_uploads = [
        make_upload(2, "known.json", "2"),
        make_upload(3, "missed.json", "3"),
        make_upload(4, "missed.json", "4"),
    ]
    new_uploads += [
        make_upload(6, "mended.json", "6"),
        make_upload(8, "early.json", "8"),
    ]
    ingest.ingest_stage_files(
        spark,
        write_tables(tmp_path / "early", stage_files=initial_uploads),
        store.folder,
    )
    data_dir = write_tables(
        tmp_path / "all",
        stage_files=initial_uploads + new_uploads,
        landing_parked=[landed("0", "known.json")],
    )
    for _ in range(2):
        assert values(
            ingest.backfill_stage_files(spark, data_dir, store.folder), "src_json"
        ) == ["4", "6"]
    assert values(store.landing.documents(), "src_json") == ["1", "4", "6"]
    assert values(store.landing.skipped(), "upload_id") == [5, 7]


def test_flat_directory_listing_is_batched_and_reads_are_partitioned_by_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stage, "_ENTRIES_PER_BATCH", 7)
    monkeypatch.setattr(stage, "_TASK_BYTES", 100_000)
    for n in range(50):
        write_file_with_mtime(tmp_path, f"{n}.json", b" " * 34_464)
    listing_df = stage.list_files(spark, str(tmp_path))
    assert (
        max(
            values(
                listing_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 50
    )
    chunks_df = stage.read_file_chunks(listing_df, str(tmp_path))
    assert chunks_df.rdd.getNumPartitions() >= 50 == chunks_df.count()


def test_file_metadata_reports_do_not_open_files(spark, store, monkeypatch):
    for day in ("01", "04"):
        write_file_with_mtime(
            store.stage_folder,
            f"north/forecast_details_2024-03-{day}.json",
            GZIPPED_DOCUMENT,
        )
    monkeypatch.setattr(stage, "_open", None)
    assert values(
        stage_reports.missing_daily_files(spark, store.tables()), "missing_days"
    ) == [2]
    listing_df = stage_reports.list_folder(spark, store.stage_folder)
    assert (
        values(listing_df, "size_bytes", "last_modified")
        == [(len(GZIPPED_DOCUMENT), datetime(2024, 3, 28, 7))] * 2
    )


def test_directory_ingestion_preserves_relative_paths(spark, store, tmp_path):
    stage_dir = tmp_path / "the stage %20"
    filenames = [
        "top.json",
        "_under.json",
        ".dot/.json",
        "süd 1/a%20b+c.json",
        "a/b/c/deep[1].json",
    ]
    for filename in filenames:
        write_file_with_mtime(stage_dir, filename, DOCUMENT_BYTES)
    write_file_with_mtime(stage_dir, "packed.json.gz", GZIPPED_DOCUMENT)
    write_file_with_mtime(stage_dir, "empty.json", b"")

    store.landing.ingest_folder(str(stage_dir))

    assert values(store.landing.documents(), "filename") == sorted(
        [*filenames, "packed.json.gz"]
    )
    assert set(values(store.landing.documents(), "src_json", "arrived_ts")) == {
        (make_document(), datetime(2024, 3, 28, 7))
    }
    assert values(store.landing.skipped(), "filename", "skip_reason") == [
        ("empty.json", "empty")
    ]
    assert dict(
        values(stage.list_files(spark, str(stage_dir)), "filename", "size_bytes")
    )["top.json"] == len(DOCUMENT_BYTES)


def test_daily_runs_ingest_new_files_incrementally(spark, tmp_path):
    stage_dir = str(tmp_path / "stage")
    warehouse_dir = str(tmp_path / "warehouse")

    def run_pipeline():
        return values(
            flows.folder_to_active_forecast(spark, stage_dir, warehouse_dir),
            "region",
            "dw_source_create_nm",
        )

    assert run_pipeline() == []
    write_file_with_mtime(stage_dir, "north/1.json", DOCUMENT_BYTES)
    write_file_with_mtime(
        stage_dir, "south/1.json", make_document(region="South").encode()
    )
    assert run_pipeline() == [("North", "north/1.json"), ("South", "south/1.json")]
    write_file_with_mtime(stage_dir, "north/2.json", DOCUMENT_BYTES, "2024-03-29 07:00")
    write_file_with_mtime(
        stage_dir,
        "south/3.json",
        make_document(make_day(hour(uv="N/A")), region="South").encode(),
        "2024-03-30 07:00",
    )
    assert run_pipeline() == [("North", "north/2.json"), ("South", "south/1.json")]

    store = Warehouse(spark, warehouse_dir)
    assert (store.flat.rows().count(), store.history.rows().count()) == (4, 3)
    assert values(store.history.parked(), "filename") == ["south/3.json"]

    assert values(flows.clear_backlog(spark, warehouse_dir, {}), "uv") == ["N/A"]
    assert flows.clear_backlog(spark, warehouse_dir).isEmpty()
    assert run_pipeline() == [("North", "north/2.json"), ("South", "south/3.json")]


def test_unsafe_filenames_round_trip_without_path_traversal(spark, tmp_path):
    filenames = [
        "plain/a.json",
        "../up.json",
        "/root.json",
        "a//b",
        "./a",
        "nul\0",
        "é" * 200,
        ".isobarn/escaped/61.json",
    ]
    files_df = make_df(
        spark,
        "stage_files",
        [make_upload(n, filename, str(n)) for n, filename in enumerate(filenames)],
    )
    stage_dir = str(tmp_path / "stage")

    stage.write_files(files_df, stage_dir)

    assert [path.name for path in tmp_path.iterdir()] == ["stage"]
    assert (tmp_path / "stage/plain/a.json").read_text() == "0"
    actual_df = stage.read_bodies(stage.list_files(spark, stage_dir), stage_dir)
    assert values(actual_df, "filename", "string(body)") == values(
        files_df, "filename", "body"
    )


def test_landing_same_date_again_overwrites_only_that_file(spark, store):
    initial_calls = [
        make_api_call(1, "a", "1"),
        make_api_call(2, "b", "2"),
        make_api_call(3, "a", "3", "2024-03-29 07:00"),
    ]
    new_calls = [
        make_api_call(4, "a", "4", "2024-03-28 08:00"),
        make_api_call(5, "b", "5", "2024-03-28 06:00"),
        make_api_call(6, "b", "{"),
    ]

    store.producer.land(make_df(spark, "api_responses", initial_calls))
    assert (
        store.producer.land(make_df(spark, "api_responses", initial_calls + new_calls))
        == "Done"
    )
    assert (
        store.producer.land(make_df(spark, "api_responses", initial_calls + new_calls))
        == "Skipped"
    )

    stage_dir = Path(store.stage_folder)
    assert {
        str(path.relative_to(stage_dir)): path.read_text()
        for path in stage_dir.rglob("*.json")
    } == {
        "a/forecast_details_2024-03-29.json": "4",
        "b/forecast_details_2024-03-29.json": "2",
        "a/forecast_details_2024-03-30.json": "3",
    }
    assert values(store.producer.calls(), "call_id", "status_code") == [
        *((n, 200) for n in range(1, 6)),
        (6, 500),
    ]
    assert values(
        stage_reports.list_stage_files(spark, store.tables()), "size_bytes"
    ) == [1, 1, 1]


def test_responses_exceeding_parser_limits_are_stored_if_valid_json(spark, store):
    nested_json = "[" * 20_000 + "]" * 20_000
    forecasts = [
        make_document()[:-1] + f', "extra": {extra}}}'
        for extra in (nested_json, "9" * 5_000)
    ]
    responses = [*forecasts, nested_json, nested_json[:-1], nested_json + " x", None]
    tables = {
        "api_responses": make_df(
            spark,
            "api_responses",
            [make_api_call(n, str(n), body) for n, body in enumerate(responses)],
        )
    }

    statuses = values(
        ingest.producer_call_status(spark, tables),
        "call_id",
        "status_code",
        "wrong_payload",
    )
    assert statuses == [
        (0, 200, False),
        (1, 200, False),
        (2, 200, True),
        *((n, 500, False) for n in (3, 4, 5)),
    ]
    files = ingest.land_api_responses(spark, tables, store.folder).collect()
    assert {file.call_id: file.body for file in files} == dict(enumerate(responses[:3]))


def test_first_response_is_loaded_while_stage_retains_latest(spark, store):
    duplicate_key_json = make_document().replace(
        '"region": "North"', '"region": "Lost", "region": "First"'
    )
    calls = [
        make_api_call(1, "a", duplicate_key_json),
        make_api_call(2, "a", make_document(region="Last"), "2024-03-28 08:00"),
    ]
    tables = {"api_responses": make_df(spark, "api_responses", calls)}

    assert values(
        flows.api_replies_to_history(spark, tables, store.folder), "region"
    ) == ["First"]
    assert [
        json.loads(body)["location"]["region"]
        for body in values(store.producer.files(), "body")
    ] == ["Last"]
    assert values(store.run_log.runs(), "task_name", "run_state") == [
        (task, "SUCCEEDED")
        for task in ("flat_load", "history_load", "ingest", "land_replies")
    ]
