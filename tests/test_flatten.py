"""Tests for document flattening and the flat layer that stores the resulting rows."""

import json
from dataclasses import replace

import pytest

from isobarn.functions.times import utc_now
from isobarn.operators.flatten import flatten, count_hour_keys
from isobarn.plans import document_reports
from isobarn.plans.flat_loads import flatten_by_day, load_flat_table, widen_flat_table
from isobarn.schemas import FLAT_SCHEMA
from isobarn.sources.changes import Changes
from isobarn.sources.tables import read_landed_documents, read_new_flat_rows
from isobarn.warehouse import Outcome, StepError, Warehouse
from tests.builders import (
    make_day,
    make_document,
    flat_row,
    hour,
    landed,
    make_landing_df,
    write_tables,
)
from tests.compare import assert_same_rows, values

DAY_WITH_TWO_HOURS = make_day(hour(), hour("2024-03-29 1:00"))
FAILING_LOAD_TIME_EXPR = (
    "if(filename = 'none', created_ts, raise_error('made-up failure'))"
)


@pytest.mark.parametrize(
    ("text", "by_document", "by_day"),
    [
        pytest.param(make_document(DAY_WITH_TWO_HOURS), 2, 2, id="one day"),
        pytest.param(
            make_document(DAY_WITH_TWO_HOURS, DAY_WITH_TWO_HOURS), 8, 4, id="two days"
        ),
        pytest.param(make_document({"astro": {}}), 1, 1, id="no hours"),
        pytest.param(make_document({"hour": [hour()]}), 1, 1, id="no astro"),
        pytest.param(
            make_document({"hour": None}, make_day()),
            2,
            2,
            id="one of two days without hours",
        ),
        pytest.param('{"location": {}}', 1, 1, id="no forecast"),
        pytest.param(
            '{"location": null, "forecast": {"forecastday": []}}',
            1,
            1,
            id="null location, no days",
        ),
        pytest.param(
            json.dumps({"forecast": {"forecastday": [make_day()]}}),
            0,
            0,
            id="no location",
        ),
        pytest.param(f"[{make_document()}]", 0, 0, id="root array"),
    ],
)
def test_flatten_row_count_per_document(spark, text, by_document, by_day):
    documents_df = make_landing_df(spark, landed(text))
    assert (flatten(documents_df).count(), flatten(documents_df, "day").count()) == (
        by_document,
        by_day,
    )


def test_flatten_extracts_values_as_strings(spark):
    fields = '"uv": 12.0, "cloud": 1020.50, "temp_c": 1e3, "temp_f": 2.5E-1, "vis_km": "1.0", "is_day": true'
    text = make_document(
        make_day({"FIELDS": 0, "wind_dir": [1, {"a": None}], "humidity": None})
    ).replace('"FIELDS": 0', fields)
    flat_df = flatten(make_landing_df(spark, landed(text)))
    assert values(
        flat_df,
        "uv",
        "cloud",
        "temp_c",
        "temp_f",
        "vis_km",
        "is_day",
        "wind_dir",
        "humidity",
        "time",
    ) == [("12", "1020.5", "1000", "0.25", "1.0", "true", '[1,{"a":null}]', None, None)]


def test_variant_and_string_documents_flatten_to_same_rows(spark):
    documents_df = make_landing_df(spark, landed(make_document(DAY_WITH_TWO_HOURS)))
    assert_same_rows(
        flatten(
            documents_df.selectExpr("filename", "parse_json(src_json) AS src_json")
        ),
        flatten(documents_df),
    )


def test_flatten_rejects_unknown_pairing(spark):
    with pytest.raises(ValueError, match="pairing"):
        flatten(make_landing_df(spark), "hour")


def test_extract_load_is_idempotent_and_sets_load_timestamp(spark, tmp_path):
    tables = {
        "forecast_landing": [landed(make_document())],
        "landing_parked": [landed(make_document(), "parked.json")],
    }
    data_dir = write_tables(tmp_path / "data [1]", **tables)
    warehouse_dir = str(tmp_path / "ware{house}")
    start_ts = utc_now()
    first_load = values(
        load_flat_table(spark, data_dir, warehouse_dir), "filename", "dw_createts"
    )

    assert [name for name, _ in first_load] == ["a.json", "parked.json"]
    assert all(start_ts <= load_ts <= utc_now() for _, load_ts in first_load)
    assert Warehouse(spark, warehouse_dir).flat.parked().isEmpty()
    assert (
        values(
            load_flat_table(spark, data_dir, warehouse_dir), "filename", "dw_createts"
        )
        == first_load
    )


def test_failed_loads_queue_documents_for_retry(spark, store):
    batches = [
        Changes(make_landing_df(spark, landed(make_document(), f"{n}.json")), "feed", n)
        for n in (1, 2, 3)
    ]
    for batch in batches[:2]:
        with pytest.raises(StepError, match="^load table: "):
            store.flat.load(batch, FAILING_LOAD_TIME_EXPR)
    assert store.flat.rows().isEmpty()
    assert values(store.flat.parked(), "filename") == ["1.json", "2.json"]

    assert store.flat.load(batches[2]) == "Done"
    assert values(store.flat.rows(), "filename") == ["1.json", "2.json", "3.json"]
    assert store.flat.parked().isEmpty()
    assert values(store.run_log.runs(), "run_state") == [
        "FAILED",
        "FAILED",
        "SUCCEEDED",
    ]


def test_retried_batch_is_loaded_exactly_once(spark, store):
    batch = Changes(make_landing_df(spark, landed(make_document())), "feed")
    for _ in range(2):
        with pytest.raises(StepError):
            store.flat.load(batch, FAILING_LOAD_TIME_EXPR)
    assert [store.flat.load(batch), store.flat.load(batch)] == [
        Outcome.DONE,
        Outcome.SKIPPED,
    ]
    assert store.flat.rows().count() == 1


def test_failed_batch_from_replayable_source_is_not_queued_for_retry(spark, store):
    batch = replace(
        Changes(make_landing_df(spark, landed(make_document())), "feed"), replayed=True
    )
    with pytest.raises(StepError):
        store.flat.load(batch, FAILING_LOAD_TIME_EXPR)
    assert store.flat.parked().isEmpty()
    assert [store.flat.load(batch), store.flat.load(batch)] == [
        Outcome.DONE,
        Outcome.SKIPPED,
    ]
    assert store.flat.rows().count() == 1


def test_schema_evolution_adds_column_per_new_hour_key(spark, tmp_path):
    new_fields = {
        "snow_cm": 1.50,
        "Snow cm": "deep",
        "air": {"dust": 3},
        "Temp_C": 4,
        "${env:HOME}'`": None,
        "9": True,
    }
    documents = [
        landed(make_document(make_day(hour(**new_fields))), "new.json"),
        landed(make_document(), "plain.json"),
    ]
    wide_df = widen_flat_table(
        spark,
        write_tables(tmp_path, forecast_landing=documents, forecast_flat=[flat_row()]),
    )

    added_columns = [
        "env_home",
        "field_9",
        "snow_cm",
        "temp_c_2",
        "air",
        "snow_cm_2",
        "other_hour_fields",
    ]
    assert wide_df.columns == [*FLAT_SCHEMA, *added_columns]
    assert values(wide_df, "filename", "temp_c", *added_columns) == [
        ("a.json", "10.5", *[None] * 7),
        ("new.json", "10.5", None, "true", "deep", "4", '{"dust":3}', "1.5", None),
        ("plain.json", "10.5", *[None] * 7),
    ]


def test_schema_evolution_adds_all_new_columns_and_later_loads_populate_them(
    spark, store
):
    new_fields = {f"new_{n:03}": n for n in range(205)}
    store.flat.load(
        Changes(
            make_landing_df(spark, landed(make_document(make_day(hour(**new_fields)))))
        ),
        widen=True,
    )
    store.flat.load(
        Changes(
            make_landing_df(
                spark, landed(make_document(make_day(hour(new_204=4, fog=5))))
            )
        )
    )
    assert store.flat.wide_rows().columns == [
        *FLAT_SCHEMA,
        *new_fields,
        "other_hour_fields",
    ]
    assert values(store.flat.wide_rows(), "new_204", "other_hour_fields") == [
        ("204", None),
        ("4", '{"fog":5}'),
    ]


def test_schema_evolution_preserves_standard_columns(spark, any_data):
    standard_columns = [name for name in FLAT_SCHEMA if name != "dw_createts"]
    expected_df = (
        read_new_flat_rows(spark, any_data)
        .select(standard_columns)
        .union(flatten(read_landed_documents(spark, any_data)))
    )
    assert_same_rows(
        widen_flat_table(spark, any_data).select(standard_columns), expected_df
    )


def test_reports_include_documents_exceeding_parser_limits(spark):
    # Synthetic sections that are valid JSON but exceed Spark's nesting depth or number length limits.
    extra_sections = {
        "plain": "1",
        "deep": "[" * 50_000 + "]" * 50_000,
        "long": "9" * 5_000,
    }
    texts = [
        make_document(DAY_WITH_TWO_HOURS, region=name)[:-1] + f', "extra": {extra}}}'
        for name, extra in extra_sections.items()
    ]
    documents_df = make_landing_df(spark, *map(landed, texts))
    tables = {
        "forecast_landing": documents_df.selectExpr("*", "'INSERT' AS metadata_action")
    }

    assert values(flatten_by_day(spark, tables), "region") == sorted(
        [*extra_sections] * 2
    )
    assert values(
        document_reports.document_shape_audit(spark, tables), "shape", "documents"
    ) == [("single_day", 3)]
    assert (
        values(document_reports.document_sections(spark, tables), "section").count(
            "extra"
        )
        == 3
    )
    assert dict(values(count_hour_keys(documents_df), "key", "documents"))["time"] == 3
    path_counts_df = document_reports.document_path_census(spark, tables)
    assert dict(values(path_counts_df, "path", "documents"))["$.location.region"] == 3
