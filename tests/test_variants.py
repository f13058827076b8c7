"""Tests for a warehouse whose landing tables store documents in VARIANT columns."""

import pytest

from isobarn.operators.flatten import flatten
from isobarn.plans import document_reports, flat_loads, flows, ingest
from isobarn.warehouse import Warehouse
from tests.builders import (
    make_day,
    make_document,
    hour,
    landed,
    make_upload,
    write_tables,
)
from tests.compare import assert_same_rows, values
from tests.test_against_sql import assert_matches_sql
from tests.test_scale import get_query_plan


@pytest.fixture(scope="module")
def converted(spark, awkward_data, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("converted"))
    ingest.convert_landing_to_variant(spark, awkward_data, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize(
    "job",
    [
        flat_loads.flatten_by_day,
        document_reports.document_sections,
        document_reports.tagged_day_payloads,
        document_reports.document_shape_audit,
        document_reports.document_path_census,
        document_reports.forecast_error_vs_current,
    ],
)
def test_variant_conversion_preserves_report_results(
    spark, awkward_data, converted, job
):
    assert_matches_sql(job(spark, converted.tables()), job, awkward_data)


def test_flatten_does_not_reparse_variant_documents(converted):
    for table in ("forecast_landing", "landing_parked"):
        assert "parseJson" not in get_query_plan(flatten(converted.tables()[table]))


def test_variant_conversion_is_idempotent(spark, awkward_data, converted):
    job = ingest.convert_landing_to_variant
    assert_matches_sql(job(spark, awkward_data, converted.folder), job, awkward_data)
    assert Warehouse(spark, converted.folder).landing.snapshot.version == 1


def test_flat_load_reads_both_converted_tables(spark, awkward_data, store):
    ingest.convert_landing_to_variant(spark, awkward_data, store.folder)
    store.flat.load(store.landing.changes_for(store.flat))
    expected_df = flat_loads.load_flat_table(spark, awkward_data)
    assert_same_rows(
        store.flat.rows().drop("dw_createts"), expected_df.drop("dw_createts")
    )


def test_files_are_ingested_exactly_once_before_and_after_conversion(
    spark, tmp_path, store
):
    deeply_nested_json = (
        make_document(make_day(hour(uv=1e-7)), region="Deep")[:-1]
        + f', "extra": {"[" * 2_000}{"]" * 2_000}}}'
    )
    before_dir = write_tables(
        tmp_path / "before",
        stage_files=[make_upload(1, "1.json", make_document(region="Before"))],
    )
    files = [
        make_upload(2, "a.json", make_document(region="Known")),
        make_upload(3, "3.json", make_document()),
        make_upload(4, "4.json", deeply_nested_json),
    ]
    after_dir = write_tables(
        tmp_path / "after",
        stage_files=files,
        forecast_landing=[landed(make_document(region="Given"))],
    )

    flows.files_to_active_forecast(spark, before_dir, store.folder)
    ingest.convert_landing_to_variant(spark, after_dir, store.folder)
    active_df = flows.files_to_active_forecast(spark, after_dir, store.folder)

    assert values(active_df, "region") == ["Before", "Deep", "Given", "North"]
    assert dict(store.landing.stored_documents().dtypes)["src_json"] == "variant"
    assert values(store.landing.documents().filter("upload_id = 4"), "src_json") == [
        deeply_nested_json
    ]
