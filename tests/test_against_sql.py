"""Test every job that can be expressed in SQL against its reference query run in DuckDB."""

import pytest

from isobarn.plans import (
    document_reports,
    document_reports_sql,
    flat_checks,
    flat_checks_sql,
    flat_loads,
    flat_loads_sql,
    flows,
    flows_sql,
    forecasts,
    forecasts_sql,
    history_checks,
    history_checks_sql,
    history_loads,
    history_loads_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    scheduled,
    scheduled_sql,
    stage_reports,
    stage_reports_sql,
    task_reports,
    task_reports_sql,
)
from isobarn.streaming import loads, loads_sql, monitors, monitors_sql
from tests.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.land_api_responses: ingest_sql.LAND_API_RESPONSES,
    ingest.producer_call_status: ingest_sql.PRODUCER_CALL_STATUS,
    ingest.ingest_stage_files: ingest_sql.INGEST_STAGE_FILES,
    ingest.backfill_stage_files: ingest_sql.BACKFILL_STAGE_FILES,
    ingest.convert_landing_to_variant: ingest_sql.CONVERT_LANDING_TO_VARIANT,
    scheduled.run_scheduled_tasks: scheduled_sql.RUN_SCHEDULED_TASKS,
    stage_reports.list_stage_files: stage_reports_sql.LIST_STAGE_FILES,
    stage_reports.skipped_file_report: stage_reports_sql.SKIPPED_FILE_REPORT,
    stage_reports.overwritten_file_report: stage_reports_sql.OVERWRITTEN_FILE_REPORT,
    stage_reports.missing_daily_files: stage_reports_sql.MISSING_DAILY_FILES,
    stage_reports.notice_delivery_audit: stage_reports_sql.NOTICE_DELIVERY_AUDIT,
    stage_reports.file_lineage: stage_reports_sql.FILE_LINEAGE,
    stage_reports.ignored_deletes_report: stage_reports_sql.IGNORED_DELETES_REPORT,
    flat_loads.load_flat_table: flat_loads_sql.LOAD_FLAT_TABLE,
    flat_loads.flatten_by_day: flat_loads_sql.FLATTEN_BY_DAY,
    document_reports.document_sections: document_reports_sql.DOCUMENT_SECTIONS,
    document_reports.tagged_day_payloads: document_reports_sql.TAGGED_DAY_PAYLOADS,
    document_reports.document_shape_audit: document_reports_sql.DOCUMENT_SHAPE_AUDIT,
    document_reports.document_path_census: document_reports_sql.DOCUMENT_PATH_CENSUS,
    document_reports.forecast_error_vs_current: document_reports_sql.FORECAST_ERROR_VS_CURRENT,
    flat_checks.typed_forecast_batch: flat_checks_sql.TYPED_FORECAST_BATCH,
    flat_checks.rejected_flat_rows: flat_checks_sql.REJECTED_FLAT_ROWS,
    flat_checks.conversion_failure_report: flat_checks_sql.CONVERSION_FAILURE_REPORT,
    flat_checks.flat_null_profile: flat_checks_sql.FLAT_NULL_PROFILE,
    flat_checks.merge_impact_preview: flat_checks_sql.MERGE_IMPACT_PREVIEW,
    flat_checks.rerun_queue_ledger: flat_checks_sql.RERUN_QUEUE_LEDGER,
    history_loads.load_forecast_history: history_loads_sql.LOAD_FORECAST_HISTORY,
    history_loads.merge_batch_with_quarantine: history_loads_sql.MERGE_BATCH_WITH_QUARANTINE,
    history_loads.merge_latest_file_only: history_loads_sql.MERGE_LATEST_FILE_ONLY,
    history_loads.release_quarantined_rows: history_loads_sql.RELEASE_QUARANTINED_ROWS,
    history_loads.undo_history_loads: history_loads_sql.UNDO_HISTORY_LOADS,
    history_loads.repair_history_intervals: history_loads_sql.REPAIR_HISTORY_INTERVALS,
    history_loads.merge_changed_hours: history_loads_sql.MERGE_CHANGED_HOURS,
    history_loads.upsert_latest_forecast: history_loads_sql.UPSERT_LATEST_FORECAST,
    history_loads.export_forecast_documents: history_loads_sql.EXPORTED_DOCUMENT_LIST,
    flows.files_to_active_forecast: flows_sql.FILES_TO_ACTIVE_FORECAST,
    flows.api_replies_to_history: flows_sql.API_REPLIES_TO_HISTORY,
    forecasts.active_forecast: forecasts_sql.ACTIVE_FORECAST,
    forecasts.forecast_as_of_date: forecasts_sql.FORECAST_AS_OF_DATE,
    forecasts.active_forecast_changes: forecasts_sql.ACTIVE_FORECAST_CHANGES,
    forecasts.location_version_timeline: forecasts_sql.LOCATION_VERSION_TIMELINE,
    forecasts.forecast_revisions: forecasts_sql.FORECAST_REVISIONS,
    forecasts.daily_forecast_summary: forecasts_sql.DAILY_FORECAST_SUMMARY,
    forecasts.astro_calendar: forecasts_sql.ASTRO_CALENDAR,
    forecasts.forecast_hours_in_utc: forecasts_sql.FORECAST_HOURS_IN_UTC,
    history_checks.primary_key_duplicates: history_checks_sql.PRIMARY_KEY_DUPLICATES,
    history_checks.history_integrity_audit: history_checks_sql.HISTORY_INTEGRITY_AUDIT,
    history_checks.incomplete_forecast_days: history_checks_sql.INCOMPLETE_FORECAST_DAYS,
    history_checks.repeated_active_hours: history_checks_sql.REPEATED_ACTIVE_HOURS,
    history_checks.stale_active_locations: history_checks_sql.STALE_ACTIVE_LOCATIONS,
    history_checks.late_file_takeovers: history_checks_sql.LATE_FILE_TAKEOVERS,
    history_checks.location_spelling_variants: history_checks_sql.LOCATION_SPELLING_VARIANTS,
    history_checks.unit_pair_audit: history_checks_sql.UNIT_PAIR_AUDIT,
    history_checks.implausible_measures: history_checks_sql.IMPLAUSIBLE_MEASURES,
    models.cluster_location_climates: models_sql.LOCATION_CLIMATES,
    models.learn_feelslike_fill: models_sql.HELD_OUT_HOURS,
    task_reports.recent_task_runs: task_reports_sql.RECENT_TASK_RUNS,
    task_reports.task_failures_by_step: task_reports_sql.TASK_FAILURES_BY_STEP,
    task_reports.task_outages: task_reports_sql.TASK_OUTAGES,
    task_reports.missed_task_runs: task_reports_sql.MISSED_TASK_RUNS,
    task_reports.task_handover_margins: task_reports_sql.TASK_HANDOVER_MARGINS,
    loads.auto_ingest_stream: loads_sql.AUTO_INGEST_STREAM,
    loads.load_flat_table_stream: loads_sql.LOAD_FLAT_TABLE_STREAM,
    loads.load_forecast_history_stream: loads_sql.LOAD_FORECAST_HISTORY_STREAM,
    loads.landing_to_history_stream: loads_sql.LANDING_TO_HISTORY_STREAM,
    monitors.stream_active_forecast: monitors_sql.STREAM_ACTIVE_FORECAST,
    monitors.stream_file_arrivals: monitors_sql.STREAM_FILE_ARRIVALS,
    monitors.stream_validation_counts: monitors_sql.STREAM_VALIDATION_COUNTS,
}

# Output columns omitted from the reference SQL. They must be non-null; other tests check their values.
EXCLUDED_COLUMN_BY_JOB = {
    ingest.ingest_stage_files: "created_ts",
    ingest.backfill_stage_files: "created_ts",
    flat_loads.load_flat_table: "dw_createts",
    loads.load_flat_table_stream: "dw_createts",
    history_loads.export_forecast_documents: "body",
    models.cluster_location_climates: "cluster_id",
    models.learn_feelslike_fill: "predicted_c",
}

JOBS_WITH_JOINS = [
    ingest.backfill_stage_files,
    stage_reports.skipped_file_report,
    history_loads.load_forecast_history,
    history_loads.merge_latest_file_only,
    history_loads.repair_history_intervals,
    flows.api_replies_to_history,
    loads.auto_ingest_stream,
    loads.load_forecast_history_stream,
]


def assert_matches_sql(result_df, job, data_dir):
    actual = result_df.toArrow()
    if job in EXCLUDED_COLUMN_BY_JOB:
        assert actual[EXCLUDED_COLUMN_BY_JOB[job]].null_count == 0
        actual = actual.drop_columns(EXCLUDED_COLUMN_BY_JOB[job])
    assert_same_rows(actual, run_sql(data_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, any_data, job):
    assert_matches_sql(job(spark, any_data), job, any_data)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("job", JOBS_WITH_JOINS, ids=lambda job: job.__name__)
def test_job_matches_sql_without_broadcast_joins(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), job, sample_data)


def test_edge_case_data_produces_rows_for_every_job(awkward_data):
    assert [
        job.__name__
        for job, sql in SQL_BY_JOB.items()
        if run_sql(awkward_data, sql).num_rows == 0
    ] == []
