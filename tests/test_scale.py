"""Performance tests for large, skewed tables: query plans, broadcast limits and skew handling."""

import io
import random
import re
from contextlib import redirect_stdout
from itertools import groupby

import pytest

from isobarn.operators.flatten import flatten
from isobarn.operators.joins import fetch_by_id, join_lookup, semi_join
from isobarn.operators.streaks import find_failure_streaks
from isobarn.operators.uploads import split_documents
from isobarn.plans import (
    document_reports,
    flat_checks,
    forecasts,
    history_checks,
    stage_reports,
    task_reports,
)
from isobarn.sources import tables
from isobarn.sources.tables import read_table
from tests.builders import make_df, make_task_run
from tests.compare import assert_same_rows, values


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def hot_rows(spark):
    """Return 9,000 skewed rows: a third share one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(0, 9000, 1, 12).selectExpr(key_expr)


def test_small_lookup_is_broadcast_without_shuffle(spark, hot_rows):
    plan = get_query_plan(
        join_lookup(hot_rows, spark.sql("SELECT 'hot' AS key, 1 AS fact"), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_large_lookup_distributes_hot_keys_across_partitions(spark, hot_rows):
    lookup_df = (
        hot_rows.distinct()
        .filter("key IS NULL OR key != '1'")
        .selectExpr("key", "hash(key) AS fact")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = join_lookup(hot_rows, lookup_df, ["key"])
        counts_df = (
            joined_df.selectExpr("key", "spark_partition_id() AS task")
            .groupBy("key", "task")
            .count()
        )
        assert max(values(counts_df, "count")) < 3000
        assert_same_rows(
            joined_df,
            hot_rows.selectExpr("key", "if(key = '1', NULL, hash(key)) AS fact"),
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_fetch_by_id_pushes_down_id_range_without_shuffle(spark, sample_data):
    files_df = read_table(spark, sample_data, "stage_files")
    ids_df = files_df.select("put_id").orderBy("put_id").limit(3)
    fetched_df = fetch_by_id(files_df, ids_df, "put_id")
    plan = get_query_plan(fetched_df)
    assert f"LessThanOrEqual(put_id,{max(values(ids_df, 'put_id'))})" in plan
    assert "hashpartitioning" not in plan
    assert values(fetched_df, "put_id") == values(ids_df, "put_id")


def test_fetch_by_id_pushes_down_separate_ranges_for_sparse_ids(spark, sample_data):
    ids_df = spark.sql("VALUES (3L), (9000000L), (9000001L) AS t(put_id)")
    plan = get_query_plan(
        fetch_by_id(read_table(spark, sample_data, "stage_files"), ids_df, "put_id")
    )
    assert (
        "LessThanOrEqual(put_id,3)" in plan
        and "GreaterThanOrEqual(put_id,9000000)" in plan
    )


def test_semi_join_with_small_batch_avoids_shuffle(spark, sample_data):
    filenames_df = read_table(spark, sample_data, "stage_files").select("filename")
    assert "hashpartitioning" not in get_query_plan(
        semi_join(filenames_df, spark.sql("SELECT 'a' AS filename"), "filename")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_fetch_by_id_skips_broadcast_above_limit(spark):
    assert "Broadcast" not in get_query_plan(
        fetch_by_id(spark.range(10), spark.range(5), "id")
    )


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_failure_streaks_are_merged_across_slices(spark, slices):
    rng = random.Random(slices)
    failure_rates = {"often": 0.9, "seldom": 0.2, "always": 1, "never": 0}
    feeds = rng.choices(list(failure_rates), [6, 2, 1, 1], k=300)
    is_failed = [rng.random() < failure_rates[feed] for feed in feeds]
    runs = [
        make_task_run(
            n,
            "FAILED" if is_failed[n] else "SUCCEEDED",
            f"2024-03-{10 + n // 100} 08:00",
            feed,
        )
        for n, feed in enumerate(feeds)
    ]
    expected = []
    for feed_name in failure_rates:
        run_ids = [n for n, feed in enumerate(feeds) if feed == feed_name]
        for streak in (
            list(ids)
            for failing, ids in groupby(run_ids, is_failed.__getitem__)
            if failing
        ):
            expected.append(
                (
                    streak[0],
                    len(streak),
                    min((n for n in run_ids if n > streak[-1]), default=None),
                )
            )

    streaks_df = find_failure_streaks(
        make_df(spark, "task_runs", rng.sample(runs, len(runs))), slices
    )
    assert values(
        streaks_df, "first_run.run_id", "failed_runs", "next_success.run_id"
    ) == sorted(expected, key=str)


def test_flatten_uses_single_scan_without_shuffle_or_python_udfs(spark, sample_data):
    plan = get_query_plan(flatten(read_table(spark, sample_data, "forecast_landing")))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert len([line for line in plan.splitlines() if "parseJson" in line]) == 1


def test_filtering_validated_files_does_not_reparse_json(spark, sample_data):
    plan = get_query_plan(
        split_documents(read_table(spark, sample_data, "stage_files")).filter(
            "skip_reason IS NULL"
        )
    )
    assert len([line for line in plan.splitlines() if "parseJson" in line]) == 1


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (forecasts.active_forecast, "dw_current_version_ind"),
        (forecasts.forecast_as_of_date, "dw_last_effective_dt"),
        (forecasts.active_forecast_changes, "dw_create_ts"),
        (history_checks.implausible_measures, "humidity"),
        (task_reports.recent_task_runs, "scheduled_ts"),
        (document_reports.document_shape_audit, "metadata_action"),
    ],
)
def test_filters_are_pushed_down(spark, sample_data, job, column):
    assert re.search(
        rf"PushedFilters: .*(Equal|Than)\w*\({column},",
        get_query_plan(job(spark, sample_data)),
    )


@pytest.mark.parametrize(
    "job",
    [
        stage_reports.missing_daily_files,
        stage_reports.notice_delivery_audit,
        stage_reports.file_lineage,
    ],
)
def test_file_metadata_reports_prune_payload_columns(spark, sample_data, job):
    assert not re.search(
        "ReadSchema: .*(body|src_json|temp_c)", get_query_plan(job(spark, sample_data))
    )


@pytest.mark.parametrize(
    "job",
    [
        stage_reports.file_lineage,
        document_reports.forecast_error_vs_current,
        flat_checks.merge_impact_preview,
        history_checks.history_integrity_audit,
        history_checks.stale_active_locations,
        task_reports.missed_task_runs,
        task_reports.task_outages,
    ],
)
def test_cross_row_reports_avoid_joins(spark, sample_data, job):
    assert "Join" not in get_query_plan(job(spark, sample_data))


def test_recent_task_runs_applies_top_n_limit_before_shuffle(spark, sample_data):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(task_reports.recent_task_runs(spark, sample_data)),
    )


def test_repartitions_only_tables_too_small_to_use_all_cores(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(tables, "_BUSY_TASK_BYTES", 1)
    repartitioned_df = read_table(spark, sample_data, "task_runs", spread=True)
    assert_same_rows(repartitioned_df, read_table(spark, sample_data, "task_runs"))
    assert ("Exchange" in get_query_plan(repartitioned_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 1)
    assert "Exchange" not in get_query_plan(
        read_table(spark, sample_data, "task_runs", spread=True)
    )
