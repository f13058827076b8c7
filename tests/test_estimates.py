"""Tests for approximate aggregations against exact results, and for models against holdout data."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from isobarn.plans import flat_checks, flat_checks_sql, forecasts, forecasts_sql, models
from isobarn.schemas import HISTORY_SCHEMA
from tests.builders import flat_row, make_df, make_history_row
from tests.compare import run_sql, values

FEATURE_COLUMNS = ["avg_temp_c", "avg_humidity", "avg_wind_kph"]


def test_approx_distinct_counts_are_within_tolerance(spark, any_data):
    exact_rows = run_sql(any_data, flat_checks_sql.EXACT_FLAT_CARDINALITY).to_pylist()
    estimates = flat_checks.approx_flat_cardinality(spark, any_data).collect()
    estimates_by_key = {(row.load_date, row.column_name): row for row in estimates}
    assert len(estimates_by_key) == len(exact_rows)
    for expected in exact_rows:
        row = estimates_by_key[expected["load_date"], expected["column_name"]]
        assert row.filled_rows == expected["filled_rows"]
        tolerance = 2 if row.filled_rows else 0
        assert row.distinct_estimate == pytest.approx(
            expected["distinct_values"], rel=0.05, abs=tolerance
        )


def test_approx_distinct_counts_handle_empty_strings_and_high_cardinality(spark):
    single_row_df = make_df(spark, "forecast_flat", [flat_row(wind_dir="")])
    exploded_df = single_row_df.selectExpr(
        "* EXCEPT (uv)", "explode(CAST(sequence(1, 100000) AS ARRAY<STRING>)) AS uv"
    )
    estimates_df = flat_checks.approx_flat_cardinality(
        spark, {"forecast_flat": exploded_df}
    )
    actual = dict(values(estimates_df, "column_name", "distinct_estimate"))
    assert (actual["wind_dir"], actual["cloud"], actual["uv"]) == (
        1,
        0,
        pytest.approx(100_000, rel=0.05),
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    exact_rows = run_sql(any_data, forecasts_sql.SORTED_MEASURE_VALUES).to_pylist()
    amounts_by_key = {
        (row["country"], row["measure"]): row["amounts"] for row in exact_rows
    }
    estimates = forecasts.approx_measure_quantiles(spark, any_data).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, pct) for key in amounts_by_key for pct in (1, 50, 95, 99)
    )
    for row in estimates:
        amounts = amounts_by_key[row.country, row.measure]
        lower_rank = bisect_left(amounts, row.estimate)
        upper_rank = bisect_right(amounts, row.estimate)
        assert row.value_count == len(amounts)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(amounts) - 0.005
            <= row.pct / 100
            <= upper_rank / len(amounts) + 0.005
        )


def assert_assigned_to_nearest_centroid(clustered_df):
    locations = clustered_df.toPandas()
    feature_std = (
        locations[FEATURE_COLUMNS]
        .std(ddof=0)
        .where(locations[FEATURE_COLUMNS].nunique() > 1, np.inf)
    )
    scaled_features = locations[FEATURE_COLUMNS] / feature_std
    centroids = scaled_features.groupby(locations.cluster_id).mean()
    assert list(centroids.index) == list(
        range(min(5, len(locations[FEATURE_COLUMNS].drop_duplicates())))
    )
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(scaled_features)), locations.cluster_id
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98


def test_locations_are_assigned_to_nearest_centroid(spark, sample_data):
    assert_assigned_to_nearest_centroid(
        models.cluster_location_climates(spark, sample_data)
    )


@pytest.mark.parametrize(
    "temperatures",
    [
        pytest.param([1], id="one"),
        pytest.param([1, 1, 2], id="two kinds"),
        pytest.param([1, 2, 3, 4, 5, 5], id="five kinds"),
        pytest.param([0] * 200 + [0.01, 0.02, 0.03, 0.04, 60], id="nearly all alike"),
        pytest.param([n % 997 / 20 for n in range(0, 9000, 7)], id="no natural groups"),
    ],
)
def test_clustering_handles_edge_case_distributions(spark, temperatures):
    rows = [
        make_history_row(str(n), temp_c=temp, humidity="0.1", wind_kph=3)
        for n, temp in enumerate(temperatures)
    ]
    assert_assigned_to_nearest_centroid(
        models.cluster_location_climates(
            spark, {"forecast_history": make_df(spark, HISTORY_SCHEMA, rows)}
        )
    )


def compute_holdout_mae(predictions_df):
    return predictions_df.selectExpr(
        "avg(abs(predicted_c - feelslike_c))", "double(avg(abs(temp_c - feelslike_c)))"
    ).first()


def test_feelslike_model_outperforms_air_temperature_baseline_on_holdout(
    spark, sample_data
):
    model_mae, baseline_mae = compute_holdout_mae(
        models.learn_feelslike_fill(spark, sample_data)
    )
    assert model_mae <= baseline_mae / 2


def test_sentinel_values_and_holdout_labels_do_not_affect_predictions(spark):
    rng = random.Random(1)

    def make_hourly_row(time, **overrides):
        temp = rng.randint(-50, 50) / 10
        wind = rng.randint(0, 40)
        weather = {
            "temp_c": temp,
            "humidity": 60,
            "wind_kph": wind,
            "feelslike_c": round(temp - wind / 5, 2),
        }
        return make_history_row(time=time, **{**weather, **overrides})

    train_rows = [make_hourly_row("2024-03-11 00:00") for _ in range(300)]
    holdout_rows = [make_hourly_row("2024-03-25 00:00") for _ in range(30)]
    outlier_rows = [
        make_hourly_row("2024-03-11 00:00", temp_c=temp, wind_kph=500, feelslike_c=None)
        for temp in (-90, 60)
    ]

    def fit_predict(rows):
        return models.learn_feelslike_fill(
            spark, {"forecast_history": make_df(spark, HISTORY_SCHEMA, rows)}
        )

    clean_df = fit_predict(train_rows + holdout_rows + outlier_rows)
    sentinel_row = make_hourly_row("2024-03-11 00:00", feelslike_c=-9999)
    perturbed_df = fit_predict(
        [
            *train_rows,
            sentinel_row,
            *({**row, "feelslike_c": 30} for row in holdout_rows),
            *outlier_rows,
        ]
    )

    assert compute_holdout_mae(clean_df)[0] < 0.05
    assert np.isfinite(values(clean_df, "predicted_c")).all()
    assert sorted(values(perturbed_df, "predicted_c")) == pytest.approx(
        sorted(values(clean_df, "predicted_c")), abs=1e-6
    )
