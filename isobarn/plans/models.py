"""Machine learning models trained on the forecast history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.measures import is_plausible
from isobarn.operators.clustering import with_clusters
from isobarn.operators.feels_like import FeelsLikeModel
from isobarn.schemas import LOCATION_KEY
from isobarn.session import checkpoint
from isobarn.sources.tables import Tables, read_table

TRAINING_CUTOFF = date(2024, 3, 20)

_FEATURE_COLUMNS = ("temp_c", "humidity", "wind_kph")


def cluster_location_climates(
    spark: SparkSession, data: Tables, clusters: int = 5
) -> DataFrame:
    """Cluster locations by mean temperature, humidity and wind so that similar locations can be compared.

    The history is scanned once; clustering runs on one row per location.
    """
    # Divide exact integers so that equal means produce bit-identical doubles, regardless of the input rows.
    mean_exprs = [
        f"double(sum({name}) * 100) / (count(*) * 100) AS avg_{name}"
        for name in _FEATURE_COLUMNS
    ]
    climates_df = (
        _read_plausible_hours(spark, data)
        .groupBy(*LOCATION_KEY)
        .agg(*exprs(*mean_exprs))
    )
    return with_clusters(
        checkpoint(climates_df), [f"avg_{name}" for name in _FEATURE_COLUMNS], clusters
    )


def learn_feelslike_fill(
    spark: SparkSession, data: Tables, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on temperature, humidity and wind to impute feels-like temperatures missing from the API.

    Returns the rows excluded from training, with `predicted_c`: those with a null label, and those on or after
    `learn_before`, which form a holdout set for evaluation.
    """
    hours_df = _read_plausible_hours(spark, data).selectExpr(
        *LOCATION_KEY,
        "time",
        "dw_source_create_nm",
        *_FEATURE_COLUMNS,
        "feelslike_c",
        "forecast_date",
    )
    is_training_row = (
        f"(feelslike_c IS NOT NULL AND forecast_date < DATE '{learn_before}')"
    )
    return FeelsLikeModel.fit(hours_df.filter(is_training_row)).predict(
        hours_df.filter(f"NOT {is_training_row}").drop("forecast_date")
    )


def _read_plausible_hours(spark: SparkSession, data: Tables) -> DataFrame:
    return read_table(spark, data, "forecast_history").filter(
        is_plausible(*_FEATURE_COLUMNS)
    )
