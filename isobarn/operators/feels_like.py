"""A piecewise linear model of the feels-like temperature, fitted in a single pass.

Wind matters at low temperatures, humidity at high ones, and neither has much effect in between. The difference
between feels-like and air temperature is therefore modelled as linear within narrow temperature bands. Least squares
needs only per-band sums of products, so the driver collects a few aggregates per band regardless of the row count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from isobarn.functions import exprs

_COLDEST, _WARMEST, _BAND_DEGREES = -90, 60, 2
_BAND_COUNT = (_WARMEST - _COLDEST) // _BAND_DEGREES + 1
_BAND_INDEX = f"CAST(least(greatest(ceil((double(temp_c) - {_COLDEST}) / {_BAND_DEGREES}), 0), {_BAND_COUNT - 1}) AS INT)"

# Features are scaled to similar magnitudes so that they can share one ridge penalty.
_FEATURES = (
    "1D",
    "double(temp_c) / 10",
    "double(humidity) / 50",
    "sqrt(wind_kph) / 3",
    "double(wind_kph) / 10",
)

# Larger gaps from the air temperature are implausible: they are clipped and their rows progressively down-weighted.
_MAX_GAP = 40
# Sample weight for rows in an adjacent band, so that sparse and empty bands are estimated from their neighbours.
_NEIGHBOUR_WEIGHT = 0.01
_RIDGE = 1e-5


@dataclass(frozen=True)
class FeelsLikeModel:
    """A ridge regression model with one weight vector per temperature band."""

    weights: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "FeelsLikeModel":
        """Fit the model on temp_c, humidity, wind_kph (non-negative) and feelslike_c.

        With no training rows, the model predicts the air temperature.
        """
        dim = len(_FEATURES)
        terms = [f"x{index}" for index in range(dim)]
        products = ", ".join(
            f"sum(trust * {left} * {right})"
            for left in terms
            for right in (*terms, _clip_gap("gap"))
        )
        feature_exprs = (
            f"{feature} AS {term}"
            for feature, term in zip(_FEATURES, terms, strict=True)
        )
        band_stats = (
            df.selectExpr(
                f"{_BAND_INDEX} AS band",
                "double(feelslike_c) - double(temp_c) AS gap",
                *feature_exprs,
            )
            .filter("gap IS NOT NULL")
            .selectExpr(
                "*", f"pow({_MAX_GAP} / greatest(abs(gap), {_MAX_GAP}), 4) AS trust"
            )
            .groupBy("band")
            .agg(*exprs(f"array({products}) AS sums"))
            .collect()
        )
        if not band_stats:
            return cls(((0.0,) * dim,) * _BAND_COUNT)

        distance = np.abs(
            np.arange(_BAND_COUNT)[:, None] - [row.band for row in band_stats]
        )
        pooled = (
            _NEIGHBOUR_WEIGHT**distance @ [row.sums for row in band_stats]
        ).reshape(_BAND_COUNT, dim, dim + 1)
        means = pooled / pooled[:, :1, :1]
        weights = np.linalg.solve(
            means[:, :, :dim] + _RIDGE * np.eye(dim), means[:, :, dim:]
        )
        return cls(tuple(map(tuple, weights[:, :, 0].tolist())))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_c`, computed from temp_c, humidity and wind_kph only."""
        feature_weights = zip(_FEATURES, zip(*self.weights, strict=True), strict=True)
        gap_expr = " + ".join(
            f"array({', '.join(f'{weight!r}D' for weight in weights)})[band] * {feature}"
            for feature, weights in feature_weights
        )
        prediction_expr = f"double(temp_c) + {_clip_gap(gap_expr)} AS predicted_c"
        return df.selectExpr("*", f"{_BAND_INDEX} AS band").selectExpr(
            "* EXCEPT (band)", prediction_expr
        )


def _clip_gap(gap_expr: str) -> str:
    return f"least(greatest({gap_expr}, -{_MAX_GAP}), {_MAX_GAP})"
