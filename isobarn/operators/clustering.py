"""K-means clustering on standardised columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_MAX_ATTEMPTS = 8
_MAX_ITERATIONS = 200
# Convergence tolerance in standard deviations; smaller centroid shifts no longer change cluster assignments.
_TOLERANCE = 1e-4


def with_clusters(
    df: DataFrame, columns: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based `cluster_id` that assigns each row to one of `num_clusters` non-empty clusters.

    If there are fewer distinct feature vectors than clusters, each vector gets its own cluster. Distance is Euclidean,
    with each column scaled by its population standard deviation; constant columns are ignored. The input is scanned
    several times, so it should be checkpointed or stored.
    """
    stat_exprs = [
        f"struct(avg({name}), if(min({name}) < max({name}), 1 / stddev_pop({name}), 0))"
        for name in columns
    ]
    count, *stats = df.selectExpr("count(*)", *stat_exprs).first()
    if count == 0:
        return df.selectExpr("*", "0 AS cluster_id")
    standardised = [
        f"({name} - {mean!r}D) * {scale!r}D"
        for name, (mean, scale) in zip(columns, stats, strict=True)
    ]
    scaled_df = df.selectExpr("*", f"array({', '.join(standardised)}) AS position")

    centroids = [
        row.position
        for row in scaled_df.select("position").distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = _fit_centroids(scaled_df, num_clusters, seed)

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(position[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )

    candidates = ", ".join(
        f"named_struct('distance', {squared_distance_sql(centroid)}, 'id', {cluster_id})"
        for cluster_id, centroid in enumerate(sorted(centroids))
    )
    return scaled_df.selectExpr(
        "* EXCEPT (position)", f"array_min(array({candidates})).id AS cluster_id"
    )


def _fit_centroids(scaled_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    features_df = scaled_df.select(array_to_vector(col("position")).alias("features"))
    # K-means can produce an empty cluster, so retry with a different seed and more initialisation steps.
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"found no {k} non-empty clusters in {_MAX_ATTEMPTS} attempts")
