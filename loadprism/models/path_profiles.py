"""Models of the relationship between duration and response size for each request path."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from loadprism.operators.relations import filter_by_path
from loadprism.run import Run, single_run
from loadprism.sources.scratch import materialize

_FEATURE_COLUMNS = ["log_ms", "log_bytes"]


def _get_measured_requests(run: Run) -> DataFrame:
    return filter_by_path(run.requests).filter(
        (col("time_active") >= 0) & (col("bytes") >= 0)
    )


@single_run
def transfer_time_fit(run: Run, min_requests: int = 30) -> DataFrame:
    """Fit a least-squares regression of duration on size per path, using responses with status 200.

    ``base_ms`` is the intercept (fixed latency) and ``ms_per_kb`` is the slope (time per 1,000 bytes).
    """
    duration = col("time_active")
    kilobytes = col("bytes") / 1000
    duration_varies = F.min(duration) < F.max(duration)
    return (
        _get_measured_requests(run)
        .filter(col("status_code") == 200)
        .groupBy("path")
        .agg(
            count("*").alias("n"),
            regr_intercept(duration, kilobytes).alias("base_ms"),
            regr_slope(duration, kilobytes).alias("ms_per_kb"),
            when(duration_varies, regr_r2(duration, kilobytes)).alias("r_squared"),
            (F.min("bytes") < F.max("bytes")).alias("size_varies"),
        )
        .filter((col("n") >= min_requests) & col("size_varies"))
        .drop("size_varies")
    )


def _assign_nearest_centroid(points: DataFrame, centroids: list) -> DataFrame:
    """Add the index of each point's nearest centroid (``cluster_no``) and the squared ``distance`` to it."""
    distances = array(
        *(
            (col("log_ms") - float(x)) ** 2 + (col("log_bytes") - float(y)) ** 2
            for x, y in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)).cast("int") - 1
    return points.withColumns(
        {"cluster_no": nearest_index, "distance": array_min(distances)}
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list:
    """Return the centroids of ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct points."""
    distinct_points = points.select(_FEATURE_COLUMNS).distinct().take(k + 1)
    if len(distinct_points) <= k:
        return [tuple(point) for point in distinct_points] or [(0.0, 0.0)]
    vectors = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="features"
    ).transform(points)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-4).fit(vectors)
    centroids = [
        tuple(centroid)
        for centroid, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    while len(centroids) < k:
        # k-means can leave a cluster empty; reseed it with the point farthest from its nearest centroid.
        farthest_point = (
            _assign_nearest_centroid(points, centroids)
            .orderBy(desc("distance"))
            .first()
        )
        centroids.append((farthest_point.log_ms, farthest_point.log_bytes))
    return centroids


@single_run
def path_profile_clusters(run: Run, k: int = 5, seed: int = 1) -> DataFrame:
    """Cluster paths with k-means on the logarithms of their mean duration and size. Cluster 0 is the fastest."""
    points = (
        _get_measured_requests(run)
        .groupBy("path")
        .agg(
            count("*").alias("n"),
            log1p(avg("time_active")).alias("log_ms"),
            log1p(avg("bytes")).alias("log_bytes"),
        )
    )
    points = materialize(points, "path-profiles")
    return _assign_nearest_centroid(
        points, sorted(_fit_centroids(points, k, seed))
    ).drop("distance")
