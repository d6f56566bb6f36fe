"""Segment users by reporting frequency and latest count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.plans.feed import select_with_parsed_count
from tallyfold.session import materialize

_FEATURE_COLUMNS = ["log_reports", "log_count"]


def segment_users(
    reports: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each known user a k-means `segment`, numbered from 0 by ascending count.

    Both features derive from integers, so many users share a point. K-means runs on the distinct
    points weighted by user count, which gives the same centroids at much lower cost.
    """
    latest_count = F.greatest(F.max_by("cnt_value", "report_id"), F.lit(0))
    users = materialize(
        select_with_parsed_count(
            reports.filter(F.col("user_id") != ""), "user_id", "report_id"
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.log1p(F.count("*")).alias("log_reports"),
            F.log1p(latest_count).alias("log_count"),
        )
    )
    centroids = sorted(
        _fit_centroids(users, num_segments, seed), key=lambda centroid: centroid[::-1]
    )
    distances = F.array(
        *(
            F.hypot(F.col("log_reports") - x, F.col("log_count") - y)
            for x, y in centroids
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    users: DataFrame, num_segments: int, seed: int
) -> list[tuple[float, float]]:
    points = materialize(
        users.groupBy(*_FEATURE_COLUMNS).count().sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    first_points = points.select(*_FEATURE_COLUMNS).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return first_points or [(0.0, 0.0)]
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=200, tol=0.005
    )
    model = kmeans.fit(
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
            points
        )
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
