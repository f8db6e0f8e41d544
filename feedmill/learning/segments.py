"""Segment users with k-means on their profile counters, as a data-driven alternative to the fixed popularity tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.ingest.deliveries import latest_profiles
from feedmill.sources.scratch import materialize

Point = tuple[float, ...]

_COUNTERS = schemas.USER_COUNTERS.names
_FEATURE_COLUMNS = [f"log_{counter}" for counter in _COUNTERS]


def _squared_distance(centre: Point) -> Column:
    return F.expr(
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_FEATURE_COLUMNS, centre)
        )
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the zero-based index of the nearest centroid."""
    distances = F.array(*map(_squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _cluster_means(users: DataFrame, centroids: list[Point]) -> dict[int, Point]:
    """Return the mean feature vector of each non-empty cluster, keyed by centroid index."""
    means = users.groupBy(_nearest_centroid(centroids)).agg(
        *map(F.avg, _FEATURE_COLUMNS)
    )
    return {index: tuple(mean) for index, *mean in means.collect()}


def _fit_kmeans(
    users: DataFrame, k: int, seed: int
) -> tuple[list[Point], dict[int, Point]]:
    """Return the centroids and means of ``k`` non-empty clusters, capping ``k`` at the number of distinct points."""
    centroids = [
        tuple(row) for row in users.select(*_FEATURE_COLUMNS).distinct().take(k + 1)
    ]
    if len(centroids) > k:
        vectors = users.select(
            array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
        )
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(vectors)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    else:
        k = len(centroids)
    means = _cluster_means(users, centroids) if centroids else {}
    while len(means) < k:
        # Reseed an empty cluster with the point farthest from its nearest remaining centroid.
        centroids = [centroids[index] for index in means]
        farthest_first = users.orderBy(
            F.array_min(F.array(*map(_squared_distance, centroids))).desc()
        )
        centroids.append(tuple(farthest_first.select(*_FEATURE_COLUMNS).first()))
        means = _cluster_means(users, centroids)
    return centroids, means


def user_segments(landing: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return the ``segment`` and the ``distance`` from its mean for every user with a complete profile.

    Features are ln(1 + counter) of a user's four latest counters. Segments are numbered from 1 by ascending followers.
    """
    profiles = latest_profiles(
        landing,
        *(F.col(f"user_public_metrics_{name}").alias(name) for name in _COUNTERS),
    )
    complete = profiles.filter(" AND ".join(f"{counter} >= 0" for counter in _COUNTERS))
    users = materialize(complete).withColumns(
        {
            feature: F.log1p(counter)
            for feature, counter in zip(_FEATURE_COLUMNS, _COUNTERS)
        }
    )

    centroids, means = _fit_kmeans(users, k, seed)
    if not centroids:
        return users.selectExpr(
            "user_id", "followers_count", "1 AS segment", "0D AS distance"
        )
    clusters_by_followers = sorted(means, key=means.get)
    segment_structs = F.array(
        *(
            F.struct(
                F.lit(clusters_by_followers.index(index) + 1).alias("segment"),
                F.sqrt(_squared_distance(means[index])).alias("distance"),
            )
            for index in range(len(centroids))
        )
    )
    assigned = users.withColumn(
        "placement", F.get(segment_structs, _nearest_centroid(centroids))
    )
    return assigned.select("user_id", "followers_count", "placement.*")
