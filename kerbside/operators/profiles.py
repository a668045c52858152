"""K-means clustering of stops by their hourly departure distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    struct,
    transform,
    xxhash64,
)

from kerbside.functions.clock import parse_clock_hour
from kerbside.sources.storage import pin

Centroids = list[list[float]]

_HOURS = range(24)
# Shares are summed as fixed-point integers so that results are bit-for-bit reproducible.
_FIXED_POINT_SCALE = 10**9
_CONVERGENCE_THRESHOLD = 0.02


def build_stop_profiles(calls: DataFrame) -> DataFrame:
    """Compute each stop's departure count, peak hour and 24 hourly shares of departures."""
    departures = (
        calls.select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            parse_clock_hour(col("departure_time")),
        )
        .toDF("trip_id", "stop_sequence", "stop_id", "hour")
        .distinct()
    )
    hourly_counts = expr(
        f"array({', '.join(f'count_if(hour = {hour})' for hour in _HOURS)})"
    )
    return (
        departures.groupBy("stop_id")
        .agg(F.count("hour").alias("departures"), hourly_counts.alias("by_hour"))
        .filter("departures > 0")
        .select(
            "stop_id",
            "departures",
            (array_position("by_hour", array_max("by_hour")) - 1).alias("peak_hour"),
            transform("by_hour", lambda count: count / col("departures")).alias(
                "profile"
            ),
        )
    )


def _with_nearest_centroid(
    stops: DataFrame, name: str, centroids: Centroids
) -> DataFrame:
    """Add ``struct<distance, cluster>`` for the nearest centroid by squared Euclidean distance."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in c)})" for c in centroids
    )
    distance_sql = "aggregate(zip_with(profile, centre, (p, c) -> p - c), 0D, (sum, d) -> sum + d * d)"
    candidate_sql = f"named_struct('distance', {distance_sql}, 'cluster', bigint(k))"
    nearest_sql = (
        f"array_min(transform(array({centroids_sql}), (centre, k) -> {candidate_sql}))"
    )
    return stops.withColumn(name, expr(nearest_sql))


def _fit_centroids(stops: DataFrame, num_clusters: int, max_passes: int) -> Centroids:
    """Run Lloyd's algorithm until the share of reassigned stops meets the convergence threshold.

    Each iteration is one scan and collects only one row of sums per cluster to the driver.
    """
    seeds = stops.select("profile").distinct().orderBy(xxhash64("profile"), "profile")
    centroids = prev_centroids = [row.profile for row in seeds.take(num_clusters)]
    sums_sql = ", ".join(
        f"sum(bigint(profile[{hour}] * {_FIXED_POINT_SCALE}))" for hour in _HOURS
    )
    centroids_are_means = False
    if len(centroids) < num_clusters:
        return centroids
    for _ in range(max_passes):
        assigned = _with_nearest_centroid(
            _with_nearest_centroid(stops, "now", centroids), "was", prev_centroids
        )
        sums = (
            assigned.groupBy("now.cluster")
            .agg(
                F.count("*").alias("stops"),
                expr("count_if(now.cluster != was.cluster)").alias("moved"),
                expr(f"array({sums_sql})").alias("units"),
            )
            .collect()
        )
        reassigned_share = sum(row.moved for row in sums) / sum(
            row.stops for row in sums
        )
        if centroids_are_means and reassigned_share <= _CONVERGENCE_THRESHOLD:
            return prev_centroids
        prev_centroids = centroids
        centroids_are_means = len(sums) == num_clusters
        centroids = [
            [u / _FIXED_POINT_SCALE / row.stops for u in row.units]
            for row in sorted(sums)
        ]
        while len(centroids) < num_clusters:
            farthest_profile = F.max(struct("now.distance", "profile")).profile
            centroids.append(
                _with_nearest_centroid(stops, "now", centroids)
                .agg(farthest_profile)
                .first()[0]
            )
    raise RuntimeError(f"the clusters had not settled after {max_passes} passes")


def cluster_stops(
    profiles: DataFrame, num_clusters: int = 6, max_passes: int = 1000
) -> DataFrame:
    """Deterministically assign a k-means cluster to each row from ``build_stop_profiles``.

    Raises ``RuntimeError`` if the clusters do not converge within ``max_passes`` iterations.
    """
    stops = pin(profiles)
    centroids = _fit_centroids(stops, num_clusters, max_passes) or [
        [0.0 for _ in _HOURS]
    ]
    return _with_nearest_centroid(stops, "nearest", centroids).select(
        "stop_id", "departures", "peak_hour", col("nearest.cluster").alias("cluster_id")
    )
