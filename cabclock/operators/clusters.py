"""K-means clustering of pickup locations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, col, count, floor, struct

from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import materialize, scratch_scope

CITY_LATITUDES = (40.55, 40.95)
CITY_LONGITUDES = (-74.05, -73.75)

_CELL_DEGREES = 0.001
_CONVERGENCE_TOLERANCE_DEGREES = 0.0005
_MAX_ITERATIONS = 200

Point = tuple[float, float]


def cluster_pickups(
    trips: DataFrame,
    k: int = 20,
    lat_bounds: tuple[float, float] = CITY_LATITUDES,
    lng_bounds: tuple[float, float] = CITY_LONGITUDES,
) -> DataFrame:
    """Compute k-means centres of the pickups within the bounds, using Euclidean distance in degrees.

    Most iterations run on a grid of weighted cells, whose size depends only on the area. The
    centres are then refined and evaluated on the individual pickups, usually in a single pass.
    """
    spark = trips.sparkSession
    points = trips.select("pickup_latitude", "pickup_longitude").toDF("lat", "lng")
    points = points.filter(
        col("lat").between(*lat_bounds) & col("lng").between(*lng_bounds)
    )
    with scratch_scope(spark):
        centres = _fit_grid_centres(points, k)
    return create_report_df(
        spark,
        _refine_centres(points, centres, k) if centres else [],
        "cluster_no int, centre_lat double, centre_lng double, trips bigint, squared_error double",
    )


def _fit_grid_centres(points: DataFrame, k: int) -> list[Point]:
    cells = materialize(
        points.groupBy(*(floor(col(axis) / _CELL_DEGREES) for axis in points.columns))
        .agg(
            avg("lat").alias("lat"), avg("lng").alias("lng"), count("*").alias("trips")
        )
        .select("lat", "lng", "trips")
    )
    if len(first_cells := cells.take(k + 1)) <= k:
        return sorted((cell.lat, cell.lng) for cell in first_cells)
    vectors = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        cells
    )
    kmeans = KMeans(
        k=k,
        weightCol="trips",
        tol=_CONVERGENCE_TOLERANCE_DEGREES / 2,
        maxIter=100,
        seed=1,
    )
    return sorted(
        (float(lat), float(lng)) for lat, lng in kmeans.fit(vectors).clusterCenters()
    )


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    squared_distances_sql = ", ".join(
        f"pow(lat - {lat}D, 2) + pow(lng - {lng}D, 2)" for lat, lng in centres
    )
    distances_df = points.selectExpr("*", f"array({squared_distances_sql}) AS gaps")
    return distances_df.withColumn("error", array_min("gaps")).selectExpr(
        "lat", "lng", "error", "array_position(gaps, error) - 1 AS cluster_no"
    )


def _refine_centres(points: DataFrame, centres: list[Point], k: int) -> list[tuple]:
    """Run Lloyd's algorithm to convergence, splitting clusters while there are fewer than ``k``."""
    just_split = False
    for _ in range(_MAX_ITERATIONS):
        points_by_cluster = _assign_clusters(points, centres).groupBy("cluster_no")
        is_divisible = (F.min("lat") < F.max("lat")) | (F.min("lng") < F.max("lng"))
        clusters = sorted(
            points_by_cluster.agg(
                struct(avg("lat"), avg("lng")).alias("mean"),
                count("*").alias("trips"),
                F.sum("error").alias("error"),
                is_divisible.alias("divisible"),
            ).collect()
        )
        by_error_desc = sorted(clusters, key=lambda cluster: -cluster.error)
        to_split = [c.cluster_no for c in by_error_desc if c.divisible][
            : k - len(clusters)
        ]
        max_shift = max(math.dist(c.mean, centres[c.cluster_no]) for c in clusters)
        if (
            not to_split
            and not just_split
            and max_shift <= _CONVERGENCE_TOLERANCE_DEGREES
        ):
            return [
                (i, *centres[c.cluster_no], c.trips, c.error)
                for i, c in enumerate(clusters)
            ]
        centres = [tuple(cluster.mean) for cluster in clusters]
        if just_split := bool(to_split):
            farthest_points = dict(
                points_by_cluster.agg(F.max(struct("error", "lat", "lng"))).collect()
            )
            centres += [farthest_points[cluster_no][1:] for cluster_no in to_split]
    raise RuntimeError(f"The centres did not settle in {_MAX_ITERATIONS} passes")
