"""All-pairs shortest paths between zones, weighted by observed travel time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from cabclock.operators.joins import lookup_join
from cabclock.operators.quantiles import exact_quantiles
from cabclock.operators.travel_times import filter_trips_with_zones
from cabclock.schemas import ZONE_PAIR_COLUMNS
from cabclock.sources.scratch import materialize

_ZONE_PAIR_COLUMNS = ("from_zone_id", "to_zone_id")

# Rounding error from summing the same edges in a different order must not count as an improvement.
_TOLERANCE = 1e-12


def build_zone_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median ``minutes`` for pairs of distinct zones with at least ``min_trips`` trips."""
    zone_trips = (
        filter_trips_with_zones(trips)
        .select(*ZONE_PAIR_COLUMNS, "min_duration")
        .toDF(*_ZONE_PAIR_COLUMNS, "min_duration")
    )
    cross_zone_trips = zone_trips.filter(col("from_zone_id") != col("to_zone_id"))
    medians = exact_quantiles(
        cross_zone_trips, _ZONE_PAIR_COLUMNS, "min_duration", {"minutes": 0.5}
    )
    return medians.filter(col("size") >= min_trips).drop("size")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest-path and direct-edge durations for every connected zone pair.

    Each iteration extends the newly improved paths with all known paths. This doubles the number
    of hops covered, so even a path through every zone needs only a few iterations.
    """
    minutes = col("path_minutes")
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = improved_paths = materialize(
        edges.selectExpr(
            *_ZONE_PAIR_COLUMNS, "minutes AS path_minutes", "minutes AS direct_minutes"
        )
    )
    while not improved_paths.isEmpty():
        # Partition by origin zone so that only the best path to each destination is shuffled.
        by_origin = improved_paths.repartition(num_partitions, "from_zone_id")
        prefixes = by_origin.select(*_ZONE_PAIR_COLUMNS, minutes).toDF(
            "from_zone_id", "via", "so_far"
        )
        suffixes = paths.select(*_ZONE_PAIR_COLUMNS, minutes).toDF(
            "via", "to_zone_id", "rest"
        )
        candidate_paths = (
            lookup_join(prefixes, suffixes, ["via"], "from_zone_id", "inner")
            .filter(col("from_zone_id") != col("to_zone_id"))
            .select(*_ZONE_PAIR_COLUMNS, (col("so_far") + col("rest")).alias("chained"))
        )
        current_best = F.min(minutes)
        candidate_best = F.min("chained")
        paths = materialize(
            paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy(*_ZONE_PAIR_COLUMNS)
            .agg(
                least(current_best, candidate_best).alias("path_minutes"),
                F.min("direct_minutes").alias("direct_minutes"),
                (
                    current_best.isNull()
                    | (candidate_best < current_best * (1 - _TOLERANCE))
                ).alias("improved"),
            )
        )
        improved_paths = paths.filter("improved")
    return paths.drop("improved")
