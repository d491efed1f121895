"""Exact nearest-neighbour join of pickups to known places, robust to skew on either side.

Space is partitioned into a grid of cubes, each with the candidate places for the pickups in it.
A cube with too many candidates is subdivided, and a candidate is pruned if the place closest to the
child cube's centre is nearer everywhere in it (the filtering rule of Kanungo et al., 2002). A cube
with too many pickups is salted across several tasks. This bounds each task's input on both sides.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
)

from cabclock.functions.geo import haversine_sql, to_cartesian_miles
from cabclock.operators import point_search
from cabclock.operators.joins import lookup_join
from cabclock.operators.replies import has_location
from cabclock.sources.scratch import materialize

cloudpickle.register_pickle_by_value(point_search)

SEARCH_RADIUS_MILES = 0.25

_AXES = ("x", "y", "z")
_PLACE_COLUMNS = ("address_key", "place_lat", "place_lng")
_SPLITS_PER_AXIS = 4

# Stop subdividing at roughly coordinate precision; cubes this small keep all their candidates.
_MIN_CUBE_EDGE_MILES = 1e-9
_TOLERANCE_MILES = 1e-11


def nearest_places(
    trips: DataFrame,
    places: DataFrame,
    radius: float = SEARCH_RADIUS_MILES,
    places_per_task: int = 50_000,
    pickups_per_task: int = 50_000,
) -> DataFrame:
    """Return the nearest place's ``address_key`` and ``place_miles`` per trip with a valid pickup.

    Both are null if no place lies within ``radius`` miles. Ties are broken by the smallest key.
    """
    edge = 2 * radius
    pickups = (
        trips.selectExpr("trip_id", "pickup_latitude AS lat", "pickup_longitude AS lng")
        .filter("lat >= -90 AND lat <= 90 AND lng >= -180 AND lng <= 180")
        .withColumns(to_cartesian_miles("lat", "lng"))
        .withColumn("cube", _cube_key(edge))
    )
    candidates = materialize(_index_places_by_cube(places, radius, edge))
    results = []
    while True:
        needs_split = (col("places") > places_per_task) & lit(
            edge > _MIN_CUBE_EDGE_MILES
        )
        num_tasks = ceil(col("pickups") / pickups_per_task)
        counts = _count_per_cube(pickups, candidates)
        cubes = materialize(
            counts.select(
                "cube", needs_split.alias("crowded"), num_tasks.alias("tasks")
            )
        )
        cube_pickups = lookup_join(pickups, cubes, ["cube"], "trip_id", probe=pickups)
        cube_places = lookup_join(candidates, cubes, ["cube"], "address_key", "inner")
        results.append(
            _select_nearest_place(
                cube_pickups.filter("NOT crowded"),
                cube_places.filter("NOT crowded"),
                radius,
            )
        )
        results.append(cube_pickups.filter("crowded IS NULL").select("trip_id"))
        if cubes.filter("crowded").isEmpty():
            return reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), results
            )

        edge /= _SPLITS_PER_AXIS
        pending_pickups, parent_candidates = (
            df.filter("crowded")
            .drop("crowded", "tasks")
            .withColumnRenamed("cube", "parent")
            for df in (cube_pickups, cube_places)
        )
        pending_pickups = materialize(
            pending_pickups.withColumn("cube", _cube_key(edge))
        )
        candidates = _prune_candidates(
            materialize(parent_candidates), _compute_cube_bounds(pending_pickups)
        )
        pickups = pending_pickups.drop("parent")


def _cube_key(edge: float) -> Column:
    return struct(*(expr(f"floor({axis} / {edge}D) AS {axis}") for axis in _AXES))


def _index_places_by_cube(places: DataFrame, radius: float, edge: float) -> DataFrame:
    """Deduplicate places by coordinates and assign each to every cube within ``radius``."""
    indexed = (
        places.filter(has_location())
        .groupBy(col("lat").alias("place_lat"), col("lng").alias("place_lng"))
        .agg(F.min("address_key").alias("address_key"))
        .withColumns(to_cartesian_miles("place_lat", "place_lng"))
    )
    margin = radius + _TOLERANCE_MILES
    for axis in _AXES:
        first, last = (f"floor(({axis} {sign} {margin}D) / {edge}D)" for sign in "-+")
        indexed = indexed.withColumn(
            f"index_{axis}", expr(f"explode(sequence({first}, {last}))")
        )
    cube = struct(*(expr(f"index_{axis} AS {axis}") for axis in _AXES))
    return indexed.select(*_PLACE_COLUMNS, *_AXES, cube.alias("cube"))


def _count_per_cube(pickups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``places`` per cube, keeping only cubes that have both."""
    combined = pickups.select("cube").unionByName(
        candidates.select("cube", "place_lat"), allowMissingColumns=True
    )
    counts = combined.groupBy("cube").agg(
        count_if(isnull("place_lat")).alias("pickups"),
        count("place_lat").alias("places"),
    )
    return counts.filter("pickups > 0 AND places > 0")


def _compute_cube_bounds(pickups: DataFrame) -> DataFrame:
    """Compute the bounding box (centre and half extent) of the pickups in each cube."""
    return pickups.groupBy("parent", "cube").agg(
        *(expr(f"(max({axis}) + min({axis})) / 2 AS centre_{axis}") for axis in _AXES),
        *(expr(f"(max({axis}) - min({axis})) / 2 AS half_{axis}") for axis in _AXES),
    )


def _prune_candidates(parent_candidates: DataFrame, cubes: DataFrame) -> DataFrame:
    """Join each parent's candidates to its child cubes and drop those that can't be nearest."""

    def join_candidates(child_cubes: DataFrame) -> DataFrame:
        squared_distance = expr(
            " + ".join(f"pow({axis} - centre_{axis}, 2)" for axis in _AXES)
        )
        pairs = lookup_join(
            parent_candidates, child_cubes, ["parent"], "address_key", "inner"
        )
        return pairs.withColumn("gap", squared_distance)

    coordinates = (min_by(axis, "gap").alias(axis) for axis in _AXES)
    closest = struct(F.min("gap").alias("gap"), *coordinates).alias("leader")
    closest_per_cube = materialize(
        join_candidates(cubes).groupBy(*cubes.columns).agg(closest)
    )

    # ``leader`` is the place closest to the centre. Bound how much squared distance another place
    # can gain on it anywhere in the cube.
    max_gain = " + ".join(
        f"2 * abs({axis} - leader.{axis}) * half_{axis}" for axis in _AXES
    )
    tolerance = f"{_TOLERANCE_MILES} * (sqrt(gap) + {_TOLERANCE_MILES})"
    candidates = join_candidates(closest_per_cube).filter(
        f"gap - leader.gap <= {max_gain} + {tolerance}"
    )
    return materialize(candidates.select(*_PLACE_COLUMNS, *_AXES, "cube"))


def _select_nearest_place(
    pickups: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    miles = haversine_sql("lat", "lng", "place.place_lat", "place.place_lng")
    best = f"array_min(transform(shortlist, place -> struct({miles} AS miles, place.address_key)))"
    nearest = _find_closest_candidates(pickups, candidates).selectExpr(
        "trip_id", f"{best} AS best"
    )
    return nearest.selectExpr(
        "trip_id",
        f"if(best.miles <= {radius}D, best.address_key, NULL) AS address_key",
        f"if(best.miles <= {radius}D, best.miles, NULL) AS place_miles",
    )


def _find_closest_candidates(pickups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each pickup's closest candidates in its cube, including ties within rounding error."""

    def search_group(pickup_table: pa.Table, place_table: pa.Table) -> pa.Table:
        points, sites = (
            np.column_stack(table.select(_AXES).columns)
            for table in (pickup_table, place_table)
        )
        point_idx, site_idx = point_search.find_nearest_sites(
            points, sites, _TOLERANCE_MILES
        )
        offsets = point_idx.searchsorted(np.arange(len(points) + 1)).astype(np.int32)
        matches = place_table["place"].take(site_idx).combine_chunks()
        shortlists = pa.ListArray.from_arrays(offsets, matches)
        return pickup_table.select(["trip_id", "lat", "lng"]).append_column(
            "shortlist", shortlists
        )

    salted_pickups = pickups.selectExpr(
        "cube",
        "pmod(xxhash64(trip_id), tasks) AS task",
        "trip_id",
        "lat",
        "lng",
        *_AXES,
    )
    # Both sides may share lineage. The alias lets Spark disambiguate their cube columns.
    replicated_places = candidates.selectExpr(
        "cube AS cube",
        "explode(sequence(0, tasks - 1)) AS task",
        f"struct({', '.join(_PLACE_COLUMNS)}) AS place",
        *_AXES,
    )
    place_type = replicated_places.schema["place"].dataType.simpleString()
    cogrouped = salted_pickups.groupBy("cube", "task").cogroup(
        replicated_places.groupBy("cube", "task")
    )
    return cogrouped.applyInArrow(
        search_group,
        f"trip_id bigint, lat double, lng double, shortlist array<{place_type}>",
    )
