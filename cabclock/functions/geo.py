"""Great-circle distances in miles, as columns and as SQL functions.

Coordinates are in degrees, given as column names or SQL expressions. A distance is null if a
required coordinate is null, NaN or infinite. Other values are used as is, even if out of range.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

EARTH_RADIUS_MILES = 3958.754641

_RADIUS = f"{EARTH_RADIUS_MILES}D"


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return ``haversine_miles`` as a SQL string, for use inside a larger expression."""
    dlat = f"(radians({lat2}) - radians({lat1}))"
    dlng = f"(radians({lng2}) - radians({lng1}))"
    cos_product = f"cos(radians({lat1})) * cos(radians({lat2}))"
    haversine = f"pow(sin({dlat} / 2), 2) + {cos_product} * pow(sin({dlng} / 2), 2)"
    # Rounding can push the haversine just outside [0, 1], where the result would be NaN.
    angle = f"2 * asin(sqrt(least(1D, greatest(0D, {haversine}))))"
    return (
        f"CASE WHEN abs({dlat} + {dlng}) < double('inf') THEN {_RADIUS} * ({angle}) END"
    )


def _arc_sql(start: str, end: str) -> str:
    angle = f"abs(radians({end}) - radians({start})) % (2 * pi())"
    return f"nanvl({_RADIUS} * least({angle}, 2 * pi() - {angle}), NULL)"


def haversine_miles(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the great-circle distance in miles between two points."""
    return expr(haversine_sql(lat1, lng1, lat2, lng2))


def arc_miles(start: str, end: str) -> Column:
    """Return the miles between two latitudes on a meridian, or two longitudes on the equator.

    Both are great circles, so the distance is the angle of the shorter arc times the radius.
    """
    return expr(_arc_sql(start, end))


def to_cartesian_miles(lat: str, lng: str) -> dict[str, Column]:
    """Convert to Earth-centered x, y, z, avoiding discontinuities at the poles and date line."""
    xy_radius = f"{_RADIUS} * cos(radians({lat}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lng}))"),
        "y": expr(f"{xy_radius} * sin(radians({lng}))"),
        "z": expr(f"{_RADIUS} * sin(radians({lat}))"),
    }


def register_distance_functions(spark: SparkSession) -> None:
    """Register the three distance features as temporary SQL functions in this session.

    They are ``haversine_dist(lat1, lng1, lat2, lng2)``, ``lat_dist(lat1, lat2)`` and
    ``long_dist(lng1, lng2)``. Spark inlines them, so they cost no more than the column forms.
    """
    definitions = {
        "haversine_dist": (haversine_sql, "lat1", "lng1", "lat2", "lng2"),
        "lat_dist": (_arc_sql, "lat1", "lat2"),
        "long_dist": (_arc_sql, "lng1", "lng2"),
    }
    for name, (build_sql, *parameters) in definitions.items():
        signature = ", ".join(f"{parameter} DOUBLE" for parameter in parameters)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature})"
            f" RETURNS DOUBLE RETURN {build_sql(*parameters)}"
        )
