"""Parse logged geocoding and distance service replies into lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    try_variant_get,
    when,
)

from cabclock.functions.addresses import address_key
from cabclock.functions.geo import haversine_miles
from cabclock.functions.json_values import json_number, json_string, extract_json_paths
from cabclock.operators.sizing import with_pushdown_barrier, rebalance_small_input
from cabclock.schemas import LOCATION_PAIR_COLUMNS

# Sort key for replies: the greatest value is the latest reply.
RECENCY_COLUMNS = ("fetched_at", "reply_id")

# JSON paths into the reply bodies, and a regex for a distance in miles such as "12.3 mi".
_LOCATION_PATH = "geometry.location"
_FIRST_LOCATION_PATH = f"$.results[0].{_LOCATION_PATH}"
_DISTANCE_PATH = "$.rows[0].elements[0].distance.text"
_MILES_PATTERN = r"\A[ mi]*+([0-9]++(?:\.[0-9]++)?+)[ mi]*+\z"


def _parse_replies(replies: DataFrame, **paths: str) -> DataFrame:
    return extract_json_paths(rebalance_small_input(replies), "body", **paths)


def _extract_coordinates(
    json_col: str, path: str = "$", prefix: str = ""
) -> dict[str, Column]:
    return {
        prefix + axis: json_number(json_col, f"{path}.{axis}")
        for axis in ("lat", "lng")
    }


def has_location() -> Column:
    return expr("lat IS NOT NULL AND lng IS NOT NULL")


def has_miles() -> Column:
    return isnotnull("driving_miles")


def read_locations(geocode_replies: DataFrame) -> DataFrame:
    """Add ``address_key`` and the first result's ``lat`` and ``lng``, ignoring later results."""
    parsed = _parse_replies(geocode_replies, _first=_FIRST_LOCATION_PATH)
    locations = with_pushdown_barrier(
        parsed, address_key=address_key("address"), **_extract_coordinates("_first")
    )
    return locations.drop("valid_json", "_first")


def parse_driving_miles(distance_replies: DataFrame) -> DataFrame:
    """Add ``distance_text``, ``driving_miles`` and ``outcome`` (``ok`` or the failure reason)."""
    parsed = _parse_replies(distance_replies, _text=_DISTANCE_PATH)
    texts = parsed.withColumn("distance_text", json_string("_text"))
    miles = regexp_extract("distance_text", _MILES_PATTERN, 1).try_cast("double")
    outcome = (
        when(~col("valid_json"), "bad_body")
        .when(isnull("distance_text"), "no_text")
        .when(~has_miles(), "unreadable")
        .otherwise("ok")
    )
    distances = with_pushdown_barrier(texts, driving_miles=miles)
    return distances.withColumn("outcome", outcome).drop("valid_json", "_text")


def _get_latest_valid_replies(
    replies: DataFrame, keys: Sequence[str], is_valid: Column, value_cols: Sequence[str]
) -> DataFrame:
    latest = F.max(when(is_valid, struct(*RECENCY_COLUMNS, *value_cols))).alias(
        "newest"
    )
    latest_per_key = replies.groupBy(*keys).agg(latest, count("*").alias("fetches"))
    fields = (f"newest.{name}" for name in (*value_cols, "reply_id", "fetched_at"))
    return latest_per_key.select(*keys, *fields, "fetches")


def fetched_places(locations: DataFrame) -> DataFrame:
    """Return the latest valid location (null if none) and fetch count per address key."""
    keyed = locations.filter(col("address_key").isNotNull())
    return _get_latest_valid_replies(
        keyed, ["address_key"], has_location(), ["lat", "lng"]
    )


def fetched_routes(miles: DataFrame) -> DataFrame:
    """Return the latest valid miles (null if none) and fetch count per origin-destination pair."""
    return _get_latest_valid_replies(
        miles, LOCATION_PAIR_COLUMNS, has_miles(), ["driving_miles"]
    )


def all_results(geocode_replies: DataFrame) -> DataFrame:
    """Explode replies to one row per result, with its distance from the first (the one used).

    A reply without results produces one row with ``result_no`` 0.
    """
    parsed = _parse_replies(
        geocode_replies,
        _status="$.status",
        _first=_FIRST_LOCATION_PATH,
        _results="$.results",
    )
    replies = with_pushdown_barrier(
        parsed,
        reply_status=json_string("_status"),
        **_extract_coordinates("_first", prefix="first_"),
    )
    results_array = try_variant_get("_results", "$", "array<variant>")
    results = replies.select(
        "*", posexplode_outer(results_array).alias("position", "_result")
    )
    return results.withColumns(
        _extract_coordinates("_result", f"$.{_LOCATION_PATH}")
    ).select(
        "reply_id",
        coalesce(col("position") + 1, lit(0)).alias("result_no"),
        "reply_status",
        "lat",
        "lng",
        haversine_miles("first_lat", "first_lng", "lat", "lng").alias(
            "miles_from_first"
        ),
    )
