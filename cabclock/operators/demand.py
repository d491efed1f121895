"""Demand metrics: request times, distinct address and route counts, and frequent routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    xxhash64,
)

from cabclock.functions.clock import calendar_features
from cabclock.operators.resolution import deduplicate_requests, with_address_keys
from cabclock.operators.sizing import materialize_if_large

_ROUTE_KEYS = ("origin_key", "destination_key")

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
_SKETCH_BITS = 14


def to_city_calendar(
    requests: DataFrame, server_zone: str, city_zone: str
) -> DataFrame:
    """Convert request times from the server's time zone to the city's, adding weekday and hour."""
    city_time = convert_timezone(lit(server_zone), lit(city_zone), "requested_at")
    day_differs = col("city_time").cast("date") != col("requested_at").cast("date")
    return (
        deduplicate_requests(requests.select("request_id", "requested_at"))
        .withColumn("city_time", city_time)
        .withColumns({**calendar_features("city_time"), "day_differs": day_differs})
        .drop("requested_at")
    )


def _get_keyed_requests(requests: DataFrame) -> DataFrame:
    return with_address_keys(deduplicate_requests(requests)).dropna(subset=_ROUTE_KEYS)


def estimate_distinct_lookups(requests: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of addresses and routes."""
    origin_sketch, destination_sketch = (
        hll_sketch_agg(key, _SKETCH_BITS) for key in _ROUTE_KEYS
    )
    daily_sketches = (
        _get_keyed_requests(requests.drop("flexible"))
        .groupBy(col("requested_at").cast("date").alias("request_date"))
        .agg(
            count("*").alias("requests"),
            hll_union(origin_sketch, destination_sketch).alias("addresses"),
            hll_sketch_agg(xxhash64(*_ROUTE_KEYS), _SKETCH_BITS).alias("routes"),
        )
    )
    sketch_cols = ("addresses", "routes")
    cumulative_window = Window.orderBy("request_date")
    return daily_sketches.select(
        "request_date",
        "requests",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )


def find_frequent_routes(
    requests: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return exact counts for routes with at least ``1 / support_denominator`` of all requests."""
    keyed_requests = _get_keyed_requests(
        requests.select("request_id", "origin", "destination")
    )
    counts = materialize_if_large(
        keyed_requests.groupBy(*_ROUTE_KEYS).agg(count("*").alias("requests_estimate"))
    )
    total = counts.agg(F.sum("requests_estimate")).scalar()
    return counts.withColumn("total_requests", total).filter(
        col("requests_estimate") * support_denominator >= col("total_requests")
    )
