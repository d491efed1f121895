"""Queries for trip request demand by time and location."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.operators import demand
from cabclock.plans import inputs
from cabclock.sources.inputs import stream_table
from cabclock.sources.scratch import create_scratch_folder
from cabclock.streaming import monitoring


def request_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's weekday and hour, converted from UTC server time to city time."""
    requests = inputs.load_requests(spark, data_dir)
    return demand.to_city_calendar(requests, inputs.SERVER_ZONE, inputs.CITY_ZONE)


def approx_distinct_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses and routes requested, to size tables and quotas."""
    return demand.estimate_distinct_lookups(inputs.load_requests(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently requested routes, which are candidates for caching."""
    return demand.find_frequent_routes(inputs.load_requests(spark, data_dir))


def stream_request_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour and origin using a streaming query."""
    requests = stream_table(spark, data_dir, "trip_requests")
    output_dir = create_scratch_folder(spark)
    monitoring.demand_stream(
        requests, inputs.places(spark, data_dir), output_dir
    ).awaitTermination()
    counts = monitoring.demand_table(spark, output_dir).read()
    return counts.select(
        "hour_start", "origin_key", "requests", "flexible_requests", "located"
    )
