"""Queries that build, apply and check the coverage of geocode and driving-distance lookups."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.functions.geo import register_distance_functions
from cabclock.jobs import lookups, serve
from cabclock.operators import nearest, replies, resolution, travel_times
from cabclock.plans import inputs
from cabclock.sources.inputs import read_table
from cabclock.sources.scratch import create_scratch_folder


def parse_geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all geocode results, with each one's distance from the first result in its reply."""
    return replies.all_results(read_table(spark, data_dir, "geocode_replies"))


def parse_distance_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distance reply into driving miles or a failure reason."""
    parsed = replies.parse_driving_miles(
        read_table(spark, data_dir, "distance_replies")
    )
    return parsed.select("reply_id", "distance_text", "driving_miles", "outcome")


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of the latest coordinates for each address key."""
    geocode_replies = read_table(spark, data_dir, "geocode_replies")
    return lookups.update_gazetteer(geocode_replies, create_scratch_folder(spark))


def build_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of the latest driving miles for each origin-destination pair."""
    distance_replies = read_table(spark, data_dir, "distance_replies")
    return lookups.update_route_distances(
        distance_replies, create_scratch_folder(spark)
    )


def sql_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three great-circle distances for each distance reply using Spark SQL."""
    register_distance_functions(spark)
    return spark.sql(
        """
        SELECT reply_id,
               haversine_dist(origin_lat, origin_lng, dest_lat, dest_lng) AS haversine_dist,
               lat_dist(origin_lat, dest_lat) AS lat_dist,
               long_dist(origin_lng, dest_lng) AS long_dist
        FROM {replies}
        """,
        replies=read_table(spark, data_dir, "distance_replies"),
    )


def unresolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved requests with the status of each lookup."""
    return serve.publish_lookup_states(
        inputs.load_requests(spark, data_dir),
        inputs.lookups(spark, data_dir),
        create_scratch_folder(spark),
    )


def missing_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that still need geocoding, with their request counts."""
    requests = inputs.load_requests(spark, data_dir)
    places = inputs.places(spark, data_dir)
    return resolution.build_geocode_worklist(requests, places)


def missing_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination pairs whose driving distance still needs to be fetched."""
    requests = inputs.load_requests(spark, data_dir)
    return resolution.build_distance_worklist(requests, inputs.lookups(spark, data_dir))


def geocode_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates as of each request time and their distance from the latest geocode."""
    locations = replies.read_locations(read_table(spark, data_dir, "geocode_replies"))
    return resolution.locations_as_of(inputs.load_requests(spark, data_dir), locations)


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest geocoded address within 0.25 miles of each historical pickup."""
    return nearest.nearest_places(
        inputs.trips(spark, data_dir), inputs.places(spark, data_dir)
    )


def routed_vs_metered_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between metered (training) and routed (serving) miles."""
    records = read_table(spark, data_dir, "meter_records")
    return travel_times.compare_routed_and_metered_miles(
        records, inputs.load_resolved_requests(spark, data_dir)
    )
