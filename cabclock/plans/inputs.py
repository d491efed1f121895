"""Input loaders shared by the query plans."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.models.forest import Forest
from cabclock.operators import features, replies, resolution
from cabclock.sources.inputs import read_table
from cabclock.sources.scratch import create_scratch_folder
from cabclock.sources.trip_files import write_lines_as_csv

LIVE_MODEL = "live"
SERVER_ZONE, CITY_ZONE = "UTC", "US/Eastern"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def load_labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.get_labelled_trips(trips(spark, data_dir))


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines").selectExpr(
        "*", "line_no = 1 AS is_header"
    )


def stage_trip_files(spark: SparkSession, data_dir: str) -> str:
    """Write the stored CSV lines as part files in a scratch folder and return its path."""
    staging_dir = create_scratch_folder(spark)
    write_lines_as_csv(read_table(spark, data_dir, "trip_csv_lines"), staging_dir)
    return staging_dir


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_requests")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    geocode_replies = read_table(spark, data_dir, "geocode_replies")
    return replies.fetched_places(replies.read_locations(geocode_replies))


def lookups(spark: SparkSession, data_dir: str) -> resolution.Lookups:
    logs = (
        read_table(spark, data_dir, name)
        for name in ("geocode_replies", "distance_replies")
    )
    return resolution.Lookups.from_replies(*logs)


def load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution.resolve_requests(
        load_requests(spark, data_dir), lookups(spark, data_dir)
    )


def load_answerable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution.get_answerable_requests(load_resolved_requests(spark, data_dir))


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = LIVE_MODEL
) -> Forest:
    return Forest.named(read_table(spark, data_dir, "forest_nodes"), name)
