"""Analytical queries over historical trips that do not require a saved model."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.operators import (
    clusters,
    feature_stats,
    resolution,
    traffic,
    travel_times,
    zone_paths,
)
from cabclock.plans import inputs
from cabclock.sources.inputs import stream_table
from cabclock.sources.scratch import create_scratch_folder
from cabclock.sources.tables import Table
from cabclock.streaming import monitoring


def weekly_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration and speed by weekday and hour, with subtotals."""
    return travel_times.weekly_profile(inputs.trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of log duration (the model's label), with outlier counts per bin."""
    return travel_times.log_histogram(inputs.trips(spark, data_dir))


def zone_pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of observed travel times between zones."""
    return travel_times.zone_matrix(inputs.trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 durations for each pickup zone."""
    return travel_times.approx_zone_quantiles(inputs.trips(spark, data_dir))


def historical_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request ETAs from historical trips between the same grid cells."""
    requests = inputs.load_requests(spark, data_dir)
    places = inputs.places(spark, data_dir)
    geocoded_requests = resolution.locate_requests(requests, places)
    return travel_times.historical_etas(
        geocoded_requests, inputs.trips(spark, data_dir)
    )


def observed_departure_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time saved by departing up to four hours later, per zone pair and hour."""
    return travel_times.observed_savings(inputs.trips(spark, data_dir))


def recent_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of same-zone rides that ended in the hour before each trip's pickup."""
    return traffic.recent_traffic(inputs.trips(spark, data_dir))


def quickest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected zones from observed trips."""
    return zone_paths.find_shortest_paths(
        zone_paths.build_zone_edges(inputs.trips(spark, data_dir))
    )


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations and return the twenty centroids."""
    return clusters.cluster_pickups(inputs.trips(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the ten features and the label."""
    return feature_stats.correlations(inputs.load_labelled_trips(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and serving requests."""
    requests = inputs.load_answerable_requests(spark, data_dir)
    return feature_stats.compute_feature_drift(
        inputs.load_labelled_trips(spark, data_dir), requests
    )


def hourly_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log duration on log distance for each hour."""
    return feature_stats.fit_hourly_distance_regressions(inputs.trips(spark, data_dir))


def stream_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration mean, standard deviation and outlier bounds using a streaming query."""
    trips = stream_table(spark, data_dir, "trips")
    output_dir = create_scratch_folder(spark)
    monitoring.duration_stats_stream(trips, output_dir).awaitTermination()
    return Table(spark, f"{output_dir}/stats").read()


def stream_zone_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed per pickup zone and one-hour sliding window using a streaming query."""
    trips = stream_table(spark, data_dir, "trips")
    output_dir = create_scratch_folder(spark)
    monitoring.zone_speeds_stream(trips, output_dir).awaitTermination()
    return monitoring.speeds_table(spark, output_dir).read()
