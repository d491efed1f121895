"""Travel time statistics computed from historical trips, without a model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    hour,
    isnotnull,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from cabclock.functions.numeric import geometric_mean, is_positive
from cabclock.operators.advice import MAX_WAIT_HOURS, find_best_departure
from cabclock.operators.features import (
    filter_complete_trips,
    get_labelled_trips,
    filter_valid_durations,
)
from cabclock.operators.joins import lookup_join
from cabclock.operators.meters import get_latest_revisions
from cabclock.operators.outliers import Fence
from cabclock.operators.quantiles import exact_quantiles, order_statistics
from cabclock.operators.resolution import has_both_locations
from cabclock.operators.sizing import materialize_if_large
from cabclock.schemas import LOCATION_PAIR_COLUMNS, ZONE_PAIR_COLUMNS

# Sentinel for "all weekdays" or "all hours" in subtotals.
ALL = -1

_CELLS_PER_DEGREE = 100
_CELL_PAIR_COLUMNS = ("from_row", "from_column", "to_row", "to_column")


def _has_valid_hour() -> Column:
    return col("hour_of_day").between(0, 23)


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Aggregate duration and speed by weekday and hour, with subtotals and a grand total."""
    valid_trips = filter_complete_trips(trips).filter(
        col("day_of_week").between(0, 6) & _has_valid_hour()
    )
    group_cols = ["day_of_week", "hour_of_day"]
    mph = 60 * col("trip_distance") / col("min_duration")
    expanded = valid_trips.select(*group_cols, "min_duration", mph.alias("mph"))
    for col_name in group_cols:
        expanded = expanded.withColumn(col_name, explode(array(col_name, lit(ALL))))
    mean_aggs = [
        avg("min_duration").alias("mean_minutes"),
        geometric_mean("min_duration").alias("typical_minutes"),
    ]
    profile = exact_quantiles(
        expanded, group_cols, "mph", {"median_mph": 0.5}, mean_aggs
    )
    return profile.withColumnRenamed("size", "trips")


def log_histogram(trips: DataFrame, bins_per_unit: int = 10) -> DataFrame:
    """Build a histogram of log duration, with trip and outlier counts per bin."""
    valid_trips = filter_valid_durations(trips)
    fence = Fence.fit(valid_trips, "min_duration")
    log_bin = floor(bins_per_unit * log("min_duration")).cast("int")
    bins = valid_trips.groupBy(log_bin.alias("log_bin")).agg(
        count("*").alias("trips"), count_if(~fence.keeps()).alias("trimmed")
    )
    # These unpartitioned windows stay small: the logs of all doubles span under 1,500 units.
    cumulative_trips = F.sum("trips").over(Window.orderBy("log_bin"))
    total_trips = F.sum("trips").over(Window.partitionBy())
    return bins.select(
        "log_bin",
        exp(col("log_bin") / bins_per_unit).alias("from_minutes"),
        "trips",
        (cumulative_trips / total_trips).alias("cumulative_share"),
        "trimmed",
    )


def filter_trips_with_zones(trips: DataFrame) -> DataFrame:
    """Return trips with a valid duration and non-null pickup and dropoff zones."""
    pickup, dropoff = map(col, ZONE_PAIR_COLUMNS)
    return filter_valid_durations(trips).filter(
        pickup.isNotNull() & dropoff.isNotNull()
    )


def zone_matrix(trips: DataFrame) -> DataFrame:
    """Compute the geometric mean, median and 90th-percentile duration per ordered zone pair."""
    return exact_quantiles(
        filter_trips_with_zones(trips).select(*ZONE_PAIR_COLUMNS, "min_duration"),
        ZONE_PAIR_COLUMNS,
        "min_duration",
        {"median_minutes": 0.5, "p90_minutes": 0.9},
        [geometric_mean("min_duration").alias("typical_minutes")],
    ).withColumnRenamed("size", "trips")


def observed_savings(
    trips: DataFrame, max_wait_hours: int = MAX_WAIT_HOURS
) -> DataFrame:
    """Compare the median duration per zone pair and hour with the lowest in the following hours."""
    group_cols = [*ZONE_PAIR_COLUMNS, "hour_of_day"]
    valid_trips = (
        filter_trips_with_zones(trips)
        .filter(_has_valid_hour())
        .select(*group_cols, "min_duration")
    )
    medians = order_statistics(
        valid_trips, group_cols, "min_duration", {"median": lambda n: ceil(n / 2)}
    )
    zone_pair_window = Window.partitionBy(*ZONE_PAIR_COLUMNS)
    hourly_entries = collect_list(struct("hour_of_day", ceil("median"))).over(
        zone_pair_window
    )
    with_hourly_map = medians.withColumn("by_hour", map_from_entries(hourly_entries))
    upcoming_medians = (
        try_element_at("by_hour", (col("hour_of_day") + wait_hours) % 24)
        for wait_hours in range(max_wait_hours + 1)
    )
    departure_options = with_hourly_map.select(
        *group_cols,
        col("size").alias("trips"),
        array(*upcoming_medians).alias("minutes"),
    )
    return departure_options.withColumns(find_best_departure("minutes")).drop("minutes")


def _to_cell_pair(*coordinates: str) -> list[Column]:
    return [
        floor(col(coordinate) * _CELLS_PER_DEGREE).alias(name)
        for name, coordinate in zip(_CELL_PAIR_COLUMNS, coordinates)
    ]


def historical_etas(
    geocoded_requests: DataFrame, trips: DataFrame, min_trips_per_hour: int = 5
) -> DataFrame:
    """Estimate each request's ETA as the median duration of trips between the same grid cells.

    Use the request's hour of day if it has enough trips; otherwise fall back to all hours.
    """
    hour_keys = when(_has_valid_hour(), array("hour_of_day", lit(ALL))).otherwise(
        lit([ALL])
    )
    trip_cells = filter_complete_trips(trips).select(
        *_to_cell_pair(
            "pickup_latitude",
            "pickup_longitude",
            "dropoff_latitude",
            "dropoff_longitude",
        ),
        explode(hour_keys).alias("hour"),
        "min_duration",
    )
    medians = exact_quantiles(
        trip_cells, [*_CELL_PAIR_COLUMNS, "hour"], "min_duration", {"median": 0.5}
    )
    hourly_entries = collect_list(struct("hour", struct("size", "median")))
    cell_pair_stats = (
        medians.filter((col("hour") == ALL) | (col("size") >= min_trips_per_hour))
        .groupBy(*_CELL_PAIR_COLUMNS)
        .agg(map_from_entries(hourly_entries).alias("by_hour"))
    )
    request_cells = geocoded_requests.filter(has_both_locations()).select(
        "request_id", "requested_at", *_to_cell_pair(*LOCATION_PAIR_COLUMNS)
    )
    hourly_stats = try_element_at("by_hour", hour("requested_at"))
    selected_stats = coalesce(hourly_stats, try_element_at("by_hour", lit(ALL)))
    basis = (
        when(hourly_stats.isNotNull(), "hour")
        .when(selected_stats.isNotNull(), "cells")
        .otherwise("none")
    )
    return lookup_join(
        request_cells, cell_pair_stats, _CELL_PAIR_COLUMNS, "request_id"
    ).select(
        "request_id",
        basis.alias("basis"),
        zeroifnull(selected_stats["size"]).alias("trips"),
        selected_stats["median"].alias("median_minutes"),
    )


def detour_ratio(trips: DataFrame) -> float | None:
    """Return the median ratio of metered distance to great-circle distance."""
    metered_miles = col("trip_distance")
    haversine_miles = col("haversine_dist")
    valid_trips = get_labelled_trips(trips).filter(
        (metered_miles > 0) & (haversine_miles > 0)
    )
    ratios = valid_trips.select((metered_miles / haversine_miles).alias("ratio"))
    return exact_quantiles(ratios, [], "ratio", {"median": 0.5}).first()["median"]


def compare_routed_and_metered_miles(
    meter_records: DataFrame, resolved_requests: DataFrame
) -> DataFrame:
    """Compare rides' metered miles with their requests' routed miles, binned by routed mile."""
    metered_miles = col("trip_distance")
    routed_miles = col("driving_miles")
    records = meter_records.select("trip_id", "revision", "request_id", metered_miles)
    is_comparable = is_positive("trip_distance") & isnotnull("request_id")
    rides = get_latest_revisions(records).filter(is_comparable)
    routes = resolved_requests.filter(routed_miles > 0).select(
        "request_id", routed_miles
    )
    matched = lookup_join(rides, routes, ["request_id"], "trip_id", "inner").select(
        floor(routed_miles).alias("mile_band"),
        routed_miles,
        metered_miles,
        (metered_miles / routed_miles).alias("ratio"),
    )
    extra_aggs = [
        avg(routed_miles).alias("mean_routed"),
        avg(metered_miles).alias("mean_metered"),
        count_if(metered_miles > routed_miles).alias("longer_rides"),
    ]
    quantiles = {"median_ratio": 0.5}
    return exact_quantiles(
        materialize_if_large(matched), ["mile_band"], "ratio", quantiles, extra_aggs
    ).select(
        "mile_band",
        col("size").alias("rides"),
        "mean_routed",
        "mean_metered",
        "median_ratio",
        "longer_rides",
    )


def approx_zone_quantiles(trips: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate duration quantiles per pickup zone, with rank error at most ``trips / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("min_duration", list(quantiles.values()), accuracy)
    return (
        filter_valid_durations(trips)
        .filter(col("pickup_zone_id").isNotNull())
        .groupBy("pickup_zone_id")
        .agg(
            count("*").alias("trips"),
            F.min("min_duration").alias("min_minutes"),
            F.max("min_duration").alias("max_minutes"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
