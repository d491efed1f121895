"""Transformations from raw taxi meter records to trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    flatten,
    log,
    size,
    struct,
    transform,
    when,
)

from cabclock.functions.clock import (
    calendar_features,
    micros_between,
    minutes_between,
    utc_candidates,
)
from cabclock.functions.numeric import finite_or_null
from cabclock.operators.joins import anti_join_large_table
from cabclock.operators.latest import latest_per_key
from cabclock.schemas import LABEL, TRIPS_SCHEMA
from cabclock.sources.scratch import materialize


def get_latest_revisions(records: DataFrame) -> DataFrame:
    """Deduplicate records to the highest revision of each trip, regardless of arrival order."""
    return latest_per_key(records, ["trip_id"], ["revision"])


def has_both_times() -> Column:
    return col("pickup_datetime").isNotNull() & col("dropoff_datetime").isNotNull()


def with_duration(records: DataFrame) -> DataFrame:
    """Add the wall-clock duration in minutes, the log-duration label and pickup calendar features."""
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    durations_df = records.withColumn("min_duration", minutes)
    label = when(col("min_duration") > 0, log("min_duration"))
    return durations_df.withColumns(
        {LABEL: label, **calendar_features("pickup_datetime")}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def to_trip_schema(records: DataFrame) -> DataFrame:
    """Conform records to the trip schema, keeping ``revision`` as the last column."""
    return with_duration(nullify_non_finite(records)).select(
        *TRIPS_SCHEMA.fieldNames(), "revision"
    )


def prepare_metered_trips(records: DataFrame) -> DataFrame:
    """Return trips whose latest revision has both timestamps, with no fallback to earlier revisions."""
    return to_trip_schema(get_latest_revisions(records).filter(has_both_times()))


def get_new_trips(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return prepared trips that are not in ``history``, reading only its ``trip_id`` column."""
    return anti_join_large_table(
        materialize(prepare_metered_trips(records)), history, ["trip_id"]
    )


def compute_elapsed_times(records: DataFrame, time_zone: str) -> DataFrame:
    """Convert meter timestamps from ``time_zone`` to UTC and compute the actual elapsed minutes.

    Trips missing either timestamp are dropped. Ambiguous local times resolve to the shortest
    non-negative duration, or else the negative duration closest to zero, with ties going to the
    earlier candidate. ``clock_state`` is ``skipped`` if a local time does not exist (DST gap),
    ``repeated`` if one is ambiguous (DST overlap), ``shifted`` if the UTC offset changed during the
    trip, and otherwise ``plain``.
    """

    def build_candidate(pickup: Column, dropoff: Column) -> Column:
        return struct(
            (dropoff < pickup).alias("is_backward"),
            F.abs(micros_between(pickup, dropoff)).alias("length"),
            pickup.alias("pickup_utc"),
            dropoff.alias("dropoff_utc"),
        )

    local_time_cols = ("pickup_datetime", "dropoff_datetime")
    utc_time_cols = ("ride.pickup_utc", "ride.dropoff_utc")
    latest_df = get_latest_revisions(
        records.select("trip_id", "revision", *local_time_cols)
    )
    pickups, dropoffs = (utc_candidates(name, time_zone) for name in local_time_cols)
    candidates = flatten(
        transform(
            pickups, lambda p: transform(dropoffs, lambda d: build_candidate(p, d))
        )
    )
    clock_state = (
        when(size("rides") == 0, "skipped")
        .when(size("rides") > 1, "repeated")
        .when(
            micros_between(*utc_time_cols) != micros_between(*local_time_cols),
            "shifted",
        )
        .otherwise("plain")
    )
    candidates_df = latest_df.filter(has_both_times()).withColumn("rides", candidates)
    return candidates_df.withColumn("ride", array_min("rides")).select(
        "trip_id",
        *utc_time_cols,
        minutes_between(*local_time_cols).alias("clock_minutes"),
        minutes_between(*utc_time_cols).alias("elapsed_minutes"),
        clock_state.alias("clock_state"),
    )
