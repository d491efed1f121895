"""Traffic speed in the pickup zones over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from cabclock.functions.clock import MICROS_PER_SECOND, epoch_micros
from cabclock.functions.numeric import is_positive
from cabclock.operators.running import RunningAggregate, with_running_aggregates
from cabclock.operators.sizing import GROUP_LIMIT

# Event types, in tie-break order for events with the same timestamp.
_STARTED, _ENDED, _EXPIRED = range(3)


def _filter_valid_pickups(trips: DataFrame) -> DataFrame:
    return trips.filter("pickup_zone_id IS NOT NULL AND pickup_datetime IS NOT NULL")


def _has_speed() -> Column:
    return is_positive("min_duration") & is_positive("trip_distance")


def zone_speeds(trips: DataFrame) -> DataFrame:
    """Compute trip count and overall speed per zone and sliding hour, in batch or streaming."""
    window = F.window("pickup_datetime", "60 minutes", "30 minutes")
    mph = 60 * F.sum("trip_distance") / F.sum("min_duration")
    return (
        _filter_valid_pickups(trips)
        .filter(_has_speed())
        .groupBy("pickup_zone_id", window.start.alias("window_start"))
        .agg(count("*").alias("trips"), mph.alias("mph"))
    )


def recent_traffic(
    trips: DataFrame, lookback_seconds: int = 3600, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute the count and speed of same-zone rides that ended in each trip's lookback window.

    Time is bucketed into periods of the lookback length. A trip's recent rides are those that
    ended earlier in the current period, plus those from the previous period that have not expired.
    Both are running sums, which avoids a self-join. Nothing is subtracted, so an extreme outlier
    cannot degrade the floating-point precision of later sums.
    """
    metrics = {"rides": "1", "miles": "trip_distance", "minutes": "min_duration"}
    agg_inputs = {
        RunningAggregate(
            f"{prefix}_{name}", descending=event_type == _EXPIRED
        ): f"if(kind = {event_type}, {expr}, 0)"
        for prefix, event_type in (("own", _ENDED), ("earlier", _EXPIRED))
        for name, expr in metrics.items()
    }
    partition_cols = ["pickup_zone_id", "period"]
    order_cols = ["instant", "kind", "trip_id"]
    events = _build_trip_events(trips, lookback_seconds * MICROS_PER_SECOND).selectExpr(
        *partition_cols,
        *order_cols,
        *(f"{expr} AS {agg.column}" for agg, expr in agg_inputs.items()),
    )
    totals = with_running_aggregates(
        events, partition_cols, order_cols, list(agg_inputs), group_limit
    )
    rides, miles, minutes = (f"(own_{name} + earlier_{name})" for name in metrics)
    return totals.filter(f"kind = {_STARTED}").selectExpr(
        "trip_id",
        f"{rides} AS recent_rides",
        f"try_divide(60 * {miles}, {minutes}) AS recent_mph",
    )


def _build_trip_events(trips: DataFrame, period_micros: int) -> DataFrame:
    """Emit each trip's start event and, if it has a speed, end and expiry, in epoch microseconds."""
    duration_micros = (
        f"try_multiply(floor(min_duration * 60 + 0.5D), {MICROS_PER_SECOND})"
    )
    intervals = (
        _filter_valid_pickups(trips)
        .withColumn("started", epoch_micros("pickup_datetime"))
        .withColumn(
            "ended", when(_has_speed(), F.expr(f"try_add(started, {duration_micros})"))
        )
    )
    stack_args = f"{_STARTED}, started, {_ENDED}, ended, {_EXPIRED}, try_add(ended, {period_micros})"
    return (
        intervals.selectExpr("*", f"stack(3, {stack_args}) AS (kind, instant)")
        .filter("instant IS NOT NULL")
        .withColumn("period", F.expr(f"instant - pmod(instant, {period_micros})"))
    )
