"""Evaluate departure advice against the rides actually taken."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, ceil, col, expr, floor, greatest, lit

from cabclock.functions.clock import MICROS_PER_MINUTE, micros_between, minutes_between
from cabclock.operators.advice import MAX_WAIT_HOURS
from cabclock.operators.joins import lookup_join
from cabclock.operators.meters import get_latest_revisions
from cabclock.operators.quantiles import order_statistics
from cabclock.operators.sizing import stored


def advice_outcomes(meter_records: DataFrame, advice: DataFrame) -> DataFrame:
    """Aggregate flexible riders' time savings by advised and actual wait in hours.

    A ride is included if it starts before the end of the last departure hour offered. Its actual
    saving is the ETA for leaving immediately minus its metered minutes. The lower median is used.
    """
    rides = get_latest_revisions(meter_records).filter(
        "request_id IS NOT NULL AND dropoff_datetime > pickup_datetime"
    )
    rides = rides.select("trip_id", "request_id", "pickup_datetime", "dropoff_datetime")
    wait_hours = floor(
        micros_between("requested_at", "pickup_datetime") / (60 * MICROS_PER_MINUTE)
    )
    ride_minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    savings = (
        lookup_join(rides, advice.drop("alert"), ["request_id"], "trip_id", "inner")
        .filter(
            col("minutes_saved").isNotNull() & wait_hours.between(0, MAX_WAIT_HOURS)
        )
        .select(
            expr("if(minutes_saved > 0, best_offset_hours, 0) AS advised_hours"),
            wait_hours.cast("int").alias("waited_hours"),
            greatest("minutes_saved", lit(0)).alias("promised"),
            (col("minutes_now") - ride_minutes).alias("saved"),
        )
    )
    keys = ["advised_hours", "waited_hours"]
    metrics = [
        avg("promised").alias("mean_promised_saving"),
        expr("count_if(saved >= promised) AS promises_kept"),
    ]
    median_rank = {"median_real_saving": lambda size: ceil(size / 2)}
    return order_statistics(
        stored(savings), keys, "saved", median_rank, metrics
    ).selectExpr(
        *keys,
        "size AS rides",
        "mean_promised_saving",
        "median_real_saving",
        "promises_kept"
    )
