"""Travel time predictions and departure time recommendations for ride requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from cabclock.functions.clock import ClockConfig, calendar_features, add_hours
from cabclock.functions.geo import haversine_miles
from cabclock.functions.numeric import eta_minutes
from cabclock.models.forest import Forest
from cabclock.operators import resolution
from cabclock.operators.replies import has_miles
from cabclock.operators.sizing import (
    with_pushdown_barrier,
    materialize_if_large,
    rebalance_small_input,
)
from cabclock.schemas import LOCATION_PAIR_COLUMNS

MAX_WAIT_HOURS = 4

# Alert message templates for riders with a flexible departure time.
QUICKER_ALERT = "Alert! You will save %d minutes if you leave in %d hour(s)"
NO_QUICKER_ALERT = "Sorry, no quicker trips within %d hours."

ANSWER_COLUMNS = (
    "request_id",
    "status",
    *LOCATION_PAIR_COLUMNS,
    "driving_miles",
    "eta_minutes",
)
ADVICE_COLUMNS = (
    "request_id",
    "minutes_now",
    "best_minutes",
    "best_offset_hours",
    "minutes_saved",
    "alert",
)


def with_eta(requests: DataFrame, model: Forest) -> DataFrame:
    """Add ``prediction`` and ``eta_minutes``; both are null if any feature is missing."""
    return model.predict(requests).withColumn("eta_minutes", eta_minutes("prediction"))


def answers(
    resolved: DataFrame, model: Forest, clocks: ClockConfig = ClockConfig()
) -> DataFrame:
    """Return every request with its status, available lookup results and, if resolved, its ETA."""
    features_df = resolution.with_request_features(resolved, clocks=clocks)
    return with_eta(features_df, model).select(*ANSWER_COLUMNS, "requested_at")


def with_departure_etas(
    requests: DataFrame,
    model: Forest,
    output_col: str = "etas",
    max_wait: int = MAX_WAIT_HOURS,
    wrap: bool = True,
    clocks: ClockConfig = ClockConfig(),
) -> DataFrame:
    """Add an array of ETAs for departure offsets of 0 to ``max_wait`` hours.

    Only flexible requests get ETAs for later departures. If ``wrap`` is false, the hour can
    exceed 23 and the weekday does not roll over.
    """

    def build_feature_overrides(offset_hours: int) -> dict[str, Column]:
        calendar_cols = calendar_features(
            clocks.city_time("requested_at", offset_hours)
        )
        overrides = (
            calendar_cols
            if wrap
            else {"hour_of_day": col("hour_of_day") + offset_hours}
        )
        return {
            feature: when(col("flexible"), value)
            for feature, value in overrides.items()
        }

    predictions = model.predict_variants(
        requests,
        [{}, *map(build_feature_overrides, range(1, max_wait + 1))],
        output_col,
    )
    return predictions.withColumn(output_col, transform(output_col, eta_minutes))


def find_best_departure(etas_col: str) -> dict[str, Column]:
    """Return column expressions for the fastest later departure in an array of hourly ETAs.

    The first element is the ETA for leaving now. Ties go to the earliest departure, and null ETAs
    are ignored.
    """
    later_etas = F.slice(etas_col, 2, size(etas_col))
    best_eta = array_min(later_etas)
    return {
        "minutes_now": col(etas_col)[0],
        "best_minutes": best_eta,
        "best_offset_hours": array_position(later_etas, best_eta).cast("int"),
        "minutes_saved": col(etas_col)[0] - best_eta,
    }


def with_advice(
    requests: DataFrame,
    model: Forest,
    clocks: ClockConfig = ClockConfig(),
    max_wait: int = MAX_WAIT_HOURS,
) -> DataFrame:
    """Add the current ETA and, for flexible requests, the best later ETA and the alert message."""
    minutes_saved = col("minutes_saved")
    alert = when(
        minutes_saved > 0,
        format_string(QUICKER_ALERT, minutes_saved, "best_offset_hours"),
    ).when(minutes_saved <= 0, NO_QUICKER_ALERT % max_wait)
    etas_df = with_departure_etas(requests, model, max_wait=max_wait, clocks=clocks)
    return (
        etas_df.withColumns(find_best_departure("etas"))
        .withColumn("alert", alert)
        .drop("etas")
    )


def advice(
    resolved: DataFrame,
    model: Forest,
    clocks: ClockConfig = ClockConfig(),
    max_wait: int = MAX_WAIT_HOURS,
) -> DataFrame:
    """Return departure advice for every successfully resolved request."""
    advice_df = with_advice(
        resolution.get_answerable_requests(resolved, clocks), model, clocks, max_wait
    )
    return advice_df.select(*ADVICE_COLUMNS, "requested_at")


def build_rider_responses(
    resolved: DataFrame, model: Forest, clocks: ClockConfig = ClockConfig()
) -> DataFrame:
    """Return every request's status and, if resolved, its advice, in the city's time zone."""
    advice_df = with_advice(
        resolution.with_request_features(resolved, clocks=clocks), model, clocks
    )
    return advice_df.select(
        "request_id",
        "status",
        clocks.city_time("requested_at").alias("city_time"),
        "minutes_now",
        "best_minutes",
        "best_offset_hours",
        clocks.city_time("requested_at", col("best_offset_hours")).alias(
            "best_city_time"
        ),
        "minutes_saved",
        "alert",
    )


def list_departure_choices(requests: DataFrame, model: Forest) -> DataFrame:
    """Return one row per flexible request and departure offset."""
    etas_df = with_departure_etas(requests.filter("flexible"), model)
    exploded_df = etas_df.select(
        "*", posexplode_outer("etas").alias("offset_hours", "eta_minutes")
    )
    choices = exploded_df.withColumn(
        "depart_at", add_hours("requested_at", col("offset_hours"))
    )
    return choices.withColumns(calendar_features("depart_at")).select(
        "request_id",
        "offset_hours",
        "depart_at",
        "day_of_week",
        "hour_of_day",
        "eta_minutes",
    )


def build_unwrapped_advice(requests: DataFrame, model: Forest) -> DataFrame:
    """Compute advice without midnight rollover and flag rows where rollover would change it."""
    unwrapped_df = with_departure_etas(
        requests.filter("flexible"), model, "unwrapped", wrap=False
    )
    comparison_df = with_departure_etas(unwrapped_df, model, "wrapped").withColumns(
        find_best_departure("unwrapped")
    )
    wrapped_best = find_best_departure("wrapped")
    differs = (col("best_minutes") != wrapped_best["best_minutes"]) | (
        col("best_offset_hours") != wrapped_best["best_offset_hours"]
    )
    return comparison_df.select(
        "request_id",
        "minutes_now",
        "best_minutes",
        "best_offset_hours",
        (col("minutes_saved") > 0).alias("quicker"),
        differs.alias("differs"),
    )


def savings_by_hour(requests: DataFrame, model: Forest) -> DataFrame:
    """Aggregate alerts and minutes saved for flexible requests by request weekday and hour."""
    has_savings = col("minutes_saved") > 0
    return (
        with_advice(requests.filter("flexible"), model)
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            count("*").alias("requests"),
            count_if(has_savings).alias("alerts"),
            F.sum(greatest("minutes_saved", lit(0))).alias("minutes_saved"),
            avg(when(has_savings, col("best_offset_hours"))).alias("mean_wait_hours"),
        )
    )


def answer_changes(
    requests: DataFrame, current_model: Forest, proposed_model: Forest
) -> DataFrame:
    """Compare the ETAs and alerts of the current and proposed models, grouped by ETA change."""
    comparison_df = with_departure_etas(
        with_departure_etas(requests, current_model, "old"), proposed_model, "new"
    )
    has_old_alert, has_new_alert = (
        find_best_departure(etas_col)["minutes_saved"] > 0
        for etas_col in ("old", "new")
    )
    changes = comparison_df.groupBy(
        (col("new")[0] - col("old")[0]).alias("eta_change")
    ).agg(
        count("*").alias("requests"),
        count_if("flexible").alias("flexible_requests"),
        count_if(has_new_alert & ~has_old_alert).alias("alerts_gained"),
        count_if(has_old_alert & ~has_new_alert).alias("alerts_lost"),
    )
    # The unpartitioned window is small: one row per whole minute of change, bounded by the range
    # of the models' leaf values.
    share = col("requests") / F.sum("requests").over(Window.partitionBy())
    return changes.select(
        *changes.columns[:2], share.alias("request_share"), *changes.columns[2:]
    )


def compute_arrival_bounds(
    requests: DataFrame, model: Forest, margins: Mapping[int, float | None]
) -> DataFrame:
    """Return each request's ETA and an upper bound for each coverage level in ``margins``."""
    bounds = (
        eta_minutes(col("prediction") + lit(margin)).alias(f"within_{level}")
        for level, margin in margins.items()
    )
    return with_eta(requests, model).select("request_id", "eta_minutes", *bounds)


def estimate_fallback_etas(
    resolved: DataFrame, model: Forest, detour_factor: float | None
) -> DataFrame:
    """Estimate ETAs for geocoded requests that have no driving distance.

    The distance is imputed as the haversine distance multiplied by ``detour_factor``.
    """
    imputed_df = resolved.filter(
        resolution.has_both_locations() & ~has_miles()
    ).withColumn(
        "estimated_miles", haversine_miles(*LOCATION_PAIR_COLUMNS) * lit(detour_factor)
    )
    features_df = resolution.with_request_features(imputed_df, "estimated_miles")
    return with_eta(features_df, model).select(
        "request_id", "estimated_miles", "eta_minutes"
    )


def build_timetable(
    requests: DataFrame, lookups: resolution.Lookups, model: Forest
) -> DataFrame:
    """Return the ETAs for all 24 hours, with one row per requested route and weekday."""
    route_keys = ["origin_key", "destination_key"]
    requested_routes = resolution.with_address_keys(requests).select(route_keys)
    routes = requested_routes.distinct().withColumn("route", xxhash64(*route_keys))
    geocoded_routes = resolution.join_places(
        routes, lookups.places, "route", probe=requested_routes
    )
    resolved_routes = resolution.with_miles(
        geocoded_routes, lookups.routes, "route"
    ).filter(has_miles())
    route_days = resolution.with_route_features(
        rebalance_small_input(materialize_if_large(resolved_routes))
    ).withColumn("day_of_week", explode(sequence(lit(0), lit(6))))
    etas = col("eta_by_hour")
    predictions = model.predict_every_hour(route_days, "by_hour")
    return with_pushdown_barrier(
        predictions, eta_by_hour=transform("by_hour", eta_minutes)
    ).select(
        *route_keys,
        "day_of_week",
        etas,
        (array_position(etas, array_min(etas)) - 1).cast("int").alias("best_hour"),
        (array_position(etas, array_max(etas)) - 1).cast("int").alias("worst_hour"),
    )
