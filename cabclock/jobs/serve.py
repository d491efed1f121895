"""Serve travel-time predictions from a saved model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cabclock.functions.clock import ClockConfig
from cabclock.models.evaluation import with_errors
from cabclock.models.forest import Forest
from cabclock.operators import advice, resolution
from cabclock.operators.features import get_scorable_trips
from cabclock.operators.resolution import Lookups
from cabclock.session import run_concurrently
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import scratch_scope
from cabclock.sources.tables import Table


def answer_requests(
    requests: DataFrame,
    lookups: Lookups,
    model: Forest,
    output_path: str,
    clocks: ClockConfig = ClockConfig(),
) -> DataFrame:
    """Write ``answers`` (one per request) and ``unresolved`` tables, and return the answers."""
    build_responses = partial(advice.answers, clocks=clocks)
    return _serve(build_responses, "answers", requests, lookups, model, output_path)


def advise_departures(
    requests: DataFrame,
    lookups: Lookups,
    model: Forest,
    output_path: str,
    clocks: ClockConfig = ClockConfig(),
) -> DataFrame:
    """Write ``advice`` and ``unresolved`` tables under ``output_path``, and return the advice."""
    return _serve(
        partial(advice.advice, clocks=clocks),
        "advice",
        requests,
        lookups,
        model,
        output_path,
    )


def advise_riders(
    requests: DataFrame,
    lookups: Lookups,
    model: Forest,
    clocks: ClockConfig = ClockConfig(),
) -> DataFrame:
    """Return a response for every rider request, including unresolved ones.

    Requests have ``request_id``, ``origin``, ``destination`` and ``flexible`` columns. A missing
    ``requested_at`` defaults to the current time, or to the fixed time if the clock is frozen.
    """
    return advice.build_rider_responses(
        resolution.resolve_requests(requests, lookups), model, clocks
    )


def advise_rider(
    origin: str,
    destination: str,
    flexible: bool,
    lookups: Lookups,
    model: Forest,
    clocks: ClockConfig = ClockConfig(),
) -> DataFrame:
    """Return a single-row response for one rider request made at the current time."""
    schema = "request_id bigint, origin string, destination string, flexible boolean"
    request_df = create_report_df(
        lookups.places.sparkSession, [(0, origin, destination, flexible)], schema
    )
    return advise_riders(request_df, lookups, model, clocks).drop("request_id")


def _serve(
    build_responses: Callable[[DataFrame, Forest], DataFrame],
    table_name: str,
    requests: DataFrame,
    lookups: Lookups,
    model: Forest,
    output_path: str,
) -> DataFrame:
    spark = requests.sparkSession
    response_table, unresolved_table = (
        Table(spark, f"{output_path}/{name}") for name in (table_name, "unresolved")
    )
    with scratch_scope(spark):
        resolved_df, _ = run_concurrently(
            spark,
            [lambda: resolution.resolve_and_materialize(requests, lookups), model.load],
        )
        responses, _ = run_concurrently(
            spark,
            [
                lambda: response_table.replace(build_responses(resolved_df, model)),
                lambda: unresolved_table.replace(
                    resolution.get_unresolved_requests(resolved_df)
                ),
            ],
        )
    return responses


def publish_lookup_states(
    requests: DataFrame, lookups: Lookups, output_path: str
) -> DataFrame:
    """Write the unresolved requests with the status of each of their lookups."""
    return Table(requests.sparkSession, output_path).replace(
        resolution.get_lookup_states(requests, lookups)
    )


def publish_missing_lookups(
    requests: DataFrame, lookups: Lookups, output_path: str
) -> None:
    """Write the ``unresolved`` requests and the ``addresses`` and ``routes`` left to fetch."""
    spark = requests.sparkSession
    with scratch_scope(spark):
        lookups = lookups.at_rest()
        publish_lookup_states(requests, lookups, f"{output_path}/unresolved")
        addresses = resolution.build_geocode_worklist(requests, lookups.places)
        Table(spark, f"{output_path}/addresses").replace(addresses)
        Table(spark, f"{output_path}/routes").replace(
            resolution.build_distance_worklist(requests, lookups)
        )


def publish_timetable(
    requests: DataFrame, lookups: Lookups, model: Forest, output_path: str
) -> DataFrame:
    """Write a week of ETAs for every requested route."""
    return Table(requests.sparkSession, output_path).replace(
        advice.build_timetable(requests, lookups, model)
    )


def publish_scored_trips(
    trips: DataFrame, model: Forest, output_path: str
) -> DataFrame:
    """Write the model's prediction, ETA and residual for every trip with finite features."""
    scored_df = with_errors(get_scorable_trips(trips), model)
    columns = ("trip_id", "prediction", "eta_minutes", "residual")
    return Table(trips.sparkSession, output_path).replace(scored_df.select(*columns))
