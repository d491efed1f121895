"""ETA predictions and departure advice for trip requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabclock.functions.clock import ClockConfig
from cabclock.jobs import serve
from cabclock.jobs.lookups import load_lookups, update_gazetteer, update_route_distances
from cabclock.models import evaluation, insight
from cabclock.models.forest import Forest
from cabclock.operators import advice, outcomes, travel_times
from cabclock.operators.resolution import Lookups
from cabclock.plans import inputs
from cabclock.schemas import FEATURES
from cabclock.sources.inputs import read_table, stream_table
from cabclock.sources.scratch import create_scratch_folder
from cabclock.sources.tables import Table
from cabclock.streaming import accuracy, fresh_lookups, serving

# Late evening in the city's time zone, a few hours before the spring-forward DST transition.
_FROZEN_TIME = datetime(2024, 3, 10, 4, 30)


def _load_lookups_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[Lookups, Forest]:
    return inputs.lookups(spark, data_dir), inputs.load_saved_model(spark, data_dir)


def _load_requests_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forest]:
    return inputs.load_answerable_requests(spark, data_dir), inputs.load_saved_model(
        spark, data_dir
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten model features for each successfully resolved request."""
    return inputs.load_answerable_requests(spark, data_dir).select(
        "request_id", *FEATURES
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its coordinates, driving miles and ETA, where available."""
    lookups, model = _load_lookups_and_model(spark, data_dir)
    requests = inputs.load_requests(spark, data_dir)
    answers = serve.answer_requests(
        requests, lookups, model, create_scratch_folder(spark)
    )
    return answers.select(*advice.ANSWER_COLUMNS)


def advise_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ETAs and, for flexible riders, whether waiting up to four hours shortens the trip."""
    lookups, model = _load_lookups_and_model(spark, data_dir)
    requests = inputs.load_requests(spark, data_dir)
    advice_df = serve.advise_departures(
        requests, lookups, model, create_scratch_folder(spark)
    )
    return advice_df.select(*advice.ADVICE_COLUMNS)


def advise_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each rider's advice for a fixed request time, converted to the city's time zone."""
    lookup_dir = create_scratch_folder(spark)
    update_gazetteer(read_table(spark, data_dir, "geocode_replies"), lookup_dir)
    update_route_distances(read_table(spark, data_dir, "distance_replies"), lookup_dir)
    return serve.advise_riders(
        inputs.load_requests(spark, data_dir).drop("requested_at"),
        load_lookups(spark, lookup_dir),
        inputs.load_saved_model(spark, data_dir),
        ClockConfig(inputs.SERVER_ZONE, inputs.CITY_ZONE, _FROZEN_TIME),
    )


def advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether flexible riders followed the advice and achieved the predicted savings."""
    flexible_requests = inputs.load_resolved_requests(spark, data_dir).filter(
        "flexible"
    )
    advice_df = advice.advice(
        flexible_requests, inputs.load_saved_model(spark, data_dir)
    )
    return outcomes.advice_outcomes(
        read_table(spark, data_dir, "meter_records"), advice_df
    )


def departure_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five candidate departure times for each flexible rider."""
    return advice.list_departure_choices(*_load_requests_and_model(spark, data_dir))


def advise_departure_no_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advice without wrapping hours at midnight and flag where wrapping would change it."""
    return advice.build_unwrapped_advice(*_load_requests_and_model(spark, data_dir))


def advice_savings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the predicted savings from delaying departure by hour of the week."""
    return advice.savings_by_hour(*_load_requests_and_model(spark, data_dir))


def route_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a week of ETAs for each requested route so they can be served by lookup."""
    lookups, model = _load_lookups_and_model(spark, data_dir)
    requests = inputs.load_requests(spark, data_dir)
    return serve.publish_timetable(
        requests, lookups, model, create_scratch_folder(spark)
    )


def score_with_estimated_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with no driving distance, estimating it from the historical detour ratio."""
    detour_ratio = travel_times.detour_ratio(inputs.trips(spark, data_dir))
    resolved = inputs.load_resolved_requests(spark, data_dir)
    return advice.estimate_fallback_etas(
        resolved, inputs.load_saved_model(spark, data_dir), detour_ratio
    )


def arrival_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper bounds on travel minutes from three quantiles of the model's residuals."""
    requests, model = _load_requests_and_model(spark, data_dir)
    scored = evaluation.with_errors(inputs.load_labelled_trips(spark, data_dir), model)
    return advice.compute_arrival_bounds(
        requests, model, evaluation.residual_quantiles(scored)
    )


def explain_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each prediction, relative to the model's mean."""
    return insight.explain_predictions(*_load_requests_and_model(spark, data_dir))


def compare_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate model's predictions with the live model's."""
    requests, live_model = _load_requests_and_model(spark, data_dir)
    return advice.answer_changes(
        requests, live_model, inputs.load_saved_model(spark, data_dir, "candidate")
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as a stream and return the results."""
    lookups, model = _load_lookups_and_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "trip_requests")
    output_dir = create_scratch_folder(spark)
    serving.answer_stream(requests, lookups, model, output_dir).awaitTermination()
    answers = Table(spark, f"{output_dir}/answers").read()
    return answers.select("request_id", "status", "driving_miles", "eta_minutes")


def stream_departure_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process requests as a stream and return the departure advice."""
    lookups, model = _load_lookups_and_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "trip_requests")
    output_dir = create_scratch_folder(spark)
    serving.advice_stream(requests, lookups, model, output_dir).awaitTermination()
    return Table(spark, f"{output_dir}/advice").read().select(*advice.ADVICE_COLUMNS)


def stream_fresh_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and both reply logs, scoring each request with point-in-time lookups."""
    requests = stream_table(spark, data_dir, "trip_requests")
    output_dir = create_scratch_folder(spark)
    replies = (
        stream_table(spark, data_dir, name, files_per_batch=None)
        for name in ("geocode_replies", "distance_replies")
    )
    model = inputs.load_saved_model(spark, data_dir)
    fresh_lookups.answer_stream_with_lookup_updates(
        requests, *replies, model, output_dir
    ).awaitTermination()
    return (
        Table(spark, f"{output_dir}/answers")
        .read()
        .select(*fresh_lookups.TRACED_ANSWER_COLUMNS)
    )


def stream_quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and meter record streams to compare quoted and actual travel minutes."""
    lookups, model = _load_lookups_and_model(spark, data_dir)
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("trip_requests", "meter_records")
    )
    output_dir = create_scratch_folder(spark)
    accuracy.quote_accuracy_stream(
        *streams, lookups, model, output_dir
    ).awaitTermination()
    return Table(spark, f"{output_dir}/matches").read()
