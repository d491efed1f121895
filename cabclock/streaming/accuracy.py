"""Compare quoted ETAs with actual ride durations. Requests and rides may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cabclock.functions.clock import ClockConfig, minutes_between, add_hours
from cabclock.models.forest import Forest
from cabclock.operators import resolution
from cabclock.operators.advice import with_eta
from cabclock.operators.joins import lookup_join
from cabclock.session import run_concurrently
from cabclock.sources.tables import Table
from cabclock.streaming import batches

# A ride matches its request only if pickup is within this many hours after the request.
MATCH_WINDOW_HOURS = 5

_RIDE_KEY_COLUMNS = ["trip_id", "revision"]


def quote_accuracy_stream(
    requests: DataFrame,
    meter_records: DataFrame,
    lookups: resolution.Lookups,
    model: Forest,
    output: str,
    every: str | None = None,
    clocks: ClockConfig = ClockConfig(),
) -> StreamingQuery:
    """Append each ride revision to ``output/matches`` once both it and its request have arrived.

    Quotes and rides are buffered in separate tables. Each micro-batch joins its new rides to all
    quotes, and its new quotes to rides from earlier batches, so every pair is emitted exactly once.
    Only the days within the batch's match window are read.

    Meters record the city's local time, so request timestamps are converted to it before quoting
    and matching. Requests with a null timestamp are never matched.
    """
    spark = requests.sparkSession
    quotes = batches.request_dedup_table(spark, f"{output}/quotes")
    rides = batches.DeduplicationTable(
        spark, f"{output}/rides", _RIDE_KEY_COLUMNS, "pickup_datetime"
    )
    matches = Table(spark, f"{output}/matches")
    get_lookups = lookups.for_each_batch()
    model.load()

    def append_quotes(batch: DataFrame, batch_id: int) -> DataFrame:
        new_requests = quotes.unseen(batches.demultiplex_batch(batch, "request"))
        resolved = resolution.resolve_requests(new_requests, get_lookups())
        quoted = with_eta(resolution.get_answerable_requests(resolved), model)
        return quotes.append(
            quoted.select("request_id", "requested_at", "eta_minutes"), batch_id
        )

    def append_rides(batch: DataFrame, batch_id: int) -> DataFrame:
        new_rides = rides.unseen(batches.demultiplex_batch(batch, "ride"))
        return rides.append(
            new_rides.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_quotes, new_rides = run_concurrently(
            spark,
            [
                lambda: append_quotes(batch, batch_id),
                lambda: append_rides(batch, batch_id),
            ],
        )
        window_start = add_hours("pickup_datetime", -MATCH_WINDOW_HOURS)
        pairs = _pairs(
            new_rides, quotes.read_days(new_rides, window_start, "pickup_datetime")
        )
        if batch_id:
            window_end = add_hours("requested_at", MATCH_WINDOW_HOURS)
            candidate_rides = rides.read_days(new_quotes, "requested_at", window_end)
            earlier_rides = candidate_rides.filter(col("batch_id") < batch_id)
            pairs = pairs.unionByName(_pairs(earlier_rides, new_quotes))
        matches.append(pairs, batch_id)

    valid_rides = meter_records.filter(
        col("request_id").isNotNull()
        & (col("dropoff_datetime") > col("pickup_datetime"))
    ).withColumn(
        "actual_minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )
    valid_requests = requests.filter("requested_at IS NOT NULL")
    valid_requests = valid_requests.withColumn(
        "requested_at", clocks.city_time("requested_at")
    )
    multiplexed = batches.multiplex_streams(
        request=valid_requests.select(
            "request_id", "requested_at", "origin", "destination"
        ),
        ride=valid_rides.select(
            *_RIDE_KEY_COLUMNS, "request_id", "pickup_datetime", "actual_minutes"
        ),
    )
    return batches.start(multiplexed, process_batch, output, every)


def _pairs(rides: DataFrame, quotes: DataFrame) -> DataFrame:
    in_match_window = col("pickup_datetime").between(
        col("requested_at"), add_hours("requested_at", MATCH_WINDOW_HOURS)
    )
    on_time = (col("actual_minutes") <= col("eta_minutes")).alias("on_time")
    return (
        lookup_join(rides, quotes, ["request_id"], "trip_id", "inner")
        .filter(in_match_window)
        .select(
            *_RIDE_KEY_COLUMNS, "request_id", "eta_minutes", "actual_minutes", on_time
        )
    )
