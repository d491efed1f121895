"""Retrain the forest model as meter records arrive."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from cabclock.jobs.train import (
    CHALLENGER_RESULT_SCHEMA,
    ChallengerResult,
    train_and_evaluate_challenger,
)
from cabclock.models.store import ModelStore, load_metrics
from cabclock.models.tuning import VALIDATION_FRACTION
from cabclock.operators.joins import anti_join_large_table
from cabclock.operators.meters import prepare_metered_trips
from cabclock.operators.splits import filter_split, random_split
from cabclock.schemas import TRIPS_SCHEMA
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import materialize
from cabclock.sources.tables import Table
from cabclock.streaming import batches
from cabclock.streaming.loading import metered_trips_table, upsert_records

_MODEL_COMPARISON_SCHEMA = (
    f"model_name string, metered_rides bigint, {CHALLENGER_RESULT_SCHEMA}"
)


def model_comparisons_table(spark: SparkSession, output: str) -> Table:
    """Return the table of retraining runs, with both models' errors and the promotion decision."""
    return Table(spark, f"{output}/contests", _MODEL_COMPARISON_SCHEMA)


def refresh_stream(
    meter_records: DataFrame,
    history: DataFrame,
    store: ModelStore,
    output: str,
    every: str | None = None,
    least_new_rides: int = 100,
) -> StreamingQuery:
    """Retrain whenever enough new rides have arrived, and promote the challenger if it is better.

    The training set combines the historical trips, with meter corrections applied, and the new
    rides. A fixed 20% of the new rides is never trained on and is used to compare the models.
    Requests are served by a separate query, ``answer_stream_from_store``, which picks up a promoted
    model in its next batch and never blocks on training.
    """
    spark = meter_records.sparkSession
    metered_trips = metered_trips_table(spark, output)
    comparisons = model_comparisons_table(spark, output)
    ride_counts = Table(spark, f"{output}/arrivals")
    stream_id = sha256(output.encode()).hexdigest()[:8]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ride_counts.append(_count_new_rides(batch, metered_trips), batch_id)
        upsert_records(metered_trips, batch, batch_id)
        total_rides = ride_counts.read().agg(F.sum("rides")).first()[0]
        total_at_last_training = (
            comparisons.read_or_empty().agg(F.max("metered_rides")).first()[0] or 0
        )
        if total_rides - total_at_last_training < least_new_rides:
            return
        model_name = f"refresh-{stream_id}-{batch_id:06d}"
        if store.serving_name() == model_name:
            # This batch is a replay, and its model has already been promoted.
            result = ChallengerResult(
                **load_metrics(spark, store.model_path(model_name))
            )
        else:
            rides = materialize(
                _read_rides_with_duration(metered_trips).select(
                    TRIPS_SCHEMA.fieldNames()
                )
            )
            result = train_and_evaluate_challenger(
                store, model_name, *_split_train_holdout(history, rides)
            )
        comparisons.append(
            create_report_df(
                spark, [(model_name, total_rides, *result)], _MODEL_COMPARISON_SCHEMA
            ),
            batch_id,
        )

    return batches.start(meter_records, process_batch, output, every)


def _read_rides_with_duration(metered_trips: Table) -> DataFrame:
    return metered_trips.read_or_empty().filter(col("min_duration").isNotNull())


def _count_new_rides(batch: DataFrame, metered_trips: Table) -> DataFrame:
    """Count rides not yet stored. Filtering on the batch's ID range enables Parquet data skipping."""
    trip_ids = materialize(prepare_metered_trips(batch).select("trip_id"))
    min_id, max_id = trip_ids.agg(F.min("trip_id"), F.max("trip_id")).first()
    rides_in_range = _read_rides_with_duration(metered_trips).filter(
        col("trip_id").between(min_id, max_id)
    )
    return anti_join_large_table(trip_ids, rides_in_range, ["trip_id"]).agg(
        count("*").alias("rides")
    )


def _split_train_holdout(
    history: DataFrame, rides: DataFrame
) -> tuple[DataFrame, DataFrame]:
    new_rides = anti_join_large_table(rides, history, ["trip_id"])
    holdout = materialize(
        filter_split(random_split(new_rides, VALIDATION_FRACTION), "test")
    )
    unchanged_history = history.select(rides.columns).join(
        rides, "trip_id", "left_anti"
    )
    return (
        unchanged_history.unionByName(rides.join(holdout, "trip_id", "left_anti")),
        holdout,
    )
