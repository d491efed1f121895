"""CLI commands. Each reads its inputs by path and runs one batch job or streaming query.

Parameters without a default become positional arguments, and the rest become options. Streams
process the available data and stop, unless ``every`` sets a trigger interval such as "30 seconds".
Request timestamps are converted only if ``server_zone`` and ``city_zone`` differ.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabclock.functions.clock import ClockConfig
from cabclock.jobs import datasets, history, ingest, lookups, search, serve, train
from cabclock.models.forest import Forest
from cabclock.models.store import ModelStore, load_ml_pipeline, load_model, save_model
from cabclock.operators.csv_inference import infer_column_types
from cabclock.operators.resolution import Lookups
from cabclock.plans.catalog import QUERIES
from cabclock.schemas import (
    DISTANCE_REPLIES_SCHEMA,
    FOREST_NODES_SCHEMA,
    GEOCODE_REPLIES_SCHEMA,
    METER_RECORDS_SCHEMA,
    TRIP_REQUESTS_SCHEMA,
    TRIPS_SCHEMA,
)
from cabclock.sources.inputs import create_report_df, stream_parquet
from cabclock.sources.tables import Table, open_table, read_parquet
from cabclock.sources.trip_files import (
    read_lines,
    read_trips_by_header,
    stream_trip_lines,
)
from cabclock.streaming import (
    accuracy,
    fresh_lookups,
    loading,
    monitoring,
    refresh,
    serving,
)


def _read_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TRIPS_SCHEMA)


def _load_lookups_and_model(
    spark: SparkSession, lookup_folder: str, model: str
) -> tuple[Lookups, Forest]:
    return lookups.load_lookups(spark, lookup_folder), load_model(spark, model)


def ingest_files(spark: SparkSession, csv_files: str, output: str) -> DataFrame:
    """Load trip CSV files into OUTPUT/trips and OUTPUT/quarantine, and count the invalid lines."""
    tables = ingest.ingest_trip_files(spark, csv_files, output)
    return tables.quarantine.read().groupBy("reason", "bad_column").count()


def load_files(spark: SparkSession, csv_files: str, output: str) -> DataFrame:
    """Load CSV files into OUTPUT/rows and OUTPUT/quarantine, inferring the schema."""
    return ingest.load_with_inferred_schema(spark, csv_files, output)


def infer_types(spark: SparkSession, csv_files: str) -> DataFrame:
    """Show the inferred type of each column, per trip CSV file and across all files."""
    return infer_column_types(read_lines(spark, csv_files)).orderBy(
        "file_name", "column_no"
    )


def prepare_trips(spark: SparkSession, meter_records: str, output: str) -> None:
    """Convert meter records to training CSV files under OUTPUT/trips."""
    history.prepare_trip_files(
        read_parquet(spark, meter_records, METER_RECORDS_SCHEMA), output
    )


def store_history(spark: SparkSession, trips: str, history_table: str) -> None:
    """Create or overwrite the trip history table that meter records are merged into."""
    history.overwrite_history(_read_trips(spark, trips), history_table)


def merge_history(spark: SparkSession, meter_records: str, history_table: str) -> None:
    """Upsert new trips and late corrections into the trip history table."""
    history.merge_meter_records(
        read_parquet(spark, meter_records, METER_RECORDS_SCHEMA), history_table
    )


def check_trips(spark: SparkSession, trips: str, output: str) -> DataFrame:
    """Write OUTPUT/violations and OUTPUT/rejects, and count the violations of each rule."""
    trips_df = _read_trips(spark, trips)
    datasets.publish_rejects(trips_df, f"{output}/rejects")
    return (
        datasets.publish_violations(trips_df, f"{output}/violations")
        .groupBy("rule_name")
        .count()
    )


def clean_trips(spark: SparkSession, trips: str, output: str) -> None:
    """Write the trips that have a positive duration, with the three distance features."""
    datasets.publish_clean_trips(_read_trips(spark, trips), output)


def split_trips(spark: SparkSession, trips: str, output: str) -> None:
    """Write OUTPUT/train and OUTPUT/test, both filtered by the outlier bounds in OUTPUT/fence."""
    datasets.publish_training_sets(_read_trips(spark, trips), output)


def update_lookups(
    spark: SparkSession, lookup_folder: str, geocodes: str = "", distances: str = ""
) -> None:
    """Merge logged replies from the geocoding and distance services into the lookup tables."""
    if geocodes:
        lookups.update_gazetteer(
            read_parquet(spark, geocodes, GEOCODE_REPLIES_SCHEMA), lookup_folder
        )
    if distances:
        replies_df = read_parquet(spark, distances, DISTANCE_REPLIES_SCHEMA)
        lookups.update_route_distances(replies_df, lookup_folder)


def list_gaps(
    spark: SparkSession, requests: str, lookup_folder: str, output: str
) -> None:
    """Write OUTPUT/unresolved, and the lookup keys to fetch to OUTPUT/addresses and OUTPUT/routes."""
    requests_df = read_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    serve.publish_missing_lookups(
        requests_df, lookups.load_lookups(spark, lookup_folder), output
    )


def train_model(
    spark: SparkSession,
    csv_files: str,
    model: str,
    by_header: bool = False,
    trees: str = "20,50,100",
    depths: str = "5,10,15",
    partitions: int = 0,
) -> DataFrame:
    """Tune and save a random forest on trip CSV files. --by-header matches columns by name."""
    grid = [
        (int(num_trees), int(depth))
        for num_trees in trees.split(",")
        for depth in depths.split(",")
    ]
    if by_header:
        trips = read_trips_by_header(spark, csv_files)
        return train.train_tuned_model(trips, model, grid, partitions=partitions)
    return train.train_from_files(
        spark, csv_files, model, grid=grid, partitions=partitions
    )


def search_settings(
    spark: SparkSession, trips: str, output: str, seconds: int = 3600
) -> DataFrame:
    """Run or resume a hyperparameter search within a time budget in seconds."""
    return search.search_settings(_read_trips(spark, trips), output, seconds)


def import_model(spark: SparkSession, source: str, model: str, name: str = "") -> None:
    """Import a saved Spark ML pipeline or, with --name, one model from a table of tree nodes."""
    if name:
        forest = Forest.named(
            read_parquet(spark, source, FOREST_NODES_SCHEMA), name
        ).load()
    else:
        forest = load_ml_pipeline(spark, source)
    save_model(forest.nodes, model, forest.features)


def promote_model(spark: SparkSession, store: str, name: str) -> None:
    """Promote the model saved at STORE/models/NAME to production."""
    ModelStore(spark, store).promote(name)


def retrain_model(
    spark: SparkSession, trips: str, meter_records: str, store: str, name: str
) -> DataFrame:
    """Train a challenger model and promote it if it beats the production model on new trips."""
    records_df = read_parquet(spark, meter_records, METER_RECORDS_SCHEMA)
    model_store = ModelStore(spark, store)
    challenger_result = train.retrain_and_promote(
        _read_trips(spark, trips), records_df, model_store, name
    )
    return create_report_df(spark, [challenger_result], train.CHALLENGER_RESULT_SCHEMA)


def score_trips(spark: SparkSession, trips: str, model: str, output: str) -> None:
    """Write the model's prediction, ETA and residual for every trip."""
    serve.publish_scored_trips(
        _read_trips(spark, trips), load_model(spark, model), output
    )


def ask(
    spark: SparkSession,
    origin: str,
    destination: str,
    lookup_folder: str,
    model: str,
    flexible: bool = False,
    at: str = "",
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> DataFrame:
    """Predict a trip's duration, now or --at a server time, and whether leaving later is faster."""
    clock_config = ClockConfig(
        server_zone, city_zone, datetime.fromisoformat(at) if at else None
    )
    lookup_tables, forest = _load_lookups_and_model(spark, lookup_folder, model)
    return serve.advise_rider(
        origin, destination, flexible, lookup_tables, forest, clock_config
    )


def answer(
    spark: SparkSession,
    requests: str,
    lookup_folder: str,
    model: str,
    output: str,
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> None:
    """Predict each request's duration in minutes, writing OUTPUT/answers and OUTPUT/unresolved."""
    requests_df = read_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    clock_config = ClockConfig(server_zone, city_zone)
    serve.answer_requests(
        requests_df,
        *_load_lookups_and_model(spark, lookup_folder, model),
        output,
        clock_config,
    )


def advise(
    spark: SparkSession,
    requests: str,
    lookup_folder: str,
    model: str,
    output: str,
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> None:
    """Predict whether leaving later is faster, writing OUTPUT/advice and OUTPUT/unresolved."""
    requests_df = read_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    clock_config = ClockConfig(server_zone, city_zone)
    serve.advise_departures(
        requests_df,
        *_load_lookups_and_model(spark, lookup_folder, model),
        output,
        clock_config,
    )


def timetable(
    spark: SparkSession, requests: str, lookup_folder: str, model: str, output: str
) -> None:
    """Write a week of predicted travel times for every requested route."""
    requests_df = read_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    serve.publish_timetable(
        requests_df, *_load_lookups_and_model(spark, lookup_folder, model), output
    )


def stream_files(
    spark: SparkSession, csv_files: str, output: str, every: str = ""
) -> None:
    """Ingest each trip CSV file exactly once as it arrives."""
    loading.ingest_stream(
        stream_trip_lines(spark, csv_files), output, every
    ).awaitTermination()


def stream_meters(
    spark: SparkSession, meter_records: str, output: str, every: str = ""
) -> None:
    """Incrementally update OUTPUT/trips from a stream of meter records."""
    records_df = stream_parquet(spark, meter_records, METER_RECORDS_SCHEMA)
    loading.prepare_stream(records_df, output, every).awaitTermination()


def stream_answers(
    spark: SparkSession,
    requests: str,
    lookup_folder: str,
    store: str,
    output: str,
    every: str = "",
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> None:
    """Score requests as they arrive, using the latest lookup tables and the production model."""
    requests_df = stream_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    model_store = ModelStore(spark, store)
    lookup_tables = lookups.load_lookups(spark, lookup_folder)
    clock_config = ClockConfig(server_zone, city_zone)
    streaming_query = serving.answer_stream_from_store(
        requests_df, lookup_tables, model_store, output, every, clock_config
    )
    streaming_query.awaitTermination()


def stream_advice(
    spark: SparkSession,
    requests: str,
    lookup_folder: str,
    model: str,
    output: str,
    every: str = "",
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> None:
    """Generate departure advice as requests arrive."""
    requests_df = stream_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    clock_config = ClockConfig(server_zone, city_zone)
    lookup_tables, forest = _load_lookups_and_model(spark, lookup_folder, model)
    serving.advice_stream(
        requests_df, lookup_tables, forest, output, every, clock_config
    ).awaitTermination()


def stream_with_replies(
    spark: SparkSession,
    requests: str,
    geocodes: str,
    distances: str,
    model: str,
    output: str,
    every: str = "",
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> None:
    """Update OUTPUT/lookups from incoming replies and score requests with point-in-time lookups."""
    fresh_lookups.answer_stream_with_lookup_updates(
        stream_parquet(spark, requests, TRIP_REQUESTS_SCHEMA),
        stream_parquet(spark, geocodes, GEOCODE_REPLIES_SCHEMA, files_per_batch=None),
        stream_parquet(spark, distances, DISTANCE_REPLIES_SCHEMA, files_per_batch=None),
        load_model(spark, model),
        output,
        every,
        ClockConfig(server_zone, city_zone),
    ).awaitTermination()


def stream_retraining(
    spark: SparkSession,
    meter_records: str,
    trips: str,
    store: str,
    output: str,
    every: str = "",
) -> None:
    """Retrain as trips arrive and promote each challenger that beats the production model."""
    records_df = stream_parquet(spark, meter_records, METER_RECORDS_SCHEMA)
    model_store = ModelStore(spark, store)
    refresh.refresh_stream(
        records_df, _read_trips(spark, trips), model_store, output, every
    ).awaitTermination()


def stream_accuracy(
    spark: SparkSession,
    requests: str,
    meter_records: str,
    lookup_folder: str,
    model: str,
    output: str,
    every: str = "",
    server_zone: str = "UTC",
    city_zone: str = "UTC",
) -> None:
    """Write quoted and actual durations to OUTPUT/matches as requests and trips arrive."""
    requests_df = stream_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    records_df = stream_parquet(spark, meter_records, METER_RECORDS_SCHEMA)
    lookup_tables, forest = _load_lookups_and_model(spark, lookup_folder, model)
    clock_config = ClockConfig(server_zone, city_zone)
    streaming_query = accuracy.quote_accuracy_stream(
        requests_df, records_df, lookup_tables, forest, output, every, clock_config
    )
    streaming_query.awaitTermination()


def stream_demand(
    spark: SparkSession, requests: str, lookup_folder: str, output: str, every: str = ""
) -> None:
    """Maintain request counts per hour and origin in OUTPUT/demand."""
    requests_df = stream_parquet(spark, requests, TRIP_REQUESTS_SCHEMA)
    geocode_table = lookups.get_geocode_lookup(spark, lookup_folder).answers
    monitoring.demand_stream(
        requests_df, geocode_table, output, every
    ).awaitTermination()


def stream_durations(
    spark: SparkSession, trips: str, output: str, every: str = ""
) -> None:
    """Maintain the duration mean, standard deviation and outlier bounds in OUTPUT/stats."""
    trips_df = stream_parquet(spark, trips, TRIPS_SCHEMA)
    monitoring.duration_stats_stream(trips_df, output, every).awaitTermination()


def stream_speeds(
    spark: SparkSession, trips: str, output: str, every: str = ""
) -> None:
    """Maintain each pickup zone's speed over a one-hour sliding window in OUTPUT/speeds."""
    trips_df = stream_parquet(spark, trips, TRIPS_SCHEMA)
    monitoring.zone_speeds_stream(trips_df, output, every).awaitTermination()


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the first rows of a table that a job or stream published."""
    return open_table(spark, table).read()


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table that streams or merges have appended to into a single part."""
    open_table(spark, table).compact()


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query on the tables in DATA_DIR, and publish it if --output is given."""
    if name not in QUERIES:
        raise SystemExit(f"There is no query {name}. Choose from: {', '.join(QUERIES)}")
    result_df = QUERIES[name](spark, data_dir)
    return Table(spark, output).replace(result_df) if output else result_df
