"""Trip ingestion from CSV files and meter records."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.jobs import history, ingest
from cabclock.operators import csv_inference, meters
from cabclock.plans import inputs
from cabclock.sources.inputs import read_table, stream_table
from cabclock.sources.scratch import create_scratch_folder
from cabclock.sources.trip_files import stream_trip_lines
from cabclock.streaming import loading


def ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of all trip files into a typed table."""
    input_dir = inputs.stage_trip_files(spark, data_dir)
    result = ingest.ingest_trip_files(
        spark, input_dir, create_scratch_folder(spark), in_parts=True
    )
    return result.trips.read()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines for repair, with their file, line number and failure reason."""
    return ingest.quarantine_lines(
        inputs.load_csv_lines(spark, data_dir), create_scratch_folder(spark)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file and overall to identify files that widen a column's type."""
    return csv_inference.infer_column_types(inputs.load_csv_lines(spark, data_dir))


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with schema inference and report each column's name, type, nulls and range."""
    input_dir = inputs.stage_trip_files(spark, data_dir)
    return ingest.load_with_inferred_schema(
        spark, input_dir, create_scratch_folder(spark), in_parts=True
    )


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files as a stream and return the per-file ingestion ledger."""
    output_dir = create_scratch_folder(spark)
    lines = stream_trip_lines(
        spark, inputs.stage_trip_files(spark, data_dir), in_parts=True
    )
    loading.ingest_stream(lines, output_dir).awaitTermination()
    return loading.read_ledger(spark, output_dir)


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert meter records to trips and write them as CSV files for training."""
    records = read_table(spark, data_dir, "meter_records")
    return history.prepare_trip_files(records, create_scratch_folder(spark))


def elapsed_ride_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's UTC timestamps and elapsed minutes, accounting for DST transitions."""
    return meters.compute_elapsed_times(
        read_table(spark, data_dir, "meter_records"), inputs.CITY_ZONE
    )


def merge_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected meter records into the trip history and return the result."""
    history_path = create_scratch_folder(spark)
    history.overwrite_history(inputs.trips(spark, data_dir), history_path)
    records = read_table(spark, data_dir, "meter_records")
    return history.merge_meter_records(records, history_path).drop("revision")


def stream_prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process meter records as a stream and return the latest revision of each trip."""
    output_dir = create_scratch_folder(spark)
    records = stream_table(spark, data_dir, "meter_records")
    loading.prepare_stream(records, output_dir).awaitTermination()
    trips = loading.metered_trips_table(spark, output_dir).read()
    return trips.select(
        "trip_id",
        "revision",
        "pickup_datetime",
        "day_of_week",
        "hour_of_day",
        "min_duration",
        "log_min_duration",
    )
