"""Streaming ingestion of trip files and meter records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabclock.jobs.ingest import IngestTables
from cabclock.operators import meters
from cabclock.schemas import TRIPS_SCHEMA
from cabclock.sources.tables import KeyedTable, Table
from cabclock.streaming import batches

_LEDGER_SCHEMA = (
    "file_name string, good_rows bigint, bad_lines bigint, positive_rows bigint,"
    " first_pickup timestamp_ntz, last_pickup timestamp_ntz"
)


def ingest_stream(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Load each arriving file once into ``output/trips`` and ``quarantine``, and keep a ledger."""
    ingest_tables = IngestTables(lines.sparkSession, output)
    ledger = Table(lines.sparkSession, f"{output}/ledger")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.append(ingest_tables.append(batch, batch_id), batch_id)

    return batches.start(lines, process_batch, output, every)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of ingestion statistics per file, even if the file spans several batches."""
    count_columns = ("good_rows", "bad_lines", "positive_rows")
    entries = Table(spark, f"{output}/ledger", _LEDGER_SCHEMA).read_or_empty()
    return entries.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def metered_trips_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that holds the highest revision received for each trip."""
    schema = f"{TRIPS_SCHEMA.toDDL()}, revision int"
    return KeyedTable(spark, f"{output}/trips", ["trip_id"], ["revision"], schema)


def upsert_records(trips: KeyedTable, meter_records: DataFrame, batch_id: int) -> None:
    trips.upsert(
        meters.to_trip_schema(meters.get_latest_revisions(meter_records)), batch_id
    )


def prepare_stream(
    meter_records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert records into ``metered_trips_table``, ignoring duplicates and stale revisions."""
    trips = metered_trips_table(meter_records.sparkSession, output)
    return batches.start(meter_records, partial(upsert_records, trips), output, every)
