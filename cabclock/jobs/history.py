"""Jobs that convert meter records to trips and maintain the trip history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cabclock.operators import meters
from cabclock.operators.sizing import materialize_if_large
from cabclock.schemas import TRIPS_SCHEMA
from cabclock.session import run_concurrently
from cabclock.sources.scratch import materialize, scratch_scope
from cabclock.sources.tables import KeyedTable, Table
from cabclock.sources.trip_files import write_trips_csv


def prepare_trip_files(meter_records_df: DataFrame, output: str) -> DataFrame:
    """Write ``output/trips`` as CSV files for training, and return them as read back.

    Trips whose highest revision lacks a time go to the table ``output/untimed``.
    """
    spark = meter_records_df.sparkSession
    with scratch_scope(spark):
        latest_df = materialize_if_large(meters.get_latest_revisions(meter_records_df))
        complete_df = latest_df.filter(meters.has_both_times())
        incomplete_df = latest_df.filter(~meters.has_both_times())
        trips_df, _ = run_concurrently(
            spark,
            [
                lambda: write_trips_csv(
                    meters.to_trip_schema(complete_df), f"{output}/trips"
                ),
                lambda: Table(spark, f"{output}/untimed").replace(incomplete_df),
            ],
        )
    return trips_df


def get_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table: trips with their latest ``revision`` and ``change_kind``."""
    schema = f"{TRIPS_SCHEMA.toDDL()}, revision int, change_kind string"
    return KeyedTable(spark, path, ["trip_id"], schema=schema)


def overwrite_history(trips_df: DataFrame, path: str) -> None:
    """Overwrite the history table with the given trips."""
    history_df = meters.nullify_non_finite(
        trips_df.select(TRIPS_SCHEMA.fieldNames())
    ).withColumns({"revision": lit(None).cast("int"), "change_kind": lit("kept")})
    get_history_table(trips_df.sparkSession, path).replace(history_df)


def merge_meter_records(meter_records_df: DataFrame, path: str) -> DataFrame:
    """Upsert new trips and corrections into the history at ``path``, and return the full table.

    Only new trips and newer revisions are written, in one atomic commit. The table is never
    rewritten, and the merge is idempotent: repeating it with the same records writes nothing.
    """
    spark = meter_records_df.sparkSession
    history_table = get_history_table(spark, path)
    with scratch_scope(spark):
        incoming_df = materialize_if_large(
            meters.prepare_metered_trips(meter_records_df)
        )
        existing_df = (
            history_table.read()
            .join(incoming_df, "trip_id", "left_semi")
            .select("trip_id", struct("revision").alias("stored"))
        )
        is_newer = coalesce(col("revision") > col("stored.revision"), lit(True))
        change_kind = when(col("stored").isNull(), "inserted").otherwise("updated")
        changes_df = materialize(
            incoming_df.join(existing_df, "trip_id", "left")
            .filter(is_newer)
            .select(*incoming_df.columns, change_kind.alias("change_kind"))
        )
        if not changes_df.isEmpty():
            history_table.upsert(changes_df)
    return history_table.read()
