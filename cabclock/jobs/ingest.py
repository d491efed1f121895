"""Jobs that ingest CSV files into a typed table and quarantine invalid lines."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cabclock.operators import csv_inference, csv_lines
from cabclock.session import run_concurrently
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import materialize, scratch_scope
from cabclock.sources.tables import Table
from cabclock.sources.trip_files import read_header, read_lines, read_trip_lines

_PROFILE_SCHEMA = (
    "column_no int, column_name string, column_type string, null_count bigint, min_value double,"
    " max_value double, loaded_rows bigint, bad_lines bigint"
)


class IngestTables:
    """The tables ``trips`` and ``quarantine`` under one path. Lines are parsed once for both."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.trips = Table(spark, f"{path}/trips")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def replace(self, lines_df: DataFrame) -> None:
        self._load(lines_df, Table.replace)

    def append(self, lines_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Parse and append new lines, and return a per-file load summary."""
        return csv_lines.summarize_files(
            *self._load(lines_df, partial(Table.append, batch_id=batch_id))
        )

    def _load(
        self, lines_df: DataFrame, write: Callable[[Table, DataFrame], DataFrame]
    ) -> list[DataFrame]:
        invalid_line_text = when(col("reason").isNotNull(), col("line_text"))
        with scratch_scope(self.spark):
            parsed_df = csv_lines.parse_trip_lines(lines_df).withColumn(
                "line_text", invalid_line_text
            )
            parsed_df = materialize(parsed_df)
            return run_concurrently(
                self.spark,
                [
                    lambda: write(self.trips, csv_lines.select_valid_trips(parsed_df)),
                    lambda: write(
                        self.quarantine, csv_lines.select_invalid_lines(parsed_df)
                    ),
                ],
            )


def ingest_trip_files(
    spark: SparkSession, pattern: str, output: str, in_parts: bool = False
) -> IngestTables:
    """Load the trip files that match ``pattern``, overwriting the output of earlier runs."""
    tables = IngestTables(spark, output)
    tables.replace(read_trip_lines(spark, pattern, in_parts))
    return tables


def load_with_inferred_schema(
    spark: SparkSession, pattern: str, output: str, in_parts: bool = False
) -> DataFrame:
    """Load CSV files of any schema, overwriting ``output/rows`` and ``output/quarantine``.

    Column names come from the header of the first file by name, and each column gets the narrowest
    type that fits its values across all files. Returns one row per column with its type, null count
    and range, plus the counts of loaded and invalid lines. If the header has malformed quoting,
    every line is invalid.
    """
    header = read_header(spark, pattern, in_parts)
    lines_df = read_lines(spark, pattern, in_parts)
    with scratch_scope(spark):
        fields_df = materialize(csv_inference.split_by_header(lines_df, header))
        valid_df = fields_df.filter("reason IS NULL")
        invalid_df = fields_df.filter("reason IS NOT NULL").drop("fields")
        profiles = csv_inference.profile_columns(valid_df, header)
        typed_df = csv_inference.cast_fields(valid_df, profiles)
        counts = run_concurrently(
            spark,
            [
                lambda: Table(spark, f"{output}/rows").replace(typed_df).count(),
                lambda: Table(spark, f"{output}/quarantine")
                .replace(invalid_df)
                .count(),
            ],
        )
    return create_report_df(
        spark, [(*profile, *counts) for profile in profiles], _PROFILE_SCHEMA
    )


def quarantine_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Publish every invalid line of the trip files with its location and rejection reason."""
    parsed_df = csv_lines.parse_trip_lines(csv_lines.filter_data_lines(lines_df))
    return Table(lines_df.sparkSession, output).replace(
        csv_lines.select_invalid_lines(parsed_df)
    )
