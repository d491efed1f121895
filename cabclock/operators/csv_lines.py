"""Parsing and validation of trip CSV lines, with rejection reasons for invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, transform, when

from cabclock.functions.csv_fields import is_well_formed, leading_fields
from cabclock.operators.sizing import with_pushdown_barrier, rebalance_small_input
from cabclock.schemas import TRIPS_SCHEMA

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in TRIPS_SCHEMA}


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop file headers and lines that are empty or contain only spaces."""
    return lines.filter("NOT is_header AND trim(line_text) <> ''").drop("is_header")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add the trip schema's columns, matching fields by position.

    ``reason`` is null for a valid line, otherwise ``bad_quotes``, ``field_count`` or ``bad_value``.
    For ``bad_value``, ``bad_column`` names the first column with a non-empty, invalid value.
    """
    raw_fields = transform(
        leading_fields("line_text", list(_COLUMN_TYPES.values())), _empty_as_null
    )
    fields_sql = ", ".join(
        f"get(_texts, {position})" for position in range(len(_COLUMN_TYPES))
    )
    trip = expr(f"try_cast(struct({fields_sql}) AS {TRIPS_SCHEMA.simpleString()})")
    typed_df = with_pushdown_barrier(
        with_pushdown_barrier(rebalance_small_input(lines), _texts=raw_fields),
        _trip=trip,
    )
    validated_df = with_pushdown_barrier(typed_df, _invalid=_first_invalid_column())
    reason = (
        when(isnull("_invalid"), None)
        .when(is_well_formed("line_text", len(_COLUMN_TYPES)), "bad_value")
        .when(is_well_formed("line_text"), "field_count")
        .otherwise("bad_quotes")
    )
    bad_column_sql = "if(reason = 'bad_value', _invalid, NULL) AS bad_column"
    parsed_df = validated_df.withColumn("reason", reason)
    return parsed_df.selectExpr(*lines.columns, "_trip.*", "reason", bad_column_sql)


def _empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def _first_invalid_column() -> Column:
    """Return the name of the first out-of-range column, falling back to the first malformed one."""
    cases = []
    for position, (name, dtype) in enumerate(_COLUMN_TYPES.items()):
        out_of_range = (
            f"abs(_trip.{name}) = double('inf')"
            if dtype == "double"
            else f"_trip.{name} IS NULL AND get(_texts, {position}) IS NOT NULL"
        )
        cases.append(f"WHEN {out_of_range} THEN '{name}'")
    names_sql = ", ".join(map(repr, _COLUMN_TYPES))
    return expr(
        f"CASE {' '.join(cases)} ELSE get(array({names_sql}), size(_texts) - 1) END"
    )


def select_valid_trips(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").selectExpr("file_name", *_COLUMN_TYPES)


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").drop(*_COLUMN_TYPES)


def summarize_files(trips: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Return each file's valid, invalid and positive-duration row counts and pickup time range."""
    valid_df = trips.select("file_name", "pickup_datetime", "min_duration")
    lines = valid_df.unionByName(
        quarantined_df.select("file_name", "reason"), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("good_rows"),
        count("reason").alias("bad_lines"),
        count_if(col("min_duration") > 0).alias("positive_rows"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
