"""CSV schema inference over all lines, without sampling.

Each value maps to a bitmask of its valid types. A column's type is derived from the bitwise AND
of those masks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    broadcast,
    col,
    count_if,
    element_at,
    expr,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from cabclock.functions.csv_fields import matches_type_pattern, split_fields
from cabclock.operators.csv_lines import filter_data_lines
from cabclock.operators.sizing import with_pushdown_barrier, rebalance_small_input
from cabclock.schemas import TRIPS_SCHEMA
from cabclock.sources.scratch import materialize

# Bit flag for each candidate type, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


class ColumnProfile(NamedTuple):
    """Inferred type and statistics for a column. Min and max are set only for numeric columns."""

    column_no: int
    column_name: str | None
    column_type: str = "string"
    null_count: int = 0
    min_value: float | None = None
    max_value: float | None = None


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each trip column, per file and across all files."""
    num_columns = len(TRIPS_SCHEMA)
    # Treat headers and malformed lines as empty rows so files with no valid lines are still listed.
    fields_sql = f"if(NOT is_header AND size(_fields) = {num_columns}, _fields, array_repeat('', {num_columns}))"
    values = with_pushdown_barrier(
        rebalance_small_input(lines), _fields=split_fields("line_text")
    ).selectExpr("file_name", f"posexplode({fields_sql}) AS (position, text)")
    file_masks = materialize(
        values.groupBy("file_name", expr("position + 1 AS column_no")).agg(
            expr("count_if(text <> '') AS value_count"),
            bit_and(_valid_type_mask("text")).alias("fits"),
        )
    )
    folder_masks = file_masks.groupBy("column_no").agg(bit_and("fits").alias("all_fit"))
    return file_masks.join(broadcast(folder_masks), "column_no").select(
        "file_name",
        "column_no",
        "value_count",
        _narrowest_type("fits").alias("file_type"),
        _narrowest_type("all_fit").alias("folder_type"),
    )


def split_by_header(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Split data lines into ``fields``, dropping repeated headers.

    Malformed lines get their raw text and a rejection reason instead.
    """
    split_df = with_pushdown_barrier(
        rebalance_small_input(filter_data_lines(lines)),
        fields=split_fields("line_text"),
    )
    fields = col("fields")
    has_wrong_field_count = size(fields) != len(header)
    reason = when(fields.isNull(), "bad_quotes").when(
        has_wrong_field_count, "field_count"
    )
    return split_df.filter(~fields.eqNullSafe(lit(list(header)))).select(
        "file_name",
        when(reason.isNotNull(), col("line_text")).alias("line_text"),
        reason.alias("reason"),
        when(reason.isNull(), fields).alias("fields"),
    )


def profile_columns(df: DataFrame, header: Sequence[str]) -> list[ColumnProfile]:
    """Profile each column in the header in a single pass over ``fields``."""
    numeric_value = when(
        matches_type_pattern("text", "double"), col("text").cast("double")
    )
    is_numeric = col("fits").bitwiseAND(_TYPE_BITS["double"]) > 0
    stats_df = (
        df.select(posexplode("fields").alias("position", "text"))
        .groupBy("position")
        .agg(
            bit_and(_valid_type_mask("text")).alias("fits"),
            count_if(col("text") == "").alias("nulls"),
            struct(
                F.min(numeric_value).alias("least"),
                F.max(numeric_value).alias("greatest"),
            ).alias("span"),
        )
        .withColumn("span", when(is_numeric, col("span")))
        .select("position", _narrowest_type("fits"), "nulls", "span.*")
    )
    stats_by_position = {position: stats for position, *stats in stats_df.collect()}
    return [
        ColumnProfile(i + 1, name or None, *stats_by_position.get(i, ()))
        for i, name in enumerate(header)
    ]


def cast_fields(df: DataFrame, profiles: Sequence[ColumnProfile]) -> DataFrame:
    """Cast ``fields`` to typed columns. Missing or duplicate names get a column number suffix."""
    columns: dict[str, Column] = {}
    for column_no, name, dtype, *_ in profiles:
        while not name or name.lower() in columns:
            name = f"{name or 'column'}_{column_no}"
        text = nullif(element_at("fields", column_no), lit(""))
        columns[name.lower()] = text.cast(
            dtype.replace("timestamp", "timestamp_ntz")
        ).alias(name)
    return df.select(*columns.values())


def _valid_type_mask(text_col: str) -> Column:
    """Return a bitmask of the types the text can be parsed as, or null if it is empty."""
    type_checks = {
        "int": f"double({text_col}) >= {-(2**31)} AND double({text_col}) < {2**31}",
        "bigint": f"try_cast({text_col} AS bigint) IS NOT NULL",
        "double": f"abs(double({text_col})) < double('inf')",
        "timestamp": f"try_cast({text_col} AS timestamp_ntz) IS NOT NULL",
    }

    def build_mask(*dtypes: str) -> Column:
        return expr(
            " + ".join(
                f"if({type_checks[dtype]}, {_TYPE_BITS[dtype]}, 0)" for dtype in dtypes
            )
        )

    return (
        when(
            matches_type_pattern(text_col, "bigint"),
            build_mask("int", "bigint", "double"),
        )
        .when(matches_type_pattern(text_col, "double"), build_mask("double"))
        .when(matches_type_pattern(text_col, "timestamp_ntz"), build_mask("timestamp"))
        .when(col(text_col) != "", 0)
    )


def _narrowest_type(mask_col: str) -> Column:
    cases = (
        f"WHEN ({mask_col} & {bit}) > 0 THEN '{dtype}'"
        for dtype, bit in _TYPE_BITS.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 'string' END")
