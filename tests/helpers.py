"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cabclock.schemas import TABLE_SCHEMAS


def create_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), TABLE_SCHEMAS[table])


def read_arrow_table(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table}.parquet"))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output directly, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables loaded under their names."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return type(got) is type(wanted) and got == wanted


def assert_rows_equal(got: DataFrame | Iterable, wanted: DataFrame | Iterable) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    got, wanted = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (got, wanted)
    )
    differences = [pair for pair in zip(got, wanted) if not _is_close(*pair)]
    assert (len(got), differences[:3]) == (len(wanted), [])


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
