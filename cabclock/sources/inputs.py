"""Batch and streaming readers for Parquet inputs with explicit schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cabclock.schemas import TABLE_SCHEMAS
from cabclock.sources import filesystem

# Maximum files per micro-batch, so a stream commits incrementally while processing a backlog.
FILES_PER_BATCH = 10_000

# By default, Spark skips files over a week older than the newest one, which would drop backfills.
_UNLIMITED_MAX_FILE_AGE = "10000000d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build the reader for all file streams. Batches are unbounded without ``files_per_batch``."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``."""
    fs, fs_path = filesystem.hadoop_path(spark, path)
    if fs.isFile(fs_path):
        # The file source only accepts a folder or a glob, so turn a single file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).limit(0).select(*null_columns)


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows of pre-aggregated metrics."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows]
        for i, name in enumerate(struct_type.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
