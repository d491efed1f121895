"""Line-based readers and writers for folders of CSV files."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    substring_index,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from cabclock.functions.csv_fields import split_fields
from cabclock.operators import csv_lines
from cabclock.operators.joins import lookup_join
from cabclock.schemas import TRIPS_SCHEMA
from cabclock.sources import filesystem
from cabclock.sources.inputs import FILES_PER_BATCH, file_stream_reader
from cabclock.sources.scratch import materialize, scratch_scope
from cabclock.sources.versions import VersionedFolder, resolve_current_paths

HEADER = ",".join(TRIPS_SCHEMA.fieldNames())


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], in_parts: bool
) -> DataFrame:
    """Read CSV files as text lines and flag the headers.

    Spark's CSV source drops lines containing only control characters, so this uses the text source.
    It has no line numbers, but each task reads its blocks sequentially, so the header is the first
    row of a file's first block.
    """

    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_block_id = 0
        for batch in filter(len, batches):
            block_ids = batch["first_block"].to_numpy()
            is_header = (block_ids != 0) & (
                block_ids != np.append(prev_block_id, block_ids[:-1])
            )
            prev_block_id = block_ids[-1]
            yield batch.set_column(2, "is_header", pa.array(is_header))

    raw_df = reader.schema("value string" + ", file string" * in_parts).text(paths)
    first_block_expr = (
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    lines_df = raw_df.select(_file_name(in_parts), "value", expr(first_block_expr))
    return lines_df.toDF("file_name", "line_text", "first_block").mapInArrow(
        mark_headers, "file_name string, line_text string, is_header boolean"
    )


def _file_name(in_parts: bool) -> Column:
    encoded_name = (
        "coalesce(file, '')" if in_parts else "replace(_metadata.file_name, '+', '%2B')"
    )
    return url_decode(expr(encoded_name))


def _has_part_files(spark: SparkSession, folder: str) -> bool:
    """Check for ``file=*`` partitions; an empty folder has no ``file`` column to get names from."""
    return bool(filesystem.glob_paths(spark, f"{folder}/file=*"))


def read_lines(spark: SparkSession, pattern: str, in_parts: bool = False) -> DataFrame:
    """Read every line as ``file_name``, ``line_text`` and ``is_header`` (first line of its file).

    ``pattern`` is a folder, a glob, or the output of ``write_trips_csv``. Set ``in_parts`` for
    a folder written by ``write_lines_as_csv``.
    """
    in_parts = in_parts and _has_part_files(spark, pattern)
    return _read_text_lines(spark.read, resolve_current_paths(spark, pattern), in_parts)


def read_header(spark: SparkSession, pattern: str, in_parts: bool = False) -> list[str]:
    """Return the header fields of the first file by name, or ``[]`` if the quoting is malformed."""
    in_parts = in_parts and _has_part_files(spark, pattern)
    # The binaryFile source only lists files as long as the content column isn't selected.
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    schema = binary_file_schema + ", file string" * in_parts
    files_df = spark.read.load(
        resolve_current_paths(spark, pattern), "binaryFile", schema
    )
    first_path = files_df.agg(min_by("path", _file_name(in_parts))).first()[0]
    if first_path is None:
        return []
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", first_path)
    headers_df = _read_text_lines(spark.read, escaped_path, in_parts=False).filter(
        "is_header"
    )
    return headers_df.select(split_fields("line_text")).first()[0] or []


def read_trip_lines(
    spark: SparkSession, pattern: str, in_parts: bool = False
) -> DataFrame:
    """Read lines as in ``read_lines``, excluding headers and lines containing only spaces."""
    return csv_lines.filter_data_lines(read_lines(spark, pattern, in_parts))


def read_trips_by_header(spark: SparkSession, pattern: str) -> DataFrame:
    """Read CSV files that share a non-standard header, assigning types by column name.

    Columns in the trips schema get its types; all others remain strings. Unparseable values become
    null. Only one header is read up front, which avoids a schema inference pass.
    """
    paths = resolve_current_paths(spark, pattern)
    columns = spark.read.csv(paths, header=True).columns
    trip_fields = {field.name: field for field in TRIPS_SCHEMA}
    schema = StructType(
        [trip_fields.get(name, StructField(name, StringType())) for name in columns]
    )
    return spark.read.csv(paths, schema, header=True, escape='"', enforceSchema=False)


def stream_trip_lines(
    spark: SparkSession,
    pattern: str,
    in_parts: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from files as they arrive, filtered as in ``read_trip_lines``."""
    in_parts = in_parts and _has_part_files(spark, pattern)
    return csv_lines.filter_data_lines(
        _read_text_lines(file_stream_reader(spark, files_per_batch), pattern, in_parts)
    )


def write_lines_as_csv(lines_df: DataFrame, folder: str) -> None:
    """Append a DataFrame of numbered lines to ``folder`` as CSV files.

    Each file is written as ``file=<name>/part-*``, with one part per task that holds its lines.
    Every part starts with the file's header, so large files can be written and read in parallel.
    """
    columns = ["file_name", "line_no", "line_text"]

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers = {}
        for batch in batches:
            file_names = pc.unique(batch["file_name"])
            header_lines = batch["header"].take(
                pc.index_in(file_names, batch["file_name"])
            )
            headers.update(
                zip(file_names.to_pylist(), header_lines.fill_null("").to_pylist())
            )
            yield batch.filter(pc.not_equal(batch["line_no"], 1)).select(columns)
        if headers:
            yield pa.record_batch(
                [[*headers], [1] * len(headers), [*headers.values()]], columns
            )

    with scratch_scope(lines_df.sparkSession):
        headers_df = lines_df.filter("line_no = 1").selectExpr(
            "file_name", "line_text AS header"
        )
        (
            lookup_join(lines_df, materialize(headers_df), ["file_name"], "line_no")
            .mapInArrow(
                add_headers, "file_name string, line_no bigint, line_text string"
            )
            .withColumn("file", url_encode("file_name"))
            .sortWithinPartitions("file", "line_no")
            .select("file", "line_text")
            .write.mode("append")
            .partitionBy("file")
            .text(folder)
        )


def write_trips_csv(trips_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV files at ``path`` and return the trips as the training job would read them.

    Trip files don't store fractional seconds, so pickup times are truncated to whole seconds.
    """
    spark = trips_df.sparkSession
    truncated_pickup = substring_index(col("pickup_datetime").cast("string"), ".", 1)
    output_df = trips_df.select(TRIPS_SCHEMA.fieldNames()).withColumn(
        "pickup_datetime", truncated_pickup
    )
    VersionedFolder(spark, path).replace(output_df.write.option("header", True).csv)
    parsed_df = csv_lines.parse_trip_lines(read_trip_lines(spark, path))
    return csv_lines.select_valid_trips(parsed_df).drop("file_name")
