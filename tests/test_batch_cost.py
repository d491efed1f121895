"""Tests that micro-batch I/O does not grow with the number of previous batches."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from cabclock.sources import filesystem
from cabclock.sources.tables import MOST_PARTS, Table
from cabclock.streaming.batches import DeduplicationTable
from tests.helpers import assert_rows_equal

MONDAY = datetime(2024, 3, 11, 10)


def make_requests(ids: range, day: int = 0) -> pa.Table:
    return pa.table({"id": ids, "time": [MONDAY + timedelta(day)] * len(ids)})


class ArrowBackedTable(DeduplicationTable):
    """Table that maintains the usual metadata but reads and writes with Arrow to avoid Spark jobs."""

    def _layout(self) -> dict:
        schema = from_arrow_schema(self.schema, prefer_timestamp_ntz=True)
        return {"schema": schema.jsonValue(), "day_of": "time"}

    def _scan(self, parts) -> pa.Table:
        return pa.concat_tables(map(pq.read_table, self.folder.paths(parts)))

    def _write(self, rows: pa.Table):
        def write(path: str) -> None:
            partition_dir = Path(path, f"day={MONDAY.date()}")
            partition_dir.mkdir(parents=True)
            pq.write_table(rows, partition_dir / "rows.parquet")

        return self.folder.stage(write, partitioned=True)


def measure_batch_io(spark, path: str, num_prior_batches: int) -> tuple[int, int]:
    """Return the maximum filesystem calls and files read per batch over several Spark batches."""
    arrow_backed_table = ArrowBackedTable(spark, path, ["id"], "time")
    for batch_id in range(num_prior_batches):
        arrow_backed_table.append(
            make_requests(range(batch_id, batch_id + 1)), batch_id
        )

    table = DeduplicationTable(spark, path, ["id"], "time")
    call_counts = []
    file_counts = []
    assert table.exists()
    for batch_id in range(num_prior_batches, num_prior_batches + MOST_PARTS):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(filesystem, "hadoop_path", Mock(wraps=filesystem.hadoop_path))
            unseen_df = table.unseen(
                spark.createDataFrame(make_requests(range(batch_id + 1)))
            )
            file_counts.append(sum(path in file for file in unseen_df.inputFiles()))
            assert_rows_equal(
                table.append(unseen_df, batch_id).select("id"), [(batch_id,)]
            )
            call_counts.append(filesystem.hadoop_path.call_count)
    return max(call_counts), max(file_counts)


def test_batch_io_does_not_grow_with_batch_count(spark, tmp_path):
    early_calls, early_files = measure_batch_io(spark, f"{tmp_path}/young", 10)
    late_calls, late_files = measure_batch_io(spark, f"{tmp_path}/old", 1000)
    assert late_calls <= early_calls
    assert late_files <= early_files <= MOST_PARTS


def test_late_row_adds_only_its_day_partition_to_scan(spark, output):
    table = DeduplicationTable(spark, output, ["id"], "time")
    week_requests = pa.concat_tables(
        make_requests(range(3 * day, 3 * day + 3), day) for day in range(7)
    )
    table.append(spark.createDataFrame(week_requests))
    batch = pa.concat_tables(
        [make_requests(range(-1, 1), day=0), make_requests(range(20, 22), day=6)]
    )
    unseen_df = table.unseen(spark.createDataFrame(batch))
    assert_rows_equal(unseen_df.select("id"), [(-1,), (21,)])
    scanned_partitions = [
        Path(file).parent.name for file in unseen_df.inputFiles() if output in file
    ]
    assert sorted(scanned_partitions) == ["day=2024-03-11", "day=2024-03-17"]


def test_compacts_small_appends_without_rewriting_large_part(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(100_000))
    [large_part] = table.folder.current()
    for row_id in range(MOST_PARTS):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert table.folder.current()[:-1] == [large_part]
    assert table.read().count() == 100_000 + MOST_PARTS
