"""Tests for published tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from cabclock.session import run_concurrently
from cabclock.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from cabclock.sources.tables import KeyedTable, Table, open_table
from tests.helpers import assert_rows_equal


def test_replace_overwrites_rows_without_affecting_readers_or_other_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])
    assert snapshot_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_preserves_existing_data(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert_rows_equal(table.read(), [(0,)])


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, output):
    table = Table(spark, output, "id bigint")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_empty().collect() == []


def test_batch_append_is_idempotent_even_after_compaction(spark, output):
    table = Table(spark, output)
    for batch_id in (1, 11, 11):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    assert len(table.folder.current()) == 1
    assert_rows_equal(table.append(spark.range(50), 11), [(11,)])
    assert_rows_equal(table.read(), [(1,), (11,)])


@pytest.mark.parametrize(
    ("order", "winner"), [(["revision"], (1, 5, "high")), ([], (1, 2, "late"))]
)
@pytest.mark.parametrize("most_parts", [8, 2], ids=["apart", "merged on the way"])
def test_upsert_resolves_conflicts_by_order_columns_then_last_write(
    spark, output, monkeypatch, order, winner, most_parts
):
    monkeypatch.setattr("cabclock.sources.tables.MOST_PARTS", most_parts)
    table = KeyedTable(spark, output, ["key"], order)
    batches = [
        [(1, 5, "high"), (3, 1, "untouched")],
        [(2, 1, "first")],
        [(1, 2, "late"), (2, 1, "last")],
    ]
    for batch in batches:
        table.upsert(spark.createDataFrame(batch, "key int, revision int, note string"))
    expected = [winner, (2, 1, "last"), (3, 1, "untouched")]
    assert_rows_equal(table.read(), expected)
    open_table(spark, output).compact()
    assert_rows_equal(table.read(), expected)


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
    folder_exists = [
        Path(urlparse(folder).path).exists()
        for folder in (outer_folder, *scoped_folders)
    ]
    assert folder_exists == [True, False, False]


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_session)
    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_folder(mock_session) == "hdfs:///shared"
