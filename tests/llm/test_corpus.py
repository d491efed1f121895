from pathlib import Path

import pytest

from cabclock.llm.components import connected_components
from cabclock.llm.corpus import KEY, Corpus
from cabclock.llm.tables import checkpoint, checkpoint_result
from cabclock.sources.scratch import get_checkpoint_folder
from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_documents_df, with_clashing_columns


def test_row_keys_are_unique_and_independent_of_partitioning(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (None, None),
        *[(3, "same")] * 50,
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    corpus = Corpus(docs)
    keyed_rows = corpus.texts.orderBy(*KEY).collect()
    assert len({(row.place, row.tie) for row in keyed_rows}) == len(rows)
    assert [row.doc_id for row in keyed_rows] == [1, 2, 2, *[3] * 50, None, None]
    assert Corpus(docs.repartition(7)).texts.orderBy(*KEY).collect() == keyed_rows
    restored_df = corpus.restore(corpus.rows)
    assert restored_df.dtypes == docs.dtypes
    assert_rows_equal(restored_df, docs)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="text"):
        Corpus(spark.range(1).toDF("doc_id"))


def test_checkpoint_result_removes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = checkpoint_result(
        spark, lambda: checkpoint(checkpoint(spark.range(5)).filter("id > 2"))
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_rows_equal(result, [(3,), (4,)])


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path_edges = [(37 * step % 41, 37 * (step + 1) % 41) for step in range(40)]
    star_edges = [(900, leaf) for leaf in range(100, 400)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, (1000, 1000)], "a bigint, b bigint"
    )
    expected = [(node, 0) for node in range(1, 41)]
    expected += [(node, 100) for node in (*range(101, 400), 900)]
    assert_rows_equal(connected_components(edges_df), expected)
