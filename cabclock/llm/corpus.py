"""Assign documents a unique, sortable key, even when their IDs are null or duplicated."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from cabclock.llm.tables import checkpoint, checkpoint_result

KEY = ["place", "tie"]
KEY_SCHEMA = "place bigint, tie bigint"

_NULL_ID_SORT_KEY = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def document_identity() -> Column:
    """Return a struct of the document key and ID. A group's minimum is its earliest document."""
    return struct(*KEY, "doc_id")


class Corpus:
    """Wraps a DataFrame with one document per row, with an integer ``doc_id`` and a ``text``.

    Documents are ordered by ``KEY``. ``place`` is the ID, with nulls sorted last. ``tie`` is a
    tiebreaker for rows with the same ``place``: a content hash plus a row number to distinguish
    identical rows. Null text is treated as empty. The input columns are nested in the ``row``
    struct to avoid name collisions.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self._names = docs.columns
        self._fields = [f"c{i}" for i in range(len(self._names))]
        doc_id = self.column("doc_id").cast("bigint")
        nested_df = docs.toDF(*self._fields).select(struct("*").alias("row"))
        self.rows = _add_tiebreaker(
            nested_df.select(
                coalesce(doc_id, lit(_NULL_ID_SORT_KEY)).alias("place"),
                doc_id.alias("doc_id"),
                text_or_empty(self.column("text")).alias("text"),
                "row",
            )
        )
        self.texts = self.rows.select(*KEY, "doc_id", "text")

    def column(self, name: str) -> Column:
        """Return an expression that selects the input column ``name`` from ``self.rows``."""
        if name not in self._names:
            raise ValueError(f"The documents have no column {name!r}")
        return col("row")[self._fields[self._names.index(name)]]

    @cached_property
    def text_bytes(self) -> int:
        return self.rows.agg(F.sum(octet_length("text"))).first()[0] or 0

    def restore(self, df: DataFrame) -> DataFrame:
        """Project a DataFrame derived from ``self.rows`` back to the input schema."""
        return df.select("row.*").toDF(*self._names)

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return the input rows whose keys are not in ``excluded_keys``."""
        return self.restore(
            self.rows.join(checkpoint(excluded_keys.select(KEY)), KEY, "left_anti")
        )


def _add_tiebreaker(df: DataFrame) -> DataFrame:
    """Add the ``tie`` column.

    Only the IDs are scanned if they are unique, and only rows with duplicate IDs are rewritten.
    """
    duplicate_ids = checkpoint(
        df.groupBy("place").count().filter("count > 1").select("place")
    )
    default_tie_df = df.withColumn("tie", lit(0).cast("bigint"))
    if duplicate_ids.isEmpty():
        return default_tie_df
    duplicates_df = df.join(duplicate_ids, "place", "left_semi")
    numbered_df = checkpoint_result(
        df.sparkSession, lambda: _number_duplicate_ids(duplicates_df)
    )
    return default_tie_df.join(duplicate_ids, "place", "left_anti").unionByName(
        numbered_df
    )


def _number_duplicate_ids(df: DataFrame) -> DataFrame:
    """Compute ``tie``, numbering identical rows per partition so no task has to process them all."""
    content_hash = shiftright(xxhash64(to_json("row")), 1)
    df = checkpoint(
        df.withColumns({"content": content_hash, "task": spark_partition_id()})
    )
    group_cols = ["place", "content", "task"]
    running_count = F.sum("count").over(
        W.partitionBy("place", "content").orderBy("task")
    )
    offsets = (
        df.groupBy(group_cols)
        .count()
        .select(*group_cols, (running_count - col("count")).alias("offset"))
    )
    row_number = col("offset") + F.row_number().over(
        W.partitionBy(group_cols).orderBy("task")
    )
    numbered_df = df.join(offsets, group_cols).withColumn(
        "tie", col("content") + row_number
    )
    return numbered_df.drop("content", "task", "offset")
