"""Shared streaming utilities for micro-batch processing and persistent deduplication.

Rows can be redelivered any number of times and arrive arbitrarily late, so no watermark could
safely evict Spark's deduplication or join state. The streams keep that state in their own tables
instead. These live in shared storage rather than on executors, and each batch reads only the part
that it can affect.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from cabclock.operators.joins import anti_join_large_table
from cabclock.operators.sizing import stored
from cabclock.sources.scratch import scratch_scope
from cabclock.sources.tables import Table


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, checkpointing to ``output/checkpoint``.

    With a trigger interval such as ``every="30 seconds"``, the query keeps running. Otherwise it
    processes the available data and stops. After a failure, Spark replays the last batch with the
    same batch ID.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, each as its own struct column. ``demultiplex_batch`` reverses this."""
    wrapped = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
    )


def demultiplex_batch(batch: DataFrame, name: str) -> DataFrame:
    return batch.filter(col(name).isNotNull()).select(f"{name}.*")


class DeduplicationTable(Table):
    """A table that tracks which keys a stream has already processed.

    Duplicates share the same value in the ``time`` column, so the duplicate check reads only the
    days present in the batch.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], time: str):
        super().__init__(spark, path, day_of=time)
        self.keys = list(keys)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the batch's distinct rows whose keys are not yet in the table."""
        if not self.exists():
            return batch.distinct()
        batch = stored(batch.distinct())
        return anti_join_large_table(
            batch, self.read_days(batch, self.day_of), self.keys
        )


def request_dedup_table(spark: SparkSession, path: str) -> DeduplicationTable:
    return DeduplicationTable(spark, path, ["request_id"], "requested_at")
