"""Checkpoint intermediate tables so they survive executor loss and retain no shuffle files."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession

from cabclock.sources.scratch import create_scratch_folder, scratch_scope

# Overrides applied while a table is written. The Arrow batch size is reduced because Spark's
# default 64 MB batch is held both in JVM off-heap memory and in Python.
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir``, and let Spark drop their shuffle files."""
    return _write(df, create_scratch_folder(df.sparkSession))


def checkpoint_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_df`` and delete the intermediate checkpoints it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write(build_df(), folder)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. ``df`` is read twice, so it should be checkpointed.

    A window function would put a whole group in one task. This uses map-side partial aggregation
    instead, and because the aggregates are materialised, AQE can split the join's skewed keys.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return df.join(checkpoint(df.groupBy(*keys).agg(*agg_exprs)), list(keys))


def _write(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    with ExitStack() as stack:
        for name, value in _SPARK_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
