"""Size checks for choosing between small-data and large-data execution plans.

They affect only performance and memory usage, never results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from cabclock.sources.scratch import materialize

# Maximum number of rows per group to sort in a single task.
GROUP_LIMIT = 100_000

# Below this size, repartitioning costs more than the extra parallelism saves.
_MIN_REPARTITION_BYTES = 256 * 1024

_BYTES_PER_FIELD = 8


def _estimate_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which reflects compressed file size rather than memory use."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    return _estimate_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows, measured uncompressed, fit ``spark.sql.autoBroadcastJoinThreshold``."""
    if not _is_estimated_broadcastable(rows):
        return False
    lengths = (
        zeroifnull(octet_length(rows[index].cast("string")))
        for index, data_type in enumerate(field.dataType for field in rows.schema)
        if isinstance(data_type, StringType | BinaryType)
        or not isinstance(data_type, AtomicType)
    )
    row_bytes = sum(lengths, lit(_BYTES_PER_FIELD * len(rows.columns)))
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless its plan only projects or filters a file or in-memory scan."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        rows
        if plan.nodeName() in ("LogicalRelation", "LocalRelation")
        else materialize(rows)
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if it is computed from large files, so that it is cheap to reuse."""
    return rows if _is_estimated_broadcastable(rows) else stored(rows)


def rebalance_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input evenly before work that costs far more per row than a shuffle.

    Spark reads small inputs into few or skewed partitions. Inputs large enough to use the whole
    cluster are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    full_parallelism_bytes = (
        num_partitions * _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    should_repartition = (
        _MIN_REPARTITION_BYTES <= _estimate_bytes(rows) < full_parallelism_bytes
    )
    return rows.repartition(num_partitions) if should_repartition else rows


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: int, *extra_aggs: Column
) -> DataFrame | None:
    """Return the groups with more than ``limit`` rows, with their ``size`` and ``extra_aggs``.

    Return None if no group exceeds the limit.
    """
    groups = rows.groupBy(*keys).agg(count("*").alias("size"), *extra_aggs)
    oversized_groups = materialize(groups.filter(col("size") > limit))
    return None if oversized_groups.isEmpty() else oversized_groups


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown for later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions once per
    reference. It does not push a filter below the generator that produces those columns.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))
