"""Running sums and maxima over groups too large for one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_first, isnotnull, spark_partition_id

from cabclock.operators.joins import lookup_join
from cabclock.operators.sizing import GROUP_LIMIT, find_oversized_groups
from cabclock.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A running aggregate of ``column``; the function must also merge its own partial results."""

    column: str
    aggregate: Callable[[str], Column] = F.sum
    descending: bool = False


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[RunningAggregate],
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running value per group, current row included.

    Groups over the limit are range-partitioned into slices. Each slice is then aggregated
    independently, seeded with an extra row holding the aggregates of the preceding slices.

    ``keys`` and the first ``order_by`` column must be non-null. Rows tied on all of ``order_by``
    stay in one slice, so its last column should be a tiebreaker. ``df`` is scanned more than once.
    """
    large_groups = find_oversized_groups(df, keys, group_limit)
    if large_groups is None:
        return _aggregate_over_window(df, keys, order_by, aggregates)

    large_group_rows, small_group_rows = (
        lookup_join(df, large_groups.select(*keys), keys, order_by[-1], how, probe=df)
        for how in ("left_semi", "left_anti")
    )
    # Every job resamples the range boundaries, so materialize to keep the slices stable.
    sliced = materialize(
        large_group_rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_aggs = sliced.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.column).alias(spec.column) for spec in aggregates)
    )
    seed_rows = _aggregate_over_window(
        slice_aggs, keys, ["_slice"], aggregates, last_row=-1
    )
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    combined = seeded.unionByName(small_group_rows, allowMissingColumns=True)
    accumulated = _aggregate_over_window(
        combined, [*keys, "_slice"], order_by, aggregates
    )
    return accumulated.filter(isnotnull(order_by[0])).select(df.columns)


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[RunningAggregate],
    last_row: int = 0,
) -> DataFrame:
    """Apply running aggregates. Seed rows (null ``order_by[0]``) sort first in both directions."""
    first_col, *tiebreakers = order_by
    frame = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, last_row)
    asc_window = frame.orderBy(*order_by)
    desc_window = frame.orderBy(desc_nulls_first(first_col), *map(desc, tiebreakers))
    return df.withColumns(
        {
            column: aggregate(column).over(desc_window if descending else asc_window)
            for column, aggregate, descending in aggregates
        }
    )
