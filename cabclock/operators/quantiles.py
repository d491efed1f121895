"""Exact quantiles and order statistics for groups of any size.

Spark's ``percentile`` collects a whole group in one task. Here only groups within a size limit are
sorted that way. For larger groups, each target rank tracks a bracket: a value range known to
contain it. A histogram of the bracket, aggregated map-side, narrows it until a single value is
left. The values within the initial brackets are materialized, so later passes scan only those.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    sort_array,
)

from cabclock.operators.joins import lookup_join
from cabclock.operators.sizing import GROUP_LIMIT, find_oversized_groups
from cabclock.sources.scratch import materialize

_BINS_PER_OCTAVE = 32
_BINS_PER_BRACKET = 4096

# Offset that makes the base-2 log of even the smallest double positive.
_LOG_OFFSET = 1100

Rank = Callable[[Column], Column]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute quantiles per group, interpolating linearly at position ``probability * (size - 1)``.

    See ``order_statistics`` for the other arguments and output columns.
    """
    ranks: dict[str, Rank] = {}
    quantiles = {}
    for name, probability in probabilities.items():
        lower, upper = f"_below_{name}", f"_above_{name}"
        ranks[lower] = lambda size, p=probability: floor(p * (size - 1)) + 1
        ranks[upper] = lambda size, p=probability: ceil(p * (size - 1)) + 1
        weight = f"({probability}D * (size - 1) % 1)"
        interpolated = f"{lower} * (1 - {weight}) + {upper} * {weight}"
        quantiles[name] = expr(f"if({lower} = {upper}, {lower}, {interpolated})")
    order_stats = order_statistics(df, keys, value_col, ranks, extra_aggs, group_limit)
    return order_stats.withColumns(quantiles).drop(*ranks)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    extra_aggs: Sequence[Column] = (),
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return ``keys``, ``size``, ``extra_aggs`` and the value at each of ``ranks`` per group.

    A rank maps the group size to a 1-based position in its sorted values. The keys and the double
    column ``value_col`` must be non-null. ``df`` is scanned more than once, so pass it through
    ``materialize_if_large`` if it is expensive to compute. Without keys, the values are never
    collected into a single task.
    """
    large_groups = find_oversized_groups(
        df, keys, group_limit if keys else 0, *extra_aggs
    )
    if large_groups is None:
        return _select_ranks_by_sort(df, keys, value_col, ranks, extra_aggs)
    large_group_stats = _select_ranks_by_histogram(
        df, keys, value_col, ranks, large_groups, group_limit
    )
    if not keys:
        return large_group_stats
    small_group_rows = lookup_join(
        df, large_groups.select(*keys), keys, value_col, "left_anti", probe=df
    )
    return _select_ranks_by_sort(
        small_group_rows, keys, value_col, ranks, extra_aggs
    ).unionByName(large_group_stats)


def _select_ranks_by_sort(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sorted_values = sort_array(collect_list(value_col)).alias("_ordered")
    groups = df.groupBy(*keys).agg(count("*").alias("size"), *extra_aggs, sorted_values)
    size = col("size")
    rank_values = {
        name: get("_ordered", (rank(size) - 1).cast("int"))
        for name, rank in ranks.items()
    }
    return groups.withColumns(rank_values).drop("_ordered")


def _select_ranks_by_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    large_groups: DataFrame,
    group_limit: int,
) -> DataFrame:
    # The initial bins are logarithmic, as the range is unknown and may be widened by outliers.
    signed_log = f"signum(_x) * (log2(abs(_x)) + {_LOG_OFFSET})"
    values = df.select(*keys, col(value_col).alias("_x")).withColumn(
        "_bin", expr(f"coalesce(floor({signed_log} * {_BINS_PER_OCTAVE}), 0)")
    )
    if keys:
        large_group_rows = lookup_join(
            values, large_groups.select(*keys), keys, "_x", "left_semi", probe=values
        )
        values = materialize(large_group_rows)
    brackets = materialize(_init_brackets(values, keys, list(ranks.values())))

    converged = [brackets.filter("_low = _high")]
    join_keys = [*keys, "_bin"]
    while not (brackets := brackets.filter("_low < _high")).isEmpty():
        joined = lookup_join(values, brackets, join_keys, "_x", "inner", probe=values)
        candidates = materialize(joined.filter("_x >= _low AND _x <= _high"))
        join_keys = [*keys, "_bin", "_target"]
        values = candidates.select(*join_keys, "_x")
        brackets = materialize(_refine_brackets(candidates, keys, group_limit))
        converged.append(brackets.filter("_low = _high"))

    # Each group has one row of aggregates and one row per rank; pivot them into a single row.
    combined = reduce(DataFrame.unionByName, converged).unionByName(
        large_groups, allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in large_groups.columns if name not in keys),
        *(
            expr(f"max(if(_target = {i}, _low, NULL)) AS {name}")
            for i, name in enumerate(ranks)
        ),
    )


def _build_histogram(values: DataFrame, *group_cols: Column | str) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        count("*").alias("_inside"),
        F.min("_x").alias("_low"),
        F.max("_x").alias("_high"),
    )


def _init_brackets(
    values: DataFrame, keys: Sequence[str], ranks: list[Rank]
) -> DataFrame:
    bins = (
        _build_histogram(values, *keys, "_bin")
        .withColumn("_target", expr(f"explode(sequence(0, {len(ranks) - 1}))"))
        .withColumn("size", F.sum("_inside").over(Window.partitionBy(*keys, "_target")))
        .withColumn(
            "_rank", get(array(*(rank(col("size")) for rank in ranks)), "_target")
        )
    )
    return _find_rank_bins(bins, keys)


def _refine_brackets(
    candidates: DataFrame, keys: Sequence[str], group_limit: int
) -> DataFrame:
    """Narrow each bracket using equal-width bins, or one bin per value once it is small enough."""
    uniform_bin = f"rint((_x - _low) / (_high - _low) * {_BINS_PER_BRACKET})"
    finer_bin = expr(f"if(_inside <= {group_limit}, _x, {uniform_bin}) AS _finer_bin")
    bins = _build_histogram(candidates, *keys, "_bin", "_target", "_rank", finer_bin)
    return _find_rank_bins(bins, keys)


def _find_rank_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bin containing each target rank, and the rank relative to that bin."""
    window = Window.partitionBy(*keys, "_target").orderBy("_low")
    preceding_count = F.sum("_inside").over(window) - col("_inside")
    return (
        bins.withColumn("_rank", col("_rank") - preceding_count)
        .filter("_rank >= 1 AND _rank <= _inside")
        .select(*keys, "_bin", "_target", "_rank", "_low", "_high", "_inside")
    )
