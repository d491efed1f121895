"""Remove outliers that lie too many standard deviations from the mean."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, var_pop

from cabclock.functions.numeric import as_column, is_finite, sample_stddev
from cabclock.operators.joins import lookup_join
from cabclock.sources.scratch import materialize

DEFAULT_STDDEV_FACTOR = 10.0


def is_within_stddevs(
    value: Column | str, mean: Column, std: Column, factor: float
) -> Column:
    """Check that the absolute z-score is below ``factor``; false if ``std`` is 0 or null."""
    return coalesce(F.abs(as_column(value) - mean) < factor * std, lit(False))


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for a column, fitted on one dataset and applicable to any dataset.

    Test and new data are trimmed with the training set's fence to avoid data leakage.
    """

    column: str
    mean: float | None
    std: float | None
    factor: float = DEFAULT_STDDEV_FACTOR

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, factor: float = DEFAULT_STDDEV_FACTOR
    ) -> "Fence":
        """Compute the mean and sample standard deviation of the finite values in one pass."""
        finite_df = df.filter(is_finite(column))
        mean, std = finite_df.agg(avg(column), sample_stddev(column)).first()
        return cls(column, mean, std, factor)

    def literals(self) -> tuple[Column, Column]:
        """Return the mean and standard deviation as literal columns."""
        return lit(self.mean).cast("double"), lit(self.std).cast("double")

    def keeps(self) -> Column:
        return is_within_stddevs(self.column, *self.literals(), self.factor)

    def deviations(self) -> Column:
        """Return the z-score, or null if the standard deviation is 0 or null."""
        mean, std = self.literals()
        return try_divide(col(self.column) - mean, std)


def trim_outliers(
    df: DataFrame, column: str, factor: float = DEFAULT_STDDEV_FACTOR
) -> tuple[DataFrame, Fence]:
    """Fit a fence on ``df`` and return the rows within it, plus the fence for use on other data."""
    fence = Fence.fit(df, column, factor)
    return df.filter(fence.keeps()), fence


class _Moments(NamedTuple):
    """Mergeable statistics; ``squares`` is the sum of squared deviations from the mean."""

    rows: int
    mean: float
    squares: float
    low: float
    high: float

    def pooled_with(self, other: "_Moments") -> "_Moments":
        count = self.rows + other.rows
        delta = other.mean - self.mean
        return _Moments(
            count,
            self.mean + delta * other.rows / count,
            self.squares
            + other.squares
            + delta * delta * self.rows * other.rows / count,
            min(self.low, other.low),
            max(self.high, other.high),
        )


def _sample_stddev(summary: _Moments | Row) -> float | None:
    if summary.rows < 2:
        return None
    if summary.low == summary.high:
        return 0.0
    return math.sqrt(summary.squares / (summary.rows - 1))


def compute_expanding_fences(
    df: DataFrame, period_col: str, column: str, factor: float = DEFAULT_STDDEV_FACTOR
) -> dict[Any, Fence]:
    """Fit a fence on all earlier rows for each period after the first, in order and in one pass.

    ``period_col`` is a calendar unit such as the month: one row of statistics per period is
    collected to the driver. Rows without a period or a finite value are excluded.
    """
    valid_df = df.filter(is_finite(column) & col(period_col).isNotNull())
    sum_squares = var_pop(column) * F.count("*")
    moments = (F.count("*"), avg(column), sum_squares, F.min(column), F.max(column))
    period_stats = sorted(valid_df.groupBy(period_col).agg(*moments).collect())
    cumulative_stats = accumulate(
        (_Moments(*row[1:]) for row in period_stats), _Moments.pooled_with
    )
    return {
        row[0]: Fence(column, prior_stats.mean, _sample_stddev(prior_stats), factor)
        for row, prior_stats in zip(period_stats[1:], cumulative_stats)
    }


def trim_within_groups(
    df: DataFrame,
    group_col: str,
    column: str,
    row_key: str,
    factor: float = DEFAULT_STDDEV_FACTOR,
) -> DataFrame:
    """Remove outliers using per-group statistics, which are added as ``mean`` and ``std``."""
    df = df.filter(is_finite(column) & col(group_col).isNotNull())
    group_stats = df.groupBy(group_col).agg(
        avg(column).alias("mean"), sample_stddev(column).alias("std")
    )
    return lookup_join(df, group_stats, [group_col], row_key, "inner").filter(
        is_within_stddevs(column, col("mean"), col("std"), factor)
    )


class TrimPass(NamedTuple):
    rows_in: int
    fence: Fence
    rows_removed: int


def trim_until_stable(
    df: DataFrame, column: str, factor: float = DEFAULT_STDDEV_FACTOR
) -> list[TrimPass]:
    """Trim outliers iteratively until a pass removes no rows or no rows remain.

    The input is scanned once and aggregated to counts per value. Each pass retains a contiguous
    range of values, so the next one needs only that range and the latest fence.
    """
    counts = materialize(df.filter(is_finite(column)).groupBy(column).count())
    value, weight = col(column), col("count")

    def compute_stats(value_counts: DataFrame):
        mean = F.sum(value * weight) / F.sum(weight)
        centred = value_counts.withColumn(
            "gap", value - value_counts.agg(mean).scalar()
        )
        return centred.agg(
            coalesce(F.sum(weight), lit(0)).alias("rows"),
            mean.alias("mean"),
            F.sum(weight * col("gap") * col("gap")).alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ).first()

    passes: list[TrimPass] = []
    before = compute_stats(counts)
    while before.rows and (not passes or passes[-1].rows_removed):
        fence = Fence(column, before.mean, _sample_stddev(before), factor)
        after = compute_stats(
            counts.filter(value.between(before.low, before.high) & fence.keeps())
        )
        passes.append(TrimPass(before.rows, fence, before.rows - after.rows))
        before = after
    return passes
