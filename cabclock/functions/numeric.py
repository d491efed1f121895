"""Guards for non-finite values. Spark sorts NaN above every number, so NaN passes ``x > 0``."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, exp, log, sqrt, stddev_samp

_MAX_DOUBLE_SQL = f"{sys.float_info.max}D"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(*columns: str) -> Column:
    """Check that no column is null, NaN or infinite. Supports Parquet predicate pushdown."""
    predicates = (
        f"`{name}` IS NOT NULL AND `{name}` >= -{_MAX_DOUBLE_SQL} AND `{name}` <= {_MAX_DOUBLE_SQL}"
        for name in columns
    )
    return F.expr(" AND ".join(predicates))


def is_positive(column: str) -> Column:
    """Check that the value is finite and greater than zero. Never returns null."""
    return F.expr(
        f"`{column}` IS NOT NULL AND `{column}` > 0 AND `{column}` <= {_MAX_DOUBLE_SQL}"
    )


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that casts ``expr`` to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN abs(double({expr})) <= {_MAX_DOUBLE_SQL} THEN double({expr}) END"


def finite_or_null(column: str) -> Column:
    return F.expr(finite_or_null_sql(f"`{column}`"))


def sample_stddev(column: str) -> Column:
    """Aggregate with ``stddev_samp``, giving exactly 0 for equal values despite rounding error."""
    return stddev_samp(column) * (F.min(column) < F.max(column)).cast("double")


def geometric_mean(value: Column | str) -> Column:
    """Aggregate positive values to their geometric mean."""
    return exp(avg(log(value)))


def root_mean_square(value: Column | str) -> Column:
    """Aggregate values to their root mean square, which for residuals is the RMSE."""
    return sqrt(avg(F.pow(value, 2)))


def eta_minutes(log_minutes: Column | str) -> Column:
    """Convert a prediction in log minutes to the quoted ETA, rounded up to whole minutes."""
    return ceil(exp(log_minutes))
