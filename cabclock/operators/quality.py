"""Data quality checks to run on the trip history before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabclock.functions.numeric import finite_or_null
from cabclock.operators.meters import nullify_non_finite
from cabclock.schemas import MEASURE_COLUMNS

LABEL_TOLERANCE = 1e-6

# Violation predicate per rule. Non-finite values are nulled first, so they match no comparison.
RULES = {
    "missing_measure": " OR ".join(f"{name} IS NULL" for name in MEASURE_COLUMNS),
    "duration_not_positive": "min_duration <= 0",
    "distance_not_positive": "trip_distance <= 0",
    "label_mismatch": f"abs(log_min_duration - ln(min_duration)) > {LABEL_TOLERANCE}",
    "calendar_mismatch": (
        "day_of_week <> weekday(pickup_datetime) OR hour_of_day <> hour(pickup_datetime)"
    ),
    "coordinate_range": (
        "abs(pickup_latitude) > 90 OR abs(pickup_longitude) > 180"
        " OR abs(dropoff_latitude) > 90 OR abs(dropoff_longitude) > 180"
    ),
    "no_fix": (
        "(pickup_latitude = 0 AND pickup_longitude = 0)"
        " OR (dropoff_latitude = 0 AND dropoff_longitude = 0)"
    ),
}


def violations(trips: DataFrame) -> DataFrame:
    """Return one row per trip and violated rule."""
    checks = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in RULES.items()
    )
    return (
        nullify_non_finite(trips)
        .selectExpr("trip_id", f"explode(array({checks})) AS rule_name")
        .filter("rule_name IS NOT NULL")
    )


def profile_numeric_columns(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute missing-value counts, range, mean and standard deviation per column in one pass."""
    profiles = (f"""struct(
            '{name}' AS column_name,
            count(*) - count({name}) AS null_count,
            count({name}) - count(finite_{name}) AS non_finite_count,
            count(finite_{name}) AS finite_count,
            count_if(finite_{name} = 0) AS zero_count,
            min(finite_{name}) AS min_value,
            max(finite_{name}) AS max_value,
            avg(finite_{name}) AS mean_value,
            stddev_samp(finite_{name}) AS std_value
        )""" for name in columns)
    return (
        df.withColumns({f"finite_{name}": finite_or_null(name) for name in columns})
        .selectExpr(f"array({', '.join(profiles)}) AS profiles")
        .selectExpr("inline(profiles)")
    )
