"""Feature statistics: correlations, regressions, and drift between trips and requests."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    get,
    lit,
    log,
    posexplode,
    try_divide,
    var_pop,
    when,
)

from cabclock.operators.features import filter_complete_trips
from cabclock.operators.running import RunningAggregate, with_running_aggregates
from cabclock.schemas import FEATURES, LABEL, STORED_FEATURES
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import materialize


def _has_variance(column: Column | str) -> Column:
    return F.min(column) < F.max(column)


def correlations(
    df: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Compute pairwise Pearson correlations of finite-valued ``columns``; null if either is constant.

    The first pass computes the means and the second sums the mean-centred products. This is
    numerically stable for coordinates that vary only in their least significant digits.
    """
    mean_exprs = (
        f"if(min({name}) < max({name}), avg({name}), NULL)" for name in columns
    )
    count, *means = df.selectExpr("count(*)", *mean_exprs).first()
    column_means = {
        name: mean for name, mean in zip(columns, means) if mean is not None
    }
    pairs = list(combinations_with_replacement(column_means, 2))
    centred_df = df.selectExpr(
        *(f"{name} - {mean}D AS {name}" for name, mean in column_means.items())
    )
    sums = (
        centred_df.selectExpr(*(f"sum({a} * {b})" for a, b in pairs)).first()
        if pairs
        else ()
    )
    product_sums = dict(zip(pairs, sums))

    def pearson(a: str, b: str) -> float | None:
        denominator = (
            product_sums.get((a, a), 0) ** 0.5 * product_sums.get((b, b), 0) ** 0.5
        )
        return (
            max(-1.0, min(1.0, product_sums[a, b] / denominator))
            if denominator > 0
            else None
        )

    return create_report_df(
        df.sparkSession,
        [(a, b, count, pearson(a, b)) for a, b in combinations(columns, 2)],
        "column_a string, column_b string, trips bigint, correlation double",
    )


def compute_feature_drift(
    trips: DataFrame, requests: DataFrame, features: Sequence[str] = STORED_FEATURES
) -> DataFrame:
    """Compare trips and requests by each feature's mean and exact Kolmogorov-Smirnov distance."""
    datasets = {"trip": trips, "request": requests}
    values = posexplode(array(*(col(name).cast("double") for name in features)))
    trip_values, request_values = (
        df.select(lit(side).alias("side"), values.alias("position", "value"))
        for side, df in datasets.items()
    )
    # Add placeholder rows with a null side so every feature is reported even if both inputs are empty.
    positions = trips.sparkSession.range(len(features), numPartitions=1)
    placeholders = positions.selectExpr("int(id) AS position", "0D AS value")
    counts = materialize(
        trip_values.unionByName(request_values)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in datasets))
    )
    feature_totals = counts.groupBy("position").agg(
        *(F.sum(side).alias(f"{side}_total") for side in datasets),
        *(F.sum(col(side) * col("value")).alias(f"{side}_sum") for side in datasets),
    )
    cumulative_counts = with_running_aggregates(
        counts, ["position"], ["value"], [RunningAggregate(side) for side in datasets]
    )
    trip_cdf, request_cdf = (try_divide(side, f"{side}_total") for side in datasets)
    return (
        cumulative_counts.join(broadcast(feature_totals), "position")
        .groupBy(get(lit(list(features)), "position").alias("feature"))
        .agg(
            *(
                F.max(try_divide(f"{s}_sum", f"{s}_total")).alias(f"{s}_mean")
                for s in datasets
            ),
            F.max(F.abs(trip_cdf - request_cdf)).alias("ks_distance"),
        )
    )


def fit_hourly_distance_regressions(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log duration on log distance per stored ``hour_of_day``."""
    y, x = col(LABEL), col("log_distance")
    valid_trips = filter_complete_trips(trips).filter(col("trip_distance") > 0)
    slope = when(
        _has_variance("trip_distance"), try_divide(covar_pop(y, x), var_pop(x))
    )
    r_squared = when(_has_variance(y), try_divide(slope * covar_pop(y, x), var_pop(y)))
    return (
        valid_trips.withColumn("log_distance", log("trip_distance"))
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("trips"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )
