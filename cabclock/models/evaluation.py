"""Evaluation metrics for saved models, with error breakdowns by segment and date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    exp,
    explode,
    inline,
    lit,
    log1p,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from cabclock.functions.numeric import eta_minutes, finite_or_null, root_mean_square
from cabclock.models.fitting import rmse
from cabclock.models.forest import Forest
from cabclock.operators.joins import lookup_join
from cabclock.operators.quantiles import order_statistics
from cabclock.operators.sizing import materialize_if_large
from cabclock.operators.splits import hash_split, filter_split
from cabclock.schemas import LABEL
from cabclock.session import run_concurrently
from cabclock.sources.scratch import materialize

# Target coverage levels: trips per thousand that arrive within the ETA upper bound.
QUANTILE_LEVELS = (900, 990, 999)

_MINUTES_PER_MILE_AT_TWELVE_MPH = 5


def with_errors(trips: DataFrame, model: Forest) -> DataFrame:
    """Add ``prediction``, ``eta_minutes`` and ``residual`` (label minus prediction)."""
    return _with_residual(model.predict(trips))


def _with_residual(predictions: DataFrame) -> DataFrame:
    residual = finite_or_null(LABEL) - col("prediction")
    return predictions.withColumns(
        {"eta_minutes": eta_minutes("prediction"), "residual": residual}
    )


def _error_aggregates() -> list[Column]:
    return [
        count("*").alias("trips"),
        root_mean_square("residual").alias("rmse"),
        avg("residual").alias("mean_residual"),
    ]


def compare_saved_models(labelled: DataFrame, saved_nodes: DataFrame) -> DataFrame:
    """Compute error metrics for every model in a node table in a single pass over the trips."""
    names = sorted(
        row.model_name for row in saved_nodes.select("model_name").distinct().collect()
    )
    tasks = (Forest.named(saved_nodes, name).load for name in names)
    predictions = []
    for i, (name, model) in enumerate(
        zip(names, run_concurrently(labelled.sparkSession, tasks))
    ):
        labelled = model.predict(labelled, f"_model_{i}")
        predictions += [lit(name), col(f"_model_{i}")]
    per_model = explode(create_map(*predictions)).alias("model_name", "prediction")
    abs_error = F.abs(col("min_duration") - col("eta_minutes"))
    metrics = (
        _with_residual(labelled.select("min_duration", LABEL, per_model))
        .groupBy("model_name")
        .agg(*_error_aggregates(), avg(abs_error).alias("mae_minutes"))
    )
    rank_window = Window.orderBy("rmse", "model_name")
    return metrics.select(
        "model_name",
        "trips",
        "rmse",
        exp("rmse").alias("error_factor"),
        "mean_residual",
        "mae_minutes",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def baseline_errors(labelled: DataFrame) -> DataFrame:
    """Compute test RMSE for the overall mean, weekday-hour mean and constant 12 mph baselines."""
    split = hash_split(labelled)
    slot_keys = ["day_of_week", "hour_of_day"]
    slot_totals = materialize_if_large(
        filter_split(split, "train")
        .groupBy(*slot_keys)
        .agg(F.sum(LABEL).alias("total"), count("*").alias("trips"))
    )
    overall_mean = slot_totals.agg(F.sum("total") / F.sum("trips")).scalar()
    baselines = {
        "overall_mean": overall_mean,
        "slot_mean": coalesce(col("total") / col("trips"), overall_mean),
        "twelve_mph": log1p(_MINUTES_PER_MILE_AT_TWELVE_MPH * col("haversine_dist")),
    }
    test = lookup_join(
        filter_split(split, "test"), slot_totals, slot_keys, "trip_id"
    ).withColumns(baselines)
    metrics = test.agg(
        count("*").alias("test_rows"), *(rmse(b).alias(b) for b in baselines)
    )
    return metrics.unpivot("test_rows", list(baselines), "baseline", "rmse").select(
        "baseline", "test_rows", "rmse", exp("rmse").alias("error_factor")
    )


def errors_by_segment(
    scored: DataFrame,
    dimensions: Sequence[str] = (
        "day_of_week",
        "hour_of_day",
        "pickup_zone_id",
        "eta_minutes",
    ),
) -> DataFrame:
    """Compute RMSE, bias and on-time rate per dimension value in a single scoring pass."""
    on_time = (col("min_duration") <= col("eta_minutes")).cast("double")
    segments = scored.withColumn("on_time", on_time).unpivot(
        ["residual", "on_time"], list(dimensions), "dimension", "segment"
    )
    return (
        segments.filter(col("segment").isNotNull())
        .groupBy("dimension", "segment")
        .agg(*_error_aggregates(), avg("on_time").alias("on_time_share"))
    )


def daily_errors(scored: DataFrame) -> DataFrame:
    """Compute daily error metrics and the rolling RMSE over the trailing seven calendar days."""
    daily = (
        scored.filter(col("pickup_datetime").isNotNull())
        .groupBy(col("pickup_datetime").cast("date").alias("day"))
        .agg(*_error_aggregates())
    )
    # Each day contributes to its own rolling window and to those of the next six days.
    windows = daily.withColumn("age", explode(sequence(lit(0), lit(6)))).groupBy(
        date_add("day", "age").alias("pickup_date")
    )
    day_metrics = (
        F.max(when(col("age") == 0, col(c))).alias(c) for c in daily.columns[1:]
    )
    rolling_mse = F.sum(col("trips") * col("rmse") ** 2) / F.sum("trips")
    return windows.agg(
        *day_metrics,
        F.sum("trips").alias("trips_7d"),
        sqrt(rolling_mse).alias("rmse_7d"),
    ).filter(col("trips").isNotNull())


def top_errors_per_zone(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` trips by absolute residual in each pickup zone.

    Each map task shuffles only its local top rows per zone.
    """
    abs_residual = F.round(F.abs("residual"), 9)
    zone_window = Window.partitionBy("pickup_zone_id").orderBy(
        abs_residual.desc(), "trip_id"
    )
    return (
        scored.filter(col("pickup_zone_id").isNotNull())
        .withColumn("miss_rank", row_number().over(zone_window))
        .filter(col("miss_rank") <= top_n)
        .select(
            "pickup_zone_id",
            "miss_rank",
            "trip_id",
            "min_duration",
            "eta_minutes",
            "residual",
        )
    )


def residual_quantiles(
    scored: DataFrame, levels: Sequence[int] = QUANTILE_LEVELS
) -> dict:
    """Return the residual quantile for each level, with levels given in thousandths."""
    ranks = {
        f"level_{level}": lambda size, level=level: ceil(size * level / 1000)
        for level in levels
    }
    stats = order_statistics(
        materialize(scored.select("residual")), [], "residual", ranks
    ).first()
    return {level: stats[f"level_{level}"] for level in levels}


def bound_coverage(scored: DataFrame, margins: Mapping[int, float | None]) -> DataFrame:
    """Compute the fraction of scored rides that arrived within each level's ETA upper bound."""
    coverage_structs = []
    for level, margin in margins.items():
        within_bound = col("min_duration") <= eta_minutes(
            col("prediction") + lit(margin)
        )
        coverage_structs.append(
            struct(
                lit(level / 1000).alias("promised_share"),
                count("*").alias("rides"),
                avg(within_bound.cast("double")).alias("arrived_share"),
            )
        )
    return scored.agg(array(*coverage_structs).alias("levels")).select(inline("levels"))
