"""Model interpretation: feature importance, partial dependence and feature contributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    first,
    floor,
    get,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cabclock.functions.draws import SEED, uniform
from cabclock.models.fitting import rmse
from cabclock.models.forest import Forest
from cabclock.operators.sizing import rebalance_small_input
from cabclock.schemas import FEATURES

_TRIPS_PER_PERMUTATION_GROUP = 2_000


def feature_importances(
    nodes: DataFrame, features: Sequence[str] = FEATURES, per: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's share of the variance reduction, weighting all trees equally.

    ``per`` lists the columns that identify a model, if ``nodes`` holds several.
    """
    weights = [f"_weight_{i}" for i in range(len(features))]
    total = sum(map(col, weights))
    weighted_gain = col("gain") * col("row_count")
    per_tree = nodes.groupBy(*per, "tree_no").agg(
        *(
            zeroifnull(F.sum(when(col("feature_idx") == i, weighted_gain))).alias(
                weight
            )
            for i, weight in enumerate(weights)
        )
    )
    per_model = per_tree.groupBy(*per).agg(
        *(
            F.sum(when(total > 0, col(weight) / total)).alias(weight)
            for weight in weights
        )
    )
    importances = array(*(zeroifnull(try_divide(weight, total)) for weight in weights))
    rank_window = Window.partitionBy(*per).orderBy(desc("importance"), "feature_idx")
    return per_model.select(
        *per, posexplode(importances).alias("feature_idx", "importance")
    ).select(
        *per,
        "feature_idx",
        get(lit(list(features)), "feature_idx").alias("feature"),
        "importance",
        row_number().over(rank_window).alias("importance_rank"),
    )


def hourly_dependence(trips: DataFrame, model: Forest) -> DataFrame:
    """Compute partial dependence on hour: the mean prediction with all trips set to each hour."""
    scored = model.predict_every_hour(rebalance_small_input(trips), "by_hour")
    return (
        scored.select(posexplode_outer("by_hour").alias("hour_of_day", "prediction"))
        .groupBy("hour_of_day")
        .agg(
            count("*").alias("trips"),
            avg("prediction").alias("mean_prediction"),
            avg(exp("prediction")).alias("mean_minutes"),
        )
    )


def explain_predictions(requests: DataFrame, model: Forest) -> DataFrame:
    """Return each request's feature contributions, which sum to prediction minus base value."""
    base_value = model.nodes.filter(col("node_no") == 1).agg(avg("node_value")).scalar()
    explained = model.contributions(requests, "contributions").withColumn(
        "base_value", base_value
    )
    prediction = aggregate("contributions", "base_value", lambda acc, x: acc + x)
    return explained.withColumn("prediction", prediction).select(
        "request_id",
        posexplode_outer("contributions").alias("feature_idx", "contribution"),
        "base_value",
        "prediction",
    )


def with_permuted_columns(
    trips: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a ``shuffled`` struct holding ``columns`` randomly permuted across all trips.

    Trips are randomly assigned to small groups and values are shifted cyclically within each
    group, which takes one evenly distributed shuffle instead of a global row number and a join.
    """
    num_groups = trips.count() // _TRIPS_PER_PERMUTATION_GROUP + 1
    random_key = uniform("trip_id", seed)
    window = Window.partitionBy(floor(random_key * num_groups)).orderBy(
        random_key, "trip_id"
    )
    values = struct(*columns)
    first_values = first(values).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return trips.withColumn(
        "shuffled", coalesce(lead(values).over(window), first_values)
    )


def permutation_importance(
    labelled: DataFrame, model: Forest, seed: int = SEED
) -> DataFrame:
    """Compute the increase in RMSE when each feature in turn is permuted across the trips."""
    variants = [{}, *({name: col(f"shuffled.{name}")} for name in model.features)]
    scored = model.predict_variants(
        with_permuted_columns(labelled, model.features, seed), variants, "predictions"
    )
    rmse_cols = ("base_rmse", *model.features)
    errors = scored.agg(
        count("*").alias("trips"),
        *(rmse(col("predictions")[i]).alias(name) for i, name in enumerate(rmse_cols)),
    )
    increase = (col("shuffled_rmse") - col("base_rmse")).alias("rmse_increase")
    per_feature = errors.unpivot(
        ["trips", "base_rmse"], model.features, "feature", "shuffled_rmse"
    )
    return per_feature.select(
        "feature", "trips", "base_rmse", "shuffled_rmse", increase
    )
