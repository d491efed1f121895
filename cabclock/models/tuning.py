"""Grid search over the number of trees and maximum depth, evaluated on held-out trips."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabclock.functions.draws import SEED
from cabclock.models.fitting import fit_forest, rmse
from cabclock.operators.sizing import rebalance_small_input
from cabclock.schemas import FEATURES, LABEL

# All (num_trees, max_depth) combinations.
PARAM_GRID = tuple(product((20, 50, 100), (5, 10, 15)))
VALIDATION_FRACTION = 0.2


class GridPoint(NamedTuple):
    """A grid search result. Sorts best first: lowest RMSE, then fewest trees, then lowest depth."""

    validation_rmse: float
    num_trees: int
    max_depth: int


def validate_grid(
    train_df: DataFrame,
    validation_df: DataFrame,
    grid: Sequence[tuple[int, int]] = PARAM_GRID,
    seed: int = SEED,
    partitions: int | None = None,
) -> list[GridPoint]:
    """Compute the validation RMSE of each (num_trees, max_depth) with one fit and one scoring pass.

    Trees are grown independently of each other, and greedily from the root down. So the first n
    trees of the largest forest, truncated at depth d, are a random forest of n trees and depth d,
    and smaller configurations need no separate fit.
    """
    max_trees, max_depth = map(max, zip(*grid))
    model = fit_forest(train_df, max_trees, max_depth, seed=seed, partitions=partitions)
    holdout_df = rebalance_small_input(validation_df).select(*FEATURES, LABEL)
    scored = model.scorer.predict_pruned(holdout_df, grid, "predictions")
    errors = scored.agg(
        *(rmse(col("predictions")[i]) for i in range(len(grid)))
    ).first()
    if None in errors:
        raise ValueError("Too few trips: none is left to validate on")
    return [GridPoint(error, *params) for error, params in zip(errors, grid)]
