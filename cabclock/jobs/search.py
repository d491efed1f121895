"""Time-budgeted random forest hyperparameter search using asynchronous successive halving (ASHA).

The training job's grid is evaluated first as a baseline. Other candidates start with a few trees,
and the best third at each rung are promoted to the next (Li et al., "A system for massively
parallel hyperparameter tuning", 2020). New candidates are started until the budget or the search
space is exhausted. Every trial uses the full training set. Results are persisted incrementally, so
an interrupted search can be resumed.
"""

import math
import random
import time
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cabclock.functions.draws import SEED
from cabclock.models.fitting import train_random_forest, laid_out, rmse
from cabclock.models.tuning import PARAM_GRID, VALIDATION_FRACTION, validate_grid
from cabclock.operators.features import get_labelled_trips
from cabclock.operators.outliers import trim_outliers
from cabclock.operators.splits import filter_split, random_split
from cabclock.schemas import FEATURES, LABEL
from cabclock.session import run_concurrently
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import scratch_scope
from cabclock.sources.tables import Table

# Number of trees at each successive halving rung.
RUNGS = (10, 40, 160)

_REDUCTION_FACTOR = 3
_MAX_CONCURRENT_TRIALS = 3

_TRIALS_SCHEMA = (
    "num_trees int, max_depth int, min_leaf_rows int, features_per_split int, max_bins int,"
    " validation_rmse double, seconds double"
)


class Hyperparameters(NamedTuple):
    """Random forest hyperparameters. The defaults match those used by the grid search."""

    max_depth: int
    min_leaf_rows: int = 1
    features_per_split: int = 4
    max_bins: int = 32


class _TrialResult(NamedTuple):
    error: float
    seconds: float


_Trial = tuple[int, Hyperparameters]


def default_candidates(seed: int = SEED) -> list[Hyperparameters]:
    """Return every candidate in the search space, in random order."""
    search_space = product(
        (8, 10, 12, 15, 18, 22), (3, 5, 10, 20, 50), (3, 4, 6, 8), (32, 64, 128)
    )
    candidates = [Hyperparameters(*values) for values in search_space]
    return random.Random(seed).sample(candidates, len(candidates))


def search_settings(
    trips: DataFrame,
    output: str,
    budget_seconds: float,
    candidates: Sequence[Hyperparameters] | None = None,
    rungs: Sequence[int] = RUNGS,
    grid: Sequence[tuple[int, int]] = PARAM_GRID,
) -> DataFrame:
    """Run or resume the search stored at ``output`` and return its trials, flagging the best one.

    No new trials start once the recorded trials, including those from earlier runs, have exhausted
    the budget. Rerun with a larger budget to continue. The baseline grid does not count against the
    budget, so a slow grid does not reduce the time available for other candidates.
    """
    spark = trips.sparkSession
    candidates = default_candidates() if candidates is None else candidates
    trials_table = Table(spark, output, _TRIALS_SCHEMA)
    results = {
        (trees, Hyperparameters(*params)): _TrialResult(error, seconds)
        for trees, *params, error, seconds in trials_table.read_or_empty().collect()
    }
    grid_trials = {(trees, Hyperparameters(depth)) for trees, depth in grid}

    def seconds_left() -> float:
        return budget_seconds - sum(
            results[trial].seconds for trial in results.keys() - grid_trials
        )

    def record_results(errors: dict[_Trial, float], start_time: float) -> None:
        seconds = (time.monotonic() - start_time) / len(errors)
        new_results = {
            trial: _TrialResult(errors[trial], seconds)
            for trial in errors
            if trial not in results
        }
        rows = [
            (trees, *params, *result) for (trees, params), result in new_results.items()
        ]
        trials_table.append(create_report_df(spark, rows, _TRIALS_SCHEMA).coalesce(1))
        results.update(new_results)

    split_df = random_split(get_labelled_trips(trips), VALIDATION_FRACTION)
    train_df, _ = trim_outliers(filter_split(split_df, "train"), "min_duration")
    validation_df = filter_split(split_df, "test")
    if seconds_left() > 0 and grid_trials - results.keys():
        start_time = time.monotonic()
        with scratch_scope(spark):
            grid_results = validate_grid(train_df, validation_df, grid)
        record_results(
            {
                (trees, Hyperparameters(depth)): error
                for error, trees, depth in grid_results
            },
            start_time,
        )

    with laid_out(train_df) as vectors:
        while seconds_left() > 0:
            start_time = time.monotonic()
            batch = list(
                islice(
                    _schedule_trials(results, candidates, rungs, seconds_left()),
                    _MAX_CONCURRENT_TRIALS,
                )
            )
            if not batch:
                break
            tasks = (
                partial(_validate, vectors, validation_df, *trial) for trial in batch
            )
            record_results(dict(zip(batch, run_concurrently(spark, tasks))), start_time)

    trials = trials_table.read_or_empty()
    sort_key = struct("validation_rmse", "num_trees", *Hyperparameters._fields)
    return trials.withColumn(
        "is_best", sort_key == trials.agg(F.min(sort_key)).scalar()
    )


def _schedule_trials(
    results: dict[_Trial, _TrialResult],
    candidates: Sequence[Hyperparameters],
    rungs: Sequence[int],
    seconds_left: float,
) -> Iterator[_Trial]:
    """Yield promotions expected to fit in the time left, highest rung first, then new trials."""
    pending = [
        (rungs[0], params) for params in candidates if (rungs[0], params) not in results
    ]
    round_fn = math.floor if pending else math.ceil
    for trees, next_trees in reversed(list(pairwise(rungs))):
        ranked = sorted(
            (results[trees, params], params)
            for params in candidates
            if (trees, params) in results
        )
        for result, params in ranked[: round_fn(len(ranked) / _REDUCTION_FACTOR)]:
            expected_seconds = result.seconds * next_trees / trees
            if expected_seconds <= seconds_left and (next_trees, params) not in results:
                # Trials in a batch share the cluster, so their run times add up.
                seconds_left -= expected_seconds
                yield next_trees, params
    yield from pending


def _validate(
    vectors: DataFrame, validation: DataFrame, trees: int, settings: Hyperparameters
) -> float:
    with scratch_scope(vectors.sparkSession):
        forest = train_random_forest(
            vectors,
            trees,
            settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(settings.features_per_split),
            maxBins=settings.max_bins,
        )
        return (
            forest.predict(validation.select(*FEATURES, LABEL)).agg(rmse()).first()[0]
        )
