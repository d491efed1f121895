import math
from statistics import fmean, stdev

import pytest
from pyspark.sql.functions import expr

from cabclock.jobs.datasets import load_outlier_bounds, publish_training_sets
from cabclock.operators import splits
from cabclock.operators.outliers import (
    Fence,
    compute_expanding_fences,
    trim_outliers,
    trim_until_stable,
    trim_within_groups,
)
from cabclock.plans import cleaning, inputs
from cabclock.schemas import DISTANCE_FEATURES, TRIPS_SCHEMA
from cabclock.sources.tables import Table
from tests.helpers import assert_rows_equal


def _create_single_column_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "x double")


@pytest.mark.parametrize("values", [[], [5.0], [0.1] * 30, [None, math.nan, math.inf]])
def test_trim_removes_all_rows_when_stddev_is_zero_or_undefined(spark, values):
    trimmed_df, _ = trim_outliers(_create_single_column_df(spark, values), "x")
    assert trimmed_df.isEmpty()


def test_trim_removes_constant_groups_regardless_of_partitioning(spark):
    df = spark.range(0, 20_000, 1, 7).selectExpr(
        "id", "id % 300 AS zone", "id % 300 / 60 AS x"
    )
    assert trim_within_groups(df, "zone", "x", "id").isEmpty()


def test_outlier_bounds_are_exclusive(spark):
    df = _create_single_column_df(spark, [-15.0, -14.9, 24.9, 25.0, math.nan, None])
    assert df.filter(Fence("x", mean=5.0, std=2.0).keeps()).collect() == [
        (-14.9,),
        (24.9,),
    ]


def test_iterative_trimming_removes_masked_outliers(spark):
    values = [float(n % 7) for n in range(400)] + [1e3, 1e6, 1e9]
    passes = trim_until_stable(_create_single_column_df(spark, values), "x")
    assert [(p.rows_in, p.rows_removed) for p in passes] == [
        (403, 1),
        (402, 1),
        (401, 1),
        (400, 0),
    ]
    assert passes[-1].fence.std == pytest.approx(stdev(values[:400]))


def test_iterative_trimming_stops_when_no_rows_remain(spark):
    passes = trim_until_stable(
        _create_single_column_df(spark, [0.1] * 300 + [1e6]), "x"
    )
    assert [(p.rows_in, p.rows_removed) for p in passes] == [(301, 1), (300, 300)]


def test_outlier_bounds_are_independent_of_test_set(spark, small_data):
    split_df = splits.random_split(inputs.trips(spark, small_data))
    corrupted_df = split_df.withColumn(
        "min_duration", expr("if(side = 'test', 1e9, min_duration)")
    )
    assert splits.fit_training_fence(corrupted_df) == splits.fit_training_fence(
        split_df
    )


def test_random_split_is_90_10_and_deterministic(spark, odd_data):
    rows = cleaning.build_training_sets(spark, odd_data).collect()
    train_durations = [row.min_duration for row in rows if row.side == "train"]
    assert len(train_durations) == pytest.approx(
        0.9 * len(rows), abs=1.5 * math.sqrt(len(rows))
    )
    mean = fmean(train_durations)
    std = stdev(train_durations)
    for row in rows:
        assert (row.train_mean, row.train_std) == pytest.approx((mean, std))
        assert row.kept == (abs(row.min_duration - mean) < 10 * std)
    assert_rows_equal(cleaning.build_training_sets(spark, odd_data), rows)


def test_published_sets_contain_each_inlier_exactly_once(spark, small_data, output):
    split_df, fence = publish_training_sets(inputs.trips(spark, small_data), output)
    train_df, test_df = (
        Table(spark, f"{output}/{name}").read() for name in ("train", "test")
    )
    assert train_df.columns == [*TRIPS_SCHEMA.fieldNames(), *DISTANCE_FEATURES]
    assert_rows_equal(
        train_df.union(test_df).select("trip_id"),
        split_df.filter(fence.keeps()).select("trip_id"),
    )
    assert load_outlier_bounds(spark, output) == fence


def test_expanding_fences_use_all_prior_periods(spark):
    valid_rows = [
        (1, 0.1),
        (2, 0.1),
        (2, 0.1),
        (5, 1e9),
        (5, 1e9 + 1),
        (6, -3.0),
        (9, 4.0),
    ]
    invalid_rows = [(None, 7.0), (0, None), (2, math.nan), (7, math.inf)]
    df = spark.createDataFrame(valid_rows + invalid_rows, "period int, x double")
    fences = compute_expanding_fences(df, "period", "x")
    expected = [(2, 0.1, None)]
    for period in (5, 6, 9):
        prior_values = [x for row_period, x in valid_rows if row_period < period]
        expected.append((period, fmean(prior_values), stdev(prior_values)))
    assert_rows_equal(
        [(period, fence.mean, fence.std) for period, fence in fences.items()], expected
    )
    assert (
        fences[5].std == 0
        and compute_expanding_fences(df.limit(0), "period", "x") == {}
    )
