"""Jobs that validate, clean and split the trip history."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabclock.operators import features, quality, splits
from cabclock.operators.outliers import Fence
from cabclock.session import run_concurrently
from cabclock.sources.inputs import create_report_df
from cabclock.sources.tables import Table

_OUTLIER_BOUNDS_SCHEMA = "column string, mean double, std double, factor double"


def publish_violations(trips_df: DataFrame, output: str) -> DataFrame:
    return Table(trips_df.sparkSession, output).replace(quality.violations(trips_df))


def publish_clean_trips(trips_df: DataFrame, output: str) -> DataFrame:
    return Table(trips_df.sparkSession, output).replace(features.clean_trips(trips_df))


def publish_rejects(trips_df: DataFrame, output: str) -> DataFrame:
    """Publish the trips that cleaning, or outlier filtering after a split by ID, would remove."""
    bounds = splits.fit_training_fence(
        splits.hash_split(features.filter_valid_durations(trips_df))
    )
    return Table(trips_df.sparkSession, output).replace(
        splits.get_rejected_trips(trips_df, bounds)
    )


def publish_training_sets(trips_df: DataFrame, output: str) -> tuple[DataFrame, Fence]:
    """Write the tables ``train``, ``test`` and ``fence`` under ``output``.

    Returns all cleaned trips with their split label, and the outlier bounds that were fitted on
    the training set and applied to both splits.
    """
    spark = trips_df.sparkSession
    split_df = splits.random_split(features.clean_trips(trips_df))
    bounds = splits.fit_training_fence(split_df)
    inliers_df = split_df.filter(bounds.keeps())
    tables = {
        name: splits.filter_split(inliers_df, name).drop("side")
        for name in ("train", "test")
    }
    tables["fence"] = create_report_df(spark, [astuple(bounds)], _OUTLIER_BOUNDS_SCHEMA)
    writes = (
        partial(Table(spark, f"{output}/{table_name}").replace, df)
        for table_name, df in tables.items()
    )
    run_concurrently(spark, writes)
    return split_df, bounds


def load_outlier_bounds(spark: SparkSession, output: str) -> Fence:
    """Load the outlier bounds saved by ``publish_training_sets``, for filtering new data."""
    return Fence(
        *Table(spark, f"{output}/fence", _OUTLIER_BOUNDS_SCHEMA).read().first()
    )
