"""Train/test splitting of trips, and outlier trimming without data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from cabclock.functions.draws import SEED, md5_bucket, uniform
from cabclock.functions.numeric import finite_or_null, is_finite
from cabclock.operators.outliers import Fence
from cabclock.operators.sizing import GROUP_LIMIT

TEST_FRACTION = 0.1
_TEST_BUCKET = 9


def side(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def filter_split(trips: DataFrame, split_name: str) -> DataFrame:
    return trips.filter(col("side") == split_name)


def with_content_ids(df: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Add a ``trip_id`` by hashing each row's values and its row number among duplicates.

    Duplicates are counted and then exploded back into rows, in chunks of at most ``group_limit``
    to limit the work per task.
    """
    chunks = df.groupBy(df.columns).count()
    chunks = chunks.withColumn(
        "_first", expr(f"explode(sequence(1, count, {group_limit}))")
    )
    is_hot_key = col("count") > group_limit
    chunks = chunks.filter(~is_hot_key).union(
        chunks.filter(is_hot_key).repartition(*df.columns, "_first")
    )
    row_numbers = expr(
        f"explode(sequence(_first, least(_first + {group_limit} - 1, count)))"
    )
    trip_id = xxhash64(*df.columns, "_number").alias("trip_id")
    return chunks.withColumn("_number", row_numbers).select(trip_id, *df.columns)


def random_split(
    trips: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``, a pseudorandom train/test assignment derived from the seed and trip ID."""
    return trips.withColumn("side", side(uniform("trip_id", seed) < test_fraction))


def hash_split(trips: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``side``, a 90/10 split by trip ID that other engines can reproduce."""
    bucketed = trips.withColumn("bucket", md5_bucket("trip_id"))
    return bucketed.withColumn("side", side(col("bucket") == _TEST_BUCKET))


def fit_training_fence(split_trips: DataFrame) -> Fence:
    """Fit the duration outlier fence on the training set only."""
    return Fence.fit(filter_split(split_trips, "train"), "min_duration")


def get_rejected_trips(trips: DataFrame, fence: Fence) -> DataFrame:
    """Return the trips rejected by cleaning or ``fence``, each with a rejection ``reason``."""
    reason = (
        when(~is_finite("min_duration"), "missing")
        .when(col("min_duration") <= 0, "not_positive")
        .when(~fence.keeps(), "outlier")
    )
    return trips.select(
        "trip_id",
        finite_or_null("min_duration").alias("min_duration"),
        reason.alias("reason"),
    ).filter(col("reason").isNotNull())
