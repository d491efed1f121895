"""Trip validity filters and feature engineering shared by training and serving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from cabclock.functions.geo import arc_miles, haversine_miles
from cabclock.functions.numeric import is_finite, is_positive
from cabclock.schemas import FEATURES, LABEL, MEASURE_COLUMNS, STORED_FEATURES


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Return trips with a finite, positive duration."""
    return trips.filter(is_positive("min_duration"))


def filter_complete_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a valid duration whose stored features and label are all finite."""
    return filter_valid_durations(trips).filter(is_finite(*MEASURE_COLUMNS))


def with_distances(df: DataFrame) -> DataFrame:
    """Add the three derived distance features. Used for both trips and requests.

    ``long_dist`` is measured at the equator, so it overstates east-west miles in a city by a
    constant factor. This does not affect tree-based models.
    """
    return df.withColumns(
        {
            "haversine_dist": haversine_miles(
                "pickup_latitude",
                "pickup_longitude",
                "dropoff_latitude",
                "dropoff_longitude",
            ),
            "lat_dist": arc_miles("pickup_latitude", "dropoff_latitude"),
            "long_dist": arc_miles("pickup_longitude", "dropoff_longitude"),
        }
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with an invalid duration and add the distance features."""
    return with_distances(filter_valid_durations(trips))


def get_labelled_trips(trips: DataFrame) -> DataFrame:
    """Return trips with ten finite features and a label, for training or evaluation."""
    return with_distances(filter_complete_trips(trips))


def get_scorable_trips(trips: DataFrame) -> DataFrame:
    """Return trips with ten finite features, regardless of duration."""
    return with_distances(trips.filter(is_finite(*STORED_FEATURES)))


def build_feature_vectors(trips: DataFrame) -> DataFrame:
    """Assemble each labelled trip's features into an array, in the order the model expects."""
    return get_labelled_trips(trips).select(
        "trip_id", array(*FEATURES).alias("features"), LABEL
    )
