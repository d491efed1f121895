"""Input table schemas and the column groups used by the models."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING, _TIME = StringType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Model input columns. Order matters: a saved forest references features by index.
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
STORED_FEATURES = (*COORDINATE_COLUMNS, "day_of_week", "hour_of_day", "trip_distance")
DISTANCE_FEATURES = ("haversine_dist", "lat_dist", "long_dist")
FEATURES = (*STORED_FEATURES, *DISTANCE_FEATURES)

LABEL = "log_min_duration"
MEASURE_COLUMNS = (*STORED_FEATURES, "min_duration", LABEL)

ZONE_PAIR_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")
LOCATION_PAIR_COLUMNS = ("origin_lat", "origin_lng", "dest_lat", "dest_lng")

TRIPS_SCHEMA = _build_schema(
    trip_id=_LONG,
    pickup_datetime=_TIME,
    pickup_zone_id=_LONG,
    dropoff_zone_id=_LONG,
    pickup_longitude=_DOUBLE,
    pickup_latitude=_DOUBLE,
    dropoff_longitude=_DOUBLE,
    dropoff_latitude=_DOUBLE,
    day_of_week=_INT,
    hour_of_day=_INT,
    trip_distance=_DOUBLE,
    min_duration=_DOUBLE,
    log_min_duration=_DOUBLE,
)

TRIP_CSV_LINES_SCHEMA = _build_schema(
    file_name=_STRING, line_no=_LONG, line_text=_STRING
)

METER_RECORDS_SCHEMA = _build_schema(
    trip_id=_LONG,
    revision=_INT,
    recorded_at=_TIME,
    request_id=_LONG,
    pickup_datetime=_TIME,
    dropoff_datetime=_TIME,
    pickup_zone_id=_LONG,
    dropoff_zone_id=_LONG,
    pickup_longitude=_DOUBLE,
    pickup_latitude=_DOUBLE,
    dropoff_longitude=_DOUBLE,
    dropoff_latitude=_DOUBLE,
    trip_distance=_DOUBLE,
)

TRIP_REQUESTS_SCHEMA = _build_schema(
    request_id=_LONG,
    requested_at=_TIME,
    origin=_STRING,
    destination=_STRING,
    flexible=_BOOLEAN,
    logged_at=_TIME,
)

GEOCODE_REPLIES_SCHEMA = _build_schema(
    reply_id=_LONG, address=_STRING, fetched_at=_TIME, body=_STRING
)

DISTANCE_REPLIES_SCHEMA = _build_schema(
    reply_id=_LONG,
    origin_lat=_DOUBLE,
    origin_lng=_DOUBLE,
    dest_lat=_DOUBLE,
    dest_lng=_DOUBLE,
    fetched_at=_TIME,
    body=_STRING,
)

FOREST_NODES_SCHEMA = _build_schema(
    model_name=_STRING,
    tree_no=_INT,
    node_no=_LONG,
    feature_idx=_INT,
    threshold=_DOUBLE,
    node_value=_DOUBLE,
    row_count=_LONG,
    gain=_DOUBLE,
)

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trip_csv_lines": TRIP_CSV_LINES_SCHEMA,
    "meter_records": METER_RECORDS_SCHEMA,
    "trip_requests": TRIP_REQUESTS_SCHEMA,
    "geocode_replies": GEOCODE_REPLIES_SCHEMA,
    "distance_replies": DISTANCE_REPLIES_SCHEMA,
    "forest_nodes": FOREST_NODES_SCHEMA,
}
