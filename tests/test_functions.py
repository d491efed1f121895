import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct

from cabclock.functions import clock, geo
from cabclock.functions.addresses import address_key
from cabclock.functions.draws import md5_bucket, uniform
from cabclock.functions.json_values import json_number, json_string, extract_json_paths
from cabclock.functions.numeric import (
    eta_minutes,
    finite_or_null,
    is_finite,
    is_positive,
)

MILES_PER_DEGREE = 69.0933027640561

# Each case is two points and their expected distances in miles: haversine, meridional and equatorial.
DISTANCE_CASES = [
    ((40.7, -74.0, 40.7, -74.0), (0, 0, 0)),
    ((0.0, 0.0, 1.0, 0.0), (MILES_PER_DEGREE, MILES_PER_DEGREE, 0)),
    ((40.7, 0.0, 40.7, 1.0), (52.38172250526255, 0, MILES_PER_DEGREE)),
    ((0.0, 170.0, 0.0, -170.0), (20 * MILES_PER_DEGREE, 0, 20 * MILES_PER_DEGREE)),
    (
        (30.0, 0.0, -30.0, 180.0),
        (180 * MILES_PER_DEGREE, 60 * MILES_PER_DEGREE, 180 * MILES_PER_DEGREE),
    ),
    ((400.0, 0.0, 0.0, 0.0), (40 * MILES_PER_DEGREE, 40 * MILES_PER_DEGREE, 0)),
    ((None, 0.0, 1.0, 1.0), (None, None, MILES_PER_DEGREE)),
    ((0.0, math.nan, 1.0, 1.0), (None, MILES_PER_DEGREE, None)),
    ((math.inf, -math.inf, 1.0, 1.0), (None, None, None)),
]


def test_column_and_sql_distances_match_expected_in_opposite_directions(spark):
    points_df = spark.createDataFrame(
        [pair for pair, _ in DISTANCE_CASES], ["a", "b", "c", "d"]
    )
    geo.register_distance_functions(spark)
    forward_df = points_df.select(
        geo.haversine_miles("a", "b", "c", "d"),
        geo.arc_miles("a", "c"),
        geo.arc_miles("b", "d"),
    )
    reverse_df = points_df.selectExpr(
        "haversine_dist(c, d, a, b)", "lat_dist(c, a)", "long_dist(d, b)"
    )
    for distances_df in (forward_df, reverse_df):
        assert list(map(tuple, distances_df.collect())) == [
            pytest.approx(m) for _, m in DISTANCE_CASES
        ]


def test_address_key_normalizes_only_case_and_spacing(spark):
    expected_keys = {
        " Rail \t\r\n TERMINAL+": "rail terminal",
        "CAFÉ+QUAY": "café quay",
        "no\N{NO-BREAK SPACE}break": "no\N{NO-BREAK SPACE}break",
        " + ": None,
        None: None,
    }
    addresses_df = spark.createDataFrame(
        [(text,) for text in expected_keys], "text string"
    )
    assert (
        dict(addresses_df.select("text", address_key("text")).collect())
        == expected_keys
    )


def test_numeric_predicates_never_return_null(spark):
    values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 1e308]
    numbers_df = spark.createDataFrame(
        [(value,) for value in values], "`a value` double"
    )
    checks_df = numbers_df.select(
        is_finite("a value"), is_positive("a value"), finite_or_null("a value")
    )
    assert checks_df.collect() == [
        *[(False, False, None)] * 4,
        (True, False, -1.0),
        (True, False, 0.0),
        (True, True, 1e308),
    ]


def test_eta_minutes_rounds_up(spark):
    log_durations_df = spark.createDataFrame(
        [(0.0,), (math.log(20.01),), (None,)], "log double"
    )
    assert log_durations_df.select(eta_minutes("log")).collect() == [
        (1,),
        (21,),
        (None,),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps_df = spark.sql(
        "SELECT timestamp_ntz'2024-03-10 01:30:00' AS a, timestamp_ntz'2024-03-10 03:30:00.6' AS b"
    )
    dst_gap_time = clock.add_hours("a", 1)
    monday_features = clock.calendar_features(clock.add_hours("a", 23))
    columns, expected = zip(
        (clock.minutes_between("a", "b"), 120.01),
        (dst_gap_time, datetime(2024, 3, 10, 2, 30)),
        (clock.hour_start(dst_gap_time), datetime(2024, 3, 10, 2)),
        (clock.month_start("a"), date(2024, 3, 1)),
        (monday_features["day_of_week"], 0),
        (monday_features["hour_of_day"], 0),
    )
    assert timestamps_df.select(*columns).first() == expected


def test_json_extraction_requires_valid_document_and_matching_type(spark):
    # The malformed documents are synthetic test data.
    expected = {
        ' {"a": 1.5e1}\n': (15.0, None),
        '{"a": "1.5"}': (None, "1.5"),
        '{"a": 1, "b": {"c": 2, "c": 3}, "a": 4}': (4.0, None),
        '{"a": 1, "a": 4} junk': (None, None),
        '{"a": true}': (None, None),
        '{"a": [1]}': (None, None),
        '{"a": 1e999}': (None, None),
        '{"a": 1} junk': (None, None),
        '{"a": 1}, 2]': (None, None),
        '{"a": 1, "b": NaN}': (None, None),
        "{'a': 1}": (None, None),
        '{"a": 1': (None, None),
    }
    json_df = spark.createDataFrame([(text,) for text in expected], "text string")
    values = struct(json_number("a"), json_string("a"))
    parsed_df = extract_json_paths(json_df, "text", a="$.a")
    assert dict(parsed_df.select("text", values).collect()) == expected


def test_hash_buckets_and_uniform_samples_are_deterministic_per_key(spark):
    ids_df = spark.range(-1000, 1000)
    columns = ["id", md5_bucket("id"), uniform("id"), uniform("id", seed=7)]
    rows = ids_df.select(columns).collect()
    assert rows == sorted(ids_df.repartition(5).select(columns).collect())
    for key, bucket, *_ in rows:
        assert bucket == int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 10
    assert sum(a < 0.5 and b < 0.5 for *_, a, b in rows) == pytest.approx(500, abs=60)
