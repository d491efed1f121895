"""Tests for server, city and meter time zones, including daylight saving (DST) transitions."""

from datetime import datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import duckdb
import pytest

from cabclock.functions.clock import ClockConfig
from cabclock.jobs import serve
from cabclock.operators.meters import compute_elapsed_times
from cabclock.plans import inputs, loading_sql, serving_sql
from cabclock.sources.inputs import stream_table
from cabclock.sources.tables import Table
from cabclock.streaming.accuracy import quote_accuracy_stream
from cabclock.streaming.serving import advice_stream
from tests.helpers import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    run_duckdb_query,
)

# 23:30 city time on the night DST starts, when clocks jump from 02:00 to 03:00.
FROZEN_CLOCKS = ClockConfig("UTC", "US/Eastern", datetime(2024, 3, 10, 4, 30))


@pytest.fixture(scope="module")
def lookups_and_model(spark, small_data):
    return inputs.lookups(spark, small_data).at_rest(), inputs.load_saved_model(
        spark, small_data
    )


def test_city_time_offset_uses_elapsed_hours_across_dst(spark):
    null_df = spark.range(1).selectExpr("cast(NULL AS timestamp_ntz) AS time")
    times = null_df.select(
        *(FROZEN_CLOCKS.city_time("time", hours) for hours in range(5))
    ).first()
    assert [time.hour for time in times] == [23, 0, 1, 3, 4]


def test_single_rider_advice_matches_batch_advice(small_data, lookups_and_model):
    expected_rows = run_duckdb_query(serving_sql.ADVICE_AT_FROZEN_TIME, small_data)
    expected_by_id = {row[0]: row[1:] for row in expected_rows}
    rows = run_duckdb_query(
        "SELECT request_id, origin, destination FROM trip_requests", small_data
    )
    request_id, origin, destination = next(
        row for row in rows if expected_by_id[row[0]][-1]
    )
    clocks = ClockConfig(
        "Europe/Berlin", "US/Eastern", FROZEN_CLOCKS.held_at + timedelta(hours=1)
    )
    advice = serve.advise_rider(origin, destination, True, *lookups_and_model, clocks)
    assert_rows_equal(advice, [expected_by_id[request_id]])


def test_advise_rider_uses_current_time_when_clock_is_not_frozen(lookups_and_model):
    clocks = ClockConfig("US/Pacific", "Asia/Tokyo")
    advice = serve.advise_rider(
        "nowhere", "somewhere", True, *lookups_and_model, clocks
    ).first()
    now = datetime.now(ZoneInfo("Asia/Tokyo")).replace(tzinfo=None)
    assert timedelta(0) <= now - advice.city_time < timedelta(minutes=5)
    assert advice.status == "no_origin" and set(advice[2:]) == {None}


def test_batch_and_streaming_advice_use_city_time(
    spark, small_data, lookups_and_model, output
):
    requests = inputs.load_requests(spark, small_data)
    clocks = ClockConfig("UTC", "Asia/Tokyo")
    city_time_df = requests.withColumn(
        "requested_at", requests.requested_at + timedelta(hours=9)
    )
    expected, unconverted, batch = (
        serve.advise_departures(df, *lookups_and_model, output, config).drop(
            "requested_at"
        )
        for df, config in (
            (city_time_df, ClockConfig()),
            (requests, ClockConfig()),
            (requests, clocks),
        )
    )
    assert set(expected.collect()) != set(unconverted.collect())
    assert_rows_equal(batch, expected)
    stream_df = stream_table(spark, small_data, "trip_requests")
    advice_stream(
        stream_df, *lookups_and_model, f"{output}/live", clocks=clocks
    ).awaitTermination()
    assert_rows_equal(
        Table(spark, f"{output}/live/advice").read().drop("requested_at"), expected
    )


def test_quotes_join_to_rides_when_server_time_zone_differs(
    spark, small_data, lookups_and_model, output
):
    requests = stream_table(spark, small_data, "trip_requests")
    utc_requests = requests.withColumn(
        "requested_at", requests.requested_at - timedelta(hours=9)
    )
    rides = stream_table(spark, small_data, "meter_records")
    clocks = ClockConfig("UTC", "Asia/Tokyo")
    query = quote_accuracy_stream(
        utc_requests, rides, *lookups_and_model, output, clocks=clocks
    )
    query.awaitTermination()
    expected = run_duckdb_query(serving_sql.QUOTE_ACCURACY, small_data)
    assert expected
    assert_rows_equal(Table(spark, f"{output}/matches").read(), expected)


def test_elapsed_minutes_account_for_both_dst_transitions(spark):
    transition_dates = (datetime(2023, 11, 5), datetime(2024, 3, 10))
    times = [
        (midnight + timedelta(minutes=start), midnight + timedelta(minutes=end))
        for midnight in transition_dates
        for start, end in product(range(40, 220, 20), repeat=2)
    ]
    records = [
        {
            "trip_id": trip_id,
            "revision": 1,
            "pickup_datetime": start,
            "dropoff_datetime": end,
        }
        for trip_id, (start, end) in enumerate(times)
    ]
    rides = compute_elapsed_times(
        create_df(spark, "meter_records", records), "US/Eastern"
    ).collect()
    with duckdb.connect() as connection:
        connection.register(
            "meter_records", create_arrow_table("meter_records", records)
        )
        assert_rows_equal(rides, connection.sql(loading_sql.ELAPSED_TIMES).fetchall())
    actual = {
        times[ride.trip_id]: (ride.elapsed_minutes, ride.clock_state) for ride in rides
    }
    assert actual[datetime(2023, 11, 5, 1, 40), datetime(2023, 11, 5, 1)] == (
        20,
        "repeated",
    )
    assert actual[datetime(2024, 3, 10, 1, 40), datetime(2024, 3, 10, 3)] == (
        20,
        "shifted",
    )
    assert actual[datetime(2024, 3, 10, 1, 40), datetime(2024, 3, 10, 2)] == (
        None,
        "skipped",
    )
