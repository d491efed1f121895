"""Tests for streaming queries with out-of-order input, mid-batch failures and restarts."""

import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.streaming import StreamingQuery

from cabclock.jobs import lookups
from cabclock.operators.advice import ADVICE_COLUMNS, ANSWER_COLUMNS
from cabclock.plans import (
    demand_sql,
    history_sql,
    inputs,
    loading_sql,
    places_sql,
    serving_sql,
)
from cabclock.schemas import TABLE_SCHEMAS
from cabclock.sources.inputs import read_table, stream_parquet
from cabclock.sources.tables import Table, open_table
from cabclock.sources.trip_files import HEADER, stream_trip_lines
from cabclock.streaming import accuracy, fresh_lookups, loading, monitoring, serving
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    read_arrow_table,
)
from tests.odd_tables import VALID_CSV_LINE
from tests.stream_helpers import crash_and_restart, backdate_file, write_stream_input


class StreamFeeder:
    """Feed tables to a stream in two randomly ordered halves, injecting a crash during the second.

    The second half simulates a backfill: its file is backdated by one year.
    """

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.second_halves: dict[Path, pa.Table] = {}

    def stream(self, table_name: str):
        rows = read_arrow_table(self.data_dir, table_name)
        input_dir = self.folder / table_name
        rows = rows.take(random.Random(table_name).sample(range(len(rows)), len(rows)))
        write_stream_input(rows[: len(rows) // 2], input_dir)
        self.second_halves[input_dir] = rows[len(rows) // 2 :]
        return stream_parquet(self.spark, str(input_dir), TABLE_SCHEMAS[table_name])

    def run(self, start_query: Callable[[], StreamingQuery], crash_after: str) -> None:
        start_query().awaitTermination()
        for input_dir, rows in self.second_halves.items():
            write_stream_input(rows, input_dir, days_old=365)
        crash_and_restart(start_query, f"output/{crash_after}")


@pytest.fixture
def feed(spark, odd_data, tmp_path) -> StreamFeeder:
    return StreamFeeder(spark, odd_data, tmp_path)


@pytest.fixture(scope="module")
def lookups_and_model(spark, odd_data):
    return inputs.lookups(spark, odd_data).at_rest(), inputs.load_saved_model(
        spark, odd_data
    )


def test_answer_stream_matches_sql(spark, odd_data, feed, lookups_and_model, output):
    requests = feed.stream("trip_requests")
    feed.run(
        lambda: serving.answer_stream(requests, *lookups_and_model, output), "answers"
    )
    answers = Table(spark, f"{output}/answers").read().select(*ANSWER_COLUMNS)
    assert_matches_sql(answers, serving_sql.ANSWERS, odd_data)


def test_advice_stream_matches_sql(spark, odd_data, feed, lookups_and_model, output):
    requests = feed.stream("trip_requests")
    feed.run(
        lambda: serving.advice_stream(requests, *lookups_and_model, output),
        "unresolved",
    )
    advice_df = Table(spark, f"{output}/advice").read().select(*ADVICE_COLUMNS)
    assert_matches_sql(advice_df, serving_sql.DEPARTURE_ADVICE, odd_data)
    request_count = len(
        read_arrow_table(odd_data, "trip_requests")["request_id"].unique()
    )
    assert (
        Table(spark, f"{output}/unresolved").read().count()
        == request_count - advice_df.count()
    )


def test_quote_accuracy_stream_matches_sql(
    spark, odd_data, feed, lookups_and_model, output
):
    streams = feed.stream("trip_requests"), feed.stream("meter_records")
    feed.run(
        lambda: accuracy.quote_accuracy_stream(*streams, *lookups_and_model, output),
        "quotes",
    )
    matches = Table(spark, f"{output}/matches").read()
    assert not matches.isEmpty()
    assert_matches_sql(matches, serving_sql.QUOTE_ACCURACY, odd_data)


def test_demand_stream_matches_sql(spark, odd_data, feed, lookups_and_model, output):
    requests = feed.stream("trip_requests")
    places = lookups_and_model[0].places
    feed.run(lambda: monitoring.demand_stream(requests, places, output), "counted")
    counts = monitoring.demand_table(spark, output).read()
    columns = ("hour_start", "origin_key", "requests", "flexible_requests", "located")
    assert_matches_sql(counts.select(*columns), demand_sql.HOURLY_DEMAND, odd_data)


def test_prepare_stream_matches_sql(spark, odd_data, feed, output):
    records = feed.stream("meter_records")
    feed.run(lambda: loading.prepare_stream(records, output), "trips")
    trips = (
        loading.metered_trips_table(spark, output)
        .read()
        .filter("min_duration IS NOT NULL")
    )
    assert_matches_sql(trips.drop("revision"), loading_sql.METERED_TRIPS, odd_data)


def test_duration_stats_stream_matches_sql(spark, odd_data, feed, output):
    trips = feed.stream("trips")
    feed.run(lambda: monitoring.duration_stats_stream(trips, output), "stats")
    assert_matches_sql(
        Table(spark, f"{output}/stats").read(), history_sql.DURATION_STATS, odd_data
    )


def test_zone_speeds_stream_matches_sql(spark, odd_data, feed, output):
    trips = feed.stream("trips")
    feed.run(lambda: monitoring.zone_speeds_stream(trips, output), "speeds")
    speeds = monitoring.speeds_table(spark, output).read()
    assert_matches_sql(speeds, history_sql.ZONE_SPEEDS, odd_data)


def test_ingest_stream_loads_each_file_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_query():
        return loading.ingest_stream(stream_trip_lines(spark, str(input_dir)), output)

    start_query().awaitTermination()
    assert loading.read_ledger(spark, output).isEmpty()
    (input_dir / "a.csv").write_text(
        "\n".join([HEADER, VALID_CSV_LINE, VALID_CSV_LINE])
    )
    start_query().awaitTermination()
    (input_dir / "b.csv").write_text("\n".join([HEADER, HEADER, "," * 12, "\t", "  "]))
    backdate_file(input_dir / "b.csv", days=365)
    crash_and_restart(start_query, "output/trips")
    start_query().awaitTermination()

    ledger = loading.read_ledger(spark, output).drop("first_pickup", "last_pickup")
    assert_rows_equal(ledger, [("a.csv", 2, 0, 2), ("b.csv", 1, 2, 0)])
    for name, expected_count in (("trips", 3), ("quarantine", 2)):
        open_table(spark, f"{output}/{name}").compact()
        assert open_table(spark, f"{output}/{name}").read().count() == expected_count


def test_running_stream_picks_up_lookup_updates_and_backfills(
    spark, odd_data, tmp_path, output
):
    lookups_dir = f"{tmp_path}/lookups"
    input_dir = tmp_path / "inbox"
    geocodes = read_table(spark, odd_data, "geocode_replies")
    lookups.update_gazetteer(geocodes.limit(0), lookups_dir)
    lookups.update_route_distances(
        read_table(spark, odd_data, "distance_replies"), lookups_dir
    )
    requests = read_arrow_table(odd_data, "trip_requests")
    write_stream_input(requests.filter(pc.field("request_id") < 100), input_dir)

    request_stream = stream_parquet(
        spark, str(input_dir), TABLE_SCHEMAS["trip_requests"]
    )
    stored_lookups = lookups.load_lookups(spark, lookups_dir)
    model = inputs.load_saved_model(spark, odd_data)
    query = serving.answer_stream(
        request_stream, stored_lookups, model, output, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        lookups.update_gazetteer(geocodes, lookups_dir)
        write_stream_input(requests, input_dir, days_old=365)
        query.processAllAvailable()
    finally:
        query.stop()
    sql_rows = run_duckdb_query(serving_sql.SHORT_ANSWERS, odd_data)
    expected = [
        (request_id, status if request_id >= 100 else "no_origin")
        for request_id, status, *_ in sql_rows
    ]
    assert_rows_equal(
        Table(spark, f"{output}/answers").read().select("request_id", "status"),
        expected,
    )


@pytest.mark.parametrize("crash_after", ["superseded_miles", "gazetteer"])
def test_requests_use_point_in_time_lookups(
    spark, odd_data, tmp_path, output, crash_after
):
    time_cols = {
        "trip_requests": "logged_at",
        "geocode_replies": "fetched_at",
        "distance_replies": "fetched_at",
    }

    def write_inputs_until(cutoff: datetime) -> None:
        for name, time_col in time_cols.items():
            write_stream_input(
                read_arrow_table(odd_data, name).filter(pc.field(time_col) <= cutoff),
                tmp_path / name,
            )

    def start_query():
        streams = (
            stream_parquet(spark, f"{tmp_path}/{name}", TABLE_SCHEMAS[name])
            for name in time_cols
        )
        model = inputs.load_saved_model(spark, odd_data)
        return fresh_lookups.answer_stream_with_lookup_updates(*streams, model, output)

    write_inputs_until(datetime(2024, 3, 10, 9))
    start_query().awaitTermination()
    write_inputs_until(datetime(2025, 1, 1))
    crash_and_restart(start_query, f"lookups/{crash_after}")
    answers = Table(spark, f"{output}/answers").read().drop("requested_at")
    assert_matches_sql(answers, serving_sql.ANSWERS_AS_LOGGED, odd_data)
    gazetteer = lookups.get_geocode_lookup(spark, f"{output}/lookups").answers.read()
    assert_matches_sql(gazetteer, places_sql.GAZETTEER, odd_data)


def test_reply_history_excludes_replies_superseded_before_request(spark, output):
    history = fresh_lookups.ReplyHistory.of(
        lookups.get_geocode_lookup(spark, output), f"{output}/old"
    )
    schema = "address_key string, lat double, lng double, body string, reply_id bigint"
    for batch_id, days in enumerate([(1, 3), (9,), (20,), (5,)]):
        reply_rows = [
            ("pier", 1.0, 2.0, None, day, datetime(2024, 3, day)) for day in days
        ]
        parsed_df = spark.createDataFrame(
            reply_rows, f"{schema}, fetched_at timestamp_ntz"
        )
        history.learn(parsed_df, batch_id)

    def get_reply_ids(*days: int) -> set[int]:
        request_rows = [(datetime(2024, 3, day),) for day in days]
        requests = spark.createDataFrame(request_rows, "logged_at timestamp_ntz")
        return {row.reply_id for row in history.replies_for(requests).collect()}

    assert get_reply_ids(21) == get_reply_ids() == {20}
    # The March 5 reply arrived last, so it is recorded as superseded by the March 20 reply.
    assert get_reply_ids(10, 25) == {5, 9, 20}
    assert get_reply_ids(6) == {3, 5, 9, 20}
    assert get_reply_ids(2) == {1, 3, 5, 9, 20}
