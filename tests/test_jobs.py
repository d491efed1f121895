"""Tests for batch job outputs, idempotency and recovery from interruption."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from cabclock.jobs import history, ingest, lookups, serve
from cabclock.operators import csv_lines, meters
from cabclock.plans import inputs, loading_sql, places_sql
from cabclock.schemas import TRIPS_SCHEMA
from cabclock.sources import filesystem
from cabclock.sources.inputs import read_table
from cabclock.sources.tables import Table, open_table
from cabclock.sources.trip_files import (
    HEADER,
    read_trip_lines,
    read_trips_by_header,
    write_trips_csv,
)
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.odd_tables import VALID_CSV_LINE

VALID_TRIP = (
    *(7, datetime(2024, 2, 29, 23, 59, 59), 1, 2),
    *(-73.9, 40.7, -73.8, 40.6, 3, 23, 2.5, 10.0, 2.302585),
)


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, VALID_CSV_LINE, "", '"open', HEADER, VALID_CSV_LINE])
    )
    (tmp_path / "b.csv").write_bytes(
        f"{HEADER}\r\n{VALID_CSV_LINE}\r\n1,2\r\n".encode()
    )
    (tmp_path / "notes.txt").write_text("not\na trip")
    for _ in range(2):
        result = ingest.ingest_trip_files(spark, f"{tmp_path}/*.csv", output)
    assert_rows_equal(
        result.trips.read(),
        [(name, *VALID_TRIP) for name in ("a.csv", "a.csv", "b.csv")],
    )
    assert_rows_equal(
        result.quarantine.read(),
        [
            ("a.csv", '"open', "bad_quotes", None),
            ("a.csv", HEADER, "bad_value", "trip_id"),
            ("b.csv", "1,2", "field_count", None),
        ],
    )


def test_header_is_skipped_once_per_file_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    line_counts = {"long.csv": 1500, "a.csv": 7, "b.csv": 1, "c.csv": 9}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("\n".join(["\t", *map(str, range(1, count))]))
    expected = [
        (name, str(number))
        for name, count in line_counts.items()
        for number in range(1, count)
    ]
    assert_rows_equal(read_trip_lines(session, str(tmp_path)), expected)


def test_files_without_a_schema_are_loaded_with_inferred_types(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    header = 'id,"say ""hi"", a.b",,ID,seen'
    (tmp_path / "a[1].csv").write_text(
        f'{header}\n1,"x""y",,2,2024-03-10 02:30:00\n\t\n'
    )
    repeated_header = header.replace("id", '"id"')
    (tmp_path / "b.csv").write_text(
        f'ignored\n{repeated_header}\n"{2**31}",7,,-.5,\n"open\n'
    )
    for _ in range(2):
        report = ingest.load_with_inferred_schema(spark, f"{tmp_path}/*.csv", output)
    assert_rows_equal(
        report,
        [
            (1, "id", "bigint", 0, 1.0, 2.0**31, 2, 2),
            (2, 'say "hi", a.b', "string", 0, None, None, 2, 2),
            (3, None, "string", 2, None, None, 2, 2),
            (4, "ID", "double", 0, -0.5, 2.0, 2, 2),
            (5, "seen", "timestamp", 1, None, None, 2, 2),
        ],
    )
    loaded_df = Table(spark, f"{output}/rows").read()
    assert loaded_df.columns == ["id", 'say "hi", a.b', "column_3", "ID_4", "seen"]
    first_row = (1, 'x"y', None, 2.0, datetime(2024, 3, 10, 2, 30))
    assert_rows_equal(loaded_df, [first_row, (2**31, "7", None, -0.5, None)])
    quarantine_df = Table(spark, f"{output}/quarantine").read()
    assert_rows_equal(
        quarantine_df,
        [("a[1].csv", "\t", "field_count"), ("b.csv", '"open', "bad_quotes")],
    )

    (tmp_path / "a[1].csv").write_text('"badly quoted\n1\n')
    assert ingest.load_with_inferred_schema(
        spark, f"{tmp_path}/*.csv", output
    ).isEmpty()
    assert Table(spark, f"{output}/rows").read().isEmpty()


def test_column_types_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'min_duration,vendor,hour_of_day\n12,"A, ""B""",7\nn/a,007,\n'
    )
    trips = read_trips_by_header(spark, str(tmp_path))
    assert_rows_equal(trips, [(12.0, 'A, "B"', 7), (None, "007", None)])


def test_prepared_files_round_trip_through_training_reader(spark, small_data, output):
    records = read_table(spark, small_data, "meter_records")
    history.prepare_trip_files(records.withColumn("trip_id", -col("trip_id")), output)
    time_cols = ("pickup_datetime", "dropoff_datetime")
    subsecond_df = records.withColumns(
        {c: expr(f"{c} + INTERVAL 0.25 SECOND") for c in time_cols}
    )
    result_df = history.prepare_trip_files(subsecond_df, output)
    parsed_df = csv_lines.parse_trip_lines(read_trip_lines(spark, f"{output}/trips"))
    stored_rows = csv_lines.select_valid_trips(parsed_df).drop("file_name").collect()
    assert set(stored_rows) == set(
        meters.prepare_metered_trips(records).drop("revision").collect()
    )
    assert_rows_equal(result_df, stored_rows)
    untimed_count = Table(spark, f"{output}/untimed").read().count()
    assert (
        0
        < untimed_count
        == records.select("trip_id").distinct().count() - len(stored_rows)
    )


def test_glob_matches_prepared_directories_and_plain_files(spark, tmp_path):
    trips = spark.createDataFrame([VALID_TRIP], TRIPS_SCHEMA)
    for month in ("march", "march", "april"):
        write_trips_csv(trips, f"{tmp_path}/{month}")
    (tmp_path / "may.csv").write_text(f"{HEADER}\n{VALID_CSV_LINE}")
    lines = read_trip_lines(spark, f"{tmp_path}/*")
    assert lines.select("line_text").collect() == [(VALID_CSV_LINE,)] * 3


def test_history_merge_is_order_independent_and_idempotent(spark, small_data, output):
    records = read_table(spark, small_data, "meter_records")
    history.overwrite_history(inputs.trips(spark, small_data), output)
    history.merge_meter_records(records.filter("trip_id % 2 = 0"), output)
    merged_df = history.merge_meter_records(records, output)
    assert_matches_sql(
        merged_df.drop("revision"), loading_sql.MERGED_HISTORY, small_data
    )

    versions = history.get_history_table(spark, output).folder.current()
    stale_records = meters.get_latest_revisions(records).withColumns(
        {"revision": col("revision") - 1, "trip_distance": lit(99.0)}
    )
    for late_records in (records, stale_records):
        history.merge_meter_records(late_records, output)
    assert history.get_history_table(spark, output).folder.current() == versions


def test_interrupted_merge_leaves_history_unchanged(
    spark, odd_data, output, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    trips = inputs.trips(spark, odd_data)
    records = read_table(spark, odd_data, "meter_records")
    history.overwrite_history(trips, output)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "write_text", raise_interrupt)
        history.merge_meter_records(records, output)
    stored_df = history.get_history_table(spark, output).read().select(trips.columns)
    assert_rows_equal(stored_df, meters.nullify_non_finite(trips))
    merged_df = history.merge_meter_records(records, output).drop("revision")
    assert_matches_sql(merged_df, loading_sql.MERGED_HISTORY, odd_data)


@pytest.mark.parametrize(
    ("service", "update", "sql"),
    [
        ("geocode", lookups.update_gazetteer, places_sql.GAZETTEER),
        ("distance", lookups.update_route_distances, places_sql.ROUTE_DISTANCES),
    ],
    ids=["gazetteer", "route distances"],
)
def test_merges_out_of_order_and_overlapping_replies(
    spark, odd_data, output, service, update, sql
):
    replies = read_table(spark, odd_data, f"{service}_replies")
    for predicate in ("reply_id >= 30", "reply_id < 50", "reply_id % 3 = 0"):
        lookup_df = update(replies.filter(predicate), output)
    assert_matches_sql(lookup_df, sql, odd_data)
    written_paths = set(Path(output).rglob("*"))
    update(replies, output)
    assert set(Path(output).rglob("*")) == written_paths
    unusable_df = open_table(spark, f"{output}/unusable_{service}_replies").read()
    unusable_ids = [row.reply_id for row in unusable_df.collect()]
    assert len(unusable_ids) == len(set(unusable_ids))
    assert set(unusable_ids) >= {
        row.reply_id for row in replies.filter("body IS NULL").collect()
    }
    assert set(unusable_ids).isdisjoint(row.reply_id for row in lookup_df.collect())


def test_missing_lookups_are_computed_from_stored_tables(spark, odd_data, output):
    lookups.update_gazetteer(read_table(spark, odd_data, "geocode_replies"), output)
    lookups.update_route_distances(
        read_table(spark, odd_data, "distance_replies"), output
    )
    stored_lookups = lookups.load_lookups(spark, output)
    serve.publish_missing_lookups(
        inputs.load_requests(spark, odd_data), stored_lookups, output
    )
    for name, sql in (
        ("unresolved", places_sql.LOOKUP_STATES),
        ("addresses", places_sql.GEOCODE_WORKLIST),
        ("routes", places_sql.DISTANCE_WORKLIST),
    ):
        assert_matches_sql(Table(spark, f"{output}/{name}").read(), sql, odd_data)
    assert all(
        "/gazetteer/" in file
        for file in stored_lookups.answered().at_rest().places.inputFiles()
    )


def test_requests_are_split_into_advice_and_unresolved_and_rerun_overwrites_both(
    spark, odd_data, output
):
    requests = inputs.load_requests(spark, odd_data)
    lookup_tables = inputs.lookups(spark, odd_data)
    model = inputs.load_saved_model(spark, odd_data)
    for batch_df in (requests, requests.filter("request_id < 100")):
        serve.advise_departures(batch_df, lookup_tables, model, output)
    advice_df, unresolved_df = (
        Table(spark, f"{output}/{name}").read().select("request_id")
        for name in ("advice", "unresolved")
    )
    assert_rows_equal(advice_df.union(unresolved_df), spark.range(100))
