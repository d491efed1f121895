"""Tests for model promotion, in batch jobs and while serving requests."""

from functools import partial

import pytest

from cabclock.jobs.train import retrain_and_promote
from cabclock.models.fitting import fit_forest
from cabclock.models.forest import Forest
from cabclock.models.store import ModelStore, load_metrics
from cabclock.plans import inputs, training
from cabclock.plans.inputs_sql import REVISED_CTE, all_finite
from cabclock.schemas import MEASURE_COLUMNS, METER_RECORDS_SCHEMA, TRIP_REQUESTS_SCHEMA
from cabclock.sources.inputs import read_table, stream_parquet
from cabclock.sources.tables import Table
from cabclock.streaming.refresh import model_comparisons_table, refresh_stream
from cabclock.streaming.serving import answer_stream_from_store
from tests.helpers import create_df, run_duckdb_query, read_arrow_table
from tests.stream_helpers import crash_and_restart, write_stream_input


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    """Return a store whose serving model predicts one minute for every trip."""
    model_store = ModelStore(spark, str(tmp_path / "store"))
    root_node = {"tree_no": 0, "node_no": 1, "node_value": 0.0, "row_count": 1}
    model_store.save("naive", Forest(create_df(spark, "forest_nodes", [root_node])))
    model_store.promote("naive")
    return model_store


def test_models_are_compared_on_unseen_trips(spark, small_data):
    (comparison,) = training.retrain_and_promote(spark, small_data).collect()
    unseen_trips_sql = f"""WITH {REVISED_CTE} FROM revised ANTI JOIN trips USING (trip_id)
                WHERE min_duration > 0 AND {all_finite(MEASURE_COLUMNS)}"""
    assert comparison.fresh_rows == len(run_duckdb_query(unseen_trips_sql, small_data))
    assert comparison.new_rmse < comparison.baseline_rmse
    assert comparison.promoted == (comparison.new_rmse < comparison.live_rmse)


def test_challenger_is_promoted_only_if_it_outperforms_serving_model(
    spark, small_data, store
):
    trips = inputs.trips(spark, small_data)
    records = read_table(spark, small_data, "meter_records")
    empty_comparison = retrain_and_promote(trips, records.limit(0), store, "unproven")
    assert empty_comparison[1:] == (0, None, None, None, False)
    assert store.serving_name() == "naive"

    comparison = retrain_and_promote(trips, records, store, "better")
    assert comparison.promoted and store.serving_name() == "better"
    assert load_metrics(spark, store.model_path("better")) == comparison._asdict()
    store.promote("naive")
    assert store.serving_name() == "naive"


def test_challenger_cannot_overwrite_serving_model(spark, small_data, store):
    trips = inputs.trips(spark, small_data)
    records = read_table(spark, small_data, "meter_records")
    with pytest.raises(ValueError, match="in service"):
        retrain_and_promote(trips, records, store, "naive")


def test_unsaved_model_cannot_be_promoted(store):
    with pytest.raises(FileNotFoundError):
        store.promote("stopped while saving")
    assert store.serving_name() == "naive"


def test_serving_continues_during_retraining_then_switches_to_new_model(
    spark, small_data, store, tmp_path, output, monkeypatch
):
    requests = read_arrow_table(small_data, "trip_requests")
    requests_dir = tmp_path / "requests"
    records = read_arrow_table(small_data, "meter_records")
    meters_dir = tmp_path / "meters"
    write_stream_input(requests[:100], requests_dir)
    request_stream = stream_parquet(spark, str(requests_dir), TRIP_REQUESTS_SCHEMA)
    lookups = inputs.lookups(spark, small_data)
    history = inputs.trips(spark, small_data)
    serving_query = answer_stream_from_store(
        request_stream, lookups, store, output, "100 milliseconds"
    )

    def fit_while_requests_arrive(*args):
        write_stream_input(requests[:200], requests_dir)
        model = fit_forest(*args)
        serving_query.processAllAvailable()
        return model

    monkeypatch.setattr("cabclock.jobs.train.fit_forest", fit_while_requests_arrive)
    try:
        serving_query.processAllAvailable()
        write_stream_input(records[:20], meters_dir)
        meter_stream = stream_parquet(spark, str(meters_dir), METER_RECORDS_SCHEMA)
        start_refresh = partial(
            refresh_stream, meter_stream, history, store, f"{tmp_path}/refresh"
        )
        start_refresh().awaitTermination()
        write_stream_input(records, meters_dir)
        crash_and_restart(start_refresh, "store/serving")
        write_stream_input(records[:20], meters_dir)
        start_refresh().awaitTermination()
        write_stream_input(requests, requests_dir)
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()

    (comparison,) = (
        model_comparisons_table(spark, f"{tmp_path}/refresh").read().collect()
    )
    ids = requests["request_id"].to_pylist()
    expected = dict.fromkeys(ids, comparison.model_name) | dict.fromkeys(
        ids[:200], "naive"
    )
    answers = (
        Table(spark, f"{output}/answers").read().select("request_id", "model_name")
    )
    assert sorted(answers.collect()) == sorted(expected.items())
