"""Tests for model training: holdout accuracy, save/load round trips and data leakage."""

import math
from functools import partial
from itertools import chain, count
from statistics import correlation, fmean, pstdev
from types import SimpleNamespace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from cabclock.jobs import search, train
from cabclock.models import experiments
from cabclock.models.fitting import fit_forest, rmse
from cabclock.models.insight import feature_importances
from cabclock.models.store import load_metrics, load_ml_pipeline, load_model, save_model
from cabclock.models.tuning import PARAM_GRID, GridPoint, validate_grid
from cabclock.operators.splits import filter_split, random_split
from cabclock.plans import inputs, loading_sql, training
from cabclock.plans.inputs_sql import HASH_BUCKET, LABELLED_CTE, all_finite
from cabclock.schemas import FEATURES, LABEL, MEASURE_COLUMNS
from cabclock.sources.scratch import materialize
from tests.helpers import assert_rows_equal, run_duckdb_query


@pytest.fixture(scope="module")
def labelled(spark, small_data):
    return materialize(inputs.load_labelled_trips(spark, small_data))


def _rmse(rows) -> float:
    return math.sqrt(fmean((row[LABEL] - row.prediction) ** 2 for row in rows))


def _max_abs_diff(df, left_col: str, right_col: str) -> float:
    return df.selectExpr(f"max(abs({left_col} - {right_col}))").first()[0]


def _trimmed_count(data_dir: str, condition: str) -> int:
    sql = f"""WITH {LABELLED_CTE} SELECT 1 FROM labelled WHERE {condition}
        QUALIFY abs(min_duration - avg(min_duration) OVER ()) < 10 * stddev(min_duration) OVER ()"""
    return len(run_duckdb_query(sql, data_dir))


def _with_corrupted_labels(labelled, trip_ids):
    corrupted_label = when(col("trip_id").isin(list(trip_ids)), 50.0).otherwise(
        col(LABEL)
    )
    return labelled.withColumn(LABEL, corrupted_label)


def test_training_job_saves_best_grid_model(spark, small_data, output):
    input_dir = inputs.stage_trip_files(spark, small_data)
    report = sorted(
        train.train_from_files(spark, input_dir, output, in_parts=True).collect()
    )
    assert [row.feature for row in report] == list(FEATURES)
    assert sum(row.importance for row in report) == pytest.approx(1)
    by_rank = sorted(report, key=lambda row: (-row.importance, row.feature_idx))
    assert [row.importance_rank for row in by_rank] == list(range(1, 11))

    result = report[0]
    metrics = load_metrics(spark, output)
    clean_trips_sql = f"""FROM ({loading_sql.VALID_CSV_TRIPS})
                 WHERE min_duration > 0 AND {all_finite(MEASURE_COLUMNS)}"""
    assert result.clean_rows == len(run_duckdb_query(clean_trips_sql, small_data))
    assert result.train_rows + result.test_rows <= result.clean_rows
    assert result.test_rmse < result.baseline_rmse
    assert result.error_factor == pytest.approx(math.exp(result.test_rmse))
    points = [tuple(point.values()) for point in metrics["grid"]]
    assert [point[1:] for point in points] == list(PARAM_GRID)
    assert min(points)[1:] == (result.num_trees, result.max_depth)
    nodes = load_model(spark, output).nodes
    num_trees, max_node_no = nodes.agg(
        count_distinct("tree_no"), F.max("node_no")
    ).first()
    assert (
        num_trees == result.num_trees
        and max_node_no.bit_length() - 1 <= result.max_depth
    )


def _sessions_with_different_file_splits(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.files.maxPartitionBytes", "40kB")
    other_session.conf.set("spark.sql.files.openCostInBytes", "1kB")
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    return spark, other_session


def test_training_is_deterministic_across_file_splits(spark, medium_data, output):
    input_dir = inputs.stage_trip_files(spark, medium_data)
    first, second = (
        train.train_from_files(
            session, input_dir, output, in_parts=True, grid=[(3, 4)]
        ).collect()
        for session in _sessions_with_different_file_splits(spark)
    )
    assert_rows_equal(first, second)
    invalid_lines = run_duckdb_query(loading_sql.INVALID_CSV_LINES, medium_data)
    assert load_metrics(spark, output)["rejected_lines"] == len(invalid_lines)


def test_predictions_are_independent_of_partitioning(spark, medium_data):
    default_session, other_session = _sessions_with_different_file_splits(spark)
    shuffled = inputs.load_labelled_trips(other_session, medium_data).repartition(5)
    expected = training.forest_predictions(default_session, medium_data)
    assert_rows_equal(experiments.holdout_predictions(shuffled), expected)
    forests = (
        fit_forest(trips, 3, 4, partitions=3)
        for trips in (shuffled, shuffled.coalesce(1))
    )
    assert_rows_equal(*(forest.nodes() for forest in forests))


def _with_row_counter(df):
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_scanned


def test_fit_forest_scans_source_once_for_all_subforests(labelled):
    source_df, rows_scanned = _with_row_counter(labelled)
    assert len(fit_forest(source_df, 60, 2).groves) > 2
    assert rows_scanned.value == labelled.count()


def test_backtest_scans_source_once_for_all_months(labelled):
    source_df, rows_scanned = _with_row_counter(labelled)
    assert experiments.monthly_backtest(source_df).count() >= 4
    assert rows_scanned.value == labelled.count()


def test_pruned_forest_rmse_approximates_separately_fitted_forest(spark, medium_data):
    split_df = materialize(
        random_split(inputs.load_labelled_trips(spark, medium_data), 0.2)
    )
    train_df = filter_split(split_df, "train")
    validation_df = filter_split(split_df, "test")
    *pruned_points, _ = validate_grid(
        train_df, validation_df, [(20, 2), (20, 5), (30, 7)]
    )
    for point in pruned_points:
        separate_forest = fit_forest(train_df, point.num_trees, point.max_depth)
        expected_rmse = separate_forest.predict(validation_df).agg(rmse()).first()[0]
        assert point.validation_rmse == pytest.approx(expected_rmse, rel=0.02)


def test_grid_metrics_flag_only_lowest_rmse_as_best(spark, small_data, labelled):
    report = training.grid_metrics(spark, small_data).collect()
    assert [(row.num_trees, row.max_depth) for row in report] == list(PARAM_GRID)
    assert [row for row in report if row.is_best] == [
        min(report, key=lambda r: r.validation_rmse)
    ]
    assert all(row.validation_rmse < row.baseline_rmse for row in report)
    assert report[0].fit_rows + report[0].validation_rows == labelled.count()


def test_forest_with_multiple_subforests_round_trips_in_both_formats(
    spark, labelled, output
):
    fitted = fit_forest(labelled, num_trees=30, max_depth=3)
    assert len({subforest.getNumTrees for subforest in fitted.groves}) == 2
    save_model(fit_forest(labelled, 1, 1).nodes(), f"{output}/own")
    save_model(fitted.nodes(), f"{output}/own")
    fitted.pipeline().save(f"{output}/spark_ml")
    scored = fitted.pipeline().transform(fitted.predict(labelled, "fitted"))
    scored = load_model(spark, f"{output}/own").predict(scored, "own")
    scored = materialize(
        load_ml_pipeline(spark, f"{output}/spark_ml").predict(scored, "imported")
    )
    for column in ("prediction", "own", "imported"):
        assert _max_abs_diff(scored, column, "fitted") < 1e-12


def test_imported_spark_ml_model_preserves_predictions_and_importances(
    spark, labelled, output
):
    features = ["hour_of_day", "trip_distance", "lat_dist"]
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestRegressor(labelCol=LABEL, numTrees=5),
    ]
    original = Pipeline(stages=stages).fit(labelled)
    original.save(output)
    forest = load_ml_pipeline(spark, output)
    scored = forest.predict(original.transform(labelled), "imported")
    assert _max_abs_diff(scored, "imported", "prediction") < 1e-12
    report = feature_importances(forest.nodes, features)
    importances = [row.importance for row in sorted(report.collect())]
    assert importances == pytest.approx(list(original.stages[1].featureImportances))


@pytest.mark.parametrize(
    "query", [training.train_then_serve, training.serve_spark_ml_model]
)
def test_reloaded_model_predictions_match_fitted_model(spark, small_data, query):
    predictions = query(spark, small_data)
    reloaded_col, fitted_col = (
        name for name in predictions.columns if "prediction" in name
    )
    requests = inputs.load_answerable_requests(spark, small_data)
    miles_by_request = dict(requests.select("request_id", "driving_miles").collect())
    rows = predictions.collect()
    assert sorted(row.request_id for row in rows) == sorted(miles_by_request)
    for row in rows:
        assert row[reloaded_col] == pytest.approx(row[fitted_col], rel=1e-12)
        assert row.eta_minutes == math.ceil(math.exp(row.prediction))
    pairs = ((miles_by_request[row.request_id], row.prediction) for row in rows)
    assert correlation(*zip(*pairs), method="ranked") > 0.5


def test_holdout_labels_do_not_leak_into_predictions(spark, small_data):
    rows = training.forest_predictions(spark, small_data).collect()
    test = [row for row in rows if row.side == "test"]
    assert _rmse(test) < pstdev(row[LABEL] for row in test)
    trips = inputs.load_labelled_trips(spark, small_data)
    rerun = experiments.holdout_predictions(
        _with_corrupted_labels(trips, (r.trip_id for r in test))
    )
    predictions = dict(rerun.select("trip_id", "prediction").collect())
    assert predictions == pytest.approx({row.trip_id: row.prediction for row in rows})


def test_out_of_fold_predictions_ignore_own_fold_labels(spark, small_data):
    rows = training.kfold_predictions(spark, small_data).collect()
    assert {row.fold for row in rows} == set(range(5))
    assert _rmse(rows) < pstdev(row[LABEL] for row in rows)
    in_fold = {row.trip_id: row.prediction for row in rows if row.fold == 2}
    trips = _with_corrupted_labels(
        inputs.load_labelled_trips(spark, small_data), in_fold
    )
    rerun = experiments.out_of_fold_predictions(trips).filter("fold = 2")
    assert dict(rerun.select("trip_id", "prediction").collect()) == pytest.approx(
        in_fold
    )


def test_minute_feature_has_lower_importance_than_distance(spark, small_data):
    report_df = training.minute_feature_trial(spark, small_data)
    by_feature = {row.feature: row for row in report_df.collect()}
    assert set(by_feature) == {*FEATURES, "minute_of_hour"}
    minute_row = by_feature["minute_of_hour"]
    assert minute_row.importance < by_feature["trip_distance"].importance
    assert max(minute_row.rmse_with, minute_row.rmse_without) < minute_row.baseline_rmse


def test_backtest_trains_only_on_earlier_months(spark, small_data):
    report = training.monthly_backtest(spark, small_data).collect()
    assert len(report) >= 4
    for row in report:
        assert row.train_rows == _trimmed_count(
            small_data, f"pickup_datetime < '{row.test_month}'"
        )
    assert (
        sum(
            row.test_rows * (row.baseline_rmse**2 - row.forest_rmse**2)
            for row in report
        )
        > 0
    )


def test_regressors_are_compared_on_same_hash_split(spark, small_data):
    report = training.compare_regressors(spark, small_data).collect()
    assert {row.learner for row in report} == {
        "single_tree",
        "random_forest",
        "boosted_trees",
    }
    assert {row.train_rows for row in report} == {
        _trimmed_count(small_data, f"{HASH_BUCKET} < 9")
    }
    (best,) = (row for row in report if row.is_best)
    assert best.test_rmse == min(row.test_rmse for row in report) < best.baseline_rmse


def test_more_training_data_lowers_rmse(spark, small_data):
    curve = sorted(training.learning_curve(spark, small_data).collect())
    total = _trimmed_count(small_data, f"{HASH_BUCKET} < 9")
    sizes = [total * row.train_percent / 100 for row in curve]
    assert [row.train_rows for row in curve] == pytest.approx(
        sizes, abs=2.5 * math.sqrt(total)
    )
    assert curve[-1].train_rows == total
    assert curve[-1].test_rmse < min(curve[0].test_rmse, curve[-1].baseline_rmse)


def test_search_stops_at_time_budget_and_resumes(spark, small_data, output):
    candidates = [search.Hyperparameters(depth, 5, 8, 32) for depth in (0, 1, 3, 4)]
    search_space = {
        "candidates": candidates,
        "rungs": (2, 6, 18),
        "grid": [(3, 1), (3, 2)],
    }
    run = partial(
        search.search_settings, inputs.trips(spark, small_data), output, **search_space
    )
    stopped = run(1e-6).collect()
    assert sorted(row[:2] for row in stopped) == [
        (2, 0),
        (2, 1),
        (2, 3),
        *search_space["grid"],
    ]
    finished = run(math.inf).collect()
    assert {row[:-1] for row in stopped} < {row[:-1] for row in finished}
    trials = sorted(row[:2] for row in finished if row.min_leaf_rows == 5)
    assert trials[:6] == [(2, 0), (2, 1), (2, 3), (2, 4), (6, 3), (6, 4)]
    assert {trees for trees, _ in trials[6:]} == {18}
    (best,) = (row for row in finished if row.is_best)
    assert best.validation_rmse == min(row.validation_rmse for row in finished)


def test_default_search_uses_time_budget_to_explore_beyond_grid(
    spark, small_data, output, monkeypatch
):
    # Stub the RMSE to favour large forests, and mock the clock so each trial batch takes 1 second.
    points = [
        GridPoint(1 / (trees * depth), trees, depth) for trees, depth in PARAM_GRID
    ]
    monkeypatch.setattr(search, "validate_grid", lambda *_: points)
    monkeypatch.setattr(
        search, "_validate", lambda _, __, n, params: 1 / (n * params.max_depth)
    )
    monkeypatch.setattr(search, "time", SimpleNamespace(monotonic=count().__next__))
    trips = inputs.trips(spark, small_data)
    first, second = (
        search.search_settings(trips, output, s).collect() for s in (9.5, 14.5)
    )
    assert (len(first), len(second)) == (len(PARAM_GRID) + 30, len(PARAM_GRID) + 45)
    assert {row[:2] for row in first} >= set(PARAM_GRID)
    (best,) = (row for row in second if row.is_best)
    assert best.num_trees > 100 and best.max_depth > 15


def test_grid_time_does_not_count_against_search_budget(
    spark, small_data, output, monkeypatch
):
    # Stub the RMSE, and mock the clock so the grid takes 900 seconds and each trial batch 1 second.
    points = [GridPoint(1.0, trees, depth) for trees, depth in PARAM_GRID]
    monkeypatch.setattr(search, "validate_grid", lambda *_: points)
    monkeypatch.setattr(search, "_validate", lambda *_: 0.5)
    monkeypatch.setattr(
        search, "time", SimpleNamespace(monotonic=chain([0], count(900)).__next__)
    )
    trips = inputs.trips(spark, small_data)
    first, resumed = (
        search.search_settings(trips, output, 1.5).collect() for _ in range(2)
    )
    assert len(first) == len(PARAM_GRID) + 6
    assert sum(row.seconds for row in first) == pytest.approx(902)
    assert_rows_equal(resumed, first)


def test_total_promotion_time_in_batch_fits_remaining_budget():
    # Fake trial results: three of nine qualify for promotion, at an estimated 40 seconds each.
    candidates = [search.Hyperparameters(depth) for depth in range(1, 10)]
    completed = {
        (10, c): search._TrialResult(1 / c.max_depth, 10.0) for c in candidates
    }
    scheduled = list(
        search._schedule_trials(completed, candidates, (10, 40), seconds_left=100)
    )
    assert scheduled == [
        (40, search.Hyperparameters(9)),
        (40, search.Hyperparameters(8)),
    ]
