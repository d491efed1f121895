"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from cabclock.operators import csv_lines, quality, replies
from cabclock.plans import cleaning, evaluation, serving
from cabclock.sources.inputs import read_table
from tests.helpers import get_query_plan

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(cleaning.hash_split_trim(spark, small_data))
    assert "ReadSchema: struct<trip_id:bigint,min_duration:double>" in plan
    assert "GreaterThan(min_duration,0.0)" in plan
    assert "Exchange" not in plan


def test_worst_predictions_applies_group_limit_before_shuffle(spark, small_data):
    plan = get_query_plan(evaluation.worst_predictions(spark, small_data), "simple")
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_filter_does_not_duplicate_json_parsing(spark, small_data):
    locations = replies.read_locations(read_table(spark, small_data, "geocode_replies"))
    assert (
        get_query_plan(locations.filter(replies.has_location())).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.departure_candidates,
        serving.advise_departure_no_wrap,
        serving.advice_savings_by_hour,
        serving.compare_model_answers,
        serving.explain_eta,
        evaluation.evaluate_saved_models,
        evaluation.error_by_segment,
        evaluation.hourly_partial_dependence,
        evaluation.permutation_importance,
    ],
)
def test_prediction_udfs_share_one_arrow_eval_node(spark, small_data, query):
    plan = get_query_plan(query(spark, small_data), "simple")
    assert plan.count("ArrowEvalPython") == 1
    udf_expr_ids = re.findall(r"forest_mean\(.*?\)#(\d+)", plan)
    assert len(udf_expr_ids) == len(set(udf_expr_ids)) > 0


@pytest.mark.parametrize(
    ("table", "step"),
    [
        (
            "trip_csv_lines",
            lambda lines: csv_lines.select_valid_trips(
                csv_lines.parse_trip_lines(lines)
            ),
        ),
        (
            "trip_csv_lines",
            lambda lines: csv_lines.select_invalid_lines(
                csv_lines.parse_trip_lines(lines)
            ),
        ),
        ("geocode_replies", replies.read_locations),
        ("geocode_replies", replies.all_results),
        ("trips", quality.violations),
    ],
    ids=["good lines", "bad lines", "locations", "all results", "violations"],
)
def test_generated_methods_stay_below_jit_size_limit(spark, small_data, table, step):
    plan = get_query_plan(step(read_table(spark, small_data, table)), "codegen")
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))
    assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT
