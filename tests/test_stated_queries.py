"""Tests comparing every query expressible in SQL with its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.helpers import assert_matches_sql, get_query_plan
from tests.stated_queries import REFERENCE_SQL

# Disable broadcast joins for the edge-case data so that it exercises the large-table join paths.
BROADCAST_THRESHOLDS = {"small_data": "10MB", "odd_data": "-1"}


def assert_scalable_plan(df: DataFrame) -> None:
    plan = get_query_plan(df, "simple")
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan


@pytest.fixture(scope="module")
def every_write_is_inspected(spark):
    """Check the plan of every write, since the DataFrame a job returns only scans its output."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write_with_plan_check(df: DataFrame):
        assert_scalable_plan(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(write_with_plan_check))
        yield


@pytest.fixture(scope="module", params=BROADCAST_THRESHOLDS)
def checked(request, spark, every_write_is_inspected):
    """Validate the selected queries concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLDS[request.param]
    )

    def validate_query(query):
        result_df = query(session, data_dir)
        assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
        return result_df

    cases = (
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    )
    selected_queries = [
        case["query"] for case in cases if case["checked"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(validate_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_without_cross_joins_or_row_udfs(checked, query):
    assert_scalable_plan(checked[query].result())
