"""Tests that queries match their reference SQL on empty input tables."""

import pyarrow.parquet as pq
import pytest

from cabclock.plans import cleaning, evaluation, history, loading, serving
from cabclock.schemas import TABLE_SCHEMAS
from tests.helpers import assert_matches_sql, read_arrow_table
from tests.stated_queries import REFERENCE_SQL


@pytest.fixture(scope="module")
def only_models(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = read_arrow_table(small_data, name)
        pq.write_table(
            table if name == "forest_nodes" else table[:0], data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.trip_column_profile,
        cleaning.repeated_outlier_trim,
        evaluation.baseline_errors,
        history.feature_correlations,
        history.feature_drift,
        history.stream_duration_stats,
        loading.ingest_trip_csv,
        loading.load_csv_inferred,
        serving.advice_outcomes,
        serving.advise_departure,
        serving.stream_fresh_lookups,
    ],
)
def test_query_over_empty_tables(spark, only_models, query):
    assert_matches_sql(query(spark, only_models), REFERENCE_SQL[query], only_models)
