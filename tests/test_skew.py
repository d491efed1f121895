"""Tests comparing skew-handling operators with brute-force results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cabclock.operators import replies, resolution, traffic
from cabclock.operators.joins import anti_join_large_table, lookup_join
from cabclock.operators.quantiles import exact_quantiles
from cabclock.operators.running import RunningAggregate, with_running_aggregates
from cabclock.operators.splits import with_content_ids
from cabclock.plans import history_sql, places_sql
from cabclock.sources.inputs import read_table
from cabclock.sources.scratch import materialize
from tests.helpers import assert_matches_sql, assert_rows_equal, get_query_plan

QUANTILES = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}


@pytest.fixture(scope="module")
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 1000 END AS key"
    return materialize(spark.range(12_000).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def lookup_table(spark):
    return materialize(spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS found"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    skewed_rows, lookup_table, nothing_is_small, how
):
    joined_df = lookup_join(skewed_rows, lookup_table, ["key"], "id", how)
    expected_df = skewed_rows.join(lookup_table, "key", how)
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_salting_spreads_hot_keys_across_partitions(
    spark, skewed_rows, lookup_table, nothing_is_small
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(skewed_rows, lookup_table, ["key"], "id")
        rows = joined_df.select("key", spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for hot_key in (0, None):
        assert len({partition_id for key, partition_id in rows if key == hot_key}) > 1
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 3
    )


def test_small_lookup_table_is_broadcast_without_shuffle(skewed_rows, lookup_table):
    plan = get_query_plan(lookup_join(skewed_rows, lookup_table, ["key"], "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_table_is_prefiltered_by_semi_join_for_small_input(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10kB")
    lookup_df = materialize(
        session.range(0, 40_000, 2).selectExpr("id AS key", "-id AS found")
    )
    df = session.range(20).selectExpr("id", "nullif(id % 7, 3) AS key")
    joined_df = lookup_join(df, lookup_df, ["key"], "id", how)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


def test_large_compressible_group_is_not_collected_or_broadcast(spark):
    constant_df = materialize(
        spark.range(20_000_000).selectExpr("0L AS key", "1D AS x")
    )
    median_df = exact_quantiles(constant_df, ["key"], "x", {"median": 0.5})
    assert median_df.collect() == [(0, 20_000_000, 1.0)]
    assert "LeftAnti" in get_query_plan(median_df)
    joined_df = lookup_join(constant_df, constant_df.toDF("key", "found"), ["key"], "x")
    assert "SortMergeJoin [key" in get_query_plan(joined_df, "simple")


def test_duplicate_rows_get_unique_ids_regardless_of_partitioning(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id % 400) AS x")
    rows_with_ids = with_content_ids(df).collect()
    assert len({row.trip_id for row in rows_with_ids}) == 900
    assert_rows_equal([row[1:] for row in rows_with_ids], df)
    assert_rows_equal(with_content_ids(df.repartition(5), group_limit=7), rows_with_ids)


def test_anti_join_returns_unmatched_rows(spark):
    assert_rows_equal(
        anti_join_large_table(spark.range(98, 102), spark.range(100), ["id"]),
        [(100,), (101,)],
    )


def _generate_value_groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "wide": [
            rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(501)
        ],
        "narrow": [1 + rng.randrange(2000) * 2.0**-52 for _ in range(800)]
        + [1.01, 1e9],
        "tied": [0.0] * 300 + [-0.0] * 50 + [7.5] * 350,
        "single": [4.0],
        "pair": [1.0, 2.0],
    }


@pytest.mark.parametrize("group_limit", [20, 10_000], ids=["narrowed", "sorted"])
def test_quantiles_are_exact(spark, group_limit):
    groups = _generate_value_groups()
    df = spark.createDataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    result_df = exact_quantiles(
        df, ["name"], "x", QUANTILES, [F.max("x").alias("top")], group_limit
    )
    assert {name: stats for name, *stats in result_df.collect()} == {
        name: pytest.approx(
            [len(values), max(values), *np.quantile(values, list(QUANTILES.values()))],
            rel=4e-16,
            abs=0,
        )
        for name, values in groups.items()
    }


def test_global_quantiles_avoid_collect_list(spark):
    df = spark.range(1001).selectExpr("double(id) AS x")
    result_df = exact_quantiles(df, [], "x", QUANTILES)
    assert result_df.collect() == [(1001, 0, 500, 900, 1000)]
    assert "collect_list" not in get_query_plan(result_df)
    assert exact_quantiles(df.limit(0), [], "x", {"median": 0.5}).collect() == [
        (0, None)
    ]


@pytest.mark.parametrize("group_limit", [50, 10_000], ids=["sliced", "whole"])
def test_running_aggregates_ascending_and_descending(spark, group_limit):
    rng = random.Random(4)
    rows = [
        (
            rng.choice((0, 1, n % 40)),
            rng.choice((5, n % 17)),
            n,
            *[rng.randint(-9, 9)] * 2,
        )
        for n in range(900)
    ]
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    expected = [
        (*row[:3], sum(r[3] for r in group[: i + 1]), max(r[4] for r in group[i:]))
        for group in groups.values()
        for i, row in enumerate(group)
    ]
    df = spark.createDataFrame(
        rows, "key int, time int, id int, so_far int, to_come int"
    )
    aggregates = [
        RunningAggregate("so_far"),
        RunningAggregate("to_come", F.max, descending=True),
    ]
    assert_rows_equal(
        with_running_aggregates(df, ["key"], ["time", "id"], aggregates, group_limit),
        expected,
    )


def test_recent_traffic_with_skewed_hours(spark, odd_data):
    result_df = traffic.recent_traffic(
        read_table(spark, odd_data, "trips"), group_limit=20
    )
    assert "_slice" in get_query_plan(result_df)
    assert_matches_sql(result_df, history_sql.RECENT_TRAFFIC, odd_data)


def test_locations_as_of_with_skewed_addresses(spark, odd_data):
    requests = read_table(spark, odd_data, "trip_requests")
    locations = replies.read_locations(read_table(spark, odd_data, "geocode_replies"))
    result_df = resolution.locations_as_of(requests, locations, group_limit=40)
    assert "_slice" in get_query_plan(result_df)
    assert_matches_sql(result_df, places_sql.LOCATIONS_AS_OF_REQUEST, odd_data)
