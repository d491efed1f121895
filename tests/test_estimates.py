"""Tests comparing sketch estimates, clusters and shortest paths with exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from cabclock.operators.clusters import cluster_pickups
from cabclock.operators.zone_paths import find_shortest_paths
from cabclock.plans import demand, history
from cabclock.plans.inputs_sql import REQUESTS_CTE, TIMED_CTE
from tests.helpers import assert_rows_equal, create_df, run_duckdb_query


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data):
    sql = f"""WITH {TIMED_CTE} SELECT pickup_zone_id, list(min_duration ORDER BY min_duration)
              FROM timed WHERE pickup_zone_id IS NOT NULL GROUP BY ALL"""
    durations_by_zone = dict(run_duckdb_query(sql, data))
    report = history.approx_duration_quantiles(spark, data).collect()
    assert sorted(row.pickup_zone_id for row in report) == sorted(durations_by_zone)
    for zone, count, minimum, maximum, *estimates in report:
        durations = durations_by_zone[zone]
        assert (count, minimum, maximum) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= quantile * count
                <= max_rank + (0.001 * count + 1)
            )


def test_approx_distinct_lookups_are_within_five_percent(spark, data):
    sql = f"""WITH {REQUESTS_CTE} SELECT requested_at::DATE, list([origin_key, destination_key]) FROM asked
              WHERE origin_key IS NOT NULL AND destination_key IS NOT NULL GROUP BY 1 ORDER BY 1"""
    report = sorted(demand.approx_distinct_lookups(spark, data).collect())
    all_addresses, all_routes = set(), set()
    for (day, requests), row in zip(run_duckdb_query(sql, data), report, strict=True):
        addresses = set().union(*requests)
        routes = set(map(tuple, requests))
        all_addresses |= addresses
        all_routes |= routes
        exact_counts = tuple(map(len, (addresses, routes, all_addresses, all_routes)))
        assert row[:2] == (day, len(requests))
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_centroids_are_means_of_nearest_pickups(spark, small_data):
    sql = """SELECT pickup_latitude AS lat, pickup_longitude AS lng FROM trips
             WHERE lat BETWEEN 40.55 AND 40.95 AND lng BETWEEN -74.05 AND -73.75"""
    points = np.array(run_duckdb_query(sql, small_data))
    report = sorted(history.pickup_clusters(spark, small_data).collect())
    centroids = np.array([(row.centre_lat, row.centre_lng) for row in report])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.cluster_no for row in report] == list(range(20))
    for cluster_no, row in enumerate(report):
        in_cluster = squared_distances.argmin(axis=1) == cluster_no
        assert row.trips == in_cluster.sum() > 0
        assert row.squared_error == pytest.approx(
            squared_distances[in_cluster, cluster_no].sum()
        )
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[cluster_no])
            < 0.001
        )
    assert (
        squared_distances.min(axis=1).sum()
        < ((points - points.mean(axis=0)) ** 2).sum() / 5
    )


@pytest.mark.parametrize("latitudes", [[], [40.7], [40.70001, 40.70002, 40.9]])
def test_one_centroid_per_distinct_point_when_fewer_than_k(spark, latitudes):
    trips = (
        {"pickup_latitude": lat, "pickup_longitude": -74.0}
        for lat in [*latitudes * 4, None]
    )
    clusters_df = cluster_pickups(create_df(spark, "trips", trips))
    assert_rows_equal(
        clusters_df.select("centre_lat", "trips"), [(lat, 4) for lat in latitudes]
    )


def test_shortest_paths_prefer_multi_hop_route_to_slower_direct_edge(spark):
    edges_df = spark.createDataFrame(
        [*((zone, zone + 1, 1.0) for zone in range(12)), (0, 12, 50.0)],
        "from_zone_id bigint, to_zone_id bigint, minutes double",
    )
    direct_minutes = {
        (start, end): minutes for start, end, minutes in edges_df.collect()
    }
    expected = [
        (a, b, float(b - a), direct_minutes.get((a, b)))
        for b in range(13)
        for a in range(b)
    ]
    assert_rows_equal(find_shortest_paths(edges_df), expected)
