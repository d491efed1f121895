"""Tests for departure advice, using a model with a known trip duration for each hour."""

import math
from datetime import datetime

import pytest

from cabclock.models.forest import Forest
from cabclock.operators import advice, resolution
from cabclock.schemas import FEATURES, LOCATION_PAIR_COLUMNS
from tests.helpers import create_df

MINUTES_BY_HOUR = {0: 12, 8: 30, 9: 25, 10: 14, 11: 14, 15: 10}
USUAL_MINUTES = 20


@pytest.fixture(scope="module")
def model(spark) -> Forest:
    """Build a forest of one complete tree with a leaf for each hour from 0 to 31."""
    nodes = []
    for node_no in range(1, 64):
        hour_span = 64 >> node_no.bit_length()
        first_hour = node_no * hour_span - 32
        nodes.append(
            {
                "tree_no": 0,
                "node_no": node_no,
                "feature_idx": FEATURES.index("hour_of_day"),
                "threshold": first_hour + hour_span / 2 - 1,
                "node_value": math.log(
                    MINUTES_BY_HOUR.get(first_hour, USUAL_MINUTES) - 0.5
                ),
            }
        )
    return Forest(create_df(spark, "forest_nodes", nodes))


@pytest.fixture(scope="module")
def resolved(spark):
    lookups = resolution.Lookups(
        spark.createDataFrame(
            [("a", 1.0, 1.0), ("b", 2.0, 2.0)], ["address_key", "lat", "lng"]
        ),
        spark.createDataFrame(
            [(1.0, 1.0, 2.0, 2.0, 3.5)], [*LOCATION_PAIR_COLUMNS, "driving_miles"]
        ),
    )
    request_cases = [
        (8, "A", "b", True),
        (15, "a", "b", True),
        (17, "a", "b", True),
        (23, "a", "b", True),
        (1, "a", "b", None),
        (2, "b", "a", True),
        (3, "a", "c", True),
        (4, None, "c", True),
    ]
    requests = (
        {
            "request_id": hour,
            "requested_at": datetime(2024, 3, 3, hour, 30),
            "origin": origin,
            "destination": destination,
            "flexible": flexible,
        }
        for hour, origin, destination, flexible in request_cases * 2
    )
    return resolution.resolve_requests(
        create_df(spark, "trip_requests", requests), lookups
    )


def test_status_reports_first_missing_lookup(resolved, model):
    answers_df = advice.answers(resolved, model).filter("request_id < 5")
    assert sorted(
        answers_df.select("request_id", "status", "eta_minutes").collect()
    ) == [
        (1, "ok", 20),
        (2, "no_distance", None),
        (3, "no_destination", None),
        (4, "no_origin", None),
    ]


def test_alerts_only_when_later_trip_is_strictly_faster(resolved, model):
    no_savings_message = "Sorry, no quicker trips within 4 hours."
    assert sorted(
        advice.advice(resolved, model).select(*advice.ADVICE_COLUMNS).collect()
    ) == [
        (1, 20, None, None, None, None),
        (8, 30, 14, 2, 16, "Alert! You will save 16 minutes if you leave in 2 hour(s)"),
        (15, 10, 20, 1, -10, no_savings_message),
        (17, 20, 20, 1, 0, no_savings_message),
        (23, 20, 12, 1, 8, "Alert! You will save 8 minutes if you leave in 1 hour(s)"),
    ]


def test_advice_without_hour_wraparound_misses_faster_midnight_trip(resolved, model):
    unwrapped_df = advice.build_unwrapped_advice(
        resolution.get_answerable_requests(resolved), model
    )
    assert unwrapped_df.filter("differs").collect() == [(23, 20, 20, 1, False, True)]
