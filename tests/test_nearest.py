import math
import random

import numpy as np
import pytest

from cabclock.functions.geo import EARTH_RADIUS_MILES
from cabclock.operators.nearest import SEARCH_RADIUS_MILES, nearest_places
from cabclock.operators.point_search import find_nearest_sites
from tests.helpers import assert_rows_equal, create_df

# (lat, lng, lat spread, lng spread) for a district, a dense cluster in it, the antimeridian and a pole.
AREAS = (
    (40.75, -73.98, 0.02, 0.02),
    (40.7501, -73.9801, 2e-5, 2e-5),
    (10, 180, 0.004, 0.004),
    (89.997, 0, 0.003, 180),
)


def _random_points(
    rng: random.Random, points_per_area: int
) -> list[tuple[float, float]]:
    return [
        (
            lat + rng.uniform(-dlat, dlat),
            (lng + rng.uniform(-dlng, dlng) + 180) % 360 - 180,
        )
        for lat, lng, dlat, dlng in AREAS
        for _ in range(points_per_area)
    ]


def _haversine_miles(*degrees: float) -> float:
    lat1, lng1, lat2, lng2 = map(math.radians, degrees)
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_MILES
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lng_term))
    )


@pytest.mark.parametrize("per_task", [40, 10_000], ids=["cut finer", "one level"])
def test_nearest_places_matches_brute_force(spark, per_task):
    rng = random.Random(5)
    places = [(f"place {n}", *point) for n, point in enumerate(_random_points(rng, 60))]
    places += [("a shared point", *places[0][1:]), ("z shared point", *places[0][1:])]
    points = [
        *_random_points(rng, 80),
        *[places[0][1:]] * 150,
        (0.0, 0.0),
        (90.0, 180.0),
    ]
    expected = []
    for trip_id, point in enumerate(points):
        miles, key = min(
            (_haversine_miles(*point, lat, lng), key) for key, lat, lng in places
        )
        expected.append(
            (trip_id, key, miles)
            if miles <= SEARCH_RADIUS_MILES
            else (trip_id, None, None)
        )

    invalid_points = [(None, 0.0), (math.nan, 0.0), (91.0, 0.0), (0.0, -181.0)]
    trips = (
        {"trip_id": trip_id, "pickup_latitude": lat, "pickup_longitude": lng}
        for trip_id, (lat, lng) in enumerate(points + invalid_points)
    )
    gazetteer = spark.createDataFrame(
        [*places, ("unlocated", None, None)],
        "address_key string, lat double, lng double",
    )
    result_df = nearest_places(
        create_df(spark, "trips", trips),
        gazetteer,
        SEARCH_RADIUS_MILES,
        per_task,
        per_task,
    )
    assert_rows_equal(result_df, expected)


def test_find_nearest_sites_returns_all_ties():
    rng = np.random.default_rng(6)
    points = rng.integers(0, 40, (3000, 3)) / 2
    sites = rng.integers(0, 20, (400, 3)) / 1
    distances = np.linalg.norm(points[:, None] - sites, axis=2)
    expected = np.argwhere(distances == distances.min(axis=1, keepdims=True))
    assert (
        sorted(find_nearest_sites(points, sites, 1e-11).T.tolist()) == expected.tolist()
    )
