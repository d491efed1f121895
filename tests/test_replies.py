"""Tests for service reply parsing, using Python's JSON parser as the reference."""

import json
import math
import random

from cabclock.operators.replies import has_location, read_locations
from tests.helpers import create_df

VALID_REPLY_BODY = '{"results":[{"name":"A \\"b\\"","geometry":{"location":{"lat":40.75,"lng":-74}}}],"a":true}'


def _fuzzed_reply_body(rng: random.Random) -> str:
    """Return a synthetic reply body with a few characters inserted, replaced or deleted."""
    body = VALID_REPLY_BODY
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(body) + 1)
        noise = rng.choice(
            ("", *"{}[],:\"'\\/ \t\n\0.-+e0199é", "null", "NaN", "123456789" * 5)
        )
        body = body[:pos] + noise + body[pos + rng.randint(0, 1) :]
    return body


def _reference_parse_location(body: str) -> tuple[float, float] | None:
    try:
        document = json.loads(body, parse_int=float, parse_constant=int)
        point = tuple(
            document["results"][0]["geometry"]["location"][key]
            for key in ("lat", "lng")
        )
    except (ValueError, LookupError, TypeError):
        return None
    return (
        point if all(isinstance(x, float) and math.isfinite(x) for x in point) else None
    )


def test_fuzzed_reply_locations_match_reference_parser(spark):
    rng = random.Random(9)
    bodies = {_fuzzed_reply_body(rng) for _ in range(10_000)}
    locations = read_locations(
        create_df(spark, "geocode_replies", ({"body": body} for body in bodies))
    )
    actual = {
        row.body: (row.lat, row.lng)
        for row in locations.filter(has_location()).collect()
    }
    assert actual == {
        body: point for body in bodies if (point := _reference_parse_location(body))
    }
