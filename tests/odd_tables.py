"""Generate small, skewed input tables of edge cases. In each table, one hot key has a third of the rows.

All rides, addresses, API responses and malformed lines are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cabclock.schemas import COORDINATE_COLUMNS, LOCATION_PAIR_COLUMNS
from cabclock.sources.trip_files import HEADER
from tests.helpers import create_arrow_table

# A Saturday night, shortly before US daylight saving time starts.
_START = datetime(2024, 3, 9, 22)

_NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_PLACES = {
    "rail terminal": (40.7512, -73.9834),
    "terminal annex": (40.7512, -73.9834),
    "café quay": (40.7021, -74.0113),
    "cafe quay": (40.7533, -73.9851),
    "улица мира 5": (40.8144, -73.9012),
    "far harbour": (-33.8611, 151.2093),
}
_ADDRESS_VARIANTS = (
    *_PLACES,
    "  Rail\tTERMINAL\n",
    "rail++terminal",
    "CAFÉ  QUAY",
    "УЛИЦА МИРА 5",
    "rail\u00a0terminal",
    "always failing",
    "never fetched " * 500,
    " + ",
    None,
)

VALID_CSV_LINE = (
    "7,2024-02-29 23:59:59,1,2,-73.9,40.7,-73.8,40.6,3,23,2.5,10.0,2.302585"
)
EDGE_CASE_CSV_LINES = (
    HEADER,
    "",
    "   ",
    "\t",
    " \x01\x1f ",
    "," * 12,
    ",".join(['""'] * 13),
    ",".join(f'"{field}"' for field in VALID_CSV_LINE.split(",")),
    VALID_CSV_LINE + ",",
    VALID_CSV_LINE + " ",
    VALID_CSV_LINE + "\u2028",
    VALID_CSV_LINE.rpartition(",")[0],
    *(
        prefix + VALID_CSV_LINE
        for prefix in ('"', "#", " ", "+", "-00", "\\", "\0", "\ufeff")
    ),
    *(
        VALID_CSV_LINE.replace("7,", f"{n},", 1)
        for n in (2**63 - 1, 2**63, -(2**63), "٧", "7.0")
    ),
    *(
        VALID_CSV_LINE.replace(",3,", f",{n},")
        for n in (2**31 - 1, 2**31, -(2**31), "3e0")
    ),
    *(
        VALID_CSV_LINE.replace("2.5", text)
        for text in (
            "1e999",
            "1e-999",
            ".5",
            "5.",
            ".",
            "1d",
            "NaN",
            "-inf",
            "−2",
            '"2,75"',
            '2"5',
        )
    ),
    *(
        VALID_CSV_LINE.replace("2024-02-29 23:59:59", timestamp)
        for timestamp in (
            "2023-02-29 10:00:00",
            "2024-03-10 02:30:00",
            "2024-01-01 24:00:00",
        )
    ),
    VALID_CSV_LINE.replace(" 23:59:59", ""),
    VALID_CSV_LINE.replace("02-29", "02-30").replace("2.5", "n/a"),
    VALID_CSV_LINE.replace("2.5", '"2""5"'),
    '"a""b",' * 3000,
    VALID_CSV_LINE.replace("2.5", "1" * 20_000 + "x"),
)


def _skewed_choice(draw: random.Random, values):
    return values[0] if draw.random() < 1 / 3 else draw.choice(values)


def _random_timestamp(draw: random.Random) -> datetime:
    return _START + timedelta(minutes=10 * _skewed_choice(draw, range(6, 170)))


def _random_ride(draw: random.Random) -> dict:
    ride = {
        "pickup_datetime": _random_timestamp(draw),
        "trip_distance": draw.randint(-2, 90) / 10,
    }
    for prefix in ("pickup", "dropoff"):
        lat, lng = _skewed_choice(draw, list(_PLACES.values()))
        ride[f"{prefix}_zone_id"] = _skewed_choice(draw, (1, 2, 3, 4, -1, 2**40, None))
        ride[f"{prefix}_latitude"] = lat + _skewed_choice(
            draw, (0, draw.uniform(-0.004, 0.004))
        )
        ride[f"{prefix}_longitude"] = lng + _skewed_choice(
            draw, (0, draw.uniform(-0.004, 0.004))
        )
    if draw.random() < 0.15:
        ride[draw.choice((*COORDINATE_COLUMNS, "trip_distance"))] = draw.choice(
            (*_NULL_AND_NON_FINITE_VALUES, 0, 400)
        )
    if draw.random() < 0.03:
        ride |= draw.choice(
            ({"pickup_datetime": None}, dict.fromkeys(COORDINATE_COLUMNS[:2], 0))
        )
    return ride


def _generate_trips(draw: random.Random):
    for trip_id in range(-5, 600):
        ride = _random_ride(draw)
        pickup_time = ride["pickup_datetime"] or _START
        minutes = _skewed_choice(draw, (10, 20, 0.004, 60, draw.uniform(1, 70)))
        if trip_id % 50 == 0:
            minutes = (*_NULL_AND_NON_FINITE_VALUES, 0, -3, 900, 5e6)[trip_id // 50 % 8]
        label = math.log(minutes) if minutes and minutes > 0 else -math.inf
        yield ride | {
            "trip_id": trip_id,
            "day_of_week": draw.choices(
                (pickup_time.weekday(), 7, -1, None), (30, 1, 1, 1)
            )[0],
            "hour_of_day": draw.choices(
                (pickup_time.hour, 24, -1, None), (30, 1, 1, 1)
            )[0],
            "min_duration": minutes,
            "log_min_duration": draw.choices((label, 1.0, math.nan), (30, 1, 1))[0],
        }


def _generate_csv_lines(draw: random.Random):
    files = {
        "odd name=%41 +ü/x.csv": [HEADER, *EDGE_CASE_CSV_LINES],
        "_hidden.csv": [VALID_CSV_LINE] * 30,
        "header only.csv": [HEADER],
        "007": ["", VALID_CSV_LINE.replace("7,", f"{draw.randrange(2**40)},", 1)],
    }
    for file_name, lines in files.items():
        for line_no, text in enumerate(lines, start=1):
            yield {"file_name": file_name, "line_no": line_no, "line_text": text}


def _generate_meter_records(draw: random.Random):
    for revision in draw.sample(range(-5, 295), 300):
        ride = _random_ride(draw)
        duration = timedelta(
            seconds=draw.choice((600, 1234.567891, 0, -60, 10**7, 7200))
        )
        dropoff_time = (ride["pickup_datetime"] or _START) + duration
        record = ride | {
            "trip_id": _skewed_choice(draw, range(550, 700)),
            "revision": revision,
            "recorded_at": _random_timestamp(draw),
            "request_id": _skewed_choice(draw, (*range(40), None, -1)),
            "dropoff_datetime": dropoff_time if revision % 9 else None,
        }
        yield from [record] * draw.choice((1, 1, 2))


def _generate_requests(draw: random.Random):
    for request_id in range(300):
        request = {
            "request_id": request_id,
            "requested_at": _random_timestamp(draw) if request_id else _START,
            "origin": (
                _skewed_choice(draw, _ADDRESS_VARIANTS)
                if request_id
                else "rail terminal"
            ),
            "destination": (
                _skewed_choice(draw, _ADDRESS_VARIANTS[2:])
                if request_id
                else "café quay"
            ),
            "flexible": draw.choice((True, True, False, None)),
            "logged_at": _random_timestamp(draw),
        }
        yield from [request] * (draw.choice((1, 1, 2)) if request_id else 200)


def _maybe_corrupt_json(draw: random.Random, payload: dict) -> str | None:
    body = json.dumps(payload, indent=draw.choice((None, 2)))
    body = body.replace("{", '{"note": 1, "note": 2, ', len(body) % 2)
    corrupt_bodies = (
        None,
        "",
        "<html>",
        body[:-1],
        body + " junk",
        f"{body},{body}",
        f"[{body}]",
        "null",
    )
    return draw.choice(corrupt_bodies) if draw.random() < 0.3 else body


def _generate_geocode_replies(draw: random.Random):
    for reply_id in range(150):
        address = _skewed_choice(draw, (*_PLACES, "always failing", "+"))
        lat, lng = _PLACES.get(address, (None, 1))
        lat = draw.choices((lat, str(lat), True, None), (12, 1, 1, 1))[0]
        fetched_at = _random_timestamp(draw)
        if reply_id % 7 == 0:
            lng, fetched_at = round(lng), _START
        points = draw.choices(
            ([(lat, lng)], [(lat, lng), (0, 0), (0, 0)], []), (6, 3, 1)
        )[0]
        results = [
            {"geometry": {"location": {"lat": lat, "lng": lng}}} for lat, lng in points
        ]
        yield {
            "reply_id": reply_id,
            "address": address.upper().replace(" ", "+"),
            "fetched_at": fetched_at,
            "body": _maybe_corrupt_json(
                draw, {"results": results, "status": draw.choice(("OK", "OK", 200))}
            ),
        }


def _generate_distance_replies(draw: random.Random):
    points = list(_PLACES.values())
    distance_texts = (
        "4.2 mi",
        "12 mi",
        " 0.7 im ",
        "0 mi",
        "500 ft",
        "1,234 mi",
        "3. mi",
        "2 MI",
        5,
        None,
    )
    for reply_id in range(70):
        location_pair = (
            *_skewed_choice(draw, points),
            *_skewed_choice(draw, points[2:]),
        )
        element = {
            "distance": {"text": _skewed_choice(draw, distance_texts), "value": 1000}
        }
        yield dict(zip(LOCATION_PAIR_COLUMNS, location_pair)) | {
            "reply_id": reply_id,
            "fetched_at": _random_timestamp(draw),
            "body": _maybe_corrupt_json(draw, {"rows": [{"elements": [element]}]}),
        }


def generate_incomplete_tree(draw: random.Random, node_no: int = 1):
    """Yield decision tree nodes, some with a missing feature, threshold or child."""
    thresholds = (
        -73.9834,
        40.7512,
        -73.98,
        40.75,
        5,
        draw.randint(0, 25),
        4.2,
        3.0,
        0,
        1.5,
    )
    feature_idx = draw.choice((*range(10), 5, 5))
    yield {
        "node_no": node_no,
        "feature_idx": feature_idx if draw.random() < 0.9 else None,
        "threshold": thresholds[feature_idx] if draw.random() < 0.9 else None,
        "node_value": draw.uniform(1, 4),
        "row_count": draw.randint(0, 100),
        "gain": draw.choice((draw.random(), draw.random(), None)),
    }
    for child in (2 * node_no, 2 * node_no + 1):
        if child < 64 and draw.random() < 0.85:
            yield from generate_incomplete_tree(draw, child)


def _generate_forest_nodes(draw: random.Random):
    for model_name, trees in (("live", (0, 1, 5, 9, 12)), ("candidate", (-1, 3, 4))):
        for tree_no in trees:
            for node in generate_incomplete_tree(draw):
                yield node | {"model_name": model_name, "tree_no": tree_no}
    yield {
        "model_name": "retired",
        "tree_no": 0,
        "node_no": 1,
        "node_value": 2.5,
        "row_count": 9,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generators = {
        "trips": _generate_trips,
        "trip_csv_lines": _generate_csv_lines,
        "meter_records": _generate_meter_records,
        "trip_requests": _generate_requests,
        "geocode_replies": _generate_geocode_replies,
        "distance_replies": _generate_distance_replies,
        "forest_nodes": _generate_forest_nodes,
    }
    for name, generate_rows in generators.items():
        pq.write_table(
            create_arrow_table(name, generate_rows(random.Random(seed))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
