"""Tests comparing the strict CSV line parser with a character-by-character reference parser."""

import math
import random
from datetime import datetime

from cabclock.operators.csv_lines import parse_trip_lines
from cabclock.schemas import TRIPS_SCHEMA
from tests.odd_tables import VALID_CSV_LINE, EDGE_CASE_CSV_LINES

INTEGER_BITS = {"int": 31, "bigint": 63}


def _fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.replace('"', "")
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def _parse_field(text: str, data_type: str):
    if data_type == "timestamp_ntz":
        value = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        is_valid = value.isoformat(" ") == text
    elif data_type == "double":
        value = float(text)
        is_valid = set(text) <= set("0123456789+-.eE") and math.isfinite(value)
    else:
        value = int(text)
        bound = 2 ** INTEGER_BITS[data_type]
        is_valid = set(text) <= set("0123456789+-") and -bound <= value < bound
    if not is_valid:
        raise ValueError(text)
    return value


def _reference_parse_line(line: str) -> tuple:
    """Return the parsed trip values, or ``(reason, bad_column)`` for an invalid line."""
    fields = _fields(line)
    if fields is None or len(fields) != len(TRIPS_SCHEMA):
        return "field_count" if fields else "bad_quotes", None
    values = []
    for text, column in zip(fields, TRIPS_SCHEMA):
        try:
            values.append(
                _parse_field(text, column.dataType.simpleString()) if text else None
            )
        except ValueError:
            return "bad_value", column.name
    return tuple(values)


def _fuzzed_csv_line(rng: random.Random) -> str:
    """Return a synthetic trip line with random quoting, insertions, substitutions and deletions."""
    line = ",".join(
        rng.choice((field, field, f'"{field}"')) for field in VALID_CSV_LINE.split(",")
    )
    for _ in range(rng.randint(0, 3)):
        position = rng.randrange(len(line) + 1)
        noise = rng.choice(("", "", *'",.+-eE :T\t_0189', "99999999999", '""'))
        line = line[:position] + noise + line[position + rng.randint(0, 2) :]
    return line


def test_parser_matches_reference_on_fuzzed_lines(spark):
    rng = random.Random(8)
    lines = {*EDGE_CASE_CSV_LINES, *(_fuzzed_csv_line(rng) for _ in range(20_000))}
    parsed_df = parse_trip_lines(
        spark.createDataFrame([(line,) for line in lines], ["line_text"])
    )
    for line, *values, reason, bad_column in parsed_df.collect():
        assert (
            (reason, bad_column) if reason else tuple(values)
        ) == _reference_parse_line(line), line
