"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` first interpret a timestamp in the
session time zone, which gives wrong results around DST transitions. These functions avoid that.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    convert_timezone,
    hour,
    lit,
    timestamp_add,
    trunc,
    unix_micros,
    weekday,
)

from cabclock.functions.numeric import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Return the model's two calendar features: day of week (Monday is 0) and hour of day."""
    return {"day_of_week": weekday(timestamp), "hour_of_day": hour(timestamp)}


def micros_between(start: Column | str, end: Column | str) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_MINUTE


def _timestamp_ntz_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(_timestamp_ntz_literal("1970-01-01"), timestamp)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return timestamp_add("HOUR", lit(hours), timestamp)


def hour_start(timestamp: Column | str) -> Column:
    return add_hours(
        as_column(timestamp).cast("date").cast("timestamp_ntz"), hour(timestamp)
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(as_column(timestamp).cast("date"), "month")


def to_utc(timestamp: Column | str, zone: str) -> Column:
    """Convert a local timestamp to UTC. Ambiguous times resolve to the earlier instant."""
    return convert_timezone(lit(zone), lit("UTC"), timestamp)


def from_utc(timestamp: Column | str, zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), timestamp)


def utc_candidates(timestamp: Column | str, zone: str) -> Column:
    """Return the UTC instants for a local timestamp: none in a DST gap, two in an overlap.

    The later of the two uses the UTC offset in effect 24 hours later.
    """
    candidates = array(
        to_utc(timestamp, zone), add_hours(to_utc(add_hours(timestamp, 24), zone), -24)
    )
    return F.filter(
        array_distinct(candidates),
        lambda utc: from_utc(utc, zone) == as_column(timestamp),
    )


@dataclass(frozen=True)
class ClockConfig:
    """Time zones for converting requests from server time to the city time the model uses.

    With the default zones, timestamps are unchanged. ``held_at`` freezes the current server time
    at a naive datetime.
    """

    server_zone: str = "UTC"
    city_zone: str = "UTC"
    held_at: datetime | None = None

    def city_time(
        self, server_time: Column | str, hours_later: Column | int = 0
    ) -> Column:
        """Convert server time plus ``hours_later`` elapsed hours to city time. Null means now."""
        timestamp = coalesce(
            server_time,
            _timestamp_ntz_literal(self.held_at and self.held_at.isoformat()),
        )
        now = timestamp_add(
            "MICROSECOND", unix_micros(F.now()), _timestamp_ntz_literal("1970-01-01")
        )
        utc_time = coalesce(to_utc(timestamp, self.server_zone), now)
        return from_utc(add_hours(utc_time, hours_later), self.city_zone)
