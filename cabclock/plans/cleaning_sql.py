"""DuckDB SQL reference queries for ``plans.cleaning``."""

from cabclock.plans.inputs_sql import (
    HASH_BUCKET,
    LABELLED_CTE,
    REVISED_CTE,
    TIMED_CTE,
    TRIP_DISTANCES,
    all_finite,
    feature_list,
    finite_or_null,
)
from cabclock.schemas import MEASURE_COLUMNS

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (raw IS NULL) AS null_count,
           count(*) FILTER (NOT isfinite(raw)) AS non_finite_count, count(x) AS finite_count,
           count(*) FILTER (x = 0) AS zero_count, min(x) AS min_value, max(x) AS max_value,
           avg(x) AS mean_value, stddev_samp(x) AS std_value
    FROM (SELECT {name}::DOUBLE AS raw, {finite_or_null("raw")} AS x FROM trips)"""
    for name in MEASURE_COLUMNS
)

_RULES = {
    "missing_measure": f"NOT ({all_finite(MEASURE_COLUMNS)})",
    "duration_not_positive": "min_duration <= 0",
    "distance_not_positive": "trip_distance <= 0",
    "label_mismatch": "CASE WHEN min_duration > 0"
    " THEN abs(log_min_duration - ln(min_duration)) > 1e-6 END",
    "calendar_mismatch": "day_of_week <> isodow(pickup_datetime) - 1"
    " OR hour_of_day <> hour(pickup_datetime)",
    "coordinate_range": "greatest(abs(pickup_latitude), abs(dropoff_latitude)) > 90"
    " OR greatest(abs(pickup_longitude), abs(dropoff_longitude)) > 180",
    "no_fix": "pickup_latitude = 0 AND pickup_longitude = 0"
    " OR dropoff_latitude = 0 AND dropoff_longitude = 0",
}

VIOLATIONS = f"""
    WITH checked AS (
        SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in MEASURE_COLUMNS)}) FROM trips
    )""" + " UNION ALL ".join(
    f"SELECT trip_id, '{name}' AS rule_name FROM checked WHERE {predicate}"
    for name, predicate in _RULES.items()
)

CLEAN_TRIPS = (
    f"WITH {TIMED_CTE} SELECT trip_id, min_duration, {TRIP_DISTANCES} FROM timed"
)

FEATURE_VECTORS = f"""
    WITH {LABELLED_CTE} SELECT trip_id, {feature_list()} AS features, log_min_duration FROM labelled"""

TRIMMED_HASH_SPLIT = f"""
    WITH {TIMED_CTE}
    SELECT trip_id, bucket, CASE WHEN bucket = 9 THEN 'test' ELSE 'train' END AS side, min_duration
    FROM (SELECT *, {HASH_BUCKET} AS bucket FROM timed)
    QUALIFY abs(min_duration - avg(min_duration) FILTER (bucket < 9) OVER ())
            < 10 * stddev_samp(min_duration) FILTER (bucket < 9) OVER ()"""

REJECTED_TRIPS = f"""
    SELECT trip_id, {finite_or_null("t.min_duration")} AS min_duration,
           CASE WHEN {finite_or_null("t.min_duration")} IS NULL THEN 'missing'
                WHEN t.min_duration <= 0 THEN 'not_positive' ELSE 'outlier' END AS reason
    FROM trips t ANTI JOIN ({TRIMMED_HASH_SPLIT}) kept USING (trip_id)"""

TRIMMED_DISTANCES = """
    SELECT trip_id, trip_distance, avg(trip_distance) OVER () AS fit_mean,
           stddev_samp(trip_distance) OVER () AS fit_std
    FROM trips WHERE isfinite(trip_distance)
    QUALIFY abs(trip_distance - fit_mean) < 10 * fit_std"""

FENCED_RIDES = f"""
    WITH {TIMED_CTE}, {REVISED_CTE},
    fenced AS (
        SELECT trip_id, min_duration,
               (min_duration - (SELECT avg(min_duration) FROM timed))
               / (SELECT nullif(stddev_samp(min_duration), 0) FROM timed) AS deviations
        FROM revised WHERE dropoff_datetime > pickup_datetime
    )
    SELECT *, coalesce(abs(deviations) < 10, false) AS kept FROM fenced"""

TRIMMED_BY_ZONE = f"""
    WITH {TIMED_CTE}
    SELECT trip_id, pickup_zone_id, min_duration, avg(min_duration) OVER own_zone AS zone_mean,
           stddev_samp(min_duration) OVER own_zone AS zone_std
    FROM timed WHERE pickup_zone_id IS NOT NULL
    WINDOW own_zone AS (PARTITION BY pickup_zone_id)
    QUALIFY abs(min_duration - zone_mean) < 10 * zone_std"""

TRIM_PASSES = f"""
    WITH RECURSIVE {TIMED_CTE},
    remaining AS (
        SELECT 1 AS round_no, min_duration AS x FROM timed
        UNION ALL
        SELECT round_no + 1, x FROM (
            SELECT *, abs(x - avg(x) OVER ()) < 10 * stddev_samp(x) OVER () AS kept FROM remaining
        ) QUALIFY kept AND NOT bool_and(kept) OVER ()
    ),
    fenced AS (
        SELECT *, abs(x - avg(x) OVER pass) < 10 * stddev_samp(x) OVER pass AS kept
        FROM remaining WINDOW pass AS (PARTITION BY round_no)
    )
    SELECT round_no, count(*) AS rows_in, avg(x) AS mean_minutes, stddev_samp(x) AS std_minutes,
           count(*) FILTER (kept IS NOT TRUE) AS rows_removed
    FROM fenced GROUP BY round_no"""
