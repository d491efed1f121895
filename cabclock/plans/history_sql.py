"""DuckDB SQL reference queries for ``plans.history``."""

from itertools import combinations

from cabclock.plans.inputs_sql import LABELLED_CTE, LOCATED_CTE, RESOLVED_CTE, TIMED_CTE
from cabclock.schemas import FEATURES, LABEL, STORED_FEATURES

WEEKLY_PROFILE = f"""
    WITH {LABELLED_CTE}
    SELECT coalesce(day_of_week, -1) AS day_of_week, coalesce(hour_of_day, -1) AS hour_of_day,
           count(*) AS trips, avg(min_duration) AS mean_minutes,
           geomean(min_duration) AS typical_minutes,
           median(60 * trip_distance / min_duration) AS median_mph
    FROM labelled t WHERE t.day_of_week BETWEEN 0 AND 6 AND t.hour_of_day BETWEEN 0 AND 23
    GROUP BY CUBE (t.day_of_week, t.hour_of_day) HAVING count(*) > 0"""

LOG_HISTOGRAM = f"""
    WITH {TIMED_CTE},
    binned AS (
        SELECT floor(10 * ln(min_duration))::INTEGER AS log_bin,
               abs(min_duration - avg(min_duration) OVER ())
               < 10 * stddev_samp(min_duration) OVER () AS kept
        FROM timed
    )
    SELECT log_bin, exp(log_bin / 10) AS from_minutes, count(*) AS trips,
           sum(count(*)) OVER (ORDER BY log_bin) / sum(count(*)) OVER () AS cumulative_share,
           count(*) FILTER (kept IS NOT TRUE) AS trimmed
    FROM binned GROUP BY log_bin"""

ZONE_MATRIX = f"""
    WITH {TIMED_CTE}
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
           geomean(min_duration) AS typical_minutes, median(min_duration) AS median_minutes,
           quantile_cont(min_duration, 0.9) AS p90_minutes
    FROM timed WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY ALL"""

HISTORICAL_ETAS = f"""
    WITH {LOCATED_CTE}, {LABELLED_CTE},
    matches AS (
        SELECT request_id, min_duration, hour_of_day = hour(requested_at) AS same_hour,
               count(*) FILTER (hour_of_day = hour(requested_at)) OVER (PARTITION BY request_id)
               >= 5 AS by_hour
        FROM located LEFT JOIN labelled
          ON floor(pickup_latitude * 100) = floor(origin_lat * 100)
         AND floor(pickup_longitude * 100) = floor(origin_lng * 100)
         AND floor(dropoff_latitude * 100) = floor(dest_lat * 100)
         AND floor(dropoff_longitude * 100) = floor(dest_lng * 100)
        WHERE origin_lat IS NOT NULL AND dest_lat IS NOT NULL
    )
    SELECT request_id,
           CASE WHEN by_hour THEN 'hour' WHEN count(min_duration) > 0 THEN 'cells' ELSE 'none' END
           AS basis,
           count(min_duration) AS trips, median(min_duration) AS median_minutes
    FROM matches WHERE same_hour OR NOT by_hour GROUP BY request_id, by_hour"""

OBSERVED_SAVINGS = f"""
    WITH {TIMED_CTE},
    slots AS (
        SELECT pickup_zone_id, dropoff_zone_id, hour_of_day, count(*) AS trips,
               ceil(quantile_disc(min_duration, 0.5))::BIGINT AS minutes_now
        FROM timed
        WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
          AND hour_of_day BETWEEN 0 AND 23
        GROUP BY ALL
    )
    SELECT s.*, l.minutes_now AS best_minutes,
           (l.hour_of_day - s.hour_of_day + 24) % 24 AS best_offset_hours,
           s.minutes_now - l.minutes_now AS minutes_saved
    FROM slots s LEFT JOIN slots l
      ON l.pickup_zone_id = s.pickup_zone_id AND l.dropoff_zone_id = s.dropoff_zone_id
     AND (l.hour_of_day - s.hour_of_day + 24) % 24 BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY s.pickup_zone_id, s.dropoff_zone_id, s.hour_of_day
                               ORDER BY best_minutes, best_offset_hours) = 1"""

_MOVING_CTE = f"""{TIMED_CTE},
    moving AS (
        SELECT * FROM timed
        WHERE isfinite(trip_distance) AND trip_distance > 0
          AND pickup_zone_id IS NOT NULL AND pickup_datetime IS NOT NULL
    )"""

RECENT_TRAFFIC = f"""
    WITH {_MOVING_CTE},
    rides AS (
        SELECT *, epoch_us(pickup_datetime) + round(min_duration * 60) * 1e6 AS ended FROM moving
    )
    SELECT t.trip_id, count(r.trip_id) AS recent_rides,
           60 * sum(r.trip_distance) / sum(r.min_duration) AS recent_mph
    FROM trips t LEFT JOIN rides r
      ON r.pickup_zone_id = t.pickup_zone_id AND r.trip_id <> t.trip_id
     AND r.ended < epoch_us(t.pickup_datetime) AND r.ended >= epoch_us(t.pickup_datetime) - 3600e6
    WHERE t.pickup_zone_id IS NOT NULL AND t.pickup_datetime IS NOT NULL GROUP BY t.trip_id"""

ZONE_SPEEDS = f"""
    WITH {_MOVING_CTE}
    SELECT pickup_zone_id,
           time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - back * INTERVAL 30 MINUTE
           AS window_start,
           count(*) AS trips, 60 * sum(trip_distance) / sum(min_duration) AS mph
    FROM (SELECT *, unnest([0, 1]) AS back FROM moving) GROUP BY ALL"""

SHORTEST_PATHS = f"""
    WITH RECURSIVE {TIMED_CTE},
    legs AS (
        SELECT pickup_zone_id AS from_zone_id, dropoff_zone_id AS to_zone_id,
               median(min_duration) AS direct_minutes
        FROM timed WHERE pickup_zone_id <> dropoff_zone_id GROUP BY ALL HAVING count(*) >= 3
    ),
    paths (from_zone_id, to_zone_id, path_minutes) USING KEY (from_zone_id, to_zone_id) AS (
        SELECT * FROM legs
        UNION ALL
        SELECT p.from_zone_id, l.to_zone_id, min(p.path_minutes + l.direct_minutes)
        FROM paths p JOIN legs l ON l.from_zone_id = p.to_zone_id
        LEFT JOIN recurring.paths k
          ON k.from_zone_id = p.from_zone_id AND k.to_zone_id = l.to_zone_id
        WHERE l.to_zone_id <> p.from_zone_id
          AND coalesce(p.path_minutes + l.direct_minutes < k.path_minutes, true)
        GROUP BY ALL
    )
    SELECT * FROM paths LEFT JOIN legs USING (from_zone_id, to_zone_id)"""

CORRELATIONS = f"WITH {LABELLED_CTE} " + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS trips,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
           AS correlation
    FROM labelled""" for a, b in combinations((*FEATURES, LABEL), 2))

DRIFT = f"WITH {LABELLED_CTE}, {RESOLVED_CTE} " + " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature, avg(x) FILTER (is_trip) AS trip_mean,
           avg(x) FILTER (NOT is_trip) AS request_mean, max(gap) AS ks_distance
    FROM (
        SELECT *, abs(count(*) FILTER (is_trip) OVER (ORDER BY x)
                        / nullif(count(*) FILTER (is_trip) OVER (), 0)
                      - count(*) FILTER (NOT is_trip) OVER (ORDER BY x)
                        / nullif(count(*) FILTER (NOT is_trip) OVER (), 0)) AS gap
        FROM (SELECT {feature} AS x, true AS is_trip FROM labelled
              UNION ALL SELECT {feature}, false FROM resolved)
    )""" for feature in STORED_FEATURES)

HOURLY_DISTANCE_REGRESSIONS = f"""
    WITH {LABELLED_CTE}
    SELECT hour_of_day, count(*) AS trips,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN pow(corr(y, x), 2) END
           AS r_squared
    FROM (SELECT hour_of_day, ln(trip_distance) AS x, log_min_duration AS y
          FROM labelled WHERE trip_distance > 0)
    GROUP BY hour_of_day"""

DURATION_STATS = f"""
    WITH {TIMED_CTE}
    SELECT count(*) AS trips, avg(min_duration) AS mean_minutes,
           stddev_samp(min_duration) AS std_minutes, mean_minutes - 10 * std_minutes AS lower_bound,
           mean_minutes + 10 * std_minutes AS upper_bound
    FROM timed"""
