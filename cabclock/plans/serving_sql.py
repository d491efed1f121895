"""DuckDB SQL equivalents of the queries in ``plans.serving``."""

from cabclock.plans.inputs_sql import (
    REQUESTS_CTE,
    FEATURES_AND_STATUS,
    LABELLED_CTE,
    PLACES_CTE,
    RESOLVED_CTE,
    REVISED_CTE,
    ROUTES_CTE,
    SCORED_CTE,
    feature_list,
    predicted,
)
from cabclock.schemas import FEATURES

_REQUEST_PREDICTIONS_CTE = f"""{RESOLVED_CTE},
    {predicted(f"SELECT request_id AS id, {feature_list()} AS x FROM resolved")}"""

_WRAPPED_FEATURES = feature_list(
    day_of_week="isodow(depart_at) - 1", hour_of_day="hour(depart_at)"
)
_UNWRAPPED_FEATURES = feature_list(hour_of_day="hour_of_day + offset_hours")

_DEPARTURE_FROM_REQUEST_TIME = "requested_at + {} * INTERVAL 1 HOUR"
_DEPARTURE_FROM_FROZEN_TIME = """timezone('US/Eastern',
    timezone('UTC', TIMESTAMP '2024-03-10 04:30:00' + {} * INTERVAL 1 HOUR))"""

_ALERT = """CASE WHEN minutes_saved > 0
                 THEN 'Alert! You will save ' || minutes_saved || ' minutes if you leave in '
                      || best_offset_hours || ' hour(s)'
                 WHEN minutes_saved <= 0 THEN 'Sorry, no quicker trips within 4 hours.' END"""


def _build_advice_cte(
    features: str = _WRAPPED_FEATURES,
    model: str = "live",
    time: str = _DEPARTURE_FROM_REQUEST_TIME,
) -> str:
    features_query = (
        f"SELECT (request_id, offset_hours) AS id, {features} AS x FROM departures"
    )
    return f"""{RESOLVED_CTE},
    departures AS (
        SELECT *, {time.format("offset_hours")} AS depart_at
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS offset_hours FROM resolved)
        WHERE offset_hours = 0 OR flexible
    ),
    {predicted(features_query, f"model_name = '{model}'")},
    choices AS (SELECT * FROM departures JOIN predicted ON id = (request_id, offset_hours)),
    advised AS (
        SELECT request_id, min(eta_minutes) FILTER (offset_hours = 0) AS minutes_now,
               min(eta_minutes) FILTER (offset_hours > 0) AS best_minutes,
               first(offset_hours ORDER BY eta_minutes, offset_hours) FILTER (offset_hours > 0)
               AS best_offset_hours,
               minutes_now - best_minutes AS minutes_saved
        FROM choices GROUP BY request_id
    )"""


REQUEST_FEATURES = (
    f"WITH {RESOLVED_CTE} SELECT request_id, {', '.join(FEATURES)} FROM resolved"
)

ANSWERS = f"""
    WITH RECURSIVE {_REQUEST_PREDICTIONS_CTE}
    SELECT request_id, status, origin_lat, origin_lng, dest_lat, dest_lng, driving_miles,
           eta_minutes
    FROM looked_up LEFT JOIN predicted ON id = request_id"""

SHORT_ANSWERS = (
    f"SELECT request_id, status, driving_miles, eta_minutes FROM ({ANSWERS})"
)

ANSWERS_AS_LOGGED = f"""
    WITH RECURSIVE {REQUESTS_CTE}, {PLACES_CTE}, {ROUTES_CTE},
    locations AS (
        FROM geocoded WHERE lat IS NOT NULL AND lng IS NOT NULL
        QUALIFY reply_id = max(reply_id) OVER (PARTITION BY address_key, fetched_at)
    ),
    miles AS (
        FROM measured WHERE driving_miles IS NOT NULL
        QUALIFY reply_id = max(reply_id) OVER (
            PARTITION BY origin_lat, origin_lng, dest_lat, dest_lng, fetched_at)
    ),
    located AS (
        SELECT a.*, logged_at AS fetched_at, o.reply_id AS origin_reply_id,
               d.reply_id AS dest_reply_id, o.lat AS origin_lat, o.lng AS origin_lng,
               d.lat AS dest_lat, d.lng AS dest_lng
        FROM asked a
        ASOF LEFT JOIN locations o ON o.address_key = origin_key AND logged_at >= o.fetched_at
        ASOF LEFT JOIN locations d ON d.address_key = destination_key AND logged_at >= d.fetched_at
    ),
    looked_up AS (
        SELECT *, {FEATURES_AND_STATUS} FROM located
        ASOF LEFT JOIN miles USING (origin_lat, origin_lng, dest_lat, dest_lng, fetched_at)
    ),
    resolved AS (FROM looked_up WHERE status = 'ok'),
    {predicted(f"SELECT request_id AS id, {feature_list()} AS x FROM resolved")}
    SELECT request_id, status, origin_reply_id, dest_reply_id, reply_id AS distance_reply_id,
           driving_miles, eta_minutes
    FROM looked_up LEFT JOIN predicted ON id = request_id"""

DEPARTURE_ADVICE = (
    f"WITH RECURSIVE {_build_advice_cte()} SELECT *, {_ALERT} AS alert FROM advised"
)

ADVICE_AT_FROZEN_TIME = f"""
    WITH RECURSIVE {_build_advice_cte(time=_DEPARTURE_FROM_FROZEN_TIME)}
    SELECT request_id, status, {_DEPARTURE_FROM_FROZEN_TIME.format(0)} AS city_time, minutes_now,
           best_minutes, best_offset_hours,
           {_DEPARTURE_FROM_FROZEN_TIME.format("best_offset_hours")} AS best_city_time, minutes_saved,
           {_ALERT} AS alert
    FROM looked_up LEFT JOIN advised USING (request_id)"""

ADVICE_OUTCOMES = f"""
    WITH RECURSIVE {_build_advice_cte()}, {REVISED_CTE},
    followed AS (
        SELECT *, greatest(minutes_saved, 0) AS promised, minutes_now - min_duration AS saved
        FROM revised JOIN asked USING (request_id) JOIN advised USING (request_id)
        WHERE flexible AND min_duration > 0 AND pickup_datetime >= requested_at
          AND pickup_datetime < requested_at + INTERVAL 5 HOUR
    )
    SELECT CASE WHEN promised > 0 THEN best_offset_hours ELSE 0 END AS advised_hours,
           date_sub('hour', requested_at, pickup_datetime)::INTEGER AS waited_hours,
           count(*) AS rides, avg(promised) AS mean_promised_saving,
           quantile_disc(saved, 0.5) AS median_real_saving,
           count(*) FILTER (saved >= promised) AS promises_kept
    FROM followed GROUP BY 1, 2"""

DEPARTURE_CHOICES = f"""
    WITH RECURSIVE {_build_advice_cte()}
    SELECT request_id, offset_hours, depart_at, (isodow(depart_at) - 1)::INTEGER AS day_of_week,
           hour(depart_at)::INTEGER AS hour_of_day, eta_minutes
    FROM choices WHERE flexible"""

UNWRAPPED_ADVICE = f"""
    SELECT request_id, u.minutes_now, u.best_minutes, u.best_offset_hours,
           u.best_minutes < u.minutes_now AS quicker,
           u.best_minutes <> w.best_minutes OR u.best_offset_hours <> w.best_offset_hours AS differs
    FROM (WITH RECURSIVE {_build_advice_cte(_UNWRAPPED_FEATURES)} SELECT * FROM advised) u
    JOIN ({DEPARTURE_ADVICE}) w USING (request_id)
    WHERE u.best_minutes IS NOT NULL"""

SAVINGS_BY_HOUR = f"""
    WITH RECURSIVE {_build_advice_cte()}
    SELECT day_of_week, hour_of_day, count(*) AS requests,
           count(*) FILTER (a.minutes_saved > 0) AS alerts,
           coalesce(sum(a.minutes_saved) FILTER (a.minutes_saved > 0), 0)::BIGINT AS minutes_saved,
           avg(best_offset_hours) FILTER (a.minutes_saved > 0) AS mean_wait_hours
    FROM advised a JOIN resolved USING (request_id) WHERE flexible
    GROUP BY day_of_week, hour_of_day"""

ANSWER_CHANGES = f"""
    SELECT c.minutes_now - l.minutes_now AS eta_change, count(*) AS requests,
           count(*) / sum(count(*)) OVER () AS request_share,
           count(l.best_minutes) AS flexible_requests,
           count(*) FILTER (c.minutes_saved > 0 AND l.minutes_saved <= 0) AS alerts_gained,
           count(*) FILTER (l.minutes_saved > 0 AND c.minutes_saved <= 0) AS alerts_lost
    FROM (WITH RECURSIVE {_build_advice_cte(model="candidate")} SELECT * FROM advised) c
    JOIN ({DEPARTURE_ADVICE}) l USING (request_id)
    GROUP BY eta_change"""

_SLOT_POINTS = f"""
    SELECT (request_id, slot) AS id,
           {feature_list(day_of_week="slot // 24", hour_of_day="slot % 24")} AS x
    FROM slots"""

TIMETABLE = f"""
    WITH RECURSIVE {RESOLVED_CTE},
    slots AS (
        SELECT *, unnest(range(168)) AS slot FROM (
            SELECT * FROM resolved
            QUALIFY request_id = min(request_id) OVER (PARTITION BY origin_key, destination_key))
    ),
    {predicted(_SLOT_POINTS)}
    SELECT origin_key, destination_key, (slot // 24)::INTEGER AS day_of_week,
           list(eta_minutes ORDER BY slot) AS eta_by_hour,
           first(slot % 24 ORDER BY eta_minutes, slot)::INTEGER AS best_hour,
           first(slot % 24 ORDER BY eta_minutes DESC, slot)::INTEGER AS worst_hour
    FROM slots JOIN predicted ON id = (request_id, slot)
    GROUP BY origin_key, destination_key, slot // 24"""

_ESTIMATED_POINTS = f"""
    SELECT request_id AS id, {feature_list(trip_distance="estimated_miles")} AS x
    FROM estimated WHERE estimated_miles IS NOT NULL"""

ESTIMATED_ANSWERS = f"""
    WITH RECURSIVE {RESOLVED_CTE}, {LABELLED_CTE},
    estimated AS (
        SELECT *, haversine_dist * (SELECT median(trip_distance / haversine_dist) FROM labelled
                                    WHERE trip_distance > 0 AND haversine_dist > 0)
                  AS estimated_miles
        FROM looked_up WHERE status = 'no_distance'
    ),
    {predicted(_ESTIMATED_POINTS)}
    SELECT request_id, estimated_miles, eta_minutes
    FROM estimated LEFT JOIN predicted ON id = request_id"""

_BOUNDS = ", ".join(
    f"""ceil(exp(prediction + (SELECT ordered[(len(ordered) * {level} + 999) // 1000]
                               FROM residuals)))::BIGINT AS within_{level}"""
    for level in (900, 990, 999)
)

ARRIVAL_BOUNDS = f"""
    WITH residuals AS MATERIALIZED (
        WITH RECURSIVE {SCORED_CTE} SELECT list(residual ORDER BY residual) AS ordered FROM scored
    )
    SELECT id AS request_id, eta_minutes, {_BOUNDS}
    FROM (WITH RECURSIVE {_REQUEST_PREDICTIONS_CTE} SELECT * FROM predicted)"""

CONTRIBUTIONS = f"""
    WITH RECURSIVE {_REQUEST_PREDICTIONS_CTE},
    credits AS (SELECT id, decided_by AS feature_idx, sum(step) AS credit FROM walk GROUP BY 1, 2),
    roots AS (SELECT * FROM forest_nodes WHERE model_name = 'live' AND node_no = 1)
    SELECT id AS request_id, feature_idx::INTEGER AS feature_idx,
           coalesce(credit, 0) / (SELECT count(*) FROM roots) AS contribution,
           (SELECT avg(node_value) FROM roots) AS base_value, prediction
    FROM (SELECT *, unnest(range(10)) AS feature_idx FROM predicted)
    LEFT JOIN credits USING (id, feature_idx)"""

QUOTE_ACCURACY = f"""
    WITH RECURSIVE {_REQUEST_PREDICTIONS_CTE}
    SELECT DISTINCT trip_id, revision, request_id, eta_minutes,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS actual_minutes,
           actual_minutes <= eta_minutes AS on_time
    FROM meter_records JOIN resolved USING (request_id) JOIN predicted ON id = request_id
    WHERE dropoff_datetime > pickup_datetime
      AND pickup_datetime BETWEEN requested_at AND requested_at + INTERVAL 5 HOUR"""
