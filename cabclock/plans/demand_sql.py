"""DuckDB SQL reference queries for ``plans.demand``."""

from cabclock.plans.inputs_sql import REQUESTS_CTE, LOCATED_CTE

CITY_CALENDAR = """
    SELECT DISTINCT request_id, timezone('US/Eastern', timezone('UTC', requested_at)) AS city_time,
           (isodow(city_time) - 1)::INTEGER AS day_of_week, hour(city_time)::INTEGER AS hour_of_day,
           city_time::DATE <> requested_at::DATE AS day_differs
    FROM trip_requests"""

FREQUENT_ROUTES = f"""
    WITH {REQUESTS_CTE}
    SELECT origin_key, destination_key, count(*) AS requests_estimate,
           (sum(count(*)) OVER ())::BIGINT AS total_requests
    FROM asked WHERE origin_key IS NOT NULL AND destination_key IS NOT NULL
    GROUP BY origin_key, destination_key
    QUALIFY requests_estimate * 1000 >= total_requests"""

HOURLY_DEMAND = f"""
    WITH {LOCATED_CTE}
    SELECT date_trunc('hour', requested_at) AS hour_start, coalesce(origin_key, '') AS origin_key,
           count(*) AS requests, count(*) FILTER (flexible) AS flexible_requests,
           bool_or(origin_lat IS NOT NULL) AS located
    FROM located GROUP BY 1, 2"""
