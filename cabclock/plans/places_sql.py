"""DuckDB SQL reference queries for ``plans.places``."""

from cabclock.plans.inputs_sql import (
    REQUESTS_CTE,
    PLACES_CTE,
    RESOLVED_CTE,
    REVISED_CTE,
    ROUTES_CTE,
    VALID_BODY,
    distance_columns,
    json_number,
    haversine_miles,
)

GEOCODE_RESULTS = f"""
    WITH replies AS (
        SELECT reply_id, json_extract(document, '$.results[*]') AS results,
               CASE WHEN json_type(document, '$.status') = 'VARCHAR'
                    THEN document ->> '$.status' END AS reply_status
        FROM (SELECT *, {VALID_BODY} AS document FROM geocode_replies)
    ),
    results AS (
        SELECT reply_id, result_no, {json_number("result", "$.geometry.location.lat")} AS lat,
               {json_number("result", "$.geometry.location.lng")} AS lng
        FROM (SELECT reply_id, unnest(results) AS result,
                     generate_subscripts(results, 1) AS result_no
              FROM replies)
    )
    SELECT p.reply_id, coalesce(r.result_no, 0)::INTEGER AS result_no, reply_status, r.lat, r.lng,
           {haversine_miles("f.lat", "f.lng", "r.lat", "r.lng")} AS miles_from_first
    FROM replies p LEFT JOIN results r ON r.reply_id = p.reply_id
    LEFT JOIN results f ON f.reply_id = p.reply_id AND f.result_no = 1"""

DISTANCE_OUTCOMES = f"""
    WITH {ROUTES_CTE}
    SELECT reply_id, distance_text, driving_miles,
           CASE WHEN document IS NULL THEN 'bad_body' WHEN distance_text IS NULL THEN 'no_text'
                WHEN driving_miles IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome
    FROM measured"""

GAZETTEER = f"WITH {PLACES_CTE} SELECT * FROM places"

ROUTE_DISTANCES = f"WITH {ROUTES_CTE} SELECT * FROM routes"

STRAIGHT_DISTANCES = f"""
    SELECT reply_id, {distance_columns("origin_lat", "origin_lng", "dest_lat", "dest_lng")}
    FROM distance_replies"""


def _address_state(key_col: str, lat_col: str) -> str:
    return f"""CASE WHEN {key_col} IS NULL THEN 'blank' WHEN {lat_col} IS NOT NULL THEN 'ok'
        WHEN {key_col} IN (SELECT address_key FROM geocoded) THEN 'unusable' ELSE 'never_fetched' END"""


_PAIR_FETCH_COUNT = """(SELECT count(*) FROM distance_replies d
    WHERE d.origin_lat = r.origin_lat AND d.origin_lng = r.origin_lng
      AND d.dest_lat = r.dest_lat AND d.dest_lng = r.dest_lng)"""

LOOKUP_STATES = f"""
    WITH {RESOLVED_CTE}
    SELECT request_id, origin, destination,
           {_address_state("origin_key", "origin_lat")} AS origin_state,
           {_address_state("destination_key", "dest_lat")} AS destination_state,
           CASE WHEN status <> 'no_distance' THEN NULL WHEN {_PAIR_FETCH_COUNT} > 0 THEN 'unusable'
                ELSE 'never_fetched' END AS distance_state
    FROM looked_up r WHERE status <> 'ok'"""

_ENDPOINTS_CTE = """
    ends AS (
        SELECT request_id, requested_at, 'origin' AS trip_end, origin AS text,
               origin_key AS address_key
        FROM asked
        UNION ALL
        SELECT request_id, requested_at, 'destination', destination, destination_key FROM asked
    )"""

GEOCODE_WORKLIST = f"""
    WITH {REQUESTS_CTE}, {PLACES_CTE}, {_ENDPOINTS_CTE}
    SELECT address_key, count(DISTINCT request_id) AS requests, count(DISTINCT text) AS spellings,
           max(requested_at) AS last_requested_at,
           (SELECT count(*) FROM geocoded g WHERE g.address_key = e.address_key) AS failed_fetches
    FROM ends e ANTI JOIN places USING (address_key)
    WHERE address_key IS NOT NULL GROUP BY address_key"""

DISTANCE_WORKLIST = f"""
    WITH {RESOLVED_CTE}
    SELECT origin_lat, origin_lng, dest_lat, dest_lng, count(*) AS requests,
           min(request_id) AS first_request_id, {_PAIR_FETCH_COUNT} AS failed_fetches
    FROM looked_up r WHERE status = 'no_distance'
    GROUP BY origin_lat, origin_lng, dest_lat, dest_lng"""

LOCATIONS_AS_OF_REQUEST = f"""
    WITH {REQUESTS_CTE}, {PLACES_CTE}, {_ENDPOINTS_CTE}
    SELECT request_id, trip_end, g.reply_id, g.lat, g.lng,
           {haversine_miles("g.lat", "g.lng", "p.lat", "p.lng")} AS moved_miles
    FROM ends e
    LEFT JOIN (SELECT * FROM geocoded WHERE lat IS NOT NULL AND lng IS NOT NULL) g
      ON g.address_key = e.address_key AND g.fetched_at <= e.requested_at
    LEFT JOIN places p ON p.address_key = e.address_key
    QUALIFY row_number() OVER (
        PARTITION BY request_id, trip_end ORDER BY g.fetched_at DESC, g.reply_id DESC) = 1"""

NEAREST_PLACES = f"""
    WITH {PLACES_CTE},
    pickups AS (
        SELECT trip_id, pickup_latitude, pickup_longitude FROM trips
        WHERE abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
    ),
    nearest AS (
        SELECT trip_id, address_key,
               {haversine_miles("pickup_latitude", "pickup_longitude", "lat", "lng")} AS place_miles
        FROM pickups JOIN places ON lat BETWEEN pickup_latitude - 0.004 AND pickup_latitude + 0.004
        WHERE place_miles <= 0.25
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY place_miles, address_key) = 1
    )
    SELECT trip_id, address_key, place_miles FROM pickups LEFT JOIN nearest USING (trip_id)"""

ROUTED_VS_METERED_MILES = f"""
    WITH {RESOLVED_CTE}, {REVISED_CTE}
    SELECT floor(driving_miles)::BIGINT AS mile_band, count(*) AS rides,
           avg(driving_miles) AS mean_routed, avg(m.trip_distance) AS mean_metered,
           median(m.trip_distance / driving_miles) AS median_ratio,
           count(*) FILTER (m.trip_distance > driving_miles) AS longer_rides
    FROM revised m JOIN resolved USING (request_id)
    WHERE isfinite(m.trip_distance) AND m.trip_distance > 0 AND driving_miles > 0
    GROUP BY mile_band"""
