"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours readability over performance and deliberately uses different techniques from the
Spark code, so the two implementations cross-check each other. It expects one view per input table.
"""

from cabclock.schemas import FEATURES, MEASURE_COLUMNS, STORED_FEATURES


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def all_finite(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"coalesce(isfinite({column}), false)" for column in columns)


def haversine_miles(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    haversine = f"""least(1, greatest(0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)))"""
    return f"""(CASE WHEN {all_finite((lat1, lng1, lat2, lng2))}
        THEN 2 * 3958.754641::DOUBLE * atan2(sqrt({haversine}), sqrt(1 - {haversine})) END)"""


def distance_columns(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return f"""{haversine_miles(lat1, lng1, lat2, lng2)} AS haversine_dist,
        {haversine_miles(lat1, "0", lat2, "0")} AS lat_dist, {haversine_miles("0", lng1, "0", lng2)} AS long_dist"""


def key(address: str) -> str:
    return rf"nullif(trim(regexp_replace(lower({address}), '[ \t\r\n+]+', ' ', 'g'), ' '), '')"


def json_number(document: str, path: str) -> str:
    return f"""(CASE WHEN json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN json_extract({document}, '{path}')::DOUBLE END)"""


def feature_list(**overrides: str) -> str:
    return f"[{', '.join(overrides.get(name, name) for name in FEATURES)}]::DOUBLE[]"


def predicted(features_query: str, models: str = "model_name = 'live'") -> str:
    """Build the ``walk`` and ``predicted`` CTEs for a query of ``id`` and feature list ``x``."""
    return f"""
    points AS MATERIALIZED ({features_query}),
    walk AS (
        SELECT p.id, n.model_name, n.tree_no, n.node_no, n.feature_idx, n.threshold, n.node_value,
               NULL::INTEGER AS decided_by, 0::DOUBLE AS step
        FROM points p, forest_nodes n WHERE n.node_no = 1 AND {models}
        UNION ALL
        SELECT w.id, n.model_name, n.tree_no, n.node_no, n.feature_idx, n.threshold, n.node_value,
               w.feature_idx, n.node_value - w.node_value
        FROM (SELECT walk.*, 2 * node_no + (x[feature_idx + 1] > threshold)::INTEGER AS child
              FROM walk JOIN points USING (id)) w
        JOIN forest_nodes n
          ON n.model_name = w.model_name AND n.tree_no = w.tree_no AND n.node_no = w.child
    ),
    predicted AS (
        SELECT id, model_name, sum(leaf ORDER BY tree_no) / count(*) AS prediction,
               ceil(exp(prediction))::BIGINT AS eta_minutes
        FROM (SELECT id, model_name, tree_no, arg_max(node_value, node_no) AS leaf
              FROM walk GROUP BY id, model_name, tree_no)
        GROUP BY id, model_name
    )"""


TRIP_DISTANCES = distance_columns(
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
)
HASH_BUCKET = "(('0x' || substr(md5(trip_id::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER"

TIMED_CTE = (
    "timed AS (SELECT * FROM trips WHERE isfinite(min_duration) AND min_duration > 0)"
)
SCORABLE_CTE = f"""
    scorable AS (SELECT *, {TRIP_DISTANCES} FROM trips WHERE {all_finite(STORED_FEATURES)})"""
LABELLED_CTE = f"""
    labelled AS (
        SELECT *, {TRIP_DISTANCES} FROM trips WHERE min_duration > 0 AND {all_finite(MEASURE_COLUMNS)}
    )"""
SCORED_CTE = f"""{LABELLED_CTE},
    {predicted(f"SELECT trip_id AS id, {feature_list()} AS x FROM labelled")},
    scored AS (
        SELECT *, log_min_duration - prediction AS residual
        FROM labelled JOIN predicted ON id = trip_id
    )"""

REVISED_CTE = """
    revised AS (
        SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS min_duration,
               CASE WHEN min_duration > 0 THEN ln(min_duration) END AS log_min_duration,
               (isodow(pickup_datetime) - 1)::INTEGER AS day_of_week,
               hour(pickup_datetime)::INTEGER AS hour_of_day
        FROM meter_records
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC) = 1
    )"""

VALID_BODY = "CASE WHEN json_valid(body) THEN body END"

PLACES_CTE = f"""
    geocoded AS (
        SELECT reply_id, fetched_at, {key("address")} AS address_key,
               {json_number("document", "$.results[0].geometry.location.lat")} AS lat,
               {json_number("document", "$.results[0].geometry.location.lng")} AS lng
        FROM (SELECT *, {VALID_BODY} AS document FROM geocode_replies)
    ),
    places AS (
        SELECT address_key, lat, lng, reply_id, fetched_at FROM geocoded
        WHERE address_key IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY address_key ORDER BY fetched_at DESC, reply_id DESC) = 1
    )"""

ROUTES_CTE = rf"""
    measured AS (
        SELECT *, CASE WHEN json_type(document, '$.rows[0].elements[0].distance.text') = 'VARCHAR'
                       THEN document ->> '$.rows[0].elements[0].distance.text' END AS distance_text,
               CASE WHEN regexp_full_match(trim(distance_text, ' mi'), '[0-9]+(\.[0-9]+)?')
                    THEN trim(distance_text, ' mi')::DOUBLE END AS driving_miles
        FROM (SELECT *, {VALID_BODY} AS document FROM distance_replies)
    ),
    routes AS (
        SELECT origin_lat, origin_lng, dest_lat, dest_lng, driving_miles, reply_id, fetched_at
        FROM measured WHERE driving_miles IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY origin_lat, origin_lng, dest_lat, dest_lng
                                   ORDER BY fetched_at DESC, reply_id DESC) = 1
    )"""

REQUESTS_CTE = f"""
    asked AS (
        SELECT DISTINCT *, {key("origin")} AS origin_key, {key("destination")} AS destination_key
        FROM trip_requests
    )"""

LOCATED_CTE = f"""{REQUESTS_CTE}, {PLACES_CTE},
    located AS (
        SELECT a.*, o.lat AS origin_lat, o.lng AS origin_lng, d.lat AS dest_lat, d.lng AS dest_lng
        FROM asked a
        LEFT JOIN places o ON o.address_key = a.origin_key
        LEFT JOIN places d ON d.address_key = a.destination_key
    )"""

FEATURES_AND_STATUS = f"""driving_miles AS trip_distance,
               origin_lng AS pickup_longitude, origin_lat AS pickup_latitude,
               dest_lng AS dropoff_longitude, dest_lat AS dropoff_latitude,
               (isodow(requested_at) - 1)::INTEGER AS day_of_week,
               hour(requested_at)::INTEGER AS hour_of_day,
               {distance_columns("origin_lat", "origin_lng", "dest_lat", "dest_lng")},
               CASE WHEN origin_lat IS NULL THEN 'no_origin'
                    WHEN dest_lat IS NULL THEN 'no_destination'
                    WHEN driving_miles IS NULL THEN 'no_distance' ELSE 'ok' END AS status"""

RESOLVED_CTE = f"""{LOCATED_CTE}, {ROUTES_CTE},
    looked_up AS (
        SELECT l.*, driving_miles, {FEATURES_AND_STATUS}
        FROM located l LEFT JOIN routes USING (origin_lat, origin_lng, dest_lat, dest_lng)
    ),
    resolved AS (SELECT * FROM looked_up WHERE status = 'ok')"""
