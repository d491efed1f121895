"""DuckDB SQL reference queries for ``plans.evaluation``."""

from cabclock.plans.inputs_sql import (
    HASH_BUCKET,
    LABELLED_CTE,
    REVISED_CTE,
    SCORABLE_CTE,
    SCORED_CTE,
    TRIP_DISTANCES,
    all_finite,
    feature_list,
    finite_or_null,
    predicted,
)
from cabclock.schemas import FEATURES, MEASURE_COLUMNS

_ERROR_AGGREGATES = "count(*) AS trips, sqrt(avg(residual * residual)) AS rmse"

SCORED_TRIPS = f"""
    WITH RECURSIVE {SCORABLE_CTE},
    {predicted(f"SELECT trip_id AS id, {feature_list()} AS x FROM scorable")}
    SELECT trip_id, prediction, eta_minutes, {finite_or_null("log_min_duration")} - prediction AS residual
    FROM scorable JOIN predicted ON id = trip_id"""

MODEL_ERRORS = f"""
    WITH RECURSIVE {LABELLED_CTE},
    {predicted(f"SELECT trip_id AS id, {feature_list()} AS x FROM labelled", models="true")}
    SELECT model_name, {_ERROR_AGGREGATES}, exp(rmse) AS error_factor, avg(residual) AS mean_residual,
           avg(abs(min_duration - eta_minutes)) AS mae_minutes,
           row_number() OVER (ORDER BY rmse, model_name) = 1 AS is_best
    FROM (SELECT *, log_min_duration - prediction AS residual
          FROM labelled JOIN predicted ON id = trip_id)
    GROUP BY model_name"""

_BASELINES = {
    "overall_mean": "(SELECT avg(log_min_duration) FROM train)",
    "slot_mean": "coalesce(slot_mean, (SELECT avg(log_min_duration) FROM train))",
    "twelve_mph": "ln(1 + 5 * haversine_dist)",
}

BASELINE_ERRORS = f"""
    WITH {LABELLED_CTE},
    train AS (SELECT * FROM labelled WHERE {HASH_BUCKET} < 9),
    test AS (
        SELECT * FROM labelled LEFT JOIN (
            SELECT day_of_week, hour_of_day, avg(log_min_duration) AS slot_mean
            FROM train GROUP BY ALL
        ) USING (day_of_week, hour_of_day)
        WHERE {HASH_BUCKET} = 9
    )""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS baseline, count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse,
           exp(rmse) AS error_factor
    FROM (SELECT log_min_duration - {prediction} AS miss FROM test)"""
    for name, prediction in _BASELINES.items()
)

SEGMENT_ERRORS = f"WITH RECURSIVE {SCORED_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name}::BIGINT AS segment, {_ERROR_AGGREGATES},
           avg(residual) AS mean_residual,
           count(*) FILTER (min_duration <= eta_minutes) / count(*) AS on_time_share
    FROM scored WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("day_of_week", "hour_of_day", "pickup_zone_id", "eta_minutes")
)

DAILY_ERRORS = f"""
    WITH RECURSIVE {SCORED_CTE}
    SELECT pickup_datetime::DATE AS pickup_date, {_ERROR_AGGREGATES}, avg(residual) AS mean_residual,
           (sum(count(*)) OVER last_week)::BIGINT AS trips_7d,
           sqrt(sum(sum(residual * residual)) OVER last_week / sum(count(*)) OVER last_week)
           AS rmse_7d
    FROM scored WHERE pickup_datetime IS NOT NULL GROUP BY pickup_date
    WINDOW last_week AS (ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING)"""

BOUND_COVERAGE = f"""
    WITH margins AS MATERIALIZED (
        WITH RECURSIVE {SCORED_CTE}
        SELECT level, ordered[(len(ordered) * level + 999) // 1000] AS margin
        FROM (SELECT unnest([900, 990, 999]) AS level, list(residual ORDER BY residual) AS ordered
              FROM scored)
    ),
    rides AS MATERIALIZED (
        WITH RECURSIVE {REVISED_CTE},
        fresh AS (
            SELECT *, {TRIP_DISTANCES} FROM revised ANTI JOIN trips USING (trip_id)
            WHERE min_duration > 0 AND {all_finite(MEASURE_COLUMNS)}
        ),
        {predicted(f"SELECT trip_id AS id, {feature_list()} AS x FROM fresh")}
        SELECT min_duration, prediction FROM fresh JOIN predicted ON id = trip_id
    )
    SELECT level / 1000 AS promised_share, count(prediction) AS rides,
           avg((min_duration <= ceil(exp(prediction + margin)))::DOUBLE) AS arrived_share
    FROM margins LEFT JOIN rides ON true GROUP BY level"""

LARGEST_ERRORS = f"""
    WITH RECURSIVE {SCORED_CTE}
    SELECT pickup_zone_id,
           (row_number() OVER (PARTITION BY pickup_zone_id
                               ORDER BY round(abs(residual), 9) DESC, trip_id))::INTEGER
           AS miss_rank,
           trip_id, min_duration, eta_minutes, residual
    FROM scored WHERE pickup_zone_id IS NOT NULL QUALIFY miss_rank <= 10"""

IMPORTANCES = f"""
    WITH weights AS (
        SELECT model_name, feature_idx, sum(gain * row_count) AS weight,
               sum(weight) OVER (PARTITION BY model_name, tree_no) AS total
        FROM forest_nodes WHERE feature_idx IS NOT NULL AND gain IS NOT NULL
        GROUP BY model_name, tree_no, feature_idx
    ),
    shares AS (
        SELECT model_name, feature_idx,
               sum(weight / total) / sum(sum(weight / total)) OVER (PARTITION BY model_name)
               AS share
        FROM weights WHERE total > 0 GROUP BY model_name, feature_idx
    )
    SELECT model_name, feature_idx::INTEGER AS feature_idx, feature,
           coalesce(share, 0) AS importance,
           (row_number() OVER (PARTITION BY model_name
                               ORDER BY importance DESC, feature_idx))::INTEGER AS importance_rank
    FROM (SELECT model_name, unnest(range(10)) AS feature_idx, unnest({list(FEATURES)}) AS feature
          FROM (SELECT DISTINCT model_name FROM forest_nodes))
    LEFT JOIN shares USING (model_name, feature_idx)"""

_HOUR_POINTS = f"""
    SELECT {{'trip': trip_id, 'hour': leaving}} AS id, {feature_list(hour_of_day="leaving")} AS x
    FROM (SELECT *, unnest(range(24)) AS leaving FROM scorable)"""

HOURLY_PARTIAL_DEPENDENCE = f"""
    WITH RECURSIVE {SCORABLE_CTE}, {predicted(_HOUR_POINTS)}
    SELECT id['hour']::INTEGER AS hour_of_day, count(*) AS trips,
           avg(prediction) AS mean_prediction, avg(exp(prediction)) AS mean_minutes
    FROM predicted GROUP BY hour_of_day"""
