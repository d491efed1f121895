"""Mapping from each query that can be expressed in SQL to its reference SQL."""

from cabclock.plans import (
    cleaning,
    cleaning_sql,
    demand,
    demand_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    loading,
    loading_sql,
    places,
    places_sql,
    serving,
    serving_sql,
)

REFERENCE_SQL = {
    loading.ingest_trip_csv: loading_sql.VALID_CSV_TRIPS,
    loading.csv_quarantine: loading_sql.INVALID_CSV_LINES,
    loading.infer_csv_schema: loading_sql.COLUMN_TYPES,
    loading.load_csv_inferred: loading_sql.INFERRED_COLUMNS,
    loading.stream_ingest_trip_files: loading_sql.FILE_SUMMARY,
    loading.prepare_trips: loading_sql.PREPARED_TRIPS,
    loading.elapsed_ride_minutes: loading_sql.ELAPSED_TIMES,
    loading.merge_trip_history: loading_sql.MERGED_HISTORY,
    loading.stream_prepare_trips: loading_sql.LATEST_REVISIONS,
    cleaning.trip_column_profile: cleaning_sql.COLUMN_PROFILE,
    cleaning.validate_trips: cleaning_sql.VIOLATIONS,
    cleaning.clean_trips: cleaning_sql.CLEAN_TRIPS,
    cleaning.feature_vectors: cleaning_sql.FEATURE_VECTORS,
    cleaning.hash_split_trim: cleaning_sql.TRIMMED_HASH_SPLIT,
    cleaning.trim_rejects: cleaning_sql.REJECTED_TRIPS,
    cleaning.trim_outliers_fit: cleaning_sql.TRIMMED_DISTANCES,
    cleaning.trim_outliers_apply: cleaning_sql.FENCED_RIDES,
    cleaning.zone_outlier_trim: cleaning_sql.TRIMMED_BY_ZONE,
    cleaning.repeated_outlier_trim: cleaning_sql.TRIM_PASSES,
    places.parse_geocode_replies: places_sql.GEOCODE_RESULTS,
    places.parse_distance_replies: places_sql.DISTANCE_OUTCOMES,
    places.build_gazetteer: places_sql.GAZETTEER,
    places.build_route_distances: places_sql.ROUTE_DISTANCES,
    places.sql_route_distances: places_sql.STRAIGHT_DISTANCES,
    places.unresolved_requests: places_sql.LOOKUP_STATES,
    places.missing_geocodes: places_sql.GEOCODE_WORKLIST,
    places.missing_route_distances: places_sql.DISTANCE_WORKLIST,
    places.geocode_as_of_request: places_sql.LOCATIONS_AS_OF_REQUEST,
    places.nearest_place: places_sql.NEAREST_PLACES,
    places.routed_vs_metered_miles: places_sql.ROUTED_VS_METERED_MILES,
    serving.request_features: serving_sql.REQUEST_FEATURES,
    serving.score_requests: serving_sql.ANSWERS,
    serving.advise_departure: serving_sql.DEPARTURE_ADVICE,
    serving.advise_now: serving_sql.ADVICE_AT_FROZEN_TIME,
    serving.advice_outcomes: serving_sql.ADVICE_OUTCOMES,
    serving.departure_candidates: serving_sql.DEPARTURE_CHOICES,
    serving.advise_departure_no_wrap: serving_sql.UNWRAPPED_ADVICE,
    serving.advice_savings_by_hour: serving_sql.SAVINGS_BY_HOUR,
    serving.route_timetable: serving_sql.TIMETABLE,
    serving.score_with_estimated_distance: serving_sql.ESTIMATED_ANSWERS,
    serving.arrival_bounds: serving_sql.ARRIVAL_BOUNDS,
    serving.explain_eta: serving_sql.CONTRIBUTIONS,
    serving.compare_model_answers: serving_sql.ANSWER_CHANGES,
    serving.stream_score_requests: serving_sql.SHORT_ANSWERS,
    serving.stream_departure_advice: serving_sql.DEPARTURE_ADVICE,
    serving.stream_fresh_lookups: serving_sql.ANSWERS_AS_LOGGED,
    serving.stream_quote_accuracy: serving_sql.QUOTE_ACCURACY,
    demand.request_calendar_parts: demand_sql.CITY_CALENDAR,
    demand.frequent_routes: demand_sql.FREQUENT_ROUTES,
    demand.stream_request_demand: demand_sql.HOURLY_DEMAND,
    history.weekly_duration_profile: history_sql.WEEKLY_PROFILE,
    history.duration_histogram: history_sql.LOG_HISTOGRAM,
    history.zone_pair_travel_times: history_sql.ZONE_MATRIX,
    history.historical_eta: history_sql.HISTORICAL_ETAS,
    history.observed_departure_savings: history_sql.OBSERVED_SAVINGS,
    history.recent_zone_traffic: history_sql.RECENT_TRAFFIC,
    history.quickest_zone_paths: history_sql.SHORTEST_PATHS,
    history.feature_correlations: history_sql.CORRELATIONS,
    history.feature_drift: history_sql.DRIFT,
    history.hourly_distance_regression: history_sql.HOURLY_DISTANCE_REGRESSIONS,
    history.stream_duration_stats: history_sql.DURATION_STATS,
    history.stream_zone_speeds: history_sql.ZONE_SPEEDS,
    evaluation.score_trips: evaluation_sql.SCORED_TRIPS,
    evaluation.evaluate_saved_models: evaluation_sql.MODEL_ERRORS,
    evaluation.baseline_errors: evaluation_sql.BASELINE_ERRORS,
    evaluation.error_by_segment: evaluation_sql.SEGMENT_ERRORS,
    evaluation.daily_error_trend: evaluation_sql.DAILY_ERRORS,
    evaluation.arrival_bound_coverage: evaluation_sql.BOUND_COVERAGE,
    evaluation.worst_predictions: evaluation_sql.LARGEST_ERRORS,
    evaluation.saved_model_importances: evaluation_sql.IMPORTANCES,
    evaluation.hourly_partial_dependence: evaluation_sql.HOURLY_PARTIAL_DEPENDENCE,
}
