"""DuckDB SQL reference queries for ``plans.loading``."""

from cabclock.plans.inputs_sql import REVISED_CTE, finite_or_null
from cabclock.schemas import TRIPS_SCHEMA

_COLUMN_TYPES = {
    field.name: field.dataType.simpleString().removesuffix("_ntz")
    for field in TRIPS_SCHEMA
}
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _matches_type(expr: str, dtype: str) -> str:
    return f"""(regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}')
        AND coalesce(isfinite(try_cast({expr} AS {dtype})), false))"""


_FIRST_INVALID_CASES = " ".join(
    f"WHEN fields[{i}] <> '' AND NOT {_matches_type(f'fields[{i}]', dtype)} THEN '{name}'"
    for i, (name, dtype) in enumerate(_COLUMN_TYPES.items(), start=1)
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(nullif(fields[{i}], '') AS {dtype}) AS {name}"
    for i, (name, dtype) in enumerate(_COLUMN_TYPES.items(), start=1)
)
_CHECKED_CTE = f"""
    all_split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                  THEN list_transform(
                      regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                      lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) END AS fields
        FROM trip_csv_lines
    ),
    split AS (FROM all_split WHERE line_no <> 1 AND trim(line_text, ' ') <> ''),
    checked AS (
        SELECT *, {_TYPED_COLUMNS},
               CASE WHEN len(fields) = 13 THEN CASE {_FIRST_INVALID_CASES} END END AS bad_column,
               CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) <> 13 THEN 'field_count'
                    WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
        FROM split
    )"""

VALID_CSV_TRIPS = f"""
    WITH {_CHECKED_CTE} SELECT file_name, {", ".join(_COLUMN_TYPES)} FROM checked WHERE reason IS NULL"""

INVALID_CSV_LINES = f"""
    WITH {_CHECKED_CTE}
    SELECT file_name, line_no, line_text, reason, bad_column
    FROM checked WHERE reason IS NOT NULL"""

FILE_SUMMARY = f"""
    WITH {_CHECKED_CTE}
    SELECT file_name, count(*) FILTER (reason IS NULL) AS good_rows, count(reason) AS bad_lines,
           count(*) FILTER (reason IS NULL AND min_duration > 0) AS positive_rows,
           min(pickup_datetime) FILTER (reason IS NULL) AS first_pickup,
           max(pickup_datetime) FILTER (reason IS NULL) AS last_pickup
    FROM checked GROUP BY file_name"""

_NARROWEST_TYPE_CASES = " ".join(
    f"WHEN bool_and({_matches_type('text', dtype)}) THEN '{dtype}'"
    for dtype in _TYPE_PATTERNS
)

COLUMN_TYPES = f"""
    WITH {_CHECKED_CTE},
    cells AS (
        SELECT file_name, unnest(range(1, 14)) AS column_no, unnest(fields) AS text
        FROM split WHERE len(fields) = 13
    ),
    per_file AS (
        SELECT file_name, column_no, count(*) AS value_count, CASE {_NARROWEST_TYPE_CASES} END AS file_type
        FROM cells WHERE text <> '' GROUP BY ALL
    ),
    per_folder AS (
        SELECT column_no, CASE {_NARROWEST_TYPE_CASES} END AS folder_type
        FROM cells WHERE text <> '' GROUP BY ALL
    )
    SELECT file_name, column_no::INTEGER AS column_no, coalesce(value_count, 0) AS value_count,
           coalesce(file_type, 'string') AS file_type,
           coalesce(folder_type, 'string') AS folder_type
    FROM (SELECT file_name, unnest(range(1, 14)) AS column_no
          FROM (SELECT DISTINCT file_name FROM trip_csv_lines))
    LEFT JOIN per_file USING (file_name, column_no) LEFT JOIN per_folder USING (column_no)"""

INFERRED_COLUMNS = f"""
    WITH {_CHECKED_CTE},
    header AS (SELECT fields AS names FROM all_split WHERE line_no = 1 ORDER BY file_name LIMIT 1),
    judged AS (
        SELECT fields, coalesce(len(fields) = len(names), false) AS is_loaded
        FROM split, header WHERE fields IS DISTINCT FROM names
    ),
    typed AS (
        SELECT column_no, count(*) AS filled, CASE {_NARROWEST_TYPE_CASES} END AS kind,
               min(try_cast(text AS DOUBLE)) AS low, max(try_cast(text AS DOUBLE)) AS high
        FROM (SELECT generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
              FROM judged WHERE is_loaded)
        WHERE text <> '' GROUP BY ALL
    )
    SELECT column_no::INTEGER AS column_no, nullif(replace(name, '""', '"'), '') AS column_name,
           coalesce(kind, 'string') AS column_type, loaded_rows - coalesce(filled, 0) AS null_count,
           CASE WHEN kind <> 'timestamp' THEN low END AS min_value,
           CASE WHEN kind <> 'timestamp' THEN high END AS max_value, loaded_rows, bad_lines
    FROM (SELECT generate_subscripts(names, 1) AS column_no, unnest(names) AS name FROM header)
    LEFT JOIN typed USING (column_no),
         (SELECT count(*) FILTER (is_loaded) AS loaded_rows,
                 count(*) FILTER (NOT is_loaded) AS bad_lines FROM judged)"""

_TRIP_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
    for name, dtype in _COLUMN_TYPES.items()
)

METERED_TRIPS = f"""
    WITH {REVISED_CTE} SELECT {_TRIP_COLUMNS} FROM revised WHERE revised.min_duration IS NOT NULL"""

PREPARED_TRIPS = f"""
    SELECT * REPLACE (date_trunc('second', pickup_datetime) AS pickup_datetime)
    FROM ({METERED_TRIPS})"""


def _utc_candidates(local_time_col: str) -> str:
    """Build a query for the possible UTC values of a local timestamp (UTC-4 or UTC-5)."""
    return f"""
        SELECT trip_id, behind, {local_time_col} + behind * INTERVAL 1 HOUR AS utc
        FROM (SELECT *, unnest([4, 5]) AS behind FROM revised)
        WHERE timezone('US/Eastern', timezone('UTC', utc)) = {local_time_col}"""


ELAPSED_TIMES = f"""
    WITH {REVISED_CTE},
    chosen AS (
        SELECT trip_id, p.utc AS pickup_utc, d.utc AS dropoff_utc,
               (epoch_us(d.utc) - epoch_us(p.utc)) / 6e7 AS elapsed_minutes,
               CASE WHEN count(*) OVER (PARTITION BY trip_id) > 1 THEN 'repeated'
                    WHEN p.behind <> d.behind THEN 'shifted' ELSE 'plain' END AS state
        FROM ({_utc_candidates("pickup_datetime")}) p JOIN ({_utc_candidates("dropoff_datetime")}) d
        USING (trip_id)
        QUALIFY row_number() OVER (
            PARTITION BY trip_id ORDER BY elapsed_minutes < 0, abs(elapsed_minutes), p.utc) = 1
    )
    SELECT trip_id, pickup_utc, dropoff_utc, min_duration AS clock_minutes, elapsed_minutes,
           coalesce(state, 'skipped') AS clock_state
    FROM revised LEFT JOIN chosen USING (trip_id) WHERE min_duration IS NOT NULL"""

MERGED_HISTORY = f"""
    WITH prepared AS ({METERED_TRIPS})
    SELECT *, CASE WHEN trip_id IN (SELECT trip_id FROM trips) THEN 'updated' ELSE 'inserted' END
              AS change_kind
    FROM prepared
    UNION ALL
    SELECT {_TRIP_COLUMNS}, 'kept' FROM trips ANTI JOIN prepared USING (trip_id)"""

LATEST_REVISIONS = f"""
    WITH {REVISED_CTE}
    SELECT trip_id, revision, pickup_datetime, day_of_week, hour_of_day, min_duration,
           log_min_duration
    FROM revised"""
