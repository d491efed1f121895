"""Strict JSON parsing: the whole string must be valid, and values keep their JSON type.

Spark's JSON readers stop after the first value, so ``{"a": 1} junk`` would pass as valid. To catch
this, the string is wrapped in an array with its own hash appended as a sentinel. The sentinel is
parsed as the second element only if the string was exactly one JSON value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cabclock.functions.numeric import finite_or_null_sql


def extract_json_paths(rows: DataFrame, text: str, **paths: str) -> DataFrame:
    """Parse ``text`` once, and add a variant column for each path, such as ``$.results[0]``.

    Also adds ``valid_json``. Where it is false, all extracted columns are null.

    If an object has duplicate keys, the last value wins. This requires a session config that Spark
    reads at execution time, so the config is enabled here and never restored.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = f"xxhash64({text})"
    wrapped_json = expr(
        f"try_parse_json(concat('[', {text}, ',', string({sentinel}), ']'))"
    )
    is_valid = expr(f"try_variant_get(_sealed, '$[1]', 'bigint') <=> {sentinel}")
    variant_cols = {
        name: expr(f"if(valid_json, try_variant_get(_sealed, '$[0]{path[1:]}'), NULL)")
        for name, path in paths.items()
    }
    parsed_df = rows.withColumn("_sealed", wrapped_json).withColumn(
        "valid_json", is_valid
    )
    return parsed_df.withColumns(variant_cols).drop("_sealed")


def json_number(variant_col: str, path: str = "$") -> Column:
    """Extract the finite number at ``path``; null for anything else, such as ``"40.7"``."""
    value_type = f"schema_of_variant(try_variant_get({variant_col}, '{path}'))"
    number = finite_or_null_sql(f"try_variant_get({variant_col}, '{path}', 'double')")
    return expr(
        f"CASE WHEN {value_type} NOT IN ('STRING', 'BOOLEAN') THEN {number} END"
    )


def json_string(variant_col: str) -> Column:
    """Extract the string from a variant column; null for any other type."""
    return expr(
        f"CASE WHEN schema_of_variant({variant_col}) = 'STRING' THEN string({variant_col}) END"
    )
