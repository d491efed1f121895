"""Join strategies for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cabclock.functions.draws import SEED
from cabclock.operators.sizing import is_broadcastable, materialize_if_large, stored
from cabclock.sources.inputs import create_report_df

# Sample size for hot key detection. It affects only partition balance, never the join result.
_PROBE_ROWS_PER_PARTITION = 2_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key; ``how`` is left, inner, semi or anti.

    - If the measured size of ``lookup_df`` is within the session's broadcast threshold, it is
      broadcast.
    - If ``df`` is within the threshold instead, as with a streaming micro-batch, ``lookup_df`` is
      first filtered with a broadcast semi-join, so the full table is scanned but not shuffled.
    - Otherwise both sides are shuffled, and hot keys are salted using the ``salt_by`` column and
      the source partition ID.

    A large ``df`` is materialized to inspect its keys. To avoid this, pass as ``probe`` any
    DataFrame that is cheap to read and has all the same keys.
    """
    join_keys = list(join_keys)
    lookup_df = stored(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    if probe is None:
        df = probe = stored(df)
    if is_broadcastable(keys_df := probe.select(join_keys)):
        return df.join(
            lookup_df.join(broadcast(keys_df.distinct()), join_keys, "left_semi"),
            join_keys,
            how,
        )
    if hot_keys := _find_hot_keys(probe, join_keys):
        return _salted_join(df, lookup_df, join_keys, salt_by, how, hot_keys)
    # Force a sort-merge join, or Spark would broadcast a large side whose files compress well.
    return df.join(lookup_df.hint("merge"), join_keys, how)


def anti_join_large_table(
    df: DataFrame, large_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in the much larger ``large_df``.

    Keys must be unique on both sides. Filtering ``large_df`` with a semi-join first lets Spark
    scan it without shuffling it.
    """
    join_keys = list(join_keys)
    df = materialize_if_large(df)
    return df.join(
        large_df.select(join_keys).join(df, join_keys, "left_semi"),
        join_keys,
        "left_anti",
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str,
    hot_keys: list,
) -> DataFrame:
    """Join on salted keys, replicating only the hot keys' lookup rows, once per salt bucket."""
    hot_keys_df = broadcast(
        create_report_df(df.sparkSession, hot_keys, "_key bigint, _ways bigint")
    )

    def with_bucket_count(side_df: DataFrame) -> DataFrame:
        side_df = side_df.withColumn("_key", xxhash64(*join_keys)).join(
            hot_keys_df, "_key", "left"
        )
        return side_df.drop("_key").fillna({"_ways": 1})

    salt = pmod(xxhash64(salt_by, spark_partition_id()), "_ways")
    df = with_bucket_count(df).withColumn("_salt", salt).drop("_ways")
    lookup_df = with_bucket_count(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _ways - 1))")
    )
    return df.join(
        lookup_df.drop("_ways").hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each key that would exceed half a shuffle partition.

    There are at most two such keys per partition, so the list is safe to collect and broadcast.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = max(df.count(), 1)
    sample_size = min(row_count, num_partitions * _PROBE_ROWS_PER_PARTITION)
    bucket_count = ceil(count("*") * 2 * num_partitions / sample_size).alias("ways")
    sample_by_key = df.sample(sample_size / row_count, SEED).groupBy(
        xxhash64(*join_keys)
    )
    return sample_by_key.agg(bucket_count).filter("ways > 1").collect()
