"""Deterministic pseudo-random numbers derived from a hash of the row key.

Unlike ``randomSplit`` they need no sort, and are stable across reruns, task retries and
repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

SEED = 123


def uniform(key: str, seed: int = SEED) -> Column:
    """Hash the key to a uniform value in [0, 1). Different seeds give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def md5_bucket(key: str, num_buckets: int = 10) -> Column:
    """Bucket by the first eight MD5 hex digits of the key string, reproducible in any engine."""
    hex_prefix = substring(md5(col(key).cast("string")), 1, 8)
    return (conv(hex_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")
