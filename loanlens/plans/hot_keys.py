"""Detect hot keys: keys with too many rows for a single task.

Detection only affects partitioning. Query results do not depend on which keys are flagged as hot.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.plans.sizing import shuffle_partitions

# Session config key for the row count below which a key is not worth splitting.
MIN_ROWS_SETTING = "spark.loanlens.hotKeyMinRows"
_DEFAULT_MIN_ROWS = 5000

_MIN_SAMPLED_ROWS = 50
_MIN_PARTITION_FRACTION = 1 / 8
# Any key ranked beyond this limit holds at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def estimate_hot_key_shares(keys_df: DataFrame) -> dict[int, float]:
    """Map each hot key's hash to its share of the rows, estimated from a sample."""
    min_rows = int(
        keys_df.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))
    )
    most_frequent = (
        keys_df.sample(min(_MIN_SAMPLED_ROWS / min_rows, 1.0), seed=0)
        .rollup(key_hash(keys_df.columns))
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS + 1)
    )
    counts = dict(most_frequent.collect())
    sample_size = counts.pop(None, 0)
    min_count = sample_size * _MIN_PARTITION_FRACTION / shuffle_partitions(keys_df)
    return {
        hash_value: count / sample_size
        for hash_value, count in counts.items()
        if count >= min_count
    }


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a single 64-bit value. Null keys are supported."""
    return F.xxhash64(*keys)


def is_hot(keys: Sequence[str], hot_hashes: Collection[int]) -> Column:
    """Return whether a row has a hot key. The result is never null."""
    return key_hash(keys).isin(*hot_hashes)
