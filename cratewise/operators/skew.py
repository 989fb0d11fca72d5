"""Table size estimation and hot key detection.

These results are only used to choose between equivalent query plans, so estimates are sufficient.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

from cratewise.session import get_shuffle_partitions

_NEGLIGIBLE_BYTES = 1024 * 1024
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# Salted keys are hash-partitioned, so many small salt buckets are needed to balance the partitions.
_SALTS_PER_PARTITION = 32


def broadcast_limit(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df)


def hash_keys(keys: Sequence[str]) -> Column:
    """Return the hash of the key columns, used to identify hot keys."""
    return xxhash64(*keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if its rows would fill more than half a shuffle partition. The number of hot keys
    is therefore less than twice the partition count, regardless of table size.
    """
    if estimated_bytes(df) <= min(broadcast_limit(df), _NEGLIGIBLE_BYTES):
        return {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sampled_df = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    key_counts_df = (
        sampled_df.select(hash_keys(keys).alias("key")).rollup("key").count()
    )
    top_key_counts = dict(
        key_counts_df.orderBy(desc("count")).take(2 * num_partitions + 1)
    )
    sample_size = top_key_counts.pop(None, 0)
    return {
        key_hash: math.ceil(count / sample_size * num_partitions * _SALTS_PER_PARTITION)
        for key_hash, count in top_key_counts.items()
        if count >= _MIN_SAMPLED_ROWS and 2 * count * num_partitions > sample_size
    }
