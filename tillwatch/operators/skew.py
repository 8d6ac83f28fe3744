"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwatch.functions.basic import ColumnOrName, as_column
from tillwatch.session import get_shuffle_partitions

# Session config: the approximate row count that a key must exceed to be treated as hot.
HOT_KEY_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Keys are counted in a sample sized to contain about this many rows of a key at that threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 200

# Salts are hashed to partitions. Using several per partition's worth of rows evens out collisions.
_SALTS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, key: ColumnOrName) -> dict[Hashable, float]:
    """Return the keys that would fill over half an average shuffle partition, with their row shares.

    There are at most twice as many hot keys as partitions, regardless of table size. The shares
    are estimates, so they may be used to route rows but must never affect a result.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = _SAMPLE_ROWS_PER_HOT_KEY / max(min_rows, _SAMPLE_ROWS_PER_HOT_KEY)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    top_counts = (
        df.select(as_column(key).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .agg(count("*").alias("size"), grouping("key").alias("is_total"))
        .filter(col("size") > min_rows * fraction)
        .orderBy(desc("is_total"), desc("size"))
        .take(max_hot_keys + 1)
    )
    shares = {row.key: row.size / top_counts[0].size for row in top_counts[1:]}
    return {value: share for value, share in shares.items() if share > 1 / max_hot_keys}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName = "transaction_id",
) -> DataFrame:
    """Left-join ``lookup_df``, salting each hot key in proportion to its share of the rows.

    Only the lookup rows of hot keys are replicated. ``salt_by`` must vary within a key, the join
    keys must have the same types on both sides, and ``df`` should be cheap to read, as it is
    sampled first. Spark decides whether ``lookup_df`` is small enough to broadcast instead.
    """
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup_df, list(keys), "left")
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt_counts = [math.ceil(share * total_salts) for share in hot_keys.values()]
    num_salts = map_from_arrays(
        lit([*hot_keys]).cast("array<bigint>"), lit(salt_counts)
    )[key_hash]
    is_hot = key_hash.isin(*hot_keys)
    row_salt = when(is_hot, pmod(F.hash(salt_by), lit(num_salts))).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [*keys, "_salt"], "left")
        .drop("_salt")
    )
