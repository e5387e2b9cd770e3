"""Join helpers that choose between broadcast and shuffle joins based on measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from tickweave.plans.workspace import pin, pin_coalesced

BROADCAST_LIMIT_SETTING = "spark.tickweave.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
SALTS_SETTING = "spark.tickweave.joinSalts"
DEFAULT_SALTS = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which ignores filtering and aggregation."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_broadcastable(checkpointed_df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast limit.

    Spark's own estimate is unreliable: it ignores compression and the fan-out of an ``explode``.
    """
    size_bytes = (
        checkpointed_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return size_bytes <= get_broadcast_limit(checkpointed_df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, else a sort-merge join. Assumes no skew."""
    df = pin_coalesced(df)
    return df.hint("broadcast" if _is_broadcastable(df) else "merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed table or stream to a much smaller lookup table.

    The lookup is broadcast if its measured size is within ``spark.tickweave.broadcastLimitBytes``.
    Otherwise a salted sort-merge join with ``spark.tickweave.joinSalts`` salts spreads each hot
    key across tasks, and adaptive query execution (AQE) splits any partitions that are still
    too large. ``how`` must be inner, left, semi or anti.
    """
    lookup_df = pin(lookup_df)
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    num_salts = int(df.sparkSession.conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))
    # Unlike a random salt, a hash is stable on task retry. The partition ID spreads duplicates.
    salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    joined_df = df.withColumn("_salt", salt).join(
        replicated_df.hint("merge"), [*join_keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key in preparation for a join with a skewed table.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. Spark
    would skip that shuffle after a plain ``groupBy``, so the grouping keys are wrapped in a struct.
    """
    aggregated_df = df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return aggregated_df.select("_keys.*", *aggregated_df.columns[1:])
