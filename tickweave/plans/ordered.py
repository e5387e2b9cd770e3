"""Skew-resistant window operations that never process a key's full history in one task.

``Window.partitionBy("symbol")`` sorts the busiest symbol in a single task. These functions
split each key's rows into blocks and process the blocks in parallel. Blocks exchange only the
data they need: overlapping boundary rows, or one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from tickweave.functions.clock import bucket_index
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns computed over a bounded range of the integer ``position``.

    ``build_columns`` receives a window ordered by ``position``. For each row, the window covers
    at least the same key's rows from ``position - before`` to ``position + after``. Rows near a
    block boundary are replicated to neighbouring blocks, so only one shuffle is needed.
    """
    target_blocks = sequence(
        bucket_index(position - after, block_size),
        bucket_index(position + before, block_size),
    )
    window = Window.partitionBy("_block", *keys).orderBy("_position")
    return (
        df.select(
            "*", position.alias("_position"), explode(target_blocks).alias("_block")
        )
        .withColumns(dict(build_columns(window)))
        .filter(col("_block") == bucket_index("_position", block_size))
        .drop("_position", "_block")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``values`` from the previous row with the same non-null key, regardless of the gap.

    ``position`` must be an integer that is unique within a key. ``df`` is read twice, so
    checkpoint it with ``pin`` if it is expensive and does not end in a reusable shuffle.
    """
    block_keys = ["_block", *keys]
    blocked_df = df.withColumns({"_block": _block_key(position, block_size), **values})
    lagged_values = lag(struct(*values))
    carryover_df = (
        blocked_df.groupBy(block_keys)
        .agg(*[max_by(name, position).alias(name) for name in values])
        .select(
            *block_keys,
            lagged_values.over(_block_summary_window(keys)).alias("_carried")
        )
    )
    block_window = Window.partitionBy(block_keys).orderBy(position)
    return (
        blocked_df.join(carryover_df, block_keys)
        .withColumn("_previous", coalesce(lagged_values.over(block_window), "_carried"))
        .select(*df.columns, "_previous.*")
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    values: Mapping[str, Column],
    include_own: bool = False,
) -> DataFrame:
    """Add the running maximum of each of ``values`` over earlier rows with the same non-null key.

    ``position`` and ``df`` have the same requirements as in ``with_previous``.
    """
    block_keys = ["_block", *keys]
    blocked_df = df.withColumns({"_block": _block_key(position, block_size), **values})
    prior_blocks = _block_summary_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_blocks_max = struct(
        *[F.max(name).over(prior_blocks).alias(name) for name in values]
    )
    carryover_df = (
        blocked_df.groupBy(block_keys)
        .agg(*[F.max(name).alias(name) for name in values])
        .select(*block_keys, prior_blocks_max.alias("_carried"))
    )
    running_window = (
        Window.partitionBy(block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    running_max_columns = [
        greatest(F.max(name).over(running_window), col("_carried")[name]).alias(name)
        for name in values
    ]
    return blocked_df.join(carryover_df, block_keys).select(
        *df.columns, *running_max_columns
    )


def _block_key(position: Column, block_size: int) -> Column:
    """Return the block index as a non-nullable column.

    With a nullable join key, Spark would push a null filter down to only one of the two scans
    of the input, which would prevent shuffle reuse.
    """
    return coalesce(bucket_index(position, block_size), lit(0))


def _block_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's summary rows (one per block), ordered by block."""
    return Window.partitionBy(*keys).orderBy("_block")


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into evenly sized range partitions, regardless of key or time skew.

    Adds ``_range``, the partition ID, and ``_row``, an ID that increases in sort order and is
    consecutive within a partition. Range boundaries are sampled and vary between evaluations,
    so read the result only once or checkpoint it with ``pin``.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.withColumns(
        {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a zero-based ``row_number`` per non-null key, in ``order_by`` order and in parallel."""
    sorted_df = pin(range_partition_and_sort(df, keys, order_by))
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    prior_row_count = F.sum("_rows").over(cumulative_window) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(*keys, "_range", (prior_row_count - col("_first")).alias("_offset"))
    )
    return lookup_join(sorted_df, offsets_df, [*keys, "_range"]).select(
        *df.columns, (col("_row") + col("_offset")).alias(name)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in ``order_by`` order, ranked from 1 in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies
    the limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n
    )
