"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickweave.plans.ordered import range_partition_and_sort
from tickweave.plans.workspace import pin


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Return a uniform value in (0, 1) derived from a hash of each document's id and text.

    Unlike ``rand``, the value is stable across reruns, task retries and repartitioning. Different
    salts produce independent values.
    """
    doc_hash = xxhash64(lit(f"{salt} {seed}"), "doc_id", "text")
    return (shiftrightunsigned(doc_hash, 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest key hashes. ``keys`` must be a unique key.

    A pre-filter reduces the input to about twice that many rows. With the limit alone, every
    partition would send ``max_rows`` rows to a single task.
    """
    fraction = 2 * (max_rows + 50) / max(df.count(), 1)
    key_hash = xxhash64(*keys)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, one row per id.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null labels are ignored. If an id has
    multiple labels or texts, the maximum is used. Only the sampled ids are broadcast, so the corpus
    is not shuffled.
    """
    labels_by_doc = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    sampled_labels = bounded_sample(
        labels_by_doc.agg(F.max("label").alias("label")), ["doc_id"], max_rows
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each of ``values`` over the preceding rows with the same non-null key.

    Rows are range-partitioned evenly and only subtotals are exchanged between ranges, so a hot key
    is spread across many tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned = pin(
        range_partition_and_sort(df, keys, order_by).coalesce(parallelism)
    ).withColumns(dict(values))
    range_keys = [*keys, "_range"]

    def sum_preceding(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        total = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    offset_struct = struct(
        *[sum_preceding(name, keys, "_range").alias(name) for name in values]
    )
    range_offsets = (
        partitioned.groupBy(range_keys)
        .agg(*[F.sum(name).alias(name) for name in values])
        .select(*range_keys, offset_struct.alias("_carried"))
    )
    totals = [
        (sum_preceding(name, range_keys, "_row") + col("_carried")[name]).alias(name)
        for name in values
    ]
    return partitioned.join(range_offsets, range_keys).select(*df.columns, *totals)
