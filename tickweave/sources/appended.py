"""Append-only Parquet tables for batch and streaming jobs. Files are never modified or deleted.

Writes never list existing files, so the cost of a micro-batch does not grow with the table.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, max_by
from pyspark.sql.types import StructType

from tickweave.sources import files
from tickweave.sources.tables import write_files


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with an explicit schema. Reads as empty until the first write."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        fields = StructType.fromDDL(self.schema)
        return df.select([col(field.name).cast(field.dataType) for field in fields])

    def append(self, df: DataFrame) -> None:
        """Append rows, writing only to the affected partitions."""
        write_files(
            self.conform(df), self.path, self.partition_by, self.sort_by, "append"
        )

    def read(self, partitions: Sequence[str] = ("",), **options: str) -> DataFrame:
        """Read the whole table, or the given partition directories without listing the others."""
        paths = [f"{self.path}/{name}" for name in partitions]
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            reader = self.spark.read.schema(self.schema).options(
                basePath=self.path, **options
            )
            return self.conform(reader.parquet(*existing_paths))
        null_columns = [
            lit(None).alias(name) for name in StructType.fromDDL(self.schema).names
        ]
        # The optimizer sees an empty relation and prunes the joins and shuffles that depend on it.
        return self.conform(self.spark.range(1).select(null_columns).limit(0))


class UpsertTable:
    """A merge-on-read table that returns the most recently written row for each key.

    Upserts are idempotent, so replaying a micro-batch does not change query results.
    """

    def __init__(self, table: ParquetTable, keys: Sequence[str]):
        self.changes = replace(table, schema=f"{table.schema}, stored_at timestamp")
        self.keys = [*table.partition_by, *keys]

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows. ``df`` must contain one row per key."""
        self.changes.append(df.withColumn("stored_at", current_timestamp()))

    def read(self, partitions: Sequence[str] = ("",)) -> DataFrame:
        """Return the latest row for each key. Key filters are pushed down before the shuffle."""
        changes_df = self.changes.read(partitions)
        value_columns = [
            name for name in changes_df.columns if name not in (*self.keys, "stored_at")
        ]
        latest_values = [
            max_by(name, "stored_at").alias(name) for name in value_columns
        ]
        return changes_df.groupBy(self.keys).agg(*latest_values)

    def compact(self, target_path: str) -> None:
        """Write the latest row per key to a new directory, where a stopped stream can resume."""
        latest_df = self.changes.conform(
            self.read().withColumn("stored_at", current_timestamp())
        )
        write_files(
            latest_df, target_path, self.changes.partition_by, self.changes.sort_by
        )


def get_batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a micro-batch name based on the query ID, which changes with a new checkpoint."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("only the writer of a running stream can name its batches")
    return f"{query_id}-{batch_id}"


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per micro-batch, for writers that need the whole batch at once.

    For plain appends, use Spark's file sink through ``start_parquet_append`` instead.
    """

    table: ParquetTable

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch atomically. A replayed batch is not written again."""
        spark, path = self.table.spark, self.table.path
        batch_path = f"{path}/batch={get_batch_name(spark, batch_id)}"
        if files.exists(spark, batch_path):
            # The batch must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        staging_path = f"{path}/_staged-{uuid.uuid4().hex}"
        write_files(self.table.conform(df), staging_path)
        files.publish_atomically(spark, staging_path, batch_path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given micro-batch of the running query."""
        return self.table.read([f"batch={get_batch_name(self.table.spark, batch_id)}"])
