"""Parquet table I/O. Each input table is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.plans.sizing import estimate_size_bytes
from tickweave.sources import files


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(_path(data_dir, name))


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the size of an input table's files in bytes."""
    return estimate_size_bytes(read_table(spark, data_dir, name))


def get_largest_table_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the size in bytes of the largest input table in ``data_dir``, or 0 if none exist."""
    existing_tables = [
        name
        for name in schemas.TABLE_SCHEMAS
        if files.matching(spark, _path(data_dir, name))
    ]
    return max(
        (get_table_bytes(spark, data_dir, name) for name in existing_tables), default=0
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Existing files form the initial backlog."""
    path = _path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source rejects a single file's path but accepts a glob that matches it.
        path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def write_files(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    mode: Literal["error", "append"] = "error",
) -> None:
    """Write Parquet files to ``path``, which must not exist unless ``mode`` is ``"append"``.

    Rows are first rebalanced on the partition columns, which merges small partitions and splits
    large ones. Otherwise each task would write a small file to every partition. Splitting
    requires adaptive query execution (AQE), which is disabled for stateful streams. Without AQE
    the rebalance is skipped, since it would send a whole day to one task.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    if partition_by and aqe_enabled:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` already exists."""
    write_files(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
