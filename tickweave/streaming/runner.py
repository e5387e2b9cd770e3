"""Configure and start streaming queries that write to tables or custom batch writers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickweave import defaults
from tickweave.functions.clock import utc_date
from tickweave.sources import files

BatchWriter = Callable[[DataFrame, int], None]

_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Faster than RocksDB, but all state must fit in executor memory.
IN_MEMORY_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
STATE_PARTITIONS_SETTING = "spark.tickweave.statePartitions"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming query.

    ``checkpoint`` is a durable, shared directory for offsets, watermark and state; a query
    restarted with the same directory resumes where it stopped. ``trigger`` is the processing-time
    interval between micro-batches, or ``None`` to process all available data and then stop.
    ``settings`` are Spark SQL settings that apply only to this query.

    The state store provider and partition count are fixed on the first start, so neither is based
    on the input size at that time. The provider is RocksDB unless the session sets another. The
    count is ``spark.tickweave.statePartitions``, falling back to ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    trigger: str | None = defaults.TRIGGER
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> "Run":
        """Return a copy with ``settings`` merged over the existing settings."""
        return replace(self, settings={**self.settings, **settings})

    def stage(self, name: str) -> "Run":
        """Return a copy with a separate checkpoint subdirectory for one query of a pipeline."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query defined by ``writer`` with this configuration."""
        trigger_args = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(
            **trigger_args
        )
        settings = {**self._default_settings(spark), **self.settings}
        # A query copies the session settings on start, so they can be restored immediately after.
        with _query_start_lock, _override_session_settings(spark, settings):
            return writer.start()

    def _default_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = (
            {}
            if spark.conf.get(STATE_STORE_SETTING, None)
            else dict(_ROCKSDB_STATE_SETTINGS)
        )
        if partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None):
            settings["spark.sql.shuffle.partitions"] = partitions
        has_manager = spark.conf.get(_FILE_MANAGER_SETTING, None)
        if not has_manager and files.is_posix(spark, self.checkpoint):
            # On a POSIX filesystem, the default manager spawns several processes per file rename.
            settings[_FILE_MANAGER_SETTING] = _FILESYSTEM_FILE_MANAGER
        return settings


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_parquet_append(
    stream: DataFrame, path: str, run: Run, time_column: str | None = None
) -> StreamingQuery:
    """Append each row of a stream to a Parquet table exactly once.

    If ``time_column`` (epoch milliseconds) is given, the table is partitioned by its UTC ``date``.
    """
    if time_column:
        writer = stream.withColumn(
            "date", utc_date(time_column)
        ).writeStream.partitionBy("date")
    else:
        writer = stream.writeStream
    return run.start(stream.sparkSession, writer.format("parquet").option("path", path))


def drain_into_table(
    stream: DataFrame, path: str, run: Run, time_column: str | None = None
) -> DataFrame:
    """Append all available data using ``start_parquet_append``, then read the table back."""
    start_parquet_append(
        stream, path, replace(run, trigger=None), time_column
    ).awaitTermination()
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(stream.columns)
    )


def start_foreach_batch(
    stream: DataFrame, writer: BatchWriter, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Call ``writer`` with each micro-batch and its id, with at-least-once semantics.

    An error in the writer fails the query, and the same batch is reprocessed on restart.
    """
    return run.start(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(writer),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
