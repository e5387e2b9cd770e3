"""Replay retained topic records as a stream, preserving their original delivery batches.

Which rows are dropped as late depends on micro-batch boundaries, so reproducing a live run
requires the same boundaries.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickweave.sources import files
from tickweave.streaming.batch_log import BatchLog
from tickweave.streaming.runner import Run

_CLOSING = "closing"


class DeliveryReplay:
    """Stages records partitioned by ``delivery_no`` and publishes whole deliveries to a stream."""

    def __init__(self, records: DataFrame, folder: str):
        self._spark = records.sparkSession
        self._records = records
        self._folder = folder
        staged = f"{folder}/staged"
        records.withColumn("part", col("delivery_no")).write.partitionBy(
            "part"
        ).parquet(staged)
        partition_paths = files.matching(self._spark, f"{staged}/part=*")
        self.deliveries = sorted(
            int(path.rpartition("=")[2]) for path in partition_paths
        )
        files.make_folder(self._spark, f"{folder}/released")

    def stream(self) -> DataFrame:
        """Return the released records as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._records.schema)
        return reader.parquet(f"{self._folder}/released", recursiveFileLookup=True)

    def release(self, deliveries: Iterable[int | str]) -> None:
        """Publish each delivery's files atomically to the stream's source directory."""
        for delivery in deliveries:
            staged = f"{self._folder}/staged/part={delivery}"
            files.publish_atomically(
                self._spark, staged, f"{self._folder}/released/{delivery}"
            )

    def play(
        self,
        start_query: Callable[[DataFrame, Run], StreamingQuery],
        run: Run,
        closing_batch: bool = False,
        log: BatchLog | None = None,
    ) -> None:
        """Run a new query with exactly one micro-batch per delivery, then stop it.

        ``closing_batch`` adds an empty batch to emit rows finalized by the last watermark.
        """
        batches = list(self.deliveries)
        if closing_batch:
            self._records.limit(0).write.parquet(
                f"{self._folder}/staged/part={_CLOSING}"
            )
            batches.append(_CLOSING)
        replay_settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        replay_run = replace(run, trigger="0 seconds").with_settings(replay_settings)
        query = start_query(self.stream(), replay_run)
        try:
            for batch_id, delivery in enumerate(batches):
                self.release([delivery])
                # Loop because the source may have listed files just before they were published.
                while _count_completed_batches(query) <= batch_id:
                    query.processAllAvailable()
                    if not query.isActive:
                        raise query.exception() or RuntimeError(
                            "the stream was stopped early"
                        )
                if log:
                    log.record(query, after=batch_id - 1)
        finally:
            query.stop()


def _count_completed_batches(query: StreamingQuery) -> int:
    progress = query.lastProgress
    if progress is None:
        return 0
    return progress.batchId + ("addBatch" in progress.durationMs)
