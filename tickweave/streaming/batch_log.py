"""Log input and output metrics for each micro-batch of a streaming query."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tickweave.sources import files

_logger = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "batch_no bigint, n_records bigint, watermark timestamp, n_points bigint, "
    "n_dropped_groups bigint, duration_ms bigint"
)


def observe_row_count(stream: DataFrame, name: str) -> DataFrame:
    """Report the row count as the observed metric ``name`` in each micro-batch's progress."""
    return stream.observe(name, count(lit(1)))


@dataclass(frozen=True)
class BatchLog:
    """Stores metrics from Spark's progress reports as one small JSON file per micro-batch."""

    spark: SparkSession
    path: str

    def record(self, query: StreamingQuery, after: int = -1) -> int:
        """Log recent batches with ids greater than ``after`` and return the last logged id."""
        for progress in query.recentProgress:
            # An idle query also reports progress, even though no batch ran.
            if progress.batchId <= after or "addBatch" not in progress.durationMs:
                continue
            counts = {name: row[0] for name, row in progress.observedMetrics.items()}
            entry = {
                "batch_no": progress.batchId,
                "n_records": counts.get("n_records", 0),
                "watermark": progress.eventTime.get("watermark"),
                "n_points": counts.get("n_points", 0),
                "n_dropped_groups": sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                "duration_ms": progress.batchDuration,
            }
            _logger.info(
                "batch %(batch_no)d: %(n_records)d records, %(n_points)d points", entry
            )
            name = f"{progress.id}-{progress.batchId}.json"
            files.write_text_once(self.spark, f"{self.path}/{name}", json.dumps(entry))
            after = progress.batchId
        return after

    def follow(
        self, query: StreamingQuery, *upstream: StreamingQuery, interval: int = 5
    ) -> None:
        """Log a query's batches until it terminates. Raises if it or an upstream query fails."""
        last_batch_id = -1
        try:
            while not query.awaitTermination(interval):
                last_batch_id = self.record(query, last_batch_id)
                for upstream_query in upstream:
                    if error := upstream_query.exception():
                        raise error
        finally:
            for stream in (*upstream, query):
                stream.stop()
            self.record(query, last_batch_id)

    def read(self) -> DataFrame:
        """Return the logged batches, with the watermark each one used as ``watermark_ms``."""
        files.make_folder(self.spark, self.path)
        entries = self.spark.read.schema(_ENTRY_SCHEMA).json(self.path)
        converted = entries.withColumn("watermark", unix_millis("watermark"))
        return converted.withColumnRenamed("watermark", "watermark_ms")
