"""The topic between the relay and its consumers, backed by Kafka or a Parquet directory."""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    current_timestamp,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tickweave import defaults, schemas
from tickweave.plans.ordered import range_partition_and_sort
from tickweave.plans.workspace import pin
from tickweave.sources import files
from tickweave.sources.appended import BatchTable, ParquetTable

_RECORDS_SCHEMA = schemas.TABLE_SCHEMAS["topic_records"]

# Maps the columns of Spark's Kafka source to their names in a retained topic table.
_KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "record_offset",
    "timestamp": "appended_at",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector. Records are keyed by symbol, so a hot symbol skews
    one partition; set ``minPartitions`` or ``maxRecordsPerPartition`` to read it in parallel.
    """

    servers: str
    name: str = defaults.TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. New queries start at the latest offsets unless set in ``options``."""
        return self._load(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained records as a batch."""
        return self._load(spark.read)

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes records with at-least-once delivery."""
        writer = records_df.select("key", "value").writeStream.format("kafka")
        return writer.options(**self._connection(), topic=self.name)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader) -> DataFrame:
        records_df = (
            reader.format("kafka")
            .options(**self._connection(), subscribe=self.name)
            .load()
        )
        renamed_df = records_df.withColumnsRenamed(_KAFKA_COLUMNS).drop("timestampType")
        return renamed_df.withColumn("partition_no", col("partition_no").cast("long"))


@dataclass(frozen=True)
class FolderTopic:
    """An append-only log in a Parquet directory. ``options`` are passed to the file source."""

    path: str
    name: str = defaults.TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 8

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a stream."""
        return self._load(spark, spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch."""
        return self._load(spark, spark.read)

    def _load(self, spark: SparkSession, reader) -> DataFrame:
        files.make_folder(spark, self.path)
        options = {"recursiveFileLookup": "true", **self.options}
        return reader.schema(_RECORDS_SCHEMA).options(**options).parquet(self.path)

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends records exactly once. Use only one per topic.

        A record's partition is the CRC-32 of its key modulo ``partitions``. Offsets are
        contiguous and ordered by ``ARRIVAL_COLUMNS``, and append timestamps never decrease. Each
        non-empty micro-batch gets its own ``delivery_no``.
        """
        spark = records_df.sparkSession
        log_table, partition_ends = (
            BatchTable(ParquetTable(spark, self.path, _RECORDS_SCHEMA)),
            None,
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal partition_ends
            # Only the first batch after a start or restart needs to scan the full log.
            previous_df = (
                self.read(spark)
                if partition_ends is None
                else log_table.read_batch(batch_id - 1)
            )
            partition_ends = (partition_ends or {}) | _get_partition_ends(previous_df)
            log_table.write(
                _assign_offsets(batch_df, self.partitions, partition_ends), batch_id
            )

        return records_df.writeStream.foreachBatch(append_batch)


def _get_partition_ends(records_df: DataFrame) -> dict[int, Row]:
    """Return the latest offset, append timestamp and delivery number for each partition."""
    if not records_df.inputFiles():
        return {}
    partition_ends_df = records_df.groupBy("partition_no").agg(
        F.max("record_offset").alias("offset"),
        F.max(unix_micros("appended_at")).alias("appended_us"),
        F.max("delivery_no").alias("delivery_no"),
    )
    return {end.partition_no: end for end in partition_ends_df.dropna().collect()}


def _assign_offsets(
    batch_df: DataFrame, num_partitions: int, partition_ends: Mapping[int, Row]
) -> DataFrame:
    """Assign topic partitions and offsets to a batch, numbering hot partitions in parallel."""
    partition = coalesce(crc32("key"), lit(0)) % num_partitions
    keyed_df = batch_df.withColumns(
        {"partition_no": partition, "_read": monotonically_increasing_id()}
    )
    arrival_columns = [
        name for name in schemas.ARRIVAL_COLUMNS if name in batch_df.columns
    ]
    sorted_df = pin(
        range_partition_and_sort(
            pin(keyed_df), ["partition_no"], [*arrival_columns, "_read"]
        )
    )

    # Collects only one row per sort range, plus one per topic partition that starts mid-range.
    range_stats = (
        sorted_df.groupBy("partition_no", "_range")
        .agg(F.min("_row"), count("*"))
        .collect()
    )
    next_offsets = Counter(
        {partition_no: end.offset + 1 for partition_no, end in partition_ends.items()}
    )
    offset_deltas = {}
    for partition_no, range_id, first_row_id, row_count in sorted(range_stats):
        offset_deltas[f"{partition_no}/{range_id}"] = (
            next_offsets[partition_no] - first_row_id
        )
        next_offsets[partition_no] += row_count
    range_key = concat_ws("/", "partition_no", "_range")
    offset_delta = from_json(lit(json.dumps(offset_deltas)), "map<string, bigint>")[
        range_key
    ]

    last_appended_us = lit(
        max((end.appended_us for end in partition_ends.values()), default=0)
    )
    received_at = col("received_at") if "received_at" in arrival_columns else lit(None)
    appended_at = greatest(
        current_timestamp(), timestamp_micros(last_appended_us), received_at
    )
    return sorted_df.withColumns(
        {
            "record_offset": col("_row") + offset_delta,
            "appended_at": appended_at,
            "delivery_no": lit(
                max((end.delivery_no + 1 for end in partition_ends.values()), default=0)
            ),
        }
    )


Topic = KafkaTopic | FolderTopic


def open_topic(
    uri: str, name: str = defaults.TOPIC, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, else a ``FolderTopic``."""
    if uri.startswith("kafka://"):
        return KafkaTopic(uri.removeprefix("kafka://"), name, options or {})
    return FolderTopic(uri, name, options or {})
