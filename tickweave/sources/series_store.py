"""Time-series store keyed by measurement, symbol and time, with last-write-wins semantics."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    lit,
    max_by,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tickweave import defaults
from tickweave.functions.clock import DAY_MS, utc_date
from tickweave.operators import series
from tickweave.operators.series import POINT_FIELDS, POINT_KEY
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin
from tickweave.sources import files
from tickweave.sources.appended import UpsertTable, ParquetTable

_POINTS_SCHEMA = (
    "measurement string, symbol string, point_time timestamp, tier string, total_quantity double, "
    "average_price double, n_writes bigint, written_at timestamp, stored_at timestamp, "
    "write_id bigint, point_date date"
)
_EXPIRED_DAYS_SCHEMA = "point_date date, expired_at timestamp"
_CHART_TIERS_SCHEMA = (
    "symbol string, bucket_start timestamp, n_points bigint, total_quantity double, "
    "average_price double, low_price double, high_price double, step_seconds int, "
    "measurement string, bucket_date date"
)
_BUCKET_KEY = ("step_seconds", "symbol", "bucket_start")


class SeriesStore:
    """Append-only Parquet tables, partitioned by UTC date and written by Spark's built-in writers.

    ================  ==================================================================
    ``streamed/*``    Finalized points from each summary stream, written by the file sink
    ``written``       Points loaded, inserted or updated by batch jobs
    ``hourly``        Hourly rollups that replace the raw points of ``expired_days``
    ``chart_tiers``   Downsampled points for long-range charts
    ================  ==================================================================

    Data is never deleted. Raw partitions of expired days are no longer read, so they can be dropped
    manually or by a lifecycle rule. ``compact`` writes a new store with only the current points.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._written = ParquetTable(
            spark, f"{path}/written", _POINTS_SCHEMA, ["point_date"], POINT_KEY
        )
        self._hourly = replace(self._written, path=f"{path}/hourly")
        self._expired = ParquetTable(
            spark, f"{path}/expired_days", _EXPIRED_DAYS_SCHEMA
        )
        tiers_table = ParquetTable(
            spark,
            f"{path}/chart_tiers",
            _CHART_TIERS_SCHEMA,
            ["bucket_date"],
            _BUCKET_KEY,
        )
        self.chart_tiers = UpsertTable(tiers_table, ["measurement", *_BUCKET_KEY])

    def writer(self, points_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a streaming writer that appends finalized points exactly once.

        Each checkpoint gets its own output directory. In a reused directory, the file sink would
        treat a new query's first batches as replays and skip them.
        """
        sink_id_path = f"{checkpoint_dir}/series_folder"
        files.write_text_once(self._spark, sink_id_path, uuid.uuid4().hex)
        output_dir = (
            f"{self._path}/streamed/{files.read_text(self._spark, sink_id_path)}"
        )
        writer = self._written.conform(
            _with_metadata_columns(points_df)
        ).writeStream.partitionBy("point_date")
        return writer.format("parquet").option("path", output_dir)

    def write(self, points_df: DataFrame) -> None:
        """Upsert points, one row per key. Late writes to expired days appear in ``set_aside``."""
        self._written.append(_with_metadata_columns(points_df))

    def load(self, write_log_df: DataFrame) -> None:
        """Import the entries of another store's write log that have not been loaded yet.

        Imported writes are ordered by ``write_id``. Direct writes to this store take precedence.
        """
        new_writes_df = write_log_df.join(self._written.read(), "write_id", "anti")
        self.write(new_writes_df.withColumn("stored_at", lit(None)))

    def writes(self, **options: str) -> DataFrame:
        """Read all raw writes, including superseded ones, with the given Parquet ``options``."""
        stream_paths = files.matching(self._spark, f"{self._path}/streamed/*")
        tables = [
            self._written,
            *[replace(self._written, path=path) for path in stream_paths],
        ]
        return reduce(DataFrame.union, [table.read(**options) for table in tables])

    def expired_days(self) -> list[date]:
        """Return the dates whose raw points have been replaced by hourly rollups."""
        return sorted({row.point_date for row in self._expired.read().collect()})

    def points(self, *extra_aggregates: Column) -> DataFrame:
        """Return the latest version of each point, with any ``extra_aggregates`` over its writes.

        Filters on ``point_date`` and the key columns are pushed down to the file scan.
        """
        is_expired = col("point_date").isin(self.expired_days())
        active_df = (
            self.writes()
            .filter(~is_expired)
            .union(self._hourly.read().filter(is_expired))
        )
        # Order by a single number; a struct would turn the hash aggregate into a sort aggregate.
        stored_us = unix_micros("stored_at").cast("decimal(20, 0)")
        write_order = coalesce(stored_us + ((1 << 63) - 1), "write_id")
        return active_df.groupBy("point_date", *POINT_KEY, "tier").agg(
            *[max_by(name, write_order).alias(name) for name in POINT_FIELDS],
            F.sum("n_writes").alias("n_writes"),
            F.max("written_at").alias("written_at"),
            *extra_aggregates,
        )

    def set_aside(self) -> DataFrame:
        """Return writes stored after their day expired. Its rollups already include that volume."""
        retained_df = self.writes(ignoreMissingFiles="true")
        expired_writes_df = lookup_join(
            retained_df, self._expired.read(), ["point_date"]
        )
        return expired_writes_df.filter(col("stored_at") > col("expired_at")).drop(
            "expired_at"
        )

    def read_range(
        self, measurement: str, symbols: Sequence[str], start: datetime, stop: datetime
    ) -> DataFrame:
        """Read the given series where ``start <= point_time < stop``, pruning date partitions."""
        first_date, last_date = (
            utc_date(unix_millis(lit(time))) for time in (start, stop)
        )
        predicate = (
            col("point_date").between(first_date, last_date)
            & (col("measurement") == measurement)
            & col("symbol").isin(list(symbols))
            & (col("point_time") >= start)
            & (col("point_time") < stop)
        )
        return (
            self.points()
            .filter(predicate)
            .select("symbol", "point_time", *POINT_FIELDS)
        )

    def upsert(self, points_df: DataFrame) -> DataFrame:
        """Upsert points and return all current points, with the outcome for each in ``action``."""
        now = datetime.now(UTC)
        self.write(points_df.withColumn("stored_at", lit(now)))
        is_new = col("stored_at").eqNullSafe(now)
        action = when(bool_and(is_new), "inserted").when(bool_or(is_new), "replaced")
        stored_df = self.points(action.otherwise("kept").alias("action"))
        return stored_df.select(*POINT_KEY, *POINT_FIELDS, "action")

    def add_missing(self, points_df: DataFrame) -> DataFrame:
        """Insert and return the points that are not already stored, skipping expired days."""
        candidates_df = pin(
            _with_metadata_columns(points_df).filter(
                ~col("point_date").isin(self.expired_days())
            )
        )
        days = candidates_df.agg(collect_set("point_date")).first()[0]
        stored_df = self.writes().filter(col("point_date").isin(days))
        missing_df = pin(series.find_new_points(candidates_df, stored_df))
        self.write(missing_df)
        return missing_df.select(*POINT_KEY, *POINT_FIELDS)

    def expire(self, retention_days: int = 7) -> None:
        """Roll up days more than ``retention_days`` before the last write date into hourly points.

        Days are marked expired only after their rollups are written, so a crash loses no data.
        """
        raw_df = self.writes().filter(~col("point_date").isin(self.expired_days()))
        cutoff = utc_date(F.max(unix_millis("written_at")) - retention_days * DAY_MS)
        days, cutoff_date = raw_df.agg(collect_set("point_date"), cutoff).first()
        if days_to_expire := [day for day in days if day < cutoff_date]:
            expiring_df = self.points().filter(col("point_date").isin(days_to_expire))
            self._hourly.append(
                _with_metadata_columns(series.rollup_points_hourly(expiring_df))
            )
            self._mark_expired(days_to_expire)

    def _mark_expired(self, days: Sequence[date]) -> None:
        single_partition_df = self._spark.range(1, numPartitions=1)
        expired_df = single_partition_df.select(explode(lit(days)), current_timestamp())
        self._expired.append(expired_df.toDF("point_date", "expired_at"))

    def compact(self, target_path: str) -> "SeriesStore":
        """Write and return a new store without superseded or expired writes."""
        if files.exists(self._spark, target_path):
            raise FileExistsError(target_path)
        compacted = SeriesStore(self._spark, target_path)
        points_df = self.points()
        compacted.write(points_df.filter(col("tier") == "raw"))
        if days := self.expired_days():
            compacted._hourly.append(
                _with_metadata_columns(points_df.filter(col("tier") != "raw"))
            )
            compacted._mark_expired(days)
        self.chart_tiers.compact(compacted.chart_tiers.changes.path)
        return compacted

    def downsample(
        self,
        measurement: str = defaults.MEASUREMENT,
        steps: Sequence[int] = series.CHART_STEPS,
    ) -> DataFrame:
        """Rebuild and return a measurement's chart tiers, one per interval in ``steps`` (seconds).

        Expired days keep their existing tiers because their raw points are no longer available.
        """
        raw_df = self.points().filter(
            (col("measurement") == measurement) & (col("tier") == "raw")
        )
        return self.write_chart_tiers(
            series.downsample(series.filter_valid_points(raw_df), steps), measurement
        )

    def write_chart_tiers(
        self, tiers_df: DataFrame, measurement: str = defaults.MEASUREMENT
    ) -> DataFrame:
        """Upsert a measurement's new or changed chart tier buckets and return all its buckets."""

        def read_stored_tiers() -> DataFrame:
            measurement_df = self.chart_tiers.read().filter(
                col("measurement") == measurement
            )
            return measurement_df.select(*tiers_df.columns)

        key_columns = {
            "measurement": lit(measurement),
            "bucket_date": utc_date(unix_millis("bucket_start")),
        }
        self.chart_tiers.upsert(
            tiers_df.subtract(read_stored_tiers()).withColumns(key_columns)
        )
        return read_stored_tiers()


def _with_metadata_columns(points_df: DataFrame) -> DataFrame:
    """Add default values for any metadata columns missing from ``points_df``."""
    metadata_columns = {
        "tier": lit("raw"),
        "n_writes": lit(1),
        "written_at": current_timestamp(),
        "stored_at": current_timestamp(),
        "write_id": lit(None),
        "point_date": utc_date(unix_millis("point_time")),
    }
    return points_df.withColumns(
        {
            name: column
            for name, column in metadata_columns.items()
            if name not in points_df.columns
        }
    )
