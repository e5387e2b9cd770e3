"""Maintenance, audit and export jobs for the series store.

Jobs that modify the store first load any missing writes from ``series_points``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave import defaults
from tickweave.functions.clock import HOUR_US, floor_timestamp
from tickweave.jobs import sql
from tickweave.jobs.common import (
    resolve_output_folder,
    read_price_series,
    read_records,
    read_trades,
)
from tickweave.operators import series
from tickweave.operators.decode import with_event_timestamp
from tickweave.operators.line_protocol import get_rejected_points, to_lines
from tickweave.operators.series import POINT_FIELDS, POINT_KEY
from tickweave.operators.summary import summarize, summarize_records, to_points
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.tables import read_table, write_files


def _load_store(spark: SparkSession, data_dir: str, output: str | None) -> SeriesStore:
    store = SeriesStore(spark, f"{resolve_output_folder(spark, output)}/series")
    store.load(read_table(spark, data_dir, "series_points"))
    return store


SERIES_COMPACTION_SQL = """
SELECT measurement, symbol, make_timestamp(epoch_us(point_time)) AS point_time,
       last(total_quantity ORDER BY write_id) AS total_quantity,
       last(average_price ORDER BY write_id) AS average_price, count(*) AS n_writes
FROM series_points GROUP BY ALL"""


def series_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the write log to one row per point, deduplicating replays and updates.

    Keeps the write with the highest ``write_id``, even if its values are null. ``n_writes`` is the
    number of writes per point. Each run creates a new store at ``compacted/<UTC time>``.
    """
    path = f"{resolve_output_folder(spark, output)}/compacted/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    store = SeriesStore(spark, path)
    store.write(series.get_latest_points(read_table(spark, data_dir, "series_points")))
    return store.writes().select(*POINT_KEY, *POINT_FIELDS, "n_writes")


SERIES_UPSERT_SQL = f"""
WITH {sql.CURRENT_POINTS}, {sql.RECORDS},
writes AS (
    SELECT measurement, symbol, point_time, total_quantity, average_price, false AS is_new
    FROM current_points
    UNION ALL
    SELECT 'trades_summary', symbol, epoch_ms(window_start_ms), total_quantity, average_price, true
    FROM ({sql.summary("records")}))
SELECT measurement, symbol, point_time, last(total_quantity ORDER BY is_new) AS total_quantity,
       last(average_price ORDER BY is_new) AS average_price,
       CASE WHEN count(*) = 2 THEN 'replaced' WHEN bool_or(is_new) THEN 'inserted'
            ELSE 'kept' END AS action
FROM writes GROUP BY measurement, symbol, point_time"""


def series_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute summary points from the topic and upsert them into the store.

    Returns every point in the store, with ``action`` set to 'inserted', 'replaced' or 'kept'.
    """
    points = to_points(summarize_records(read_records(spark, data_dir)))
    return _load_store(spark, data_dir, output).upsert(points)


_ARCHIVE_WINDOWS = f"""
dated AS (
    SELECT *, event_time // 10000 * 10000 AS window_start_ms
    FROM trades WHERE event_time {sql.IN_EPOCH_MS_RANGE}),
windows AS ({sql.summary("dated")})"""


def _points_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(summarize(with_event_timestamp(read_trades(spark, data_dir))))


SERIES_BACKFILL_SQL = f"""
WITH {sql.CURRENT_POINTS}, {_ARCHIVE_WINDOWS}
SELECT symbol, epoch_ms(window_start_ms) AS point_time, total_quantity, average_price
FROM windows
WHERE NOT EXISTS (
    FROM current_points stored
    WHERE measurement = 'trades_summary' AND stored.symbol IS NOT DISTINCT FROM windows.symbol
      AND point_us = window_start_ms * 1000)"""


def series_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill outage gaps in the store from the trade archive, and return the inserted points.

    Existing points are never overwritten, regardless of their values, so the job is idempotent.
    """
    points = _points_from_archive(spark, data_dir)
    return _load_store(spark, data_dir, output).add_missing(points).drop("measurement")


_VERDICTS = """
judged AS (
    SELECT coalesce(stored.symbol, windows.symbol) AS symbol,
           date_trunc('hour', coalesce(point_time, epoch_ms(window_start_ms))) AS hour_start,
           CASE WHEN window_start_ms IS NULL THEN 'unbacked'
                WHEN point_time IS NULL THEN 'missing'
                WHEN (stored.total_quantity IS NOT DISTINCT FROM windows.total_quantity
                      OR abs(stored.total_quantity / windows.total_quantity - 1) <= 1e-9)
                 AND (stored.average_price IS NOT DISTINCT FROM windows.average_price
                      OR abs(stored.average_price / windows.average_price - 1) <= 1e-9) THEN 'equal'
                ELSE 'different' END AS verdict
    FROM (FROM current_points WHERE measurement = 'trades_summary') AS stored
    FULL JOIN windows
      ON stored.symbol IS NOT DISTINCT FROM windows.symbol AND point_us = window_start_ms * 1000)
SELECT symbol, hour_start, count(*) FILTER (verdict = 'equal') AS n_equal,
       count(*) FILTER (verdict = 'different') AS n_different,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       count(*) FILTER (verdict = 'unbacked') AS n_unbacked
FROM judged GROUP BY ALL"""

SERIES_AUDIT_SQL = f"WITH {sql.CURRENT_POINTS}, {_ARCHIVE_WINDOWS}, {_VERDICTS}"


def series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored points with the trade archive to find the hours that need recomputing.

    For each symbol and hour, counts the points that match, differ, are missing from the store, or
    have no corresponding trades in the archive.
    """
    stored = series.get_latest_points(read_table(spark, data_dir, "series_points"))
    summaries = stored.filter(col("measurement") == defaults.MEASUREMENT)
    audit = series.compare_points(summaries, _points_from_archive(spark, data_dir))
    return audit.drop("measurement")


BACKUP_AUDIT_SQL = f"""
WITH trades AS (FROM restored_trades), {sql.CURRENT_POINTS}, {_ARCHIVE_WINDOWS}, {_VERDICTS}
HAVING hour_start IN (SELECT date_trunc('hour', epoch_ms(window_start_ms)) FROM windows)"""


def backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trades restored from a backup against the points originally computed from them.

    Returns the same counts as ``series_audit``, limited to hours with trades in the backup. A
    mismatch means that the backup has missing, duplicated, shifted or altered trades for the symbol.
    """
    trades = with_event_timestamp(read_table(spark, data_dir, "restored_trades"))
    recomputed = pin(to_points(summarize(trades)))
    hour = floor_timestamp("point_time", HOUR_US).alias("hour")
    backup_hours = recomputed.select("measurement", hour).distinct()
    writes = read_table(spark, data_dir, "series_points").select("*", hour)
    stored = series.get_latest_points(
        lookup_join(writes, backup_hours, backup_hours.columns, "semi")
    )
    return series.compare_points(stored, recomputed).drop("measurement")


SERIES_RETENTION_SQL = f"""
WITH {sql.CURRENT_POINTS},
aged AS (
    SELECT *, point_us < (max(epoch_us(written_at)) OVER () // 86400000000 - 7) * 86400000000 AS old
    FROM current_points)
SELECT measurement, symbol,
       CASE WHEN old THEN date_trunc('hour', point_time) ELSE point_time END AS point_time,
       CASE WHEN old THEN 'hourly' ELSE 'raw' END AS tier,
       sum(total_quantity) AS total_quantity, avg(average_price) AS average_price
FROM aged GROUP BY ALL"""


def series_retention(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_days: int = 7
) -> DataFrame:
    """Retain ``keep_days`` days of 10-second points, and replace older ones with hourly rollups.

    Age is measured in whole UTC days from the latest write. A day expires only after its rollups
    are written, so an interrupted run loses no data. Returns both the 'raw' and 'hourly' tiers.
    """
    store = _load_store(spark, data_dir, output)
    store.expire(keep_days)
    return store.points().select(*POINT_KEY, "tier", *POINT_FIELDS)


SERIES_DOWNSAMPLE_SQL = f"""
WITH {sql.PRICE_SERIES}
SELECT step_seconds, symbol,
       make_timestamp({sql.floor_to("point_us", "(step_seconds * 1000000::BIGINT)")})
           AS bucket_start,
       count(*) AS n_points, sum(total_quantity) AS total_quantity,
       avg(average_price) AS average_price, min(average_price) AS low_price,
       max(average_price) AS high_price
FROM (SELECT *, unnest([60, 3600, 86400]) AS step_seconds FROM points) GROUP BY ALL"""


def series_downsample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write minute, hour and day rollups of the summary points for long-range charts.

    Each bucket holds the unweighted mean, minimum and maximum price of its chartable points.
    """
    store = SeriesStore(spark, f"{resolve_output_folder(spark, output)}/series")
    return store.write_chart_tiers(
        series.downsample(read_price_series(spark, data_dir))
    )


SERIES_UPTIME_SQL = """
WITH points AS (
    SELECT epoch_us(point_time) AS point_us,
           min(epoch_us(written_at)) - point_us - 10000000 AS lag_us
    FROM series_points WHERE measurement = 'trades_summary' GROUP BY symbol, point_us),
runs AS (
    SELECT point_us AS start_us, point_us - lag(point_us) OVER (ORDER BY point_us) AS pause_us
    FROM points QUALIFY (pause_us <= 60000000) IS NOT TRUE)
SELECT make_timestamp(start_us) AS run_start, make_timestamp(max(point_us)) AS run_end,
       count(*) AS n_points, CAST(floor(max(lag_us) / 1000) AS BIGINT) AS max_lag_ms,
       pause_us // 1000 AS outage_ms
FROM points ASOF JOIN runs ON point_us >= start_us GROUP BY ALL"""


def series_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the summary job's uptime and write latency from the stored points.

    Returns one row per run. A run ends when no symbol has a point for more than a minute.
    ``outage_ms`` is the gap since the previous run.
    """
    return series.compute_uptime(read_table(spark, data_dir, "series_points"))


def series_line_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest version of each point as line protocol for a time-series database.

    Writes ``lines``, omitting values that the format cannot represent. Points that cannot be
    serialized at all are written to the ``rejected`` table with a rejection reason.
    """
    output = resolve_output_folder(spark, output)
    points = pin(series.get_latest_points(read_table(spark, data_dir, "series_points")))
    write_files(get_rejected_points(points), f"{output}/rejected")
    to_lines(points).write.text(f"{output}/lines")
    return spark.read.text(f"{output}/lines").toDF("line")
