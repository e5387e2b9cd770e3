"""Data quality checks for the feed, the relay, the topic and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.jobs import sql
from tickweave.jobs.common import (
    resolve_output_folder,
    read_frames,
    read_records,
    read_trades,
)
from tickweave.operators import distributions, lateness, monitoring, validation
from tickweave.sources.tables import read_table, write_table

SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {sql.FRAMES}
SELECT stream_name, bool_or(subscribed.stream_name IS NOT NULL) AS subscribed,
       count(frame_id) AS n_frames, make_timestamp(max(epoch_us(received_at))) AS last_received_at
FROM subscribed FULL JOIN frames USING (stream_name)
WHERE stream_name IS NOT NULL GROUP BY 1"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify subscribed streams with no frames and streams received without a subscription.

    Returns one row per subscribed or received stream. A subscription with no frames is often a typo.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return monitoring.compute_stream_coverage(
        read_frames(spark, data_dir), subscriptions
    )


_RECEIVED_MS = f"{sql.floor_to('epoch_us(received_at)', 1000)} // 1000"

CONNECTION_HEALTH_SQL = f"""
WITH arrivals AS (
    SELECT connection_id, {_RECEIVED_MS} AS at_ms,
           at_ms - lag(at_ms) OVER (PARTITION BY connection_id ORDER BY at_ms) AS silence_ms,
           count(*) OVER (PARTITION BY connection_id, {sql.floor_to("at_ms", 1000)}) AS in_second
    FROM feed_frames)
SELECT connection_id, min(at_ms) AS first_ms, max(at_ms) AS last_ms, count(*) AS n_frames,
       coalesce(max(silence_ms), 0) AS longest_silence_ms, max(in_second) AS peak_per_second
FROM arrivals GROUP BY ALL"""


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lifetime, peak throughput and longest idle gap of each feed connection.

    Malformed frames are included, since any frame shows that the socket was alive.
    """
    return monitoring.compute_connection_health(
        read_table(spark, data_dir, "feed_frames")
    )


RELAY_CLOCK_SKEW_SQL = f"""
WITH {sql.FRAMES},
lags AS (
    SELECT connection_id, {_RECEIVED_MS} AS at_ms, at_ms - event_ms AS lag_ms
    FROM ({sql.decode_query("frames")}) WHERE event_ms IS NOT NULL)
SELECT connection_id, {sql.floor_to("at_ms", 3600000)} AS hour_ms, count(*) AS n_frames,
       count(*) FILTER (lag_ms < 0) AS n_early, min(lag_ms) AS least_lag_ms
FROM lags GROUP BY ALL"""


def relay_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clock skew between the relay and the exchange, per connection and hour.

    ``n_early`` counts the frames received before their event time. A negative ``least_lag_ms``
    gives a lower bound on how far the relay's clock was behind.
    """
    return monitoring.compute_clock_skew(read_frames(spark, data_dir))


RELAY_RECONCILIATION_SQL = f"""
WITH {sql.FRAMES}, {sql.RECORDS},
sightings AS (
    SELECT symbol, agg_trade_id, epoch_us(received_at) AS seen_us, true AS in_feed
    FROM ({sql.decode_query("relayed")})
    UNION ALL SELECT symbol, agg_trade_id, appended_us, false FROM records)
SELECT symbol, agg_trade_id, count(*) FILTER (in_feed) AS n_frames,
       count(*) FILTER (NOT in_feed) AS n_records, make_timestamp(min(seen_us)) AS first_seen,
       CASE WHEN n_records < n_frames THEN 'missing' WHEN n_frames = 0 THEN 'foreign'
            ELSE 'duplicated' END AS status
FROM sightings WHERE symbol IS NOT NULL AND agg_trade_id IS NOT NULL
GROUP BY symbol, agg_trade_id
HAVING n_frames <> n_records
   AND min(seen_us) >= (SELECT min(epoch_us(received_at)) FROM feed_frames)
   AND min(seen_us) <= (SELECT max(appended_us) FROM records)"""


def relay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that were lost or duplicated between the feed and the topic.

    Returns one row per symbol and trade ID whose relayed frame and topic record counts differ.
    Trades first seen outside the time range covered by both tables are excluded.
    """
    return monitoring.reconcile(
        read_frames(spark, data_dir),
        read_table(spark, data_dir, "subscriptions"),
        read_records(spark, data_dir),
    )


TOPIC_PARTITION_HEALTH_SQL = f"""
WITH {sql.RECORDS},
measured AS (
    SELECT *, count(key) OVER (PARTITION BY partition_no, key) AS with_key,
           max(event_ms) OVER (PARTITION BY partition_no ORDER BY record_offset) - event_ms
               AS behind_ms
    FROM records)
SELECT partition_no, count(*) AS n_records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(DISTINCT key) AS n_keys, max(with_key) AS top_key_records,
       count(*) FILTER (behind_ms > 0) AS n_out_of_order,
       coalesce(max(behind_ms), 0) AS max_behind_ms
FROM measured GROUP BY ALL"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load, key skew and out-of-order events in each topic partition.

    A large ``top_key_records`` indicates a hot key: one symbol dominates the partition.
    ``max_behind_ms`` is the largest event-time lag behind a record at an earlier offset.
    """
    return monitoring.compute_partition_health(read_records(spark, data_dir))


WIRE_SCHEMA_DRIFT_SQL = f"""
WITH {sql.RECORDS},
members AS (
    SELECT appended_us, unnest(json_keys(payload)) AS field,
           unnest(json_type(payload, '$.*')) AS kind
    FROM records WHERE json_type(frame, '$.data') = 'OBJECT')
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       field IN ('e', 'E', 's', 'a', 'p', 'q', 'f', 'l', 'T', 'm') AS declared,
       count(*) AS n_records, make_timestamp(min(appended_us)) AS first_seen,
       make_timestamp(max(appended_us)) AS last_seen
FROM members GROUP BY ALL"""


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types to detect schema drift that the decoder would miss.

    Returns one row per key and JSON type. A recent ``first_seen`` for a key that is not
    ``declared``, or for a known key with a new type, suggests that the exchange changed its format.
    """
    return validation.profile_payload_fields(read_records(spark, data_dir))


INSTRUMENT_RULE_CHECK_SQL = """
WITH scaled AS (
    SELECT symbol, base_asset IS NOT NULL AS listed,
           CASE WHEN isfinite(tick_size) AND tick_size > 0 THEN price / tick_size END AS ticks,
           CASE WHEN isfinite(step_size) AND step_size > 0 THEN quantity / step_size END AS steps
    FROM trades LEFT JOIN instruments USING (symbol))
SELECT symbol, listed, count(*) AS n_trades,
       count(*) FILTER (isfinite(ticks) AND abs(ticks - round(ticks)) > 0.01) AS n_off_tick,
       count(*) FILTER (isfinite(steps) AND abs(steps - round(steps)) > 0.01) AS n_off_step
FROM scaled GROUP BY ALL"""


def instrument_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archived trades for unlisted symbols and tick size or step size violations.

    Returns one row per symbol as it appears in the archive. A high violation count usually means
    that the instrument reference data is stale.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return validation.count_listing_violations(
        read_trades(spark, data_dir), instruments
    )


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly trade-to-event and event-to-topic latency percentiles.

    The two stages are 'exchange' and 'transport'. Records are bucketed by arrival hour. Negative
    latencies are kept, since they reveal clock skew.
    """
    return distributions.compute_latency_quantiles(read_records(spark, data_dir))


_TRIGGER_MS = f"{sql.floor_to('appended_us', 15000000)} // 1000"
_ARRIVALS = f"""{sql.RECORDS},
triggers AS (
    SELECT {_TRIGGER_MS} AS trigger_ms,
           max(max(event_ms)) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS clock_ms,
           max(max(event_ms)) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
               AS previous_clock_ms
    FROM records GROUP BY trigger_ms WINDOW in_time AS (ORDER BY trigger_ms)),
arrivals AS (
    SELECT *, coalesce(previous_clock_ms - (window_start_ms + 10000), -1) AS overdue_ms
    FROM records JOIN triggers ON trigger_ms = {_TRIGGER_MS})"""

WATERMARK_PROGRESS_SQL = f"""
WITH {_ARRIVALS}
SELECT trigger_ms, clock_ms - 15000 AS watermark_ms, count(*) AS n_records,
       count(*) FILTER (overdue_ms >= 15000) AS n_late
FROM arrivals GROUP BY ALL"""


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark and the number of late trades at each trigger.

    No streaming query is run. Triggers are reconstructed from ``appended_at``, one per 15-second
    interval in which records arrived.
    """
    return lateness.compute_watermark_progress(read_records(spark, data_dir))


WATERMARK_DELAY_TUNING_SQL = f"""
WITH {_ARRIVALS}
SELECT delay_seconds, count(event_ms) AS n_late,
       count(DISTINCT (symbol, window_start_ms)) FILTER (event_ms IS NOT NULL) AS n_windows,
       n_late / (SELECT nullif(count(event_ms), 0) FROM records) AS late_share
FROM unnest([0, 5, 15, 30, 60, 300, 900]) AS delays(delay_seconds)
LEFT JOIN arrivals ON overdue_ms >= delay_seconds * 1000
GROUP BY delay_seconds"""


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropped trades and affected windows across candidate watermark delays.

    Returns one row per delay. A longer delay drops less data but adds the same amount of output
    latency to every point, so choose the shortest one with an acceptable ``late_share``.
    """
    return lateness.compute_losses_by_delay(read_records(spark, data_dir))


LATE_WINDOW_REPAIR_SQL = f"""
WITH {_ARRIVALS}
SELECT symbol, window_start_ms, count(*) FILTER (overdue_ms >= 15000) AS n_late,
       count(*) - n_late AS n_on_time, sum(quantity) AS total_quantity, avg(price) AS average_price
FROM arrivals GROUP BY symbol, window_start_ms HAVING n_late > 0"""


def late_window_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the late trades that the streaming job drops, and recompute the affected windows.

    Writes ``late_records`` and ``corrected_points``. Each corrected point aggregates both the late
    and the on-time records in its window.
    """
    output = resolve_output_folder(spark, output)
    flagged = lateness.mark_late(read_records(spark, data_dir))
    write_table(flagged.filter("is_late").drop("is_late"), f"{output}/late_records")
    return write_table(
        lateness.recompute_late_windows(flagged), f"{output}/corrected_points"
    )


CONSUMER_LAG_SQL = f"""
WITH log AS (
    SELECT partition_no, epoch_us(appended_at) AS appended_us,
           max(epoch_us(appended_at)) OVER (ORDER BY delivery_no) AS arrival_us
    FROM topic_records),
minutes AS (SELECT DISTINCT {sql.floor_to("appended_us", 60000000)} + 60000000 AS end_us FROM log)
SELECT partition_no, make_timestamp(end_us) AS as_of,
       count(*) FILTER (appended_us < end_us) AS n_appended,
       count(*) FILTER (appended_us < end_us AND end_us <= arrival_us) AS lag_records,
       greatest(max(end_us - appended_us) FILTER (end_us <= arrival_us), 0) // 1000 AS lag_ms
FROM log, minutes GROUP BY partition_no, end_us"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition and minute, in records and in milliseconds.

    ``as_of`` is the end of each minute that has records. Of the partition's ``n_appended`` records,
    ``lag_records`` were undelivered at that time, and ``lag_ms`` is the age of the oldest of those.
    The consumer logs no timestamps, so deliveries are assumed to arrive as early as possible.
    """
    return monitoring.compute_consumer_lag(read_records(spark, data_dir))
