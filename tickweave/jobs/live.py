"""Additional streaming jobs over the topic: rollups, live tables, alerts and relay latency."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.jobs import sql
from tickweave.jobs.common import drain, resolve_output_folder, stage_deliveries
from tickweave.sources.tables import read_table, stream_table
from tickweave.streaming import windows
from tickweave.streaming.alerts import PriceJumps, Silences
from tickweave.streaming.latency import compute_relay_latency
from tickweave.streaming.live_tables import LatestTrades, LiveCandles
from tickweave.streaming.runner import drain_into_table

_WATERMARK = "(SELECT max(event_ms) - 15000 FROM kept)"
_RECORD_ORDER = "event_time, agg_trade_id NULLS FIRST, partition_no, record_offset"

STREAM_DEDUP_SUMMARY_SQL = f"""
WITH {sql.RECORDS},
kept AS (SELECT DISTINCT symbol, agg_trade_id, event_ms, window_start_ms, price, quantity
         FROM records)
SELECT symbol, window_start_ms, count(*) AS n_trades, sum(quantity) AS total_quantity,
       avg(price) AS average_price
FROM kept WHERE window_start_ms + 10000 <= {_WATERMARK} GROUP BY ALL"""


def stream_dedup_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the 10-second summary of deduplicated trades.

    The deduplication key is symbol, trade ID, event time, price and quantity. Each finalized window
    is appended to ``summary`` once.
    """
    output = resolve_output_folder(spark, output)
    summary = windows.deduplicated_summary(
        stream_table(spark, data_dir, "topic_records")
    )
    return drain_into_table(
        summary, f"{output}/summary", drain(output), "window_start_ms"
    )


STREAM_SLIDING_SUMMARY_SQL = f"""
WITH {sql.RECORDS},
kept AS (SELECT *, window_start_ms - 10000 * unnest(range(6)) AS start_ms FROM records)
SELECT symbol, start_ms AS window_start_ms, count(*) AS n_trades,
       sum(quantity) AS total_quantity, avg(price) AS average_price
FROM kept WHERE start_ms + 60000 <= {_WATERMARK} GROUP BY symbol, start_ms"""


def stream_sliding_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream each symbol's volume and mean price over one-minute windows sliding every 10 seconds.

    Each trade falls into six overlapping windows, which produces smoother charts than the 10-second
    points. Each finalized window is appended to ``summary`` once.
    """
    output = resolve_output_folder(spark, output)
    summary = windows.sliding_summary(stream_table(spark, data_dir, "topic_records"))
    return drain_into_table(
        summary, f"{output}/summary", drain(output), "window_start_ms"
    )


STREAM_MINUTE_ROLLUP_SQL = f"""
WITH {sql.USABLE_RECORDS}
SELECT symbol, window_start_ms // 60000 * 60000 AS minute_ms, count(*) AS n_windows,
       sum(total_quantity) AS total_quantity, max(total_quantity) AS peak_quantity,
       avg(average_price) AS average_price
FROM ({sql.summary("kept")}) WHERE minute_ms + 60000 <= {_WATERMARK} GROUP BY ALL"""


def stream_minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up finalized 10-second summaries to minutes within the same streaming query.

    Only usable trades are included. A minute's price is the mean of its window means, and
    ``peak_quantity`` is its maximum window volume.
    """
    output = resolve_output_folder(spark, output)
    rollup = windows.minute_rollup(stream_table(spark, data_dir, "topic_records"))
    return drain_into_table(rollup, f"{output}/minutes", drain(output), "minute_ms")


STREAM_QUOTE_TURNOVER_SQL = f"""
WITH {sql.USABLE_RECORDS}
SELECT quote_asset, event_ms // 60000 * 60000 AS minute_ms, count(*) AS n_trades,
       sum(price * quantity) FILTER (quote_asset IS NOT NULL) AS turnover
FROM kept LEFT JOIN instruments USING (symbol)
WHERE minute_ms + 60000 <= {_WATERMARK} GROUP BY ALL"""


def stream_quote_turnover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream market-wide turnover per quote asset and minute.

    Usable trades of unlisted symbols are counted under a null quote asset. Their turnover is null
    because their currency is unknown.
    """
    output = resolve_output_folder(spark, output)
    records = stream_table(spark, data_dir, "topic_records")
    turnover = windows.compute_quote_turnover(
        records, read_table(spark, data_dir, "instruments")
    )
    return drain_into_table(turnover, f"{output}/turnover", drain(output), "minute_ms")


STREAM_TRADE_BURSTS_SQL = f"""
WITH {sql.USABLE_RECORDS},
starts AS (
    SELECT symbol, event_ms AS start_ms FROM kept
    QUALIFY (event_ms - lag(event_ms) OVER (PARTITION BY symbol ORDER BY event_ms) <= 2000)
            IS NOT TRUE)
SELECT kept.symbol, start_ms, max(event_ms) AS end_ms, count(*) AS n_trades,
       sum(quantity) AS total_quantity, min(price) AS low_price, max(price) AS high_price
FROM kept ASOF JOIN starts ON starts.symbol = kept.symbol AND event_ms >= start_ms
GROUP BY ALL HAVING end_ms + 2000 <= {_WATERMARK}"""


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trade stream into bursts.

    A burst is a session of usable trades with gaps of at most two seconds. It is written once the
    watermark closes the session.
    """
    output = resolve_output_folder(spark, output)
    bursts = windows.trade_bursts(stream_table(spark, data_dir, "topic_records"))
    run = drain(output).with_settings(windows.BURST_SETTINGS)
    return drain_into_table(bursts, f"{output}/bursts", run, "start_ms")


STREAM_LIVE_CANDLES_SQL = f"""
WITH {sql.USABLE_RECORDS}
SELECT symbol, event_ms // 60000 * 60000 AS minute_ms,
       first(price ORDER BY {_RECORD_ORDER}) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY {_RECORD_ORDER}) AS close_price,
       sum(quantity) AS total_quantity, count(*) AS n_trades,
       count(DISTINCT delivery_no) AS n_versions
FROM kept GROUP BY ALL"""


def stream_live_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one-minute candles on each delivery, including updates from late-arriving trades.

    There is no watermark: the latest candle is visible immediately and no usable trade is dropped.
    ``n_versions`` counts the micro-batches that changed a candle.
    """
    output = resolve_output_folder(spark, output)
    candles = LiveCandles(spark, f"{output}/candles")
    stage_deliveries(spark, data_dir, output).play(candles.start, drain(output))
    return candles.read().drop("candle_date")


STREAM_LATEST_TRADE_SQL = f"""
WITH {sql.USABLE_RECORDS}
SELECT symbol, event_time, agg_trade_id, price, quantity,
       count(*) OVER (PARTITION BY symbol) AS n_trades
FROM kept QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {_RECORD_ORDER}) = n_trades"""


def stream_latest_trade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest trade per symbol on each delivery.

    Trades are ordered by event time and then trade ID, so arrival order does not affect the result.
    ``n_trades`` counts all usable trades for the symbol.
    """
    output = resolve_output_folder(spark, output)
    latest_trades = LatestTrades(spark, f"{output}/latest")
    stage_deliveries(spark, data_dir, output).play(latest_trades.start, drain(output))
    return latest_trades.read()


STREAM_PRICE_JUMPS_SQL = f"""
WITH {sql.USABLE_RECORDS}
SELECT symbol, window_start_ms, average_price,
       lag(window_start_ms) OVER in_time AS previous_start_ms,
       lag(average_price) OVER in_time AS previous_price
FROM ({sql.summary("kept", final_only=True)})
WINDOW in_time AS (PARTITION BY symbol ORDER BY window_start_ms)
QUALIFY abs(average_price - previous_price) > 0.003 * previous_price"""


def stream_price_jumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when the mean price changes by more than 0.3% between finalized windows.

    Each window is compared with the symbol's previous window with usable trades, regardless of the
    time between them. The alert includes both windows.
    """
    output = resolve_output_folder(spark, output)
    alerts = PriceJumps(spark, f"{output}/jumps")
    records = stream_table(spark, data_dir, "topic_records")
    alerts.start(records, drain(output)).awaitTermination()
    return alerts.read()


STREAM_SILENT_SYMBOLS_SQL = f"""
WITH {sql.USABLE_RECORDS}
SELECT symbol, event_ms AS last_trade_ms,
       lead(event_ms) OVER (PARTITION BY symbol ORDER BY event_ms) AS resumed_ms
FROM kept WHERE event_ms <= {_WATERMARK}
QUALIFY coalesce(resumed_ms, {_WATERMARK}) - event_ms > 60000"""


def stream_silent_symbols(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a symbol is inactive for over a minute, and record when trading resumes.

    The watermark triggers the alert, so it does not wait for the symbol's next trade.
    ``resumed_ms`` is null while the symbol remains inactive.
    """
    output = resolve_output_folder(spark, output)
    alerts = Silences(spark, f"{output}/silences")
    records = stream_table(spark, data_dir, "topic_records")
    alerts.start(records, drain(output)).awaitTermination()
    return alerts.read()


STREAM_RELAY_LATENCY_SQL = """
SELECT frame_id, partition_no, record_offset,
       (epoch_us(appended_at) - epoch_us(received_at)) // 1000 AS latency_ms
FROM feed_frames JOIN topic_records ON encode(feed_frames.value) = topic_records.value
WHERE epoch_us(appended_at) - epoch_us(received_at) BETWEEN 0 AND 60000000"""


def stream_relay_latency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure each frame's publish latency with a stream-stream join of the feed and the topic.

    A frame matches every record with an identical payload appended within one minute after the
    frame was received. Unmatched frames and records are dropped.
    """
    output = resolve_output_folder(spark, output)
    latencies = compute_relay_latency(
        stream_table(spark, data_dir, "feed_frames"),
        stream_table(spark, data_dir, "topic_records"),
    )
    return drain_into_table(latencies, f"{output}/latencies", drain(output))
