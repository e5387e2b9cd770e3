"""Additional windowed aggregations of the topic. Each emits finalized rows in append mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window, unix_millis, when

from tickweave import defaults
from tickweave.operators.decode import decode_trades
from tickweave.operators.summary import (
    SUMMARY_INPUT_COLUMNS,
    flatten_summary,
    summarize,
    summarize_records,
    summary_aggregates,
)
from tickweave.operators.trades import turnover, filter_valid_trades
from tickweave.plans.sizing import lookup_join

# Session state is keyed by symbol. Merging sessions within each partition before the shuffle
# reduces skew: the task for a hot symbol receives partial sessions instead of every trade.
BURST_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_COUNTED_FIELDS = ("n_trades", "total_quantity", "average_price")


def parse_valid_trades(
    records: DataFrame,
    columns: Sequence[str] = SUMMARY_INPUT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode a stream of topic records and return the valid trades."""
    return filter_valid_trades(decode_trades(records, columns, keep))


def watermark_valid_trades(records: DataFrame, delay: str) -> DataFrame:
    """Return valid trades with a watermark, filtering first so invalid rows cannot advance it."""
    return parse_valid_trades(records).withWatermark("event_timestamp", delay)


def deduplicated_summary(
    records: DataFrame, window: str = defaults.WINDOW, delay: str = defaults.DELAY
) -> DataFrame:
    """Deduplicate and summarize trades. Each trade is kept in state until its window closes.

    Deduplication uses an aggregation because, unlike streaming ``dropDuplicates``, it also
    combines duplicates before the shuffle, so a retry storm does not overload one task.
    """
    trades = decode_trades(records, (*SUMMARY_INPUT_COLUMNS, "agg_trade_id"))
    deduplicated = (
        # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        trades.withColumns({name: col(name) + 0.0 for name in ("price", "quantity")})
        .withWatermark("event_timestamp", delay)
        .groupBy(
            F.window("event_timestamp", window), *SUMMARY_INPUT_COLUMNS, "agg_trade_id"
        )
        .count()
    )
    summary = deduplicated.groupBy("symbol", "window").agg(*summary_aggregates())
    return flatten_summary(summary, _COUNTED_FIELDS)


def sliding_summary(
    records: DataFrame,
    window: str = "60 seconds",
    slide: str = defaults.WINDOW,
    delay: str = defaults.DELAY,
) -> DataFrame:
    """Compute volume and average price over a sliding ``window`` that advances by ``slide``."""
    return flatten_summary(
        summarize_records(records, window, delay, slide), _COUNTED_FIELDS
    )


def minute_rollup(
    records: DataFrame, window: str = defaults.WINDOW, delay: str = defaults.DELAY
) -> DataFrame:
    """Roll up finalized window summaries by minute, weighting each window equally."""
    return (
        summarize(watermark_valid_trades(records, delay), window)
        .groupBy("symbol", F.window("window", "1 minute"))
        .agg(
            count("*").alias("n_windows"),
            F.sum("total_quantity").alias("total_quantity"),
            F.max("total_quantity").alias("peak_quantity"),
            avg("average_price").alias("average_price"),
        )
        .withColumn("window", unix_millis("window.start"))
        .withColumnRenamed("window", "minute_ms")
    )


def compute_quote_turnover(
    records: DataFrame, instruments: DataFrame, delay: str = defaults.DELAY
) -> DataFrame:
    """Compute turnover per quote asset and minute.

    Symbols missing from ``instruments`` are counted under a null quote asset, with null turnover.
    """
    quote_assets = instruments.select("symbol", "quote_asset")
    trade_turnover = when(col("quote_asset").isNotNull(), turnover())
    return (
        lookup_join(
            watermark_valid_trades(records, delay), quote_assets, ["symbol"], "left"
        )
        .groupBy("quote_asset", F.window("event_timestamp", "1 minute"))
        .agg(count("*").alias("n_trades"), F.sum(trade_turnover).alias("turnover"))
        .withColumn("window", unix_millis("window.start"))
        .withColumnRenamed("window", "minute_ms")
    )


def trade_bursts(
    records: DataFrame, gap: str = "2 seconds", delay: str = defaults.DELAY
) -> DataFrame:
    """Aggregate each symbol's trades that are at most ``gap`` apart into session windows.

    Each session is emitted once it is finalized. Run this query with ``BURST_SETTINGS``.
    """
    return (
        watermark_valid_trades(records, delay)
        .groupBy("symbol", session_window("event_timestamp", gap))
        .agg(
            F.min("event_time").alias("start_ms"),
            F.max("event_time").alias("end_ms"),
            count("*").alias("n_trades"),
            F.sum("quantity").alias("total_quantity"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .drop("session_window")
    )
