"""Repair trades with a malformed symbol or an event time in the wrong unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    trim,
    try_multiply,
    upper,
    when,
)

from tickweave.functions.clock import MINUTE_MS, bucket_index, is_epoch_ms
from tickweave.plans.sizing import lookup_join


def repair_trades(
    trades: DataFrame, instruments: DataFrame, tolerance_ms: int = MINUTE_MS
) -> DataFrame:
    """Repair trades where safe, keeping the originals in ``sent_symbol`` and ``sent_event_time``.

    A symbol is corrected if it matches exactly one listed symbol, ignoring case and padding. An
    event time is converted if it is within ``tolerance_ms`` of the trade time only when interpreted
    in another unit. No rows are dropped.
    """
    join_key = upper(trim("symbol")).alias("spelling")
    symbol_lookup = instruments.groupBy(join_key).agg(
        when(count("*") == 1, F.min("symbol")).alias("listed_symbol")
    )
    updates = {
        "symbol": coalesce("listed_symbol", "symbol"),
        "event_time": _normalize_to_millis(col("event_time"), tolerance_ms),
        "sent_symbol": col("symbol"),
        "sent_event_time": col("event_time"),
    }
    return (
        lookup_join(trades.select("*", join_key), symbol_lookup, ["spelling"], "left")
        .withColumns(updates)
        .drop("spelling", "listed_symbol")
    )


def was_repaired() -> Column:
    """Return whether ``repair_trades`` changed a row."""
    same_symbol = col("symbol").eqNullSafe(col("sent_symbol"))
    return ~(same_symbol & col("event_time").eqNullSafe(col("sent_event_time")))


def _normalize_to_millis(time: Column, tolerance_ms: int) -> Column:
    """Convert ``time`` to milliseconds, inferring its unit from ``trade_time``.

    Try milliseconds, seconds, microseconds and nanoseconds in order. Use the first result within
    ``tolerance_ms`` of the trade time, or fall back to the original value.
    """
    candidates = [
        time,
        try_multiply(time, lit(1_000)),
        bucket_index(time, 1_000),
        bucket_index(time, 1_000_000),
    ]
    reference_ms = when(is_epoch_ms("trade_time"), col("trade_time"))
    earliest = reference_ms - tolerance_ms
    latest = reference_ms + tolerance_ms
    return coalesce(
        *[when(ms.between(earliest, latest), ms) for ms in candidates], time
    )
