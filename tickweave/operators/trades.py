"""Trade validation, deduplication and ordering shared by all market analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from tickweave.functions.clock import is_epoch_ms
from tickweave.functions.numbers import is_finite_positive

# Many trades share a millisecond, so the ids break ties. A null id sorts first.
TRADE_ORDER = ("event_time", "agg_trade_id", "receipt_id")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a plausible time, and a finite positive price and quantity."""
    return trades.filter(
        col("symbol").isNotNull()
        & is_epoch_ms("event_time")
        & is_finite_positive("price")
        & is_finite_positive("quantity")
    )


def deduplicate_valid_receipts(trades: DataFrame, *columns: str) -> DataFrame:
    """Select ``symbol``, ``TRADE_ORDER`` and ``columns`` from valid trades, dropping replays."""
    return (
        filter_valid_trades(trades).select("symbol", *TRADE_ORDER, *columns).distinct()
    )


def keep_first_copies(trades: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trades, keeping ``columns`` from the first receipt and counting ``n_copies``.

    The deduplication key is ``symbol`` and ``agg_trade_id``, plus ``receipt_id`` if either is null.
    This uses an aggregation rather than a window, so heavily duplicated trades are reduced before
    the shuffle.
    """
    has_null_key = col("symbol").isNull() | col("agg_trade_id").isNull()
    fallback_key = when(has_null_key, col("receipt_id")).alias("_own_receipt")
    return (
        trades.groupBy("agg_trade_id", "symbol", fallback_key)
        .agg(
            F.min("receipt_id").alias("receipt_id"),
            *[min_by(name, "receipt_id").alias(name) for name in columns],
            count("*").alias("n_copies"),
        )
        .select("receipt_id", "symbol", "agg_trade_id", *columns, "n_copies")
    )


def first_price(order_by: Sequence[str] = TRADE_ORDER) -> Column:
    """Return an aggregate expression for the price of the first trade."""
    return F.min(struct(*order_by, "price"))["price"]


def last_price(order_by: Sequence[str] = TRADE_ORDER) -> Column:
    """Return an aggregate expression for the price of the last trade."""
    return F.max(struct(*order_by, "price"))["price"]


def turnover() -> Column:
    """Return a trade's notional value in its quote asset."""
    return col("price") * col("quantity")
