"""Tick-level analytics over each symbol's ordered trades."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    size,
    sort_array,
    when,
)

from tickweave.functions.clock import MINUTE_MS, SECOND_MS, bucket_index
from tickweave.operators.bars import get_prevailing_prices
from tickweave.operators.trades import (
    TRADE_ORDER,
    keep_first_copies,
    deduplicate_valid_receipts,
    filter_valid_trades,
)
from tickweave.plans.ordered import with_bounded_window, with_row_number

# Number of trades per block. A task processes one block of one symbol at a time.
BLOCK_TRADES = 4_000

# Columns whose values are the same for all fills of a taker order.
_TAKER_ORDER_KEYS = ("trade_time", "is_buyer_market")


def build_tick_bars(trades: DataFrame, trades_per_bar: int = 100) -> DataFrame:
    """Aggregate each symbol's full history into OHLCV bars of ``trades_per_bar`` trades."""
    receipts = deduplicate_valid_receipts(trades, "price", "quantity")
    return (
        with_row_number(receipts, ["symbol"], TRADE_ORDER)
        .groupBy("symbol", bucket_index("position", trades_per_bar).alias("bar_no"))
        .agg(
            F.min("event_time").alias("start_ms"),
            F.max("event_time").alias("end_ms"),
            min_by("price", "position").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "position").alias("close_price"),
            F.sum("quantity").alias("total_quantity"),
            count("*").alias("n_trades"),
        )
    )


def detect_bad_ticks(
    trades: DataFrame,
    radius: int = 10,
    tolerance: float = 0.01,
    block_trades: int = BLOCK_TRADES,
) -> DataFrame:
    """Return trades whose relative deviation from the rolling median price exceeds ``tolerance``.

    The window covers the trade itself and ``radius`` trades on each side.
    """

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        # Use individual offsets because Spark recomputes a sliding aggregate for every row.
        prices = [
            lead("price", offset).over(window) for offset in range(-radius, radius + 1)
        ]
        return {"nearby": sort_array(array_compact(array(*prices)))}

    numbered = with_row_number(
        deduplicate_valid_receipts(trades, "price"), ["symbol"], TRADE_ORDER
    )
    windowed = with_bounded_window(
        numbered,
        ["symbol"],
        col("position"),
        block_trades,
        collect_window_prices,
        radius,
        radius,
    )
    sorted_prices = col("nearby")
    n = size("nearby")
    median = (
        sorted_prices[shiftright(n - 1, 1)] / 2 + sorted_prices[shiftright(n, 1)] / 2
    )
    return windowed.select(
        "receipt_id", "symbol", "event_time", "price", median.alias("median_price")
    ).filter(
        F.abs(col("price") - col("median_price")) > tolerance * col("median_price")
    )


def compute_markouts(
    trades: DataFrame,
    horizons: tuple[int, ...] = (1, 10, 60),
    block_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Return each trade with ``price_<n>s``, the prevailing price ``n`` seconds later.

    Horizons past the symbol's last trade are null. The look-ahead window uses one price per
    millisecond, so bursts of trades cannot inflate a block. A sentinel row with each symbol's last
    price marks the end of its history. Results are joined back to the trades with a sort-merge
    join, which lets adaptive query execution split skewed partitions.
    """
    time = col("event_time")
    max_time = F.max("event_time")
    prices = get_prevailing_prices(trades)
    sentinels = prices.groupBy("symbol").agg(
        max_time.alias("event_time"),
        max_by("price", time).alias("price"),
        max_time.alias("last_ms"),
    )
    horizons_ms = {f"price_{seconds}s": seconds * SECOND_MS for seconds in horizons}
    max_horizon = max(horizons_ms.values())

    def get_future_prices(window: WindowSpec) -> dict[str, Column]:
        # Spark updates an expanding frame incrementally but recomputes a sliding one for every row.
        up_to = partial(window.rangeBetween, Window.unboundedPreceding)
        ms_left = coalesce(
            F.max("last_ms").over(up_to(max_horizon)) - time, lit(max_horizon)
        )
        return {
            name: when(ms_left >= ms, last("price").over(up_to(ms)))
            for name, ms in horizons_ms.items()
        }

    combined = prices.unionByName(sentinels, allowMissingColumns=True)
    markouts = with_bounded_window(
        combined, ["symbol"], time, block_ms, get_future_prices, after=max_horizon
    )
    markouts = markouts.filter(col("last_ms").isNull()).select(
        "symbol", time, *horizons_ms
    )
    return (
        deduplicate_valid_receipts(trades, "is_buyer_market", "price")
        .join(markouts.hint("merge"), ["event_time", "symbol"])
        .select(
            "receipt_id",
            "symbol",
            "event_time",
            "is_buyer_market",
            "price",
            *horizons_ms,
        )
    )


def detect_sweep_orders(trades: DataFrame, block_ids: int = BLOCK_TRADES) -> DataFrame:
    """Find taker orders with two or more fills that have consecutive ids and equal time and side.

    Runs are first merged within blocks of ids. Only runs at a block boundary can continue into
    another block, so the second pass only needs to merge those.
    """
    valid_trades = filter_valid_trades(trades).dropna(
        subset=["agg_trade_id", *_TAKER_ORDER_KEYS]
    )
    fills = keep_first_copies(
        valid_trades, *_TAKER_ORDER_KEYS, "price", "quantity"
    ).select(
        bucket_index("agg_trade_id", block_ids).alias("block"),
        "symbol",
        *_TAKER_ORDER_KEYS,
        col("agg_trade_id").alias("first_id"),
        col("agg_trade_id").alias("last_id"),
        col("price").alias("first_price"),
        col("price").alias("last_price"),
        col("quantity").alias("total_quantity"),
    )
    n_trades = col("last_id") - col("first_id") + 1
    at_boundary = (pmod("first_id", lit(block_ids)) == 0) | (
        pmod("last_id", lit(block_ids)) == block_ids - 1
    )
    runs = _merge_adjacent_runs(fills, ["block", "symbol"], keep_alone=at_boundary)
    runs = runs.withColumn("inner_run", when(~at_boundary, col("first_id")))
    sweeps = _merge_adjacent_runs(
        runs, ["trade_time", "symbol", "inner_run"], keep_alone=n_trades > 1
    )
    return sweeps.select(
        "symbol",
        "first_id",
        n_trades.alias("n_trades"),
        "trade_time",
        when(col("is_buyer_market"), "sell").otherwise("buy").alias("side"),
        "first_price",
        "last_price",
        "total_quantity",
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], keep_alone: Column
) -> DataFrame:
    """Merge consecutive runs of the same taker order within each group defined by ``keys``.

    A run with nothing to merge with is kept only if ``keep_alone`` is true.
    """
    by_id = Window.partitionBy(*keys).orderBy("first_id")

    def is_same_order(offset: int) -> Column:
        time, side = (
            lead(name, offset).over(by_id) == col(name) for name in _TAKER_ORDER_KEYS
        )
        return time & side

    adjoins_prev = is_same_order(-1) & (
        lag("last_id").over(by_id) + 1 == col("first_id")
    )
    adjoins_next = is_same_order(1) & (
        lead("first_id").over(by_id) - 1 == col("last_id")
    )
    return (
        runs.withColumns(
            {"continues": adjoins_prev.eqNullSafe(True), "goes_on": adjoins_next}
        )
        .filter(col("continues") | col("goes_on") | keep_alone)
        .withColumn("run", F.max(when(~col("continues"), col("first_id"))).over(by_id))
        .groupBy(*dict.fromkeys([*keys, *_TAKER_ORDER_KEYS, "run"]))
        .agg(
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
            min_by("first_price", "first_id").alias("first_price"),
            max_by("last_price", "last_id").alias("last_price"),
            F.sum("total_quantity").alias("total_quantity"),
        )
    )
