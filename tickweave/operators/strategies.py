"""Market index calculation and trading strategy backtests.

Trades are aggregated to minute bars before any window function, so a window has at most one row per
minute regardless of the symbol's trade count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tickweave.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from tickweave.operators.bars import group_by_minute
from tickweave.operators.trades import first_price, last_price, turnover
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin


def _hour_start() -> Column:
    return floor_to("minute_ms", HOUR_MS).alias("hour_ms")


def compute_chained_index(
    trades: DataFrame, instruments: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute ``n_members`` and ``index_level`` for each quote asset and minute with trades.

    Each hour's constituents are the symbols traded in the previous hour, weighted by that hour's
    turnover. The index tracks their prices relative to that hour's close, chain-linked hourly.
    """
    bars = group_by_minute(trades).agg(
        last_price().alias("price"), F.sum(turnover()).alias("weight")
    )
    listed_bars = pin(
        lookup_join(bars, instruments.select("symbol", "quote_asset"), ["symbol"])
    )
    growth = (
        listed_bars.select("quote_asset", "minute_ms")
        .distinct()
        .join(
            _compute_intrahour_growth(listed_bars), ["quote_asset", "minute_ms"], "left"
        )
        .fillna({"n_members": 0, "growth": 1.0})
    )
    by_time = Window.partitionBy("quote_asset").orderBy("minute_ms")
    is_hour_close = lead(_hour_start()).over(by_time) > _hour_start()
    prior_growth = product("closing").over(
        by_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    level = base_level * coalesce(prior_growth, lit(1.0)) * col("growth")
    return growth.withColumn("closing", when(is_hour_close, col("growth"))).select(
        "quote_asset", "minute_ms", "n_members", level.alias("index_level")
    )


def _compute_intrahour_growth(bars: DataFrame) -> DataFrame:
    """Compute the weighted mean of price / base price per minute, for hours with constituents."""
    keys = ["quote_asset", "symbol", "hour_ms"]
    constituents = (
        bars.withColumn("hour_ms", _hour_start() + HOUR_MS)
        .groupBy(keys)
        .agg(
            F.sum("weight").alias("weight"), max_by("price", "minute_ms").alias("base")
        )
    )
    opening = constituents.withColumns(
        {"minute_ms": col("hour_ms") - 1, "price": col("base")}
    )
    constituent_bars = (
        bars.drop("weight").select("*", _hour_start()).join(constituents, keys)
    )

    # Forward-fill prices. A running sum of deltas would permanently lose small changes to
    # floating-point error after a price spike.
    next_minute = lead("minute_ms").over(Window.partitionBy(keys).orderBy("minute_ms"))
    fill_start = greatest("minute_ms", "hour_ms")
    fill_end = col("until") - MINUTE_MS
    filled_minutes = explode(
        sequence(fill_start, fill_end, lit(MINUTE_MS).cast("long"))
    )
    weighted_sum = F.sum(col("weight") * (col("price") / col("base")))
    growth = try_divide(weighted_sum, F.sum("weight"))
    return (
        opening.unionByName(constituent_bars)
        .withColumn("until", coalesce(next_minute, col("hour_ms") + HOUR_MS))
        .filter(fill_start <= fill_end)
        .withColumn("minute_ms", filled_minutes)
        .groupBy("quote_asset", "minute_ms")
        .agg(count("*").alias("n_members"), growth.alias("growth"))
    )


def backtest_breakout(
    trades: DataFrame,
    instruments: DataFrame,
    lookbacks: Sequence[int] = (5, 20, 60),
    fee_multiplier: float = 0.998,
) -> DataFrame:
    """Return each breakout entry, its exit and resulting ``equity`` per lookback and listed symbol.

    A minute close above all of the previous ``lookback`` closes is a buy signal, and a close below
    them all is a sell signal. Orders fill at the first trade of the next minute with trades.
    """
    bars = group_by_minute(trades).agg(
        struct(F.min("event_time").alias("ms"), first_price().alias("price")).alias(
            "opening"
        ),
        last_price().alias("close"),
    )
    by_time = Window.partitionBy("symbol").orderBy("minute_ms")
    close = col("close")

    def get_signal(lookback: int) -> Column:
        lookback_window = by_time.rowsBetween(-lookback, -1)
        is_buy = when(close > F.max(close).over(lookback_window), True)
        is_buy = is_buy.when(close < F.min(close).over(lookback_window), False)
        is_ready = row_number().over(by_time) > lookback
        return struct(
            lit(lookback).alias("lookback"), when(is_ready, is_buy).alias("buys")
        )

    strategy_window = Window.partitionBy("symbol", "lookback").orderBy("minute_ms")
    growth = fee_multiplier * col("sale.price") / col("fill.price")
    return (
        lookup_join(bars, instruments.select("symbol"), ["symbol"], "semi")
        .withColumns(
            {
                "orders": array(*map(get_signal, lookbacks)),
                "fill": lead("opening").over(by_time),
            }
        )
        .select("symbol", "minute_ms", "fill", inline("orders"))
        .dropna(subset=["fill", "buys"])
        .withColumn("holds", lag("buys", default=False).over(strategy_window))
        .filter(col("buys") != col("holds"))
        .withColumn("sale", lead("fill").over(strategy_window))
        .filter("buys")
        .select(
            "lookback",
            "symbol",
            col("fill.ms").alias("entry_ms"),
            col("fill.price").alias("entry_price"),
            col("sale.ms").alias("exit_ms"),
            col("sale.price").alias("exit_price"),
            when(col("sale").isNotNull(), product(growth).over(strategy_window)).alias(
                "equity"
            ),
        )
    )
