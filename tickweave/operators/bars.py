"""Per-symbol statistics over fixed time intervals of the trade archive.

Each function first aggregates trades into minute bars, with partial aggregation before the shuffle.
Window partitions then hold at most the 1,440 minutes of a day, regardless of the symbol's volume.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from tickweave.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    bucket_index,
    floor_to,
    utc_date,
)
from tickweave.functions.numbers import correlation
from tickweave.operators.trades import (
    first_price,
    last_price,
    turnover,
    filter_valid_trades,
)
from tickweave.plans.ordered import with_bounded_window, with_previous
from tickweave.plans.workspace import pin

CANDLE_STEPS = (60, 300, 3_600, 86_400)


def group_by_minute(trades: DataFrame) -> GroupedData:
    """Group valid trades by ``minute_ms`` and ``symbol``.

    First and last prices need a sort-based aggregation, which is faster with time as the first key.
    """
    minute = floor_to("event_time", MINUTE_MS).alias("minute_ms")
    return filter_valid_trades(trades).groupBy(minute, "symbol")


def previous_minute_value(column: str, window: WindowSpec) -> Column:
    """Return the column's value in the previous minute, or null if that minute had no trades."""
    is_consecutive = lag("minute_ms").over(window) == col("minute_ms") - MINUTE_MS
    return when(is_consecutive, lag(column).over(window))


def _day_to_date_window() -> WindowSpec:
    return Window.partitionBy("symbol", "day").orderBy("minute_ms")


def build_candles(trades: DataFrame, steps: Sequence[int] = CANDLE_STEPS) -> DataFrame:
    """Build OHLCV candles per symbol for each interval in ``steps``, given in seconds.

    Trades are scanned once, aggregated at the finest granularity and rolled up to each interval.
    """
    base_bucket = floor_to("event_time", math.gcd(*steps) * SECOND_MS).alias("fine_ms")
    start = floor_to("fine_ms", col("step_seconds").cast("long") * SECOND_MS).alias(
        "start_ms"
    )
    return (
        filter_valid_trades(trades)
        .groupBy(base_bucket, "symbol")
        .agg(
            first_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_price().alias("close_price"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(turnover()).alias("turnover"),
            count("*").alias("n_trades"),
        )
        .withColumn("step_seconds", explode(lit(list(steps))))
        .groupBy("step_seconds", "symbol", start)
        .agg(
            min_by("open_price", "fine_ms").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "fine_ms").alias("close_price"),
            *[
                F.sum(name).alias(name)
                for name in ("total_quantity", "turnover", "n_trades")
            ],
        )
    )


def compute_session_vwap(trades: DataFrame) -> DataFrame:
    """Compute each minute's VWAP and unweighted mean price, and the VWAP since UTC midnight."""
    minute_bars = group_by_minute(trades).agg(
        avg("price").alias("average_price"),
        F.sum(turnover()).alias("turnover"),
        F.sum("quantity").alias("quantity"),
    )
    day_quantity = F.sum("quantity").over(_day_to_date_window())
    return minute_bars.withColumn("day", bucket_index("minute_ms", DAY_MS)).select(
        "symbol",
        "minute_ms",
        "average_price",
        (col("turnover") / col("quantity")).alias("vwap"),
        (F.sum("turnover").over(_day_to_date_window()) / day_quantity).alias(
            "day_vwap"
        ),
        day_quantity.alias("day_quantity"),
    )


def compute_taker_flow(trades: DataFrame) -> DataFrame:
    """Compute per-minute volume by taker side and the cumulative buy share since UTC midnight."""

    def sum_quantity_if(condition: Column) -> Column:
        return F.sum(when(condition, col("quantity")).otherwise(0.0))

    is_sell = col("is_buyer_market")
    minute_bars = group_by_minute(trades).agg(
        sum_quantity_if(~is_sell).alias("buy_quantity"),
        sum_quantity_if(is_sell).alias("sell_quantity"),
        sum_quantity_if(is_sell.isNull()).alias("unknown_quantity"),
    )
    day_buy_volume = F.sum("buy_quantity").over(_day_to_date_window())
    day_sell_volume = F.sum("sell_quantity").over(_day_to_date_window())
    return minute_bars.withColumn("day", bucket_index("minute_ms", DAY_MS)).select(
        "symbol",
        "minute_ms",
        "buy_quantity",
        "sell_quantity",
        "unknown_quantity",
        try_divide(day_buy_volume, day_buy_volume + day_sell_volume).alias(
            "day_buy_share"
        ),
    )


def get_prevailing_prices(trades: DataFrame) -> DataFrame:
    """Return the last ``price`` for each symbol and millisecond with valid trades."""
    return (
        filter_valid_trades(trades)
        .groupBy("event_time", "symbol")
        .agg(last_price().alias("price"))
    )


def compute_twap(trades: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) for each symbol and minute with trades.

    The symbol's previous close is forward-filled up to the minute's first trade, regardless of age.
    """
    event_time = col("event_time")
    minute = col("minute_ms")
    window = Window.partitionBy("minute_ms", "symbol").orderBy(event_time)
    duration_ms = (
        coalesce(lead(event_time).over(window), minute + MINUTE_MS) - event_time
    )
    bars = pin(
        get_prevailing_prices(trades)
        .withColumn("minute_ms", floor_to(event_time, MINUTE_MS))
        .withColumn("stood_ms", duration_ms)
        .groupBy("minute_ms", "symbol")
        .agg(
            F.sum("stood_ms").alias("own_ms"),
            F.sum(col("price") * col("stood_ms")).alias("own_area"),
            max_by("price", event_time).alias("close"),
        )
    )
    bars = with_previous(bars, ["symbol"], minute, DAY_MS, {"inherited": col("close")})
    observed_ms = col("own_ms")
    prev_close = col("inherited")
    covered_ms = when(prev_close.isNull(), observed_ms).otherwise(MINUTE_MS)
    integral = col("own_area") + coalesce(
        prev_close * (MINUTE_MS - observed_ms), lit(0.0)
    )
    return bars.select(
        "symbol",
        "minute_ms",
        covered_ms.alias("covered_ms"),
        (integral / covered_ms).alias("twap"),
    )


def compute_minute_returns(trades: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the close-to-close ``log_return`` between consecutive minutes that both have trades.

    ``aggregates`` are additional aggregate expressions evaluated over the later minute's trades.
    """
    bars = group_by_minute(trades).agg(last_price().alias("close"), *aggregates)

    def log_return(window: WindowSpec) -> dict[str, Column]:
        return {
            "log_return": log(col("close") / previous_minute_value("close", window))
        }

    return (
        with_bounded_window(
            bars, ["symbol"], col("minute_ms"), DAY_MS, log_return, before=MINUTE_MS
        )
        .filter(col("log_return").isNotNull())
        .drop("close")
    )


def compute_realized_volatility(
    trades: DataFrame, period_ms: int = HOUR_MS
) -> DataFrame:
    """Compute realized volatility and the largest absolute minute return per symbol and period.

    Realized volatility is the square root of the sum of squared minute returns.
    """
    log_return = col("log_return")
    return (
        compute_minute_returns(trades)
        .groupBy("symbol", floor_to("minute_ms", period_ms).alias("hour_ms"))
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("max_move"),
        )
    )


def compute_price_impact(trades: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Estimate the price impact of traded value per symbol and day.

    ``impact`` is Kyle's lambda, the slope of minute returns on net aggressive buying in the quote
    asset, and ``correlation`` measures the goodness of fit. ``illiquidity`` is Amihud's measure,
    the mean absolute return per unit of turnover.
    """
    is_sell = col("is_buyer_market")
    signed_turnover = (
        when(is_sell, -turnover()).when(~is_sell, turnover()).otherwise(0.0)
    )
    aggregates = F.sum(signed_turnover).alias("net_buying"), F.sum(turnover()).alias(
        "turnover"
    )
    return (
        compute_minute_returns(trades, *aggregates)
        .groupBy("symbol", utc_date("minute_ms").alias("trade_date"))
        .agg(
            count("*").alias("n_minutes"),
            regr_slope("log_return", "net_buying").alias("impact"),
            correlation("log_return", "net_buying").alias("correlation"),
            avg(try_divide(F.abs("log_return"), "turnover")).alias("illiquidity"),
        )
        .filter(col("n_minutes") >= min_minutes)
    )
