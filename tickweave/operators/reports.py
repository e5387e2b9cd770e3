"""Rankings and breakdowns of the trade archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    grouping,
    when,
)

from tickweave.functions.clock import HOUR_MS, bucket_index, floor_to, utc_date
from tickweave.functions.numbers import is_finite_positive
from tickweave.operators.trades import (
    keep_first_copies,
    first_price,
    last_price,
    turnover,
    filter_valid_trades,
)
from tickweave.plans.ordered import top_n_per_key
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

# Above this, double precision barely resolves adjacent ticks, so the price is treated as invalid.
_MAX_TICK_NUMBER = 1e15


def get_top_movers(trades: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` gainers and top ``n`` losers for each hour."""
    ratio = col("price_ratio")
    moves = (
        filter_valid_trades(trades)
        .groupBy(floor_to("event_time", HOUR_MS).alias("hour_ms"), "symbol")
        .agg(
            (last_price() / first_price()).alias("price_ratio"),
            count("*").alias("n_trades"),
        )
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    return top_n_per_key(
        moves, ["hour_ms", "direction"], [sort_key, "symbol"], n
    ).select("hour_ms", "direction", "place", "symbol", "price_ratio", "n_trades")


def get_largest_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` deduplicated trades by turnover for each symbol and day."""
    detail_columns = ("event_time", "price", "quantity")
    deduped = keep_first_copies(
        filter_valid_trades(trades), *detail_columns
    ).withColumns({"trade_date": utc_date("event_time"), "turnover": turnover()})
    return top_n_per_key(
        deduped, ["symbol", "trade_date"], [desc("turnover"), "receipt_id"], n
    ).select("symbol", "trade_date", "place", "receipt_id", *detail_columns, "turnover")


def compute_volume_profile(
    trades: DataFrame, instruments: DataFrame, ticks_per_band: int = 10
) -> DataFrame:
    """Compute each price band's volume and share of daily volume, per symbol and day."""
    tick_sizes = instruments.filter(is_finite_positive("tick_size")).select(
        "symbol", "tick_size"
    )
    valid_trades = filter_valid_trades(trades).select(
        "symbol", "event_time", "price", "quantity"
    )
    nearest_tick = col("price") / col("tick_size") + 0.5
    bands = pin(
        lookup_join(valid_trades, tick_sizes, ["symbol"])
        .filter(nearest_tick < _MAX_TICK_NUMBER + 1)
        .groupBy(
            "symbol",
            utc_date("event_time").alias("trade_date"),
            bucket_index(floor(nearest_tick), ticks_per_band).alias("band"),
        )
        .agg(count("*").alias("n_trades"), F.sum("quantity").alias("total_quantity"))
    )
    daily = bands.groupBy("symbol", "trade_date").agg(
        F.sum("total_quantity").alias("day_quantity")
    )
    return lookup_join(bands, daily, ["symbol", "trade_date"]).select(
        *bands.columns, (col("total_quantity") / col("day_quantity")).alias("day_share")
    )


def compute_turnover_rollup(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up turnover of listed symbols by quote asset, quote asset and day, and pair and day.

    There is no grand total, since turnover is not additive across quote assets.
    """
    daily = (
        filter_valid_trades(trades)
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(F.sum(turnover()).alias("turnover"), count("*").alias("n_trades"))
    )
    dimensions = ["quote_asset", "trade_date", "base_asset"]
    grain = (
        when(grouping("trade_date") == 1, "quote")
        .when(grouping("base_asset") == 1, "quote_day")
        .otherwise("pair_day")
    )
    return (
        lookup_join(
            daily, instruments.select("symbol", "base_asset", "quote_asset"), ["symbol"]
        )
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("turnover").alias("turnover"),
            F.sum("n_trades").alias("n_trades"),
            count_distinct("symbol").alias("n_symbols"),
        )
        .select("grain", *dimensions, "turnover", "n_trades", "n_symbols")
    )
