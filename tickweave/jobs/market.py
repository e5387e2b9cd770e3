"""Market statistics from the trade archive: bars, rankings and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.jobs import sql
from tickweave.jobs.common import read_trades
from tickweave.operators import bars, distributions, reports, strategies
from tickweave.sources.tables import read_table

OHLCV_CANDLES_SQL = f"""
WITH {sql.USABLE_TRADES}
SELECT step_seconds, symbol, event_time - event_time % (step_seconds * 1000) AS start_ms,
       first(price ORDER BY {sql.TRADE_ORDER}) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY {sql.TRADE_ORDER}) AS close_price,
       sum(quantity) AS total_quantity, sum(price * quantity) AS turnover, count(*) AS n_trades
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS step_seconds FROM used) GROUP BY ALL"""


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute, hourly and daily OHLCV candles per symbol.

    Open and close follow the trade order. A bucket without usable trades has no candle.
    """
    return bars.build_candles(read_trades(spark, data_dir))


SESSION_VWAP_SQL = f"""
WITH {sql.USABLE_TRADES}
SELECT symbol, minute_ms, avg(price) AS average_price,
       sum(price * quantity) / sum(quantity) AS vwap,
       sum(sum(price * quantity)) OVER today / sum(sum(quantity)) OVER today AS day_vwap,
       sum(sum(quantity)) OVER today AS day_quantity
FROM used GROUP BY symbol, trade_date, minute_ms
WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY minute_ms)"""


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute and cumulative daily VWAP alongside the unweighted mean price.

    A large difference between ``vwap`` and ``average_price`` shows where the summary's unweighted
    mean is misleading. Days are UTC.
    """
    return bars.compute_session_vwap(read_trades(spark, data_dir))


TIME_WEIGHTED_PRICE_SQL = f"""
WITH {sql.RECEIPTS},
steps AS (
    SELECT *, lag(price) OVER in_order AS price_before,
           least(lead(event_time) OVER in_order, minute_ms + 60000) - event_time AS stood_ms
    FROM receipts WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_no))
SELECT symbol, minute_ms,
       CASE WHEN min(trade_no) = 0 THEN minute_ms + 60000 - min(event_time) ELSE 60000 END
           AS covered_ms,
       (sum(price * stood_ms)
        + coalesce(first(price_before ORDER BY trade_no), 0) * (min(event_time) - minute_ms))
       / covered_ms AS twap
FROM steps GROUP BY symbol, minute_ms"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's time-weighted average price (TWAP), so that bursts do not dominate.

    ``covered_ms`` is a full minute except in a symbol's first minute, which has no price before the
    first trade.
    """
    return bars.compute_twap(read_trades(spark, data_dir))


TAKER_FLOW_SQL = f"""
WITH {sql.USABLE_TRADES},
minutes AS (
    SELECT symbol, trade_date, minute_ms,
           coalesce(sum(quantity) FILTER (NOT is_buyer_market), 0) AS buy_quantity,
           coalesce(sum(quantity) FILTER (is_buyer_market), 0) AS sell_quantity,
           coalesce(sum(quantity) FILTER (is_buyer_market IS NULL), 0) AS unknown_quantity
    FROM used GROUP BY ALL)
SELECT * EXCLUDE (trade_date),
       sum(buy_quantity) OVER today / nullif(sum(buy_quantity + sell_quantity) OVER today, 0)
           AS day_buy_share
FROM minutes WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY minute_ms)"""


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker buy and sell volume per minute, and the cumulative daily buy share.

    A trade is a taker sell when the buyer is the maker. Trades with a null maker flag are reported
    separately and excluded from ``day_buy_share``.
    """
    return bars.compute_taker_flow(read_trades(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.MINUTE_RETURNS}
SELECT symbol, minute_ms // 3600000 * 3600000 AS hour_ms, count(*) AS n_returns,
       sqrt(sum(r * r)) AS volatility, max(abs(r)) AS max_move
FROM minute_returns GROUP BY ALL"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility from its one-minute returns.

    A return requires usable trades in two consecutive minutes. The volatility is neither
    mean-centered nor annualized.
    """
    return bars.compute_realized_volatility(read_trades(spark, data_dir))


PRICE_IMPACT_SQL = f"""
WITH {sql.MINUTE_RETURNS},
flow AS (
    SELECT symbol, trade_date, minute_ms, sum(price * quantity) AS turnover,
           coalesce(sum(price * quantity * (1 - 2 * is_buyer_market::INTEGER)), 0) AS net_buying
    FROM used GROUP BY ALL)
SELECT symbol, trade_date, count(*) AS n_minutes,
       covar_pop(r, net_buying) / nullif(var_pop(net_buying), 0) AS impact,
       CASE WHEN least(stddev_pop(r), stddev_pop(net_buying)) >= 1e-12
            THEN corr(r, net_buying) END AS correlation,
       avg(abs(r) / turnover) AS illiquidity
FROM minute_returns JOIN flow USING (symbol, minute_ms)
GROUP BY symbol, trade_date HAVING n_minutes >= 5"""


def price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily price impact (Kyle's lambda) and Amihud illiquidity.

    Both metrics are per unit of the quote asset, so only compare symbols with the same quote asset.
    Each day requires at least five one-minute returns.
    """
    return bars.compute_price_impact(read_trades(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {sql.USABLE_TRADES},
moves AS (
    SELECT symbol, event_time // 3600000 * 3600000 AS hour_ms, count(*) AS n_trades,
           last(price ORDER BY {sql.TRADE_ORDER}) / first(price ORDER BY {sql.TRADE_ORDER})
               AS price_ratio
    FROM used GROUP BY ALL)
SELECT hour_ms, CASE WHEN price_ratio > 1 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER (PARTITION BY hour_ms, direction
                               ORDER BY price_ratio * sign(1 - price_ratio), symbol) AS INTEGER)
           AS place,
       symbol, price_ratio, n_trades
FROM moves WHERE price_ratio <> 1 QUALIFY place <= 5"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each hour.

    Symbols are ranked by the ratio of their hourly close to their hourly open.
    """
    return reports.get_top_movers(read_trades(spark, data_dir))


LARGEST_TRADES_SQL = f"""
WITH {sql.RECEIPTS},
originals AS (
    SELECT * FROM receipts
    QUALIFY agg_trade_id IS NULL
         OR receipt_id = min(receipt_id) OVER (PARTITION BY symbol, agg_trade_id))
SELECT symbol, trade_date,
       CAST(row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY price * quantity DESC, receipt_id) AS INTEGER) AS place,
       receipt_id, event_time, price, quantity, price * quantity AS turnover
FROM originals QUALIFY place <= 10"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day by notional value.

    Notional value is price times quantity. Resent trades are deduplicated before ranking.
    """
    return reports.get_largest_trades(read_trades(spark, data_dir))


VOLUME_PROFILE_SQL = f"""
WITH {sql.USABLE_TRADES},
ticked AS (
    SELECT *, floor(price / tick_size + 0.5) AS tick_no FROM used JOIN instruments USING (symbol)
    WHERE isfinite(tick_size) AND tick_size > 0 AND tick_no <= 1e15)
SELECT symbol, trade_date, CAST(tick_no AS BIGINT) // 10 AS band, count(*) AS n_trades,
       sum(quantity) AS total_quantity,
       sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY symbol, trade_date) AS day_share
FROM ticked GROUP BY symbol, trade_date, band"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume by price level.

    A level is a band of ten ticks, so symbols without a listed tick size are excluded.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return reports.compute_volume_profile(read_trades(spark, data_dir), instruments)


TURNOVER_ROLLUP_SQL = f"""
WITH {sql.USABLE_TRADES}
SELECT CASE WHEN trade_date IS NULL THEN 'quote' WHEN base_asset IS NULL THEN 'quote_day'
            ELSE 'pair_day' END AS grain,
       quote_asset, trade_date, base_asset, sum(price * quantity) AS turnover,
       count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols
FROM used JOIN instruments USING (symbol)
GROUP BY quote_asset, ROLLUP (trade_date, base_asset)"""


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by quote asset, day and base asset.

    ``grain`` is 'pair_day', 'quote_day' or 'quote'. Unlisted symbols are excluded, and turnover is
    never summed across quote assets.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return reports.compute_turnover_rollup(read_trades(spark, data_dir), instruments)


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of trade size per symbol and day.

    Each estimate is an observed trade size with a rank error of at most 0.05%. The count and the
    maximum size are exact.
    """
    return distributions.compute_size_quantiles(read_trades(spark, data_dir))


FREQUENT_TRADE_SIZES_SQL = f"""
WITH {sql.USABLE_TRADES}
SELECT symbol, quantity, CAST(sum(count(*)) OVER (PARTITION BY symbol) AS BIGINT) AS n_trades,
       count(*) AS approx_count
FROM used GROUP BY symbol, quantity QUALIFY approx_count * 100 >= n_trades"""


def frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's most frequent trade sizes, a sign of round lots and algorithmic trading.

    A size is included if it accounts for at least 1% of the symbol's usable trades.
    """
    return distributions.frequent_sizes(read_trades(spark, data_dir))


TRADE_SAMPLE_SQL = f"""
WITH {sql.RECEIPTS}
SELECT receipt_id, symbol, trade_date, event_time, price, quantity,
       greatest(count(*) OVER stratum / 100, 1) AS weight
FROM receipts WINDOW stratum AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (stratum ORDER BY sha256(CAST(receipt_id AS VARCHAR))) <= 100"""


def trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to 100 trades per symbol and day.

    ``weight`` is the number of trades each sampled row represents, so weighted sums estimate the
    daily totals.
    """
    return distributions.sample_daily_trades(read_trades(spark, data_dir))


MARKET_INDEX_SQL = f"""
WITH {sql.USABLE_TRADES},
bars AS (
    SELECT quote_asset, symbol, minute_ms, minute_ms // 3600000 AS hour,
           last(price ORDER BY {sql.TRADE_ORDER}) AS close, sum(price * quantity) AS turnover
    FROM used JOIN instruments USING (symbol) GROUP BY ALL),
members AS (
    SELECT quote_asset, symbol, hour + 1 AS hour, sum(turnover) AS weight,
           arg_max(close, minute_ms) AS base
    FROM bars GROUP BY quote_asset, symbol, bars.hour),
held AS (
    FROM (SELECT DISTINCT quote_asset, hour, minute_ms FROM bars)
    LEFT JOIN members USING (quote_asset, hour)),
minutes AS (
    SELECT held.quote_asset, held.hour, held.minute_ms, count(weight) AS n_members,
           coalesce(sum(weight * (close / base)) / sum(weight), 1) AS growth
    FROM held ASOF LEFT JOIN bars ON bars.symbol = held.symbol AND held.minute_ms >= bars.minute_ms
    GROUP BY ALL),
hours AS (
    SELECT quote_asset, hour, product(arg_max(growth, minute_ms)) OVER (
               PARTITION BY quote_asset ORDER BY hour
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opening
    FROM minutes GROUP BY quote_asset, hour)
SELECT quote_asset, minute_ms, n_members, 100 * coalesce(opening, 1) * growth AS index_level
FROM minutes JOIN hours USING (quote_asset, hour)"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked market price index per quote asset, with a base value of 100.

    The index is rebalanced every UTC hour to the listed symbols traded in the previous hour,
    weighted by that hour's turnover. It stays flat when there are no constituents.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return strategies.compute_chained_index(read_trades(spark, data_dir), instruments)


STRATEGY_BACKTEST_SQL = f"""
WITH {sql.USABLE_TRADES},
bars AS (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY minute_ms) AS bar_no,
           min(event_time) AS open_ms, first(price ORDER BY {sql.TRADE_ORDER}) AS open,
           last(price ORDER BY {sql.TRADE_ORDER}) AS close
    FROM used SEMI JOIN instruments USING (symbol) GROUP BY symbol, minute_ms),
signals AS (
    SELECT lookback, now.symbol, now.bar_no, bool_and(now.close > earlier.close) AS buys
    FROM (SELECT *, unnest([5, 20, 60]) AS lookback FROM bars) AS now JOIN bars AS earlier
      ON earlier.symbol = now.symbol AND now.bar_no - earlier.bar_no BETWEEN 1 AND lookback
    GROUP BY ALL HAVING count(*) = lookback AND (buys OR bool_and(now.close < earlier.close))),
orders AS (
    SELECT lookback, symbol, bar_no + 1 AS bar_no, buys FROM signals
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY lookback, symbol ORDER BY bar_no)),
purchases AS (
    SELECT lookback, symbol, open_ms AS entry_ms, open AS entry_price,
           lead(open_ms) OVER account AS exit_ms, lead(open) OVER account AS exit_price
    FROM orders JOIN bars USING (symbol, bar_no)
    WINDOW account AS (PARTITION BY lookback, symbol ORDER BY bar_no) QUALIFY buys)
SELECT *, CASE WHEN exit_ms IS NOT NULL THEN product(0.998 * exit_price / entry_price)
               OVER (PARTITION BY lookback, symbol ORDER BY entry_ms) END AS equity
FROM purchases"""


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy per listed symbol with lookbacks of 5, 20 and 60 minute bars.

    Returns one row per position entry, with its exit if closed. ``equity`` starts at 1 and
    compounds the round-trip returns, net of a 0.2% fee per round trip.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return strategies.backtest_breakout(read_trades(spark, data_dir), instruments)
