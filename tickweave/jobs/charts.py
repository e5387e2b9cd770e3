"""Dashboard queries over the stored time series: ranges, indicators, tickers and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.jobs import sql
from tickweave.jobs.common import read_price_series
from tickweave.operators import (
    assets,
    correlation,
    dashboards,
    indicators,
    series,
    smoothing,
)
from tickweave.sources.tables import read_table

_REQUESTED = f"""{sql.CURRENT_POINTS},
requested AS (
    SELECT *
    FROM (SELECT * EXCLUDE (symbols), unnest(list_distinct(symbols)) AS symbol FROM panel_requests)
    JOIN current_points USING (measurement, symbol)
    WHERE epoch_us(range_start) <= point_us AND point_us < epoch_us(range_stop))"""

SERIES_RANGE_READ_SQL = f"""
WITH {_REQUESTED}
SELECT request_id, symbol, point_time, total_quantity, average_price FROM requested"""


def _read_points_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "panel_requests")
    write_log = read_table(spark, data_dir, "series_points")
    return dashboards.get_requested_points(write_log, requests), requests


def series_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each point matching a panel request's symbols and time range.

    Ranges are start-inclusive and stop-exclusive. Incomplete requests and reversed ranges return
    no rows. For a single read, use ``SeriesStore.read_range``.
    """
    return dashboards.read_ranges(*_read_points_and_requests(spark, data_dir))


PANEL_CHART_READ_SQL = f"""
WITH {_REQUESTED}
SELECT request_id, symbol,
       make_timestamp({sql.floor_to("point_us", "(greatest(step_seconds, 10) * 1000000::BIGINT)")})
           AS bucket_start,
       count(*) AS n_points, sum(total_quantity) AS total_quantity,
       arg_min(average_price, point_us) AS first_price,
       arg_max(average_price, point_us) AS last_price,
       min(average_price) AS low_price, max(average_price) AS high_price
FROM requested WHERE {sql.IS_CHARTABLE} GROUP BY ALL"""


def panel_chart_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample prices and volume to each panel request's resolution for charting.

    Returns one row per request, symbol and bucket with chartable points. The minimum bucket size is
    the 10-second point interval.
    """
    return dashboards.read_charts(*_read_points_and_requests(spark, data_dir))


SERIES_GAP_FILL_SQL = f"""
WITH {sql.PRICE_SERIES},
on_grid AS (
    SELECT *, lead(point_us) OVER (PARTITION BY symbol ORDER BY point_us) AS next_us
    FROM points WHERE point_us % 10000000 = 0)
SELECT symbol, make_timestamp(grid_us) AS point_time,
       CASE WHEN grid_us > point_us THEN 0 ELSE total_quantity END AS total_quantity,
       average_price, grid_us > point_us AS is_filled
FROM (SELECT *, point_us + 10000000 * unnest(range(31)) AS grid_us FROM on_grid)
WHERE grid_us = point_us OR grid_us < next_us"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty windows with zero volume and a forward-filled price, for up to five minutes.

    ``is_filled`` marks the added rows. Longer outages remain visible as gaps, and no rows are added
    after a symbol's last point.
    """
    return series.fill_gaps(read_price_series(spark, data_dir))


SERIES_MOVING_BANDS_SQL = f"""
WITH {sql.PRICE_SERIES}
SELECT symbol, point_time, count(*) OVER recent AS n_points,
       avg(average_price) OVER recent AS moving_mean,
       moving_mean - 2 * stddev_pop(average_price) OVER recent AS lower_band,
       moving_mean + 2 * stddev_pop(average_price) OVER recent AS upper_band,
       sum(total_quantity) OVER recent AS moving_quantity
FROM points
WINDOW recent AS (PARTITION BY symbol ORDER BY point_us RANGE 299999999 PRECEDING)"""


def series_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around a five-minute moving average.

    Returns one row per chartable point. Only existing points are used; gaps are not filled first.
    """
    return indicators.compute_bollinger_bands(read_price_series(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {sql.PRICE_SERIES}
SELECT symbol, point_time, total_quantity, count(*) OVER history AS n_history,
       avg(total_quantity) OVER history AS baseline
FROM points
WINDOW history AS (PARTITION BY symbol ORDER BY point_us
                   RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 10 AND total_quantity > 5 * baseline"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows whose volume exceeds five times the symbol's trailing ten-minute mean.

    This ``baseline`` excludes the current window and requires at least ten points to be reliable.
    """
    return indicators.detect_volume_spikes(read_price_series(spark, data_dir))


TICKER_24H_SQL = f"""
WITH {sql.PRICE_SERIES},
hours AS (
    SELECT DISTINCT symbol, date_trunc('hour', point_time) + INTERVAL 1 HOUR AS as_of FROM points)
SELECT symbol, as_of, arg_min(average_price, point_us) AS open_price,
       max(average_price) AS high_price, min(average_price) AS low_price,
       arg_max(average_price, point_us) AS last_price, sum(total_quantity) AS total_quantity,
       count(*) AS n_points
FROM hours JOIN points USING (symbol)
WHERE as_of - INTERVAL 24 HOURS <= point_time AND point_time < as_of GROUP BY ALL"""


def ticker_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly snapshots of each symbol's trailing 24-hour price and volume statistics.

    Returns one row per symbol and hour with chartable points, as of the end of that hour.
    """
    return indicators.compute_trailing_ticker(read_price_series(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.PRICE_SERIES},
falls AS (
    SELECT symbol, point_time AS trough_time, average_price AS trough_price,
           max(average_price) OVER (PARTITION BY symbol ORDER BY point_us) AS peak_price
    FROM points),
troughs AS (
    SELECT DISTINCT ON (symbol) * FROM falls ORDER BY trough_price / peak_price, trough_time)
SELECT symbol, min(point_time) FILTER (average_price = peak_price) AS peak_time, peak_price,
       trough_time, trough_price,
       min(point_time) FILTER (point_time > trough_time AND average_price >= peak_price)
           AS recovered_time
FROM troughs JOIN points USING (symbol) GROUP BY ALL"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery time.

    Ties resolve to the earliest drawdown. ``recovered_time`` is null if the price has not returned
    to the peak.
    """
    return indicators.compute_max_drawdown(read_price_series(spark, data_dir))


PRICE_EMA_SQL = f"""
WITH RECURSIVE {sql.PRICE_SERIES},
numbered AS MATERIALIZED (
    SELECT symbol, point_time, average_price,
           row_number() OVER (PARTITION BY symbol ORDER BY point_us) AS point_no
    FROM points),
smoothed AS (
    SELECT symbol, point_no, point_time, average_price AS ema_12, average_price AS ema_26
    FROM numbered WHERE point_no = 1
    UNION ALL
    SELECT now.symbol, now.point_no, now.point_time,
           2 / 13 * average_price + 11 / 13 * ema_12, 2 / 27 * average_price + 25 / 27 * ema_26
    FROM smoothed JOIN numbered now
      ON now.symbol = smoothed.symbol AND now.point_no = smoothed.point_no + 1)
SELECT symbol, point_time, ema_12, ema_26 FROM smoothed"""


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each price series with a fast and a slow exponential moving average.

    The spans are 12 and 26 points, the standard pair for crossover charts. Both averages cover the
    symbol's full history, are seeded with its first price and ignore gaps.
    """
    return smoothing.compute_price_ema(read_price_series(spark, data_dir))


LEAD_LAG_SQL = f"""
WITH {sql.POINT_RETURNS},
shifted AS (
    SELECT symbol AS leader, r AS leader_r, point_us AS leader_us,
           CAST(unnest(range(-60, 61, 10)) AS INTEGER) AS lag_seconds
    FROM point_returns
    WHERE symbol = (SELECT symbol FROM points GROUP BY symbol
                    ORDER BY count(*) DESC, symbol LIMIT 1))
SELECT symbol, lag_seconds, leader, count(*) AS n_pairs,
       CASE WHEN least(stddev_pop(r), stddev_pop(leader_r)) >= 1e-12
            THEN corr(r, leader_r) END AS correlation
FROM point_returns JOIN shifted ON point_us = leader_us + lag_seconds * 1000000
WHERE symbol <> leader GROUP BY symbol, lag_seconds, leader HAVING n_pairs >= 10"""


def lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between each symbol and the most active symbol.

    Returns one row per symbol and lag, from -60 to +60 seconds relative to the ``leader``. Each row
    requires at least ten pairs of 10-second returns.
    """
    return correlation.compute_lead_lag(read_price_series(spark, data_dir))


TRIANGULAR_GAPS_SQL = f"""
WITH {sql.PRICE_SERIES},
legs AS (SELECT * FROM points JOIN instruments USING (symbol) WHERE base_asset <> quote_asset),
ratios AS (
    SELECT ab.symbol AS first_leg, bc.symbol AS second_leg, ac.symbol AS direct_leg,
           date_trunc('hour', ab.point_time) AS hour_start,
           ab.average_price * bc.average_price / ac.average_price AS ratio
    FROM legs ab
    JOIN legs bc ON bc.point_us = ab.point_us AND bc.base_asset = ab.quote_asset
    JOIN legs ac ON ac.point_us = ab.point_us AND ac.base_asset = ab.base_asset
                AND ac.quote_asset = bc.quote_asset)
SELECT first_leg, second_leg, direct_leg, hour_start, count(*) AS n_points,
       avg(ratio) AS mean_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY ALL"""


def triangular_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's direct price with its implied cross rate, aggregated by hour.

    A ratio far from 1 indicates triangular arbitrage or bad data. Only timestamps at which all
    three pairs have a point are used.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return assets.compute_triangular_gaps(
        read_price_series(spark, data_dir), instruments
    )
