"""Boundary tests that run jobs on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.support import (
    T0,
    assert_rows,
    make_frame,
    to_utc_datetime,
    make_records,
    write_tables,
)
from tickweave.jobs import charts, market, quality

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def trades(*rows: tuple, symbol: str = "A") -> list[dict]:
    """Build trades from (offset_ms, price[, quantity, is_buyer_market, agg_trade_id]) tuples."""
    columns = ("price", "quantity", "is_buyer_market", "agg_trade_id")
    return [
        {"receipt_id": n, "symbol": symbol, "event_time": T0 + offset_ms, "quantity": 1}
        | dict(zip(columns, values))
        for n, (offset_ms, *values) in enumerate(rows)
    ]


def points(*rows: tuple) -> list[dict]:
    """Build series points from (symbol, offset_ms, volume, price) tuples."""
    return [
        {"write_id": n, "measurement": "trades_summary", "symbol": symbol}
        | {
            "point_time": to_utc_datetime(T0 + offset_ms),
            "total_quantity": volume,
            "average_price": price,
        }
        for n, (symbol, offset_ms, volume, price) in enumerate(rows)
    ]


def make_instruments(*symbols: str) -> list[dict]:
    return [
        {"symbol": symbol, "base_asset": symbol[0], "quote_asset": symbol[-1]}
        for symbol in symbols
    ]


def make_appended_records(*rows: tuple) -> list[dict]:
    """Build topic records from (frame, offset_ms) tuples, appended at T0 + offset_ms."""
    records = make_records(frame for frame, _ in rows)
    return [
        row | {"appended_at": to_utc_datetime(T0 + offset_ms)}
        for row, (_, offset_ms) in zip(records, rows)
    ]


def test_candles_break_ties_by_id_and_exclude_window_end(run):
    rows = trades(
        (0, 5, 1, None, 2), (0, 4, 1, None, None), (MINUTE - 1, 3, 2), (MINUTE, 9)
    )
    assert_rows(
        run(market.ohlcv_candles, trades=rows).filter("step_seconds <= 300"),
        [
            (60, "A", T0, 4.0, 5.0, 3.0, 3.0, 4.0, 15.0, 3),
            (60, "A", T0 + MINUTE, 9.0, 9.0, 9.0, 9.0, 1.0, 9.0, 1),
            (300, "A", T0, 4.0, 9.0, 3.0, 9.0, 5.0, 24.0, 4),
        ],
    )


def test_twap_carries_price_across_days_and_uses_last_trade_per_millisecond(run):
    rows = trades((45_000, 99), (45_000, 10), (3 * DAY + 15_000, 30))
    expected = [("A", T0, 15_000, 10.0), ("A", T0 + 3 * DAY, MINUTE, 25.0)]
    assert_rows(run(market.time_weighted_price, trades=rows), expected)


def test_buy_share_resets_at_midnight(run):
    rows = trades((-MINUTE - 1, 1, 3, False), (-1, 1, 1, True), (0, 1, 7, None))
    assert_rows(
        run(market.taker_flow, trades=rows),
        [
            ("A", T0 - 2 * MINUTE, 3.0, 0.0, 0.0, 1.0),
            ("A", T0 - MINUTE, 0.0, 1.0, 0.0, 0.75),
            ("A", T0, 0.0, 0.0, 7.0, None),
        ],
    )


def test_ticker_lookback_is_exactly_24_hours(run):
    rows = points(("A", HOUR - 1, 1, 9), ("A", HOUR, 2, 5), ("A", DAY, 4, 7))
    latest_df = (
        run(charts.ticker_24h, series_points=rows)
        .orderBy("as_of", ascending=False)
        .limit(1)
    )
    assert_rows(
        latest_df, [("A", to_utc_datetime(T0 + DAY + HOUR), 5.0, 7.0, 5.0, 7.0, 6.0, 2)]
    )


def test_gap_fill_is_limited_to_five_minutes(run):
    rows = points(("A", 0, 2, 5), ("A", 5_000, 9, 9), ("A", 320_000, 3, 7))
    filled = [
        ("A", to_utc_datetime(T0 + 10_000 * n), 0.0, 5.0, True) for n in range(1, 31)
    ]
    observed = [
        ("A", to_utc_datetime(T0), 2.0, 5.0, False),
        ("A", to_utc_datetime(T0 + 320_000), 3.0, 7.0, False),
    ]
    assert_rows(run(charts.series_gap_fill, series_points=rows), observed + filled)


def test_volume_spike_requires_ten_points_in_preceding_ten_minutes(run):
    history = [(symbol, 10_000 * n, 2, 1) for symbol in "ABC" for n in range(10)]
    rows = points(
        *history, ("A", 600_000, 11, 1), ("B", 600_001, 11, 1), ("C", 600_000, 10, 1)
    )
    expected = [("A", to_utc_datetime(T0 + 600_000), 11.0, 10, 2.0)]
    assert_rows(run(charts.volume_spikes, series_points=rows), expected)


def test_shifted_series_correlates_with_leader_only_at_its_lag(run):
    prices = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    rows = [("A", 10_000 * n, 1, price) for n, price in enumerate(prices)]
    rows += [("B", offset_ms + 20_000, 1, price) for _, offset_ms, _, price in rows]
    assert_rows(
        run(charts.lead_lag, series_points=points(*rows)), [("B", 20, "A", 10, 1.0)]
    )


def test_triangular_gap_requires_all_three_prices_at_same_timestamp(run):
    complete = [("AB", 0, 1, 2), ("BC", 0, 1, 3), ("AC", 0, 1, 4)]
    rows = points(*complete, ("AB", 10_000, 1, 9), ("AC", 10_000, 1, 9))
    gaps_df = run(
        charts.triangular_gaps,
        series_points=rows,
        instruments=make_instruments("AB", "BC", "AC"),
    )
    assert_rows(gaps_df, [("AB", "BC", "AC", to_utc_datetime(T0), 1, 1.5, 1.5, 1.5)])


def test_reconciliation_includes_both_bounds_of_overlapping_period(run):
    received_offsets = {1: 0, 2: 5, 3: 5, 6: 11}
    feed = [
        {"value": make_frame(a=n), "received_at": to_utc_datetime(T0 + offset_ms)}
        for n, offset_ms in received_offsets.items()
    ]
    topic = make_appended_records(
        *[
            (make_frame(a=n), offset_ms)
            for n, offset_ms in [(0, -1), (2, 6), (3, 6), (3, 7), (4, 10)]
        ]
    )
    tables = {
        "feed_frames": feed,
        "topic_records": topic,
        "subscriptions": [{"symbol": "AAA"}],
    }
    assert_rows(
        run(quality.relay_reconciliation, **tables),
        [
            ("AAA", 1, 1, 0, to_utc_datetime(T0), "missing"),
            ("AAA", 3, 1, 2, to_utc_datetime(T0 + 5), "duplicated"),
            ("AAA", 4, 0, 1, to_utc_datetime(T0 + 10), "foreign"),
        ],
    )


def test_window_ending_at_watermark_drops_records_two_triggers_later(run):
    topic = make_appended_records(
        (make_frame(at=25_000), 0),
        (make_frame(at=0), 15_000),
        (make_frame(at=9_999), 30_000),
    )
    with_drops = [(delay, 1, 1, 1 / 3) for delay in (0, 5, 15)]
    without_drops = [(delay, 0, 0, 0.0) for delay in (30, 60, 300, 900)]
    assert_rows(
        run(quality.watermark_delay_tuning, topic_records=topic),
        with_drops + without_drops,
    )


def test_price_impact_requires_five_returns(run):
    # A buy with a notional of 100 doubles the price, and an equal sell halves it.
    minute_trades = [
        (n * MINUTE, 1 + n % 2, 100 / (1 + n % 2), n % 2 == 0) for n in range(6)
    ]
    result_df = run(
        market.price_impact,
        trades=trades(*minute_trades) + trades(*minute_trades[:5], symbol="B"),
    )
    slope = math.log(2) / 100
    assert_rows(result_df, [("A", date(2024, 1, 1), 5, slope, 1.0, slope)])


def test_frame_is_early_only_if_received_before_event_time(run):
    offsets_ms = [(HOUR - 1, HOUR - 1), (HOUR + 2, HOUR - 1), (HOUR - 4, HOUR)]
    feed = [
        {
            "connection_id": 1,
            "value": make_frame(at=event_ms),
            "received_at": to_utc_datetime(T0 + received_ms),
        }
        for event_ms, received_ms in offsets_ms
    ]
    expected = [(1, T0, 2, 1, -3), (1, T0 + HOUR, 1, 0, 4)]
    assert_rows(run(quality.relay_clock_skew, feed_frames=feed), expected)


def test_consumer_lag_counts_record_delivered_on_minute_boundary(run):
    record_specs = [(0, 0, 0), (0, 1, 20_000.5), (1, 1, MINUTE), (1, 2, 9 * MINUTE)]
    topic = [
        {
            "partition_no": partition,
            "delivery_no": delivery,
            "appended_at": to_utc_datetime(T0 + offset_ms),
        }
        for partition, delivery, offset_ms in record_specs
    ]
    lags = [(0, 1, 2, 1, 39_999), (0, 2, 2, 0, 0), (0, 10, 2, 0, 0)]
    lags += [(1, 1, 0, 0, 0), (1, 2, 1, 0, 0), (1, 10, 2, 0, 0)]
    expected = [
        (partition, to_utc_datetime(T0 + minute * MINUTE), *metrics)
        for partition, minute, *metrics in lags
    ]
    assert_rows(run(quality.consumer_lag, topic_records=topic), expected)


def test_index_is_weighted_by_previous_hour_turnover_and_unchanged_without_constituents(
    run,
):
    rows = trades((0, 10, 3), (HOUR, 20), (4 * HOUR, 1), (5 * HOUR, 2), symbol="AQ")
    rows += trades((MINUTE, 5, 2), (HOUR + MINUTE, 2.5), symbol="BQ") + trades(
        (0, 1), symbol="X"
    )
    levels = {0: (0, 100.0), 1: (0, 100.0), 60: (2, 175.0), 61: (2, 162.5)}
    levels |= {240: (0, 162.5), 300: (1, 325.0)}
    expected = [("Q", T0 + minute * MINUTE, *level) for minute, level in levels.items()]
    assert_rows(
        run(market.market_index, trades=rows, instruments=make_instruments("AQ", "BQ")),
        expected,
    )


def test_breakout_uses_strict_inequality_and_fills_in_next_bar(run):
    closes = [5, 5, 5, 5, 6, 6, 7, 8, 9, 4, 2, 10, 20, 1]
    rows = trades(*[(n * HOUR, price) for n, price in enumerate(closes)])
    assert_rows(
        run(market.strategy_backtest, trades=rows, instruments=make_instruments("A")),
        [
            (5, "A", T0 + 7 * HOUR, 8.0, T0 + 10 * HOUR, 2.0, 0.998 / 4),
            (5, "A", T0 + 12 * HOUR, 20.0, None, None, None),
        ],
    )
