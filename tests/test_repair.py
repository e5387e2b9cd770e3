"""Tests for trade repair and reconciliation of stored series points, using synthetic rows."""

import math

from tests.support import T0, assert_rows, to_utc_datetime, table
from tickweave.operators.repair import repair_trades, was_repaired
from tickweave.operators.series import compare_points


def test_symbol_is_repaired_only_on_unique_instrument_match(spark):
    instruments_df = table(
        spark, "instruments", [{"symbol": symbol} for symbol in ("AAA", "kBB", "KBB")]
    )
    expected = {
        "AAA": "AAA",
        " aaa ": "AAA",
        "kbb": "kbb",
        "kBB": "kBB",
        "ccc": "ccc",
        None: None,
    }
    repaired_df = repair_trades(
        table(spark, "trades", [{"symbol": raw} for raw in expected]), instruments_df
    )
    assert_rows(repaired_df.select("sent_symbol", "symbol"), list(expected.items()))
    assert repaired_df.filter(was_repaired()).count() == 1


def test_event_time_is_repaired_only_if_trade_time_confirms_unit(spark):
    # Each case is (raw event time, trade time, expected event time after repair).
    cases = [
        (T0 + 5, T0, T0 + 5),
        (T0 // 1_000, T0 + 700, T0),
        (T0 * 1_000 + 1_999, T0, T0 + 1),
        (T0 * 1_000_000, T0 - 60_000, T0),
        (T0 * 1_000_000, T0 - 60_001, T0 * 1_000_000),
        (T0 // 1_000, None, T0 // 1_000),
        (2**63 - 1, 2**63 - 1, 2**63 - 1),
        (None, T0, None),
    ]
    trades_df = table(
        spark, "trades", [{"event_time": e, "trade_time": t} for e, t, _ in cases]
    )
    repaired_df = repair_trades(trades_df, table(spark, "instruments", []))
    assert_rows(
        repaired_df.select("sent_event_time", "trade_time", "event_time"), cases
    )


def test_compare_points_distinguishes_rounding_error_from_mismatches(spark):
    def make_points_df(prices: dict[int, float | None]):
        rows = [
            {
                "measurement": "m",
                "point_time": to_utc_datetime(T0 + 10_000 * window_index),
                "average_price": price,
            }
            for window_index, price in prices.items()
        ]
        return table(spark, "series_points", rows)

    stored_df = make_points_df(
        {0: 0.3, 1: math.nan, 2: None, 3: 0.0, 4: 1.0, 5: None, 6: 1.0, 7: 1.0}
    )
    recomputed_df = make_points_df(
        {0: 0.1 + 0.2, 1: math.nan, 2: None, 3: 0.0, 4: 1.01, 5: 1.0, 6: 0.0, 8: 1}
    )
    assert_rows(
        compare_points(stored_df, recomputed_df),
        [("m", None, to_utc_datetime(T0), 4, 3, 1, 1)],
    )
