"""Tests for conversion rates against a brute-force reference search."""

from collections import Counter
from datetime import date

from tests.support import T0, assert_rows, collect_rows, run_sql, table
from tickweave.jobs import sql
from tickweave.operators.assets import compute_conversion_rates
from tickweave.sources.tables import read_table


def reference_rates(data_dir: str) -> list[tuple]:
    instruments = collect_rows(
        run_sql(data_dir, "SELECT symbol, base_asset, quote_asset FROM instruments")
    )
    quote_counts = Counter(quote for _, _, quote in instruments)
    anchor_asset = min(quote_counts, key=lambda asset: (-quote_counts[asset], asset))
    query = f"""WITH {sql.USABLE_TRADES}
        SELECT trade_date, symbol, last(price ORDER BY {sql.TRADE_ORDER}) FROM used GROUP BY ALL"""
    closes = {row[:2]: row[2] for row in collect_rows(run_sql(data_dir, query))}
    rows = []
    for day in {day for day, _ in closes}:
        traded_pairs = [
            (*pair, closes[day, pair[0]])
            for pair in sorted(instruments)
            if (day, pair[0]) in closes
        ]
        routes = {anchor_asset: (0, None, 1.0)}
        for hops in range(1, len(traded_pairs) + 1):
            known_rates = {asset: route[2] for asset, route in routes.items()}
            for symbol, base, quote, price in traded_pairs:
                if quote in known_rates:
                    routes.setdefault(base, (hops, symbol, known_rates[quote] * price))
                if base in known_rates:
                    routes.setdefault(quote, (hops, symbol, known_rates[base] / price))
        rows += [(day, asset, *route) for asset, route in routes.items()]
    return rows


def test_rates_match_brute_force_search(spark, data_dir):
    trades, instruments = (
        read_table(spark, data_dir, name) for name in ("trades", "instruments")
    )
    assert_rows(
        compute_conversion_rates(trades, instruments), reference_rates(data_dir)
    )


def test_resolves_long_conversion_paths(spark):
    assets = [f"A{n:03}" for n in range(300)]
    instruments = [
        {"symbol": base + quote, "base_asset": base, "quote_asset": quote}
        for quote, base in zip(assets, assets[1:])
    ]
    trades = [
        {**pair, "event_time": T0, "price": 2.0, "quantity": 1.0}
        for pair in instruments
    ]
    rates = compute_conversion_rates(
        table(spark, "trades", trades), table(spark, "instruments", instruments)
    )
    expected = (date(2024, 1, 1), "A299", 299, "A299A298", 2.0**299)
    assert rates.count() == 300 and collect_rows(rates.filter("asset = 'A299'")) == [
        expected
    ]
