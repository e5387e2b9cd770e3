"""Synthetic input tables covering the edge cases that the schemas allow.

Timestamps fall on a coarse grid, so ties and exact boundary values are common, and they cross several
day boundaries. The data is skewed: one symbol has a third of the rows, and one trade has hundreds of
duplicates.
"""

import json
import math
import random

from tests.support import T0, make_frame, to_utc_datetime, make_records
from tickweave.functions.clock import LAST_EPOCH_MS

DAY_MS = 86_400_000
INSTRUMENTS = [
    ("AAAUSD", "AAA", "USD", 0.01, 0.5),
    ("BBBUSD", "BBB", "USD", 0.05, 0.25),
    ("BBBAAA", "BBB", "AAA", 0.01, None),
    ("BBBAAA2", "BBB", "AAA", 0.0, float("nan")),
    ("USDCCC", "USD", "CCC", None, 1.0),
    ("DDDCCC", "DDD", "CCC", 1e-18, float("inf")),
    ("ÉÉÉDDD", "ÉÉÉ", "DDD", -1.0, 0.125),
    ("USDUSD", "USD", "USD", 0.01, 0.125),
    ("XXXYYY", "XXX", "YYY", 0.01, 0.125),
    ("IDLEUSD", "IDLE", "USD", 0.01, 0.125),
]
# The last two symbols sort in opposite orders in UTF-8 and UTF-16.
SYMBOLS = (
    ["AAAUSD"] * 7
    + [row[0] for row in INSTRUMENTS[1:-1]]
    + [None, "", "aaausd", "Ｚ", "𝐙"]
)
INVALID_NUMBERS = [None, 0.0, -0.0, -1.0, float("nan"), float("inf")]

# Synthetic frames, deliberately corrupted for the tests.
MALFORMED_FRAMES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "line one\r\nline two",
    '{"ack":true}',
    '{"stream":"aaausd@aggTrade","data":null}',
    '{"stream":"aaausd@aggTrade","data":[]}',
    '{"stream":"aaausd@aggTrade","data":""}',
    '{"stream":"aaausd@aggTrade","data":5}',
    '{"stream":"aaausd@aggTrade","data":{}}',
    '{"stream":7,"data":{"s":"AAAUSD"}}',
    '{"stream":"","data":{"s":"AAAUSD"}}',
    '{"Stream":"aaausd@aggTrade","Data":{"s":"AAAUSD"}}',
    '[{"stream":"aaausd@aggTrade","data":{"s":"AAAUSD"}}]',
    '{"stream":"aaausd@aggTrade","data":[{"s":"AAAUSD"}]}',
    '{"stream":"aaausd@aggTrade","data":{"s":"AAAUSD"}} and more',
    ' {"stream":"aaausd@aggTrade","data":{"s":"AAAUSD"}} \n',
]
EDGE_CASE_FIELDS = {
    "e": [None, "other", 3, True],
    "E": [
        None,
        0,
        1,
        -5,
        T0 // 1000,
        T0 * 1_000_000,
        str(T0),
        1.5,
        10**20,
        {"E": 1},
        "",
    ],
    "s": [None, " ", 4071, False, ["A"], {"s": "A"}, "null"],
    "a": [None, "12", -(2**63), 2**63 - 1],
    "p": [
        None,
        "n/a",
        "",
        " 2.5 ",
        2.5,
        3,
        "1e2",
        "NaN",
        "Infinity",
        "-1",
        "0",
        "-0",
        [1],
        True,
    ],
    "q": [None, "1,5", 2, "NaN", "0", "-0.0"],
    "f": [10**9, None],
    "T": [None, -1, T0 * 1_000_000],
    "m": [None, "true", 1],
    "S": ["AAAUSD"],
    "": [0],
    "x.y": [{"s": "nested", "n": [1, {}]}, "x" * 30_000],
}


def _generate_price_walks(rng: random.Random, times: list[int]) -> dict[tuple, float]:
    """Generate random-walk prices by symbol and time. Symbols of equal length share a common factor."""
    prices = {}
    log_returns = dict.fromkeys(SYMBOLS, 0.0)
    for time in times:
        factors = [rng.gauss(0, 0.003) for _ in range(8)]
        for symbol in log_returns:
            if symbol != "USDUSD":
                log_returns[symbol] += factors[len(symbol or "")] + rng.gauss(0, 0.001)
            prices[symbol, time] = round(100 * math.exp(log_returns[symbol]), 2)
    return prices


def _generate_trades(rng: random.Random) -> list[dict]:
    times = [
        T0 + day * DAY_MS + step * 10_000
        for day in (0, 1, 10)
        for step in range(-60, 60)
    ]
    prices, next_id, rows = (
        _generate_price_walks(rng, times),
        dict.fromkeys(SYMBOLS, (1 << 20) - 150),
        [],
    )
    for time in times:
        for _ in range(8):
            symbol = rng.choice(SYMBOLS)
            is_sell = rng.random() < 0.5
            event_time = time + rng.choice([0, 0, 1, 999, 1_000, 9_999])
            for fill in range(rng.choice([1, 1, 1, 2, 5])):
                next_id[symbol] += rng.choice([1] * 12 + [2, 40])
                spike_factor = 1.2 if rng.random() < 0.004 else 1
                rows.append(
                    {
                        "event_type": "aggTrade",
                        "event_time": event_time,
                        "symbol": symbol,
                        "agg_trade_id": next_id[symbol],
                        "price": prices[symbol, time] * spike_factor
                        + 0.01 * fill * (symbol != "USDUSD"),
                        "quantity": rng.choice(
                            [1.0, 1.0, 2.5, rng.randint(1, 800) / 8]
                        ),
                        "trade_time": event_time - 5,
                        "is_buyer_market": is_sell,
                    }
                )
    rows += [
        row | {"event_time": row["event_time"] + 7_000} for row in rng.sample(rows, 60)
    ]
    rows += [dict(rows[500], symbol="AAAUSD") for _ in range(400)]
    for row in rng.sample(rows, 300):
        column = rng.choice(list(row))
        edge_case_values = {
            "event_time": [None, 0, -1, T0 // 1000, T0 * 1_000_000],
            "agg_trade_id": [None, None, -3, 1 << 50],
            "price": INVALID_NUMBERS,
            "quantity": INVALID_NUMBERS,
        }
        row[column] = rng.choice(edge_case_values.get(column, [None]))
    rng.shuffle(rows)
    rows = [row | {"receipt_id": index - 100} for index, row in enumerate(rows)]
    return rows + rng.sample(rows, 80) + [rows[0]] * 200


def _generate_frame(
    rng: random.Random, time: int, trade_id: int
) -> tuple[str | None, str | None]:
    """Return a feed frame, often malformed, and its intended symbol."""
    symbol = rng.choice(SYMBOLS)
    lateness_ms = rng.choice(
        [0] * 20 + [1_000, 15_000, 25_000, 40_000, 70_000, 400_000]
    )
    data = {
        "e": "aggTrade",
        "E": time - lateness_ms,
        "a": trade_id,
        "s": symbol,
        "p": f"{rng.gauss(100, 0.3):.2f}",
        "q": str(rng.randint(1, 80) / 8),
        "f": trade_id,
        "l": trade_id + 1,
        "T": time - lateness_ms - rng.randint(0, 90),
        "m": rng.random() < 0.5,
    }
    if rng.random() < 0.25:
        key = rng.choice(list(EDGE_CASE_FIELDS))
        data[key] = rng.choice(EDGE_CASE_FIELDS[key])
    if rng.random() < 0.05:
        del data[rng.choice(list(data))]
    envelope = {
        "stream": f"{str(symbol).lower()}@{rng.choice(['aggTrade'] * 20 + ['aggtrade'])}",
        "data": json.dumps(data) if rng.random() < 0.02 else data,
    }
    text = json.dumps(
        envelope, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.1
    )
    if rng.random() < 0.03:
        text = text[: rng.choice([-1, -2, rng.randrange(len(text))])]
    return (rng.choice(MALFORMED_FRAMES) if rng.random() < 0.06 else text), symbol


def _generate_frames_and_records(rng: random.Random) -> tuple[list[dict], list[dict]]:
    frames = []
    records = []
    offsets = [(1 << 18) - 200] * 3
    time = T0 - 400_000
    for index in range(1_500):
        time += (
            61_000 if index % 400 == 399 else rng.choice([0, 0, 0, 1_000, 1_000, 2_000])
        )
        text, symbol = _generate_frame(rng, time, index)
        received_ms = time + rng.choice([0, 0.4, 250.7])
        if index > 100:
            for _ in range(rng.choice([1] * 30 + [0, 2])):
                frames.append(
                    {
                        "frame_id": len(frames),
                        "connection_id": rng.choice([1, 1, 2, index // 500 + 3]),
                        "received_at": to_utc_datetime(received_ms),
                        "value": text,
                    }
                )
        for _ in range(rng.choice([1] * 20 + [0, 2]) if index < 1_400 else 0):
            partition = rng.choice([0, 0, 1, 2])
            offsets[partition] += rng.choice([1, 1, 3])
            value = None if text is None else text.encode()
            records.append(
                {
                    "partition_no": partition,
                    "record_offset": offsets[partition],
                    "topic": "trades-raw",
                    "key": rng.choice([(symbol or "").encode()] * 20 + [None, b"\xff"]),
                    "value": b"\xff\xfe{" if rng.random() < 0.005 else value,
                    "appended_at": to_utc_datetime(
                        received_ms + rng.choice([0, 3.5, 80, 60_000, 60_001, -1])
                    ),
                    "delivery_no": [0, 2, 3, 10][index * 4 // 1_400],
                }
            )
    frames.append(
        {"frame_id": -1, "connection_id": 99, "received_at": to_utc_datetime(time)}
    )
    return frames, records


def _generate_series_points(rng: random.Random) -> list[dict]:
    steps = [
        step for step in range(-70, 90) if not 20 < step < 26 and not 35 < step < 67
    ]
    times = [
        T0 + day * DAY_MS + step * 10_000 for day in (-9, -7, -1, 0) for step in steps
    ]
    rows = [
        {
            "measurement": rng.choice(["trades_summary"] * 30 + ["Trades_Summary"]),
            "symbol": symbol,
            "point_time": to_utc_datetime(time + rng.choice([0] * 60 + [0.001, 5_000])),
            "total_quantity": rng.choice([rng.randint(1, 80) / 8] * 30 + [500.0]),
            "average_price": price,
            "written_at": to_utc_datetime(
                time + rng.choice([9_999.5, 25_000, 40_000.5])
            ),
        }
        for (symbol, time), price in _generate_price_walks(rng, times).items()
        if symbol == "AAAUSD" or rng.random() < (0.05 if symbol == "XXXYYY" else 0.6)
    ]
    rows += [row | {"average_price": 101.0} for row in rng.sample(rows, 100)]
    rows += [dict(rows[7]) for _ in range(300)]
    for row in rng.sample(rows, 150):
        row[rng.choice(["total_quantity", "average_price"])] = rng.choice(
            INVALID_NUMBERS
        )
    rng.shuffle(rows)
    return [row | {"write_id": index} for index, row in enumerate(rows)]


def _generate_panel_requests(rng: random.Random) -> list[dict]:
    requests = []
    for index in range(80):
        start = (
            T0
            + rng.choice([0, -DAY_MS, -9 * DAY_MS, -40 * 365 * DAY_MS])
            + rng.randint(-70, 9) * 10_000
        )
        stop = start + rng.choice(
            [0, -10_000, 10_000, 600_000, 8 * DAY_MS, 3_000 * 365 * DAY_MS]
        )
        request = {
            "measurement": rng.choice(
                ["trades_summary"] * 8 + ["Trades_Summary", "other"]
            ),
            "symbols": rng.choices(SYMBOLS, k=rng.randint(0, 3)),
            "range_start": to_utc_datetime(start),
            "range_stop": to_utc_datetime(stop),
            "step_seconds": rng.choice([None, -5, 0, 10, 45, 3_600, 2**31 - 1]),
        }
        if index % 8 == 0:
            request[rng.choice(list(request))] = None
        requests.append(request | {"request_id": index})
    return requests


def _inject_future_timestamps(records: list[dict]) -> list[dict]:
    """Copy the records, giving every twentieth a payload with an event time after its append time."""
    clock_skews_ms = [15_000, 15_001, 3 * DAY_MS, 90_000 * DAY_MS]
    rows = list(records)
    for index, row in enumerate(records[::20]):
        event_offset_ms = (
            round(1_000 * row["appended_at"].timestamp())
            - T0
            + clock_skews_ms[index % 4]
        )
        rows[20 * index] = row | {
            "value": make_frame("AAAUSD", event_offset_ms).encode()
        }
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    frames, records = _generate_frames_and_records(rng)
    trades = _generate_trades(rng)
    subscribed_symbols = [
        "AAAUSD",
        "aaaUSD",
        "BBBUSD",
        "bbbaaa",
        "ÉÉÉDDD",
        " USDCCC",
        "",
        None,
        "IDLE",
        "Ｚ",
    ]
    instrument_columns = (
        "symbol",
        "base_asset",
        "quote_asset",
        "tick_size",
        "step_size",
    )
    return {
        "feed_frames": frames,
        "topic_records": records,
        "misdated_records": _inject_future_timestamps(records),
        "trades": trades,
        "restored_trades": [
            row | {"restore_id": n} for n, row in enumerate(trades[::2])
        ],
        "series_points": _generate_series_points(rng),
        "panel_requests": _generate_panel_requests(rng),
        "instruments": [dict(zip(instrument_columns, row)) for row in INSTRUMENTS],
        "subscriptions": [
            {"subscription_id": index, "symbol": symbol}
            for index, symbol in enumerate(subscribed_symbols)
        ],
    }


def generate_extreme_value_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the edge-case tables with extra rows at the limits of their columns' value ranges."""
    tables = generate_edge_case_tables(seed)
    min_long, max_long = -(2**63), 2**63 - 1
    extreme_times = [0, 200_000 * DAY_MS, LAST_EPOCH_MS - 200_000, LAST_EPOCH_MS]
    cases = zip(
        extreme_times * 2,
        [min_long, max_long, min_long + 1, max_long - 1] * 2,
        [1e-90, 1e90] * 4,
    )
    for index, (time, trade_id, price) in enumerate(cases):
        symbol = "AAAUSD" if index < 4 else "IDLEUSD"
        row_id = max_long - index if index % 2 else min_long + index
        pre_epoch_time = to_utc_datetime(
            -40_000 * DAY_MS + 10_000 * index - 0.5 * (index % 2)
        )
        text = make_frame(symbol, time - T0, price, price, a=trade_id, T=min_long)
        tables["trades"].append(
            {
                "receipt_id": row_id,
                "symbol": symbol,
                "event_time": time,
                "agg_trade_id": trade_id,
            }
            | {
                "price": price,
                "quantity": price,
                "trade_time": min_long,
                "is_buyer_market": True,
            }
        )
        tables["feed_frames"].append(
            {
                "frame_id": row_id,
                "connection_id": min_long,
                "received_at": pre_epoch_time,
                "value": text,
            }
        )
        tables["topic_records"].append(
            make_records([text], delivery_no=3)[0]
            | {"record_offset": row_id, "appended_at": pre_epoch_time}
        )
        point = {
            "measurement": "trades_summary",
            "symbol": symbol,
            "written_at": to_utc_datetime(T0),
        }
        point_time = (
            pre_epoch_time
            if index % 4 < 2
            else to_utc_datetime(time - DAY_MS - time % 10_000)
        )
        tables["series_points"].append(
            point
            | {"write_id": row_id, "point_time": point_time}
            | {"total_quantity": price, "average_price": price}
        )
    full_time_range = {
        "range_start": to_utc_datetime(-700_000 * DAY_MS),
        "range_stop": to_utc_datetime(LAST_EPOCH_MS),
    }
    tables["panel_requests"].append(
        full_time_range
        | {
            "request_id": min_long,
            "measurement": "trades_summary",
            "symbols": ["IDLEUSD"],
        }
    )
    return tables
