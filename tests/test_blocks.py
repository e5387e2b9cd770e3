"""Tests that results are independent of block and partition boundaries.

The default block sizes are larger than the test tables, so these tests reduce them until every
symbol spans many blocks, then check the operators against the same reference results.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, timestamp_seconds, unix_seconds

from tests.support import T0, assert_rows, table
from tickweave.operators import correlation
from tickweave.operators.indicators import compute_max_drawdown
from tickweave.operators.price_moves import (
    _hop_blocks,
    _join_chains,
    detect_price_moves,
)
from tickweave.plans.graph import connected_components
from tickweave.plans.ordered import (
    with_bounded_window,
    range_partition_and_sort,
    with_row_number,
    with_previous,
    with_running_max,
)
from tickweave.sources.tables import read_table


@pytest.fixture
def scattered(spark):
    """Build a DataFrame with skewed keys and unevenly spaced positive and negative positions."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaaabc"),
            position,
            rng.choice([None, *range(position, position + 200, 40)]),
        )
        for position in rng.sample(range(-400, 400), 300)
    ]
    return spark.createDataFrame(rows, "key string, at bigint, value bigint")


@pytest.mark.parametrize("block_size", [1, 16, 10_000])
def test_blockwise_windows_match_native_windows(scattered, block_size):
    full_window = Window.partitionBy("key").orderBy("at")
    order_col = col("at")

    def build_rolling_sum(window):
        return {"nearby": F.sum("value").over(window.rangeBetween(-20, 5))}

    assert_rows(
        with_bounded_window(
            scattered,
            ["key"],
            order_col,
            block_size,
            build_rolling_sum,
            before=20,
            after=5,
        ),
        scattered.withColumns(build_rolling_sum(full_window)),
    )
    value_cols = {"earlier": col("value")}
    for frame_end in (-1, 0):
        running_max = F.max("value").over(
            full_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        assert_rows(
            with_running_max(
                scattered, ["key"], order_col, block_size, value_cols, frame_end == 0
            ),
            scattered.withColumn("earlier", running_max),
        )
    assert_rows(
        with_previous(scattered, ["key"], order_col, block_size, value_cols),
        scattered.withColumn("earlier", lag("value").over(full_window)),
    )


@pytest.mark.parametrize(
    "prices, expected",
    [
        pytest.param([5], (0, 0, None), id="lone point"),
        pytest.param([5, 5, 6], (0, 0, 1), id="never falls"),
        pytest.param([5, 4, 5, 2, 2, 5, 2, 9], (0, 3, 5), id="peak touched again"),
        pytest.param([4, 2, 8, 4, 7], (0, 1, 2), id="equal falls"),
        pytest.param([4, 3, 8, 1, 7], (2, 3, None), id="no recovery"),
    ],
)
def test_drawdown_breaks_ties_by_earliest_point(spark, prices, expected):
    points = spark.createDataFrame(
        list(enumerate(prices)), "second int, price int"
    ).select(
        lit("A").alias("symbol"),
        timestamp_seconds("second").alias("point_time"),
        col("price").cast("double").alias("average_price"),
    )
    time_cols = map(unix_seconds, ("peak_time", "trough_time", "recovered_time"))
    assert_rows(
        compute_max_drawdown(points, block_us=2_000_000).select(*time_cols), [expected]
    )


def test_with_row_number_matches_native_row_number(scattered, many_partitions):
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("value", "at")) - 1
    )
    assert_rows(
        with_row_number(scattered, ["key"], ["value", "at"]),
        scattered.withColumn("n", row_number),
    )


def test_hot_key_with_single_timestamp_is_partitioned_evenly(spark, many_partitions):
    skewed_df = spark.range(8_000).select(
        lit("HOT").alias("symbol"), lit(1).alias("at"), "id"
    )
    sizes = (
        range_partition_and_sort(skewed_df, ["symbol"], ["at", "id"])
        .groupBy("_range")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize(
    "step",
    [
        pytest.param(lambda rng, n: 1.0007, id="steady rise"),
        pytest.param(lambda rng, n: 1.005 if n % 2 else 0.995, id="exact thresholds"),
        pytest.param(lambda rng, n: 1.0, id="flat"),
        pytest.param(
            lambda rng, n: rng.choice([1, 1.001, 0.999, 1.02, 0.98]), id="jumps"
        ),
        pytest.param(lambda rng, n: 1 + rng.gauss(0, 0.0005), id="slow walk"),
    ],
)
@pytest.mark.parametrize("span_ranges", [2, 256])
def test_price_moves_match_sequential_reference(
    spark, many_partitions, step, span_ranges
):
    rng, prices = random.Random(8), [100.0]
    for n in range(600):
        prices.append(prices[-1] * step(rng, n))
    expected = [("A", 0, 0, T0, 100.0, "start")]
    for n, price in enumerate(prices):
        anchor = expected[-1][4]
        if price >= anchor * 1.005 or price <= anchor * 0.995:
            expected.append(
                ("A", len(expected), n, T0, price, "up" if price > anchor else "down")
            )
    rows = [
        {
            "receipt_id": n,
            "symbol": "A",
            "event_time": T0,
            "price": price,
            "quantity": 1.0,
        }
        for n, price in enumerate(prices)
    ]
    trades = table(spark, "trades", rows)
    assert_rows(
        detect_price_moves(trades, block_trades=32, span_ranges=span_ranges), expected
    )


def make_slow_trend_trades(spark, n_trades: int, trades_per_event: int):
    return spark.range(n_trades).select(
        *[
            col("id").alias(name)
            for name in ("receipt_id", "event_time", "agg_trade_id")
        ],
        lit("SLOW").alias("symbol"),
        F.pow(lit(1.005), col("id") / (trades_per_event - 0.5)).alias("price"),
        lit(1.0).alias("quantity"),
    )


def test_per_symbol_task_receives_one_row_per_block_for_slow_trend(
    spark, monkeypatch, many_partitions
):
    row_count = spark.sparkContext.accumulator(0)

    def hop_blocks_spy(batches, **kwargs):
        return _hop_blocks(
            (row_count.add(len(batch)) or batch for batch in batches), **kwargs
        )

    monkeypatch.setattr("tickweave.operators.price_moves._hop_blocks", hop_blocks_spy)
    trades = make_slow_trend_trades(spark, 50_000, trades_per_event=10_000)
    events = detect_price_moves(trades, block_trades=1_024).select(
        "event_no", "receipt_id"
    )
    assert_rows(events, [(n, 10_000 * n) for n in range(5)])
    assert 49 <= row_count.value < 60


@pytest.mark.parametrize("n_trades", [20_000, 200_000])
def test_entry_candidates_in_per_symbol_task_stay_bounded_for_slow_trend(
    spark, monkeypatch, many_partitions, n_trades
):
    candidate_count = spark.sparkContext.accumulator(0)

    def join_chains_spy(batches, **kwargs):
        spans = _join_chains(batches, **kwargs)
        return (
            candidate_count.add(len(span["gates"].values)) or span for span in spans
        )

    monkeypatch.setattr("tickweave.operators.price_moves._join_chains", join_chains_spy)
    # Every trade is a candidate entry point ("gates") for its block, about 2,000 per price band.
    trades = make_slow_trend_trades(spark, n_trades, trades_per_event=1_000)
    events = detect_price_moves(trades, block_trades=512, span_ranges=4)
    expected = list(enumerate(range(0, n_trades, 1_000)))
    assert_rows(events.select("event_no", "receipt_id"), expected)
    assert 2 * 2_000 <= candidate_count.value < 2 * 2_010


def test_correlation_is_null_when_one_series_is_constant_over_shared_minutes(spark):
    rng = random.Random(2)
    rows = [
        ("A", minute * 60_000, 0.1 if minute < 30 else rng.random())
        for minute in range(60)
    ]
    rows += [("B", minute * 60_000, rng.random()) for minute in range(30)]
    returns = spark.createDataFrame(
        rows, "symbol string, minute_ms bigint, log_return double"
    )
    assert_rows(
        correlation.compute_pairwise_correlation(returns, span_minutes=13),
        [("A", "B", 30, None)],
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (502, 501), (600, 600)]
    expected = [(node, 0) for node in range(1, 200)] + [(501, 500), (502, 500)]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
