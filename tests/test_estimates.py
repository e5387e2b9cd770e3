"""Test approximate quantiles and distinct counts against exact values."""

import random
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit

from tests.support import T0, collect_rows, run_sql, table
from tickweave.jobs import archive, market, quality, sql
from tickweave.operators import distributions


def assert_quantiles(estimates, values):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + 0.002) * len(values)
        assert bisect_right(values, estimate) >= (probability - 0.002) * len(values)


def test_size_quantiles_are_within_rank_error(spark, data_dir):
    statement = (
        f"WITH {sql.USABLE_TRADES} SELECT symbol, trade_date, list(quantity) FROM used"
    )
    groups = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(data_dir, f"{statement} GROUP BY ALL"))
    }
    result = collect_rows(market.trade_size_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for symbol, day, n_trades, max_quantity, *estimates in result:
        assert (n_trades, max_quantity) == (
            len(groups[symbol, day]),
            max(groups[symbol, day]),
        )
        assert_quantiles(estimates, groups[symbol, day])


def test_quantiles_are_accurate_for_large_group_across_partitions(spark):
    rng = random.Random(6)
    sizes = [rng.lognormvariate(0, 2) for _ in range(100_000)]
    rows = [
        {"symbol": "A", "event_time": T0, "price": 1.0, "quantity": size}
        for size in sizes
    ]
    (result,) = collect_rows(
        distributions.compute_size_quantiles(
            table(spark, "trades", rows).repartition(24)
        )
    )
    assert_quantiles(result[-3:], sizes)


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    statement = f"""
        WITH {sql.RECORDS},
        timed AS (SELECT *, appended_us // 3600000000 * 3600000 AS hour_ms
                  FROM records WHERE event_ms IS NOT NULL)
        SELECT 'transport', hour_ms, list(appended_us // 1000 - event_ms) FROM timed GROUP BY 2
        UNION ALL
        SELECT 'exchange', hour_ms, list(event_ms - trade_time) FROM timed
        WHERE trade_time {sql.IN_EPOCH_MS_RANGE} GROUP BY 2"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(data_dir, statement))}
    result = collect_rows(quality.feed_latency_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for stage, hour, n_records, *estimates in result:
        assert n_records == len(groups[stage, hour])
        assert_quantiles(estimates, groups[stage, hour])


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT grain, start_ms, count(*), count(DISTINCT (symbol, agg_trade_id))
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                     unnest([event_time - event_time % 3600000,
                             event_time - event_time % 86400000, 0]) AS start_ms
              FROM trades)
        WHERE symbol IS NOT NULL AND agg_trade_id IS NOT NULL AND event_time {sql.IN_EPOCH_MS_RANGE}
        GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2:] for row in collect_rows(run_sql(data_dir, statement))
    }
    result = collect_rows(archive.distinct_trade_counts(spark, data_dir))
    assert len(result) == len(exact_counts)
    for grain, start_ms, n_rows, estimate in result:
        exact_rows, exact_distinct = exact_counts[grain, start_ms]
        assert n_rows == exact_rows
        assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_sketch_has_bounded_size_and_deduplicates_trades_across_hours(spark):
    trades_df = spark.range(600_000).select(
        lit("A").alias("symbol"),
        floor(col("id") / 2).alias("agg_trade_id"),
        (col("id") % 2 * 3_600_000).alias("event_time"),
    )
    sketches_df = distributions.build_hourly_trade_sketches(trades_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimates = [
        row[-1]
        for row in collect_rows(distributions.estimate_distinct_trades(sketches_df))
    ]
    assert len(estimates) == 4 and all(
        abs(value / 300_000 - 1) < 0.05 for value in estimates
    )
