"""Quantiles, distinct counts, frequent values and samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sha2,
    unix_millis,
    when,
    xxhash64,
)

from tickweave.functions.clock import DAY_MS, HOUR_MS, floor_to, is_epoch_ms, utc_date
from tickweave.operators.archive import TRADE_KEY, is_archivable
from tickweave.operators.decode import decode_trades
from tickweave.operators.trades import filter_valid_trades
from tickweave.plans.ordered import top_n_per_key

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000

# 2**14 registers take 16 KB at most and give a standard error of 0.8%.
SKETCH_BITS = 14


def _quantile_columns(column: str) -> list[Column]:
    estimates = percentile_approx(column, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def compute_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate median and tail trade quantities per symbol and day using mergeable sketches."""
    return (
        filter_valid_trades(trades)
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(
            count("*").alias("n_trades"),
            F.max("quantity").alias("max_quantity"),
            *_quantile_columns("quantity"),
        )
    )


def compute_latency_quantiles(records: DataFrame) -> DataFrame:
    """Compute hourly latency percentiles within the 'exchange' and for 'transport' to the topic."""
    appended_ms = unix_millis("appended_at")
    event_ms = col("event_time")
    return (
        decode_trades(records, ["event_time", "trade_time"], keep=["appended_at"])
        .filter(is_epoch_ms(event_ms))
        .select(
            floor_to(appended_ms, HOUR_MS).alias("hour_ms"),
            (appended_ms - event_ms).alias("transport"),
            when(is_epoch_ms("trade_time"), event_ms - col("trade_time")).alias(
                "exchange"
            ),
        )
        .unpivot("hour_ms", ["transport", "exchange"], "stage", "latency_ms")
        .filter(col("latency_ms").isNotNull())
        .groupBy("stage", "hour_ms")
        .agg(count("*").alias("n_records"), *_quantile_columns("latency_ms"))
    )


def build_hourly_trade_sketches(trades: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of distinct trades for each hour."""
    return (
        trades.filter(is_archivable())
        .groupBy(floor_to("event_time", HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(*TRADE_KEY), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades per hour, per day and overall by merging the hourly sketches."""
    grain_starts = {
        "hour": col("hour_ms"),
        "day": floor_to("hour_ms", DAY_MS),
        "all": lit(0).cast("long"),
    }
    return (
        sketches.withColumns(grain_starts)
        .unpivot(["n_rows", "sketch"], list(grain_starts), "grain", "start_ms")
        .groupBy("grain", "start_ms")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_trades"),
        )
    )


def frequent_sizes(trades: DataFrame, one_in: int = 100) -> DataFrame:
    """Return the quantities that account for at least ``1 / one_in`` of their symbol's trades.

    Trade sizes are discrete and highly repetitive, so partial aggregation reduces the data before
    the shuffle about as well as a sketch would. ``approx_count`` is therefore exact.
    """
    counts = (
        filter_valid_trades(trades)
        .groupBy("symbol", "quantity")
        .agg(count("*").alias("count"))
    )
    totals = counts.groupBy("symbol").agg(F.sum("count").alias("n_trades"))
    # No more than ``one_in`` sizes can qualify, so both sides of the join are small per symbol.
    return (
        top_n_per_key(counts, ["symbol"], [desc("count"), "quantity"], one_in)
        .join(totals, "symbol")
        .filter(col("count") * one_in >= col("n_trades"))
        .select("symbol", "quantity", "n_trades", col("count").alias("approx_count"))
    )


def sample_daily_trades(trades: DataFrame, n: int = 100) -> DataFrame:
    """Sample up to ``n`` trades per symbol and day, each with its sampling ``weight``.

    Trades are ranked by the SHA-256 of their receipt ID, so the sample is deterministic.
    """
    stratum_keys = ["symbol", "trade_date"]
    receipts = (
        filter_valid_trades(trades)
        .withColumn("trade_date", utc_date("event_time"))
        .select("receipt_id", *stratum_keys, "event_time", "price", "quantity")
        .distinct()
    )
    stratum_sizes = receipts.groupBy(*stratum_keys).agg(count("*").alias("size"))
    sample = top_n_per_key(
        receipts, stratum_keys, [sha2(col("receipt_id").cast("string"), 256)], n
    )
    weight = col("size") / least("size", lit(n))
    return sample.join(stratum_sizes, stratum_keys).select(
        *receipts.columns, weight.alias("weight")
    )
