"""Deduplication and gap detection for the trade archive."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, min_by, struct

from tickweave.functions.clock import bucket_index, is_epoch_ms
from tickweave.operators.trades import keep_first_copies
from tickweave.plans.sizing import lookup_join
from tickweave.schemas import TRADE_COLUMNS

TRADE_KEY = ("symbol", "agg_trade_id")
_ATTRIBUTES = tuple(name for name in TRADE_COLUMNS if name not in TRADE_KEY)


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Return the first received record for each trade, with all its columns and ``n_copies``."""
    return keep_first_copies(trades, *_ATTRIBUTES).select(
        "receipt_id", *TRADE_COLUMNS, "n_copies"
    )


def is_archivable() -> Column:
    """Check that a trade has the symbol, id and valid event time the history table requires."""
    has_key = col("symbol").isNotNull() & col("agg_trade_id").isNotNull()
    return has_key & is_epoch_ms("event_time").eqNullSafe(True)


def keep_first_arrivals(trades: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on symbol and id, keeping the trade columns of the first row by ``order_by``."""
    first_record = min_by(struct(*_ATTRIBUTES), struct(*order_by)).alias("first")
    return (
        trades.groupBy("agg_trade_id", "symbol")
        .agg(first_record)
        .select(*TRADE_KEY, "first.*")
        .select(*TRADE_COLUMNS)
    )


def find_new_trades(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Return the trades whose (symbol, id) key is not in ``history``. ``trades`` is read twice.

    Ids increase over time, so incoming trades overlap only the most recent history. The history
    is filtered to each symbol's incoming id range before the anti join, so the shuffle does not
    grow as history accumulates.
    """
    id_ranges = trades.groupBy("symbol").agg(
        F.min("agg_trade_id").alias("low_id"), F.max("agg_trade_id").alias("high_id")
    )
    existing_keys = lookup_join(
        history.select(*TRADE_KEY), id_ranges, ["symbol"]
    ).filter(col("agg_trade_id").between(col("low_id"), col("high_id")))
    return trades.join(existing_keys, list(TRADE_KEY), "anti")


def find_id_gaps(
    trades: DataFrame, block_sizes: Sequence[int] = (1 << 20, 1 << 42)
) -> DataFrame:
    """Find each symbol's missing id ranges, with the event times before and after each gap.

    Gaps are detected hierarchically: within id blocks, then between those blocks within larger
    ones, and finally between the largest blocks. With the default block sizes, no window
    partition exceeds 2**22 rows, regardless of id density.
    """
    id_ranges = (
        trades.filter(col("symbol").isNotNull() & col("agg_trade_id").isNotNull())
        .groupBy("symbol", col("agg_trade_id").alias("low_id"))
        .agg(F.min("event_time").alias("low_ms"), F.max("event_time").alias("high_ms"))
        .withColumn("high_id", col("low_id"))
    )
    gap_candidates = []
    for block in [*(bucket_index("low_id", size) for size in block_sizes), lit(0)]:
        id_ranges = id_ranges.withColumn("block", block)
        block_window = Window.partitionBy("symbol", "block").orderBy("low_id")
        gap_candidates.append(
            id_ranges.select(
                "symbol",
                lag("high_id").over(block_window).alias("id_before"),
                col("low_id").alias("id_after"),
                lag("high_ms").over(block_window).alias("from_ms"),
                col("low_ms").alias("to_ms"),
            )
        )
        id_ranges = id_ranges.groupBy("symbol", "block").agg(
            F.min("low_id").alias("low_id"),
            min_by("low_ms", "low_id").alias("low_ms"),
            F.max("high_id").alias("high_id"),
            max_by("high_ms", "high_id").alias("high_ms"),
        )
    return (
        reduce(DataFrame.unionByName, gap_candidates)
        .filter(col("id_before") + 1 < col("id_after"))
        .select(
            "symbol",
            (col("id_before") + 1).alias("first_missing"),
            (col("id_after") - 1).alias("last_missing"),
            "from_ms",
            "to_ms",
        )
    )
