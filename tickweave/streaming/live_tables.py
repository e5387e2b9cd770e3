"""Tables maintained by streaming upserts. Late trades are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from tickweave.operators.summary import SUMMARY_INPUT_COLUMNS
from tickweave.schemas import RECORD_POSITION
from tickweave.sources.appended import UpsertTable, ParquetTable, get_batch_name
from tickweave.streaming.runner import Run, cached, start_foreach_batch
from tickweave.streaming.windows import parse_valid_trades

_ORDER_COLUMNS = ("event_time", "agg_trade_id", *RECORD_POSITION)
_ORDERED_PRICE_TYPE = (
    f"struct<{', '.join(f'{name} bigint' for name in _ORDER_COLUMNS)}, price double>"
)

_CANDLE_KEY_COLUMNS = ["hour_ms", "minute_ms", "symbol"]
_CANDLE_SUM_COLUMNS = ("total_quantity", "n_trades", "n_versions")
_CANDLE_SCHEMA = (
    f"symbol string, minute_ms bigint, opening {_ORDERED_PRICE_TYPE}, closing {_ORDERED_PRICE_TYPE}, "
    "high_price double, low_price double, total_quantity double, n_trades bigint, "
    "n_versions bigint, batch string, hour_ms bigint"
)
_LATEST_TRADE_SCHEMA = (
    "symbol string, event_time bigint, agg_trade_id bigint, price double, quantity double, "
    "n_trades bigint"
)


def _parse_trades_with_order_columns(records: DataFrame) -> DataFrame:
    return parse_valid_trades(
        records, (*SUMMARY_INPUT_COLUMNS, "agg_trade_id"), keep=RECORD_POSITION
    )


class LiveCandles:
    """One-minute candles, published while still open and updated when late trades arrive.

    Any candle can be updated, so keeping them in streaming state would require unbounded memory.
    Instead, each micro-batch reads the affected candles, listing only their hourly partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        by_hour = ParquetTable(spark, path, _CANDLE_SCHEMA, ["hour_ms"], ["minute_ms"])
        self.table = UpsertTable(by_hour, ["minute_ms", "symbol"])

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        """Start upserting candles from a stream of topic records."""
        return start_foreach_batch(
            _parse_trades_with_order_columns(records), self._merge, run
        )

    def read(self) -> DataFrame:
        """Return the current candles. ``n_versions`` counts the micro-batches that changed each."""
        return self.table.read().select(
            "symbol",
            "minute_ms",
            col("opening.price").alias("open_price"),
            "high_price",
            "low_price",
            col("closing.price").alias("close_price"),
            *_CANDLE_SUM_COLUMNS,
        )

    def _merge(self, trades: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(trades.sparkSession, batch_id)
        minute = col("minute_ms")
        with cached(_aggregate_candles(trades)) as updates:
            hours, start, end = updates.agg(
                collect_set("hour_ms"), F.min(minute), F.max(minute)
            ).first()
            existing = self.table.read([f"hour_ms={hour}" for hour in hours])
            self.table.upsert(
                _merge_candles(
                    existing.filter(minute.between(start, end)), updates, batch_name
                )
            )


def _aggregate_candles(trades: DataFrame) -> DataFrame:
    minute = floor_to("event_time", MINUTE_MS).alias("minute_ms")
    candles = trades.groupBy(minute, "symbol").agg(
        F.min(struct(*_ORDER_COLUMNS, "price")).alias("opening"),
        F.max(struct(*_ORDER_COLUMNS, "price")).alias("closing"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("quantity").alias("total_quantity"),
        count("*").alias("n_trades"),
    )
    return candles.withColumns(
        {"n_versions": lit(1), "hour_ms": floor_to("minute_ms", HOUR_MS)}
    )


def _merge_candles(
    existing: DataFrame, updates: DataFrame, batch_name: str
) -> DataFrame:
    """Merge updates into existing candles idempotently, skipping any this batch already wrote."""
    return (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy(*_CANDLE_KEY_COLUMNS)
        .agg(
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            *[F.sum(name).alias(name) for name in _CANDLE_SUM_COLUMNS],
            bool_or(col("batch").isNull()).alias("is_touched"),
            bool_or(col("batch").eqNullSafe(batch_name)).alias("is_done"),
        )
        .filter(col("is_touched") & ~col("is_done"))
        .withColumn("batch", lit(batch_name))
    )


class LatestTrades:
    """The latest trade per symbol by event time, so a late arrival never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            ParquetTable(spark, path, _LATEST_TRADE_SCHEMA), ["symbol"]
        )

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        """Start upserting from a stream of topic records, keeping one state row per symbol."""
        details = struct("event_time", "agg_trade_id", "price", "quantity")
        latest = (
            _parse_trades_with_order_columns(records)
            .groupBy("symbol")
            .agg(
                max_by(details, struct(*_ORDER_COLUMNS)).alias("latest"),
                count("*").alias("n_trades"),
            )
            .select("symbol", "latest.*", "n_trades")
        )
        return start_foreach_batch(
            latest, lambda df, _: self.table.upsert(df), run, "update"
        )

    def read(self) -> DataFrame:
        """Return one row per symbol, with its cumulative trade count in ``n_trades``."""
        return self.table.read()
