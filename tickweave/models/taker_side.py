"""Infer the taker side of a trade from the prices and timestamps of neighbouring trades.

The classic tick rule classifies a trade as a taker sell if the latest price change was a downtick.
The model is a decision table over context features that overrides the tick rule where it is
significantly wrong on the training data, such as on the first fill of an order sweeping the book.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    max_by,
    signum,
    sqrt,
    when,
)

from tickweave.functions.clock import MINUTE_MS, bucket_index, floor_to
from tickweave.operators.trades import TRADE_ORDER, deduplicate_valid_receipts
from tickweave.plans.ordered import with_bounded_window, with_row_number
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

_CONTEXT_FEATURES = [
    "fell_last",
    "change",
    "next_change",
    "continues_order",
    "order_continues",
]


def examples(trades: DataFrame, block_trades: int = 1 << 14) -> DataFrame:
    """Return each valid trade's label, minute and context features, which do not use labels."""
    price = col("price")
    trade_time = col("trade_time")
    position = col("position")

    def build_features(window: WindowSpec) -> dict[str, Column]:
        tick_direction = signum(price - lag(price).over(window)).cast("int")
        return {
            "change": tick_direction,
            "last_change": _last_nonzero(tick_direction, window),
            "next_change": signum(lead(price).over(window) - price).cast("int"),
            "continues_order": trade_time == lag(trade_time).over(window),
            "order_continues": trade_time == lead(trade_time).over(window),
        }

    receipts = deduplicate_valid_receipts(
        trades, "price", "trade_time", "is_buyer_market"
    )
    numbered = with_row_number(receipts, ["symbol"], TRADE_ORDER)
    df = pin(
        with_bounded_window(
            numbered, ["symbol"], position, block_trades, build_features, 1, 1
        )
        .withColumn("minute_ms", floor_to("event_time", MINUTE_MS))
        .drop("event_time", "agg_trade_id", "price", "trade_time")
    )
    return (
        _forward_fill_last_change(
            df.withColumn("block", bucket_index(position, block_trades))
        )
        .withColumn("fell_last", col("last_change") < 0)
        .select(
            "receipt_id", "symbol", "minute_ms", "is_buyer_market", *_CONTEXT_FEATURES
        )
        .fillna(0, _CONTEXT_FEATURES)
        .fillna(False, _CONTEXT_FEATURES)
    )


def _last_nonzero(column: Column, window: WindowSpec, up_to: int = 0) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, up_to)
    return last(when(column != 0, column), ignorenulls=True).over(running_window)


def _forward_fill_last_change(df: DataFrame) -> DataFrame:
    """Forward-fill ``last_change`` from earlier blocks up to each block's first price change.

    Only the trades being filled are shuffled, which is a few per block unless the price is flat.
    """
    last_change = col("last_change")
    is_known = last_change.isNotNull()
    block_window = Window.partitionBy("symbol").orderBy("block")
    fill_values = (
        df.groupBy("symbol", "block")
        .agg(max_by(last_change, when(is_known, col("position"))).alias("last_change"))
        .withColumn("last_change", _last_nonzero(last_change, block_window, up_to=-1))
    )
    filled = (
        df.filter(~is_known).drop("last_change").join(fill_values, ["symbol", "block"])
    )
    return df.filter(is_known).unionByName(pin(filled))


def fit(train_df: DataFrame, path: str, min_z_score: float = 2.0) -> None:
    """Fit the decision table on the labelled rows from ``examples`` and save it."""
    n_trades = count("is_buyer_market")
    n_misclassified = count_if(col("is_buyer_market") != col("fell_last"))
    train_df.groupBy(*_CONTEXT_FEATURES).agg(
        n_trades.alias("n_trades"),
        n_misclassified.alias("n_against_tick_rule"),
        (2 * n_misclassified - n_trades > min_z_score * sqrt(n_trades)).alias(
            "overrule"
        ),
    ).write.parquet(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Predict ``is_buyer_market`` as ``predicted`` for ``examples`` rows, using a saved model."""
    decision_table = df.sparkSession.read.parquet(path).select(
        *_CONTEXT_FEATURES, "overrule"
    )
    predicted = col("fell_last") != col("overrule").eqNullSafe(True)
    return lookup_join(df, decision_table, _CONTEXT_FEATURES, "left").select(
        "receipt_id", "symbol", "is_buyer_market", predicted.alias("predicted")
    )
