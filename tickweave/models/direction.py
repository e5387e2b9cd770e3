"""Predict from recent order flow whether a symbol's next minute will close up or down."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, count, count_if, exp, first, signum, when

from tickweave.functions.clock import DAY_MS, MINUTE_MS
from tickweave.models.training import LinearModel
from tickweave.operators.bars import group_by_minute
from tickweave.operators.trades import last_price
from tickweave.plans.ordered import with_bounded_window
from tickweave.plans.workspace import pin

_FEATURES = ("buy_share", "pressure", "earlier_pressure", "last_direction")

# Additive smoothing for a minute's trade count, so 2 buys out of 2 weigh less than 20 out of 20.
_PRIOR_TRADES = 4


def examples(trades: DataFrame) -> DataFrame:
    """Build lagged features per symbol and minute, labelled ``went_up`` (null for a flat close)."""
    buys = count_if(~col("is_buyer_market"))
    sells = count_if("is_buyer_market")
    bars = group_by_minute(trades).agg(
        last_price().alias("close"),
        (buys / count("*") - 0.5).alias("share"),
        ((buys - sells) / (count("*") + _PRIOR_TRADES)).alias("imbalance"),
    )

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def lag(n_minutes: int, column: str) -> Column:
            offset_ms = -n_minutes * MINUTE_MS
            return first(column).over(window.rangeBetween(offset_ms, offset_ms))

        close = col("close")
        prev_close = lag(1, "close")
        return {
            "went_up": when(close != prev_close, close > prev_close),
            "buy_share": lag(1, "share"),
            "pressure": lag(1, "imbalance"),
            "earlier_pressure": lag(2, "imbalance"),
            "last_direction": signum(prev_close - lag(2, "close")),
        }

    df = with_bounded_window(
        bars, ["symbol"], col("minute_ms"), DAY_MS, build_features, 2 * MINUTE_MS
    )
    return pin(
        df.select("symbol", "minute_ms", "went_up", *_FEATURES).fillna(0.0, _FEATURES)
    )


def fit(training_df: DataFrame, path: str) -> None:
    """Fit a logistic regression on the ``examples`` rows whose close changed, and save it."""
    regression = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    labelled_df = training_df.filter(col("went_up").isNotNull())
    model = LinearModel.fit(regression, labelled_df, _FEATURES, col("went_up"))
    model.save(training_df.sparkSession, path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Score ``examples`` rows with ``p_up``, the saved model's probability that a move is up."""
    margin = LinearModel.load(df.sparkSession, path).margin()
    return df.select(
        "symbol", "minute_ms", "went_up", (1 / (1 + exp(-margin))).alias("p_up")
    )
