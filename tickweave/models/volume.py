"""Forecast each symbol's log volume one minute ahead.

Volume is mean-reverting around a per-symbol baseline. The model adds to that baseline a linear
regression, pooled across symbols, on recent deviations from it.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    log,
    timestamp_millis,
    unix_millis,
    when,
)

from tickweave.functions.clock import DAY_MS, MINUTE_MS, floor_to
from tickweave.models.training import LinearModel
from tickweave.plans.ordered import with_bounded_window, with_previous
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

RECENT_MS = 10 * MINUTE_MS
_FEATURES = ("last_volume", "stale_volume", "recent_volume", "last_points", "last_size")


def examples(points: DataFrame) -> DataFrame:
    """Compute the ``actual`` log volume and lagged ``prior_*`` columns per symbol and minute."""
    minute = col("minute_ms")
    minute_bars = points.groupBy(
        "symbol", floor_to(unix_millis("point_time"), MINUTE_MS).alias("minute_ms")
    ).agg(
        log(F.sum("total_quantity")).alias("actual"),
        count("*").alias("n_points"),
        avg(log("total_quantity")).alias("log_size"),
    )
    minute_bars = with_bounded_window(
        minute_bars,
        ["symbol"],
        minute,
        DAY_MS,
        lambda window: {
            "recent": avg("actual").over(window.rangeBetween(-RECENT_MS, 0))
        },
        before=RECENT_MS,
    )
    columns_to_lag = ("minute_ms", "actual", "recent", "n_points", "log_size")
    lag_columns = {f"prior_{name}": col(name) for name in columns_to_lag}
    minute_bars = with_previous(minute_bars, ["symbol"], minute, DAY_MS, lag_columns)
    return pin(minute_bars.drop("recent"))


def _with_features(df: DataFrame, path: str) -> DataFrame:
    baselines = df.sparkSession.read.parquet(f"{path}/levels")
    last_volume = col("prior_actual") - col("usual_volume")
    is_stale = col("minute_ms") - col("prior_minute_ms") > RECENT_MS
    features = {
        "last_volume": last_volume,
        "stale_volume": when(is_stale, last_volume),
        "recent_volume": col("prior_recent") - col("usual_volume"),
        "last_points": log(col("prior_n_points") / col("usual_points")),
        "last_size": col("prior_log_size") - col("usual_size"),
    }
    return (
        lookup_join(df, baselines, ["symbol"])
        .withColumns(features)
        .fillna(0.0, _FEATURES)
    )


def fit(train_df: DataFrame, path: str) -> None:
    """Fit the model on the output of ``examples`` and save the baseline table and the weights."""
    train_df.groupBy("symbol").agg(
        avg("actual").alias("usual_volume"),
        avg("n_points").alias("usual_points"),
        avg("log_size").alias("usual_size"),
    ).write.parquet(f"{path}/levels")
    regression = LinearRegression(solver="normal", regParam=0.01)
    excess_volume = col("actual") - col("usual_volume")
    model = LinearModel.fit(
        regression, _with_features(train_df, path), _FEATURES, excess_volume
    )
    model.save(train_df.sparkSession, f"{path}/weights")


def score(df: DataFrame, path: str) -> DataFrame:
    """Forecast log volume for ``examples`` rows with a saved model, dropping unseen symbols."""
    model = LinearModel.load(df.sparkSession, f"{path}/weights")
    return _with_features(df, path).select(
        "symbol",
        timestamp_millis("minute_ms").alias("minute_start"),
        "actual",
        (col("usual_volume") + model.margin()).alias("predicted"),
    )
