"""Compute per-symbol anomaly scores for stored windows from their price move and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, stddev_pop

from tickweave.functions.numbers import correlation
from tickweave.operators.series import with_returns
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin


def build_examples(points: DataFrame) -> DataFrame:
    """Compute the absolute log return (``move``) and log ``volume`` of each point.

    Only points that directly follow another point are included.
    """
    return pin(
        with_returns(points).select(
            "symbol",
            "point_time",
            F.abs("log_return").alias("move"),
            log("total_quantity").alias("volume"),
        )
    )


def fit(training_df: DataFrame, path: str, min_points: int = 20) -> None:
    """Fit a bivariate normal distribution per symbol and save the non-degenerate fits."""
    training_df.groupBy("symbol").agg(
        count("*").alias("n_points"),
        *[avg(name).alias(f"{name}_mean") for name in ("move", "volume")],
        *[stddev_pop(name).alias(f"{name}_deviation") for name in ("move", "volume")],
        correlation("move", "volume", min_deviation=1e-9).alias("correlation"),
    ).filter(
        (col("n_points") >= min_points) & (col("correlation") ** 2 <= 0.999)
    ).write.parquet(
        path
    )


def score(df: DataFrame, path: str) -> DataFrame:
    """Return each row's squared Mahalanobis distance from its symbol's saved distribution."""
    u, v = (
        (col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")
        for name in ("move", "volume")
    )
    r = col("correlation")
    squared_distance = (u * u - 2 * r * u * v + v * v) / (1 - r * r)
    return lookup_join(df, df.sparkSession.read.parquet(path), ["symbol"]).select(
        "symbol", "point_time", squared_distance.alias("score")
    )
