"""Jobs that fit a model, save it and score data with the saved model.

The forecasting jobs train on the earliest 80% of the minutes and score the rest, so their results
reflect out-of-sample performance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.jobs import sql
from tickweave.jobs.common import resolve_output_folder, read_price_series, read_trades
from tickweave.models import (
    anomalies,
    direction,
    factor,
    garch,
    regimes,
    taker_side,
    volume,
)
from tickweave.models.training import compute_training_cutoff
from tickweave.operators.bars import compute_minute_returns


def _model_path(spark: SparkSession, output: str | None) -> str:
    return f"{resolve_output_folder(spark, output)}/model"


def _is_training(examples: DataFrame) -> Column:
    return col("minute_ms") < compute_training_cutoff(examples)


def volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the stored series to forecast each symbol's volume one minute ahead.

    Returns the held-out minutes with their ``actual`` and ``predicted`` log volume.
    """
    examples = volume.examples(read_price_series(spark, data_dir))
    path = _model_path(spark, output)
    is_training = _is_training(examples)
    volume.fit(examples.filter(is_training), path)
    return volume.score(examples.filter(~is_training), path)


def price_direction_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on recent order flow to predict a symbol's next-minute price direction.

    Returns the held-out minutes in which the close changed, with the label ``went_up`` and the
    predicted probability ``p_up``.
    """
    examples = direction.examples(read_trades(spark, data_dir))
    path = _model_path(spark, output)
    is_training = _is_training(examples)
    direction.fit(examples.filter(is_training), path)
    return direction.score(
        examples.filter(~is_training & col("went_up").isNotNull()), path
    )


def taker_side_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a taker-side classifier to impute missing maker flags.

    Returns the trades with a missing flag, plus the held-out trades so that ``predicted`` can be
    evaluated against their actual flags.
    """
    examples = taker_side.examples(read_trades(spark, data_dir))
    path = _model_path(spark, output)
    is_training = _is_training(examples)
    taker_side.fit(examples.filter(is_training), path)
    return taker_side.score(
        examples.filter(~is_training | col("is_buyer_market").isNull()), path
    )


def market_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster trading minutes into four market regimes and label each minute with its regime.

    The features are trade count, price range and taker buy share.
    """
    examples = regimes.examples(read_trades(spark, data_dir))
    path = _model_path(spark, output)
    regimes.fit(examples, path)
    return regimes.score(examples, path)


WINDOW_ANOMALY_SCORES_SQL = f"""
WITH {sql.POINT_RETURNS},
examples AS (SELECT symbol, point_time, abs(r) AS x, ln(total_quantity) AS y FROM point_returns),
standardised AS (
    SELECT symbol, point_time, corr(x, y) OVER own AS r,
           (x - avg(x) OVER own) / stddev_pop(x) OVER own AS u,
           (y - avg(y) OVER own) / stddev_pop(y) OVER own AS v
    FROM examples WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own >= 20
        AND least(stddev_pop(x) OVER own, stddev_pop(y) OVER own) >= 1e-9)
SELECT symbol, point_time, (u * u - 2 * r * u * v + v * v) / (1 - r * r) AS score
FROM standardised WHERE r * r <= 0.999"""


def window_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a per-symbol anomaly model on absolute return and log volume, and score each window.

    The score is the squared Mahalanobis distance and averages 2 per symbol. For normally
    distributed features, about one in a thousand would exceed 14. Symbols with fewer than 20
    returns are not scored.
    """
    examples = anomalies.build_examples(read_price_series(spark, data_dir))
    path = _model_path(spark, output)
    anomalies.fit(examples, path)
    return anomalies.score(examples, path)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the common market factor.

    The loadings are the first principal component of the minute returns, so their squares sum to 1.
    Each symbol requires at least 20 returns.
    """
    return factor.compute_factor_loadings(
        compute_minute_returns(read_trades(spark, data_dir))
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's volatility persistence and forecast the variance of its next return.

    The model is GARCH(1,1) on 10-second returns: ``alpha`` weights the latest squared return and
    ``beta`` the previous variance.
    """
    return garch.forecast_volatility(read_price_series(spark, data_dir))
