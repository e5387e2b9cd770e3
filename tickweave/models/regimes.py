"""Cluster trading minutes into regimes by k-means on activity, price range and buying pressure."""

import warnings
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    log,
    stddev_pop,
)

from tickweave.functions.numbers import MIN_DEVIATION
from tickweave.models.training import PoorFitWarning, JsonPersistable, assemble_features
from tickweave.operators.bars import group_by_minute
from tickweave.plans.workspace import pin

FEATURES = ("log_trades", "log_range", "buy_share")
_MAX_UNEXPLAINED = 0.6
_MIN_STABLE_FRACTION = 0.98


@dataclass(frozen=True)
class RegimeModel(JsonPersistable):
    """Feature scaling parameters and regime centroids in the standardized feature space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        """Return the feature columns standardized to zero mean and unit variance."""
        return [
            (col(name) - mean) * scale
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]

    def nearest(self) -> Column:
        """Return the index of each row's nearest centroid."""
        distances = array(
            *[
                sum((x - c) ** 2 for x, c in zip(self.scaled(), centre))
                for centre in self.centres
            ]
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def examples(trades: DataFrame) -> DataFrame:
    """Compute the three clustering features for each symbol and minute with trades."""
    minute_features = group_by_minute(trades).agg(
        log(count("*")).alias("log_trades"),
        log(F.max("price") / F.min("price")).alias("log_range"),
        (count_if(~col("is_buyer_market")) / count("*")).alias("buy_share"),
    )
    return pin(minute_features.select("symbol", "minute_ms", *FEATURES))


def fit(
    df: DataFrame,
    path: str,
    k: int = 4,
    max_starts: int = 8,
    target_cost_ratio: float = 0.55,
) -> None:
    """Fit ``k`` regimes on the output of ``examples`` and save the model.

    A few price outliers can attract several initial centroids, so k-means restarts while the
    unexplained variance ratio exceeds ``target_cost_ratio`` and keeps the best fit. A warning is
    emitted if that fit still explains too little variance or has not converged.
    """
    n_rows, means, stddevs = df.agg(
        count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    origin = [0.0] * len(FEATURES)
    scales = [
        1 / stddev if (stddev or 0) > MIN_DEVIATION else 0.0 for stddev in stddevs
    ]
    model = RegimeModel(means if n_rows else origin, scales, [origin])

    baseline_cost = best_cost = n_rows * sum(scale > 0 for scale in scales)
    vectors = df.select(assemble_features(model.scaled()))
    for seed in range(max_starts):
        if best_cost <= target_cost_ratio * baseline_cost:
            break
        kmeans = KMeans(k=k, seed=seed, maxIter=200, tol=0.005).fit(vectors)
        if kmeans.summary.trainingCost < best_cost:
            best_cost = kmeans.summary.trainingCost
            model = replace(
                model, centres=sorted(c.tolist() for c in kmeans.clusterCenters())
            )
    if best_cost > _MAX_UNEXPLAINED * baseline_cost:
        ratio = best_cost / baseline_cost
        warnings.warn(
            f"the regimes leave {ratio:.0%} of the variance",
            PoorFitWarning,
            stacklevel=2,
        )
    elif (
        baseline_cost
        and (ratio := _compute_stable_fraction(df, model)) < _MIN_STABLE_FRACTION
    ):
        warnings.warn(
            f"only {ratio:.1%} of the minutes have settled",
            PoorFitWarning,
            stacklevel=2,
        )
    model.save(df.sparkSession, path)


def _compute_stable_fraction(df: DataFrame, model: RegimeModel) -> float:
    """Return the fraction of rows whose regime is unchanged after one more k-means iteration."""
    mean_vector = array(*map(avg, model.scaled()))
    centroids = dict(df.groupBy(model.nearest()).agg(mean_vector).collect())
    updated = replace(
        model, centres=[centroids.get(*entry) for entry in enumerate(model.centres)]
    )
    return df.agg(avg((model.nearest() == updated.nearest()).cast("double"))).first()[0]


def score(df: DataFrame, path: str) -> DataFrame:
    """Add a ``regime`` column to the output of ``examples``. Regime 0 is the least active."""
    return df.withColumn("regime", RegimeModel.load(df.sparkSession, path).nearest())
