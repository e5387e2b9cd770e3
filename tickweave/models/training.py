"""Shared model utilities: time-based train/test splitting and parameter persistence."""

import json
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tickweave.functions.clock import DAY_MS, bucket_index


class PoorFitWarning(UserWarning):
    """Warning emitted when a saved model fits too poorly to be reliable."""


def compute_training_cutoff(df: DataFrame, training_percent: int = 80) -> int:
    """Return the first ``minute_ms`` after the earliest ``training_percent`` of distinct minutes.

    The unpartitioned window processes only one count per day. Minutes are then sorted only for
    the day that contains the cutoff.
    """
    minutes = df.select(
        "minute_ms", bucket_index("minute_ms", DAY_MS).alias("day")
    ).distinct()
    running_window = Window.orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_training = bucket_index(F.sum("count").over(full_window) * training_percent, 100)
    n_preceding = F.sum("count").over(running_window) - col("count")
    cutoff_row = (
        minutes.groupBy("day")
        .count()
        .withColumn("n_training", n_training - n_preceding)
        .filter((col("n_training") >= 0) & (col("n_training") < col("count")))
        .first()
    )
    if cutoff_row is None:
        return 0
    cutoff_day_minutes = minutes.filter(col("day") == cutoff_row.day).orderBy(
        "minute_ms"
    )
    return cutoff_day_minutes.offset(cutoff_row.n_training).first().minute_ms


def assemble_features(features: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into the ``features`` vector expected by MLlib estimators."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


class JsonPersistable:
    """Mixin that persists a small dataclass of numeric parameters as a single JSON line."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters to ``path``, which must not already exist."""
        spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the parameters saved at ``path``."""
        return cls(**json.loads(spark.read.text(path).first().value))


@dataclass(frozen=True)
class LinearModel(JsonPersistable):
    """Linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Predictor,
        examples: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> Self:
        """Fit a linear MLlib estimator. With too few examples, warn and return zero weights."""
        train_df = examples.select(
            assemble_features(features), label.cast("double").alias("label")
        )
        train_df.persist()
        try:
            if (count := train_df.count()) <= len(features):
                warnings.warn(
                    f"{count} examples are too few to fit a model",
                    PoorFitWarning,
                    stacklevel=2,
                )
                return cls(0.0, dict.fromkeys(features, 0.0))
            model = estimator.fit(train_df)
            return cls(
                model.intercept,
                dict(zip(features, model.coefficients.toArray().tolist())),
            )
        finally:
            train_df.unpersist()

    def margin(self) -> Column:
        """Return the intercept plus the weighted feature sum as a native Spark expression."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
