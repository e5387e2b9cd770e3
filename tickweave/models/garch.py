"""Fit a GARCH(1,1) model with variance targeting to each symbol's full history.

With ``v`` the mean squared return, the variance of the next return is

    h = v * (1 - alpha - beta) + alpha * r**2 + beta * h = v + alpha / (1 - beta) * (m - v),

where ``m`` is the exponential moving average (EMA) of the squared returns with decay ``beta``,
seeded with ``v``. EMAs can be computed in parallel blocks, and the loss is a sum over returns, so
a single pass over the blocks evaluates the entire parameter grid.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, unix_micros

from tickweave.operators.series import with_returns
from tickweave.operators.smoothing import (
    BLOCK_US,
    SeriesBlock,
    SeriesStats,
    apply_with_ema,
)

# A mean squared return below this threshold is floating-point noise around a constant price.
_MIN_VARIANCE = 1e-20

_BLOCK_LOSSES_SCHEMA = "last_us bigint, n_returns bigint, alpha double, beta double, loss double, next_variance double"


def forecast_volatility(
    points: DataFrame, grid: int = 20, min_returns: int = 20, block_us: int = BLOCK_US
) -> DataFrame:
    """Return the maximum-likelihood ``alpha`` and ``beta`` and a variance forecast per symbol.

    The parameters are selected by grid search in steps of ``1 / grid``.
    """
    squared_returns = with_returns(points).select(
        "symbol",
        unix_micros("point_time").alias("point_us"),
        (col("log_return") * col("log_return")).alias("value"),
    )

    def compute_target_variance(stats: SeriesStats) -> float | None:
        variance = stats.total / stats.n_values
        return (
            variance
            if stats.n_values >= min_returns and variance > _MIN_VARIANCE
            else None
        )

    losses = apply_with_ema(
        squared_returns,
        [step / grid for step in range(grid)],
        compute_target_variance,
        partial(_compute_block_losses, grid=grid),
        _BLOCK_LOSSES_SCHEMA,
        block_us,
    )
    fit_result = struct("alpha", "beta", "next_variance")
    return (
        losses.groupBy("symbol", "alpha", "beta")
        .agg(
            F.sum("n_returns").alias("n_returns"),
            F.sum("loss").alias("loss"),
            max_by("next_variance", "last_us").alias("next_variance"),
        )
        .groupBy("symbol", "n_returns")
        .agg(min_by(fit_result, struct("loss", "alpha", "beta")).alias("fitted"))
        .select("symbol", "n_returns", "fitted.*")
    )


def _compute_block_losses(block: SeriesBlock, grid: int) -> dict[str, np.ndarray]:
    """Compute a block's loss and next variance at each grid point with ``alpha + beta < 1``."""
    squared_returns = block.values
    target_variance = block.seed
    results_by_beta = []
    for step, ema in enumerate(block.means):
        alphas = np.arange(grid - step) / grid
        beta = step / grid
        variances = target_variance + np.outer(
            alphas / (1 - beta), ema - target_variance
        )
        losses = (np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]).sum(
            axis=1
        )
        results_by_beta.append(
            [alphas, np.full_like(alphas, beta), losses, variances[:, -1].copy()]
        )
    grid_results = np.hstack(results_by_beta)
    return {
        "last_us": np.full(grid_results.shape[1], block.point_us[-1]),
        "n_returns": np.full(grid_results.shape[1], len(squared_returns)),
        **dict(zip(("alpha", "beta", "loss", "next_variance"), grid_results)),
    }
