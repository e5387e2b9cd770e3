"""Cross-symbol return analysis: pairwise correlation, comovement clusters and lead-lag."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tickweave import defaults
from tickweave.functions.clock import MINUTE_MS, SECOND_US, bucket_index
from tickweave.functions.numbers import MIN_DEVIATION, correlation
from tickweave.operators.bars import compute_minute_returns
from tickweave.operators.series import with_returns
from tickweave.operators.trades import filter_valid_trades
from tickweave.plans.graph import connected_components
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

_MOMENTS_SCHEMA = (
    "symbol_a string, symbol_b string, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


def compute_pairwise_correlation(
    returns: DataFrame,
    min_minutes: int = 20,
    group_size: int = 256,
    span_minutes: int = 10_080,
) -> DataFrame:
    """Compute the correlation of each symbol pair over the minutes in which both have a return.

    A self-join on the minute would shuffle one row per pair and minute. Instead, the
    symbol-by-minute matrix is partitioned into blocks by symbol group and time span. Each task
    multiplies two blocks to produce one row of moments per pair and span, and these merge exactly.
    """
    minute = bucket_index("minute_ms", MINUTE_MS)
    vectors = pin(
        returns.groupBy("symbol", bucket_index(minute, span_minutes).alias("span"))
        .agg(
            collect_list(struct(minute.alias("minute"), "log_return")).alias("entries")
        )
        .withColumn(
            "n_returns", F.sum(size("entries")).over(Window.partitionBy("symbol"))
        )
        .where(col("n_returns") >= min_minutes)
        .select("symbol", "span", "entries.minute", "entries.log_return")
    )
    group_counts = vectors.groupBy("span").agg(
        ceil(count("*") / group_size).alias("n_groups")
    )
    moments = (
        lookup_join(vectors, group_counts, ["span"])
        .withColumn("group", pmod(xxhash64("symbol"), "n_groups"))
        .withColumn("partner", explode(sequence(lit(0), col("n_groups") - 1)))
        .withColumns(
            {"low": least("group", "partner"), "high": greatest("group", "partner")}
        )
        .groupBy("span", "low", "high")
        .applyInPandas(_compute_tile_moments, _MOMENTS_SCHEMA)
    )
    return _merge_moments(moments).where(col("n_minutes") >= min_minutes)


def _to_dense_with_mask(
    vectors: pd.DataFrame, minutes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a dense symbol-by-minute return matrix and a mask that is 1 where a return exists."""
    values, mask = np.zeros((2, len(vectors), len(minutes)))
    for row, (symbol_minutes, returns) in enumerate(
        zip(vectors["minute"], vectors["log_return"])
    ):
        columns = np.searchsorted(minutes, symbol_minutes)
        values[row, columns], mask[row, columns] = returns, 1
    return values, mask


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute the count, means and centred sums for each symbol pair across two groups.

    Only the minutes in which both symbols have a return are included.
    """
    left = tile[tile["group"] == tile["low"]]
    right = tile[tile["group"] == tile["high"]]
    minutes = np.unique(np.concatenate(tile["minute"].to_list()))
    (x, mask_x), (y, mask_y) = _to_dense_with_mask(left, minutes), _to_dense_with_mask(
        right, minutes
    )

    counts = mask_x @ mask_y.T
    same_group = tile["low"].iat[0] == tile["high"].iat[0]
    i, j = np.nonzero(np.triu(counts, 1) if same_group else counts)
    n = counts[i, j]
    mean_x = (x @ mask_y.T)[i, j] / n
    mean_y = (mask_x @ y.T)[i, j] / n
    sum_sq_x = (x**2 @ mask_y.T)[i, j] - n * mean_x**2
    sum_sq_y = (mask_x @ y.T**2)[i, j] - n * mean_y**2
    sum_products = (x @ y.T)[i, j] - n * mean_x * mean_y

    # Near-constant series cause catastrophic cancellation above, so centre those pairs first.
    is_unstable = (sum_sq_x < 1e-4 * n * mean_x**2) | (sum_sq_y < 1e-4 * n * mean_y**2)
    for k in np.flatnonzero(is_unstable & (n > 1)):
        overlap_mask = mask_x[i[k]] * mask_y[j[k]] > 0
        dx = x[i[k], overlap_mask] - mean_x[k]
        dy = y[j[k], overlap_mask] - mean_y[k]
        sum_sq_x[k], sum_sq_y[k], sum_products[k] = dx @ dx, dy @ dy, dx @ dy

    symbol_x = left["symbol"].to_numpy()[i]
    symbol_y = right["symbol"].to_numpy()[j]
    is_ordered = symbol_x < symbol_y
    paired_fields = {
        "symbol": (symbol_x, symbol_y),
        "mean": (mean_x, mean_y),
        "squares": (sum_sq_x, sum_sq_y),
    }
    moments = {"n": n.astype(np.int64), "products": sum_products}
    for name, (values_x, values_y) in paired_fields.items():
        moments[f"{name}_a"] = np.where(is_ordered, values_x, values_y)
        moments[f"{name}_b"] = np.where(is_ordered, values_y, values_x)
    return pd.DataFrame(moments)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation from within- and between-span sums of squares and products."""
    n = col("n")
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    mean_offsets = {
        f"shift_{side}": col(f"mean_{side}")
        - F.sum(n * col(f"mean_{side}")).over(pair_window) / F.sum(n).over(pair_window)
        for side in "ab"
    }
    offset_a = col("shift_a")
    offset_b = col("shift_b")
    stddev_a = sqrt(F.abs(F.sum(col("squares_a") + n * offset_a * offset_a)) / F.sum(n))
    stddev_b = sqrt(F.abs(F.sum(col("squares_b") + n * offset_b * offset_b)) / F.sum(n))
    covariance = F.sum(col("products") + n * offset_a * offset_b) / F.sum(n)
    has_variance = least(stddev_a, stddev_b) >= MIN_DEVIATION
    pearson = when(has_variance, try_divide(covariance, stddev_a * stddev_b))
    return (
        moments.withColumns(mean_offsets)
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum(n).alias("n_minutes"), pearson.alias("correlation"))
    )


def find_comovement_clusters(
    trades: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Find connected components of highly correlated symbols, labelled by their minimum symbol."""
    edges = compute_pairwise_correlation(compute_minute_returns(trades)).where(
        col("correlation") >= min_correlation
    )
    components = connected_components(edges.select("symbol_a", "symbol_b")).toDF(
        "symbol", "root"
    )
    members = (
        filter_valid_trades(trades)
        .select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .select("symbol", coalesce("root", "symbol").alias("cluster_symbol"))
    )
    cluster_sizes = components.groupBy(col("root").alias("cluster_symbol")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        lookup_join(members, cluster_sizes, ["cluster_symbol"], "left")
        .fillna({"cluster_size": 1})
        .select("symbol", "cluster_symbol", "cluster_size")
    )


def compute_lead_lag(
    points: DataFrame,
    max_lag_seconds: int = 60,
    step_seconds: int = defaults.WINDOW_SECONDS,
    min_pairs: int = 10,
) -> DataFrame:
    """Cross-correlate each symbol's returns with those of the most active symbol at several lags.

    A peak at a positive lag means that the symbol lags the leader.
    """
    point_counts = points.groupBy("symbol").count()
    leader = point_counts.agg(
        min_by("symbol", struct(-col("count"), "symbol"))
    ).first()[0]
    leader = lit(leader).cast("string")
    returns = with_returns(points, step_seconds).select(
        "symbol", unix_micros("point_time").alias("point_us"), "log_return"
    )
    lags = list(range(-max_lag_seconds, max_lag_seconds + 1, step_seconds))
    lagged_leader_returns = (
        returns.where(col("symbol") == leader)
        .withColumn("lag_seconds", explode(lit(lags)))
        .select(
            "lag_seconds",
            (col("point_us") + col("lag_seconds").cast("long") * SECOND_US).alias(
                "point_us"
            ),
            col("log_return").alias("leader_return"),
        )
    )
    return (
        returns.where(col("symbol") != leader)
        .join(lagged_leader_returns, "point_us")
        .groupBy("symbol", "lag_seconds")
        .agg(
            leader.alias("leader"),
            count("*").alias("n_pairs"),
            correlation("leader_return", "log_return").alias("correlation"),
        )
        .where(col("n_pairs") >= min_pairs)
    )
