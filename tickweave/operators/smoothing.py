"""Exponential moving averages (EMAs) over full histories, computed in parallel weekly blocks.

The recurrence ``mean = (1 - decay) * value + decay * mean`` is linear, so a block of n values
maps its initial mean to ``decay**n * mean + contribution``. A prefix scan over these one-row
summaries gives each block its exact initial mean, so blocks can then be processed independently.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    timestamp_micros,
    unix_micros,
)

from tickweave.functions.clock import DAY_US, bucket_index

BLOCK_US = 7 * DAY_US


class SeriesStats(NamedTuple):
    """Summary statistics of a symbol's full series, used to seed the EMA."""

    n_values: int
    first_value: float
    total: float


class SeriesBlock(NamedTuple):
    """A contiguous block of one symbol's series, sorted by time.

    ``seed`` is the EMA before the symbol's first value. ``means`` has one row per decay, holding
    the block's initial EMA followed by the EMA after each value.
    """

    point_us: np.ndarray
    values: np.ndarray
    seed: float
    means: np.ndarray


def apply_with_ema(
    series: DataFrame,
    decays: Sequence[float],
    seed: Callable[[SeriesStats], float | None],
    function: Callable[[SeriesBlock], Mapping[str, np.ndarray]],
    schema: str,
    block_us: int = BLOCK_US,
) -> DataFrame:
    """Compute EMAs over ``series`` and apply ``function`` to each block.

    ``series`` must have ``symbol``, ``point_us`` and ``value`` columns. ``function`` returns the
    columns in ``schema``, and ``symbol`` is prepended to them. ``seed`` returns a symbol's initial
    EMA, or ``None`` to skip the symbol.
    """
    factors = np.array(decays)

    def compute_initial_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("block")
        sizes = summaries["n_values"].to_numpy()
        totals = summaries["total"].to_numpy()
        seed_ema = seed(
            SeriesStats(sizes.sum(), summaries["first_value"][0].as_py(), totals.sum())
        )
        if seed_ema is None:
            return pa.table({})
        emas = [np.full(len(factors), seed_ema)]
        for size, contribution in zip(
            sizes[:-1], summaries["contribution"].to_pylist()
        ):
            emas.append(factors**size * emas[-1] + contribution)
        keys = {name: summaries[name] for name in ("symbol", "block")}
        return pa.table({**keys, "seed": np.full(len(emas), seed_ema), "entry": emas})

    def smooth_block(rows: pa.Table, state_table: pa.Table) -> pa.Table:
        if not state_table.num_rows:
            return pa.table({})
        (state,) = state_table.to_pylist()
        rows = rows.select(["point_us", "value"]).sort_by("point_us")
        times, values = (column.to_numpy() for column in rows.columns)
        means = [
            pd.Series(np.append(ema, values))
            .ewm(alpha=1 - decay, adjust=False)
            .mean()
            .to_numpy()
            for ema, decay in zip(state["entry"], factors)
        ]
        result = pa.table(
            function(SeriesBlock(times, values, state["seed"], np.array(means)))
        )
        return result.add_column(
            0, "symbol", pa.repeat(state_table["symbol"][0], result.num_rows)
        )

    # Repartition up front so that the summary and smoothing steps share one shuffle.
    block_index = bucket_index("point_us", block_us)
    partitioned = series.withColumn("block", block_index).repartition("symbol", "block")
    states = (
        _summarize_blocks(partitioned, decays)
        .groupBy("symbol")
        .applyInArrow(
            compute_initial_states,
            "symbol string, block bigint, seed double, entry array<double>",
        )
    )
    blocks = partitioned.groupBy("symbol", "block").cogroup(
        states.groupBy("symbol", "block")
    )
    return blocks.applyInArrow(smooth_block, f"symbol string, {schema}")


def _summarize_blocks(series: DataFrame, decays: Sequence[float]) -> DataFrame:
    """Compute each block's EMA ``contribution`` per decay and its partial ``SeriesStats``."""
    newest_first = Window.partitionBy("symbol", "block").orderBy(desc("point_us"))
    contributions = [
        F.sum((1 - d) * F.pow(lit(d), "age") * col("value")) for d in decays
    ]
    return (
        series.withColumn("age", row_number().over(newest_first) - 1)
        .groupBy("symbol", "block")
        .agg(
            count("*").alias("n_values"),
            min_by("value", "point_us").alias("first_value"),
            F.sum("value").alias("total"),
            array(*contributions).alias("contribution"),
        )
    )


def compute_price_ema(
    points: DataFrame, spans: Sequence[int] = (12, 26), block_us: int = BLOCK_US
) -> DataFrame:
    """Compute the price EMA ``ema_<span>`` at each point, with ``alpha = 2 / (span + 1)``."""
    names = [f"ema_{span}" for span in spans]
    series = points.select(
        "symbol",
        unix_micros("point_time").alias("point_us"),
        col("average_price").alias("value"),
    )
    smoothed = apply_with_ema(
        series,
        decays=[(span - 1) / (span + 1) for span in spans],
        seed=lambda stats: stats.first_value,
        function=lambda block: {
            "point_us": block.point_us,
            **dict(zip(names, block.means[:, 1:])),
        },
        schema=", ".join(["point_us bigint", *[f"{name} double" for name in names]]),
        block_us=block_us,
    )
    return smoothed.select(
        "symbol", timestamp_micros("point_us").alias("point_time"), *names
    )
