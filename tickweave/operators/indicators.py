"""Technical indicators and alerts computed over each symbol's price series."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    least,
    lit,
    max_by,
    min_by,
    stddev_pop,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickweave.functions.clock import HOUR_US, SECOND_US, bucket_index
from tickweave.operators.series import BLOCK_US
from tickweave.plans.ordered import with_bounded_window, with_running_max

_HOURS_PER_BLOCK = 1_024


def compute_bollinger_bands(
    points: DataFrame, seconds: int = 300, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving mean price over ``seconds``, plus and minus ``deviations`` standard deviations."""
    lookback_us = seconds * SECOND_US - 1

    def build_moving_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-lookback_us, 0)
        return {
            "n_points": count("*").over(frame),
            "moving_mean": avg("average_price").over(frame),
            "half_width": deviations * stddev_pop("average_price").over(frame),
            "moving_quantity": F.sum("total_quantity").over(frame),
        }

    time_us = unix_micros("point_time")
    return with_bounded_window(
        points, ["symbol"], time_us, BLOCK_US, build_moving_stats, before=lookback_us
    ).select(
        "symbol",
        "point_time",
        "n_points",
        "moving_mean",
        (col("moving_mean") - col("half_width")).alias("lower_band"),
        (col("moving_mean") + col("half_width")).alias("upper_band"),
        "moving_quantity",
    )


def detect_volume_spikes(
    points: DataFrame,
    history_seconds: int = 600,
    min_history: int = 10,
    factor: float = 5.0,
) -> DataFrame:
    """Return points whose volume exceeds ``factor`` times the mean over the preceding window."""
    lookback_us = history_seconds * SECOND_US

    def build_baseline_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-lookback_us, -1)
        return {
            "n_history": count("*").over(frame),
            "baseline": avg("total_quantity").over(frame),
        }

    volumes = points.select("symbol", "point_time", "total_quantity")
    time_us = unix_micros("point_time")
    return with_bounded_window(
        volumes, ["symbol"], time_us, BLOCK_US, build_baseline_stats, before=lookback_us
    ).filter(
        (col("n_history") >= min_history)
        & (col("total_quantity") > factor * col("baseline"))
    )


def compute_trailing_ticker(points: DataFrame, hours: int = 24) -> DataFrame:
    """Compute OHLC prices and volume over the trailing ``hours`` at the end of each non-empty hour."""
    hour = bucket_index(unix_micros("point_time"), HOUR_US).alias("hour")
    hourly = points.groupBy("symbol", hour).agg(
        min_by("average_price", "point_time").alias("open_price"),
        F.max("average_price").alias("high_price"),
        F.min("average_price").alias("low_price"),
        max_by("average_price", "point_time").alias("last_price"),
        F.sum("total_quantity").alias("total_quantity"),
        count("*").alias("n_points"),
    )

    def build_trailing_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - hours, 0)
        return {
            "open_price": first("open_price").over(frame),
            "high_price": F.max("high_price").over(frame),
            "low_price": F.min("low_price").over(frame),
            "total_quantity": F.sum("total_quantity").over(frame),
            "n_points": F.sum("n_points").over(frame),
        }

    return (
        with_bounded_window(
            hourly,
            ["symbol"],
            col("hour"),
            _HOURS_PER_BLOCK,
            build_trailing_stats,
            hours - 1,
        )
        .withColumn("hour", timestamp_micros((col("hour") + 1) * HOUR_US))
        .withColumnRenamed("hour", "as_of")
    )


def compute_max_drawdown(points: DataFrame, block_us: int = BLOCK_US) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time it first recovered to the prior peak.

    Points are grouped into drawdown periods, each from one point at the running peak up to and
    including the next. A period includes its recovery point, so the points are read only once.
    """
    time_us = col("point_us")
    price = col("average_price")
    prices = points.select("symbol", unix_micros("point_time").alias("point_us"), price)
    # The max of each struct is the peak price, with ties broken by earliest or latest time.
    peak_structs = {
        "first_touch": struct(price.alias("price"), (-time_us).alias("negated_us")),
        "last_touch": struct(price.alias("price"), time_us.alias("at_us")),
    }
    with_peaks = with_running_max(
        prices, ["symbol"], time_us, block_us, peak_structs
    ).withColumns(
        {name: coalesce(name, current) for name, current in peak_structs.items()}
    )
    peak_price = col("last_touch.price")
    drawdown_start = col("last_touch.at_us")
    trough = struct(
        least(price / peak_price, lit(1.0)).alias("share_of_peak"),
        timestamp_micros(time_us).alias("trough_time"),
        price.alias("trough_price"),
        timestamp_micros(-col("first_touch.negated_us")).alias("peak_time"),
        peak_price.alias("peak_price"),
    )
    recovery_time = when(
        (time_us > drawdown_start) & (price >= peak_price), timestamp_micros(time_us)
    )
    output_fields = ("peak_time", "peak_price", "trough_time", "trough_price")
    return (
        with_peaks.groupBy(drawdown_start, "symbol")
        .agg(F.min(trough).alias("trough"), F.min(recovery_time).alias("recovery"))
        .groupBy("symbol")
        .agg(
            F.min("trough").alias("worst"),
            min_by("recovery", "trough").alias("recovered_time"),
        )
        .select(
            "symbol", *[f"worst.{name}" for name in output_fields], "recovered_time"
        )
    )
