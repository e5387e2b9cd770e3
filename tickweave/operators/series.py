"""Transform stored time-series points: deduplicate, roll up, fill gaps and detect outages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickweave import defaults
from tickweave.functions.clock import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    bucket_index,
    floor_timestamp,
)
from tickweave.functions.numbers import is_finite_positive
from tickweave.plans.ordered import with_bounded_window, with_previous, with_running_max
from tickweave.plans.workspace import pin

POINT_KEY = ("measurement", "symbol", "point_time")
POINT_FIELDS = ("total_quantity", "average_price")

CHART_STEPS = (60, 3_600, 86_400)

# Time range of one series that a task processes at once: 2,160 ten-second points.
BLOCK_US = 6 * HOUR_US

_COMPARISON_STATUSES = ("equal", "different", "missing", "unbacked")


def get_latest_points(write_log: DataFrame) -> DataFrame:
    """Deduplicate a write log by point key, keeping the values with the highest ``write_id``."""
    return write_log.groupBy(*POINT_KEY).agg(
        *[max_by(name, "write_id").alias(name) for name in POINT_FIELDS],
        F.max("written_at").alias("written_at"),
        count("*").alias("n_writes"),
    )


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points with a non-null symbol and a finite positive quantity and price."""
    return points.filter(
        col("symbol").isNotNull()
        & is_finite_positive("total_quantity")
        & is_finite_positive("average_price")
    )


def get_price_series(
    write_log: DataFrame, measurement: str = defaults.MEASUREMENT
) -> DataFrame:
    """Return a measurement's current, valid points, the input to all series analytics."""
    points = get_latest_points(write_log.filter(col("measurement") == measurement))
    return filter_valid_points(points).select("symbol", "point_time", *POINT_FIELDS)


def find_new_points(points: DataFrame, stored: DataFrame) -> DataFrame:
    """Return points whose key is not in ``stored``, using a null-safe anti join."""
    existing_keys = stored.select([col(name).alias(f"_{name}") for name in POINT_KEY])
    join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in POINT_KEY]
    return points.join(existing_keys, join_conditions, "anti")


def compare_points(
    stored: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile stored and recomputed points, counting each status per series and hour.

    A point is ``missing`` if it is only in ``recomputed`` and ``unbacked`` if only in ``stored``.
    ``tolerance`` is the relative difference allowed for floating-point error.
    """
    is_stored = col("is_stored")

    def is_close(name: str) -> Column:
        actual, expected = (
            F.max(when(side, col(name))) for side in (is_stored, ~is_stored)
        )
        return actual.eqNullSafe(expected) | (
            F.abs(try_divide(actual, expected) - 1) <= tolerance
        )

    status = (
        when(bool_and(is_stored), "unbacked")
        .when(~bool_or(is_stored), "missing")
        .when(is_close("total_quantity") & is_close("average_price"), "equal")
        .otherwise("different")
    )
    actual_points, expected_points = (
        points.select(*POINT_KEY, *POINT_FIELDS, lit(flag).alias("is_stored"))
        for points, flag in ((stored, True), (recomputed, False))
    )
    hour = floor_timestamp("point_time", HOUR_US).alias("hour_start")
    return (
        actual_points.unionByName(expected_points)
        .groupBy(*POINT_KEY)
        .agg(status.alias("verdict"))
        .groupBy("measurement", "symbol", hour)
        .agg(
            *[
                count_if(col("verdict") == name).alias(f"n_{name}")
                for name in _COMPARISON_STATUSES
            ]
        )
    )


def rollup_points_hourly(stored: DataFrame) -> DataFrame:
    """Roll up stored points by hour, using the unweighted mean price."""
    hour = floor_timestamp("point_time", HOUR_US).alias("point_time")
    return stored.groupBy("measurement", "symbol", hour).agg(
        lit("hourly").alias("tier"),
        F.sum("total_quantity").alias("total_quantity"),
        avg("average_price").alias("average_price"),
        F.sum("n_writes").alias("n_writes"),
        F.max("written_at").alias("written_at"),
    )


def downsample(points: DataFrame, steps: Sequence[int] = CHART_STEPS) -> DataFrame:
    """Downsample a price series to each bucket size in ``steps`` (seconds), in one shuffle."""
    bucket = floor_timestamp("point_time", col("step_seconds").cast("long") * SECOND_US)
    return (
        points.withColumn("step_seconds", explode(lit(list(steps))))
        .groupBy("step_seconds", "symbol", bucket.alias("bucket_start"))
        .agg(
            count("*").alias("n_points"),
            F.sum("total_quantity").alias("total_quantity"),
            avg("average_price").alias("average_price"),
            F.min("average_price").alias("low_price"),
            F.max("average_price").alias("high_price"),
        )
    )


def fill_gaps(
    points: DataFrame,
    step_seconds: int = defaults.WINDOW_SECONDS,
    max_age_seconds: int = 300,
) -> DataFrame:
    """Fill missing windows in a price series with zero volume and the last known price.

    Prices are forward-filled for at most ``max_age_seconds`` and never past the symbol's last
    point. Points not aligned to ``step_seconds`` are dropped.
    """
    step = step_seconds * SECOND_US
    max_age = max_age_seconds * SECOND_US
    time = unix_micros("point_time")
    aligned = points.filter(time % step == 0)
    # Ordering by negated time turns the lag into a lead.
    with_next = with_previous(aligned, ["symbol"], -time, BLOCK_US, {"next_us": time})
    fill_until = least(time + max_age, coalesce(col("next_us") - step, time))
    is_filled = col("grid_us") > time
    grid = sequence(time, fill_until, lit(step).cast("long"))
    return with_next.withColumn("grid_us", explode(grid)).select(
        "symbol",
        timestamp_micros("grid_us").alias("point_time"),
        when(is_filled, 0.0).otherwise(col("total_quantity")).alias("total_quantity"),
        "average_price",
        is_filled.alias("is_filled"),
    )


def with_returns(
    points: DataFrame, step_seconds: int = defaults.WINDOW_SECONDS
) -> DataFrame:
    """Add the one-step ``log_return``, dropping rows with no point exactly one step earlier."""
    step = step_seconds * SECOND_US
    price = col("average_price")
    return with_bounded_window(
        points,
        ["symbol"],
        unix_micros("point_time"),
        BLOCK_US,
        lambda window: {
            "log_return": log(
                price / first(price).over(window.rangeBetween(-step, -step))
            )
        },
        before=step,
    ).filter(col("log_return").isNotNull())


def compute_uptime(
    write_log: DataFrame,
    measurement: str = defaults.MEASUREMENT,
    max_gap_seconds: int = 60,
    window_seconds: int = defaults.WINDOW_SECONDS,
) -> DataFrame:
    """Sessionize points across all symbols into runs of the summary job.

    A gap longer than ``max_gap_seconds`` starts a new run. ``max_lag_ms`` is the longest delay from
    a window's end to its first write, and ``outage_ms`` is the time since the previous run.
    """
    max_gap = max_gap_seconds * SECOND_US
    lag = (
        F.min(unix_micros("written_at")) - col("point_us") - window_seconds * SECOND_US
    )
    # Times in one bucket are less than max_gap apart, so a bucket never spans two runs.
    buckets = pin(
        write_log.filter(col("measurement") == measurement)
        .withColumn("point_us", unix_micros("point_time"))
        .groupBy("symbol", "point_us")
        .agg(lag.alias("lag_us"))
        .groupBy(bucket_index("point_us", max_gap).alias("slot"))
        .agg(
            F.min("point_us").alias("first_us"),
            F.max("point_us").alias("last_us"),
            count("*").alias("n_points"),
            F.max("lag_us").alias("lag_us"),
        )
    )
    first_us = col("first_us")
    buckets = with_previous(
        buckets, [], first_us, DAY_US, {"previous_us": col("last_us")}
    )
    gap = first_us - col("previous_us")
    run_start = when(gap.isNull() | (gap > max_gap), first_us)
    return (
        with_running_max(
            buckets, [], first_us, DAY_US, {"run_us": run_start}, include_own=True
        )
        .groupBy(timestamp_micros("run_us").alias("run_start"))
        .agg(
            timestamp_micros(F.max("last_us")).alias("run_end"),
            F.sum("n_points").alias("n_points"),
            bucket_index(F.max("lag_us"), 1_000).alias("max_lag_ms"),
            bucket_index(min_by(gap, first_us), 1_000).alias("outage_ms"),
        )
    )
