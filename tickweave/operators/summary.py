"""Aggregate volume and mean price per symbol and event-time window, in batch or streaming."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    map_from_arrays,
    unix_millis,
)

from tickweave import defaults
from tickweave.operators.decode import decode_trades
from tickweave.operators.series import POINT_FIELDS

# The only wire fields that a summary depends on.
SUMMARY_INPUT_COLUMNS = ("event_time", "symbol", "price", "quantity")


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for trade count, total volume and unweighted mean price."""
    return [
        count("*").alias("n_trades"),
        F.sum("quantity").alias("total_quantity"),
        avg("price").alias("average_price"),
    ]


def summarize(
    trades: DataFrame, window: str = defaults.WINDOW, slide: str | None = None
) -> DataFrame:
    """Compute trade count, volume and mean price per ``symbol`` and ``window``.

    Windows are epoch-aligned and half-open. Trades with a null ``event_timestamp`` are dropped.
    Partial aggregation runs before the single shuffle, so a hot symbol does not cause skew.
    """
    windows = F.window("event_timestamp", window, slide)
    return trades.groupBy("symbol", windows).agg(*summary_aggregates())


def is_future_dated(max_lead_seconds: int) -> Column:
    """Return whether the event time is more than ``max_lead_seconds`` after ``appended_at``.

    Fall back to the current timestamp when ``appended_at`` is null.
    """
    arrival_time = coalesce("appended_at", current_timestamp())
    return col("event_timestamp") > arrival_time + timedelta(seconds=max_lead_seconds)


def misdated_records(records: DataFrame, max_lead_seconds: int) -> DataFrame:
    """Return the original records that ``summarize_records`` excludes as future-dated."""
    decoded = decode_trades(records, ["event_time"], keep=records.columns)
    return decoded.filter(is_future_dated(max_lead_seconds)).select(records.columns)


def summarize_records(
    records: DataFrame,
    window: str = defaults.WINDOW,
    delay: str = defaults.DELAY,
    slide: str | None = None,
    max_lead_seconds: int | None = None,
) -> DataFrame:
    """Decode topic records and aggregate them by symbol and window.

    In streaming mode, a global watermark trails the maximum event time by ``delay``, and a window
    is final once it ends at or before the watermark. A single far-future event time therefore makes
    all subsequent trades late, unless ``max_lead_seconds`` filters it out. In batch mode, ``delay``
    has no effect.
    """
    if max_lead_seconds is None:
        trades = decode_trades(records, SUMMARY_INPUT_COLUMNS)
    else:
        trades = decode_trades(records, SUMMARY_INPUT_COLUMNS, keep=["appended_at"])
        trades = trades.filter(~is_future_dated(max_lead_seconds))
    return summarize(trades.withWatermark("event_timestamp", delay), window, slide)


def flatten_summary(
    summary: DataFrame, fields: Sequence[str] = POINT_FIELDS
) -> DataFrame:
    """Flatten a summary to ``symbol``, ``window_start_ms`` and the given ``fields``."""
    return summary.select(
        "symbol", unix_millis("window.start").alias("window_start_ms"), *fields
    )


def to_points(summary: DataFrame, measurement: str = defaults.MEASUREMENT) -> DataFrame:
    """Convert a summary to time-series points, using the window start as the timestamp."""
    return summary.select(
        lit(measurement).alias("measurement"),
        "symbol",
        col("window.start").alias("point_time"),
        *POINT_FIELDS,
    )


def to_tagged_points(
    points: DataFrame,
    tags: Sequence[str] = ("symbol",),
    fields: Sequence[str] = POINT_FIELDS,
) -> DataFrame:
    """Convert points to the time-series database schema: measurement, tags, fields and time."""

    def to_map(columns: Sequence[str], value_type: str):
        values = array(*[col(name).cast(value_type) for name in columns])
        return map_from_arrays(lit(list(columns)), values)

    return points.select(
        "measurement",
        to_map(tags, "string").alias("tags"),
        to_map(fields, "double").alias("fields"),
        col("point_time").alias("time"),
    )
