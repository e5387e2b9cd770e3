"""Reconstruct from a retained topic which trades the streaming summary dropped as late.

A micro-batch contains the records appended during one trigger interval. Its watermark is the
maximum event time of all earlier batches minus the delay. Spark drops a record if its window ends
at or before the previous batch's watermark.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    unix_millis,
    when,
)

from tickweave import defaults
from tickweave.functions.clock import DAY_MS, SECOND_MS, bucket_index, floor_to
from tickweave.operators.decode import decode_trades
from tickweave.operators.summary import SUMMARY_INPUT_COLUMNS
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin
from tickweave.schemas import RECORD_POSITION

CANDIDATE_DELAYS = (0, 5, 15, 30, 60, 300, 900)


@dataclass(frozen=True)
class StreamTiming:
    """Window duration, watermark delay and trigger interval of the streaming summary."""

    window_ms: int = defaults.WINDOW_SECONDS * SECOND_MS
    delay_ms: int = defaults.DELAY_SECONDS * SECOND_MS
    trigger_ms: int = defaults.TRIGGER_SECONDS * SECOND_MS


def _decode_arrivals(
    records: DataFrame, timing: StreamTiming, columns: Sequence[str]
) -> DataFrame:
    """Decode records and add their trigger time, validated event time and window start."""
    event_ms = unix_millis("event_timestamp")
    return decode_trades(
        records, columns, keep=[*RECORD_POSITION, "appended_at"]
    ).withColumns(
        {
            "trigger_ms": floor_to(unix_millis("appended_at"), timing.trigger_ms),
            "event_ms": event_ms,
            "window_start_ms": floor_to(event_ms, timing.window_ms),
        }
    )


def _count_arrivals(arrivals: DataFrame, *keys: str) -> DataFrame:
    """Count arrivals per trigger, window and ``keys``, materialized so the JSON is parsed once."""
    return pin(
        arrivals.groupBy("trigger_ms", "window_start_ms", *keys).agg(
            count("*").alias("n_records"), F.max("event_ms").alias("event_ms")
        )
    )


def _with_max_event_times(arrivals: DataFrame) -> DataFrame:
    """Add the maximum event time before each row's trigger, and before the previous trigger.

    Triggers are partitioned by day, and both running maxima are carried over to the next day.
    """
    intraday_window = Window.partitionBy("day").orderBy("trigger_ms")
    daily_window = Window.orderBy("day")

    def running_max_ms(window: WindowSpec, offset: int) -> Column:
        return F.max("newest_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -offset)
        )

    triggers = (
        arrivals.groupBy("trigger_ms")
        .agg(F.max("event_ms").alias("newest_ms"))
        .withColumn("day", coalesce(bucket_index("trigger_ms", DAY_MS), lit(0)))
        .withColumns(
            {
                "one_back": running_max_ms(intraday_window, 1),
                "two_back": running_max_ms(intraday_window, 2),
            }
        )
        .withColumn("opens_day", row_number().over(intraday_window) == 1)
    )
    previous_max_ms = greatest(
        lag("one_back").over(daily_window), running_max_ms(daily_window, 2)
    )
    daily_carryover = (
        triggers.groupBy("day")
        .agg(F.max("newest_ms").alias("newest_ms"), F.max("one_back").alias("one_back"))
        .select(
            "day",
            running_max_ms(daily_window, 1).alias("at_midnight"),
            previous_max_ms.alias("last_clock"),
        )
    )
    carryover_ms = when(col("opens_day"), col("last_clock")).otherwise(
        col("at_midnight")
    )
    max_event_times = triggers.join(daily_carryover, "day").select(
        "trigger_ms",
        greatest("one_back", "at_midnight").alias("clock_ms"),
        greatest("two_back", carryover_ms).alias("previous_clock_ms"),
    )
    return lookup_join(arrivals, max_event_times, ["trigger_ms"])


def _lateness_ms(timing: StreamTiming) -> Column:
    """Return a row's lateness past its window end; any watermark delay up to this value drops it."""
    return col("previous_clock_ms") - (col("window_start_ms") + timing.window_ms)


def compute_watermark_progress(
    records: DataFrame, timing: StreamTiming = StreamTiming()
) -> DataFrame:
    """Compute the watermark, record count and late record count for each non-empty trigger."""
    counts = _count_arrivals(_decode_arrivals(records, timing, ["event_time"]))
    n_late = when(_lateness_ms(timing) >= timing.delay_ms, col("n_records")).otherwise(
        0
    )
    return (
        _with_max_event_times(counts)
        .groupBy(
            "trigger_ms", (col("clock_ms") - timing.delay_ms).alias("watermark_ms")
        )
        .agg(F.sum("n_records").alias("n_records"), F.sum(n_late).alias("n_late"))
    )


def compute_losses_by_delay(
    records: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    timing: StreamTiming = StreamTiming(),
) -> DataFrame:
    """Count dropped records and affected windows for each candidate watermark delay in seconds."""
    arrivals = _decode_arrivals(records, timing, ["event_time", "symbol"])
    lateness_ms = _lateness_ms(timing)
    windows = (
        _with_max_event_times(_count_arrivals(arrivals, "symbol"))
        .filter(col("window_start_ms").isNotNull())
        .groupBy("symbol", "window_start_ms")
        .agg(
            F.sum("n_records").alias("n_records"),
            array(
                *[
                    F.sum(when(lateness_ms >= delay * SECOND_MS, col("n_records")))
                    for delay in delays
                ]
            ).alias("n_late"),
        )
    )

    def build_loss_stats(index: int, delay: int) -> Column:
        n_late = coalesce(F.sum(col("n_late")[index]), lit(0))
        return struct(
            lit(delay).alias("delay_seconds"),
            n_late.alias("n_late"),
            count(col("n_late")[index]).alias("n_windows"),
            try_divide(n_late, F.sum("n_records")).alias("late_share"),
        )

    report = array(
        *[build_loss_stats(index, delay) for index, delay in enumerate(delays)]
    )
    return windows.agg(report.alias("report")).select(inline("report"))


def mark_late(records: DataFrame, timing: StreamTiming = StreamTiming()) -> DataFrame:
    """Decode the records that belong to a window and add an ``is_late`` flag."""
    columns = (*SUMMARY_INPUT_COLUMNS, "agg_trade_id")
    arrivals = pin(_decode_arrivals(records, timing, columns).drop("event_timestamp"))
    return (
        _with_max_event_times(arrivals)
        .filter(col("window_start_ms").isNotNull())
        .select(
            *RECORD_POSITION,
            "appended_at",
            *columns,
            "window_start_ms",
            (_lateness_ms(timing) >= timing.delay_ms).eqNullSafe(True).alias("is_late"),
        )
    )


def recompute_late_windows(marked_trades: DataFrame) -> DataFrame:
    """Recompute the summaries of windows with late data, using both late and on-time records."""
    return (
        marked_trades.groupBy("symbol", "window_start_ms")
        .agg(
            count_if("is_late").alias("n_late"),
            count_if(~col("is_late")).alias("n_on_time"),
            F.sum("quantity").alias("total_quantity"),
            avg("price").alias("average_price"),
        )
        .filter(col("n_late") > 0)
    )
