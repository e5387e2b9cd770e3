"""Streaming alerts for price jumps and inactive symbols."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, timestamp_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickweave import defaults
from tickweave.functions.clock import DAY_MS, MINUTE_MS, bucket_index, utc_date
from tickweave.operators.summary import flatten_summary, summarize
from tickweave.plans.ordered import with_previous
from tickweave.sources.appended import BatchTable, UpsertTable, ParquetTable
from tickweave.streaming.runner import Run, cached, start_foreach_batch
from tickweave.streaming.windows import parse_valid_trades, watermark_valid_trades

_WINDOW_SCHEMA = "symbol string, window_start_ms bigint, average_price double"
_JUMP_SCHEMA = f"{_WINDOW_SCHEMA}, previous_start_ms bigint, previous_price double"
_INACTIVITY_SCHEMA = "symbol string, last_trade_ms bigint, resumed_ms bigint"
_INACTIVITY_STATE_SCHEMA = (
    "silent_since bigint, firsts array<bigint>, lasts array<bigint>"
)
_LAST_PANDAS_MS = pd.Timestamp.max.value // 1_000_000


class PriceJumps:
    """Alerts on large changes in a symbol's average price between consecutive finalized windows.

    Spark does not support ``applyInPandasWithState`` after an aggregation, so each micro-batch
    saves the latest finalized window per symbol to a small table for the next batch to read.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float = 0.003):
        self.threshold = threshold
        self.alerts = BatchTable(ParquetTable(spark, f"{path}/alerts", _JUMP_SCHEMA))
        self.last_windows = BatchTable(
            ParquetTable(spark, f"{path}/last_windows", _WINDOW_SCHEMA)
        )

    def start(
        self,
        records: DataFrame,
        run: Run,
        window: str = defaults.WINDOW,
        delay: str = defaults.DELAY,
    ) -> StreamingQuery:
        """Start detecting price jumps in a stream of topic records."""
        finalized = flatten_summary(
            summarize(watermark_valid_trades(records, delay), window), ["average_price"]
        )
        return start_foreach_batch(finalized, self._compare, run)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.alerts.table.read()

    def _compare(self, finalized: DataFrame, batch_id: int) -> None:
        with cached(finalized):
            windows = self.last_windows.read_batch(batch_id - 1).unionByName(finalized)
            self.alerts.write(self._jumps(windows), batch_id)
            latest = F.max(struct("window_start_ms", "average_price")).alias("newest")
            last_windows = (
                windows.groupBy("symbol").agg(latest).select("symbol", "newest.*")
            )
            self.last_windows.write(last_windows, batch_id)

    def _jumps(self, windows: DataFrame) -> DataFrame:
        start = col("window_start_ms")
        price = col("average_price")
        lag_columns = {"previous_start_ms": start, "previous_price": price}
        return with_previous(windows, ["symbol"], start, DAY_MS, lag_columns).where(
            F.abs(price - col("previous_price"))
            > self.threshold * col("previous_price")
        )


class Silences:
    """Writes one row per period in which a symbol has no trades for more than ``silence_ms``.

    The row is inserted with a null ``resumed_ms`` as soon as the watermark confirms the gap, and
    is updated when trading resumes.
    """

    def __init__(self, spark: SparkSession, path: str, silence_ms: int = MINUTE_MS):
        self.silence_ms = silence_ms
        by_date = ParquetTable(
            spark, path, f"{_INACTIVITY_SCHEMA}, date date", ["date"]
        )
        self.table = UpsertTable(by_date, ["symbol", "last_trade_ms"])

    def start(
        self, records: DataFrame, run: Run, delay: str = defaults.DELAY
    ) -> StreamingQuery:
        """Start detecting inactive symbols in a stream of topic records."""
        bucket = bucket_index("event_time", self.silence_ms).alias("slot")
        spans = (
            parse_valid_trades(records)
            .select("symbol", bucket, "event_time")
            .mapInArrow(
                _reduce_to_slot_bounds, "symbol string, first_ms bigint, last_ms bigint"
            )
        )
        by_symbol = _with_watermark(spans, delay).groupBy("symbol")
        updates = by_symbol.applyInPandasWithState(
            partial(_update_inactivity_state, silence_ms=self.silence_ms),
            _INACTIVITY_SCHEMA,
            _INACTIVITY_STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        alerts = updates.withColumn("date", utc_date("last_trade_ms"))
        return start_foreach_batch(
            alerts, lambda df, _: self.table.upsert(df), run, "update"
        )

    def read(self) -> DataFrame:
        """Return all inactivity periods, both ongoing and ended."""
        return self.table.read().drop("date")


def _with_watermark(spans: DataFrame, delay: str) -> DataFrame:
    """Add a watermark, shifted forward by 1 ms because Spark treats event time 0 as late."""
    event_timestamp = timestamp_millis(col("last_ms") + 1)
    df = spans.withColumn("clock", event_timestamp).withWatermark("clock", delay)
    # Cap the column to the pandas timestamp range. The watermark still uses the uncapped value.
    capped = least("clock", timestamp_millis(lit(_LAST_PANDAS_MS)))
    return df.withColumn("clock", capped).withMetadata(
        "clock", df.schema["clock"].metadata
    )


def _reduce_to_slot_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce trades to the min and max event time per symbol and time bucket before the shuffle.

    No alerts are lost, because a gap within one bucket cannot exceed the inactivity threshold.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by(["symbol", "slot"], use_threads=False)
        bounds = grouped.aggregate([("event_time", "min"), ("event_time", "max")])
        spans = bounds.select(["symbol", "event_time_min", "event_time_max"])
        yield from spans.rename_columns(["symbol", "first_ms", "last_ms"]).to_batches()


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, silence_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge trading spans that overlap or are at most ``silence_ms`` apart."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] - ends[:-1] > silence_ms
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def _update_inactivity_state(
    key: tuple[str],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    silence_ms: int,
) -> Iterator[pd.DataFrame]:
    """Update one symbol's state and emit its new or ended inactivity periods.

    The state holds the start of any ongoing inactivity period and the spans not yet finalized.
    """
    inactive_since, starts, ends = state.get if state.exists else (None, [], [])
    starts = np.array(starts, dtype=np.int64)
    ends = np.array(ends, dtype=np.int64)
    if not state.hasTimedOut:
        for batch in batches:
            starts, ends = _merge_spans(
                np.append(starts, batch["first_ms"]),
                np.append(ends, batch["last_ms"]),
                silence_ms,
            )

    watermark = state.getCurrentWatermarkMs() - 1
    resume_times = {}
    n_finalized = 0
    timeout_ms = None
    for start, end in zip(starts.tolist(), ends.tolist()):
        if inactive_since is not None:
            if watermark < start:
                timeout_ms = start
                break
            resume_times[inactive_since], inactive_since = start, None
        if watermark <= end + silence_ms:
            timeout_ms = end + silence_ms + 1
            break
        inactive_since, resume_times[end] = end, None
        n_finalized += 1

    state.update(
        (inactive_since, starts[n_finalized:].tolist(), ends[n_finalized:].tolist())
    )
    if timeout_ms is not None:
        state.setTimeoutTimestamp(timeout_ms)
    if resume_times:
        updates = {
            "last_trade_ms": list(resume_times),
            "resumed_ms": list(resume_times.values()),
        }
        yield pd.DataFrame(updates, dtype="Int64").assign(symbol=key[0])
