"""The exchange-to-dashboard pipeline: file ingestion, relay, summary and time series storage."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickweave import defaults
from tickweave.operators.relay import encode_records, get_relayed_frames
from tickweave.operators.summary import misdated_records, summarize_records, to_points
from tickweave.sources.feed import read_frame_files
from tickweave.sources.topic import Topic
from tickweave.streaming.batch_log import observe_row_count
from tickweave.streaming.runner import Run, start_parquet_append


class PointSink(Protocol):
    """A sink for finalized points: a ``SeriesStore``, a ``SeriesDatabase`` or a custom writer."""

    def write(self, points: DataFrame) -> None:
        """Upsert a DataFrame of points."""

    def writer(self, points: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an idempotent stream writer, so replayed batches create no duplicate points."""


@dataclass(frozen=True)
class SummaryOptions:
    """Options for the summary query. See ``summarize_records`` for the duration settings."""

    window: str = defaults.WINDOW
    delay: str = defaults.DELAY
    measurement: str = defaults.MEASUREMENT
    max_lead_seconds: int | None = None


def start_file_ingestion(
    spark: SparkSession, folder: str, table: str, run: Run
) -> StreamingQuery:
    """Append every line of the files that land in ``folder`` to a raw table, exactly once."""
    return start_parquet_append(read_frame_files(spark, folder), table, run)


def start_relay(
    frames: DataFrame, subscriptions: DataFrame, topic: Topic, run: Run
) -> StreamingQuery:
    """Publish the subscribed trade frames, keyed by symbol."""
    records = encode_records(get_relayed_frames(frames, subscriptions), topic.name)
    return run.start(frames.sparkSession, topic.writer(records))


def start_summary(
    records: DataFrame,
    sink: PointSink,
    run: Run,
    options: SummaryOptions = SummaryOptions(),
) -> StreamingQuery:
    """Write exactly one point per symbol and window after the watermark passes the window end.

    Out-of-order trades are included if their window is still open, and dropped otherwise.
    Input and output row counts are reported as observed metrics for ``BatchLog``.
    """
    # Spark does not push column pruning below observe(), so select the required columns first.
    input_columns = (
        ["value"] if options.max_lead_seconds is None else ["value", "appended_at"]
    )
    summary = summarize_records(
        observe_row_count(records.select(input_columns), "n_records"),
        options.window,
        options.delay,
        max_lead_seconds=options.max_lead_seconds,
    )
    points = observe_row_count(to_points(summary, options.measurement), "n_points")
    return run.start(records.sparkSession, sink.writer(points, run.checkpoint))


def start_quarantine(
    records: DataFrame, table: str, run: Run, max_lead_seconds: int
) -> StreamingQuery:
    """Append records rejected by the summary's ``max_lead_seconds`` to a table, exactly once."""
    return start_parquet_append(misdated_records(records, max_lead_seconds), table, run)


def start_relay_and_summary(
    frames: DataFrame,
    subscriptions: DataFrame,
    topic: Topic,
    sink: PointSink,
    run: Run,
    options: SummaryOptions = SummaryOptions(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the relay and the summary that consumes its topic, each with its own checkpoint.

    In an ``availableNow`` run, the relay finishes first so the summary reads all of its output.
    """
    relay = start_relay(frames, subscriptions, topic, run.stage("relay"))
    try:
        if run.trigger is None:
            relay.awaitTermination()
        records = topic.stream(frames.sparkSession)
        summary = start_summary(records, sink, run.stage("summary"), options)
    except BaseException:
        relay.stop()
        raise
    return relay, summary
