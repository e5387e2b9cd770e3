"""Batch and streaming jobs that compute volume and average price per symbol in 10s windows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, unix_millis

from tickweave import defaults, schemas
from tickweave.jobs import sql
from tickweave.jobs.common import (
    drain,
    resolve_output_folder,
    read_records,
    stage_deliveries,
)
from tickweave.operators.decode import decode_trades
from tickweave.operators.series import POINT_FIELDS, POINT_KEY
from tickweave.operators.summary import flatten_summary, summarize_records
from tickweave.sources.appended import BatchTable, ParquetTable
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.tables import read_table, stream_table, write_table
from tickweave.sources.topic import FolderTopic
from tickweave.streaming.batch_log import BatchLog
from tickweave.streaming.core import (
    SummaryOptions,
    start_relay_and_summary,
    start_quarantine,
    start_summary,
)
from tickweave.streaming.recovery import (
    read_open_windows,
    simulate_lost_acknowledgement,
)
from tickweave.streaming.replay import DeliveryReplay


def _read_stored_windows(store: SeriesStore) -> DataFrame:
    """Read all writes to the store without deduplicating, so duplicate windows stay visible."""
    window_start_ms = unix_millis("point_time").alias("window_start_ms")
    return store.writes().select("symbol", window_start_ms, *POINT_FIELDS)


TRADE_SUMMARY_SQL = f"WITH {sql.RECORDS} {sql.summary('records')}"


def trade_summary(
    spark: SparkSession, data_dir: str, window: str = defaults.WINDOW
) -> DataFrame:
    """Compute volume and average price per symbol and window over the whole retained topic.

    Unlike the streaming job, this includes late trades and the latest windows, so it is the source
    of truth for backfills. The average is unweighted, and resent trades are not deduplicated.
    """
    return flatten_summary(summarize_records(read_records(spark, data_dir), window))


TOPIC_TO_SERIES_SQL = f"""
WITH {sql.RECORDS}
SELECT 'trades_summary' AS measurement, symbol, epoch_ms(window_start_ms) AS point_time,
       total_quantity, average_price
FROM ({sql.summary("records", final_only=True)})"""


def topic_to_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = defaults.WINDOW,
    delay: str = defaults.DELAY,
) -> DataFrame:
    """Stream the topic backlog into the series store and return the finalized points.

    The backlog is processed as one micro-batch, so no records are late. The latest windows remain
    open in the checkpoint. Writes the points to ``series`` and the batch log to ``batches``.
    """
    output = resolve_output_folder(spark, output)
    store = SeriesStore(spark, f"{output}/series")
    records = stream_table(spark, data_dir, "topic_records")
    query = start_summary(records, store, drain(output), SummaryOptions(window, delay))
    BatchLog(spark, f"{output}/batches").follow(query)
    return store.writes().select(*POINT_KEY, *POINT_FIELDS)


def replay_summary(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[SeriesStore, BatchLog]:
    """Run the summary stream with one micro-batch per delivery, plus a final empty batch."""
    store = SeriesStore(spark, f"{output}/series")
    batch_log = BatchLog(spark, f"{output}/batches")
    stage_deliveries(spark, data_dir, output, ["value"]).play(
        lambda records, run: start_summary(records, store, run),
        drain(output),
        closing_batch=True,
        log=batch_log,
    )
    return store, batch_log


TOPIC_TO_SERIES_LATE_DATA_SQL = (
    f"WITH {sql.DELIVERIES} {sql.summary('timely', final_only=True)}"
)


def topic_to_series_late_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the topic one delivery at a time, dropping trades whose window has closed.

    The result matches what the live job would have written. Out-of-order trades are included while
    their window is open, and stored points are never updated.
    """
    store, _ = replay_summary(spark, data_dir, resolve_output_folder(spark, output))
    return _read_stored_windows(store)


BATCH_ROW_COUNT_SQL = f"""
WITH {sql.DELIVERIES}
SELECT batch_no, n_records, greatest(watermark_ms, 0) AS watermark_ms,
       (SELECT count(DISTINCT (symbol, window_start_ms)) FROM timely
        WHERE window_start_ms + 10000 > coalesce(previous_watermark_ms, 0)
          AND window_start_ms + 10000 <= batches.watermark_ms) AS n_points
FROM batches"""


def batch_row_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the records read, the watermark and the points written in each micro-batch.

    The metrics are reported by Spark during a replay with one batch per delivery and a final empty
    batch. A watermark of 0 means that no watermark had been set yet.
    """
    _, batch_log = replay_summary(spark, data_dir, resolve_output_folder(spark, output))
    return batch_log.read().select("batch_no", "n_records", "watermark_ms", "n_points")


TWO_RUNS = f"""{sql.RECORDS},
first_run AS (SELECT max(event_ms) - 15000 AS watermark_ms FROM records WHERE delivery_no < 3),
timely AS (
    SELECT * FROM records
    WHERE delivery_no < 3 OR window_start_ms + 10000 > coalesce((FROM first_run), 0))"""

TOPIC_TO_SERIES_RESTART_SQL = (
    f"WITH {TWO_RUNS} {sql.summary('timely', final_only=True)}"
)


def summarize_in_two_runs(
    spark: SparkSession, data_dir: str, output: str, resume_at: int
) -> tuple[SeriesStore, datetime]:
    """Process the deliveries before ``resume_at``, stop, then resume with the rest.

    Returns the store and the time at which the first run stopped.
    """
    store = SeriesStore(spark, f"{output}/series")
    run = drain(output)
    replay = stage_deliveries(spark, data_dir, output, ["value"])

    replay.release(
        delivery_no for delivery_no in replay.deliveries if delivery_no < resume_at
    )
    start_summary(replay.stream(), store, run).awaitTermination()
    stopped_at = datetime.now(UTC)

    replay.release(
        delivery_no for delivery_no in replay.deliveries if delivery_no >= resume_at
    )
    start_summary(replay.stream(), store, run).awaitTermination()
    return store, stopped_at


def topic_to_series_restart(
    spark: SparkSession, data_dir: str, output: str | None = None, resume_at: int = 3
) -> DataFrame:
    """Restart the summary stream midway, restoring its window state and watermark.

    The first run processes the deliveries before ``resume_at``. The second resumes from the
    checkpoint and appends to the same store, where each finalized window must appear exactly once.
    """
    store, _ = summarize_in_two_runs(
        spark, data_dir, resolve_output_folder(spark, output), resume_at
    )
    return _read_stored_windows(store)


FEED_TO_SERIES_SQL = f"""
WITH {sql.FRAMES},
published AS ({sql.decode_query("relayed")})
{sql.summary("published", final_only=True)}"""


def feed_to_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: relay the feed to a topic and aggregate it into the store.

    Each of the two streams has its own checkpoint. Frames rejected by the relay do not affect any
    window or the watermark.
    """
    output = resolve_output_folder(spark, output)
    store = SeriesStore(spark, f"{output}/series")
    relay_query, summary_query = start_relay_and_summary(
        stream_table(spark, data_dir, "feed_frames"),
        read_table(spark, data_dir, "subscriptions"),
        FolderTopic(f"{output}/topic"),
        store,
        drain(output),
    )
    BatchLog(spark, f"{output}/batches").follow(summary_query, relay_query)
    return _read_stored_windows(store)


SINK_FAILURE_REPLAY_SQL = f"""
WITH {sql.RECORDS}
SELECT delivery_no, symbol, count(*) AS n_rows, count(*) AS n_positions,
       max(event_time) AS last_event_time
FROM records GROUP BY ALL"""


def sink_failure_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write decoded trades to a sink that fails once, then count rows and distinct offsets.

    The last batch is written, reported as failed, and replayed after a restart. For each delivery
    and symbol, ``n_rows`` equals ``n_positions`` unless the replay created duplicates.
    """
    output = resolve_output_folder(spark, output)
    metadata_ddl = "partition_no bigint, record_offset bigint, delivery_no int"
    table = ParquetTable(
        spark, f"{output}/trades", f"{metadata_ddl}, {schemas.DECODED_TRADE_SCHEMA}"
    )
    simulate_lost_acknowledgement(
        stage_deliveries(spark, data_dir, output),
        lambda records: decode_trades(
            records, keep=[*schemas.RECORD_POSITION, "delivery_no"]
        ),
        BatchTable(table).write,
        drain(output),
    )
    return (
        table.read()
        .groupBy("delivery_no", "symbol")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*schemas.RECORD_POSITION).alias("n_positions"),
            F.max("event_time").alias("last_event_time"),
        )
    )


TOPIC_TO_SERIES_GUARDED_SQL = f"""
WITH {sql.decode_table_ctes("misdated_records", "offered")},
records AS (
    SELECT delivery_no, symbol, price, quantity,
           CASE WHEN event_ms * 1000 <= appended_us + 15000000 THEN event_ms END AS accepted_ms,
           accepted_ms AS event_ms, accepted_ms // 10000 * 10000 AS window_start_ms
    FROM offered),
{sql.ON_TIME_RECORDS}
{sql.summary("timely", final_only=True)}"""


def topic_to_series_guarded(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_lead_seconds: int = 15,
) -> DataFrame:
    """Aggregate a topic, quarantining future-dated trades so they cannot make other trades late.

    Replays the ``misdated_records`` table one delivery at a time. A record whose event time is more
    than ``max_lead_seconds`` after its append time does not affect any window or the watermark, and
    is written unchanged to ``quarantine``.
    """
    output = resolve_output_folder(spark, output)
    store = SeriesStore(spark, f"{output}/series")
    run = drain(output)
    options = SummaryOptions(max_lead_seconds=max_lead_seconds)
    replay = DeliveryReplay(
        read_table(spark, data_dir, "misdated_records"), f"{output}/topic"
    )
    replay.play(
        lambda records, stage_run: start_summary(records, store, stage_run, options),
        run.stage("summary"),
        closing_batch=True,
    )
    start_quarantine(
        replay.stream(),
        f"{output}/quarantine",
        run.stage("quarantine"),
        max_lead_seconds,
    ).awaitTermination()
    return _read_stored_windows(store)


OPEN_WINDOW_RECOVERY_SQL = f"""
WITH {sql.RECORDS}
SELECT *, (SELECT greatest(max(event_ms) - 15000, 0) FROM records) AS watermark_ms
FROM ({sql.summary("records")}) WHERE window_start_ms + 10000 > watermark_ms"""


def open_window_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the summary stream, stop it, and recover its open windows from the checkpoint.

    These windows would never be emitted if the stream were decommissioned. They are written to the
    ``provisional`` table with the last watermark, and the stream can still be resumed.
    """
    output = resolve_output_folder(spark, output)
    topic_to_series(spark, data_dir, output)
    return write_table(
        read_open_windows(spark, drain(output).checkpoint), f"{output}/provisional"
    )
