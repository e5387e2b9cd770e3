"""Streaming tests from feed files to the series store: late data, restarts, failures, triggers."""

import time
import zlib
from collections import Counter
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, unix_millis, when

from tests.support import (
    T0,
    assert_rows,
    append_input_file,
    make_frame,
    to_utc_datetime,
    make_records,
    collect_rows,
    run_sql,
    table,
)
from tickweave.jobs import ingest, sql, summary
from tickweave.operators.relay import records_as_text
from tickweave.schemas import TABLE_SCHEMAS
from tickweave.sources.appended import BatchTable, ParquetTable
from tickweave.sources.feed import land_frames, read_frame_files
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.topic import FolderTopic, KafkaTopic, open_topic
from tickweave.streaming.batch_log import BatchLog
from tickweave.streaming.core import (
    SummaryOptions,
    start_relay_and_summary,
    start_file_ingestion,
    start_relay,
    start_summary,
)
from tickweave.streaming.recovery import (
    read_open_windows,
    simulate_lost_acknowledgement,
)
from tickweave.streaming.replay import DeliveryReplay
from tickweave.streaming.runner import STATE_STORE_SETTING, Run

# Trades in each delivery, as (symbol, time, price, quantity).
DELIVERIES = [
    [
        ("AAA", 1_000, 100, 1),
        ("AAA", 9_999, 110, 3),
        ("BBB", 5_000, 10, 2),
        ("AAA", 10_000, 120, 0.5),
    ],
    # The first trade advances the watermark to exactly 10,000; the second is out of order.
    [("AAA", 25_000, 130, 1), ("AAA", 4_000, 90, 4)],
    # Arrives in the micro-batch that finalizes its window, so it is still aggregated.
    [("AAA", 3_000, 60, 2)],
    # The first trade is dropped as late; the second finalizes another symbol's window.
    [("AAA", 2_000, 1, 100), ("BBB", 36_000, 11, 1)],
]
# The first trade is behind the watermark but in an open window; the second's window never closes.
AFTER_RESTART = [("AAA", 20_500, 150, 3), ("AAA", 60_000, 140, 1)]


def deliveries_to_records(*deliveries) -> list[dict]:
    return [
        row
        for delivery_no, trades in enumerate(deliveries)
        for row in make_records([make_frame(*trade) for trade in trades], delivery_no)
    ]


def read_store_writes(store: SeriesStore):
    window_start = unix_millis("point_time") - T0
    return store.writes().select(
        "symbol", window_start, "total_quantity", "average_price"
    )


def make_frames_df(spark, *payloads):
    return table(spark, "feed_frames", [{"value": payload} for payload in payloads])


@pytest.fixture
def store(spark, tmp_path):
    return SeriesStore(spark, f"{tmp_path}/series")


@pytest.fixture
def drain(tmp_path):
    return Run(f"{tmp_path}/checkpoint", None, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def subscriptions(spark):
    return table(
        spark, "subscriptions", [{"symbol": symbol} for symbol in ("Aaa", "AAA", None)]
    )


def test_windows_finalize_per_batch_and_state_survives_restart(
    spark, tmp_path, store, drain
):
    batch_log = BatchLog(spark, f"{tmp_path}/batches")
    replay = DeliveryReplay(
        table(spark, "topic_records", deliveries_to_records(*DELIVERIES)), str(tmp_path)
    )
    replay.play(
        lambda stream, run: start_summary(stream, store, run), drain, True, batch_log
    )
    before_restart = [
        ("AAA", 0, 10.0, 90.0),
        ("BBB", 0, 2.0, 10.0),
        ("AAA", 10_000, 0.5, 120.0),
    ]
    assert_rows(read_store_writes(store), before_restart)

    append_input_file(
        tmp_path / "released" / "more",
        "topic_records",
        deliveries_to_records(AFTER_RESTART),
    )
    batch_log.follow(start_summary(replay.stream(), store, drain))
    assert_rows(
        read_store_writes(store),
        [*before_restart, ("AAA", 20_000, 4.0, 140.0), ("BBB", 30_000, 1.0, 11.0)],
    )
    assert sorted(collect_rows(batch_log.read().drop("duration_ms"))) == [
        (0, 4, 0, 0, 0),
        (1, 2, T0 - 5_000, 0, 0),
        (2, 1, T0 + 10_000, 2, 0),
        (3, 2, T0 + 10_000, 0, 1),
        (4, 0, T0 + 21_000, 1, 0),
        (5, 2, T0 + 21_000, 0, 0),
        (6, 0, T0 + 45_000, 2, 0),
    ]


@pytest.mark.parametrize(
    "max_lead_seconds, starts", [(None, [0, 10_000]), (60, [0, 10_000, 30_000])]
)
def test_future_dated_trade_causes_late_drops_unless_filtered(
    spark, tmp_path, store, drain, max_lead_seconds, starts
):
    next_year = 366 * 86_400_000
    event_times = [[0, next_year], [15_000], [30_000, 60_000]]
    records = deliveries_to_records(
        *[[("AAA", ts) for ts in delivery] for delivery in event_times]
    )
    options = SummaryOptions(max_lead_seconds=max_lead_seconds)
    replay = DeliveryReplay(table(spark, "topic_records", records), str(tmp_path))
    replay.play(
        lambda stream, run: start_summary(stream, store, run, options), drain, True
    )
    assert_rows(
        read_store_writes(store), [("AAA", start, 1.0, 1.0) for start in starts]
    )


@pytest.mark.parametrize("stored_first", [True, False])
def test_summary_stops_on_write_failure_and_recovers_exactly_once(
    spark, tmp_path, store, drain, stored_first
):
    class FailingStore:
        def writer(self, points, checkpoint):
            failing_col = when(
                col("symbol") == "AAA", raise_error("made-up failure")
            ).otherwise("m")
            return store.writer(
                points.withColumn("measurement", failing_col), checkpoint
            )

    topic = FolderTopic(f"{tmp_path}/topic")
    trades = [("AAA", 0, 5, 1), ("AAA", 30_000, 7, 2)]
    append_input_file(
        tmp_path / "topic", "topic_records", deliveries_to_records(trades)
    )
    if stored_first:
        start_summary(topic.stream(spark), store, drain).awaitTermination()
        # Simulate a crash between writing the last batch and committing it to the checkpoint.
        (tmp_path / "checkpoint" / "commits" / "1").unlink()
    else:
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            start_summary(topic.stream(spark), FailingStore(), drain).awaitTermination()

    append_input_file(
        tmp_path / "topic",
        "topic_records",
        deliveries_to_records([("AAA", 60_000, 9, 1)]),
    )
    start_summary(topic.stream(spark), store, drain).awaitTermination()
    assert_rows(
        read_store_writes(store), [("AAA", 0, 1.0, 5.0), ("AAA", 30_000, 2.0, 7.0)]
    )


def test_stream_resumes_after_expired_raw_files_are_deleted(
    spark, tmp_path, store, drain
):
    def run_summary(*trades):
        append_input_file(
            tmp_path / "topic", "topic_records", deliveries_to_records(trades)
        )
        stream = FolderTopic(f"{tmp_path}/topic").stream(spark)
        start_summary(stream, store, drain).awaitTermination()

    run_summary(("AAA", 0, 5, 1), ("AAA", 10_000, 7, 2), ("AAA", T0, 9, 4))
    store.expire()
    for path in list(
        tmp_path.glob("series/streamed/*/point_date=2024-01-01/*.parquet")
    ):
        path.unlink()
    run_summary(("AAA", T0 + 30_000))
    stored_df = store.points().select("tier", "total_quantity", "average_price")
    assert_rows(stored_df, [("hourly", 3.0, 6.0), ("raw", 4.0, 9.0)])
    assert store.set_aside().isEmpty()


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, tmp_path, store, drain
):
    for symbol in ("AAA", "BBB"):
        append_input_file(
            tmp_path / symbol,
            "topic_records",
            deliveries_to_records([(symbol, 0), (symbol, 30_000)]),
        )
        stream = FolderTopic(f"{tmp_path}/{symbol}").stream(spark)
        start_summary(stream, store, drain.stage(symbol)).awaitTermination()
    assert_rows(read_store_writes(store), [("AAA", 0, 1.0, 1.0), ("BBB", 0, 1.0, 1.0)])


@pytest.mark.parametrize("is_safe", [True, False])
def test_lost_acknowledgement_redelivers_last_batch(spark, tmp_path, drain, is_safe):
    sink = ParquetTable(spark, f"{tmp_path}/stored", "delivery_no int")
    writer = (
        BatchTable(sink).write if is_safe else lambda batch_df, _: sink.append(batch_df)
    )
    records_df = table(
        spark, "topic_records", make_records(["a"], 0) + make_records(["b"], 5)
    )
    replay = DeliveryReplay(records_df, str(tmp_path))
    assert simulate_lost_acknowledgement(replay, lambda df: df, writer, drain) == [
        0,
        1,
        1,
    ]
    assert_rows(sink.read(), [(0,), (5,)] if is_safe else [(0,), (5,), (5,)])


def test_file_ingestion_reads_each_line_once_without_truncation(spark, tmp_path, drain):
    landing_dir = f"{tmp_path}/landing"
    raw_dir = f"{tmp_path}/raw"
    batches = [[" padded ", "two\r\nlines", "", None, "x" * 200_000], ["é", "é"]]
    for batch, n_lines in zip(batches, [3, 2]):
        land_frames(make_frames_df(spark, *batch), landing_dir)
        query = start_file_ingestion(spark, landing_dir, raw_dir, drain)
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress) == n_lines
        )
    expected = [(" padded ",), ("two  lines",), ("x" * 200_000,), ("é",), ("é",)]
    assert_rows(spark.read.parquet(raw_dir), expected)
    assert_rows(read_frame_files(spark, landing_dir, streaming=False), expected)


def test_relay_resumes_without_losing_or_duplicating_records(
    spark, tmp_path, drain, subscriptions
):
    landing_dir = f"{tmp_path}/landing"
    topic = FolderTopic(f"{tmp_path}/topic", "ticks")
    first = make_frame("AAA", 1)
    second = make_frame("AAA", 2)
    for batch in (
        [first, first, "junk", make_frame("BBB")],
        [second, make_frame("AAA", s=7)],
    ):
        land_frames(make_frames_df(spark, *batch), landing_dir)
        frames_df = read_frame_files(spark, landing_dir)
        start_relay(frames_df, subscriptions, topic, drain).awaitTermination()
    expected = [("AAA", payload, "ticks") for payload in (first, first, second)]
    assert_rows(records_as_text(topic.read(spark)), expected)


def test_topic_assigns_partition_offsets_in_arrival_order(
    spark, data_dir, many_partitions
):
    query = f"WITH {sql.FRAMES} SELECT key, value FROM relayed ORDER BY received_at, frame_id"
    expected, next_offsets = [], Counter()
    for key, value in collect_rows(run_sql(data_dir, query)):
        partition = zlib.crc32(key.encode()) % 8
        expected.append((partition, next_offsets[partition], key, value))
        next_offsets[partition] += 1
    records = sorted(collect_rows(ingest.topic_log(spark, data_dir)))
    assert [record[:4] for record in records] == sorted(expected)
    append_times = [(record[0], record[4]) for record in records]
    assert (
        append_times == sorted(append_times)
        and len({ts for _, ts in append_times}) == 2
    )


def test_batch_replay_preserves_offsets_and_monotonic_append_times(
    spark, tmp_path, drain, subscriptions
):
    topic = FolderTopic(f"{tmp_path}/topic")
    future_time = to_utc_datetime(9 * T0)

    def run_relay(*arrivals):
        for frame_id, received_at in arrivals:
            row = {
                "frame_id": frame_id,
                "received_at": received_at,
                "value": make_frame("AAA", frame_id),
            }
            append_input_file(tmp_path / "feed", "feed_frames", [row])
            time.sleep(0.05)
        reader = spark.readStream.schema(TABLE_SCHEMAS["feed_frames"]).option(
            "maxFilesPerTrigger", 1
        )
        frames_df = reader.parquet(f"{tmp_path}/feed")
        start_relay(frames_df, subscriptions, topic, drain).awaitTermination()

    run_relay((0, future_time), (1, to_utc_datetime(T0)))
    # Simulate a crash between publishing the last batch and committing it to the checkpoint.
    (tmp_path / "checkpoint" / "commits" / "1").unlink()
    run_relay((2, to_utc_datetime(T0)), (3, to_utc_datetime(T0)))
    records_df = topic.read(spark).select(
        "record_offset", "delivery_no", "value", "appended_at"
    )
    assert_rows(
        records_df,
        [(n, n, make_frame("AAA", n).encode(), future_time) for n in range(4)],
    )


def test_future_dated_records_are_quarantined_once_and_unchanged(
    spark, tmp_path, awkward_dir
):
    summary.topic_to_series_guarded(spark, awkward_dir, str(tmp_path))
    query = f"""
        WITH {sql.decode_table_ctes("misdated_records", "records")}
        SELECT partition_no, record_offset, key, value, topic, appended_at, delivery_no
        FROM records WHERE event_ms * 1000 > appended_us + 15000000"""
    expected = run_sql(awkward_dir, query)
    assert expected.num_rows > 50
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_open_windows_are_recovered_and_stream_can_still_resume(
    spark, tmp_path, store, drain
):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)

    def run_summary(*trades):
        append_input_file(
            tmp_path / "topic", "topic_records", deliveries_to_records(trades)
        )
        stream = FolderTopic(f"{tmp_path}/topic").stream(session)
        start_summary(stream, store, drain).awaitTermination()

    assert read_open_windows(session, drain.checkpoint).isEmpty()
    run_summary(("AAA", 0, 5, 1), ("AAA", 30_000, 7, 2), ("BBB", 19_999, "junk", 4))
    open_windows = [("AAA", T0 + 30_000, 2.0, 7.0), ("BBB", T0 + 10_000, 4.0, None)]
    recovered_df = read_open_windows(session, drain.checkpoint)
    assert_rows(recovered_df, [(*row, T0 + 15_000) for row in open_windows])
    run_summary(("AAA", 31_000, 9, 1), ("AAA", 60_000))
    expected = [
        ("AAA", 0, 1.0, 5.0),
        ("AAA", 30_000, 3.0, 8.0),
        ("BBB", 10_000, 4.0, None),
    ]
    assert_rows(read_store_writes(store), expected)


def test_pipeline_runs_on_processing_time_trigger_until_stopped(
    spark, tmp_path, store, drain, subscriptions
):
    landing_dir = f"{tmp_path}/landing"
    topic = FolderTopic(f"{tmp_path}/topic")
    run = Run(drain.checkpoint, "100 milliseconds", drain.settings)
    queries = start_relay_and_summary(
        read_frame_files(spark, landing_dir), subscriptions, topic, store, run
    )
    try:
        frames_df = make_frames_df(
            spark, make_frame("AAA", 0, 5, 2), make_frame("AAA", 25_000)
        )
        land_frames(frames_df.coalesce(1), landing_dir)
        deadline = time.monotonic() + 120
        while read_store_writes(store).isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert_rows(read_store_writes(store), [("AAA", 0, 2.0, 5.0)])


def test_stream_settings_do_not_leak_into_session(spark, tmp_path, drain):
    original_conf = spark.conf.getAll
    run = drain.with_settings(
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )
    start_file_ingestion(
        spark, f"{tmp_path}/landing", f"{tmp_path}/raw", run
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_kafka_uri_configures_connector():
    topic = open_topic("kafka://one:9092,two:9092", "ticks", {"minPartitions": "64"})
    assert topic == KafkaTopic("one:9092,two:9092", "ticks", {"minPartitions": "64"})
    kafka_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "minPartitions": "64",
    }

    session, stream = MagicMock(), MagicMock()
    topic.stream(session)
    session.readStream.format.assert_called_once_with("kafka")
    session.readStream.format().options.assert_called_once_with(
        **kafka_options, subscribe="ticks"
    )

    topic.writer(stream)
    sink = stream.select("key", "value").writeStream.format
    sink.assert_called_once_with("kafka")
    sink().options.assert_called_once_with(**kafka_options, topic="ticks")
