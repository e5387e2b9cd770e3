"""Test streaming views, live tables, alerts and relay latency across micro-batches and restarts."""

import random
from itertools import chain

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support import (
    T0,
    assert_matches_sql,
    assert_rows,
    append_input_file,
    make_frame,
    to_utc_datetime,
    make_records,
    table,
    write_tables,
)
from tickweave import schemas
from tickweave.jobs import live
from tickweave.sources import files
from tickweave.sources.appended import BatchTable, ParquetTable
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.topic import FolderTopic
from tickweave.streaming import windows
from tickweave.streaming.alerts import PriceJumps, Silences
from tickweave.streaming.core import start_summary
from tickweave.streaming.latency import compute_relay_latency
from tickweave.streaming.live_tables import LatestTrades, LiveCandles
from tickweave.streaming.replay import DeliveryReplay
from tickweave.streaming.runner import (
    STATE_PARTITIONS_SETTING,
    STATE_STORE_SETTING,
    Run,
    drain_into_table,
    start_parquet_append,
)


@pytest.fixture
def drain(tmp_path):
    settings = {"spark.sql.shuffle.partitions": "2", **windows.BURST_SETTINGS}
    return Run(f"{tmp_path}/checkpoint", None, settings)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends frames to the topic and opens a new stream over it."""
    delivery_numbers = iter(range(100))

    def append_frames(*frames: str):
        append_input_file(
            tmp_path / "topic",
            "topic_records",
            make_records(frames, next(delivery_numbers)),
        )
        return FolderTopic(f"{tmp_path}/topic").stream(spark)

    return append_frames


@pytest.fixture(scope="module")
def timely_topic(tmp_path_factory):
    """Build three deliveries with overlapping event times and duplicate trades but no late data."""
    rng, offset_ms, frames = random.Random(5), 0, []
    for trade_id in range(240):
        offset_ms += rng.choice([0, 1_000, 2_000, 2_001, 3_000])
        symbol = rng.choice(["AAA"] * 30 + ["BBB", "BBB", "CCC"])
        frames.append(
            make_frame(
                symbol,
                offset_ms,
                rng.randint(995, 1_005),
                rng.randint(1, 9),
                a=trade_id,
            )
        )
    deliveries = [frames[:79] + frames[80:81], frames[78:160], frames[158:]]
    rows = [
        row
        for delivery_no, delivery in enumerate(deliveries)
        for row in make_records(delivery, delivery_no)
    ]
    return deliveries, write_tables(
        tmp_path_factory.mktemp("timely"), topic_records=rows
    )


@pytest.mark.parametrize(
    "view, statement",
    [
        pytest.param(
            windows.deduplicated_summary, live.STREAM_DEDUP_SUMMARY_SQL, id="dedup"
        ),
        pytest.param(
            windows.sliding_summary, live.STREAM_SLIDING_SUMMARY_SQL, id="sliding"
        ),
        pytest.param(windows.minute_rollup, live.STREAM_MINUTE_ROLLUP_SQL, id="rollup"),
        pytest.param(windows.trade_bursts, live.STREAM_TRADE_BURSTS_SQL, id="bursts"),
    ],
)
def test_restarts_do_not_change_windowed_view(
    tmp_path, timely_topic, arrive, drain, view, statement
):
    deliveries, data_dir = timely_topic
    for frames in deliveries:
        result_df = drain_into_table(view(arrive(*frames)), f"{tmp_path}/view", drain)
    assert_matches_sql(result_df, data_dir, statement)


@pytest.mark.parametrize(
    "kind, statement",
    [
        pytest.param(LiveCandles, live.STREAM_LIVE_CANDLES_SQL, id="candles"),
        pytest.param(LatestTrades, live.STREAM_LATEST_TRADE_SQL, id="latest"),
        pytest.param(PriceJumps, live.STREAM_PRICE_JUMPS_SQL, id="jumps"),
        pytest.param(Silences, live.STREAM_SILENT_SYMBOLS_SQL, id="silences"),
    ],
)
def test_restarts_replays_and_compaction_do_not_change_live_table(
    spark, tmp_path, monkeypatch, timely_topic, arrive, drain, kind, statement
):
    (first, second, third), data_dir = timely_topic
    live_table = kind(spark, f"{tmp_path}/table")
    live_table.start(arrive(*first), drain).awaitTermination()
    patch_target = (
        (BatchTable, "write") if kind is PriceJumps else (ParquetTable, "append")
    )
    original_write = getattr(*patch_target)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made-up failure after the write")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(*patch_target, write_then_fail)
        live_table.start(arrive(*second), drain).awaitTermination()

    if kind is not PriceJumps:
        live_table.table.compact(f"{tmp_path}/compacted")
        live_table = kind(spark, f"{tmp_path}/compacted")
    live_table.start(arrive(*third), drain).awaitTermination()
    assert_matches_sql(live_table.read(), data_dir, statement)


@pytest.mark.parametrize(
    "kind", [SeriesStore, LiveCandles, LatestTrades, PriceJumps, Silences]
)
def test_files_listed_per_batch_stay_bounded(spark, tmp_path, monkeypatch, drain, kind):
    hourly_records = [
        make_records([make_frame("AAA", 3_600_000 * hour, 1 + hour)], hour)
        for hour in range(7)
    ]
    replay = DeliveryReplay(
        table(spark, "topic_records", sum(hourly_records, [])), f"{tmp_path}/topic"
    )
    sink = kind(spark, f"{tmp_path}/table")
    original_read = ParquetTable.read
    file_counts = []

    def read_and_count_files(*args):
        df = original_read(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(ParquetTable, "read", read_and_count_files)
    monkeypatch.setattr(
        files, "matching", lambda *_: pytest.fail("a batch has listed a folder")
    )
    start_query = getattr(
        sink, "start", lambda stream, run: start_summary(stream, sink, run)
    )
    replay.play(start_query, drain)
    assert (
        len(list((tmp_path / "table").rglob("*.parquet"))) >= 4
        and max(file_counts, default=0) <= 2
    )


def test_inactivity_alert_opens_immediately_and_closes_later(
    spark, tmp_path, arrive, drain
):
    alerts = Silences(spark, f"{tmp_path}/silences")

    def process_frames(*frames):
        alerts.start(arrive(*frames), drain).awaitTermination()
        return alerts.read().filter("symbol = 'AAA'")

    assert_rows(process_frames(make_frame("AAA", 0), make_frame("BBB", 75_000)), [])
    assert_rows(process_frames(make_frame("BBB", 75_001)), [("AAA", T0, None)])
    assert_rows(
        process_frames(make_frame("AAA", 80_000), make_frame("BBB", 94_999)),
        [("AAA", T0, None)],
    )
    assert_rows(process_frames(make_frame("BBB", 95_000)), [("AAA", T0, T0 + 80_000)])


def test_very_late_trade_updates_candle_but_not_latest_price(
    spark, tmp_path, arrive, drain
):
    candles = LiveCandles(spark, f"{tmp_path}/a")
    latest_trades = LatestTrades(spark, f"{tmp_path}/b")
    week_ms = 7 * 86_400_000
    for frames in (
        [make_frame("AAA", 5, 10), make_frame("AAA", week_ms, 30)],
        [make_frame("AAA", 1, 20, 2)],
    ):
        stream_df = arrive(*frames)
        candles.start(stream_df, drain.stage("candles")).awaitTermination()
        latest_trades.start(stream_df, drain.stage("latest")).awaitTermination()
    assert_rows(
        candles.read(),
        [
            ("AAA", T0, 20.0, 20.0, 10.0, 10.0, 3.0, 2, 2),
            ("AAA", T0 + week_ms, 30.0, 30.0, 30.0, 30.0, 1.0, 1, 1),
        ],
    )
    assert_rows(latest_trades.read(), [("AAA", T0 + week_ms, None, 30.0, 1.0, 3)])


def test_small_initial_backlog_uses_rocksdb_and_all_state_partitions(
    spark, tmp_path, timely_topic
):
    session, (deliveries, data_dir) = spark.newSession(), timely_topic
    session.conf.unset(STATE_STORE_SETTING)
    session.conf.set(STATE_PARTITIONS_SETTING, "5")
    append_input_file(
        tmp_path / "topic", "topic_records", make_records(chain(*deliveries))
    )
    summary_df = windows.deduplicated_summary(
        FolderTopic(f"{tmp_path}/topic").stream(session)
    )
    query = start_parquet_append(
        summary_df, f"{tmp_path}/view", Run(f"{tmp_path}/checkpoint", None)
    )
    query.awaitTermination()
    state_operator = query.lastProgress.stateOperators[0]
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert state_operator.numShufflePartitions == 5
    result_df = spark.read.parquet(f"{tmp_path}/view")
    assert_matches_sql(result_df, data_dir, live.STREAM_DEDUP_SUMMARY_SQL)


def _count_state_rows(query) -> int:
    query.awaitTermination()
    return sum(
        state_operator.numRowsTotal
        for state_operator in query.lastProgress.stateOperators
    )


def test_deduplication_evicts_state_for_closed_windows(tmp_path, arrive, drain):
    frames = [make_frame("AAA", 1_000 * second, a=second) for second in range(500)]
    summary_df = windows.deduplicated_summary(arrive(*frames))
    assert (
        _count_state_rows(start_parquet_append(summary_df, f"{tmp_path}/view", drain))
        <= 25
    )


def test_relay_latency_matches_across_restarts_and_evicts_expired_state(
    spark, tmp_path, drain
):
    def run_latency_query() -> int:
        frames_df = spark.readStream.schema(
            schemas.TABLE_SCHEMAS["feed_frames"]
        ).parquet(f"{tmp_path}/feed")
        matches_df = compute_relay_latency(
            frames_df, FolderTopic(f"{tmp_path}/topic").stream(spark)
        )
        return _count_state_rows(
            start_parquet_append(matches_df, f"{tmp_path}/matches", drain)
        )

    def append_frame(frame_id: int, offset_ms: int) -> None:
        row = {
            "frame_id": frame_id,
            "value": "tick",
            "received_at": to_utc_datetime(T0 + offset_ms),
        }
        append_input_file(tmp_path / "feed", "feed_frames", [row])

    def append_record(record_offset: int, offset_ms: int) -> None:
        row = make_records(["tick"])[0] | {
            "record_offset": record_offset,
            "appended_at": to_utc_datetime(T0 + offset_ms),
        }
        append_input_file(tmp_path / "topic", "topic_records", [row])

    append_frame(1, 59_000)
    append_record(10, 59_007)
    state_rows_per_pair = run_latency_query()
    append_record(11, 119_000)
    append_frame(2, 3_600_000)
    append_record(12, 3_600_000)
    assert run_latency_query() == state_rows_per_pair
    expected = [(1, 0, 10, 7), (1, 0, 11, 60_000), (2, 0, 12, 0)]
    assert_rows(spark.read.parquet(f"{tmp_path}/matches"), expected)


def test_retry_storm_pairs_are_distributed_across_tasks(spark, tmp_path):
    duplicate_frames = [
        {"frame_id": n, "value": "tick", "received_at": to_utc_datetime(T0)}
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        feed_frames=duplicate_frames,
        topic_records=make_records(["tick"] * 200, 1),
    )
    session = spark.newSession()
    session.conf.set(STATE_PARTITIONS_SETTING, "8")
    pairs_df = live.stream_relay_latency(session, data_dir)
    assert_rows(
        pairs_df, [(n, 0, 10_000 + m, 15_000) for n in range(200) for m in range(200)]
    )
    rows_per_task_df = pairs_df.groupBy(input_file_name()).count()
    assert rows_per_task_df.agg(F.max("count")).first()[0] < 0.4 * 200 * 200


def test_relay_latency_backlog_state_is_under_50_bytes_per_row(spark, tmp_path):
    frames = [make_frame("AAA", 100 * n, a=n) for n in range(5_000)]
    timestamps_ms = [T0 + 100 * n for n in range(5_000)]
    feed = [
        {
            "frame_id": n,
            "value": frames[n],
            "received_at": to_utc_datetime(timestamps_ms[n]),
        }
        for n in range(5_000)
    ]
    topic = [
        row | {"appended_at": to_utc_datetime(received_ms + 7)}
        for row, received_ms in zip(make_records(frames), timestamps_ms)
    ]
    data_dir = write_tables(tmp_path / "tables", feed_frames=feed, topic_records=topic)
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    pairs_df = live.stream_relay_latency(session, data_dir, f"{tmp_path}/out")
    assert_rows(pairs_df, [(n, 0, n, 7) for n in range(5_000)])
    state_files = [
        file
        for file in (tmp_path / "out/checkpoint/state").rglob("*")
        if file.is_file()
    ]
    assert (
        0
        < sum(file.stat().st_size for file in state_files)
        < 50 * (len(feed) + len(topic))
    )


def test_relay_latency_emits_each_pair_once_regardless_of_arrival_order(
    spark, tmp_path, drain
):
    rng = random.Random(3)
    ids = [None, -(2**63), 2**63 - 1, 2**53 + 1, *range(20)]
    feed, topic = [], []
    for start_ms in (3_520_000, 3_570_000, 3_620_000):
        timestamps = [
            to_utc_datetime(T0 + start_ms + offset_ms)
            for offset_ms in range(-5_000, 50_000, 5_000)
        ] + [None]
        new_frames = [
            {
                "frame_id": rng.choice(ids),
                "value": value,
                "received_at": rng.choice(timestamps),
            }
            for value in rng.choices(["tick", "tock", "", "lost", None], k=60)
        ]
        new_records = [
            row
            | {name: rng.choice(ids) for name in schemas.RECORD_POSITION}
            | {"appended_at": rng.choice(timestamps)}
            for row in make_records(
                rng.choices(["tick", "tock", "", "foreign", None], k=60)
            )
        ]
        append_input_file(tmp_path / "feed", "feed_frames", new_frames)
        append_input_file(tmp_path / "topic", "topic_records", new_records)
        feed = feed + new_frames
        topic = topic + new_records
        frames_df = spark.readStream.schema(
            schemas.TABLE_SCHEMAS["feed_frames"]
        ).parquet(f"{tmp_path}/feed")
        matches_df = compute_relay_latency(
            frames_df, FolderTopic(f"{tmp_path}/topic").stream(spark)
        )
        pairs_df = drain_into_table(matches_df, f"{tmp_path}/matches", drain)
    data_dir = write_tables(tmp_path / "tables", feed_frames=feed, topic_records=topic)
    assert_matches_sql(pairs_df, data_dir, live.STREAM_RELAY_LATENCY_SQL)
