"""Tests for stored tables: failure recovery, idempotent maintenance and partition pruning."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_millis

from tests.support import (
    T0,
    assert_rows,
    to_utc_datetime,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_tables,
)
from tickweave.jobs import archive, ingest, quality
from tickweave.jobs import store as store_jobs
from tickweave.operators.archive import deduplicate_trades
from tickweave.operators.validation import validate_records
from tickweave.schemas import RECORD_POSITION, TRADE_COLUMNS
from tickweave.sources.appended import UpsertTable, ParquetTable
from tickweave.sources.checked_trades import write_validated
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.tables import read_table, write_table
from tickweave.sources.trade_history import TradeHistory

DAY_MS = 86_400_000
SCHEMA = "name string, amount int, day int"


@pytest.fixture
def store(spark, tmp_path):
    return SeriesStore(spark, f"{tmp_path}/series")


def points(spark, *rows):
    """Build points from (symbol, offset_ms, volume, price) rows, each written at its window end."""
    return spark.createDataFrame(
        [
            (
                "m",
                symbol,
                to_utc_datetime(T0 + offset_ms),
                volume,
                price,
                to_utc_datetime(T0 + offset_ms + 10_000),
            )
            for symbol, offset_ms, volume, price in rows
        ],
        "measurement string, symbol string, point_time timestamp, total_quantity double, "
        "average_price double, written_at timestamp",
    )


def read_store_points(store: SeriesStore):
    offset_ms = unix_millis("point_time") - T0
    return store.points().select(
        "symbol", offset_ms, "tier", "total_quantity", "average_price"
    )


def test_upsert_touches_only_affected_partitions_and_compaction_keeps_latest_rows(
    spark, tmp_path
):
    def open_table(name: str) -> UpsertTable:
        return UpsertTable(
            ParquetTable(spark, f"{tmp_path}/{name}", SCHEMA, ["day"]), ["name"]
        )

    table = open_table("table")
    assert table.read().isEmpty()
    table.upsert(spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], SCHEMA))
    files_before = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        table.upsert(spark.createDataFrame([("b", None, 2)], SCHEMA))
    changed_files = files_before ^ set(tmp_path.rglob("*.parquet"))
    assert [path.parent.name for path in changed_files] == ["day=2", "day=2"]
    assert_rows(table.read(), [(1, "a", 1), (2, "b", None)])
    assert_rows(table.read(["day=2", "day=3"]), [(2, "b", None)])

    table.compact(f"{tmp_path}/compacted")
    assert_rows(open_table("compacted").read(), table.read())
    assert open_table("compacted").changes.read().count() == 2


def test_write_table_fails_if_table_exists(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), f"{tmp_path}/table")


def test_last_write_wins_including_nulls(spark, tmp_path, store):
    store.write(
        points(spark, ("A", 0, 1.0, 2.0), (None, 0, 3.0, 4.0), ("", 0, 5.0, 6.0))
    )
    store.write(
        points(
            spark, ("A", 0, None, None), (None, 0, 7.0, 8.0), ("A", DAY_MS, 1.0, 1.0)
        )
    )
    expected = [
        ("A", 0, "raw", None, None),
        (None, 0, "raw", 7.0, 8.0),
        ("", 0, "raw", 5.0, 6.0),
        ("A", DAY_MS, "raw", 1.0, 1.0),
    ]
    assert_rows(read_store_points(store), expected)
    for target in ("once", "twice"):
        store = store.compact(f"{tmp_path}/{target}")
        assert_rows(read_store_points(store), expected)
        assert collect_rows(store.writes().agg(count("*"), F.sum("n_writes"))) == [
            (4, 6)
        ]
    with pytest.raises(FileExistsError):
        store.compact(f"{tmp_path}/once")


@pytest.mark.parametrize(
    "job", [store_jobs.series_compaction, store_jobs.series_retention]
)
def test_rerun_applies_new_write_log_entries(spark, tmp_path, job):
    base_point = {
        "measurement": "m",
        "point_time": to_utc_datetime(T0),
        "written_at": to_utc_datetime(T0),
    }
    write_log = [
        base_point
        | {"write_id": write_id, "symbol": symbol, "total_quantity": float(write_id)}
        for write_id, symbol in [(2, "A"), (3, "B"), (1, "A"), (4, "B"), (5, "C")]
    ]
    for n_writes in (2, 5):
        data_dir = write_tables(
            tmp_path / f"data{n_writes}", series_points=write_log[:n_writes]
        )
        stored_df = job(spark, data_dir, f"{tmp_path}/output")
    assert_rows(
        stored_df.select("symbol", "total_quantity"),
        [("A", 2.0), ("B", 4.0), ("C", 5.0)],
    )


def test_read_range_is_half_open_and_prunes_partitions(spark, configure, store):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    offsets_ms = [-DAY_MS, -10_000, 0, 10_000, DAY_MS]
    store.write(
        points(
            spark,
            *[
                (symbol, offset_ms, 1.0, 2.0)
                for symbol in "AB"
                for offset_ms in offsets_ms
            ],
        )
    )
    result_df = store.read_range(
        "m", ["A", "A", "C"], to_utc_datetime(T0 - 10_000), to_utc_datetime(T0 + 10_000)
    )
    assert_rows(
        result_df,
        [
            ("A", to_utc_datetime(T0 + offset_ms), 1.0, 2.0)
            for offset_ms in (-10_000, 0)
        ],
    )
    partition_filters, pushed_filters = (
        get_physical_plan(result_df).split("PartitionFilters")[1].split("Pushed")
    )
    assert "2023-12-31" in partition_filters and "2024-01-01" in partition_filters
    assert "In(symbol" in pushed_filters and "LessThan(point_time" in pushed_filters
    assert store.read_range(
        "m", [], to_utc_datetime(T0), to_utc_datetime(T0 + DAY_MS)
    ).isEmpty()


def test_expiry_recovers_from_failure_and_reprocessing_does_not_double_count_volume(
    spark, tmp_path, monkeypatch, store
):
    old_rows = [
        ("A", 0, 1.0, 10.0),
        ("A", 10_000, 2.0, 20.0),
        ("A", 20_000, None, None),
    ]
    store.write(
        points(spark, *old_rows, ("A", DAY_MS, 1.0, 1.0), ("A", 8 * DAY_MS, 1.0, 1.0))
    )
    rows_before = collect_rows(read_store_points(store))

    def fail_before_commit(*_):
        raise OSError("made-up failure just before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SeriesStore, "_mark_expired", fail_before_commit)
        store.expire()
    assert_rows(read_store_points(store), rows_before)

    recent_rows = [("A", DAY_MS, "raw", 1.0, 1.0), ("A", 8 * DAY_MS, "raw", 1.0, 1.0)]
    store.expire()
    assert_rows(read_store_points(store), [("A", 0, "hourly", 3.0, 15.0), *recent_rows])
    assert store.add_missing(points(spark, *old_rows)).isEmpty()

    store.write(points(spark, *old_rows))
    first_hour_df = store.read_range(
        "m", ["A"], to_utc_datetime(T0), to_utc_datetime(T0 + DAY_MS // 24)
    )
    assert_rows(first_hour_df, [("A", to_utc_datetime(T0), 3.0, 15.0)])
    assert store.set_aside().count() == len(old_rows)
    store.expire()
    compacted_store = store.compact(f"{tmp_path}/compacted")
    for series_store in (store, compacted_store):
        assert_rows(
            read_store_points(series_store),
            [("A", 0, "hourly", 3.0, 15.0), *recent_rows],
        )
    assert compacted_store.writes().count() == len(recent_rows)


def test_late_point_does_not_change_downsampled_tiers_of_expired_day(spark, store):
    store.write(points(spark, ("A", 0, 1.0, 10.0), ("A", 9 * DAY_MS, 1.0, 1.0)))
    tiers_before = collect_rows(store.downsample("m"))
    store.expire()
    store.write(points(spark, ("B", 10_000, 5.0, 5.0)))
    assert_rows(store.downsample("m"), tiers_before)


@pytest.mark.parametrize(
    "job",
    [
        store_jobs.series_compaction,
        store_jobs.series_upsert,
        store_jobs.series_retention,
        store_jobs.series_downsample,
        archive.trade_archive_merge,
    ],
)
def test_maintenance_job_is_idempotent(spark, tmp_path, awkward_dir, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)).drop("action"))
    assert_rows(job(spark, awkward_dir, str(tmp_path)).drop("action"), first_run_rows)


def test_backfill_preserves_existing_points_and_is_idempotent(
    spark, tmp_path, awkward_dir, store
):
    existing_df = store_jobs.series_compaction(spark, awkward_dir)
    n_added = store_jobs.series_backfill(spark, awkward_dir, str(tmp_path)).count()
    assert store_jobs.series_backfill(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert store.points().count() == existing_df.count() + n_added
    assert existing_df.subtract(store.points().select(existing_df.columns)).isEmpty()


def test_trade_history_quarantines_invalid_rows_once(spark, tmp_path, awkward_dir):
    history = TradeHistory(spark, str(tmp_path))
    for _ in range(2):
        history.merge_receipts(read_table(spark, awkward_dir, "trades"))
    invalid_rows_sql = """
        SELECT receipt_id::VARCHAR FROM trades
        WHERE symbol IS NULL OR agg_trade_id IS NULL
           OR (event_time BETWEEN 0 AND 253402300799999) IS NOT TRUE"""
    assert_rows(
        history.set_aside.read().select("source_row"),
        run_sql(awkward_dir, invalid_rows_sql),
    )
    assert set(TRADE_COLUMNS) < set(history.trades.read().columns)


def test_trade_dedup_preserves_columns_and_removes_duplicates(
    spark, tmp_path, awkward_dir
):
    archive.trade_dedup(spark, awkward_dir, str(tmp_path))
    trades_df = read_table(spark, awkward_dir, "trades")
    deduplicated_df = spark.read.parquet(f"{tmp_path}/trades").select(trades_df.columns)
    assert deduplicated_df.subtract(trades_df).isEmpty()
    assert_rows(
        deduplicate_trades(deduplicated_df),
        deduplicated_df.withColumn("n_copies", lit(1)),
    )


def test_each_record_is_either_valid_or_quarantined_unchanged(
    spark, tmp_path, awkward_dir
):
    records_df = read_table(spark, awkward_dir, "topic_records")
    valid_df, quarantined_df = write_validated(
        validate_records(records_df), f"{tmp_path}/checked"
    )
    positions_df = valid_df.select(*RECORD_POSITION).union(
        quarantined_df.select(*RECORD_POSITION)
    )
    assert_rows(positions_df, records_df.select(*RECORD_POSITION))
    raw_columns = [*RECORD_POSITION, "key", "value"]
    assert (
        quarantined_df.select(raw_columns)
        .subtract(records_df.select(raw_columns))
        .isEmpty()
    )
    assert (
        valid_df.count()
        == valid_df.filter("price > 0 AND event_timestamp IS NOT NULL").count()
        > 0
    )


def test_each_frame_is_either_published_or_quarantined_unchanged(
    spark, tmp_path, awkward_dir
):
    published_df = ingest.feed_to_topic(spark, awkward_dir).select("value")
    ingest.frame_quarantine(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select("value")
    frames_df = read_table(spark, awkward_dir, "feed_frames").select("value")
    assert_rows(published_df.union(quarantined_df), frames_df)


def test_late_records_table_matches_repaired_window_counts(
    spark, tmp_path, awkward_dir
):
    repaired_df = quality.late_window_repair(spark, awkward_dir, str(tmp_path))
    late_by_window = spark.read.parquet(f"{tmp_path}/late_records").groupBy(
        "symbol", "window_start_ms"
    )
    assert_rows(
        late_by_window.count(),
        repaired_df.select("symbol", "window_start_ms", "n_late"),
    )
