"""Tests for physical plans: shuffles, pushdown, broadcasts and scratch space."""

import os
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    nullif,
    sequence,
    spark_partition_id,
)

from tests.support import assert_rows, get_physical_plan
from tickweave.functions.clock import bucket_index, floor_to, utc_date
from tickweave.jobs import charts, ingest, stages, summary
from tickweave.operators import (
    bars,
    dashboards,
    distributions,
    indicators,
    reports,
    series,
)
from tickweave.operators.sequences import compute_markouts
from tickweave.plans.sizing import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    aggregate_for_skew_join,
)
from tickweave.plans.workspace import new_scratch_path
from tickweave.session import scale_shuffle_partitions
from tickweave.sources.tables import read_table


@pytest.fixture
def read(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    return lambda name: read_table(spark, sample_dir, name)


@pytest.fixture
def larger_dir(sample_dir, read):
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")


def test_summary_reads_one_column_parses_once_and_shuffles_once(spark, larger_dir):
    plan = get_physical_plan(summary.trade_summary(spark, larger_dir))
    assert "ReadSchema: struct<value:binary>" in plan
    assert plan.count("from_json(StructField(data") == 1
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan and "Python" not in plan
    )


@pytest.mark.parametrize("job", [stages.subscription_filter, ingest.trade_decode])
def test_relay_and_decoder_parse_regular_frames_once_without_shuffle(
    spark, larger_dir, job
):
    frames_plan = get_physical_plan(job(spark, larger_dir)).split("BroadcastExchange")[
        0
    ]
    assert frames_plan.count("substring_index") == 1 and "Exchange" not in frames_plan


def test_dashboard_reads_filter_before_first_shuffle(spark, monkeypatch, larger_dir):
    plans, original_pin = [], dashboards.pin
    monkeypatch.setattr(
        dashboards,
        "pin",
        lambda df: plans.append(get_physical_plan(df)) or original_pin(df),
    )
    assert "series_points" not in get_physical_plan(
        charts.series_range_read(spark, larger_dir)
    )
    _, map_stage = plans[0].split("Exchange hashpartitioning")
    assert "BroadcastHashJoin" in map_stage and map_stage.count("FileScan") == 1
    assert (
        "GreaterThanOrEqual(point_time" in map_stage and "LessThan(point_" in map_stage
    )


def test_scans_use_predicate_pushdown_and_column_pruning(read):
    scan = get_physical_plan(bars.compute_session_vwap(read("trades"))).split(
        "PushedFilters"
    )[1]
    assert (
        "GreaterThan(price,0.0)" in scan and "GreaterThanOrEqual(event_time,0)" in scan
    )
    assert (
        "struct<event_time:bigint,symbol:string,price:double,quantity:double>" in scan
    )
    scan = get_physical_plan(series.get_price_series(read("series_points"))).split(
        "PushedFilters"
    )[1]
    assert "EqualTo(measurement,trades_summary)" in scan and "written_at" not in scan


@pytest.mark.parametrize(
    "source, operator",
    [
        ("series_points", lambda df: series.fill_gaps(series.get_price_series(df))),
        (
            "series_points",
            lambda df: indicators.compute_max_drawdown(series.get_price_series(df)),
        ),
        ("trades", distributions.frequent_sizes),
    ],
    ids=["gap fill", "drawdown", "frequent sizes"],
)
def test_reused_input_is_scanned_once(read, source, operator):
    result_df = operator(read(source))
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


@pytest.mark.parametrize(
    "size, width", [(1 << 20, None), (1 << 40, "16384"), (1 << 47, "100000")]
)
def test_initial_shuffle_partitions_scale_with_input_size(spark, size, width):
    session = spark.newSession()
    scale_shuffle_partitions(session, size)
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert session.conf.get(setting, None) == width


def test_markouts_detect_end_of_history_without_extra_scan_or_join(read):
    result_df = compute_markouts(read("trades"))
    result_df.toArrow()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2 and "ReusedExchange" in final_plan
    assert final_plan.count("Join") == 1 and "ExistingRDD" not in final_plan


def test_markouts_use_skew_join_for_hot_timestamp(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(20_000).select(
        col("id").alias("receipt_id"),
        lit("HOT").alias("symbol"),
        least("id", lit(100)).alias("event_time"),
        *[lit(1).alias(name) for name in ("agg_trade_id", "price", "quantity")],
        lit(True).alias("is_buyer_market"),
    )
    result_df = compute_markouts(skewed_df)
    assert len(result_df.collect()) == 20_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_hot_key_uses_skew_join_with_its_own_aggregate(
    spark, configure, many_partitions
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(20_000, numPartitions=8).withColumn("key", least("id", lit(100)))
    joined_df = df.join(
        aggregate_for_skew_join(df, ["key"], F.min("id").alias("least")), "key"
    )
    assert [row.least for row in joined_df.collect()].count(100) == 19_900
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_rankings_apply_partial_group_limit_before_shuffle(read):
    lines = get_physical_plan(reports.get_largest_trades(read("trades"))).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "limit, is_broadcast", [(10**9, True), (1_000, True), (10, False)]
)
def test_lookup_is_broadcast_only_within_limit(
    spark, configure, how, limit, is_broadcast
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    df = spark.range(60).select("id", nullif(least("id", lit(3)), lit(0)).alias("key"))
    # The lookup has three rows, but Spark estimates its size from the pre-aggregation row count.
    lookup_df = spark.range(9_000).groupBy((col("id") % 3 + 2).alias("key")).count()
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_rows(joined_df, df.join(lookup_df, "key", how))


def test_small_file_with_large_fan_out_is_not_broadcast(spark, tmp_path, configure):
    configure(BROADCAST_LIMIT_SETTING, 100_000)
    spark.range(5).coalesce(1).write.parquet(f"{tmp_path}/small")
    keys = explode(sequence(lit(0), col("id") + 5_000)).alias("id")
    lookup_df = spark.read.parquet(f"{tmp_path}/small").select(keys)
    joined_df = lookup_join(spark.range(10), lookup_df, ["id"])
    assert len(joined_df.collect()) == 50 and "Broadcast" not in get_physical_plan(
        joined_df
    )


def test_salting_spreads_duplicate_rows_across_partitions(
    spark, configure, many_partitions
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    duplicates_df = spark.range(3_200, numPartitions=32).select(
        least("id", lit(0)).alias("id")
    )
    partition_counts_df = (
        lookup_join(duplicates_df, spark.range(1), ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1_600


def test_scratch_paths_are_unique_and_require_checkpoint_dir_on_cluster(spark):
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert spark.conf.get("spark.checkpoint.dir", "") in new_scratch_path(spark, "x")

    yarn_session = MagicMock()
    yarn_session.sparkContext.master = "yarn"
    yarn_session.sparkContext.getCheckpointDir.return_value = (
        yarn_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(yarn_session, "x")


def test_bucketing_is_exact_for_negatives_and_beyond_double_precision(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "n bigint")
    assert_rows(df.select("n", bucket_index("n", 10)), [(n, n // 10) for n in values])
    row = (
        spark.range(1)
        .select(floor_to(lit(-1), 10), utc_date(lit(-1)).cast("string"))
        .first()
    )
    assert tuple(row) == (-10, "1969-12-31")
