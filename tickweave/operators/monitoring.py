"""Health metrics for exchange-to-topic ingestion: subscriptions, connections, relay, partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from tickweave.functions.clock import (
    HOUR_MS,
    MINUTE_US,
    SECOND_MS,
    bucket_index,
    floor_to,
)
from tickweave.operators.decode import decode_trades
from tickweave.operators.relay import (
    get_relayed_frames,
    get_subscribed_streams,
    with_routing,
)
from tickweave.plans.ordered import with_running_max
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin
from tickweave.schemas import RECORD_POSITION


def compute_stream_coverage(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the frame count and latest receive time for every subscribed or observed stream."""
    observed = (
        with_routing(frames)
        .groupBy("stream_name")
        .agg(
            count("*").alias("n_frames"), F.max("received_at").alias("last_received_at")
        )
        .filter(col("stream_name").isNotNull())
    )
    subscribed = get_subscribed_streams(subscriptions).withColumn(
        "subscribed", lit(True)
    )
    return subscribed.join(observed, "stream_name", "full").fillna(
        {"subscribed": False, "n_frames": 0}
    )


def compute_connection_health(frames: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """Compute each connection's lifetime, frame count, longest gap and peak frames per second.

    Frames are pre-aggregated per millisecond to bound the rows in a block. Gaps are measured both
    within blocks and between consecutive blocks. ``block_ms`` must be a whole number of seconds.
    """
    per_ms = frames.groupBy(
        "connection_id", unix_millis("received_at").alias("at_ms")
    ).agg(count("*").alias("n_frames"))
    block_window = Window.partitionBy("connection_id", "block").orderBy("at_ms")
    per_ms = per_ms.withColumn("block", bucket_index("at_ms", block_ms)).withColumns(
        {
            "first_ms": col("at_ms"),
            "last_ms": col("at_ms"),
            "longest_silence_ms": col("at_ms") - lag("at_ms").over(block_window),
        }
    )
    aggregations = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_frames").alias("n_frames"),
        coalesce(F.max("longest_silence_ms"), lit(0)).alias("longest_silence_ms"),
    ]
    per_second = per_ms.groupBy(
        "connection_id", "block", bucket_index("at_ms", SECOND_MS)
    ).agg(*aggregations)
    per_block = per_second.groupBy("connection_id", "block").agg(
        *aggregations, F.max("n_frames").alias("peak_per_second")
    )
    connection_window = Window.partitionBy("connection_id").orderBy("block")
    block_gap_ms = col("first_ms") - lag("last_ms").over(connection_window)
    return (
        per_block.withColumn(
            "longest_silence_ms", greatest("longest_silence_ms", block_gap_ms)
        )
        .groupBy("connection_id")
        .agg(*aggregations, F.max("peak_per_second").alias("peak_per_second"))
    )


def compute_clock_skew(frames: DataFrame) -> DataFrame:
    """Count frames received before their event time and find the minimum lag, per connection and hour.

    A frame cannot arrive before it is sent, so a negative ``least_lag_ms`` means the relay's
    clock is behind by at least that much, and latencies measured with it are underestimated.
    """
    received_ms = unix_millis("received_at")
    lag_ms = received_ms - col("event_time")
    return (
        decode_trades(frames, ["event_time"], keep=["connection_id", "received_at"])
        .filter(col("event_timestamp").isNotNull())
        .groupBy("connection_id", floor_to(received_ms, HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("n_frames"),
            count_if(lag_ms < 0).alias("n_early"),
            F.min(lag_ms).alias("least_lag_ms"),
        )
    )


def reconcile(
    frames: DataFrame, subscriptions: DataFrame, records: DataFrame
) -> DataFrame:
    """Return trades whose count in the topic differs from the count the relay should have sent.

    Only the period covered by both tables is compared. ``status`` is 'missing', 'duplicated', or
    'foreign' for a trade that never appeared in the feed.
    """
    trade_key = ("symbol", "agg_trade_id")

    def extract_trade_keys(df: DataFrame, time_column: str, in_feed: bool) -> DataFrame:
        trades = decode_trades(df, trade_key, keep=[time_column]).dropna(
            subset=trade_key
        )
        return trades.select(
            *trade_key, col(time_column).alias("seen"), lit(in_feed).alias("in_feed")
        )

    feed_trades = extract_trade_keys(
        get_relayed_frames(frames, subscriptions), "received_at", True
    )
    topic_trades = extract_trade_keys(records, "appended_at", False)
    is_in_overlap = col("first_seen").between(
        frames.agg(F.min("received_at")).scalar(),
        records.agg(F.max("appended_at")).scalar(),
    )
    status = (
        when(col("n_records") < col("n_frames"), "missing")
        .when(col("n_frames") == 0, "foreign")
        .otherwise("duplicated")
    )
    return (
        feed_trades.unionByName(topic_trades)
        .groupBy(*trade_key)
        .agg(
            count_if("in_feed").alias("n_frames"),
            count_if(~col("in_feed")).alias("n_records"),
            F.min("seen").alias("first_seen"),
        )
        .filter((col("n_frames") != col("n_records")) & is_in_overlap)
        .withColumn("status", status)
    )


def compute_partition_health(
    records: DataFrame, block_offsets: int = 1 << 18
) -> DataFrame:
    """Compute load, key skew and out-of-order metrics for each topic partition.

    A record is out of order if one at a smaller offset has a later event time.
    """
    has_key = col("key").isNotNull()
    load_stats = (
        records.groupBy("partition_no", "key")
        .agg(count("*").alias("n"), F.sum(octet_length("value")).alias("n_bytes"))
        .groupBy("partition_no")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("n_bytes").alias("value_bytes"),
            count_if(has_key).alias("n_keys"),
            F.max(when(has_key, col("n"))).alias("top_key_records"),
        )
    )
    event_times = pin(
        decode_trades(records, ["event_time"], keep=RECORD_POSITION)
        .filter(col("event_timestamp").isNotNull())
        .drop("event_timestamp")
    )
    running_max_columns = {"newest_before": col("event_time")}
    lag_ms = col("newest_before") - col("event_time")
    out_of_order_stats = (
        with_running_max(
            event_times,
            ["partition_no"],
            col("record_offset"),
            block_offsets,
            running_max_columns,
        )
        .filter(lag_ms > 0)
        .groupBy("partition_no")
        .agg(count("*").alias("n_out_of_order"), F.max(lag_ms).alias("max_behind_ms"))
    )
    return load_stats.join(out_of_order_stats, "partition_no", "left").fillna(0)


def compute_consumer_lag(
    records: DataFrame, block_deliveries: int = 1 << 16
) -> DataFrame:
    """Compute each partition's appended count and consumer lag at the end of every non-empty minute.

    A delivery is assumed to arrive with the latest record in it or in any earlier delivery. Records
    are pre-aggregated by minute and delivery, so the windows process one row per partition and minute.
    """
    appended_us = unix_micros("appended_at")
    minute = col("minute")
    append_counts = pin(
        records.groupBy(
            "partition_no",
            "delivery_no",
            bucket_index(appended_us, MINUTE_US).alias("minute"),
        ).agg(count("*").alias("appended"), F.min(appended_us).alias("first_us"))
    )
    deliveries = append_counts.groupBy("delivery_no").agg(F.max(minute).alias("minute"))
    arrivals = with_running_max(
        deliveries, [], col("delivery_no"), block_deliveries, {"arrival": minute}, True
    )
    delivery_counts = lookup_join(
        append_counts, arrivals.drop("minute"), ["delivery_no"]
    ).select(
        "partition_no",
        col("arrival").alias("minute"),
        col("appended").alias("delivered"),
        "first_us",
    )
    partitions = append_counts.agg(collect_set("partition_no")).scalar()
    time_spine = (
        append_counts.select(minute)
        .distinct()
        .withColumn("partition_no", explode(partitions))
    )

    per_minute = (
        append_counts.select("partition_no", minute, "appended")
        .unionByName(delivery_counts, allowMissingColumns=True)
        .unionByName(time_spine, allowMissingColumns=True)
        .groupBy("partition_no", minute)
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("appended", "delivered")
            ],
            F.min("first_us").alias("first_us"),
        )
    )
    cumulative_window = Window.partitionBy("partition_no").orderBy(minute)
    reverse_window = Window.partitionBy("partition_no").orderBy(minute.desc())
    oldest_pending_us = F.min("first_us").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    as_of_us = (minute + 1) * MINUTE_US
    return per_minute.select(
        "partition_no",
        timestamp_micros(as_of_us).alias("as_of"),
        F.sum("appended").over(cumulative_window).alias("n_appended"),
        F.sum(col("appended") - col("delivered"))
        .over(cumulative_window)
        .alias("lag_records"),
        bucket_index(greatest(as_of_us - oldest_pending_us, lit(0)), 1_000).alias(
            "lag_ms"
        ),
    )
