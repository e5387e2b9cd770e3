"""Debugging jobs that expose the intermediate output of each stage of the main pipeline.

Use these to find the stage that dropped or corrupted a trade. Frames keep their ``frame_id`` and
records keep their partition and offset, so that a row can be traced across stages.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    md5,
    octet_length,
    to_json,
    try_validate_utf8,
    unix_millis,
    when,
)

from tickweave import defaults
from tickweave.functions import wire
from tickweave.jobs import sql
from tickweave.jobs.common import (
    drain,
    resolve_output_folder,
    read_frames,
    read_records,
    stage_deliveries,
)
from tickweave.jobs.summary import TWO_RUNS, replay_summary, summarize_in_two_runs
from tickweave.operators import decode, relay
from tickweave.operators.series import POINT_FIELDS, POINT_KEY
from tickweave.operators.summary import (
    flatten_summary,
    summarize_records,
    to_points,
    to_tagged_points,
)
from tickweave.schemas import RECORD_POSITION
from tickweave.sources.appended import BatchTable, ParquetTable
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.tables import read_table, stream_table
from tickweave.sources.topic import FolderTopic
from tickweave.streaming.core import start_summary
from tickweave.streaming.runner import (
    BatchWriter,
    drain_into_table,
    start_foreach_batch,
)

# Relay: feed to topic

KEY_EXTRACT_SQL = f"WITH {sql.FRAMES} SELECT frame_id, key FROM frames"


def key_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each frame's routing key: the payload symbol, if it is a string."""
    return relay.with_routing(read_frames(spark, data_dir)).select("frame_id", "key")


KEYLESS_FILTER_SQL = f"{KEY_EXTRACT_SQL} WHERE key <> ''"


def keyless_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out frames with a null or empty routing key."""
    return relay.keep_keyed(key_extract(spark, data_dir))


SUBSCRIPTION_FILTER_SQL = f"""
WITH {sql.FRAMES} SELECT frame_id, stream_name FROM frames JOIN subscribed USING (stream_name)"""


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames received on the trade channel of a subscribed symbol."""
    routed = relay.with_routing(read_frames(spark, data_dir))
    subscribed = relay.keep_subscribed(
        routed, read_table(spark, data_dir, "subscriptions")
    )
    return subscribed.select("frame_id", "stream_name")


RECORD_ENCODE_SQL = f"""
WITH {sql.FRAMES}
SELECT hex(key) AS key_hex, hex(value) AS value_hex, 'trades-raw' AS topic
FROM frames WHERE key <> ''"""


def record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each keyed frame as a topic record, and return its key and value in hex."""
    keyed = relay.keep_keyed(relay.with_routing(read_frames(spark, data_dir)))
    return relay.encode_records(keyed).select(
        F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"), "topic"
    )


TOPIC_PUBLISH_SQL = f"""
WITH {sql.FRAMES}
SELECT key, count(*) AS n_records, CAST(sum(strlen(value)) AS BIGINT) AS value_bytes
FROM frames WHERE key <> '' GROUP BY ALL"""


def topic_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every keyed frame, subscribed or not, and return record and byte counts per key."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/topic")
    keyed = relay.keep_keyed(
        relay.with_routing(stream_table(spark, data_dir, "feed_frames"))
    )
    drain(output).start(
        spark, topic.writer(relay.encode_records(keyed))
    ).awaitTermination()
    return (
        relay.records_as_text(topic.read(spark))
        .groupBy("key")
        .agg(
            count("*").alias("n_records"),
            F.sum(octet_length("value")).alias("value_bytes"),
        )
    )


# Decoding: topic records to typed trades

TOPIC_SCAN_SQL = """
SELECT partition_no, record_offset, topic, hex(key) AS key_hex, md5(value) AS value_md5
FROM topic_records"""


def topic_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the topic as a stream, and return each record with a checksum of its value."""
    output = resolve_output_folder(spark, output)
    consumed = stream_table(spark, data_dir, "topic_records").select(
        *RECORD_POSITION,
        "topic",
        F.hex("key").alias("key_hex"),
        md5("value").alias("value_md5"),
    )
    return drain_into_table(consumed, f"{output}/consumed", drain(output))


PAYLOAD_TO_STRING_SQL = """
SELECT partition_no, record_offset, TRY(decode(value)) AS frame FROM topic_records"""


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's value to a string, or null if it is not valid UTF-8."""
    frame = try_validate_utf8(wire.payload_text()).alias("frame")
    return read_table(spark, data_dir, "topic_records").select(*RECORD_POSITION, frame)


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``data`` field of each record's frame, or null if it is missing or malformed."""
    trade_json = wire.extract_trade_json(
        wire.json_object_or_null(wire.payload_text())
    ).alias("document")
    return read_records(spark, data_dir).select(*RECORD_POSITION, trade_json)


def trade_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload with the fixed schema, and return it as JSON with wire-format keys."""
    parsed = decode.parse_frames(read_records(spark, data_dir), keep=RECORD_POSITION)
    return parsed.withColumn("trade", to_json("trade"))


def field_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed payload as JSON with descriptive field names."""
    parsed = decode.parse_frames(read_records(spark, data_dir), keep=RECORD_POSITION)
    return decode.rename_fields(parsed).withColumn("trade", to_json("trade"))


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parsed payload into ten columns, without casting price or quantity."""
    return decode.parse_trades(read_records(spark, data_dir), keep=RECORD_POSITION)


NUMERIC_CAST_SQL = f"""
WITH {sql.RECORDS} SELECT partition_no, record_offset, price, quantity FROM records"""


def numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's price and quantity to numbers; non-numeric values become null."""
    records = read_records(spark, data_dir)
    return decode.decode_trades(records, ["price", "quantity"], keep=RECORD_POSITION)


EVENT_TIMESTAMP_SQL = f"""
WITH {sql.RECORDS}
SELECT partition_no, record_offset, event_time, epoch_ms(event_ms) AS event_timestamp
FROM records"""


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's event time to a timestamp, or null outside the years 1970 to 9999."""
    return decode.decode_trades(
        read_records(spark, data_dir), ["event_time"], keep=RECORD_POSITION
    )


# Aggregation: trades to points

TUMBLING_WINDOW_SQL = f"""
WITH {sql.RECORDS}
SELECT partition_no, record_offset, window_start_ms, window_start_ms + 10000 AS window_end_ms
FROM records WHERE event_ms IS NOT NULL"""


def tumbling_window(
    spark: SparkSession, data_dir: str, window: str = defaults.WINDOW
) -> DataFrame:
    """Assign each record with an event timestamp to its half-open tumbling window."""
    return (
        event_timestamp(spark, data_dir)
        .select(*RECORD_POSITION, F.window("event_timestamp", window))
        .select(
            *RECORD_POSITION,
            unix_millis("window.start").alias("window_start_ms"),
            unix_millis("window.end").alias("window_end_ms"),
        )
    )


SYMBOL_WINDOW_GROUP_SQL = f"""
WITH {sql.RECORDS}
SELECT symbol, window_start_ms, count(*) AS n_trades
FROM records WHERE event_ms IS NOT NULL GROUP BY ALL"""


def symbol_window_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol and window."""
    return flatten_summary(
        summarize_records(read_records(spark, data_dir)), ["n_trades"]
    )


TOTAL_QUANTITY_SQL = f"""
WITH {sql.RECORDS} SELECT * EXCLUDE (average_price) FROM ({sql.summary("records")})"""


def total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traded volume per symbol and window."""
    return flatten_summary(
        summarize_records(read_records(spark, data_dir)), ["total_quantity"]
    )


AVERAGE_PRICE_SQL = f"""
WITH {sql.RECORDS} SELECT * EXCLUDE (total_quantity) FROM ({sql.summary("records")})"""


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean price per symbol and window."""
    return flatten_summary(
        summarize_records(read_records(spark, data_dir)), ["average_price"]
    )


_POINTS = f"""{sql.RECORDS},
points AS (
    SELECT 'trades_summary' AS measurement, symbol, epoch_ms(window_start_ms) AS point_time,
           total_quantity, average_price
    FROM ({sql.summary("records")}))"""


def _compute_summary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(summarize_records(read_records(spark, data_dir)))


WINDOW_START_SQL = f"WITH {_POINTS} SELECT symbol, point_time FROM points"


def window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary point's timestamp, which is the start of its window."""
    return _compute_summary_points(spark, data_dir).select("symbol", "point_time")


POINT_MAPPING_SQL = f"""
WITH {_POINTS}
SELECT measurement, 'symbol' AS tag, symbol AS tag_value, field, field_value, point_time AS time
FROM points UNPIVOT INCLUDE NULLS (field_value FOR field IN (total_quantity, average_price))"""


def point_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the points to time-series database tags and fields, with one row per field."""
    return to_tagged_points(_compute_summary_points(spark, data_dir)).select(
        "measurement",
        explode("tags").alias("tag", "tag_value"),
        explode("fields").alias("field", "field_value"),
        "time",
    )


SERIES_SINK_SQL = f"""
WITH {_POINTS} SELECT CAST(point_time AS DATE) AS point_date, * FROM points"""


def series_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all summary points to a series store, and return them with their partition date."""
    store = SeriesStore(spark, f"{resolve_output_folder(spark, output)}/series")
    store.write(_compute_summary_points(spark, data_dir))
    return store.points().select("point_date", *POINT_KEY, *POINT_FIELDS)


# Streaming execution

WATERMARK_SQL = f"""
WITH {sql.DELIVERIES} SELECT batch_no, greatest(watermark_ms, 0) AS watermark_ms FROM batches"""


def watermark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic and return the watermark used by each micro-batch."""
    _, progress_log = replay_summary(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    return progress_log.read().select("batch_no", "watermark_ms")


def _make_batch_no_writer(table: ParquetTable) -> BatchWriter:
    """Create an idempotent batch writer that tags each row with its ``batch_no``."""
    sink = BatchTable(table)
    return lambda df, batch_no: sink.write(
        df.withColumn("batch_no", lit(batch_no)), batch_no
    )


APPEND_FINALIZE_SQL = f"""
WITH {sql.DELIVERIES}
SELECT symbol, window_start_ms, count(*) AS n_trades, batch_no
FROM timely JOIN batches
  ON window_start_ms + 10000 > coalesce(previous_watermark_ms, 0)
 AND window_start_ms + 10000 <= watermark_ms
GROUP BY ALL"""


def append_finalize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic and return each emitted window's trade count and micro-batch number."""
    output = resolve_output_folder(spark, output)
    schema = "symbol string, window_start_ms bigint, n_trades bigint, batch_no bigint"
    emitted_table = ParquetTable(spark, f"{output}/emitted", schema)

    def start_query(records: DataFrame, run):
        windows = flatten_summary(summarize_records(records), ["n_trades"])
        return start_foreach_batch(windows, _make_batch_no_writer(emitted_table), run)

    replay = stage_deliveries(spark, data_dir, output, ["value"])
    replay.play(start_query, drain(output), closing_batch=True)
    return emitted_table.read()


LATE_DATA_DROP_SQL = f"""
WITH {sql.DELIVERIES}
SELECT symbol, window_start_ms, count(*) AS n_dropped
FROM records ANTI JOIN timely USING (partition_no, record_offset)
WHERE event_ms IS NOT NULL GROUP BY ALL"""


def late_data_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the trades a replay dropped per finalized window: topic count minus emitted count."""
    emitted = append_finalize(spark, data_dir, output).drop("batch_no")
    max_event_ms = event_timestamp(spark, data_dir).agg(
        F.max(unix_millis("event_timestamp"))
    )
    finalize_after_ms = 1_000 * (defaults.WINDOW_SECONDS + defaults.DELAY_SECONDS)
    return (
        symbol_window_group(spark, data_dir)
        .filter(col("window_start_ms") + finalize_after_ms <= max_event_ms.scalar())
        .unionByName(emitted.withColumn("n_trades", -col("n_trades")))
        .groupBy("symbol", "window_start_ms")
        .agg(F.sum("n_trades").alias("n_dropped"))
        .filter(col("n_dropped") != 0)
    )


MICROBATCH_TRIGGER_SQL = f"""
WITH {sql.RECORDS}
SELECT symbol, count(*) AS n_points, epoch_ms(max(window_start_ms)) AS last_point_time
FROM ({sql.summary("records", final_only=True)}) GROUP BY ALL"""


def microbatch_trigger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = "100 milliseconds",
) -> DataFrame:
    """Summarize all available data on a processing-time trigger, and report progress per symbol."""
    output = resolve_output_folder(spark, output)
    store = SeriesStore(spark, f"{output}/series")
    run = replace(drain(output), trigger=trigger)
    query = start_summary(stream_table(spark, data_dir, "topic_records"), store, run)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return (
        store.writes()
        .groupBy("symbol")
        .agg(count("*").alias("n_points"), F.max("point_time").alias("last_point_time"))
    )


CHECKPOINT_RESUME_SQL = f"""
WITH {TWO_RUNS}
SELECT CASE WHEN window_start_ms + 10000 <= (FROM first_run) THEN 1 ELSE 2 END AS run_no, symbol,
       count(*) AS n_points, sum(total_quantity) AS total_quantity
FROM ({sql.summary("timely", final_only=True)}) GROUP BY 1, 2"""


def checkpoint_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, resume_at: int = 3
) -> DataFrame:
    """Report per-symbol output totals before (run 1) and after (run 2) a checkpoint restart."""
    output = resolve_output_folder(spark, output)
    store, stopped_at = summarize_in_two_runs(spark, data_dir, output, resume_at)
    run_no = when(col("stored_at") <= stopped_at, 1).otherwise(2).alias("run_no")
    return (
        store.writes()
        .groupBy(run_no, "symbol")
        .agg(
            count("*").alias("n_points"),
            F.sum("total_quantity").alias("total_quantity"),
        )
    )


BATCH_CALLBACK_SQL = """
SELECT dense_rank() OVER (ORDER BY delivery_no) - 1 AS batch_no, partition_no,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset, count(*) AS n_records
FROM topic_records GROUP BY delivery_no, partition_no"""


def batch_callback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each micro-batch's offset range per partition with a ``foreachBatch`` callback."""
    output = resolve_output_folder(spark, output)
    schema = (
        "batch_no bigint, partition_no bigint, first_offset bigint, last_offset bigint, "
        "n_records bigint"
    )
    offsets_table = ParquetTable(spark, f"{output}/offsets", schema)

    def write_offsets(batch: DataFrame, batch_no: int) -> None:
        offset_ranges = batch.groupBy("partition_no").agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            count("*").alias("n_records"),
        )
        _make_batch_no_writer(offsets_table)(offset_ranges, batch_no)

    stage_deliveries(spark, data_dir, output, RECORD_POSITION).play(
        lambda records, run: start_foreach_batch(
            records.select(*RECORD_POSITION), write_offsets, run
        ),
        drain(output),
    )
    return offsets_table.read()
