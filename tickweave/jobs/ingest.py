"""Ingestion jobs that relay raw frames, decode trades and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, octet_length, percentile_approx, unix_micros

from tickweave.functions import wire
from tickweave.jobs import sql
from tickweave.jobs.common import (
    drain,
    resolve_output_folder,
    read_frames,
    read_records,
)
from tickweave.operators import relay, validation
from tickweave.operators.decode import decode_trades
from tickweave.schemas import RECORD_POSITION, TRADE_COLUMNS
from tickweave.sources.checked_trades import write_validated
from tickweave.sources.tables import read_table, stream_table, write_table
from tickweave.sources.topic import FolderTopic
from tickweave.streaming.core import start_relay
from tickweave.streaming.replay import DeliveryReplay

FEED_TO_TOPIC_SQL = (
    f"WITH {sql.FRAMES} SELECT key, value, 'trades-raw' AS topic FROM relayed"
)


def feed_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay subscribed trade frames to a topic and return the topic's records.

    A frame is published if its stream is subscribed and its payload contains a symbol. The symbol
    is the record key, and the frame's unmodified bytes are the value.
    """
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/topic")
    frames = stream_table(spark, data_dir, "feed_frames")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    start_relay(frames, subscriptions, topic, drain(output)).awaitTermination()
    return relay.records_as_text(topic.read(spark))


def topic_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the feed in two runs and return the topic log with offsets and append times.

    Roughly the second half of the frames arrives after the first run has stopped. Offsets in each
    of the eight partitions start at 0, follow arrival order and stay contiguous across the restart.
    """
    output = resolve_output_folder(spark, output)
    frames = read_frames(spark, data_dir)
    received_us = unix_micros("received_at")
    median_us = frames.agg(percentile_approx(received_us, 0.5)).scalar()
    batched_frames = frames.withColumn(
        "delivery_no", (received_us > median_us).cast("int")
    )
    feed = DeliveryReplay(batched_frames, f"{output}/feed")
    topic = FolderTopic(f"{output}/topic")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    for delivery in feed.deliveries:
        feed.release([delivery])
        start_relay(
            feed.stream(), subscriptions, topic, drain(output)
        ).awaitTermination()
    text_columns = wire.payload_text("key"), wire.payload_text("value")
    return topic.read(spark).select(*RECORD_POSITION, *text_columns, "appended_at")


FRAME_QUARANTINE_SQL = f"""
WITH {sql.FRAMES}
SELECT frame_id,
       CASE WHEN json_type(frame) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_type(frame, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN coalesce(key, '') = '' THEN 'no_symbol'
            ELSE 'not_subscribed' END AS reason,
       strlen(value) AS n_bytes
FROM frames ANTI JOIN relayed USING (frame_id)"""


def frame_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine frames rejected by the relay, with the reason, for inspection and replay.

    The reason is the first of 'not_json', 'no_data', 'no_symbol' and 'not_subscribed' that applies.
    The ``quarantine`` table stores the raw frames; the result has their sizes but no payloads.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    rejects = relay.get_rejected_frames(read_frames(spark, data_dir), subscriptions)
    stored = write_table(
        rejects, f"{resolve_output_folder(spark, output)}/quarantine", ["reason"]
    )
    n_bytes = octet_length("value").cast("long").alias("n_bytes")
    return stored.select("frame_id", "reason", n_bytes)


TRADE_DECODE_SQL = f"""
WITH {sql.RECORDS}
SELECT partition_no, record_offset, {", ".join(TRADE_COLUMNS)},
       epoch_ms(event_ms) AS event_timestamp
FROM records"""


def trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into a typed trade; malformed records produce nulls.

    Each row retains its partition and offset. A missing or mistyped field does not affect the
    other fields.
    """
    return decode_trades(read_records(spark, data_dir), keep=RECORD_POSITION)


TRADE_VALIDATION_SQL = f"""
WITH {sql.RECORDS},
checks AS (
    SELECT partition_no, record_offset,
           coalesce(symbol, '') = '' AS no_symbol,
           event_ms IS NULL AS no_time,
           agg_trade_id IS NULL AS no_id,
           (isfinite(price) AND price > 0) IS NOT TRUE AS bad_price,
           (isfinite(quantity) AND quantity > 0) IS NOT TRUE AS bad_quantity,
           event_type IS DISTINCT FROM 'aggTrade' AS other_type,
           first_trade_id > last_trade_id AS id_order,
           symbol IS NOT NULL AND key IS DISTINCT FROM encode(symbol) AS key_mismatch
    FROM records)
SELECT partition_no, record_offset, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (partition_no, record_offset))
      INTO NAME rule VALUE broken)
WHERE broken"""


def trade_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the topic into valid trades and quarantined records, and return the rule violations.

    Every record is written under ``checked`` exactly once: typed if valid, otherwise raw with the
    rules it failed. Returns one row per record and failed rule.
    """
    validated = validation.validate_records(read_records(spark, data_dir))
    tables = write_validated(
        validated, f"{resolve_output_folder(spark, output)}/checked"
    )
    return tables.quarantine.select(
        *RECORD_POSITION, explode("broken_rules").alias("rule")
    )
