"""Filter feed frames for publishing and encode them as keyed topic records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tickweave import defaults
from tickweave.functions import wire
from tickweave.functions.structs import flatten_struct
from tickweave.plans.sizing import lookup_join
from tickweave.schemas import ARRIVAL_COLUMNS


def get_subscribed_streams(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct ``stream_name`` values for a table of manually entered symbols."""
    non_null = subscriptions.filter(col("symbol").isNotNull())
    return non_null.select(wire.stream_name("symbol").alias("stream_name")).distinct()


def with_routing(frames: DataFrame) -> DataFrame:
    """Add the routing columns, parsing each frame once.

    ``stream_name`` and ``key`` (the payload's symbol) are null unless they were sent as strings.
    ``is_object`` and ``has_data`` indicate whether the frame and its payload are JSON objects.
    """
    header = col("_header")
    routing = struct(
        wire.json_string_or_null(header["stream"], "value", "$.stream").alias(
            "stream_name"
        ),
        wire.json_string_or_null(header["data"]["s"], "value", "$.data.s").alias("key"),
        header.isNotNull().alias("is_object"),
        header["data"].isNotNull().alias("has_data"),
    )
    parsed = flatten_struct(
        struct(wire.parse_frame_header(col("value")).alias("_header"))
    )
    return frames.select("*", parsed).select(*frames.columns, flatten_struct(routing))


def keep_keyed(routed: DataFrame) -> DataFrame:
    """Drop frames whose symbol is missing, null or empty."""
    return routed.filter(col("key") != "")


def keep_subscribed(routed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep only trade-channel frames for subscribed symbols."""
    return lookup_join(
        routed, get_subscribed_streams(subscriptions), ["stream_name"], "semi"
    )


def get_relayed_frames(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the frames that the relay publishes, each with its ``key``."""
    relayed = keep_subscribed(keep_keyed(with_routing(frames)), subscriptions)
    return relayed.select(*frames.columns, "key")


def encode_records(frames: DataFrame, topic: str = defaults.TOPIC) -> DataFrame:
    """Build topic records with the key and raw frame as UTF-8 bytes, plus any arrival metadata."""
    return frames.select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        lit(topic).alias("topic"),
        *[name for name in ARRIVAL_COLUMNS if name in frames.columns],
    )


def records_as_text(records: DataFrame) -> DataFrame:
    """Decode the key and value of topic records as text for display."""
    return records.select(wire.payload_text("key"), wire.payload_text("value"), "topic")


def get_rejected_frames(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the frames that the relay rejects, unchanged, with the first matching ``reason``."""
    subscribed = get_subscribed_streams(subscriptions).withColumn(
        "subscribed", lit(True)
    )
    reason = (
        when(~col("is_object"), "not_json")
        .when(~col("has_data"), "no_data")
        .when(col("key").isNull() | (col("key") == ""), "no_symbol")
        .when(col("subscribed").isNull(), "not_subscribed")
    )
    return (
        lookup_join(with_routing(frames), subscribed, ["stream_name"], "left")
        .select(*frames.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
