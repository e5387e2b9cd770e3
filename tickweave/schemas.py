"""Explicit schemas for the wire format and the input tables. Schemas are never inferred."""

# Trade wire format: maps each column name to its JSON key and wire type.
WIRE_FIELDS = {
    "event_type": ("e", "string"),
    "event_time": ("E", "bigint"),
    "symbol": ("s", "string"),
    "agg_trade_id": ("a", "bigint"),
    "price": ("p", "string"),
    "quantity": ("q", "string"),
    "first_trade_id": ("f", "bigint"),
    "last_trade_id": ("l", "bigint"),
    "trade_time": ("T", "bigint"),
    "is_buyer_market": ("m", "boolean"),
}

TRADE_COLUMNS = tuple(WIRE_FIELDS)

# Composite key that uniquely identifies a record within a topic.
RECORD_POSITION = ("partition_no", "record_offset")

# Sort columns that define the arrival order of frames.
ARRIVAL_COLUMNS = ("received_at", "frame_id")

TRADE_SCHEMA = (
    "event_type string, event_time bigint, symbol string, agg_trade_id bigint, price double, "
    "quantity double, first_trade_id bigint, last_trade_id bigint, trade_time bigint, "
    "is_buyer_market boolean"
)

DECODED_TRADE_SCHEMA = f"{TRADE_SCHEMA}, event_timestamp timestamp"

RECORD_SCHEMA = "key binary, value binary, topic string"

_LOG_SCHEMA = f"partition_no bigint, record_offset bigint, {RECORD_SCHEMA}, appended_at timestamp, delivery_no int"

TABLE_SCHEMAS = {
    "feed_frames": "frame_id bigint, connection_id bigint, received_at timestamp, value string",
    "topic_records": _LOG_SCHEMA,
    "misdated_records": _LOG_SCHEMA,
    "trades": f"receipt_id bigint, {TRADE_SCHEMA}",
    "restored_trades": (
        "restore_id bigint, event_time bigint, symbol string, price double, quantity double"
    ),
    "series_points": (
        "write_id bigint, measurement string, symbol string, point_time timestamp, "
        "total_quantity double, average_price double, written_at timestamp"
    ),
    "panel_requests": (
        "request_id bigint, measurement string, symbols array<string>, range_start timestamp, "
        "range_stop timestamp, step_seconds int"
    ),
    "instruments": (
        "symbol string, base_asset string, quote_asset string, tick_size double, step_size double"
    ),
    "subscriptions": "subscription_id bigint, symbol string",
}
