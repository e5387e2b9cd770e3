"""Decode raw frames into typed trades, in batch or streaming, without failing on malformed input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json

from tickweave.functions import wire
from tickweave.functions.clock import to_timestamp
from tickweave.functions.structs import flatten_struct
from tickweave.schemas import TRADE_COLUMNS, WIRE_FIELDS


def parse_frames(
    records: DataFrame, columns: Sequence[str] = TRADE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the frame in ``value`` into a ``trade`` struct that uses the wire field names.

    A frame that matches the schema is parsed once. Other frames, such as those with ``data``
    encoded as a string, fall back to a second parse that unwraps ``data`` first.
    """
    wire_schema = ", ".join(" ".join(WIRE_FIELDS[name]) for name in columns)
    parsed_trade = wire.parse_frame(wire.payload_text(), f"data struct<{wire_schema}>")[
        "data"
    ]
    trade_json = wire.extract_trade_json(wire.json_object_or_null(wire.payload_text()))
    fallback_trade = from_json(
        wire.json_object_or_null(trade_json), wire_schema, wire.STRICT_JSON_OPTIONS
    )
    return records.select(*keep, coalesce(parsed_trade, fallback_trade).alias("trade"))


def rename_fields(
    parsed: DataFrame, columns: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Rename the fields of ``trade`` from wire keys to column names.

    The wire keys ``e`` and ``E`` differ only by case, so a default session cannot select them by
    name. Casting the struct renames its fields by position instead.
    """
    target_schema = ", ".join(f"{name} {WIRE_FIELDS[name][1]}" for name in columns)
    return parsed.withColumn("trade", col("trade").cast(f"struct<{target_schema}>"))


def parse_trades(
    records: DataFrame, columns: Sequence[str] = TRADE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the frame in ``value`` into flat ``columns``, leaving price and quantity as strings."""
    renamed = rename_fields(parse_frames(records, columns, keep), columns)
    return renamed.select(*keep, flatten_struct(col("trade")))


def cast_numbers(trades: DataFrame) -> DataFrame:
    """Cast price and quantity from string to double; non-numeric values become null."""
    numeric_columns = [name for name in ("price", "quantity") if name in trades.columns]
    return trades.withColumns(
        {name: col(name).try_cast("double") for name in numeric_columns}
    )


def with_event_timestamp(trades: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, the event-time column used by all windows and watermarks."""
    return trades.withColumn("event_timestamp", to_timestamp("event_time"))


def decode_trades(
    records: DataFrame, columns: Sequence[str] = TRADE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each record into a typed trade, passing through the input columns in ``keep``.

    An unparseable record yields null for every trade field; a missing or mistyped field does not
    affect the others. Selecting fewer ``columns`` reduces the parsing cost.
    """
    trades = cast_numbers(parse_trades(records, columns, keep))
    return with_event_timestamp(trades) if "event_time" in columns else trades
