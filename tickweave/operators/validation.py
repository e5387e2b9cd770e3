"""Validate records against the wire format and trades against instrument reference data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    is_valid_utf8,
    isnan,
    lit,
    rint,
    try_divide,
    when,
)

from tickweave.functions import wire
from tickweave.functions.numbers import is_finite_positive
from tickweave.operators.decode import decode_trades
from tickweave.plans.sizing import lookup_join
from tickweave.schemas import WIRE_FIELDS


def _violation_conditions() -> dict[str, Column]:
    """Map each wire-format rule to a condition that is true when a record violates it."""
    symbol = col("symbol")
    return {
        "no_symbol": symbol.isNull() | (symbol == ""),
        "no_time": col("event_timestamp").isNull(),
        "no_id": col("agg_trade_id").isNull(),
        "bad_price": ~is_finite_positive("price").eqNullSafe(True),
        "bad_quantity": ~is_finite_positive("quantity").eqNullSafe(True),
        "other_type": ~col("event_type").eqNullSafe(wire.TRADE_CHANNEL),
        "id_order": col("first_trade_id") > col("last_trade_id"),
        "key_mismatch": symbol.isNotNull()
        & ~col("key").eqNullSafe(symbol.cast("binary")),
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Add the decoded trade columns and a ``broken_rules`` array, empty for valid records."""
    violations = array(
        *[when(condition, rule) for rule, condition in _violation_conditions().items()]
    )
    trades = decode_trades(records, keep=records.columns)
    return trades.withColumn("broken_rules", array_compact(violations))


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Report the record count and first and last seen times per payload key and JSON type.

    The decoder ignores unknown keys and converts mistyped values to null, so use this profile to
    detect schema drift in the exchange feed. ``declared`` flags the keys in the wire schema.
    """
    text = wire.payload_text()
    members = wire.json_members(wire.json_object_or_null(text), "$.data")
    return (
        records.filter(is_valid_utf8(text))
        .select("appended_at", explode_outer(members).alias("field", "member"))
        .filter(col("field").isNotNull())
        .groupBy(
            "field",
            wire.json_type(col("member")).alias("json_type"),
            col("field")
            .isin([key for key, _ in WIRE_FIELDS.values()])
            .alias("declared"),
        )
        .agg(
            count("*").alias("n_records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def count_listing_violations(
    trades: DataFrame, instruments: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Count tick size and step size violations per symbol, and flag whether it is listed.

    ``tolerance`` is the fraction of an increment allowed for floating-point error.
    """

    def count_violations(value_column: str, increment_column: str) -> Column:
        steps = when(
            is_finite_positive(increment_column),
            try_divide(value_column, increment_column),
        )
        # Infinite or NaN steps give a NaN distance, which Spark treats as greater than any number.
        distance = F.abs(steps - rint(steps))
        return count_if((distance > tolerance) & ~isnan(distance))

    listing = instruments.select(
        "symbol", "tick_size", "step_size", lit(True).alias("listed")
    )
    return (
        lookup_join(
            trades.select("symbol", "price", "quantity"), listing, ["symbol"], "left"
        )
        .groupBy("symbol", col("listed").isNotNull().alias("listed"))
        .agg(
            count("*").alias("n_trades"),
            count_violations("price", "tick_size").alias("n_off_tick"),
            count_violations("quantity", "step_size").alias("n_off_step"),
        )
    )
