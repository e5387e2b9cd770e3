"""Serialize points to line protocol, a text format for writing to time-series databases.

A line is ``<measurement>,<tag>=<text> <field>=<number>,... <epoch nanoseconds>``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    unix_micros,
    when,
)

from tickweave.functions.numbers import is_finite
from tickweave.operators.series import POINT_FIELDS

# Timestamps are signed 64-bit nanoseconds, which cover the years 1677 to 2262.
_MAX_MICROSECONDS = (2**63 - 2) // 1_000


def _rejection_reason(tags: Sequence[str], fields: Sequence[str]) -> Column:
    """Return the first reason a point cannot be serialized, or null if it is valid."""
    is_invalid_measurement = coalesce("measurement", lit("")).rlike(
        r"\A(?:\z|[#\t\x00])"
    )
    is_in_range = F.abs(unix_micros("point_time")) <= _MAX_MICROSECONDS
    return (
        when(is_invalid_measurement, "bad_measurement")
        .when(array_contains(array(*tags).cast("array<string>"), ""), "empty_tag")
        .when(~is_in_range.eqNullSafe(True), "time_out_of_range")
        .when(
            coalesce(*[when(is_finite(name), 1) for name in fields]).isNull(),
            "no_value",
        )
    )


def get_rejected_points(
    points: DataFrame,
    tags: Sequence[str] = ("symbol",),
    fields: Sequence[str] = POINT_FIELDS,
) -> DataFrame:
    """Return the points that ``to_lines`` drops, each with its rejection ``reason``.

    A point is rejected for a measurement that is empty or would parse as a comment; an empty tag,
    which would merge it into the series without that tag; an out-of-range time; or no finite field.
    """
    return points.withColumn("reason", _rejection_reason(tags, fields)).dropna(
        subset="reason"
    )


def to_lines(
    points: DataFrame,
    tags: Sequence[str] = ("symbol",),
    fields: Sequence[str] = POINT_FIELDS,
) -> DataFrame:
    """Serialize each point to a ``line``, skipping those reported by ``get_rejected_points``.

    Null tags are omitted, as are null, NaN and infinite fields.
    """
    series_key = concat_ws(
        ",",
        _escape("measurement", ", "),
        *[_format_key_value(name, _escape(name, ", =")) for name in tags],
    )
    values = [when(is_finite(name), col(name)) for name in fields]
    field_set = concat_ws(",", *map(_format_key_value, fields, values))
    epoch_ns = unix_micros("point_time").cast("decimal(19, 0)") * 1_000
    line = concat_ws(" ", series_key, field_set, epoch_ns.cast("string"))
    return points.filter(_rejection_reason(tags, fields).isNull()).select(
        line.alias("line")
    )


def _format_key_value(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value.cast("string"))


def _escape(column: str, separators: str) -> Column:
    """Backslash-escape separators, backslashes and line breaks."""
    text = regexp_replace(column, rf"[\\{separators}]", r"\\$0")
    for line_break, escaped in (("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(line_break), lit(escaped))
    return text
