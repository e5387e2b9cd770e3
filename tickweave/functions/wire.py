"""Column expressions for JSON frames of the form ``{"stream": ..., "data": {...}}``."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    length,
    lit,
    lower,
    octet_length,
    schema_of_variant,
    size,
    substring_index,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

TRADE_CHANNEL = "aggTrade"

# Spark's JSON reader accepts single quotes and unquoted NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches strings that could be a JSON object, array, boolean or number that Spark read as text.
_AMBIGUOUS_JSON_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*)\z)'


def stream_name(symbol: Column | str, channel: str = TRADE_CHANNEL) -> Column:
    """Build the exchange's stream name for a symbol and channel."""
    # ``lower`` takes seconds per executor to load Unicode tables, which few symbols need.
    is_ascii = length(symbol) == octet_length(symbol)
    lowercased = when(is_ascii, translate(symbol, ascii_uppercase, ascii_lowercase))
    return concat(lowercased.otherwise(lower(symbol)), lit(f"@{channel}"))


def payload_text(column: str = "value") -> Column:
    """Cast a binary payload to a string. Unlike ``decode``, a cast tolerates invalid UTF-8."""
    return col(column).cast("string")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _parse_first_value(
    text: Column, schema: str, func: Callable[[Column], Column]
) -> Column:
    """Parse the first JSON value in ``text`` and apply ``func``; return null on schema mismatch."""
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unread"}
    parsed = from_json(text, f"{schema}, _unread string", options)
    return _let(parsed, lambda record: when(record["_unread"].isNull(), func(record)))


def _parse_single_object(text: Column, schema: str) -> Column:
    """Parse ``text`` if it is exactly one JSON object matching ``schema``; otherwise return null.

    Spark stops parsing after the first value and ignores trailing content. To detect that, parse
    the text as the middle of a three-element array, between two sentinels containing its hash.
    """
    sentinel = concat(lit('{"_seal":'), xxhash64(text).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"three":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def unwrap(parsed: Column) -> Column:
        first, middle, last = (get(parsed["three"], index) for index in range(3))
        sentinels_match = (first["_seal"] == last["_seal"]) & (
            first["_seal"] == xxhash64(text)
        )
        return when(
            sentinels_match & (size(parsed["three"]) == 3), middle.dropFields("_seal")
        )

    return _parse_first_value(
        wrapped, f"three array<struct<{schema}, _seal bigint>>", unwrap
    )


def parse_frame(frame: Column, schema: str) -> Column:
    """Parse a frame that is a single JSON object matching ``schema``, which must include ``data``.

    The fast path skips the sentinel check when a frame's last two characters are its only closing
    braces. If ``data`` is an object, the parser has consumed both, so nothing can trail them.
    """
    prefix_length = octet_length(substring_index(frame, "}", 1))
    use_fast_path = frame.endswith("}}") & (prefix_length + 2 == octet_length(frame))

    def keep_if_has_data(parsed: Column) -> Column:
        return when(parsed["data"].isNotNull(), parsed.dropFields("_unread"))

    fast_path_result = _parse_first_value(
        when(use_fast_path, frame), schema, keep_if_has_data
    )
    return coalesce(fast_path_result, _parse_single_object(frame, schema))


def json_object_or_null(text: Column) -> Column:
    """Return ``text`` if it is a single JSON object, ignoring surrounding whitespace, else null."""
    return _let(
        text,
        lambda value: when(
            _parse_single_object(value, "unused string").isNotNull(), value
        ),
    )


def extract_trade_json(frame: Column | str) -> Column:
    """Extract a frame's ``data`` field as JSON text, unquoted if it was sent as a string."""
    return get_json_object(frame, "$.data")


def parse_frame_header(frame: Column) -> Column:
    """Parse ``stream`` and ``data.s`` into a struct, as strings regardless of their JSON type.

    Return null unless the frame is a JSON object. Frames with non-object ``data`` are reparsed.
    """
    schema = "stream string, data struct<s: string>"
    fallback = from_json(json_object_or_null(frame), schema, STRICT_JSON_OPTIONS)
    return coalesce(parse_frame(frame, schema), fallback)


def json_string_or_null(text: Column, frame: Column | str, path: str) -> Column:
    """Return ``text``, read from ``path`` in a frame, if it was a JSON string, else null.

    The number 7 must not become the symbol "7". The frame is reparsed only for ambiguous text.
    """
    variant = try_variant_get(try_parse_json(frame), path, "variant")
    return when(
        ~text.rlike(_AMBIGUOUS_JSON_PATTERN) | (schema_of_variant(variant) == "STRING"),
        text,
    )


def json_members(document: Column | str, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map, or null if there is no object at that path."""
    return try_variant_get(try_parse_json(document), path, "map<string, variant>")


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = coalesce(schema_of_variant(variant), lit("VOID"))
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
