"""DuckDB common table expressions (CTEs) shared by the jobs' reference SQL queries."""

from tickweave.functions.clock import LAST_EPOCH_MS

IN_EPOCH_MS_RANGE = f"BETWEEN 0 AND {LAST_EPOCH_MS}"
TRADE_ORDER = "event_time, agg_trade_id NULLS FIRST, receipt_id"
TRADE_DATE = "DATE '1970-01-01' + CAST(event_time // 86400000 AS INTEGER)"
IS_USABLE = (
    f"symbol IS NOT NULL AND event_time {IN_EPOCH_MS_RANGE} "
    "AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0"
)
IS_CHARTABLE = (
    "symbol IS NOT NULL AND isfinite(total_quantity) AND total_quantity > 0 "
    "AND isfinite(average_price) AND average_price > 0"
)


def floor_to(expr: str, step: int | str) -> str:
    """Build SQL that floors an integer to a multiple of ``step``, including negative values."""
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


def _extract_integer(key: str) -> str:
    is_integer = f"json_type(payload, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(payload ->> '$.{key}' AS BIGINT) END"


def decode_query(source: str) -> str:
    """Build a query that adds trade columns decoded from the JSON ``frame`` in ``source``."""
    return f"""
    SELECT *,
           payload ->> '$.e' AS event_type,
           {_extract_integer("E")} AS event_time,
           payload ->> '$.s' AS symbol,
           {_extract_integer("a")} AS agg_trade_id,
           TRY_CAST(payload ->> '$.p' AS DOUBLE) AS price,
           TRY_CAST(payload ->> '$.q' AS DOUBLE) AS quantity,
           {_extract_integer("f")} AS first_trade_id,
           {_extract_integer("l")} AS last_trade_id,
           {_extract_integer("T")} AS trade_time,
           CASE WHEN json_type(payload, '$.m') = 'BOOLEAN'
                THEN (payload ->> '$.m') = 'true' END AS is_buyer_market,
           CASE WHEN event_time {IN_EPOCH_MS_RANGE} THEN event_time END AS event_ms,
           event_ms // 10000 * 10000 AS window_start_ms
    FROM (SELECT *, TRY_CAST(frame ->> '$.data' AS JSON) AS payload FROM {source})"""


def decode_table_ctes(table: str, cte_name: str) -> str:
    """Build CTEs that decode the topic records in ``table`` and expose them as ``cte_name``."""
    return f"""
raw_records AS (
    SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS frame,
           epoch_us(appended_at) AS appended_us
    FROM {table}),
{cte_name} AS MATERIALIZED ({decode_query("raw_records")})"""


RECORDS = decode_table_ctes("topic_records", "records")

USABLE_RECORDS = f"""{RECORDS},
kept AS (SELECT * FROM records WHERE {IS_USABLE})"""

FRAMES = """
subscribed AS (
    SELECT DISTINCT lower(symbol) || '@aggTrade' AS stream_name
    FROM subscriptions WHERE symbol IS NOT NULL),
frames AS MATERIALIZED (
    SELECT *, TRY_CAST(value AS JSON) AS frame,
           CASE WHEN json_type(frame, '$.stream') = 'VARCHAR'
                THEN frame ->> '$.stream' END AS stream_name,
           CASE WHEN json_type(frame, '$.data.s') = 'VARCHAR'
                THEN frame ->> '$.data.s' END AS key
    FROM feed_frames),
relayed AS (
    SELECT * FROM frames WHERE key <> '' AND stream_name IN (FROM subscribed))"""


def summary(source: str, final_only: bool = False) -> str:
    """Build the 10-second summary query for ``source``, optionally for finalized windows only."""
    is_final = (
        f"window_start_ms + 10000 <= (SELECT max(event_ms) - 15000 FROM {source})"
    )
    return f"""
    SELECT symbol, window_start_ms, sum(quantity) AS total_quantity, avg(price) AS average_price
    FROM {source}
    WHERE {is_final if final_only else "window_start_ms IS NOT NULL"}
    GROUP BY ALL"""


ON_TIME_RECORDS = """
deliveries AS (
    SELECT delivery_no, count(*) AS n_records, max(event_ms) AS newest_ms FROM records GROUP BY ALL
    UNION ALL SELECT NULL, 0, NULL),
batches AS (
    SELECT delivery_no, n_records, row_number() OVER in_order - 1 AS batch_no,
           max(newest_ms) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 15000
               AS watermark_ms,
           max(newest_ms) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 15000
               AS previous_watermark_ms
    FROM deliveries WINDOW in_order AS (ORDER BY delivery_no NULLS LAST)),
timely AS (
    SELECT records.* FROM records JOIN batches USING (delivery_no)
    WHERE window_start_ms + 10000 > coalesce(previous_watermark_ms, 0))"""

DELIVERIES = f"{RECORDS},{ON_TIME_RECORDS}"

USABLE_TRADES = f"""
used AS (
    SELECT *, event_time // 60000 * 60000 AS minute_ms, {TRADE_DATE} AS trade_date
    FROM trades WHERE {IS_USABLE})"""

RECEIPTS = f"""{USABLE_TRADES},
receipts AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {TRADE_ORDER}) - 1 AS trade_no
    FROM (SELECT DISTINCT * FROM used))"""

MINUTE_RETURNS = f"""{USABLE_TRADES},
closes AS (
    SELECT symbol, minute_ms, last(price ORDER BY {TRADE_ORDER}) AS close FROM used GROUP BY ALL),
minute_returns AS (
    SELECT now.symbol, now.minute_ms, ln(now.close / earlier.close) AS r
    FROM closes now JOIN closes earlier
      ON earlier.symbol = now.symbol AND earlier.minute_ms = now.minute_ms - 60000)"""

CURRENT_POINTS = """
current_points AS (
    SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time),
           epoch_us(point_time) AS point_us
    FROM series_points
    QUALIFY write_id = max(write_id) OVER (PARTITION BY measurement, symbol, point_time))"""

PRICE_SERIES = f"""{CURRENT_POINTS},
points AS (SELECT * FROM current_points WHERE measurement = 'trades_summary' AND {IS_CHARTABLE})"""

POINT_RETURNS = f"""{PRICE_SERIES},
point_returns AS (
    SELECT now.*, ln(now.average_price / earlier.average_price) AS r
    FROM points now JOIN points earlier
      ON earlier.symbol = now.symbol AND earlier.point_us = now.point_us - 10000000)"""
