"""Trade archive maintenance: deduplication, merges, repairs, gap detection and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.jobs import sql
from tickweave.jobs.common import resolve_output_folder, read_records, read_trades
from tickweave.operators import archive, distributions, repair
from tickweave.sources.tables import read_table, write_table
from tickweave.sources.trade_history import TradeHistory

TRADE_DEDUP_SQL = """
SELECT receipt_id, symbol, agg_trade_id, event_time, price, quantity,
       count(*) OVER copies AS n_copies
FROM trades
WINDOW copies AS (PARTITION BY symbol, agg_trade_id,
                               CASE WHEN symbol IS NULL OR agg_trade_id IS NULL THEN receipt_id END)
QUALIFY row_number() OVER (copies ORDER BY receipt_id) = 1"""


def trade_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate resent and replayed trades in the archive, and count the copies of each.

    The first row received per symbol and trade id is written to ``trades`` with all its columns.
    Rows with a null symbol or trade id are duplicates only if they also share a receipt id.
    """
    deduplicated = archive.deduplicate_trades(read_trades(spark, data_dir))
    return write_table(
        deduplicated, f"{resolve_output_folder(spark, output)}/trades"
    ).select(
        "receipt_id",
        "symbol",
        "agg_trade_id",
        "event_time",
        "price",
        "quantity",
        "n_copies",
    )


TRADE_ARCHIVE_MERGE_SQL = f"""
WITH {sql.RECORDS},
candidates AS (
    SELECT *, 'archive' AS origin FROM trades
    UNION ALL BY NAME SELECT *, 'topic' AS origin FROM records)
SELECT symbol, agg_trade_id, {sql.TRADE_DATE} AS trade_date, event_time, price, quantity, origin
FROM candidates
WHERE symbol IS NOT NULL AND agg_trade_id IS NOT NULL AND event_time {sql.IN_EPOCH_MS_RANGE}
WINDOW by_arrival AS (PARTITION BY symbol, agg_trade_id
                      ORDER BY origin, receipt_id, appended_us, partition_no, record_offset)
QUALIFY row_number() OVER by_arrival = 1"""


def trade_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the trade history from the archive, then insert missing trades from the topic.

    The merge is insert-only and idempotent. Rows missing a symbol, trade id or valid event time
    are quarantined. ``origin`` records the source of each trade.
    """
    history = TradeHistory(spark, f"{resolve_output_folder(spark, output)}/history")
    history.merge_receipts(read_trades(spark, data_dir))
    history.merge_records(read_records(spark, data_dir))
    return history.trades.read().select(
        "symbol",
        "agg_trade_id",
        "trade_date",
        "event_time",
        "price",
        "quantity",
        "origin",
    )


TRADE_REPAIR_SQL = f"""
WITH listed AS (
    SELECT upper(trim(symbol, ' ')) AS spelling, min(symbol) AS listed_symbol
    FROM instruments GROUP BY ALL HAVING count(*) = 1),
mended AS (
    SELECT receipt_id, symbol AS sent_symbol, event_time AS sent_event_time, listed_symbol,
           [ms for ms in [event_time, event_time::HUGEINT * 1000, event_time // 1000,
                          event_time // 1000000]
            if trade_time {sql.IN_EPOCH_MS_RANGE} AND abs(ms - trade_time) <= 60000][1] AS fitting_ms
    FROM trades LEFT JOIN listed ON spelling = upper(trim(symbol, ' ')))
SELECT receipt_id, sent_symbol, coalesce(listed_symbol, sent_symbol) AS symbol, sent_event_time,
       coalesce(fitting_ms::BIGINT, sent_event_time) AS event_time
FROM mended WHERE listed_symbol <> sent_symbol OR fitting_ms <> sent_event_time"""


def trade_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and corrected values for trades with a repairable symbol or time unit.

    Without repair, these trades are missed by every per-symbol statistic. Symbols are validated
    against the instruments table, and time units against the trade time.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return (
        repair.repair_trades(read_trades(spark, data_dir), instruments)
        .filter(repair.was_repaired())
        .select("receipt_id", "sent_symbol", "symbol", "sent_event_time", "event_time")
    )


TRADE_ID_GAPS_SQL = """
SELECT symbol, lag(agg_trade_id) OVER by_id + 1 AS first_missing,
       TRY(agg_trade_id - 1) AS last_missing,
       lag(max(event_time)) OVER by_id AS from_ms, min(event_time) AS to_ms
FROM trades WHERE symbol IS NOT NULL AND agg_trade_id IS NOT NULL
GROUP BY symbol, agg_trade_id
WINDOW by_id AS (PARTITION BY symbol ORDER BY agg_trade_id)
QUALIFY first_missing <= last_missing"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of trade ids missing from the archive so that they can be backfilled.

    ``from_ms`` and ``to_ms`` are the event times on either side of a gap. Ids before a symbol's
    first trade or after its last do not count as missing.
    """
    return archive.find_id_gaps(read_trades(spark, data_dir))


def distinct_trade_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly cardinality sketches and use them to estimate distinct trade counts.

    Return one row per hour, one per day and a grand total. ``n_rows`` well above ``approx_trades``
    indicates duplicates, at a much lower cost than a full deduplication.
    """
    sketches = distributions.build_hourly_trade_sketches(read_trades(spark, data_dir))
    stored_sketches = write_table(
        sketches, f"{resolve_output_folder(spark, output)}/hourly_sketches"
    )
    return distributions.estimate_distinct_trades(stored_sketches)
