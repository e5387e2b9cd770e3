"""Append-only trade history, deduplicated by trade key and partitioned by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tickweave import schemas
from tickweave.functions.clock import utc_date
from tickweave.operators import archive
from tickweave.operators.decode import decode_trades
from tickweave.plans.workspace import pin
from tickweave.sources.appended import ParquetTable

_RECORD_ARRIVAL_ORDER = ("appended_at", *schemas.RECORD_POSITION)


class TradeHistory:
    """Stores ``trades`` and quarantines rows missing a symbol, id or time in ``set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        self.trades = ParquetTable(
            spark,
            f"{path}/trades",
            f"{schemas.TRADE_SCHEMA}, origin string, trade_date date",
            ["trade_date"],
            archive.TRADE_KEY,
        )
        self.set_aside = ParquetTable(
            spark,
            f"{path}/set_aside",
            f"{schemas.TRADE_SCHEMA}, origin string, source_row string",
        )

    def merge_receipts(self, receipts: DataFrame) -> None:
        """Insert new trades from typed receipts, keeping the lowest ``receipt_id`` per trade."""
        self._merge(receipts, "archive", ["receipt_id"], ["receipt_id"])

    def merge_records(self, records: DataFrame) -> None:
        """Insert new trades from raw topic records, keeping the earliest record per trade."""
        decoded = pin(
            decode_trades(records, keep=_RECORD_ARRIVAL_ORDER).drop("event_timestamp")
        )
        self._merge(decoded, "topic", _RECORD_ARRIVAL_ORDER, schemas.RECORD_POSITION)

    def _merge(
        self,
        df: DataFrame,
        origin: str,
        order_columns: Sequence[str],
        id_columns: Sequence[str],
    ) -> None:
        invalid_rows = (
            df.filter(~archive.is_archivable())
            .withColumns(
                {"origin": lit(origin), "source_row": concat_ws("/", *id_columns)}
            )
            .join(self.set_aside.read(), ["origin", "source_row"], "anti")
        )
        self.set_aside.append(invalid_rows)

        new_trades = archive.keep_first_arrivals(
            df.filter(archive.is_archivable()), order_columns
        )
        new_trades = archive.find_new_trades(new_trades, self.trades.read())
        metadata_columns = {"origin": lit(origin), "trade_date": utc_date("event_time")}
        self.trades.append(new_trades.withColumns(metadata_columns))
