"""Validation output tables: clean trades and quarantined raw records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from tickweave.schemas import RECORD_POSITION, TRADE_COLUMNS

_RAW_COLUMNS = ("key", "value", "broken_rules")
_TYPED_COLUMNS = (*TRADE_COLUMNS, "event_timestamp")


class ValidatedTables(NamedTuple):
    """Typed trades that passed validation, and quarantined records with their rule violations."""

    clean: DataFrame
    quarantine: DataFrame


def write_validated(validated_df: DataFrame, path: str) -> ValidatedTables:
    """Write the output of ``validate_records`` to ``verdict=clean`` and ``verdict=quarantine``.

    Both tables are partitions of a single write, so records are decoded only once and the
    tables are committed together or not at all.
    """
    is_clean = size("broken_rules") == 0
    output_df = validated_df.select(
        *RECORD_POSITION,
        "appended_at",
        *[when(is_clean, col(name)).alias(name) for name in _TYPED_COLUMNS],
        *[when(~is_clean, col(name)).alias(name) for name in _RAW_COLUMNS],
        when(is_clean, "clean").otherwise("quarantine").alias("verdict"),
    )
    output_df.write.partitionBy("verdict").parquet(path)
    stored_df = validated_df.sparkSession.read.schema(output_df.schema).parquet(path)
    return ValidatedTables(
        clean=stored_df.filter(col("verdict") == "clean").drop(
            "verdict", *_RAW_COLUMNS
        ),
        quarantine=stored_df.filter(col("verdict") == "quarantine").drop(
            "verdict", *_TYPED_COLUMNS
        ),
    )
