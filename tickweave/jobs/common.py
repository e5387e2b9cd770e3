"""Shared job helpers for reading inputs, resolving output folders and configuring streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators.series import get_price_series
from tickweave.plans.workspace import new_scratch_path
from tickweave.schemas import RECORD_POSITION
from tickweave.sources.tables import read_table
from tickweave.streaming.replay import DeliveryReplay
from tickweave.streaming.runner import Run


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the shared scratch space."""
    return output or new_scratch_path(spark, "job")


def drain(output: str) -> Run:
    """Configure a run that processes its backlog and stops, checkpointing under ``output``."""
    return Run(f"{output}/checkpoint", trigger=None)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained topic records."""
    return read_table(spark, data_dir, "topic_records")


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw frames received from the exchange."""
    return read_table(spark, data_dir, "feed_frames")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trade archive."""
    return read_table(spark, data_dir, "trades")


def read_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each summary point, keeping only chartable points."""
    return get_price_series(read_table(spark, data_dir, "series_points"))


def stage_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str,
    columns: Sequence[str] = (*RECORD_POSITION, "value"),
) -> DeliveryReplay:
    """Stage ``columns`` of the retained topic records for replay, one delivery at a time."""
    records = read_records(spark, data_dir).select("delivery_no", *columns)
    return DeliveryReplay(records, f"{output}/topic")
