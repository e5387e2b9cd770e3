"""Inspect a stopped summary query's state and simulate a lost write acknowledgement."""

import json
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, unix_millis

from tickweave.sources import files
from tickweave.streaming.replay import DeliveryReplay
from tickweave.streaming.runner import BatchWriter, Run, start_foreach_batch

_OPEN_WINDOW_SCHEMA = (
    "symbol string, window_start_ms bigint, total_quantity double, average_price double, "
    "watermark_ms bigint"
)
# Spark's aggregation buffer holds a sum for the volume, and a sum and count for the average price.
_RUNNING_TOTALS_TYPE = "struct<quantity: double, price: double, n_prices: bigint>"


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the open windows and final watermark of a stopped ``start_summary`` query.

    Uses Spark's state data source and does not modify the checkpoint.
    """
    commits = files.matching(spark, f"{checkpoint}/commits/[0-9]*")
    if not commits:
        return spark.createDataFrame([], _OPEN_WINDOW_SCHEMA)
    batch_id = max(int(path.rpartition("/")[2]) for path in commits)
    commit = json.loads(
        files.read_text(spark, f"{checkpoint}/commits/{batch_id}").splitlines()[1]
    )
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    totals = col("value").cast(_RUNNING_TOTALS_TYPE)
    return state.select(
        "key.symbol",
        unix_millis("key.window.start").alias("window_start_ms"),
        totals["quantity"].alias("total_quantity"),
        try_divide(totals["price"], totals["n_prices"]).alias("average_price"),
        lit(commit["nextBatchWatermarkMs"]).cast("long").alias("watermark_ms"),
    )


def simulate_lost_acknowledgement(
    replay: DeliveryReplay,
    transform: Callable[[DataFrame], DataFrame],
    writer: BatchWriter,
    run: Run,
) -> list[int]:
    """Replay a topic into ``writer``, fail after its last write, then restart the query.

    The rows are written but the batch is not committed, so Spark reprocesses it on restart.
    Returns the batch ids in the order the writer received them.
    """
    written_batch_ids = []

    def write_and_fail_once(batch: DataFrame, batch_id: int) -> None:
        writer(batch, batch_id)
        written_batch_ids.append(batch_id)
        if len(written_batch_ids) == len(replay.deliveries):
            raise ConnectionError(
                f"drill: the acknowledgement of batch {batch_id} was lost"
            )

    def start_query(records: DataFrame, run: Run):
        return start_foreach_batch(transform(records), write_and_fail_once, run)

    try:
        replay.play(start_query, run)
    except StreamingQueryException:
        if len(written_batch_ids) != len(replay.deliveries):
            raise
        start_query(
            replay.stream(), Run(run.checkpoint, None, run.settings)
        ).awaitTermination()
    return written_batch_ids
