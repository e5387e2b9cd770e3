"""Checkpointing and shared scratch storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tickweave-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch directory, truncating the lineage."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_coalesced(rows: DataFrame) -> DataFrame:
    """Checkpoint a table much smaller than the job's input, such as IDs, as one file per core.

    The shuffle partition count is sized for the input and would produce many tiny files.
    ``coalesce`` would avoid the shuffle, but each task would hold all its merge joins' buffers.
    """
    return pin(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism))
