"""Read and write feed frames as JSON Lines files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct

from tickweave.sources import files


def read_frame_files(
    spark: SparkSession, landing_dir: str, streaming: bool = True, **options: str
) -> DataFrame:
    """Recursively read the raw lines of all files in ``landing_dir`` into the ``value`` column.

    In streaming mode, new files are picked up and each is read only once. ``options`` are passed
    to Spark's text source, e.g. ``maxFilesPerTrigger`` for rate limiting.
    """
    if streaming:
        files.make_folder(spark, landing_dir)
    reader = spark.readStream if streaming else spark.read
    return reader.options(recursiveFileLookup="true", **options).text(landing_dir)


def with_file_arrival(lines_df: DataFrame) -> DataFrame:
    """Add ``received_at`` and ``frame_id`` from file metadata to ``read_frame_files`` output."""
    frame_id = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "frame_id"
    )
    return lines_df.select(
        "*", col("_metadata.file_modification_time").alias("received_at"), frame_id
    )


def land_frames(frames_df: DataFrame, landing_dir: str) -> None:
    """Append non-empty frames to a directory, one per line, replacing line breaks with spaces."""
    lines_df = frames_df.filter(col("value") != "").select(
        regexp_replace("value", "[\r\n]", " ")
    )
    lines_df.write.mode("append").text(landing_dir)
