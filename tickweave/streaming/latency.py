"""Measure relay latency with a stream-stream join of feed frames and topic records."""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    timestamp_millis,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickweave import defaults
from tickweave.functions.clock import SECOND_US, bucket_index
from tickweave.schemas import RECORD_POSITION

_ID_COLUMNS = ("frame_id", *RECORD_POSITION)
_DIGEST_BYTES = 16
# Row layout shared by frames and records. Bit n of ``nulls`` marks the nth id as null, because
# pandas would cast a column with nulls to float and lose precision on large ids.
_ROW_DTYPE = np.dtype(
    [("digest", f"S{_DIGEST_BYTES}"), ("at_us", "<i8")]
    + [(name, "<i8") for name in _ID_COLUMNS]
    + [("nulls", "u1"), ("is_frame", "?")]
)
# A tile is a block of frames and records. Each frame matches the records at indices ``first``
# through ``last``, inclusive.
_TILE_FRAME_COLUMNS = ("frame_id", "received_us", "first", "last")
_TILE_RECORD_COLUMNS = (*RECORD_POSITION, "appended_us")
_TILE_SCHEMA = ", ".join(
    f"{name} array<bigint>" for name in (*_TILE_FRAME_COLUMNS, *_TILE_RECORD_COLUMNS)
)
_MAX_TILE_SIDE = 128
# A time bucket spans N times the maximum latency, so 1 in N frames is replicated to the next one.
_JOIN_INTERVALS_PER_BUCKET = 60
_MAX_PANDAS_TIMESTAMP_MS = pd.Timestamp.max.value // 1_000_000


def compute_relay_latency(
    frames: DataFrame,
    records: DataFrame,
    within_seconds: int = 60,
    delay: str = defaults.DELAY,
    salts: int = 4,
    shards: int = 16,
) -> DataFrame:
    """Join each frame to all records with the same payload appended within ``within_seconds``.

    The time bound allows state for both streams to be evicted as the watermark advances. Payloads
    are replaced by 128 bits of their SHA-256 digest before the shuffle. Rows are grouped by time
    bucket and by one of ``shards`` digest shards, so a payload repeated all day is distributed
    across tasks. Each group is buffered in a single state row. Do not change ``within_seconds``
    or ``shards`` for an existing checkpoint.

    Only matched rows fan out: each side is split into ``salts`` chunks, or more if those would be
    too large, and each matching pair of chunks is shuffled as a tile before being exploded into
    row pairs. This mitigates the skew caused by a retry storm.
    """
    within_us = within_seconds * SECOND_US
    bucket_us = _JOIN_INTERVALS_PER_BUCKET * within_us
    received = _prepare_join_input(
        frames, "received_at", ["frame_id"], delay, is_frame=True
    )
    appended = _prepare_join_input(
        records, "appended_at", RECORD_POSITION, delay, is_frame=False
    )
    expiry_us = F.col("at_us") + when(F.col("is_frame"), within_us).otherwise(0)
    buckets = sequence(
        bucket_index("at_us", bucket_us), bucket_index(expiry_us, bucket_us)
    )
    tiles = (
        received.unionByName(appended)
        .withColumn("slot", explode(buckets))
        .withColumn("shard", pmod(xxhash64("digest"), lit(shards)))
        .groupBy("slot", "shard")
        .applyInPandasWithState(
            partial(_match_shard, within_us=within_us, salts=salts),
            _TILE_SCHEMA,
            "waiting binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    # Add the partition key as a column, since Spark cannot shuffle this operator's output directly.
    return _explode_tiles(
        tiles.withColumn("tile", xxhash64(*_ID_COLUMNS)).repartition("tile")
    )


def _prepare_join_input(
    df: DataFrame, time_column: str, ids: Sequence[str], delay: str, *, is_frame: bool
) -> DataFrame:
    """Project one side of the join to the ``_ROW_DTYPE`` columns and add its own watermark."""
    values = {
        name: (F.col(name) if name in ids else lit(0)).cast("long")
        for name in _ID_COLUMNS
    }
    null_mask = sum(
        col.isNull().cast("int") * (1 << n) for n, col in enumerate(values.values())
    )
    events = df.where(
        F.col("value").isNotNull() & F.col(time_column).isNotNull()
    ).select(
        substring(unhex(sha2("value", 256)), 1, _DIGEST_BYTES).alias("digest"),
        unix_micros(time_column).alias("at_us"),
        *[coalesce(col, lit(0)).alias(name) for name, col in values.items()],
        null_mask.alias("nulls"),
        lit(is_frame).alias("is_frame"),
        _to_watermark_timestamp(time_column).alias("clock"),
    )
    return events.withWatermark("clock", delay)


def _to_watermark_timestamp(time_column: str) -> Column:
    """Clamp a timestamp between 1 ms after the epoch and the maximum pandas timestamp.

    The watermark starts at the epoch, so rows from an unset clock would otherwise be dropped.
    """
    earliest, latest = (
        timestamp_millis(lit(ms)) for ms in (1, _MAX_PANDAS_TIMESTAMP_MS)
    )
    return least(greatest(time_column, earliest), latest)


def _match_shard(
    _key: tuple[int, int],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    within_us: int,
    salts: int,
) -> Iterator[pd.DataFrame]:
    """Update the join state for one bucket and shard, emitting each pair once both rows arrive."""
    if state.hasTimedOut:
        state.remove()
        return
    buffered = np.frombuffer(
        zlib.decompress(state.get[0]) if state.exists else b"", _ROW_DTYPE
    )
    rows = np.concatenate([buffered, *map(_to_structured_array, batches)])
    new = rows[len(buffered) :]

    expiry_ms = (
        np.maximum(rows["at_us"], 1_000) + within_us * rows["is_frame"]
    ) // 1_000
    unexpired = rows[expiry_ms >= state.getCurrentWatermarkMs()]
    if len(unexpired):
        state.update((zlib.compress(unexpired.tobytes(), zlib.Z_BEST_SPEED),))
        state.setTimeoutTimestamp(int(expiry_ms.max()))
    elif state.exists:
        state.remove()

    tiles = chain(
        _generate_tiles(
            new[new["is_frame"]], rows[~rows["is_frame"]], within_us, salts
        ),
        _generate_tiles(
            buffered[buffered["is_frame"]], new[~new["is_frame"]], within_us, salts
        ),
    )
    for tile_batch in batched(tiles, salts * salts):
        yield pd.DataFrame(tile_batch)


def _to_structured_array(batch: pd.DataFrame) -> np.ndarray:
    rows = np.empty(len(batch), _ROW_DTYPE)
    for name in _ROW_DTYPE.names:
        rows[name] = batch[name].to_numpy()
    return rows


def _build_search_keys(rows: np.ndarray, offset_us: int = 0) -> np.ndarray:
    """Build byte keys that sort by digest, then by timestamp, including pre-epoch timestamps."""
    keys = np.empty(len(rows), [("digest", _ROW_DTYPE["digest"]), ("time", ">u8")])
    keys["digest"] = rows["digest"]
    keys["time"] = (rows["at_us"] + offset_us).view(np.uint64) ^ np.uint64(1 << 63)
    return keys.view(f"S{keys.itemsize}")


def _sort_rows(rows: np.ndarray) -> np.ndarray:
    """Sort by search key, breaking ties deterministically so task retries yield the same tiles."""
    return rows[
        np.lexsort(
            [
                *(rows[name] for name in (*_ID_COLUMNS, "nulls")),
                _build_search_keys(rows),
            ]
        )
    ]


def _generate_tiles(
    frames: np.ndarray, records: np.ndarray, within_us: int, salts: int
) -> Iterator[dict]:
    """Yield tiles that cover each matching pair exactly once and exclude unmatched rows."""
    if not len(frames) or not len(records):
        return
    frames = _sort_rows(frames)
    lower = _build_search_keys(frames)
    upper = _build_search_keys(frames, within_us)
    keys = _build_search_keys(records)
    records = _sort_rows(
        records[upper.searchsorted(keys) < lower.searchsorted(keys, "right")]
    )
    keys = _build_search_keys(records)
    starts = keys.searchsorted(lower)
    ends = keys.searchsorted(upper, "right")
    matched = np.flatnonzero(starts < ends)

    for chunk_start, chunk_end in _parts(0, len(matched), salts):
        chunk = matched[chunk_start:chunk_end]
        for start, end in _parts(starts[chunk[0]], ends[chunk[-1]], salts):
            frame_indices = chunk[(starts[chunk] < end) & (ends[chunk] > start)]
            yield {
                "frame_id": _get_nullable_ids(frames[frame_indices], "frame_id"),
                "received_us": frames["at_us"][frame_indices],
                "first": np.maximum(starts[frame_indices], start) - start,
                "last": np.minimum(ends[frame_indices], end) - start - 1,
                **{
                    name: _get_nullable_ids(records[start:end], name)
                    for name in RECORD_POSITION
                },
                "appended_us": records["at_us"][start:end],
            }


def _parts(start: int, end: int, salts: int) -> list[tuple[int, int]]:
    """Split a range into up to ``salts`` chunks, or more to stay within ``_MAX_TILE_SIDE``."""
    chunk_size = min(max(1, -(-(end - start) // salts)), _MAX_TILE_SIDE)
    return [
        (offset, min(offset + chunk_size, end))
        for offset in range(start, end, chunk_size)
    ]


def _get_nullable_ids(rows: np.ndarray, name: str) -> list[int | None]:
    return np.where(
        rows["nulls"] & (1 << _ID_COLUMNS.index(name)), None, rows[name]
    ).tolist()


def _explode_tiles(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per matching frame-record pair, with its latency."""
    frames = tiles.select(
        inline(arrays_zip(*_TILE_FRAME_COLUMNS)), *_TILE_RECORD_COLUMNS
    )
    pairs = frames.withColumn("nth", explode(sequence("first", "last")))
    record = {
        name: get(name, F.col("nth").cast("int")) for name in _TILE_RECORD_COLUMNS
    }
    return pairs.select(
        "frame_id",
        *[record[name].alias(name) for name in RECORD_POSITION],
        bucket_index(record["appended_us"] - F.col("received_us"), 1_000).alias(
            "latency_ms"
        ),
    )
