"""Pack documents into training windows of several lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are chunked at the maximum
window length and hash-partitioned into pools of bounded size. Within a pool, each piece is assigned
to the shortest tier that fits it. Tiers are packed from longest to shortest, each filling its gaps
with pieces from the shorter tiers. Windows of the same tier with similar attention cost are then
grouped into training steps to balance the load across devices.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tickweave.llm import text
from tickweave.llm.tokenizing import broadcast_encoder

# Half the usual cache size, since the same workers also hold the pools in memory.
_WORD_CACHE_SIZE = 1 << 20
_CHUNK_SCHEMA = "doc_id long, row long, repeat long, start long, length long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier long, step_id long, ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``skipped`` in a chunk. Pieces sort by length."""

    length: int
    chunk: int
    skipped: int = 0


@dataclass
class PackedWindow:
    """A window of length ``tier`` with ``gap`` tokens of remaining capacity."""

    tier: int
    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.gap -= piece.length

    def attention_cost(self) -> int:
        """Return the attention cost, assuming tokens attend only within their own piece."""
        return sum(piece.length**2 for piece in self.pieces)


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int], slack: int
) -> list[PackedWindow]:
    """Assign chunks to windows by length. No chunk may exceed the longest tier."""
    pending = sorted(Piece(length, chunk) for chunk, length in enumerate(lengths))
    tiers, windows = sorted(tiers, reverse=True), []
    for tier, next_tier in zip(tiers, [*tiers[1:], 0]):
        split_idx = bisect_left(pending, (next_tier + 1,))
        packed = _pack_best_fit_decreasing(pending[split_idx:], tier)
        pending = pending[:split_idx]
        packed.sort(key=lambda window: window.gap)
        for window in packed:
            _fill_window(window, pending)
        windows += _close_gaps(
            packed, pending, slack if tier == tiers[0] else 0, next_tier
        )
    return windows


def _pack_best_fit_decreasing(pieces: list[Piece], tier: int) -> list[PackedWindow]:
    """Put each piece, longest first, into the fullest window that has room for it."""
    windows, gaps = [], []
    for piece in reversed(pieces):
        best_fit = bisect_left(gaps, (piece.length,))
        window_idx = gaps.pop(best_fit)[1] if best_fit < len(gaps) else len(windows)
        if window_idx == len(windows):
            windows.append(PackedWindow(tier, gap=tier))
        windows[window_idx].add(piece)
        insort(gaps, (windows[window_idx].gap, window_idx))
    return windows


def _fill_window(window: PackedWindow, pending: list[Piece]) -> None:
    """Greedily fill the window with the longest pending pieces that fit without splitting."""
    while num_fitting := bisect_left(pending, (window.gap + 1,)):
        window.add(pending.pop(num_fitting - 1))


def _close_gaps(
    windows: list[PackedWindow], pending: list[Piece], slack: int, next_tier: int
) -> list[PackedWindow]:
    """Fill gaps larger than ``slack`` by splitting the shortest pending pieces.

    If no pieces are pending, the emptiest window is unpacked and its pieces are redistributed. Any
    leftover piece that is too long for the next tier starts a new window.
    """
    open_windows = sorted(windows, key=lambda window: -window.gap)
    closed_windows = []
    while open_windows:
        window = open_windows.pop()
        while window.gap > slack and (pending or open_windows):
            if not pending:
                pending += sorted(open_windows.pop(0).pieces)
            _fill_window(window, pending)
            if window.gap > slack and pending:
                length, chunk, chunk_offset = pending.pop(0)
                insort(
                    pending,
                    Piece(length - window.gap, chunk, chunk_offset + window.gap),
                )
                window.add(Piece(window.gap, chunk, chunk_offset))
        closed_windows.append(window)
        if not open_windows and pending and pending[-1].length > next_tier:
            open_windows = _pack_best_fit_decreasing([pending.pop()], window.tier)
    return closed_windows


def balance_steps(
    windows: list[PackedWindow], step_tokens: int
) -> Iterator[list[PackedWindow]]:
    """Group windows of the same tier and similar attention cost into steps of ``step_tokens``."""
    for tier in sorted({window.tier for window in windows}, reverse=True):
        tier_windows = sorted(
            (w for w in windows if w.tier == tier), key=PackedWindow.attention_cost
        )
        windows_per_step = max(step_tokens // tier, 1)
        for start in range(0, len(tier_windows), windows_per_step):
            yield tier_windows[start : start + windows_per_step]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1024),
    slack: int = 4,
    step_tokens: int = 8192,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and assign every token to exactly one window.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the window's ``sequence_id``, the ``offset`` in that window, the window's
    ``tier`` and ``step_id``, and the token ``ids`` as little-endian unsigned 32-bit integers.

    Windows in the longest tier may have up to ``slack`` padding tokens, which reduces splitting.
    Shorter windows are filled exactly. Each pool holds about ``pool_bytes`` of text, and only its
    last window can have a larger gap.

    - A null or empty text yields only ``end_id``. A long text spans multiple windows and pools.
    - Every row is packed, including those with null or duplicate IDs. Length ties are broken by row
      hash, so distinct rows are packed deterministically regardless of partitioning.
    - Empty input yields no pieces. Other columns are dropped.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive lengths")
    texts = docs.select(col("doc_id").cast("long"), text.text_to_bytes())
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    pool_id = pmod(
        xxhash64("row", "repeat", "start"), lit(math.ceil(total_bytes / pool_bytes))
    )

    def pack_pool(key: tuple, chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("row", "repeat", "start")]
        )
        windows = plan_windows(chunks["length"].to_pylist(), tiers, slack)
        return _split_chunks(
            chunks, balance_steps(windows, step_tokens), key[0].as_py() << 32
        )

    chunks = _tokenize_in_chunks(texts, tokenizer_file, end_id, max(tiers))
    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def _tokenize_in_chunks(
    texts: DataFrame, tokenizer_file: str, end_id: int, chunk_size: int
) -> DataFrame:
    """Tokenize documents into chunks. ``repeat`` distinguishes duplicate rows within a task."""
    get_encoder = broadcast_encoder(
        texts.sparkSession, tokenizer_file, end_id, _WORD_CACHE_SIZE
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in text.split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"].to_pylist())
            repeats = []
            for row_hash in batch["row"].to_pylist():
                repeats.append(seen[row_hash])
                seen[row_hash] += 1
            doc_tokens = np.diff(offsets)
            counts = -(-doc_tokens // chunk_size)
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            start = chunk_size * text.concat_ranges(0, counts)
            chunk_bounds = np.append(offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "row": batch["row"].take(doc_idx),
                    "repeat": np.array(repeats)[doc_idx],
                    "start": start,
                    "length": np.diff(chunk_bounds),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": text.to_binary_array(ids, chunk_bounds),
                }
            )

    return texts.withColumn("row", xxhash64("doc_id", "text")).mapInArrow(
        encode, _CHUNK_SCHEMA
    )


def _split_chunks(
    chunks: pa.Table, steps: Iterator[list[PackedWindow]], first_id: int
) -> pa.Table:
    """Split a pool's chunks into the planned pieces. Window and step IDs start at ``first_id``."""
    windows = [
        (step_id, window)
        for step_id, step in enumerate(steps, first_id)
        for window in step
    ]
    placements = []
    for sequence_id, (step_id, window) in enumerate(windows, first_id):
        offset = 0
        for piece in window.pieces:
            placements.append((*piece, sequence_id, offset, window.tier, step_id))
            offset += piece.length
    length, chunk, chunk_offset, sequence_id, offset, tier, step_id = np.array(
        placements
    ).T.copy()

    chunk_starts = text.counts_to_offsets(chunks["length"].to_numpy())
    id_bytes = b"".join(chunks["ids"].to_pylist())
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // chunk_starts[-1]}")
    ids = ids[text.concat_ranges(chunk_starts[chunk] + chunk_offset, length)].astype(
        "<u4"
    )
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk),
            "start": chunks["start"].to_numpy()[chunk] + chunk_offset,
            "length": length,
            "doc_tokens": chunks["doc_tokens"].take(chunk),
            "sequence_id": sequence_id,
            "offset": offset,
            "tier": tier,
            "step_id": step_id,
            "ids": text.to_binary_array(ids, text.counts_to_offsets(length)),
        }
    )
