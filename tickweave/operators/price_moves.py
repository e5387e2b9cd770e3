"""Detect price move events: trades whose price has moved by a set percentage since the last event.

Each event depends on the previous one, but the history can still be processed in parallel blocks.
For any incoming anchor price, a block's first event must set a new high or low within the block.
These trades are its entry points ("gates" in column names). Four steps give the exact result:

1. For each block, follow the event chain from every entry point and keep only trades on a chain.
2. For each span of blocks, merge the chains and keep the entry points of the whole span. However
   slowly the price trends, their count is bounded by the number of distinct prices in one band.
3. Scan one row per span for each symbol, then one row per block for each span, to resolve the
   actual entry point of each span and block.
4. For each block, emit the chain that starts at that entry point.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tickweave.functions.clock import bucket_index
from tickweave.operators.trades import TRADE_ORDER, deduplicate_valid_receipts
from tickweave.plans.ordered import range_partition_and_sort
from tickweave.plans.workspace import pin

_DETAIL_COLUMNS = ("receipt_id", "event_time", "price")
_ENTRY_POINT_FIELDS = ("slot", "price", "n_events", "exit_price")
_CANDIDATES_SCHEMA = (
    "symbol string, span bigint, block bigint, receipt_id bigint, event_time bigint, price double, "
    "slot bigint, next_slot bigint, is_gate boolean, n_events bigint, exit_price double"
)
# The anchor is the price of the latest event before a block; null for a symbol's first block.
_ENTRIES_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "block": pa.int64(),
        "gate_slot": pa.int64(),
        "anchor": pa.float64(),
        "event_no": pa.int64(),
    }
)
_EVENTS_SCHEMA = (
    "symbol string, event_no bigint, receipt_id bigint, event_time bigint, price double, "
    "direction string"
)


def detect_price_moves(
    trades: DataFrame,
    up: float = 1.005,
    down: float = 0.995,
    block_trades: int = 1 << 17,
    span_ranges: int = 256,
) -> DataFrame:
    """Return each symbol's price move events, starting with its first trade.

    Each later event is the first trade to reach ``up`` or ``down`` times the previous event's price.
    A span covers ``span_ranges`` range partitions. Like ``block_trades``, it only affects performance.
    """
    if not 0 < down < 1 < up:
        raise ValueError("down and up must satisfy 0 < down < 1 < up")

    def resolve_entries(blocks: DataFrame) -> DataFrame:
        scan_blocks = partial(_hop_blocks, up=up, down=down)
        return _repartition_by_span(blocks).mapInArrow(
            scan_blocks, from_arrow_schema(_ENTRIES_SCHEMA)
        )

    sorted_trades = range_partition_and_sort(
        deduplicate_valid_receipts(trades, "price"), ["symbol"], TRADE_ORDER
    ).select(
        "symbol",
        bucket_index("_range", span_ranges).alias("span"),
        bucket_index("_row", block_trades).alias("block"),
        *_DETAIL_COLUMNS,
    )
    candidates = pin(
        sorted_trades.mapInArrow(
            partial(_find_chains, up=up, down=down), _CANDIDATES_SCHEMA
        )
    )
    entry_points = sort_array(collect_list(struct(*_ENTRY_POINT_FIELDS))).alias("gates")
    blocks = (
        candidates.where("is_gate").groupBy("symbol", "span", "block").agg(entry_points)
    )
    join_chains = partial(_join_chains, up=up, down=down)
    spans = _repartition_by_span(blocks).mapInArrow(
        join_chains, blocks.schema.toNullable()
    )
    initial_state = {"anchor": lit(None).cast("double"), "event_no": lit(0)}
    span_entries = resolve_entries(spans.withColumns(initial_state)).withColumnRenamed(
        "block", "span"
    )
    block_entries = resolve_entries(
        blocks.join(span_entries.drop("gate_slot"), ["symbol", "span"])
    )
    return (
        candidates.join(block_entries, ["symbol", "block"])
        .where(col("slot") >= col("gate_slot"))
        .repartition("symbol", "block")
        .sortWithinPartitions("symbol", "block", "slot")
        .mapInArrow(_emit_chain_events, _EVENTS_SCHEMA)
    )


def _repartition_by_span(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("symbol", "span").sortWithinPartitions(
        "symbol", "span", "block"
    )


def _iter_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[dict]]]:
    """Lazily group blocks by symbol and span. Each block has one array per entry point field."""

    def iter_block_rows() -> Iterator[dict]:
        for batch in batches:
            fields = dict(
                zip(
                    _ENTRY_POINT_FIELDS,
                    (array.to_numpy() for array in batch["gates"].values.flatten()),
                )
            )
            bounds = pairwise(batch["gates"].offsets.to_pylist())
            for block, (start, stop) in zip(
                batch.drop_columns("gates").to_pylist(), bounds
            ):
                yield block | {
                    name: values[start:stop] for name, values in fields.items()
                }

    return groupby(iter_block_rows(), itemgetter("symbol", "span"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into one table per symbol and block."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("symbol", "block")
            )
            boundaries = np.flatnonzero(pc.or_(*key_changes)) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    for _, chunks in groupby(
        split_batches(), lambda chunk: (chunk["symbol"][0], chunk["block"][0])
    ):
        yield pa.Table.from_batches(chunks)


def _find_next_events(prices: np.ndarray, up: float, down: float) -> np.ndarray:
    """Return the index of the event that would follow each trade, or ``len(prices)`` if none.

    Uses vectorized binary lifting over a min/max sparse table to skip ranges within a trade's band.
    """
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= len(prices):
        length, highs, lows = sparse_table[-1]
        highs = np.maximum(highs[:-length], highs[length:])
        sparse_table.append(
            (2 * length, highs, np.minimum(lows[:-length], lows[length:]))
        )
    upper_bounds = prices * up
    lower_bounds = prices * down
    next_indices = np.arange(1, len(prices) + 1)
    for length, highs, lows in reversed(sparse_table):
        start = np.minimum(next_indices, len(highs) - 1)
        stays_in_band = (
            (start == next_indices)
            & (highs[start] < upper_bounds)
            & (lows[start] > lower_bounds)
        )
        next_indices += length * stays_in_band
    return next_indices


def _find_entry_points(prices: np.ndarray, up: float, down: float) -> np.ndarray:
    """Return a boolean mask of the trades that could be a block's first event.

    Once the price range is wider than any band, the first event must already have occurred.
    """
    highs = np.maximum.accumulate(prices)[:-1]
    lows = np.minimum.accumulate(prices)[:-1]
    fits_in_band = highs / lows <= up / down * (1 + 1e-9)
    return np.append(True, fits_in_band & ((prices[1:] > highs) | (prices[1:] < lows)))


def _find_chains(
    batches: Iterator[pa.RecordBatch], up: float, down: float
) -> Iterator[pa.RecordBatch]:
    """Step 1: yield each block's trades on a chain, with the remaining chain length and exit price."""
    for block in _blocks(batches):
        prices = block["price"].to_numpy()
        end = len(block)
        next_indices = _find_next_events(prices, up, down)
        is_entry_point = _find_entry_points(prices, up, down)
        # Pointer doubling: each iteration doubles the jump distance along every chain.
        jumps = np.where(next_indices == end, np.arange(end), next_indices)
        steps = (next_indices != end).astype(np.int64)
        on_chain = is_entry_point.copy()
        while True:
            on_chain[jumps[on_chain]] = True
            if not steps[jumps].any():
                break
            steps, jumps = steps + steps[jumps], jumps[jumps]
        chain_columns = {
            "slot": np.arange(end),
            "next_slot": next_indices,
            "is_gate": is_entry_point,
            "n_events": steps + 1,
            "exit_price": prices[jumps],
        }
        candidates = block.filter(on_chain)
        for name, values in chain_columns.items():
            candidates = candidates.append_column(name, pa.array(values[on_chain]))
        yield from candidates.to_batches()


def _find_first_outside_band(
    prices: np.ndarray, anchors: np.ndarray | float, up: float, down: float
) -> np.ndarray:
    """Return the index of the first price outside each anchor's band, or ``len(prices)`` if none."""
    first_above = np.searchsorted(np.maximum.accumulate(prices), anchors * up)
    return np.minimum(
        first_above, np.searchsorted(-np.minimum.accumulate(prices), -anchors * down)
    )


def _join_chains(
    batches: Iterator[pa.RecordBatch], up: float, down: float
) -> Iterator[pa.RecordBatch]:
    """Step 2: merge each span into one block, and assign a symbol's merged blocks to a single span."""
    for (symbol, span), blocks in _iter_spans(batches):
        prices = np.zeros(0)
        n_events = np.zeros(0, np.int64)
        exit_prices = np.zeros(0)
        for block in blocks:
            entry_indices = _find_first_outside_band(
                block["price"], exit_prices, up, down
            )
            has_entry = entry_indices < len(block["price"])
            n_events[has_entry] += block["n_events"][entry_indices[has_entry]]
            exit_prices[has_entry] = block["exit_price"][entry_indices[has_entry]]
            is_new_entry = _find_entry_points(
                np.append(prices, block["price"]), up, down
            )[len(prices) :]
            prices = np.append(prices, block["price"][is_new_entry])
            n_events = np.append(n_events, block["n_events"][is_new_entry])
            exit_prices = np.append(exit_prices, block["exit_price"][is_new_entry])
        entry_points = pa.StructArray.from_arrays(
            [np.arange(len(prices)), prices, n_events, exit_prices], _ENTRY_POINT_FIELDS
        )
        entry_point_list = pa.ListArray.from_arrays(
            [0, len(entry_points)], entry_points
        )
        yield pa.record_batch(
            {
                "symbol": [symbol],
                "span": [0],
                "block": [span],
                "gates": entry_point_list,
            }
        )


def _hop_blocks(
    batches: Iterator[pa.RecordBatch], up: float, down: float
) -> Iterator[pa.RecordBatch]:
    """Step 3: find each block's first entry point outside the band around the latest event.

    Each input block holds the initial ``anchor`` and ``event_no`` of its span.
    """

    def iter_entries() -> Iterator[tuple]:
        for (symbol, _), blocks in _iter_spans(batches):
            for block_index, block in enumerate(blocks):
                if block_index == 0:
                    anchor = block["anchor"]
                    event_no = block["event_no"]
                entry_index = (
                    0
                    if anchor is None
                    else _find_first_outside_band(block["price"], anchor, up, down)
                )
                if entry_index < len(block["price"]):
                    yield symbol, block["block"], block["slot"][
                        entry_index
                    ], anchor, event_no
                    anchor = block["exit_price"][entry_index]
                    event_no = event_no + block["n_events"][entry_index]

    for rows in batched(iter_entries(), 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRIES_SCHEMA)


def _emit_chain_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 4: emit each block's events. A block's first row must be its resolved entry point."""
    for block in _blocks(batches):
        end = len(block)
        jumps = np.append(np.searchsorted(block["slot"], block["next_slot"]), end)
        chain = np.zeros(1, np.int64)
        while chain[-1] != end:
            chain = np.append(chain, jumps[chain])
            jumps = jumps[jumps]
        events = block.take(chain[chain != end])
        price_changes = np.diff(
            events["price"], prepend=events["anchor"][0].as_py() or np.nan
        )
        columns = {
            "symbol": events["symbol"],
            "event_no": events["event_no"].to_numpy() + np.arange(len(events)),
            **{name: events[name] for name in _DETAIL_COLUMNS},
            "direction": np.select(
                [price_changes > 0, price_changes < 0], ["up", "down"], "start"
            ),
        }
        yield from pa.table(columns).to_batches()
