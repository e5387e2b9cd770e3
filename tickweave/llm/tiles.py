"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Row pairs are never shuffled. Each task receives one or two blocks of a group, compares their rows
in memory and emits one component label per row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickweave.plans.sizing import aggregate_for_skew_join
from tickweave.plans.workspace import pin_coalesced

TILE_KEYS = ("low_block", "high_block")
_NUM_ANCHORS = 6
_CHUNK_SIZE = 1 << 16

# Takes rows and their labels; returns the minimum label in each row's connected component.
Linker = Callable[[pa.Table, np.ndarray], np.ndarray]


def merge_labels(
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    is_match: Callable[[int, int], bool] | None = None,
) -> np.ndarray:
    """Merge the components of each row pair, keeping the smaller label. Labels are row indices.

    ``is_match`` is called only for pairs that are not already connected.
    """
    current = labels.tolist()
    for i, j in zip(left.tolist(), right.tolist()):
        if current[i] != current[j] and (is_match is None or is_match(i, j)):
            min_label, max_label = sorted((current[i], current[j]))
            current = [min_label if label == max_label else label for label in current]
    return np.array(current, np.int64)


def _hash_to_block(keys: Sequence[str], num_blocks: Column) -> Column:
    """Hash the key columns to a block index in ``[0, num_blocks)``."""
    return pmod(xxhash64(lit("block"), *keys), num_blocks)


def _replicate_rows(
    df: DataFrame, col_name: str, first: Column, last: Column
) -> DataFrame:
    """Replicate rows for each index in ``[first, last]``, in chunks to avoid one large array."""
    chunk_starts = sequence(first.cast("long"), last, lit(_CHUNK_SIZE).cast("long"))
    indices = sequence(col_name, least(col(col_name) + _CHUNK_SIZE - 1, last))
    return df.withColumn(col_name, explode(chunk_starts)).withColumn(
        col_name, explode(indices)
    )


def replicate_to_tiles(
    members: DataFrame, group_keys: Sequence[str], tile_load: int
) -> DataFrame:
    """Replicate group members to each tile (a ``TILE_KEYS`` pair) that includes their ``block``.

    ``members`` contains ``node``, its ``load``, and the ``root`` of its known connected component.
    Blocks of a group's largest component, whose rows are flagged by ``leads``, are not compared
    with each other. The cost for a large group of duplicates is therefore bounded by its size times
    the number of rows outside that component.
    """
    components = members.groupBy(*group_keys, "root").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "root")).alias("main")
    group_stats = aggregate_for_skew_join(
        components, group_keys, largest, F.sum("load").alias("total")
    )
    num_other_blocks = ceil((col("total") - col("main.load")) / tile_load)
    num_main_blocks = ceil(col("main.load") / tile_load)

    is_main = col("root") == col("main.root")
    hash_keys = [*group_keys, "node"]
    main_block = num_other_blocks + _hash_to_block(hash_keys, num_main_blocks)
    block = when(is_main, main_block).otherwise(
        _hash_to_block(hash_keys, num_other_blocks)
    )
    last_partner = num_other_blocks + when(is_main, 0).otherwise(num_main_blocks) - 1
    unresolved = members.join(
        group_stats.filter(num_other_blocks > 0), list(group_keys)
    )
    blocked = unresolved.withColumns({"leads": is_main, "block": block})
    low = least("block", "partner")
    high = greatest("block", "partner")
    return _replicate_rows(blocked, "partner", lit(0), last_partner).select(
        *members.columns,
        "leads",
        "block",
        low.alias(TILE_KEYS[0]),
        high.alias(TILE_KEYS[1])
    )


def link_within_groups(
    members: DataFrame,
    payload: DataFrame,
    link: Linker,
    block_load: int,
    tile_load: int,
) -> DataFrame:
    """Return edges with the same connected components as an all-pairs comparison in each group.

    ``members`` contains ``group``, ``node`` and the ``load`` that the node puts on a task. ``link``
    receives the other ``payload`` columns, joined on ``node``.

    The first pass is linear. It splits each group into blocks that share a few anchor nodes, which
    is enough to connect a large group of duplicates. The second pass makes the result exact by
    comparing every node outside its group's largest component with all others in the group.
    """
    # Deduplicate groups with identical members, such as LSH bands of near-duplicates, to link once.
    group_sizes = (
        members.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.sum("load").alias("total"),
            bit_xor(xxhash64("node")).alias("roster"),
        )
        .filter(col("size") > 1)
        .groupBy("roster", "size", "total")
        .agg(F.min("group").alias("group"))
        .select("group", "size", ceil(col("total") / block_load).alias("blocks"))
    )
    is_anchor = pmod(xxhash64("node", "group"), col("size")) < _NUM_ANCHORS
    assigned_block = _hash_to_block(["group", "node"], col("blocks"))
    blocked = _replicate_rows(
        members.join(group_sizes, "group").withColumns(
            {"root": col("node"), "leads": is_anchor}
        ),
        "block",
        when(is_anchor, 0).otherwise(assigned_block),
        when(is_anchor, col("blocks") - 1).otherwise(assigned_block),
    )
    first_pass = pin_coalesced(
        _relabel(blocked, payload, ["block"], link, ["group", "load", "blocks"])
    )
    multi_block_members = (
        first_pass.filter(col("blocks") > 1)
        .groupBy("group", "node")
        .agg(F.min("root").alias("root"), F.max("load").alias("load"))
    )
    second_pass = _relabel(
        replicate_to_tiles(multi_block_members, ["group"], tile_load),
        payload,
        TILE_KEYS,
        link,
        [],
    )
    edges = first_pass.select("node", "root").unionByName(second_pass)
    return edges.filter(col("node") != col("root")).distinct()


def _relabel(
    df: DataFrame,
    payload: DataFrame,
    tile_keys: Sequence[str],
    link: Linker,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Assign one ``root`` per connected component in each tile, preferring a ``leads`` row's."""

    def relabel_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by([("leads", "descending"), ("root", "ascending")])
        roots = members["root"].to_numpy()
        _, first_indices, inverse = np.unique(
            roots, return_index=True, return_inverse=True
        )
        merged_roots = pa.array(roots[link(members, first_indices[inverse])])
        return members.select([*passthrough_cols, "node"]).append_column(
            "root", merged_roots
        )

    required_cols = dict.fromkeys(
        ["group", *tile_keys, *passthrough_cols, "node", "root", "leads"]
    )
    schema = df.select(*passthrough_cols, "node", "root").schema.toNullable()
    tiles = df.select(*required_cols).join(payload, "node").groupBy("group", *tile_keys)
    return tiles.applyInArrow(relabel_tile, schema)
