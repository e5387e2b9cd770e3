"""Find near-duplicate embeddings with a pivot-permutation index.

Each vector is represented by its nearest pivots, ordered by distance, and added to the inverted
lists of the first few (Amato and Savino, "Approximate Similarity Search in Metric Spaces using
Inverted Files", 2008). Pairs that share a list and enough pivots are verified by cosine similarity.

Vectors within half the threshold angle of a pivot form its core. By the triangle inequality they
all match each other, so dense clusters of near duplicates are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tickweave.llm.frames import bounded_sample
from tickweave.llm.tiles import TILE_KEYS, merge_labels, replicate_to_tiles
from tickweave.plans.graph import connected_components
from tickweave.plans.sizing import aggregate_for_skew_join
from tickweave.plans.workspace import pin, pin_coalesced

# Pivot separation, in multiples of the threshold angle. Closer pivots would split dense clusters.
_PIVOT_SPACING = 2.5
# Safety margin that exceeds the cosine error from rounding a pivot to single precision.
_CORE_MARGIN = 1e-6
_PRODUCT_CELLS = 1 << 22


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot index.

    Pivots come from a sample of ``2 * sqrt(n)`` of the ``n`` vectors, capped at
    ``max_pivot_values`` components in total. Only this sample is collected to the driver.
    """

    described_by: int = 12
    posted_in: int = 5
    min_shared: int = 4
    max_pivot_values: int = 1 << 22
    block_rows: int = 128


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, scaled by powers of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    points: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Select well-separated unit pivots, each a centroid of near duplicates in a bounded sample."""
    n_points, dim = points.agg(count("*"), F.max(size("embedding"))).fillna(1).first()
    n_samples = max(
        min(math.ceil(2 * math.sqrt(n_points)), index.max_pivot_values // dim), 1
    )
    sample = (
        bounded_sample(points, ["label", "embedding"], n_samples)
        .select("embedding")
        .toArrow()
    )
    candidates = _to_unit_vectors(sample["embedding"], dim).astype(np.float32)
    pivots, n_pivots = np.empty_like(candidates), 0
    max_cosine = math.cos(min(_PIVOT_SPACING * math.acos(threshold), math.pi / 3))
    for candidate in candidates:
        if not n_pivots or (pivots[:n_pivots] @ candidate).max() < max_cosine:
            centroid = candidate + candidates[
                candidates @ candidate > max(threshold, 0)
            ].sum(axis=0)
            pivots[n_pivots] = centroid / np.linalg.norm(centroid)
            n_pivots += 1
    return pivots[:n_pivots]


def _assign_pivots(pivots: np.ndarray, k: int, threshold: float) -> Column:
    """Return a struct of each embedding's ``nearest`` pivots, in order, and its ``in_core`` flag."""
    k, batch_size = min(k, len(pivots)), max(_PRODUCT_CELLS // max(pivots.shape), 1)
    core_cosine = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN

    def find_nearest(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, pivots.shape[1])
        distance = -(unit_vectors.astype(np.float32) @ pivots.T)
        nearest = np.argpartition(distance, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distance, nearest, axis=1), axis=1)
        nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        in_core = (unit_vectors * pivots[nearest[:, 0]]).sum(axis=1) >= core_cosine
        offsets = k * np.arange(len(vectors) + 1, dtype=np.int32)
        pivot_lists = pa.ListArray.from_arrays(offsets, nearest.ravel())
        return pa.StructArray.from_arrays(
            [pivot_lists, in_core], ["nearest", "in_core"]
        )

    @arrow_udf("nearest array<int>, in_core boolean")
    def find_nearest_batched(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), batch_size)
        return pa.concat_arrays(
            [find_nearest(vectors[i : i + batch_size]) for i in starts]
        )

    return find_nearest_batched("embedding")


def _search_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Return the link count and component root within a tile for each point that has a match."""
    tile = tile.sort_by("node")
    pivot, dim, low, high = (
        tile[name][0].as_py() for name in ("pivot", "width", *TILE_KEYS)
    )
    nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), -1)
    block = tile["block"].to_numpy()
    row_indices = np.arange(len(tile))
    left, right = row_indices[block == low], row_indices[block == high]
    core_ids = tile["root"].to_numpy()
    unique_pivots, col_indices = np.unique(nearest, return_inverse=True)

    def count_shared_pivots(mask: np.ndarray | bool) -> np.ndarray:
        membership = np.zeros((len(tile), len(unique_pivots)), np.float32)
        membership[row_indices[:, None], col_indices] = mask
        return membership[left] @ membership[right].T

    # To avoid double counting, compare a pair only in the shared list with the lowest pivot id.
    in_earlier_list = (nearest < pivot) & (
        np.arange(nearest.shape[1]) < index.posted_in
    )
    is_candidate = count_shared_pivots(True) >= min(index.min_shared, nearest.shape[1])
    is_candidate &= count_shared_pivots(in_earlier_list) == 0
    is_candidate &= core_ids[left, None] != core_ids[right]
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left, right = left[left_mask], right[right_mask]
    vectors = _to_scaled_matrix(tile["embedding"], dim)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    src, dst = np.nonzero(
        is_candidate[left_mask][:, right_mask] & (cosines >= threshold)
    )
    src, dst = left[src], right[dst]

    copies = tile["copies"].to_numpy()
    links = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(tile))
    roots = tile["node"].take(merge_labels(row_indices, src, dst))
    columns = {
        "point": tile["point"],
        "node": tile["node"],
        "links": links.astype(np.int64),
    }
    return pa.table(columns | {"root": roots}).filter(links > 0)


def _find_links(points: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return links for every core and inverted-list tile, in the ``_search_tile`` schema."""
    pivots = _choose_pivots(points, threshold, index)
    assignment = _assign_pivots(pivots, index.described_by, threshold).alias("about")
    indexed = pin(points.select("*", size("embedding").alias("width"), assignment))
    indexed = indexed.select(*points.columns, "width", "about.*")
    list_keys = ["label", "width", "pivot"]
    nearest_pivot = col("nearest")[0]

    core_points = indexed.filter("in_core").withColumn("pivot", nearest_pivot)
    core_size = F.sum("copies").alias("size")
    core_root = F.min("node").alias("root")
    cores = aggregate_for_skew_join(core_points, list_keys, core_size, core_root)
    links = (col("size") - col("copies")).alias("links")
    core_links = core_points.join(cores, list_keys).select(
        "point", "node", links, "root"
    )

    postings = indexed.select(
        "point",
        "node",
        "label",
        "width",
        explode(F.slice("nearest", 1, index.posted_in)).alias("pivot"),
        when(col("in_core"), -1 - nearest_pivot).otherwise(col("point")).alias("root"),
        lit(1).alias("load"),
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold, index)

    return (
        replicate_to_tiles(postings, list_keys, index.block_rows)
        .join(indexed.select("point", "copies", "embedding", "nearest"), "point")
        .groupBy(*list_keys, *TILE_KEYS)
        .applyInArrow(search, "point long, node long, links long, root long")
        .union(core_links)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label``. Two rows are linked if they have
    the same label and dimension and their double-precision cosine similarity is at least
    ``threshold``. The index may miss links but has no false positives. ``component_id`` is the
    smallest id in the connected component.

    - A row has no links and is kept if its id, label or vector is null, or if the vector is empty,
      zero, or has a null or non-finite element.
    - Identical vectors are indexed once but all count as links, including duplicate rows. Rows with
      the same id share a component.
    - Empty input returns no rows. Other columns are dropped.
    """
    df = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid_vector = is_finite & exists("embedding", lambda value: value != 0)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = coalesce(has_id_and_label & is_valid_vector, lit(False))

    dedup_keys = ["label", "embedding"]
    valid_df = df.filter(is_valid)
    distinct = valid_df.groupBy(dedup_keys).agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    points = pin(distinct.withColumn("point", monotonically_increasing_id()))
    members = pin_coalesced(valid_df.join(points, dedup_keys).drop(*dedup_keys))
    links = pin(_find_links(points, threshold, index))

    degrees = aggregate_for_skew_join(links, ["point"], F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    link_counts = members.join(degrees, "point", "left").select(
        "vec_id", n_links.alias("n_links")
    )
    edges = (
        members.select("vec_id", "node").union(links.select("node", "root")).distinct()
    )
    return (
        link_counts.union(df.filter(~is_valid).select("vec_id", lit(0)))
        .join(
            connected_components(edges).withColumnRenamed("node", "vec_id"),
            "vec_id",
            "left",
        )
        .select(
            "vec_id",
            "n_links",
            coalesce("root", "vec_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )
