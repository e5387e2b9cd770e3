"""Detect near-duplicate texts with MinHash LSH, sequential Bayesian pruning and exact verification.

1. Compute a signature for each text, and deduplicate texts with identical shingle sets.
2. Treat texts that share a band as candidates. Compare their signatures one batch at a time, and
   prune a pair as soon as its posterior probability of reaching the threshold falls below the
   configured miss probability (BayesLSH; Satuluri and Parthasarathy, 2012).
3. Re-read only the texts in the remaining pairs, and verify them on their full shingle sets.

Pairs are only materialized within a tile, and already connected pairs skip verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickweave.llm import text
from tickweave.llm.tiles import link_within_groups, merge_labels
from tickweave.plans.graph import connected_components
from tickweave.plans.sizing import broadcast_if_small, lookup_join
from tickweave.plans.workspace import pin, pin_coalesced

HASHES = 256
BATCH = 32
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
)
# Number of shingles that add one unit to a text's load during verification.
_SHINGLES_PER_LOAD = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    With the defaults, LSH banding has a false negative rate of 3e-6 at the threshold. Buckets of
    roughly ``crowd_size`` or more texts are split, which only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_hashes: int = 6
    miss_probability: float = 1e-6
    crowd_size: int = 8192

    def least_matches(self) -> list[int]:
        """Return the minimum matching signature bytes needed to avoid pruning after each batch.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        match rate. Its mass above a given rate equals the binomial CDF at m for n + 1 trials.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        batch_miss_probability = self.miss_probability * BATCH / HASHES
        min_matches = []
        for n in range(BATCH, HASHES + 1, BATCH):
            pmf = (
                math.comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
                for m in range(n)
            )
            min_matches.append(
                sum(cdf < batch_miss_probability for cdf in accumulate(pmf))
            )
        return min_matches

    def shingles(self, raw_text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text."""
        words = raw_text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def _hash_shingles(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    tokens = text.split([raw_text.lower() for raw_text in texts], text.AT_SPACES)
    ngram_hashes = [tokens.hashes()]
    for offset in range(1, width):
        ngram_hashes.append(
            text.mix64(ngram_hashes[-1][:-1] * text.GOLDEN + ngram_hashes[0][offset:])
        )
    for start, n_tokens in zip(tokens.bounds.tolist(), tokens.counts().tolist()):
        last_offset = max(min(width, n_tokens) - 1, 0)
        hashes = np.sort(
            ngram_hashes[last_offset][start : start + n_tokens - last_offset]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute ``HASHES`` MinHash values per set, salted to avoid collisions between positions."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = text.counts_to_offsets(sizes)[:-1]
    salts = text.mix64(np.arange(1, HASHES + 1, dtype=np.uint64) * text.GOLDEN)
    minhashes = np.zeros((HASHES, len(shingle_sets)), np.uint64)
    non_empty = np.flatnonzero(sizes)
    permuted = np.empty_like(shingles)
    for minhash_row, multiplier in zip(minhashes, salts.astype(np.uint32) | 1):
        np.multiply(shingles, multiplier, out=permuted)
        minhash_row[non_empty] = np.minimum.reduceat(permuted, starts[non_empty])
    return text.mix64(np.ascontiguousarray(minhashes.T) + salts)


def _compute_sketches(rows: pa.RecordBatch, config: SimilarityConfig) -> pa.RecordBatch:
    """Compute each text's shingle count, 128-bit digest, 8-bit MinHash values and LSH band keys."""
    shingle_sets = list(_hash_shingles(rows["text"].to_pylist(), config.shingle_words))
    signatures = _compute_signatures(shingle_sets)
    n_bands = HASHES // config.band_hashes
    banded = signatures[:, : n_bands * config.band_hashes].reshape(
        len(shingle_sets), n_bands, -1
    )
    band_keys = banded.sum(axis=2).view(np.int64)
    row_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "signature": text.to_binary_array(
                signatures.astype(np.uint8).ravel(), HASHES * row_offsets
            ),
            "bands": pa.ListArray.from_arrays(n_bands * row_offsets, band_keys.ravel()),
        }
    )


def filter_candidate_pairs(
    signatures: np.ndarray, labels: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs with different labels that meet every batch's cutoff, most similar first."""
    first_batch = np.ascontiguousarray(signatures[:, :BATCH].T)
    matches = (
        (first_batch[:, :, None] == first_batch[:, None])
        .view(np.uint8)
        .sum(0, np.uint8)
    )
    left, right = np.nonzero((matches >= min_matches[0]) & (labels[:, None] < labels))
    matches = matches[left, right].astype(np.int64)
    for batch_idx, cutoff in enumerate(min_matches[1:], 1):
        if not len(left):
            break
        batch = signatures[:, batch_idx * BATCH : (batch_idx + 1) * BATCH]
        matches += (batch[left] == batch[right]).sum(axis=1)
        keep_mask = matches >= cutoff
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    sort_order = np.argsort(-matches, kind="stable")
    return left[sort_order], right[sort_order]


def _assign_lsh_buckets(
    texts_df: DataFrame, distinct_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` to its candidate buckets (``group``), normally its LSH band keys.

    Shared boilerplate can put many dissimilar texts in one bucket, at quadratic comparison cost.
    To handle this skew, a MinHash value counts as frequent if roughly ``crowd_size`` or more texts
    have it. A text with too few frequent values to pass pruning on those alone is removed from its
    oversized buckets. Any pair involving it that passes pruning must share one of its first few
    rare values, so those are used as bucket keys instead (prefix filtering).
    """
    buckets_df = distinct_df.select("node", explode("bands").alias("group"))
    oversized_df = pin_coalesced(_find_oversized_buckets(buckets_df, config.crowd_size))
    if oversized_df.isEmpty():
        return buckets_df

    def compute_full_signatures(raw_texts: list[bytes]) -> pa.Array:
        signatures = _compute_signatures(
            list(_hash_shingles(raw_texts, config.shingle_words))
        )
        return pa.array(list(signatures.view(np.int64)))

    flagged_df = lookup_join(buckets_df, oversized_df, ["group"], "left")
    skewed_nodes_df = broadcast_if_small(
        flagged_df.filter("is_crowded").select("node").distinct()
    )
    minhashes_df = (
        texts_df.withColumnRenamed("doc_id", "node")
        .join(skewed_nodes_df, "node")
        .select(
            "node",
            text.map_texts(compute_full_signatures, "array<long>").alias("values"),
        )
        .distinct()
        .select("node", xxhash64("values"), posexplode("values"))
        .toDF("node", "set", "at", "group")
    )
    rare_value = when(col("is_crowded").isNull(), struct("at", "group"))
    rare_values_df = pin(
        lookup_join(
            minhashes_df,
            _find_oversized_buckets(minhashes_df, config.crowd_size),
            ["group"],
            "left",
        )
        .groupBy("node", "set")
        .agg(sort_array(collect_list(rare_value))["group"].alias("values"))
    )
    prefix_length = HASHES - config.least_matches()[-1] + 1
    short_prefix_df = rare_values_df.filter(F.size("values") < prefix_length)
    return (
        flagged_df.filter("is_crowded IS NULL")
        .unionByName(
            flagged_df.filter("is_crowded").join(short_prefix_df, "node", "semi")
        )
        .select("node", "group")
        .union(
            rare_values_df.select("node", explode(F.slice("values", 1, prefix_length)))
        )
    )


def _find_oversized_buckets(members_df: DataFrame, size: int) -> DataFrame:
    """Find buckets with an estimated ``size`` or more nodes. Sampling error only affects cost."""
    sample_interval = max(size // 64, 1)
    counts_df = (
        members_df.filter(xxhash64("node") % sample_interval == 0)
        .groupBy("group")
        .count()
    )
    oversized_df = counts_df.filter(col("count") * sample_interval >= size)
    return oversized_df.select("group", lit(True).alias("is_crowded"))


def _find_near_duplicate_edges(
    texts_df: DataFrame, distinct_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the verified near duplicates among the ``distinct_df`` sketches."""
    min_matches = config.least_matches()
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()

    def find_candidates(
        rows: pa.Table, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
        return filter_candidate_pairs(
            signatures.reshape(-1, HASHES), labels, min_matches
        )

    def link_candidates(rows: pa.Table, labels: np.ndarray) -> np.ndarray:
        return merge_labels(labels, *find_candidates(rows, labels))

    def link_verified(rows: pa.Table, labels: np.ndarray) -> np.ndarray:
        left, right = find_candidates(rows, labels)
        raw_texts = rows["text"].to_pylist()
        shingle_ids = {}
        shingle_sets = {}
        for row_idx in np.union1d(left, right).tolist():
            shingles = config.shingles(raw_texts[row_idx])
            shingle_sets[row_idx] = {
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingles
            }

        def is_similar(i: int, j: int) -> bool:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            return (
                denominator * overlap
                >= numerator * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
                > 0
            )

        return merge_labels(labels, left, right, is_similar)

    buckets_df = _assign_lsh_buckets(texts_df, distinct_df, config).withColumn(
        "load", lit(1)
    )
    signatures_df = distinct_df.select("node", "signature")
    candidate_edges_df = link_within_groups(
        buckets_df, signatures_df, link_candidates, block_load=128, tile_load=512
    )

    endpoints = explode(array("node", "root")).alias("node")
    clusters_df = (
        connected_components(candidate_edges_df)
        .select(col("root").alias("group"), endpoints)
        .distinct()
    )
    clusters_df = broadcast_if_small(clusters_df)
    load = (1 + floor(col("n_shingles") / _SHINGLES_PER_LOAD)).alias("load")
    candidate_texts_df = (
        texts_df.withColumnRenamed("doc_id", "node")
        .join(clusters_df, "node")
        .distinct()
    )
    candidates_df = pin(
        distinct_df.select("node", "signature", load).join(candidate_texts_df, "node")
    )
    members_df = candidates_df.select("group", "node", "load")
    payload_df = candidates_df.select("node", "signature", "text")
    return link_within_groups(
        members_df, payload_df, link_verified, block_load=32, tile_load=128
    )


def near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. Two texts are linked if
    the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the
    minimum id in the connected component, and that document is kept.

    - Text shorter than the shingle width forms a single shingle. Long text is not truncated.
    - Null, empty or blank text is never linked.
    - A row with a null id is never linked either; it is kept and has a null component.
    - Rows sharing an id form one document with the edges of all its texts. Each row is returned.
    - Empty input yields no rows. Other columns are dropped.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_sketches(batch, config) for batch in text.split_batches(batches)
        )

    texts_df = docs_df.select(col("doc_id").cast("long"), text.text_to_bytes())
    sketches_df = pin(texts_df.mapInArrow(sketch_batches, _SKETCH_SCHEMA))
    valid_df = sketches_df.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    per_digest_df = valid_df.groupBy("digest").agg(
        F.min("doc_id").alias("node"), *sketch_aggs
    )
    n_partitions = max(
        sketches_df.rdd.getNumPartitions(),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    distinct_df = pin(per_digest_df.coalesce(n_partitions))

    exact_matches_df = valid_df.select("digest", "doc_id").join(
        distinct_df.select("digest", "node"), "digest"
    )
    edges_df = exact_matches_df.drop("digest").union(
        _find_near_duplicate_edges(texts_df, distinct_df, config)
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "doc_id")
    return sketches_df.join(roots_df, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicates`` with all columns, deduplicated by non-null id."""
    dropped_ids_df = (
        near_duplicates(docs_df, config).filter(~col("kept")).select("doc_id")
    )
    duplicate_ids_df = (
        docs_df.groupBy("doc_id")
        .count()
        .dropna()
        .filter(col("count") > 1)
        .select("doc_id")
    )
    dropped_ids_df = broadcast_if_small(dropped_ids_df)
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    retained_df = docs_df.select("doc_id", struct("*").alias("row")).join(
        dropped_ids_df, "doc_id", "anti"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped_df = (
        retained_df.join(duplicate_ids_df, "doc_id", "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        retained_df.join(duplicate_ids_df, "doc_id", "anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )
