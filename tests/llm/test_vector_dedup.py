"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tests.llm.corpus import (
    reference_connected_components,
    make_df_with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows
from tickweave.llm.vector_dedup import PivotIndex, find_near_duplicate_vectors


def make_embeddings_df(spark, rows: list[tuple]):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    columns = [
        pa.array([row[n] for row in rows], dtype)
        for n, dtype in enumerate(types.values())
    ]
    return make_df_with_conflicting_columns(spark, dict(zip(types, columns)))


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarity to the inputs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit = vectors.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return (
        (unit @ unit.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit), dtype=bool)
    )


@pytest.mark.parametrize("width", [3, 64, 384])
def test_recall_at_threshold_and_in_dense_cluster(spark, width):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(1_200, width))
    cluster = rotate_vectors(rng, np.ones((1_200, width)), 0.99)
    vectors = np.vstack(
        [base_vectors, 3 * rotate_vectors(rng, base_vectors, 0.9801), cluster]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = (
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
        .orderBy("vec_id")
        .select("n_links")
    )
    actual = np.ravel(collect_rows(actual))
    expected = reference_adjacency_matrix(vectors, np.zeros(3_600)).sum(axis=1)
    assert (actual <= expected).all()
    for subset in (slice(0, 2_400), slice(2_400, None)):
        assert actual[subset].sum() >= 0.99 * expected[subset].sum()


def test_small_blocks_match_brute_force_for_chains_duplicates_and_labels(spark):
    rng = np.random.default_rng(0)
    steps = [rng.normal(size=(20, 32))]
    for _ in range(6):
        steps.append(rotate_vectors(rng, steps[-1], 0.99))
    near_misses = rotate_vectors(rng, steps[0], 0.9799)
    cluster = rotate_vectors(rng, np.ones((90, 32)), 0.999)
    vectors = rng.permutation(
        np.vstack([*steps, near_misses, cluster, cluster[[0] * 50]])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    adjacency = reference_adjacency_matrix(vectors, labels)
    component_ids = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(edges.sum()), component_ids[n], component_ids[n] == n)
        for n, edges in enumerate(adjacency)
    ]
    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.98, PivotIndex(block_rows=16)
    )
    assert_rows(actual, expected)


def test_counts_five_billion_edges_in_single_near_duplicate_cluster(spark):
    noise = [F.hash("id", lit(n)) / 2.0**37 for n in range(8)]
    is_outlier = col("id") == 100_000
    embedding = array(lit(1.0), when(is_outlier, 0.12).otherwise(0.0), *noise)
    near_duplicates = spark.range(100_001).select("id", embedding, lit(1))
    actual = find_near_duplicate_vectors(
        near_duplicates.toDF("vec_id", "embedding", "label")
    )
    assert_rows(
        actual.groupBy("n_links", "component_id").count(), [(100_000, 0, 100_001)]
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (None, [1, 1], 1),
        (22, [1, 1, 0], 1),
    ]
    matched = [
        (32, [3e38, 3e38], 1),
        (31, [1e-44, 1e-44], 1),
        (30, [1, 1], 1),
        (30, [1, 1], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in unmatched]
    expected += [(row[0], 3, 30, row[0] == 30) for row in matched]
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, unmatched + matched)),
        expected,
    )


def test_identical_vectors_with_different_labels_do_not_match(spark):
    rows = [(n, [1.0, 2.0], n) for n in range(3_000)]
    assert (
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
        .filter("kept")
        .count()
        == 3_000
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
