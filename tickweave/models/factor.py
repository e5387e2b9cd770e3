"""Estimate the market factor: the linear combination of symbols that explains most co-movement.

The loadings are the top eigenvector of ``X'X``, where ``X`` has a row per minute and a column per
symbol. Neither is materialized as a dense matrix. Restarted block Lanczos only needs ``X'X V`` for
a block of trial vectors ``V``, which takes two joins and two aggregations. All vectors stay in a
DataFrame with one row per symbol; only their inner products and sums are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    lit,
    sqrt,
    xxhash64,
)

from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

# Number of blocks of top Ritz vectors kept at each restart, which bounds the row size.
_RETAINED_BLOCKS = 4


def compute_factor_loadings(
    returns: DataFrame,
    min_returns: int = 20,
    width: int = 24,
    tolerance: float = 1e-4,
    max_passes: int = 200,
) -> DataFrame:
    """Compute each symbol's ``loading`` from L2-normalized returns, treating missing ones as 0.

    The ``width`` trial vectors are initialized pseudorandomly to avoid favouring any sign pattern.
    Raises ``RuntimeError`` if the relative residual does not reach ``tolerance`` in ``max_passes``.
    """
    returns = pin(returns)
    symbols = pin(
        returns.groupBy("symbol")
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(col("log_return") ** 2)).alias("length"),
        )
        .filter((col("n_returns") >= min_returns) & (col("length") > 0))
    )
    if symbols.isEmpty():
        return symbols.select("symbol", "n_returns", lit(0.0).alias("loading"))
    value = (col("log_return") / col("length")).alias("value")
    entries = pin(
        lookup_join(returns, symbols, ["symbol"]).select("minute_ms", "symbol", value)
    )

    initial_trial = array(*[xxhash64("symbol", lit(n)) / 2.0**63 for n in range(width)])
    empty = array().cast("array<double>")
    vectors = symbols.withColumns(
        {"basis": empty, "images": empty, "trial": initial_trial}
    )
    for _ in range(max_passes):
        factors = _multiply_matrix(
            entries, vectors.select("symbol", "trial"), "minute_ms", width
        )
        trial_images = _multiply_matrix(entries, factors, "symbol", width).toDF(
            "symbol", "image"
        )
        stacked = concat("basis", "trial", "images", "image").alias("both")
        subspace = pin(
            vectors.join(trial_images, "symbol").select("symbol", "n_returns", stacked)
        )

        gram, sums = _compute_inner_products(subspace)
        basis, images, residuals, eigenvalues = _rayleigh_ritz_step(
            gram, _RETAINED_BLOCKS * width
        )
        if (
            residuals[:, 0] @ gram @ residuals[:, 0]
            <= (tolerance * eigenvalues[0]) ** 2
        ):
            top_coeffs = basis[:, :1] if sums @ basis[:, 0] >= 0 else -basis[:, :1]
            return subspace.select(
                "symbol", "n_returns", _combine_vectors(top_coeffs)[0].alias("loading")
            )
        trial = residuals.take(range(width), axis=1, mode="wrap")
        coeffs_by_col = {"basis": basis, "images": images, "trial": trial}
        vectors = pin(
            subspace.withColumns(
                {
                    name: _combine_vectors(coeffs)
                    for name, coeffs in coeffs_by_col.items()
                }
            )
        )
    raise RuntimeError(f"the market factor has not converged in {max_passes} passes")


def _multiply_matrix(
    entries: DataFrame, vectors: DataFrame, group_key: str, width: int
) -> DataFrame:
    """Multiply ``X`` or its transpose by ``vectors``, which has a join key and a ``trial`` array."""
    sums = array(*[F.sum(col("value") * col("trial")[n]) for n in range(width)])
    return (
        lookup_join(entries, vectors, vectors.columns[:1])
        .groupBy(group_key)
        .agg(sums.alias("trial"))
    )


def _as_matrix(rows: pa.Array) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _compute_inner_products(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and column sums of the vectors in ``both``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _as_matrix(batch["both"])
            entries = np.vstack([rows.T @ rows, rows.sum(axis=0)]).ravel()
            yield pa.record_batch({"cell": np.arange(len(entries)), "value": entries})

    partials = vectors.select("both").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    entries = (
        partials.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
    )
    matrix = entries.reshape(-1, int(np.sqrt(len(entries))))
    return matrix[:-1], matrix[-1]


def _rayleigh_ritz_step(gram: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Estimate the top ``k`` eigenvectors by Rayleigh-Ritz, in descending eigenvalue order.

    Returns the coefficient matrices that map ``both`` to the Ritz vectors, their images and their
    residuals, followed by the eigenvalues.
    """
    size = len(gram) // 2
    basis_gram = gram[:size, :size]
    projected = gram[:size, size:]
    scale = 1 / np.sqrt(np.maximum(np.diag(basis_gram), 1e-200))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram * np.outer(scale, scale))
    rank_mask = gram_eigvals > 1e-8
    orthonormal = (
        scale[:, None] * gram_eigvecs[:, rank_mask] / np.sqrt(gram_eigvals[rank_mask])
    )
    eigenvalues, rotation = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    eigenvalues = eigenvalues[::-1][:k]
    coeffs = (orthonormal @ rotation)[:, ::-1][:, :k]
    basis = np.vstack([coeffs, 0 * coeffs])
    images = np.vstack([0 * coeffs, coeffs])
    return basis, images, images - basis * eigenvalues, eigenvalues


def _combine_vectors(coeffs: np.ndarray) -> Column:
    """Multiply the vectors in ``both`` by a small coefficient matrix."""

    @arrow_udf("array<double>")
    def combine(rows: pa.Array) -> pa.Array:
        offsets = coeffs.shape[1] * np.arange(len(rows) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, (_as_matrix(rows) @ coeffs).ravel())

    return combine("both")
