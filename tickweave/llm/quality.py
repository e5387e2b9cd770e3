"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A
bag-of-hashed-n-grams model is fitted to each of the target and raw corpora. A document's weight is
its likelihood ratio under the two models. Taking the top k log weights after adding Gumbel noise
gives a sample without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from tickweave.llm import text
from tickweave.llm.frames import deterministic_uniform, with_exclusive_prefix_sums
from tickweave.plans.workspace import pin

_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS
# Smooth the target model with a prior of this many raw n-grams, to stabilise small target corpora.
PRIOR_NGRAMS = 4 * NUM_BUCKETS
# Normalise log weights to this many n-grams to avoid document length bias.
EXCERPT_NGRAMS = 384


def hash_ngrams(tokens: text.Tokens) -> np.ndarray:
    """Return unigram, bigram and repetition 4-gram hash buckets with shape ``(3, num_tokens)``.

    The repetition 4-gram encodes which of the last four tokens repeat either of the two before
    them. Without it, a heavily repeated rare word would be masked by hash collisions.
    """
    positions = text.concat_ranges(0, tokens.counts())

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, offset) * (positions >= offset)

    hashes = tokens.hashes()
    prev_hashes = lag(hashes, 1)
    repeats = (hashes == prev_hashes) + np.uint8(2) * (hashes == lag(hashes, 2))
    pattern = sum(lag(repeats, offset) << 2 * offset for offset in range(4))
    ngrams = np.stack(
        [hashes, prev_hashes * text.GOLDEN - hashes, pattern + np.uint64(1)]
    )
    return ((ngrams * text.GOLDEN) >> (64 - _BUCKET_BITS)).view(np.int64)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the corpus's n-grams in each of the ``NUM_BUCKETS`` hash buckets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in text.split_batches(batches):
            tokens = text.split(batch["text"].to_pylist(), text.WORDS_AND_MARKS)
            counts += np.bincount(hash_ngrams(tokens).ravel(), minlength=NUM_BUCKETS)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(text.text_to_bytes()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), NUM_BUCKETS
    )


def fit_log_importance_weights(raw: DataFrame, target: DataFrame) -> Column:
    """Fit both models and return the log weight of ``text``, or null if it has no tokens."""
    raw_counts = count_ngrams(raw) + 1
    target_counts = count_ngrams(target)
    raw_model = raw_counts / raw_counts.sum()
    target_model = (target_counts + PRIOR_NGRAMS * raw_model) / (
        target_counts.sum() + PRIOR_NGRAMS
    )
    log_ratios = np.log(target_model / raw_model)

    def compute_log_weights(texts: list[bytes]) -> pa.Array:
        tokens = text.split(texts, text.WORDS_AND_MARKS)
        token_scores = log_ratios[hash_ngrams(tokens)].mean(axis=0)
        sums = np.bincount(tokens.owners(), token_scores, len(texts))
        counts = tokens.counts()
        return pa.array(EXCERPT_NGRAMS * sums / np.maximum(counts, 1), mask=counts == 0)

    return text.map_texts(compute_log_weights, "double")


@dataclass(frozen=True)
class GumbelTopKSample:
    """A Gumbel top-k sample: the documents whose noisy log weight is at least ``least_key``."""

    docs: DataFrame
    weights: DataFrame
    key: Column
    least_key: float

    def report(self) -> DataFrame:
        """Return each document's ``log_weight``, noisy ``key`` and ``kept`` flag."""
        is_selected = coalesce(col("key") >= self.least_key, lit(False))
        return self.weights.withColumn("kept", is_selected)

    def documents(self) -> DataFrame:
        """Return the selected input rows. Weights are recomputed to avoid shuffling the texts."""
        return self.docs.filter(self.key >= self.least_key)


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    tolerance: float = 0.15,
    seed: int = 0,
) -> GumbelTopKSample:
    """Sample ``k`` documents, weighted by their target-to-raw likelihood ratio.

    ``k`` defaults to the number of documents at least as likely under the target model as under the
    raw model, within ``tolerance`` nats per n-gram. A clean corpus is therefore retained in full.

    - Null, empty and blank texts get a null weight and are excluded. Long texts are not truncated.
    - Rows with the same ID (including null) and text tie. They are selected or dropped together,
      even if the sample then exceeds ``k``.
    - An empty target gives equal weights. Empty input gives an empty sample.
    - Other columns are preserved by ``GumbelTopKSample.documents``.
    """
    log_weight = fit_log_importance_weights(docs, target)
    noise = -log(-log(deterministic_uniform("resampling", seed)))
    scored = docs.select("doc_id", log_weight.alias("log_weight"), noise.alias("key"))
    weights = pin(scored.withColumn("key", col("log_weight") + col("key")))
    if k is None:
        k = weights.filter(col("log_weight") >= -tolerance * EXCERPT_NGRAMS).count()

    key_counts = weights.dropna(subset="key").groupBy("key").count()
    ranked = with_exclusive_prefix_sums(
        key_counts, [], [col("key").desc()], {"better": col("count")}
    )
    min_key = ranked.filter(col("better") < k).agg(F.min("key")).first()[0]
    return GumbelTopKSample(
        docs, weights, log_weight + noise, np.inf if min_key is None else min_key
    )
