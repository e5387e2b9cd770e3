"""Score texts for toxicity with a recurrent network over sliding windows.

Labels are document-level and do not identify the toxic words, so Spark first computes per-label
document frequencies for each word and character n-gram. These counts are fed to the network along
with its learned word and character embeddings, and select each document's training window. Training
uses leave-one-out counts to avoid target leakage, so the features behave as they will on unseen
text. A text's score is the maximum over its windows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, substring

from tickweave.llm import recurrent, text
from tickweave.llm.frames import labelled_sample
from tickweave.plans.workspace import pin_coalesced

WINDOW_SIZE = 32
STRIDE = 16
NGRAM_BYTES = (4, 6, 8)
MAX_MARKERS = 100_000
# Assumed toxicity rate among documents that contain a marker word or n-gram.
_MARKER_RATE = 0.9
_MIN_TOXIC_DOCUMENTS = 2
_NUM_MINHASHES = 3


class Markers(NamedTuple):
    """Hashed words and n-grams associated with toxicity, with toxic and clean document counts."""

    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float


def _log_bayes_factor(n_toxic, n_clean, base_rate: float):
    """Return the log Bayes factor of a marker vs. a neutral feature, for arrays or columns."""
    toxic_log_ratio = math.log(_MARKER_RATE / base_rate)
    return n_toxic * toxic_log_ratio + n_clean * math.log(
        (1 - _MARKER_RATE) / (1 - base_rate)
    )


class _WordIndex:
    """Index of the distinct words in a batch of texts. ``numbers`` maps tokens to word ids."""

    def __init__(self, texts: Sequence[bytes]):
        self.tokens = text.split(
            [text.normalize_text(raw) for raw in texts], text.WORDS_ONLY
        )
        self.numbers, self.hashes = pd.factorize(self.tokens.hashes())
        token_idx = np.empty(len(self.hashes), np.int64)
        token_idx[self.numbers] = np.arange(len(self.numbers))
        self._starts, self._lengths = (
            self.tokens.starts[token_idx],
            self.tokens.lengths[token_idx],
        )
        byte_map = bytes(
            byte if is_word else 0x20 for byte, is_word in enumerate(text.WORDS_ONLY)
        )
        self._spaced = self.tokens.data.translate(byte_map)

    def _ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hashes of each space-padded word and the n-gram count per word."""
        counts = np.maximum(self._lengths + 3 - size, 0)
        starts = text.concat_ranges(self._starts - 1, counts)
        return text.pack_prefix_bytes(self._spaced, starts, size) * text.GOLDEN, counts

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature hashes and per-word counts for whole words, then for each n-gram size."""
        yield self.hashes, np.ones(len(self.hashes), np.int64)
        yield from map(self._ngrams, NGRAM_BYTES)

    def inputs(
        self, markers: Markers, held_out_label: int | None = None
    ) -> recurrent.Vocabulary:
        """Build per-word network inputs, leaving one ``held_out_label`` document out of the counts."""
        toxic = markers.toxic - (held_out_label == 1)
        clean = markers.clean - (held_out_label == 0)
        evidence = np.maximum(_log_bayes_factor(toxic, clean, markers.base_rate), 0)
        is_marker = (toxic >= _MIN_TOXIC_DOCUMENTS) & (evidence > 0)
        marker_stats = (
            np.stack([np.log1p(evidence) / 2, toxic / (toxic + clean + 3)]) * is_marker
        )

        lookup, columns = pd.Index(markers.keys), []
        for hashes, counts in self.features():
            marker_idx = lookup.get_indexer(hashes)
            hits = np.flatnonzero(marker_idx >= 0)
            word_ids = np.searchsorted(np.cumsum(counts), hits, side="right")
            for stat in marker_stats:
                columns.append(np.zeros(len(counts)))
                np.maximum.at(columns[-1], word_ids, stat[marker_idx[hits]])
        trigrams, counts = self._ngrams(3)
        return recurrent.Vocabulary(
            (self.hashes >> (64 - recurrent.WORD_BITS)).view(np.int64),
            (trigrams >> (64 - recurrent.TRIGRAM_BITS)).view(np.int64),
            text.counts_to_offsets(counts),
            np.stack(columns, axis=1, dtype=np.float32),
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of word ids, padded with -1, and each window's text index."""
        sizes = self.tokens.counts()
        bounds = self.tokens.bounds
        counts = np.where(
            sizes > 0, 1 + -(-np.maximum(sizes - WINDOW_SIZE, 0) // STRIDE), 0
        )
        doc_idx = np.repeat(np.arange(len(sizes)), counts)
        positions = (bounds[doc_idx] + STRIDE * text.concat_ranges(0, counts))[
            :, None
        ] + np.arange(WINDOW_SIZE)
        is_word = positions < bounds[doc_idx + 1, None]
        return np.where(is_word, self.numbers.take(positions, mode="clip"), -1), doc_idx


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted markers and network weights, at most 3 MB regardless of corpus size."""

    markers: Markers
    weights: recurrent.Weights

    def score_texts(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = _WordIndex(texts)
        scores = np.zeros(len(texts))
        windows, doc_idx = words.windows()
        logits = recurrent.compute_logits(
            self.weights, words.inputs(self.markers), windows
        )
        np.maximum.at(scores, doc_idx, recurrent.sigmoid(logits))
        return pa.array(scores)

    def score(self, column: Column | str = "text") -> Column:
        """Return a column with the probability, from 0 to 1, that each text is toxic.

        Null texts and texts without words score 0. Long texts are not truncated. The score depends
        only on the text, so duplicate rows get the same score.
        """
        return text.map_texts(self.score_texts, "double", column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.where(model.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents with a ``label`` of 1 (toxic) or 0.

    Null labels, null ids and texts without words are ignored. Exact and near duplicates count once.
    If either class is missing, as with empty input, a constant model is returned: every text with
    words scores almost 1 if all examples are toxic, and almost 0 otherwise.
    """
    sample = labelled_sample(docs, labels.where(col("label").isin(0, 1)), max_examples)
    sample = sample.select("doc_id", col("label").cast("long"), text.text_to_bytes())
    examples = _drop_near_duplicates(sample)
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return _build_constant_model(logit=12.0 if 1 in label_counts else -12.0)

    markers = _find_markers(
        examples, min(label_counts[1] / (label_counts[0] + label_counts[1]), 0.5)
    )
    excerpts = (
        _extract_training_excerpts(examples, markers)
        .toPandas()
        .sort_values(["label", "text"])
    )
    weights = recurrent.train(*_build_training_set(excerpts, markers), steps, seed)
    weights["bias"] += math.log(label_counts[1] / label_counts[0])
    return ToxicityModel(markers, weights)


def _build_constant_model(logit: float) -> ToxicityModel:
    initial_weights = recurrent.init_weights(
        2 + 2 * len(NGRAM_BYTES), np.random.default_rng(0)
    )
    weights = {name: np.zeros_like(values) for name, values in initial_weights.items()}
    empty_markers = Markers(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 0.5)
    return ToxicityModel(empty_markers, weights | {"bias": np.array([logit])})


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate texts per label by MinHash, so repeated words are not mistaken for markers."""

    def compute_minhashes(texts: list[bytes]) -> pa.Array:
        tokens = text.split(
            [text.normalize_text(raw) for raw in texts], text.WORDS_ONLY
        )
        salts = np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
        signatures = []
        for shingles in np.split(tokens.hashes(), tokens.bounds[1:-1]):
            for _ in range(min(len(shingles) - 1, 4)):
                shingles = shingles[:-1] * text.GOLDEN + shingles[1:]
            signature = (
                text.mix64(shingles + salts).min(axis=1) if len(shingles) else shingles
            )
            signatures.append(signature.view(np.int64))
        return pa.array(signatures, pa.list_(pa.int64()))

    hashed = pin_coalesced(
        sample.withColumn("prints", text.map_texts(compute_minhashes, "array<long>"))
    )
    canonical_ids = (
        hashed.select("doc_id", "label", explode("prints").alias("print"))
        .groupBy("label", "print")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(col("count") == _NUM_MINHASHES)
    )
    return hashed.join(
        broadcast(pin_coalesced(canonical_ids)), "doc_id", "semi"
    ).select("label", "text")


def _iter_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _WordIndex]]:
    for batch in text.split_batches(batches):
        labels = batch["label"].to_numpy()
        for label in np.unique(labels).tolist():
            yield label, _WordIndex(batch["text"].filter(labels == label).to_pylist())


def _find_markers(examples: DataFrame, base_rate: float) -> Markers:
    """Count documents per word and n-gram, and keep the top ``MAX_MARKERS`` by Bayes factor."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, words in _iter_words_by_label(batches):
            doc_idx, word_ids = np.divmod(
                pd.unique(words.tokens.owners() << 32 | words.numbers), 1 << 32
            )
            for hashes, counts in words.features():
                feature_ids, keys = pd.factorize(hashes)
                doc_features = feature_ids[
                    text.concat_ranges(
                        text.counts_to_offsets(counts)[word_ids], counts[word_ids]
                    )
                ]
                pairs = np.sort(
                    np.repeat(doc_idx, counts[word_ids]) << 32 | doc_features
                )
                n_docs = np.bincount(
                    pairs[np.diff(pairs, prepend=-1) != 0] & 0xFFFFFFFF
                )
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "toxic": n_docs * label,
                        "clean": n_docs * (1 - label),
                    }
                )

    # Use an upper bound, since leave-one-out counting may exclude one clean document in training.
    max_evidence = _log_bayes_factor(col("toxic"), col("clean") - 1, base_rate)
    top_markers = (
        examples.mapInArrow(count_documents, "key long, toxic long, clean long")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (max_evidence > 0))
        .orderBy(max_evidence.desc(), "key")
        .limit(MAX_MARKERS)
        .toArrow()
    )
    keys, toxic, clean = (column.to_numpy() for column in top_markers.columns)
    return Markers(keys.view(np.uint64), toxic, clean, base_rate)


def _score_word_toxicity(vocab: recurrent.Vocabulary) -> np.ndarray:
    """Score each word's toxicity from its count statistics, with a trailing 0 for padding."""
    evidence = vocab.statistics[:, ::2]
    toxic_share = vocab.statistics[:, 1::2]
    return np.append((evidence * toxic_share**2).sum(axis=1), 0)


def _extract_training_excerpts(examples: DataFrame, markers: Markers) -> DataFrame:
    """Extract one window per example that contains its highest-scoring word."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, words in _iter_words_by_label(batches):
            data, starts, lengths, bounds = words.tokens
            token_scores = _score_word_toxicity(words.inputs(markers, label))[
                words.numbers
            ]
            excerpts = []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                peak = begin + token_scores[begin:end].argmax()
                first = max(begin, peak - (end - begin) % WINDOW_SIZE)
                last = min(end, first + WINDOW_SIZE) - 1
                excerpts.append(data[starts[first] : starts[last] + lengths[last]])
            yield pa.record_batch({"label": [label] * len(excerpts), "text": excerpts})

    # Truncate excerpts: very long words add no signal and would make the training set unbounded.
    excerpts_df = examples.mapInArrow(extract_excerpts, "label long, text binary")
    return excerpts_df.withColumn("text", substring("text", 1, 64 * WINDOW_SIZE))


def _build_training_set(
    excerpts: pd.DataFrame, markers: Markers
) -> tuple[recurrent.Vocabulary, np.ndarray, np.ndarray]:
    """Return the vocabulary, windows and labels, with a leave-one-out entry per word and label.

    A toxic window that scores no higher than most clean windows has missed the toxic passage and
    would add label noise. Such windows are dropped, unless that would remove every toxic window.
    """
    words = _WordIndex(excerpts["text"].tolist())
    windows, doc_idx = words.windows()
    labels = excerpts["label"].to_numpy()[doc_idx]
    clean_vocab = words.inputs(markers, 0)
    toxic_vocab = words.inputs(markers, 1)
    n_words = len(words.hashes)
    vocab = clean_vocab.take(np.tile(np.arange(n_words), 2))._replace(
        statistics=np.concatenate([clean_vocab.statistics, toxic_vocab.statistics])
    )
    windows = np.where(windows >= 0, windows + n_words * labels[:, None], -1)
    max_scores = _score_word_toxicity(vocab)[windows].max(axis=1)
    is_clean = labels == 0
    has_toxic_passage = ~is_clean & (
        max_scores > np.quantile(max_scores[is_clean], 0.8)
    )
    keep_mask = is_clean | has_toxic_passage | ~has_toxic_passage.any()
    return vocab, windows[keep_mask], labels[keep_mask]
