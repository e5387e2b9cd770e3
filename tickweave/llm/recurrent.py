"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

Each word's input concatenates a learned word embedding, the mean of its learned character trigram
embeddings, and fixed statistics. Arrays use the axis order (time, direction, feature, window), so
that every time step works on contiguous memory.
"""

from typing import NamedTuple

import numpy as np

from tickweave.llm.text import counts_to_offsets, concat_ranges

HIDDEN_SIZE = 8
EMBEDDING_DIM = 4
WORD_BITS = 14
TRIGRAM_BITS = 12

_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
# The embeddings could overfit a small sample, so they get dropout and strong weight decay.
_EMBEDDING_DROPOUT = 0.3
_WEIGHT_DECAY = {"words": 12.0, "trigrams": 12.0}
_DEFAULT_WEIGHT_DECAY = 0.02

Weights = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """Input features for a set of words. The trigrams of word i start at ``trigram_bounds[i]``."""

    slots: np.ndarray
    trigrams: np.ndarray
    trigram_bounds: np.ndarray
    statistics: np.ndarray

    def take(self, indices: np.ndarray) -> "Vocabulary":
        """Return the subset of words at the given indices."""
        counts = self.trigram_bounds[indices + 1] - self.trigram_bounds[indices]
        trigrams = self.trigrams[concat_ranges(self.trigram_bounds[indices], counts)]
        return Vocabulary(
            self.slots[indices],
            trigrams,
            counts_to_offsets(counts),
            self.statistics[indices],
        )


def init_weights(n_statistics: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights. Gate matrices stack reset, update and candidate blocks."""
    input_size = 2 * EMBEDDING_DIM + n_statistics
    shapes_and_scales = {
        "words": ((1 << WORD_BITS, EMBEDDING_DIM), 0.01),
        "trigrams": ((1 << TRIGRAM_BITS, EMBEDDING_DIM), 0.01),
        "from_input": ((2, 3 * HIDDEN_SIZE, input_size), input_size**-0.5),
        "from_state": ((2, 3 * HIDDEN_SIZE, HIDDEN_SIZE), 0.5 * HIDDEN_SIZE**-0.5),
        "gate_bias": ((2, 3 * HIDDEN_SIZE, 1), 0.0),
        "attention_and_output": ((2, 2 * HIDDEN_SIZE), 0.3),
        "bias": ((1,), 0.0),
    }
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in shapes_and_scales.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def embed(weights: Weights, vocab: Vocabulary) -> np.ndarray:
    """Return one feature vector per word, plus a final zero row so that index -1 is padding."""
    counts = np.diff(vocab.trigram_bounds)
    word_indices = np.repeat(np.arange(len(counts)), counts)
    features = np.zeros(
        (len(counts) + 1, weights["from_input"].shape[2]), weights["words"].dtype
    )
    features[:-1, :EMBEDDING_DIM] = weights["words"].take(vocab.slots, axis=0)
    for column, values in enumerate(weights["trigrams"].T, EMBEDDING_DIM):
        features[:-1, column] = (
            np.bincount(word_indices, values.take(vocab.trigrams)) / counts
        )
    features[:-1, 2 * EMBEDDING_DIM :] = vocab.statistics
    return features


def _gru_forward(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states per word. ``cache`` stores activations for backprop."""
    state = np.zeros((2, HIDDEN_SIZE, inputs.shape[3]), inputs.dtype)
    states = np.empty((len(inputs), 2 * HIDDEN_SIZE, inputs.shape[3]), inputs.dtype)
    for t, step_inputs in enumerate(inputs):
        input_proj = weights["from_input"] @ step_inputs + weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * HIDDEN_SIZE] + state_proj[:, : 2 * HIDDEN_SIZE]
        )
        reset = gates[:, :HIDDEN_SIZE]
        update = gates[:, HIDDEN_SIZE:]
        candidate_proj = state_proj[:, 2 * HIDDEN_SIZE :]
        candidate = np.tanh(input_proj[:, 2 * HIDDEN_SIZE :] + reset * candidate_proj)
        if cache is not None:
            cache.append((state, reset, update, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[t, :HIDDEN_SIZE], states[-1 - t, HIDDEN_SIZE:] = state
    return states


def _gather_bidirectional(features: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return features.take(
        np.stack([windows.T, windows.T[::-1]], axis=1), axis=0
    ).swapaxes(2, 3)


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention weights, per-word logits and pooled logits."""
    scores, word_logits = (weights["attention_and_output"] @ states).swapaxes(0, 1)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, word_logits, (attention * word_logits).sum(axis=0)


def compute_logits(
    weights: Weights, vocab: Vocabulary, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per window. Each window is a row of word indices."""
    features = embed(weights, vocab)
    logits = np.empty(len(windows))
    for start in range(0, len(windows), 4 * _BATCH_SIZE):
        batch = slice(start, start + 4 * _BATCH_SIZE)
        logits[batch] = _attention_pool(
            weights,
            _gru_forward(weights, _gather_bidirectional(features, windows[batch])),
        )[2]
    return logits + weights["bias"]


def compute_gradients(
    weights: Weights,
    vocab: Vocabulary,
    windows: np.ndarray,
    labels: np.ndarray,
    dropout_mask: np.ndarray,
) -> Weights:
    """Compute gradients of the mean log loss. ``dropout_mask`` scales each word's embeddings."""
    features, cache = embed(weights, vocab), []
    features[:-1, : 2 * EMBEDDING_DIM] *= dropout_mask[:, None]
    inputs = _gather_bidirectional(features, windows)
    states = _gru_forward(weights, inputs, cache)
    attention, word_logits, pooled = _attention_pool(weights, states)

    d_logit = (sigmoid(pooled + weights["bias"]) - labels.astype(features.dtype)) / len(
        labels
    )
    d_heads = (
        np.stack([attention * (word_logits - pooled), attention], axis=1) * d_logit
    )
    d_states = weights["attention_and_output"].T @ d_heads
    d_states = np.stack(
        [d_states[:, :HIDDEN_SIZE], d_states[::-1, HIDDEN_SIZE:]], axis=1
    )

    d_input_proj = np.empty(
        (len(cache), 2, 3 * HIDDEN_SIZE, len(windows)), features.dtype
    )
    d_from_state = np.zeros_like(weights["from_state"])
    d_state = 0
    for t, (prev_state, reset, update, candidate_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj[t] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        d_from_state += d_state_proj @ prev_state.mT
        d_state = d_state * update + weights["from_state"].mT @ d_state_proj

    d_inputs = (d_input_proj.mT @ weights["from_input"])[..., : 2 * EMBEDDING_DIM]
    d_tokens = (d_inputs[:, 0] + d_inputs[::-1, 1]).reshape(-1, 2 * EMBEDDING_DIM)
    d_embeddings = (
        _scatter_add(windows.T.ravel() % len(features), d_tokens, len(features))[:-1]
        * dropout_mask[:, None]
    )
    counts = np.diff(vocab.trigram_bounds)
    d_trigrams = np.repeat(
        d_embeddings[:, EMBEDDING_DIM:] / counts[:, None], counts, axis=0
    )
    return {
        "words": _scatter_add(
            vocab.slots, d_embeddings[:, :EMBEDDING_DIM], 1 << WORD_BITS
        ),
        "trigrams": _scatter_add(vocab.trigrams, d_trigrams, 1 << TRIGRAM_BITS),
        "from_input": (d_input_proj @ inputs.mT).sum(axis=0),
        "from_state": d_from_state,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention_and_output": (d_heads @ states.mT).sum(axis=0),
        "bias": d_logit.sum(keepdims=True),
    }


def _scatter_add(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, column, size) for column in rows.T], axis=1)


def train(
    vocab: Vocabulary, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train with AdamW on class-balanced batches, so the logits assume equal class priors."""
    rng = np.random.default_rng(seed)
    weights = init_weights(vocab.statistics.shape[1], rng)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        word_ids, inverse = np.unique(
            np.append(windows[batch], -1), return_inverse=True
        )
        batch_windows = inverse[:-1].reshape(_BATCH_SIZE, -1) - 1
        dropout_mask = (rng.random(len(word_ids) - 1) >= _EMBEDDING_DROPOUT) / (
            1 - _EMBEDDING_DROPOUT
        )
        grads = compute_gradients(
            weights,
            vocab.take(word_ids[1:]),
            batch_windows,
            labels[batch],
            dropout_mask,
        )

        lr = _LEARNING_RATE * min(1.0, 2 * (steps + 1 - step) / steps)
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            denom = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            decay = _WEIGHT_DECAY.get(name, _DEFAULT_WEIGHT_DECAY) * weights[name]
            weights[name] -= lr * (
                first_moments[name] / (1 - 0.9**step) / denom + decay
            )
    return weights
