"""Tokenize texts in Spark tasks using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickweave.llm import text

# Only words within both size limits are cached. With 16-bit ids, each entry takes 48 bytes.
_KEY_BYTES = 23
_ENTRY_IDS = 11
_WORDS_PER_CALL = 256

_LETTER, _VISIBLE, _SPACE, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _VISIBLE * (0x21 <= byte <= 0x7E)
    + _SPACE * (byte == 0x20)
    + _STOP * (chr(byte) in ".,\n")
    for byte in range(256)
)
_PROBE_TEXT = (
    "It's one of the  Words, e.g. 3.5 été.\nNext\n\n  line,  x.com ... end ".encode()
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int, remembered_words: int = 1 << 21
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file (a few megabytes) and return an ``Encoder`` getter for tasks.

    Each worker caches the encoder in its local copy of the broadcast value, so its tasks reuse it.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], end_id, remembered_words
            )
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Encode texts without the tokenizer's special tokens, treating any in the input as plain text.

    Most tokenizers never merge across word boundaries, so encodings can be cached per word, which
    is several times faster. Tokenizers that fail a probe for this fall back to whole-text encoding.
    """

    def __init__(self, definition: str, end_id: int, remembered_words: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_token_id = max(self._tokenizer.get_vocab_size() - 1, end_id)
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        # Each cache slot stores a word's exact bytes, then its token count and token ids.
        self._keys = np.zeros((remembered_words, 3), np.uint64)
        self._entries = np.zeros((remembered_words, 1 + _ENTRY_IDS), self.dtype)
        self._by_words = np.array_equal(
            self._in_words([_PROBE_TEXT])[0], self._whole([_PROBE_TEXT])[0]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, offsets = self._in_words(texts) if self._by_words else self._whole(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = [
                raw.decode(errors="replace")
                for raw in texts[start : start + _WORDS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(offsets)

    def _in_words(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = text.counts_to_offsets(np.array([len(raw) for raw in texts]))
        bounds = _find_word_boundaries(data, text_offsets)
        keys, slots = _compute_cache_keys_and_slots(data, bounds, len(self._keys))
        key_diff = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] != 0)

        words = text.to_binary_array(np.frombuffer(data, np.uint8), bounds)
        distinct_misses = words.take(misses).dictionary_encode()
        encoded_ids, encoded_offsets = self._whole(
            distinct_misses.dictionary.to_pylist()
        )
        word_indices = distinct_misses.indices.to_numpy()
        counts = self._entries[slots, 0].astype(np.int64)
        counts[misses] = np.diff(encoded_offsets)[word_indices]

        offsets = text.counts_to_offsets(counts)
        cache_offsets = slots * (1 + _ENTRY_IDS) + 1
        ids = self._entries.take(text.concat_ranges(cache_offsets, counts), mode="clip")
        miss_ids = encoded_ids[
            text.concat_ranges(encoded_offsets[word_indices], counts[misses])
        ]
        ids[text.concat_ranges(offsets[misses], counts[misses])] = miss_ids

        to_cache = misses[
            (bounds[misses + 1] - bounds[misses] <= _KEY_BYTES)
            & (counts[misses] <= _ENTRY_IDS)
        ]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        self._keys[slots[to_cache]], self._entries[slots[to_cache], 0] = (
            keys[to_cache],
            counts[to_cache],
        )
        ids_to_cache = ids[text.concat_ranges(offsets[to_cache], counts[to_cache])]
        self._entries.put(
            text.concat_ranges(cache_offsets[to_cache], counts[to_cache]), ids_to_cache
        )
        return ids, offsets[np.searchsorted(bounds, text_offsets)]


def _compute_cache_keys_and_slots(
    data: bytes, bounds: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (first ``_KEY_BYTES`` bytes and length, as 3 uint64s) and slot."""
    padded = data + bytes(24)
    lengths = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    keys = np.zeros((len(lengths), 3), np.uint64)
    keys[:, 0] = text.pack_prefix_bytes(padded, bounds[:-1], lengths)
    for part, offset in ((1, 8), (2, 16)):
        long_words = np.flatnonzero(lengths > offset)
        keys[long_words, part] = text.pack_prefix_bytes(
            padded, bounds[long_words] + offset, lengths[long_words] - offset
        )
    keys[:, 2] = keys[:, 2] << 8 | lengths.view(np.uint64)
    hashes = (
        (keys[:, 2] * text.GOLDEN + keys[:, 1]) * text.GOLDEN + keys[:, 0]
    ) * text.GOLDEN
    return keys, ((hashes >> 32) * n_slots >> 32).view(np.int64)


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries, including ``text_offsets``.

    A boundary precedes each space adjacent to visible ASCII, and each period, comma or newline that
    follows a letter.
    """
    byte_classes = np.frombuffer(
        b"\0" + data.translate(_BYTE_CLASSES) + b"\0\0", np.uint8
    )
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]
    is_boundary = (current == _SPACE) & ((previous | following) & _VISIBLE != 0)
    is_boundary |= (current & _STOP != 0) & (previous & _LETTER != 0)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
