"""Tokenize and hash the texts in a partition, in batches of about one megabyte."""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the row count in slices of tiny texts.
_ROW_BYTES = 256

_SPACES = string.whitespace.encode()
_LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Byte-class lookup tables for tokenization. A token is a run of bytes of the same nonzero class.
AT_SPACES = bytes(byte not in _SPACES for byte in range(256))
WORDS_ONLY = bytes(byte in _LETTERS for byte in range(256))
WORDS_AND_MARKS = bytes(sum(classes) for classes in zip(AT_SPACES, WORDS_ONLY))

# The Latin-1, general and CJK punctuation blocks.
_WIDE_MARKS = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def text_to_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as ``text``. Nulls become empty bytes."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.unique(counts_to_offsets(sizes)[:-1] // SLICE_BYTES, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``SLICE_BYTES`` of ``text``, plus one extra row."""
    for batch in batches:
        for span in _iter_slices(batch["text"]):
            yield batch[span]


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one value per text."""

    @arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[span].to_pylist()) for span in _iter_slices(texts)]
        )

    return per_text(text_to_bytes(text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of ``values`` split at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that diffuses each bit across all 64 bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_prefix_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a uint64. ``data`` must end in padding."""
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return sliding_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def normalize_text(text: bytes) -> bytes:
    """Case-fold the text and replace non-ASCII punctuation with spaces."""
    if text.isascii():
        return text.lower()
    return _WIDE_MARKS.sub(" ", text.decode(errors="replace").casefold()).encode()


class Tokens(NamedTuple):
    """Tokens of a batch of texts, as spans of ``data``. Text i's tokens start at ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, covering all of its bytes."""
        prefixes = pack_prefix_bytes(self.data, self.starts, self.lengths)
        hashes = mix64(prefixes) + self.lengths.astype(np.uint64)
        long_tokens = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_tokens] - 1) // 8
        token_idx = np.repeat(long_tokens, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = pack_prefix_bytes(
            self.data,
            self.starts[token_idx] + offsets,
            self.lengths[token_idx] - offsets,
        )
        np.add.at(hashes, token_idx, mix64(chunks + offsets.astype(np.uint64) * GOLDEN))
        return hashes


def split(texts: Sequence[bytes], byte_classes: bytes) -> Tokens:
    """Tokenize texts using a byte-class lookup table such as ``WORDS_ONLY``."""
    data = b" ".join([b"", *texts, b" " * 8])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    runs = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[runs]
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in texts]))
    return Tokens(
        data,
        starts,
        boundaries[runs + 1] - starts,
        np.searchsorted(starts, text_starts),
    )
