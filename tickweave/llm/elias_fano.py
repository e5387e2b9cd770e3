"""Elias-Fano encoding: store n sorted integers up to u in about ``2 + log2(u / n)`` bits each.

The low bits of the values are bit-packed. Value i also sets bit ``i + high part`` of a bitmap, so
its high part is the position of the i-th set bit minus i. The position of every 64th set bit is
stored as a 32-bit sample, from which a short scan finds any other.

Layout (little-endian): count u32, low width u32, bitmap bytes u32, samples, low bits, bitmap.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<III"
_SAMPLE_INTERVAL = 64

_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BITS.sum(axis=1, dtype=np.int64)
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of up to a billion unsigned 64-bit integers."""
    values, count = values.astype(np.uint64), len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low_bits = (values[:, None] >> np.arange(low_width, dtype=np.uint64) & 1).astype(
        np.uint8
    )
    set_bits = (values >> low_width).astype(np.int64) + np.arange(count)
    bitmap = np.packbits(np.bincount(set_bits), bitorder="little")
    parts = (
        set_bits[::_SAMPLE_INTERVAL].astype("<u4"),
        np.packbits(low_bits, bitorder="little"),
        bitmap,
    )
    return struct.pack(_HEADER_FORMAT, count, low_width, len(bitmap)) + b"".join(parts)


class EliasFano:
    """Random-access reader for the sequence encoded in ``data`` from ``offset`` to ``self.end``."""

    def __init__(self, data: bytes, offset: int = 0):
        self._count, self._width, bitmap_bytes = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        samples_offset = offset + struct.calcsize(_HEADER_FORMAT)
        self._samples = np.frombuffer(
            data, "<u4", -(-self._count // _SAMPLE_INTERVAL), samples_offset
        )
        low_offset = samples_offset + self._samples.nbytes
        self._low = np.frombuffer(
            data, np.uint8, -(-self._count * self._width // 8), low_offset
        )
        self._bitmap = np.frombuffer(
            data, np.uint8, bitmap_bytes, low_offset + len(self._low)
        )
        self.end = low_offset + len(self._low) + bitmap_bytes

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the zero-based ``indices`` without decoding any others."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"there are only {self._count} numbers")
        values = (self._position_of_one(indices) - indices).astype(
            np.uint64
        ) << self._width
        for bit in range(self._width):
            bit_offsets = indices * self._width + bit
            values |= (self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        sample_positions = self._samples[ranks // _SAMPLE_INTERVAL].astype(np.int64)
        byte_offsets = sample_positions >> 3
        bits_before_sample = self._bitmap[byte_offsets] & (
            (1 << (sample_positions & 7)) - 1
        )
        ones_to_skip = ranks % _SAMPLE_INTERVAL + _BYTE_POPCOUNT[bits_before_sample]
        active = np.arange(len(ranks))
        while len(active):
            popcounts = _BYTE_POPCOUNT[self._bitmap[byte_offsets[active]]]
            needs_next_byte = popcounts <= ones_to_skip[active]
            active = active[needs_next_byte]
            ones_to_skip[active] -= popcounts[needs_next_byte]
            byte_offsets[active] += 1
        return (
            8 * byte_offsets + _SELECT_IN_BYTE[self._bitmap[byte_offsets], ones_to_skip]
        )
