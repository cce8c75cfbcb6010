"""Elias-Fano coding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_INTERVAL = 256
# Header fields: value count, number of words in ``high``, and low-bit width.
_HEADER_FORMAT = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing uint64 sequence that supports random access without decompression.

    The ``width`` low bits of each value are bit-packed in ``low``. The high bits of value ``i``,
    plus ``i``, give the position of a set bit in ``high``. ``samples`` stores the position of every
    256th set bit, so locating any other takes only a short scan.
    """

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must have fewer than 2**30 elements."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        low = np.packbits(bits.reshape(-1, 64)[:, :width], bitorder="little")
        set_positions = (values >> width).astype(np.int64) + np.arange(count)
        unary = np.zeros(((max_value >> width) + count) // 64 * 64 + 64, bool)
        unary[set_positions] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        return cls(
            count, width, low, high, set_positions[::_SAMPLE_INTERVAL].astype("<u4")
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes`, leaving ``stream`` positioned after it."""

        def read_array(dtype: str, size: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(size * np.dtype(dtype).itemsize), dtype, size
            )

        count, n_words, width = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = read_array("u1", -(-count * width // 8))
        high = read_array("<u8", n_words)
        return cls(
            count, width, low, high, read_array("<u4", -(-count // _SAMPLE_INTERVAL))
        )

    def to_bytes(self) -> bytes:
        """Serialize the sequence to bytes."""
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.high), self.width)
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given ``indices``."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} numbers")
        values = (self._select(indices) - indices).astype(np.uint64) << self.width
        for shift in range(self.width):
            bit_offset = indices * self.width + shift
            values |= (self.low[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << shift
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in ``high`` of the set bits with the given zero-based ``ranks``."""
        position = self.samples[ranks // _SAMPLE_INTERVAL].astype(np.int64)
        to_skip = ranks % _SAMPLE_INTERVAL
        word = self.high[position >> 6] >> (position & 63).astype(np.uint64)
        pending = np.flatnonzero(np.bitwise_count(word) <= to_skip)
        while len(pending):
            to_skip[pending] -= np.bitwise_count(word[pending])
            position[pending] = (position[pending] | 63) + 1
            word[pending] = self.high[position[pending] >> 6]
            pending = pending[np.bitwise_count(word[pending]) <= to_skip[pending]]
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & (1 << half_width) - 1)
            in_upper_half = lower_popcount <= to_skip
            to_skip -= in_upper_half * lower_popcount
            position += in_upper_half * half_width
            word = np.where(in_upper_half, word >> half_width, word)
        return position
