"""Elias-Fano coding of ascending whole numbers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Position of the k-th set bit of each byte value, lowest bit first.
SET_BITS = np.array([[*[b for b in range(8) if v >> b & 1], *[0] * 8][:8] for v in range(256)], dtype=np.uint8)


@dataclass
class EliasFano:
    """n ascending numbers below a bound u in about n * (2 + log2(u / n)) bits.

    The low bits of every number are packed side by side. The high parts are
    written in unary: number i with high part h sets bit h + i. ``select``
    finds the i-th set bit from running bit counts, without unpacking the rest.
    """

    count: int
    low_width: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative numbers in ascending order (equal neighbours allowed)."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"")
        width = max(0, (int(values[-1]) // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        at = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1, dtype=np.uint8)
        high[at] = 1
        return cls(n, width, low, np.packbits(high, bitorder="little").tobytes())

    @cached_property
    def _high_bytes(self) -> np.ndarray:
        return np.frombuffer(self.high, dtype=np.uint8)

    @cached_property
    def _ones_through(self) -> np.ndarray:
        return np.cumsum(np.bitwise_count(self._high_bytes), dtype=np.int64)

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        index = np.asarray(index, dtype=np.int64)
        byte = np.searchsorted(self._ones_through, index, side="right")
        inside = index - np.where(byte > 0, self._ones_through[byte - 1], 0)
        high = (byte * 8 + SET_BITS[self._high_bytes[byte], inside] - index).astype(np.uint64)
        packed = np.frombuffer(self.low, dtype=np.uint8)
        low = np.zeros(len(index), dtype=np.uint64)
        for bit in range(self.low_width):
            at = index * self.low_width + bit
            low |= ((packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.uint64(bit)
        return (high << np.uint64(self.low_width)) | low
