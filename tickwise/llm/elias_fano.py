"""Elias-Fano coding of rising integers, with vectorised access and search.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits
of every value are packed as they are; the high parts are unary counts in one
bit string, where a sampled directory of set bits answers "where is the i-th
one" and "where is the i-th zero" without decoding.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_BLOCK = 2  # 64-bit words per directory entry
_PLACES = np.zeros((256, 8), dtype=np.int64)
for _byte in range(256):
    for _rank, _bit in enumerate(b for b in range(8) if _byte >> b & 1):
        _PLACES[_byte, _rank] = _bit
_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)


def _bytes_counted(words: np.ndarray) -> np.ndarray:
    """In each byte of a word, the set bits of that byte and of those below it."""
    pairs = words - (words >> np.uint64(1) & np.uint64(0x5555555555555555))
    fours = (pairs & np.uint64(0x3333333333333333)) + (pairs >> np.uint64(2) & np.uint64(0x3333333333333333))
    return (fours + (fours >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _EACH_BYTE


class EliasFano:
    """Immutable sequence; build with ``encode``, store with ``to_bytes``."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, directory: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.directory = n, low_bits, low, high, directory
        self.low_words = np.ndarray((max(len(low) - 7, 0),), "<u8", buffer=low, strides=(1,)) if len(low) else None

    def __len__(self) -> int:
        return self.n

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = min(max((top // max(n, 1)).bit_length() - 1, 0), 56)
        highs = (values >> np.uint64(low_bits)).astype(np.int64)
        size = n + (int(highs[-1]) if n else 0) + 1
        words = -(-size // (64 * _BLOCK)) * _BLOCK
        bits = np.zeros(words * 64, dtype=np.uint8)
        bits[highs + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.bitwise_count(high).reshape(-1, _BLOCK).sum(axis=1, dtype=np.int64)
        directory = np.concatenate([[0], np.cumsum(ones)]).astype("<i8")
        packed = []
        if low_bits:
            mask = np.uint64((1 << low_bits) - 1)
            for start in range(0, n, 1 << 16):
                part = np.ascontiguousarray(values[start : start + (1 << 16)] & mask).view(np.uint8).reshape(-1, 8)
                spread = np.unpackbits(part, axis=1, bitorder="little", count=low_bits)
                packed.append(np.packbits(spread.ravel(), bitorder="little"))
        low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        return cls(n, low_bits, low, high, directory)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high), len(self.directory)], dtype="<i8")
        pad = b"\0" * (-len(self.low) % 8)
        return b"".join([head.tobytes(), self.high.tobytes(), self.directory.tobytes(), self.low.tobytes(), pad])

    @classmethod
    def from_buffer(cls, buffer, offset: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at ``offset`` (not copied), and the offset behind it."""
        n, low_bits, low_size, high_size, directory_size = np.frombuffer(buffer, "<i8", 5, offset).tolist()
        offset += 40
        high = np.frombuffer(buffer, "<u8", high_size, offset)
        offset += 8 * high_size
        directory = np.frombuffer(buffer, "<i8", directory_size, offset)
        offset += 8 * directory_size
        low = np.frombuffer(buffer, np.uint8, low_size, offset)
        return cls(n, low_bits, low, high, directory), offset + low_size + -low_size % 8

    @cached_property
    def _zeros_ahead(self) -> np.ndarray:
        return np.arange(len(self.directory)) * 64 * _BLOCK - self.directory

    def _place(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Bit positions of the set (or unset) bits with the given ranks."""
        ahead = self.directory if ones else self._zeros_ahead
        block = np.searchsorted(ahead, ranks, side="right") - 1
        left = ranks - ahead[block]
        word = block * _BLOCK
        bits = self.high[word] if ones else ~self.high[word]
        for _ in range(_BLOCK - 1):
            here = np.bitwise_count(bits)
            later = left >= here
            left -= np.where(later, here, 0)
            word += later
            bits = self.high[word] if ones else ~self.high[word]
        # All bytes of a word are compared with the rank at once.
        counted, rank = _bytes_counted(bits), left.astype(np.uint64)
        byte = np.bitwise_count((rank * _EACH_BYTE | _TOP_BITS) - counted & _TOP_BITS).astype(np.uint64) << np.uint64(3)
        rank -= counted << np.uint64(8) >> byte & np.uint64(0xFF)
        return word * 64 + byte.astype(np.int64) + _PLACES[bits >> byte & np.uint64(0xFF), rank]

    def _lows(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        bit = index * self.low_bits
        word = self.low_words[bit >> 3] >> (bit & 7).astype(np.uint64)
        return word & np.uint64((1 << self.low_bits) - 1)

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        index = np.asarray(index, dtype=np.int64)
        highs = (self._place(index, True) - index).astype(np.uint64)
        return highs << np.uint64(self.low_bits) | self._lows(index)

    def find(self, values: np.ndarray, within: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The place of each value in a sequence without repeats, or -1.

        ``within`` gives for each value the first place to search and the place behind the last.
        """
        values = np.asarray(values, dtype=np.uint64)
        out = np.full(len(values), -1, dtype=np.int64)
        if not self.n or not len(values):
            return out
        highs = (values >> np.uint64(self.low_bits)).astype(np.int64)
        n_zeros = len(self.high) * 64 - self.n
        rows = np.flatnonzero((highs >= 0) & (highs < n_zeros))
        highs = highs[rows]
        wanted = values[rows] & np.uint64((1 << self.low_bits) - 1)
        # Values with equal high parts are a run of set bits behind the unset bit of the part before.
        at = np.zeros(len(rows), dtype=np.int64)
        later = np.flatnonzero(highs > 0)
        at[later] = self._place(highs[later] - 1, False) + 1
        first, bit = at - highs, at & 63
        unset = ~(self.high[at >> 6] >> bit.astype(np.uint64))
        run = np.bitwise_count((unset & ~unset + np.uint64(1)) - np.uint64(1))
        ends = first + run
        beyond = np.flatnonzero(bit + run == 64)
        ends[beyond] = self._place(highs[beyond], False) - highs[beyond]
        if within:
            first, ends = np.maximum(first, within[0][rows]), np.minimum(ends, within[1][rows])
        last = ends.copy()
        active = np.flatnonzero(first < last)
        while len(active):
            middle = (first[active] + last[active]) >> 1
            below = self._lows(middle) < wanted[active]
            first[active[below]] = middle[below] + 1
            last[active[~below]] = middle[~below]
            active = active[first[active] < last[active]]
        inside = np.flatnonzero(first < ends)
        same = inside[self._lows(first[inside]) == wanted[inside]]
        out[rows[same]] = first[same]
        return out
