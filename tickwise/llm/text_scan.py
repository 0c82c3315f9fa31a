"""Vectorised scanning of text columns: words, lines and their hashes.

A word is a maximal run of bytes other than the space and the control
characters tab to carriage return. Those separators are single bytes in UTF-8,
so whole Arrow buffers are scanned at once, without a Python loop over texts.
Hashes are 64-bit and equal for equal byte strings in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IDENTITY = np.arange(256, dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, np.uint64(base), dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the whole value."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large-string array, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(text_offsets(texts))


def text_offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]


def balanced_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes``; a longer text is a slice of its own."""
    offsets = text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


@dataclass
class TextBlock:
    """The bytes of a slice of texts with the places of all texts in them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold: np.ndarray = IDENTITY) -> TextBlock:
        offsets = text_offsets(texts)
        buffer = texts.buffers()[2] if len(texts) else None
        raw = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        raw = raw[offsets[0] : offsets[-1]]
        return cls(raw if fold is IDENTITY else fold[raw], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(running[self.offsets])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = _power_table(len(self.data) + 1)
        running = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], dtype=np.uint64)]
        )
        return mix((running[ends] - running[starts]) * down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        inside = ~IS_SPACE[self.data]
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line; a text of n line feeds has n + 1 lines."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return starts, ends


def window_hashes(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words within one text, and the run's first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - width + 1
    combined = np.zeros(n, np.uint64)
    for k in range(width):
        combined = (combined + hashes[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
    first = np.flatnonzero(owners[:n] == owners[width - 1 :])
    return mix(combined[first]), first
