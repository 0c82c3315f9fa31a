"""Run-length index of a repetitive text: where has each of its windows occurred before?

The index keeps one sample per run of equal letters in the Burrows-Wheeler
transform: the text position at the run's head, the position that sorts just
before it, and how far the two agree. Inside a run both values shift by one from
a position to the next, so the samples alone give the matching statistics of all
positions. The more often a text repeats itself, the fewer runs it has.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (bytes) in sorted order, by doubling the compared length."""
    n, width = len(text), 8
    key = np.zeros(n, dtype=np.uint64)
    padded = np.concatenate([text, np.zeros(width, dtype=np.uint8)])
    for k in range(width):
        key = (key << np.uint64(8)) | padded[k : k + n]
    # A suffix that ends within the first eight letters sorts before those that go on with zeros.
    key_order = np.lexsort((np.minimum(n - np.arange(n), width), key))
    ends = np.minimum(n - key_order, width)
    new = np.concatenate([[False], (key[key_order][1:] != key[key_order][:-1]) | (ends[1:] != ends[:-1])])
    while True:
        rank = np.empty(n, dtype=np.int64)
        rank[key_order] = np.cumsum(new)
        if not n or rank[key_order[-1]] == n - 1:
            return key_order
        behind = np.zeros(n, dtype=np.int64)
        behind[: max(n - width, 0)] = rank[width:] + 1
        pair = rank * (n + 1) + behind
        key_order = np.argsort(pair)
        new = np.concatenate([[False], pair[key_order][1:] != pair[key_order][:-1]])
        width *= 2


class RunIndex:
    """Samples at the heads of the transform's runs, ordered by text position."""

    def __init__(self, text: np.ndarray):
        order = sorted_suffixes(text)
        before = text[order - 1].astype(np.int16)
        before[order == 0] = -1  # nothing stands before the whole text, so it heads a run of its own
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]])[: len(order)])
        previous = np.where(heads > 0, order[heads - 1], -1) if len(heads) else heads
        by_place = np.argsort(order[heads])
        self.places, self.previous = order[heads][by_place], previous[by_place]
        self.agree = self._common(text)

    def _common(self, text: np.ndarray) -> np.ndarray:
        """How many letters follow alike behind each sample and the position sorted before it."""
        common = np.zeros(len(self.places), dtype=np.int64)
        open_ = np.flatnonzero(self.previous >= 0)
        length = 0
        while len(open_):
            a, b = self.places[open_] + length, self.previous[open_] + length
            open_ = open_[np.maximum(a, b) < len(text)]
            a, b = self.places[open_] + length, self.previous[open_] + length
            open_ = open_[text[a] == text[b]]
            length += 1
            common[open_] = length
        return common

    def matches(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each position the one sorted before it and the length of their common beginning."""
        sample = np.searchsorted(self.places, positions, side="right") - 1
        shift = positions - self.places[sample]
        return self.previous[sample] + shift, self.agree[sample] - shift


def occurred_before(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` letters at each of the ascending ``starts`` also begin at a smaller one.

    Every window of the text that equals one at ``starts`` must be listed there itself.
    """
    if not len(starts):
        return np.zeros(0, dtype=bool)
    source, length = RunIndex(text).matches(starts)
    link = np.arange(len(starts))
    long = np.flatnonzero(length >= width)
    link[long] = np.searchsorted(starts, source[long])
    # Equal windows form a chain of links; follow all chains to their ends at once.
    while True:
        further = link[link]
        if (further == link).all():
            break
        link = further
    first = np.full(len(starts), len(starts))
    np.minimum.at(first, link, np.arange(len(starts)))
    return first[link] < np.arange(len(starts))
