"""Byte-pair encoding and decoding with an index of pair occurrences.

All new words of a batch lie in one array of symbols. An index lists, for every
mergeable pair, the places where it occurs. The pairs are applied in ascending
rank: one step merges all places of a pair at once and files the new
neighbouring pairs under their own ranks. A merge only creates pairs of higher
rank, so no place is visited twice for a pair, and the cost follows the number
of merges, not the number of words times their length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.encoding import BEFORE_WORD, CACHED_PIECES, PARTS, SPACE_RUN, byte_characters
from tickwise.llm.text_scan import balanced_slices, text_array

BATCH_BYTES = 1 << 23


class PairEncoder:
    """Encoder and decoder of a byte-level BPE definition in the tokenizers format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_characters()
        self.byte_ids = np.array([vocabulary[symbols[byte]] for byte in range(256)], dtype=np.int64)
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in spec["model"]["merges"]]
        self.left, self.right, self.merged = (
            np.array(ids, dtype=np.int64)
            for ids in zip(*((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges), strict=True)
        )
        keys = self.left << 32 | self.right
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        values = {symbol: byte for byte, symbol in symbols.items()}
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.id_text = [b""] * size
        for token, number in vocabulary.items():
            self.id_text[number] = bytes(values.get(c, 0x3F) for c in token)
        for token, number in special.items():
            self.id_text[number] = token.encode()
        self.id_digits = [str(number) for number in range(size)]
        self.code = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.pieces: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where a pair has none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], len(self.keys))

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of every word, each encoded on its own."""
        if not words:
            return []
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        ends = np.cumsum(lengths)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        after[ends[lengths > 0] - 1] = -1
        before[(ends - lengths)[lengths > 0]] = -1

        occurrences: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(places: np.ndarray) -> None:
            """List places under the rank of the pair that starts there."""
            ranks = self._ranks(symbols[places], symbols[after[places]])
            known = ranks < len(self.keys)
            places, ranks = places[known], ranks[known]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, some in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(places, cuts), strict=True):
                if rank not in occurrences:
                    occurrences[rank] = []
                    heapq.heappush(active, rank)
                occurrences[rank].append(some)

        file(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = occurrences.pop(rank)
            places = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            a, b = self.left[rank], self.right[rank]
            follower = after[places]
            places = places[(symbols[places] == a) & (follower >= 0) & (symbols[follower] == b)]
            if a == b and len(places) > 1:  # of overlapping places, take every other one from the left
                new_run = np.concatenate([[True], places[1:] != after[places[:-1]]])
                at = np.arange(len(places))
                places = places[(at - np.maximum.accumulate(np.where(new_run, at, 0))) % 2 == 0]
            if not len(places):
                continue
            dropped = after[places]
            beyond = after[dropped]
            symbols[places], symbols[dropped] = self.merged[rank], -1
            after[places] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = places[inner]
            ahead = before[places]
            file(np.concatenate([ahead[ahead >= 0], places[inner]]))
        kept = symbols >= 0
        sizes = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
        return np.split(symbols[kept].astype(self.code), sizes[1:-1])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian bytes; strings of special tokens become their ids."""
        cut = []
        for text in texts:
            parts: list[str | int] = []
            for part in self.special_pattern.split(text) if self.special_pattern else [text]:
                if part in self.special:
                    parts.append(self.special[part])
                elif part:
                    first, *rest = BEFORE_WORD.split(part) if SPACE_RUN.search(part) else part.split(" ")
                    parts += [first, *[" " + piece for piece in rest]]
            cut.append(parts)
        known = self.pieces
        new = [piece for piece in set().union(*cut).difference(known) if isinstance(piece, str)]
        words = {piece: PARTS.findall(piece) for piece in new}
        distinct = list({word for some in words.values() for word in some})
        ids = dict(zip(distinct, [one.tobytes() for one in self.merge_words([w.encode() for w in distinct])], strict=True))
        known.update((piece, b"".join([ids[word] for word in some])) for piece, some in words.items())
        known.update((number, np.array([number], self.code).tobytes()) for number in self.special.values())
        out = [b"".join(map(known.__getitem__, parts)) for parts in cut]
        if len(known) > CACHED_PIECES:
            for piece in new:
                del known[piece]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included; broken characters are replaced."""
        return b"".join(map(self.id_text.__getitem__, ids)).decode("utf-8", "replace")

    def digits(self, ids: list[int]) -> str:
        return ",".join(map(self.id_digits.__getitem__, ids))


@lru_cache(maxsize=2)
def pair_encoder(definition: str) -> PairEncoder:
    """The encoder of a definition, kept by the worker process between tasks."""
    return PairEncoder(definition)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``.

    Null and empty texts have no ids; repeated rows are encoded each; columns
    other than doc_id and text are ignored.
    """
    definition = _read(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(definition)
        for batch in batches:
            for at, some in balanced_slices(text_array(batch.column(1)), BATCH_BYTES):
                ids = [np.frombuffer(one, encoder.code).astype(np.int32) for one in encoder.encode(some.to_pylist())]
                columns = [batch.column(0).slice(at, len(some)), pa.array(ids, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows of ``encoded`` (doc_id, ids); null ids give an empty text."""
    definition = _read(tokenizer)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = pair_encoder(definition).decode
        for batch in batches:
            texts = pa.array([decode(ids or []) for ids in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and checksums of the ids and of the text decoded from them, per row of ``docs``."""
    definition = _read(tokenizer)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(definition)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for _, some in balanced_slices(text_array(batch.column(1)), BATCH_BYTES):
                for one in encoder.encode(some.to_pylist()):
                    ids = np.frombuffer(one, encoder.code).tolist()
                    rows.append((len(ids), sha(encoder.digits(ids)), sha(encoder.decode(ids))))
            if rows:
                columns = [batch.column(0), *map(pa.array, zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
