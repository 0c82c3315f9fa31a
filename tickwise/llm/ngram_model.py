"""Word n-gram language model in compact, memory-mapped trie levels.

The first level holds every word of the training texts (as a 64-bit hash) with
its count; a word's number is its place in that level. The second level holds
the successors of every word, the third those of every word pair. Both are cut
into shards by context: pointers lead from a context to the range of its
successors, and a word is searched inside that range only. Hashes, pointers and
successors are Elias-Fano sequences, which take few bits per entry and are
searched as they lie on disk; beside each successor stands its share in one
byte. A context with C tokens behind it, N of them different, gives a share of
count / (C + N) to each and leaves N / (C + N) to the next shorter context, so
the model trusts a context as far as its successors repeat. Shards are built by
separate tasks in the shared folder, so no process ever holds a whole level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.elias_fano import EliasFano
from tickwise.llm.shared_files import open_file, write_new_file
from tickwise.llm.storage import stored
from tickwise.llm.text_scan import LOWER, TextBlock, balanced_slices, text_array
from tickwise.session import scratch_path

END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text
ADDED = 0.1  # added to every count
STEP = 1 / 24  # of log10, between two stored shares or mean counts
SHARES = 10.0 ** (-STEP * np.arange(256))  # by their codes
LEFT = 1 / (1 + 1 / SHARES)  # left to shorter contexts, by the codes of mean counts
SHARD_TOKENS = 1 << 22  # training tokens per shard of the upper levels, about
SLICE_BYTES = 1 << 21
COUNTED_TOGETHER = 1 << 19  # keys that are counted before they are shuffled, at least


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, A to Z folded, an END behind each; and each text's first token."""
    block = TextBlock.of(texts, LOWER)
    starts, ends = block.words()
    n_words = np.bincount(block.owner(starts), minlength=len(block))
    tokens = np.full(len(starts) + len(block), END, dtype=np.uint64)
    stops = np.cumsum(n_words + 1) - 1
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[stops] = False
    tokens[is_word] = block.span_hashes(starts, ends)
    return tokens, stops - n_words


@lru_cache(maxsize=512)
def _mapped(path: str) -> pa.Buffer:
    """A shard's bytes; where the store is a file system, they stay on disk until read."""
    return open_file(path).read_buffer()


@dataclass(frozen=True)
class Level:
    """Shards of one trie level with the number of entries before each."""

    paths: tuple[str | None, ...]
    before: tuple[int, ...]
    value_type: str

    def _look_up(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.paths[shard] is None:
            return np.full(len(keys), -1), np.zeros(len(keys))
        buffer = _mapped(self.paths[shard])
        entries, at = EliasFano.from_buffer(buffer)
        places = entries.find(keys)
        values = np.frombuffer(buffer, self.value_type, len(entries), at)
        return np.where(places >= 0, places + self.before[shard], -1), np.where(places >= 0, values[places], 0)

    def find(self, shards: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (or -1) and stored value (or 0) of every key in its shard."""
        numbers, values = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys))
        order = np.argsort(shards.astype(np.uint32), kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(len(self.paths) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[shard] : cuts[shard + 1]]
            numbers[rows], values[rows] = self._look_up(int(shard), keys[rows])
        return numbers, values


@lru_cache(maxsize=512)
def _successor_shard(path: str) -> tuple[EliasFano, EliasFano, np.ndarray, np.ndarray]:
    """Pointers, successors, codes of their shares, and codes of the contexts' mean counts."""
    buffer = _mapped(path)
    pointers, at = EliasFano.from_buffer(buffer)
    rising, at = EliasFano.from_buffer(buffer, at)
    shares = np.frombuffer(buffer, np.uint8, len(rising), at)
    return pointers, rising, shares, np.frombuffer(buffer, np.uint8, len(pointers) - 1, at + len(rising))


@dataclass(frozen=True)
class Successors:
    """A trie level of words behind numbered contexts, each shard holding ``width`` contexts.

    A successor is stored as its number plus its context's place times ``n_words``, so that a shard's successors rise.
    """

    paths: tuple[str | None, ...]
    before: tuple[int, ...]
    width: int
    n_words: int

    @staticmethod
    def encode(keys: np.ndarray, counts: np.ndarray, n_words: int, n_contexts: int) -> list[bytes]:
        """A shard's pointers, successors and codes, from its sorted successors and their counts."""
        contexts = keys.astype(np.int64) // n_words
        distinct, total = np.bincount(contexts, minlength=n_contexts), np.bincount(contexts, counts, n_contexts)
        pointers = np.concatenate([[0], np.cumsum(distinct)])
        shares = -np.log10(counts / (total + distinct)[contexts])
        means = np.log10(np.maximum(total, 1) / np.maximum(distinct, 1))
        codes = [np.clip(np.round(values / STEP), 0, 255).astype(np.uint8).tobytes() for values in (shares, means)]
        return [EliasFano.encode(pointers).to_bytes(), EliasFano.encode(keys).to_bytes(), *codes]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word its number behind its context, its share there, and the share left to shorter contexts.

        A word never seen there has number -1 and share 0; an unknown context (-1) leaves everything.
        """
        numbers, shares, left = np.full(len(words), -1, dtype=np.int64), np.zeros(len(words)), np.ones(len(words))
        rows = np.flatnonzero(contexts >= 0)
        rows = rows[np.argsort(contexts[rows])]
        cuts = np.searchsorted(contexts[rows], np.arange(len(self.paths) + 1) * self.width)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            if self.paths[shard] is None:
                continue
            some = rows[cuts[shard] : cuts[shard + 1]]
            pointers, rising, share_codes, mean_codes = _successor_shard(self.paths[shard])
            new = np.diff(contexts[some], prepend=-1) > 0
            context, place = contexts[some[new]] - shard * self.width, np.cumsum(new) - 1
            left[some] = LEFT[mean_codes[context]][place]
            known = words[some] >= 0
            some, place = some[known], place[known]
            # Equal successors are searched once, in order, so that neighbours share memory.
            wanted, same = np.unique((context * self.n_words)[place] + words[some], return_inverse=True)
            context = wanted // self.n_words
            new = np.diff(context, prepend=-1) > 0
            place = np.cumsum(new) - 1
            first, end = pointers.select(context[new]).astype(np.int64), pointers.select(context[new] + 1).astype(np.int64)
            places = rising.find(wanted, (first[place], end[place]))
            found = places >= 0
            numbers[some] = np.where(found, places + self.before[shard], -1)[same]
            shares[some] = np.where(found, SHARES[share_codes[places]], 0)[same]
        return numbers, shares, left


@dataclass(frozen=True)
class NgramModel:
    """A fitted model; the levels are files, so the object itself stays small."""

    shards: int
    n_tokens: int
    n_words: int
    words: Level
    pairs: Successors | None = None
    triples: Successors | None = None

    def word_shards(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)

    def words_of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (or -1) and training count of every token."""
        distinct, place = np.unique(tokens, return_inverse=True)
        numbers, counts = self.words.find(self.word_shards(distinct), distinct)
        return numbers[place], counts[place]

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their own counts."""
        return (counts + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1))

    def in_context(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its number and its context's (-1 if unknown), and its count."""
        numbers, counts = self.words_of(np.concatenate([[END], tokens]))
        context = np.arange(len(tokens))
        context[first] = 0  # a text starts behind an end
        return numbers[1:], numbers[context], counts[1:]


def _pairs_before(pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The pair that ends before each token; -1 for a text's first token."""
    before = np.concatenate([[-1], pairs[:-1]])
    before[first] = -1
    return before


def _packed(shards: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Distinct keys and their counts as one row of bytes per shard."""
    order = np.argsort(shards)
    at, cuts = np.unique(shards[order], return_index=True)
    counted = [np.unique(part, return_counts=True) for part in np.split(keys[order], cuts[1:])] if len(at) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(at.astype(np.int64)),
            pa.array([found.tobytes() for found, _ in counted], pa.binary()),
            pa.array([counts.astype("<u4").tobytes() for _, counts in counted], pa.binary()),
        ],
        ["shard", "keys", "counts"],
    )


def _summed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of packed rows with the sums of their counts."""
    keys = np.concatenate([np.frombuffer(part, np.uint64) for part in rows["keys"]])
    counts = np.concatenate([np.frombuffer(part, "<u4") for part in rows["counts"]])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def fit_ngram_model(docs: DataFrame) -> NgramModel:
    """Count the words, word pairs and runs of three words of all texts of ``docs`` and build the trie.

    Only ``text`` is read; null texts count as empty, repeated rows count each
    time. Without rows every word has probability 1.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(spark, "ngram-model")
    texts = docs.select(docs["text"].cast("string").alias("text"))
    packed = "shard long, keys binary, counts binary"
    nothing = NgramModel(shards, 0, 0, Level((None,) * shards, (0,) * shards, "<i8"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [text_tokens(some)[0] for _, some in balanced_slices(text_array(batch.column(0)))]
            if tokens:
                words = np.concatenate(tokens)
                yield _packed(nothing.word_shards(words), words)

    def write_words(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(rows)
        parts = [EliasFano.encode(words).to_bytes(), counts.astype("<i8").tobytes()]
        path = write_new_file(folder, f"words-{rows['shard'].iloc[0]:05d}", parts)
        return pd.DataFrame(
            {"shard": [rows["shard"].iloc[0]], "path": [path], "n": [len(words)], "total": [counts.sum()]}
        )

    made = "shard long, path string, n long, total long"
    level, n_words, n_tokens = _level(
        stored(texts.mapInArrow(count_words, packed).groupBy("shard").applyInPandas(write_words, made), "trie-words"), shards, "<i8"
    )
    words = NgramModel(shards, n_tokens, n_words, level)

    def successors(name: str, n_contexts: int, pairs: Successors | None) -> tuple[Successors, int]:
        """The level behind single words, or behind ``pairs``, and its number of entries."""
        n_shards = max(shards, -(-n_tokens // SHARD_TOKENS))
        width = max(-(-n_contexts // n_shards), 1)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, keys = [], []
                for _, some in balanced_slices(text_array(batch.column(0)), SLICE_BYTES):
                    tokens, first = text_tokens(some)
                    numbers, contexts, _ = words.in_context(tokens, first)
                    if pairs:
                        contexts = _pairs_before(pairs.find(contexts, numbers)[0], first)
                    inside = contexts >= 0
                    at.append(contexts[inside] // width)
                    keys.append((contexts[inside] % width * n_words + numbers[inside]).astype(np.uint64))
                    if sum(map(len, keys)) >= COUNTED_TOGETHER:
                        yield _packed(np.concatenate(at), np.concatenate(keys))
                        at, keys = [], []
                if keys:
                    yield _packed(np.concatenate(at), np.concatenate(keys))

        def write(rows: pd.DataFrame) -> pd.DataFrame:
            keys, counts = _summed(rows)
            shard = int(rows["shard"].iloc[0])
            parts = Successors.encode(keys, counts, n_words, min(width, n_contexts - shard * width))
            path = write_new_file(folder, f"{name}-{shard:05d}", parts)
            return pd.DataFrame({"shard": [shard], "path": [path], "n": [len(keys)], "total": [counts.sum()]})

        counted = texts.mapInArrow(count, packed).repartition(n_shards, "shard")
        written = stored(counted.groupBy("shard").applyInPandas(write, made), f"trie-{name}")
        level, n, _ = _level(written, n_shards, "|u1")
        return Successors(level.paths, level.before, width, n_words), n

    pairs, n_pairs = successors("pairs", n_words, None)
    triples, _ = successors("triples", n_pairs, pairs)
    return NgramModel(shards, n_tokens, n_words, words.words, pairs, triples)


def _level(made: DataFrame, shards: int, value_type: str) -> tuple[Level, int, int]:
    """The level of the written shards, its number of entries, and their counts' sum."""
    paths, sizes, total = [None] * shards, np.zeros(shards, dtype=np.int64), 0
    for row in made.collect():  # one row per shard
        paths[row["shard"]], sizes[row["shard"]] = row["path"], row["n"]
        total += row["total"]
    return Level(tuple(paths), tuple((np.cumsum(sizes) - sizes).tolist()), value_type), int(sizes.sum()), total


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text) under the model.

    Columns: doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), base_score (by single words) and score (by words in context).
    Null and empty texts consist of an end; repeated rows are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in balanced_slices(text_array(batch.column(1)), SLICE_BYTES):
                tokens, first = text_tokens(some)
                numbers, contexts, counts = model.in_context(tokens, first)
                alone = model.single(counts)
                pairs, shares, left = model.pairs.find(contexts, numbers)
                likely = shares + left * alone
                _, shares, left = model.triples.find(_pairs_before(pairs, first), numbers)
                scores = np.log10(shares + left * likely)
                columns = [
                    batch.column(0).slice(at, len(some)),
                    pa.array(np.diff(np.append(first, len(tokens)))),
                    pa.array(np.add.reduceat((counts > 0).astype(np.int64), first)),
                    pa.array(np.add.reduceat(np.log10(alone), first)),
                    pa.array(np.add.reduceat(scores, first)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
