"""Counts that describe the quality of whole texts, taken in one scan.

``text_measures`` gives one row per text with the columns of ``COUNTS``. The
quality rules and the quality model both read these counts, so a corpus is
scanned once for either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.llm.text_scan import IS_SPACE, TextBlock, balanced_slices, mix, text_array, window_hashes

COUNTS = [
    "n_bytes",  # UTF-8 bytes
    "n_words",
    "word_chars",  # characters inside words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that repeat an earlier line
    "n_lines",  # lines with a word
    "n_repeat_words",  # words covered by three-word runs that occur twice or more
    "n_distinct_words",
    "n_upper",  # letters A to Z
    "n_lower",  # letters a to z
    "n_digits",
    "n_marks",  # exclamation and question marks
    "n_stops",  # full stops and commas
    "n_long_words",  # words of more than LONG_WORD bytes
    "n_short_words",  # words of one or two bytes
]
SYMBOLS = b"#*$%&|<>"
LONG_WORD = 24

_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_TABLES = {
    "word_chars": ~IS_SPACE & ~_CONTINUATION,
    "n_symbols": _flags(SYMBOLS),
    "n_upper": _flags(bytes(range(65, 91))),
    "n_lower": _flags(bytes(range(97, 123))),
    "n_digits": _flags(b"0123456789"),
    "n_marks": _flags(b"!?"),
    "n_stops": _flags(b".,"),
}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def block_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    block = TextBlock.of(texts)
    n = len(block)
    tally = lambda owners: np.bincount(owners, minlength=n).astype(np.int64)
    out = {"n_bytes": np.diff(block.offsets)}
    for name, table in _TABLES.items():
        out[name] = block.count(table[block.data])

    starts, ends = block.words()
    owners = block.owner(starts)
    hashes = block.span_hashes(starts, ends)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    out["n_words"] = tally(owners)
    _, first = np.unique(hashes ^ salt[owners], return_index=True)
    out["n_distinct_words"] = tally(owners[first])
    lengths = ends - starts
    out["n_long_words"] = tally(owners[lengths > LONG_WORD])
    out["n_short_words"] = tally(owners[lengths <= 2])

    runs, at = window_hashes(hashes, owners, 3)
    repeated = at[_repeats(runs ^ salt[owners[at]])]
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[repeated + k] = True
    out["n_repeat_words"] = tally(owners[covered])

    line_starts, line_ends = block.lines()
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    owners = block.owner(line_starts)
    out["n_lines"] = tally(owners)
    _, first = np.unique(block.span_hashes(line_starts, line_ends) ^ salt[owners], return_index=True)
    out["n_dup_lines"] = out["n_lines"] - tally(owners[first])
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_array(batch.column(1))
        parts = [block_measures(part) for _, part in balanced_slices(texts)]
        if parts:
            columns = [pa.array(np.concatenate([part[name] for part in parts])) for name in COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *COUNTS])


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every row of ``docs`` (doc_id, text).

    A null text counts as empty: every count is 0. A null doc_id stays null,
    repeated rows are measured each, other columns are ignored, and an empty
    table gives an empty result.
    """
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(_measure_batches, schema)


def measured_rows(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, beside the ``COUNTS`` of its text.

    The rows pass through the scan with their texts, so a verdict on a text needs
    no join to find it again.
    """
    place = docs.columns.index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            # Small batches leave the task, so that few texts are held on their way.
            for at, texts in balanced_slices(text_array(rows.field(place))):
                found = block_measures(texts)
                counts = [pa.array(found[name]) for name in COUNTS]
                yield pa.RecordBatch.from_arrays([rows.slice(at, len(texts)), *counts], ["row", *COUNTS])

    schema = StructType([StructField("row", docs.schema), *[StructField(name, LongType()) for name in COUNTS]])
    return docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row")).mapInArrow(measure, schema)


def rows_where(docs: DataFrame, keep: Callable[[dict[str, np.ndarray]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for which ``keep``, given the ``COUNTS`` of a few texts, is true."""
    place = docs.columns.index("text")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in balanced_slices(text_array(batch.column(place))):
                yield batch.slice(at, len(texts)).filter(pa.array(keep(block_measures(texts))))

    return docs.mapInArrow(chosen, docs.schema)
