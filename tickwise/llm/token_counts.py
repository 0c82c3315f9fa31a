"""Token counts of whole texts by a sentencepiece or tokenizers vocabulary.

Only lengths leave the Arrow function. Batches are balanced by bytes, so a few
long texts never travel with thousands of others, and a long text is cut at
spaces where the vocabulary cannot join the two sides; its parts' counts add up
to the count of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickwise.llm.encoding import text_encoder
from tickwise.llm.text_scan import balanced_slices, byte_lengths, text_array

BATCH_BYTES = 1 << 18
PART_CHARS = 1 << 13
SPACE = "▁"


class PieceCounter:
    """Counts sentencepiece tokens without begin or end tokens."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        marks_start = self.model.encode("a", out_type=str)[:1] in ([SPACE + "a"], [SPACE])
        keeps_spaces = len(self.model.encode("a  b")) > len(self.model.encode("a b"))
        self.separable = marks_start and keeps_spaces and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)

    def parts(self, text: str) -> list[str]:
        """The text cut at single spaces between visible characters, the spaces left out.

        The model marks the start of a text like a space, so each later part
        counts as if its space were still there.
        """
        if not self.separable or len(text) <= PART_CHARS:
            return [text]
        out, start = [], 0
        for gap in re.finditer(r"(?<=\S) (?=\S)", text):
            if gap.start() - start >= PART_CHARS:
                out.append(text[start : gap.start()])
                start = gap.end()
        return [*out, text[start:]]

    def count(self, texts: list[str]) -> np.ndarray:
        parts = [self.parts(text) for text in texts]
        lengths = [len(ids) for ids in self.model.encode([part for some in parts for part in some], num_threads=1)]
        owners = np.repeat(np.arange(len(texts)), [len(some) for some in parts])
        return np.bincount(owners, lengths, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter of a model, kept by the worker process between tasks."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``vocabulary`` is the path of a ``.model`` file (sentencepiece) or a
    ``.json`` file (tokenizers), read here and sent along with the tasks. Null
    and empty texts have 0 tokens; repeated rows are counted each; other
    columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    as_pieces = vocabulary.endswith(".model")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if as_pieces:
            count = piece_counter(content).count
        else:
            encoder = text_encoder(content.decode())
            count = lambda texts: np.array([len(ids) for ids in encoder.encode(texts)]) // encoder.id_type.itemsize
        for batch in batches:
            texts = text_array(batch.column(1))
            counts = [count(part.to_pylist()) for _, part in balanced_slices(texts, BATCH_BYTES)]
            if counts:
                columns = [batch.column(0), pa.array(byte_lengths(texts)), pa.array(np.concatenate(counts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
